"""Scratch landing zones and warehouses for the jobs in this package."""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pitwall.runtime.concurrency import run_concurrently
from pitwall.runtime.scratch import create_scratch_folder, scratch_scope
from pitwall.sources.archive import Archive
from pitwall.sources.export import write_landing_files, land_records
from pitwall.sources.feeds import Feed
from pitwall.sources.landing import DirectoryLayout, LandingZone
from pitwall.tables.layout import Blocks
from pitwall.warehouse.layers import Warehouse, fit_race_blocks
from pitwall.warehouse.pipeline import Pipeline

DATA_SOURCE = "timing_feed"


def create_empty_landing_zone(archive: Archive, *, lossless: bool) -> LandingZone:
    return LandingZone(
        archive.spark,
        create_scratch_folder(archive.spark, "landing"),
        DirectoryLayout.BY_FEED,
        lossless,
    )


def create_landing_zone_from_records(
    archive: Archive, feeds: Sequence[Feed]
) -> LandingZone:
    """Create a landing zone by exporting each feed's archived records as gzipped files in its source format."""
    zone = create_empty_landing_zone(archive, lossless=True)
    jobs = (
        partial(land_records, zone, feed, archive.read(feed), compress=True)
        for feed in feeds
    )
    run_concurrently(archive.spark, jobs)
    return zone


def create_landing_zone_from_files(
    archive: Archive, feeds: Sequence[Feed]
) -> LandingZone:
    """Create a landing zone from the feeds' archived raw files, preserving any malformed content."""
    zone = create_empty_landing_zone(archive, lossless=False)
    write_landing_files(zone, archive.landing_files(), feeds)
    return zone


def race_blocks(archive: Archive, feed: Feed) -> Blocks:
    """Return race blocks (range partitions) sized for the archived feed's data volume."""
    return fit_race_blocks(feed, archive.read(feed))


def create_pipeline_from_archive(
    archive: Archive, feeds: Sequence[Feed], tables: Collection[str], **options: bool
) -> Pipeline:
    """Create a pipeline that loads an empty warehouse directly from the archive's tables."""
    return Pipeline(
        Warehouse.scratch(archive.spark), archive, DATA_SOURCE, feeds, tables, **options
    )


@contextmanager
def pipeline_from_files(
    archive: Archive,
    feeds: Sequence[Feed],
    tables: Collection[str] = (),
    data_source: str = DATA_SOURCE,
) -> Iterator[Pipeline]:
    """Export the archive to a landing zone and yield a pipeline that loads an empty warehouse from it.

    The text export is several times larger than the archive, so it is deleted on exit. The warehouse is kept.
    """
    warehouse = Warehouse.scratch(archive.spark)
    with scratch_scope():
        yield Pipeline(
            warehouse,
            create_landing_zone_from_records(archive, feeds),
            data_source,
            feeds,
            tables,
        )
