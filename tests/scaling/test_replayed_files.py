import pytest

from pitwall.plans.workspace import create_landing_zone_from_records
from pitwall.sources.archive import Archive
from pitwall.sources.feeds import LAP_TIMES, QUALIFYING, RACES, RESULTS
from tests.support.archives import DAY_1, write_archive
from tests.support.compare import assert_same_rows
from tests.support.frames import local_path


@pytest.mark.parametrize(
    "feed", [RACES, RESULTS, LAP_TIMES, QUALIFYING], ids=lambda feed: feed.name
)
def test_replayed_delivery_is_compressed_and_round_trips(spark, tmp_path, feed):
    records = [{"raceId": 10**10 + i, "file_date": DAY_1} for i in range(2000)]
    archive = Archive(spark, write_archive(tmp_path, **{feed.name: records}))
    zone = create_landing_zone_from_records(archive, [feed])
    assert_same_rows(zone.read(feed, DAY_1), archive.read(feed))
    assert sum(
        file.stat().st_size for file in local_path(zone.root).rglob("part-*")
    ) < 6 * len(records)
