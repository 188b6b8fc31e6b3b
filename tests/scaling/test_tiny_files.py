from pitwall.plans.workspace import create_landing_zone_from_files
from pitwall.sources.archive import LANDING_FILES_SCHEMA, Archive
from pitwall.sources.export import write_landing_files
from pitwall.sources.feeds import PIT_STOPS
from pitwall.sources.landing import DirectoryLayout, LandingZone
from tests.support.archives import DAY_1, write_archive
from tests.support.compare import assert_same_rows
from tests.support.frames import create_df, local_path
from tests.support.sessions import create_isolated_session

CHECKSUM_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.LocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def test_writes_one_landing_file_per_archived_file(spark, tmp_path):
    # The file contents are synthetic.
    file_records = [
        {
            "file_id": race,
            "feed": "pit_stops",
            "content": f'[{{"raceId":{race}}}]',
            "file_date": DAY_1,
        }
        for race in range(5)
    ]
    archive = Archive(
        create_isolated_session(spark, CHECKSUM_FS_OPTIONS),
        write_archive(tmp_path, landing_files=file_records),
    )
    zone = create_landing_zone_from_files(archive, [PIT_STOPS])
    assert_same_rows(
        zone.read(PIT_STOPS).select("race_id"), [(race,) for race in range(5)]
    )
    assert len(list(local_path(zone.path(PIT_STOPS, DAY_1)).iterdir())) == len(
        file_records
    )


def test_landing_files_match_on_mounted_and_hadoop_filesystems(spark, tmp_path):
    # The file contents are synthetic, and some are deliberately malformed.
    rows = [
        (1, "pit_stops", content, DAY_1)
        for content in ("﻿[]", "[]", "[]", "", None, '[{"time":"é\r\n')
    ]
    file_records = create_df(
        spark, LANDING_FILES_SCHEMA, [*rows, (None, "races", "raceId\n1", None)]
    ).toArrow()
    (tmp_path / "store").mkdir()
    session = create_isolated_session(
        spark,
        {"fs.viewfs.mounttable.landing.link./zone": (tmp_path / "store").as_uri()},
    )

    def write_and_read_files(root, local_dir):
        write_landing_files(
            LandingZone(session, root, DirectoryLayout.BY_FEED),
            session.createDataFrame(file_records),
        )
        return sorted(
            (file.parent.relative_to(local_dir), file.read_bytes())
            for file in local_dir.rglob("part-*")
        )

    mounted_files = write_and_read_files(
        str(tmp_path / "a mount"), tmp_path / "a mount"
    )
    assert len(mounted_files) == len(file_records)
    assert mounted_files == write_and_read_files(
        "viewfs://landing/zone", tmp_path / "store"
    )
