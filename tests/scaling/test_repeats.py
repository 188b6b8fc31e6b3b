import json
import random

import pytest

from pitwall.sources.feeds import RESULTS
from pitwall.sources.landing import LandingZone
from pitwall.warehouse.ingest import LoadReport, load_feed
from pitwall.warehouse.layers import Warehouse
from tests.scaling.published import RACES, TEXT_BYTES
from tests.support.archives import DAY_1
from tests.support.compare import assert_same_rows
from tests.support.work import work_done


def result(result_id, race_id, driver_id=1, **fields):
    # Fill the time field with synthetic random data so that it does not compress.
    payload = random.Random(result_id).randbytes(TEXT_BYTES // 2).hex()
    return json.dumps(
        {
            "resultId": result_id,
            "raceId": race_id,
            "driverId": driver_id,
            "time": payload,
            **fields,
        }
    )


@pytest.fixture
def load(cluster, tmp_path):
    def load_results(lines):
        file = tmp_path / str(DAY_1) / "results.json"
        file.parent.mkdir()
        file.write_text("\n".join(lines))
        warehouse = Warehouse.scratch(cluster)
        return warehouse, load_feed(
            warehouse, LandingZone(cluster, str(tmp_path)), RESULTS, "supplier", DAY_1
        )

    return load_results


def test_results_with_unique_keys_are_shuffled_in_full_only_once(cluster, load):
    with work_done(cluster) as metrics:
        _, report = load([result(race, race) for race in (*range(RACES), 7)])
    assert report == LoadReport("results", DAY_1, RACES + 1, 0, RACES)
    assert 0 < metrics["bytes_shuffled"] < 1.5 * RACES * TEXT_BYTES


def test_deduplication_and_quarantine_are_exact_despite_bitmap_collisions(
    load, monkeypatch
):
    monkeypatch.setattr("pitwall.operators.joins.BITMAP_WORDS", 1)
    originals = [result(race, race) for race in range(100)]
    duplicates = [
        result(5, 5),
        result(300, 6),
        result(302, 7, None),
        result(301, 7, None),
    ]
    conflicts = [result(400, 8, 2, grid=1), result(400, 8, 2)]
    null_keys = [result(500, None)] * 2 + [result(501, None)]
    warehouse, report = load(originals + duplicates + conflicts + null_keys)
    assert report == LoadReport("results", DAY_1, 109, 5, 101)
    assert_same_rows(
        warehouse.read("results").select("result_id"),
        [(result_id,) for result_id in (*range(100), 301)],
    )
    rejected = [(line, "conflicting_key") for line in conflicts] + [
        (line, "null_key") for line in null_keys
    ]
    assert_same_rows(
        warehouse.quarantine(RESULTS).read().select("source_line", "reason"), rejected
    )
