import random
from collections import defaultdict
from unittest.mock import Mock

import numpy as np
import pytest
import xxhash

from pitwall.llm import queries, vantage_tree
from pitwall.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    documents,
    read_sample_rows,
    generate_texts,
    with_colliding_columns,
)
from tests.support.archives import sample_archive
from tests.support.compare import assert_same_rows
from tests.support.frames import create_df


def reference_fingerprint(text):
    normalized = "".join(
        " " if "\t" <= char <= "\r" else char.lower() if char.isascii() else char
        for char in text or ""
    )
    words = [word for word in normalized.split(" ") if word]
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_close_pairs(points, radius):
    points = np.array(sorted(points), np.uint64)
    low, high = np.nonzero(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= radius, 1)
    )
    return set(zip(points[low].tolist(), points[high].tolist()))


def find_groups(points, radius):
    groups = {point: {point} for point in points}
    for low, high in find_close_pairs(set(points), radius):
        if groups[low] is not groups[high]:
            groups[low] |= groups[high]
            groups.update(dict.fromkeys(groups[high], groups[low]))
    return groups


@pytest.fixture(scope="module")
def points():
    """Generate 64-bit fingerprints: uniformly random points, close pairs, a long chain and a dense cluster."""
    rng = random.Random(5)

    def flip_random_bits(point, num_bits):
        return point ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    random_points = [rng.getrandbits(64) for _ in range(2000)]
    chain = [0]
    for _ in range(300):
        chain.append(flip_random_bits(chain[-1], 2))
    dense_points = [random_points[0] ^ rng.getrandbits(13) for _ in range(1200)]
    return {
        *random_points,
        *(flip_random_bits(point, rng.randint(1, 4)) for point in random_points[:600]),
        *chain,
        *dense_points,
        2**64 - 1,
    }


def create_fingerprint_df(spark, points):
    return create_df(
        spark,
        "fingerprint BIGINT",
        [(point - (point >> 63 << 64),) for point in points],
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\n",
        "One",
        "a B",
        "ÀÉ b\xa0c D\x0be\x1cf g",
        "x y z " * 30_000,
        "a b c d",
    ],
)
def test_fingerprint_matches_reference(text):
    assert SimHashSettings().fingerprint(
        text.encode()
    ) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(("radius", "shard_size"), [(0, 200), (2, 200), (3, 10_000)])
def test_tree_finds_every_close_pair_once(cluster, points, radius, shard_size):
    pairs = vantage_tree.find_pairs_within_radius(
        create_fingerprint_df(cluster, points), radius, shard_size
    ).collect()
    assert sorted((low % 2**64, high % 2**64) for low, high in pairs) == sorted(
        find_close_pairs(points, radius)
    )


def test_shard_sizes_stay_bounded_on_skewed_data():
    rng = np.random.default_rng(0)
    dense_points = (
        np.packbits(rng.random((50_000, 64)) < 0.1, axis=1).view(np.uint64).ravel()
    )
    points = np.unique(
        np.append(rng.integers(0, 2**64, 100_000, np.uint64), dense_points)
    )
    tree = vantage_tree.ShardTree.fit(rng.choice(points, len(points) // 256), 2)
    sizes = np.bincount(np.concatenate([shards for shards, _ in tree.route(points)]))
    assert sizes.max() < 3 * vantage_tree.SHARD_SIZE and sizes.sum() < 8 * len(points)


def get_shard_members(shards_df):
    members = defaultdict(set)
    for shard, point in shards_df.collect():
        members[shard].add(point % 2**64)
    return list(members.values())


def test_oversized_shards_are_split_to_max_size_without_losing_pairs(cluster, points):
    shards = get_shard_members(
        vantage_tree.assign_overlapping_shards(
            create_fingerprint_df(cluster, points), 2, 10**6, max_size=600
        )
    )
    assert max(map(len, shards)) <= 600
    assert set().union(*shards) == points
    assert set().union(
        *(find_close_pairs(shard, 2) for shard in shards)
    ) == find_close_pairs(points, 2)


def test_inseparable_points_stay_in_one_shard(cluster):
    hamming_ball = {0, *(1 << bit for bit in range(64))}
    assert get_shard_members(
        vantage_tree.assign_overlapping_shards(
            create_fingerprint_df(cluster, hamming_ball), 2, 10**6, max_size=40
        )
    ) == [hamming_ball]


def assert_groups_are_labelled(labels_df, points):
    label_by_node = {node % 2**64: label % 2**64 for node, label in labels_df.collect()}
    for group in map(frozenset, find_groups(points, 2).values()):
        (label,) = {label_by_node.get(point, point) for point in group}
        assert label in group


@pytest.mark.parametrize("links_in_one_task", [300, 100_000])
def test_groups_span_shards(cluster, points, links_in_one_task):
    assert_groups_are_labelled(
        vantage_tree.find_fingerprint_components(
            create_fingerprint_df(cluster, points), 2, 200, links_in_one_task
        ),
        points,
    )


def test_groups_are_preserved_across_repeated_shard_splits(spark, points, monkeypatch):
    split_spy = Mock(wraps=vantage_tree._divided)
    for name, value in {
        "MAX_SAMPLE": 48,
        "MAX_SHARD_SIZE": 700,
        "_SUBTREE_SAMPLE": 48,
        "_divided": split_spy,
    }.items():
        monkeypatch.setattr(vantage_tree, name, value)
    assert_groups_are_labelled(
        vantage_tree.find_fingerprint_components(
            create_fingerprint_df(spark, points), 2, 200
        ),
        points,
    )
    assert split_spy.call_count > 1


def test_job_matches_brute_force(spark):
    fingerprints = {
        doc["doc_id"]: reference_fingerprint(doc["text"])
        for doc in read_sample_rows("sf0.01", "documents")
    }
    groups = find_groups(fingerprints.values(), 2)
    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                other_id
                for other_id, other_fingerprint in fingerprints.items()
                if other_fingerprint in groups[fingerprint]
            ),
        )
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert_same_rows(queries.near_duplicates(spark, sample_archive("sf0.01")), expected)


def test_groups_and_deduplicates_edge_case_rows(cluster):
    long_text, other_text, null_id_text, shared_id_text = generate_texts(
        4, words=50_000
    )
    rows = [
        (5, long_text),
        (5, long_text),
        (7, long_text.upper() + " more"),
        (None, long_text),
        (2, None),
        (3, ""),
        (4, " "),
    ]
    rows += [
        (8, other_text),
        (8, shared_id_text),
        (None, null_id_text),
        (None, null_id_text),
    ]
    docs_df = with_colliding_columns(documents(cluster, rows))
    expected_groups = [
        (5, 5),
        (5, 5),
        (7, 5),
        (None, 5),
        (2, 2),
        (3, 2),
        (4, 2),
        (8, 8),
        (8, 8),
        (None, None),
        (None, None),
    ]
    assert_same_rows(
        find_near_duplicate_groups(docs_df).drop("fingerprint"), expected_groups
    )

    expected_rows = [
        (5, long_text),
        (2, None),
        (8, other_text),
        (8, shared_id_text),
        (None, null_id_text),
    ]
    assert_same_rows(
        drop_near_duplicates(docs_df),
        with_colliding_columns(documents(cluster, expected_rows)),
    )
    assert drop_near_duplicates(docs_df.limit(0)).isEmpty()
