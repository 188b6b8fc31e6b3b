"""Near-duplicate document detection with SimHash (Charikar, STOC 2002).

Each text is read once and hashed to a 64-bit fingerprint. Fingerprints are deduplicated before the
search, so any number of exact duplicates adds only one point to the :mod:`pitwall.llm.vantage_tree` index.
"""

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pitwall.llm import vantage_tree
from pitwall.llm.corpus import text_hash
from pitwall.llm.workers import map_texts
from pitwall.operators.dedupe import first_per_key
from pitwall.operators.joins import lookup_join
from pitwall.runtime.frames import get_unused_column_name
from pitwall.runtime.scratch import materialize, materialize_result

_SHINGLES_PER_BATCH = 65_535


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash parameters: ``shingle_words`` per shingle, and a Hamming distance of up to ``max_distance`` to match."""

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    shard_size: int = vantage_tree.SHARD_SIZE

    def fingerprint(self, text: bytes) -> int:
        """Return the SimHash: the bits set in over half of the shingles' XXH64 hashes, counting duplicates.

        ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than a
        shingle is treated as a single shingle, and a text with no words has fingerprint zero.
        """
        words = text.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(self.shingle_words, len(words)))
            )
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(self.seed)), ">u8"
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
        )


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed integer) and ``component_id`` for each row of ``docs``.

    ``component_id`` is the minimum ``doc_id`` in the row's connected component of matching
    fingerprints. Null, empty and blank texts all have fingerprint zero and so form one group.
    Duplicate rows are preserved. Rows with a null ID are grouped like any other, and
    ``component_id`` is null only if every ID in the group is null. Other columns are ignored.
    """
    return _with_component_id(docs, settings).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicate_groups` group: the one with the minimum ``doc_id``."""
    key_col = get_unused_column_name(docs, "row_key")

    def select_canonical_keys() -> DataFrame:
        min_id_groups = (
            _with_component_id(docs, settings)
            .filter("doc_id <=> component_id")
            .groupBy("label", "doc_id")
        )
        return min_id_groups.agg(
            F.struct("doc_id", F.min("text_hash").alias("text_hash")).alias(key_col)
        ).select(key_col)

    canonical_keys = materialize_result(docs.sparkSession, select_canonical_keys)
    # The struct key is never null, so a plain equi-join is enough and can reuse the deduplication shuffle.
    keyed_docs = docs.withColumn(
        key_col,
        F.struct("doc_id", text_hash()).cast(canonical_keys.schema[key_col].dataType),
    )
    return (
        first_per_key(keyed_docs, [key_col], key_col)
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col)
    )


def _with_component_id(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    def compute_fingerprints(texts: pa.BinaryArray) -> pa.Array:
        return pa.array(map(settings.fingerprint, texts.to_pylist()), pa.int64())

    fingerprint = map_texts(docs.sparkSession, compute_fingerprints, "BIGINT")
    doc_fingerprints = materialize(
        docs.select(
            "doc_id", text_hash().alias("text_hash"), fingerprint.alias("fingerprint")
        )
    )

    def find_duplicate_components() -> DataFrame:
        by_fingerprint = doc_fingerprints.groupBy("fingerprint")
        fingerprint_stats = materialize(
            by_fingerprint.agg(
                F.min("doc_id").alias("least"), F.count("*").alias("rows")
            )
        )
        labels = vantage_tree.find_fingerprint_components(
            fingerprint_stats.select("fingerprint"),
            settings.max_distance,
            settings.shard_size,
        )
        labelled = lookup_join(
            fingerprint_stats,
            labels.toDF("fingerprint", "label"),
            ["fingerprint"],
            "left",
        )
        labelled = materialize(
            labelled.withColumn("label", F.coalesce("label", "fingerprint"))
        )
        components = labelled.groupBy("label").agg(
            F.min("least").alias("component_id"), F.sum("rows").alias("members")
        )
        return lookup_join(
            labelled, components.filter("members > 1"), ["label"]
        ).select("fingerprint", "label", "component_id")

    joined = lookup_join(
        doc_fingerprints,
        materialize_result(docs.sparkSession, find_duplicate_components),
        ["fingerprint"],
        "left",
    )
    singleton_defaults = {
        "label": F.coalesce("label", "fingerprint"),
        "component_id": F.coalesce("component_id", "doc_id"),
    }
    return joined.withColumns(singleton_defaults)
