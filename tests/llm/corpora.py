"""Test corpora. All texts, words, addresses and numbers are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support.archives import sample_archive
from tests.support.frames import create_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

SYLLABLES = {
    "aa": "ka lo mi tu ren sa po ni".split(),
    "bb": "sch ür ei ber tz ung ach öl".split(),
    "cc": "eau oi que ré ç ment eux vi".split(),
}

# Output and intermediate column names used by the operators, plus one name that requires quoting.
COLLIDING_COLUMNS = (
    "score",
    "spans",
    "record",
    "_record",
    "text_hash",
    "line",
    "line_no",
    "line_nos",
    "lines_removed",
    "size",
    "count",
    "label",
    "fingerprint",
    "component_id",
    "ids",
    "start",
    "shard",
    "rate",
    "copies",
    "threshold",
    "_place",
    "a.b",
)


def generate_text(rng, words, lang="aa"):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )


def generate_texts(count, words=60, seed=1):
    rng = random.Random(seed)
    return [generate_text(rng, words) for _ in range(count)]


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    fields = ("doc_id", "text", "lang", "source")
    return create_df(spark, DOCUMENTS_SCHEMA, [dict(zip(fields, row)) for row in rows])


def with_colliding_columns(df):
    return df.withColumns({name: F.lit("the caller's") for name in COLLIDING_COLUMNS})


def read_sample_rows(scale, table_name):
    return pq.read_table(f"{sample_archive(scale)}/{table_name}.parquet").to_pylist()


def write_corpus(folder, **tables):
    """Write a corpus folder from lists of dictionaries. Missing fields are null and missing tables are empty."""
    for name in ("documents", "labels", "embeddings", "conversations"):
        schema = pq.read_schema(f"{sample_archive('sf0.001')}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def collect_rows(df):
    return df.toArrow().to_pylist()
