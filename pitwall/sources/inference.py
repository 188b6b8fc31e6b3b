"""Schema inference and schema drift detection for JSON Lines deliveries."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.json_lines import STRICT_JSON_OPTIONS, field_kinds, parse_object
from pitwall.functions.text import split_non_blank_lines
from pitwall.runtime.frames import get_unused_column_name
from pitwall.sources.feeds import FEEDS, FILE_DATE, Feed, Format
from pitwall.sources.landing import SOURCE_LINE, LandingZone

JSON_LINES_FEEDS = [feed for feed in FEEDS if feed.format is Format.JSON_LINES]
CORRUPT_RECORD_COLUMN = "damaged_line"

_COMMON_TYPE_SQL = """
    CASE
        WHEN size(kinds) = 1 THEN kinds[0]
        WHEN array_sort(kinds) = array('bigint', 'double') THEN 'double'
        ELSE 'string'
    END
"""


def infer_field_types(landing_files: DataFrame) -> DataFrame:
    """Infer the type of each top-level field per feed and delivery, using all valid lines.

    All feeds and deliveries are scanned in one pass, and only the distinct types per field are shuffled.
    Fields with incompatible types or only null values fall back to ``string``.
    """
    json_files_df = landing_files.filter(
        F.col("feed").isin([feed.name for feed in JSON_LINES_FEEDS])
    )
    lines_df = json_files_df.select(
        "feed", FILE_DATE, F.explode(split_non_blank_lines("content")).alias("line")
    )
    fields_df = lines_df.select(
        "feed", FILE_DATE, F.inline(field_kinds("line"))
    ).distinct()
    types_df = fields_df.groupBy("feed", FILE_DATE, "field").agg(
        F.collect_set("kind").alias("kinds")
    )
    return types_df.select(
        "feed", FILE_DATE, "field", F.expr(_COMMON_TYPE_SQL).alias("inferred_type")
    )


def detect_schema_drift(landing_files: DataFrame) -> DataFrame:
    """Report top-level fields in each delivery's valid lines that differ from the declared schema.

    Returns one row per field and ``effect`` on the load, with the number of ``records`` affected:

    - ``ignored``: the field is not in the declared schema.
    - ``missing``: the declared field is absent from every record in the delivery (explicit nulls count as present).
    - ``kept as text``: a string field contains a non-string value.
    - ``read as null``: the value cannot be parsed as the ``declared_type``.
    - ``refused``: a key field is absent, null or unparseable, so the record is rejected.
    """
    fields_df = reduce(
        DataFrame.unionByName,
        (_extract_observed_fields(landing_files, feed) for feed in JSON_LINES_FEEDS),
    )
    count_exprs = {
        "ignored": "count_if(declared_type IS NULL)",
        "missing": "IF(bool_or(present), 0, count(*))",
        "kept as text": "count_if(declared_type = 'string' AND kind != 'string')",
        "read as null": "count_if(kind IS NOT NULL AND NOT readable)",
        "refused": "count_if(is_key AND NOT readable)",
    }
    effects = F.create_map(
        *(
            col
            for effect, sql in count_exprs.items()
            for col in (F.lit(effect), F.expr(sql))
        )
    )
    counts_df = fields_df.groupBy("feed", FILE_DATE, "field", "declared_type").agg(
        effects.alias("effects")
    )
    return (
        counts_df.select("*", F.explode("effects").alias("effect", "records"))
        .filter("records > 0")
        .drop("effects")
    )


def _extract_observed_fields(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per valid line and declared or observed field.

    Declared fields include the observed type and whether the value parses under the declared schema.
    """
    lines_df = files_df.filter(F.col("feed") == feed.name).withColumn(
        "line", F.explode(split_non_blank_lines("content"))
    )
    parsed_df = lines_df.withColumns(
        {"written": field_kinds("line"), "read": parse_object("line", feed.schema)}
    )
    declared_fields = [
        F.struct(
            F.lit(field.name).alias("field"),
            F.lit(field.dataType.simpleString()).alias("declared_type"),
            F.lit(column in (*feed.identity, *feed.merge_key)).alias("is_key"),
            F.array_contains("written.field", field.name).alias("present"),
            F.get(
                "written.kind",
                (F.array_position("written.field", field.name) - 1).cast("int"),
            ).alias("kind"),
            F.col("read")[field.name].isNotNull().alias("readable"),
        )
        for field, column in zip(feed.schema, feed.columns)
    ]
    valid_df = parsed_df.filter("written IS NOT NULL")
    undeclared_field = F.explode(
        F.array_except("written.field", F.lit(feed.schema.names))
    ).alias("field")
    return valid_df.select(
        "feed", FILE_DATE, F.inline(F.array(*declared_fields))
    ).unionByName(
        valid_df.select(
            "feed", FILE_DATE, undeclared_field, F.lit(True).alias("present")
        ),
        allowMissingColumns=True,
    )


def read_with_inferred_schema(
    zone: LandingZone, feed: Feed, file_date: date
) -> DataFrame:
    """Read one JSON Lines delivery using the schema that Spark infers from all of its records.

    A line that is not a JSON object is kept as a row of nulls, with its raw text in ``damaged_line``.
    Source fields whose names collide with that column or ``file_date`` are prefixed with an underscore.
    """
    reader = zone.spark.read.options(
        **STRICT_JSON_OPTIONS, mode="DROPMALFORMED", lineSep="\n"
    )
    schema = reader.json(zone.path(feed, file_date)).schema
    parsed_df = zone.read_lines(feed, file_date).withColumn(
        "_record", parse_object(SOURCE_LINE, schema)
    )
    metadata = {
        CORRUPT_RECORD_COLUMN: F.when(F.isnull("_record"), F.col(SOURCE_LINE)),
        FILE_DATE: F.col(FILE_DATE),
    }
    data_df = parsed_df.select("_record.*")
    names = [
        get_unused_column_name(data_df, col.lower()) if col.lower() in metadata else col
        for col in data_df.columns
    ]
    return parsed_df.select("_record.*", *metadata.values()).toDF(*names, *metadata)
