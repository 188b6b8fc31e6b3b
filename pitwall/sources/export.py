"""Export archived deliveries to a landing zone so they can be replayed through the loaders.

Executors write all deliveries in a single pass. Existing files are not modified.
"""

import os
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby

from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pitwall.functions.text import BYTE_ORDER_MARK
from pitwall.runtime import files
from pitwall.runtime.tasks import use_small_tasks
from pitwall.sources.feeds import FEEDS, FILE_DATE, Feed, Format
from pitwall.sources.landing import DirectoryLayout, LandingZone
from pitwall.tables.catalog import NULL_PARTITION

# JSON arrays, lossless CSV files and compressed files are not splittable, so cap their size.
RECORDS_PER_ARRAY = 25_000
RECORDS_PER_FILE = 250_000

_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def land_records(
    zone: LandingZone, feed: Feed, records: DataFrame, *, compress: bool = False
) -> None:
    """Write records to the landing zone in the feed's file format, partitioned by ``file_date``.

    If ``compress`` is set, the files are gzipped. Loaders decompress them transparently.
    """
    _require_layout_by_feed(zone)
    fields_df = feed.to_fields(records)
    if feed.format is Format.JSON_ARRAY:
        writer = (
            _build_json_arrays(fields_df)
            .write.format("text")
            .option("maxRecordsPerFile", 1)
        )
    elif feed.format is Format.JSON_LINES:
        writer = fields_df.write.format("json").option(
            "maxRecordsPerFile", RECORDS_PER_FILE
        )
    else:
        has_header = feed.format is Format.CSV_WITH_HEADER
        writer = fields_df.write.format("csv").option(
            "maxRecordsPerFile", RECORDS_PER_FILE
        )
        writer = writer.options(
            header=has_header, escape='"', lineSep="\n", **_PRESERVE_WHITESPACE_OPTIONS
        )
    if compress:
        writer = writer.options(**_FAST_GZIP_OPTIONS)
    with use_small_tasks(zone.spark):
        writer.partitionBy(FILE_DATE).mode("append").save(zone.path(feed))


def write_landing_files(
    zone: LandingZone, landing_files: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> None:
    """Write the ``content`` column of the given feeds to files, partitioned by ``feed`` and ``file_date``.

    Each CSV with a header and each JSON array needs its own file. Headerless CSV and JSON Lines
    content is concatenated to avoid creating many small files.
    """
    _require_layout_by_feed(zone)
    concat_feeds = [
        feed.name for feed in feeds if feed.format in (Format.CSV, Format.JSON_LINES)
    ]
    whole_file_feeds = [feed.name for feed in feeds if feed.name not in concat_feeds]
    content_df = landing_files.withColumn(
        "content", F.ltrim("content", F.lit(BYTE_ORDER_MARK))
    )

    def write_text(df: DataFrame, **options: int) -> None:
        writer = df.select("content", "feed", FILE_DATE).write.options(**options)
        writer.partitionBy("feed", FILE_DATE).mode("append").text(zone.root)

    spark = zone.spark
    with use_small_tasks(spark):
        if concat_feeds:
            write_text(content_df.filter(F.col("feed").isin(concat_feeds)))
        if whole_file_feeds:
            # Repartition because file creation dominates the write cost and one scan task can hold thousands of files.
            num_tasks = max(
                spark.sparkContext.defaultParallelism,
                int(spark.conf.get("spark.sql.shuffle.partitions")),
            )
            repartitioned_df = content_df.filter(
                F.col("feed").isin(whole_file_feeds)
            ).repartition(num_tasks, "file_id")
            if local_root := files.get_local_path(spark, zone.root):
                _write_to_mount(repartitioned_df, local_root)
            else:
                write_text(repartitioned_df, maxRecordsPerFile=1)


def _write_to_mount(content_df: DataFrame, root: str) -> None:
    """Write files directly from each task to a mounted filesystem.

    This bypasses Hadoop, which may spawn a process per file and moves the files on a single thread.
    Each file is written atomically, and a retried task writes the same content under the same names.
    Completed files are not rolled back if the job fails.
    """
    write_id = uuid.uuid4().hex

    def write_partition(rows: Iterator[Row]) -> None:
        context = TaskContext.get()
        for folder, folder_rows in groupby(
            rows, lambda row: os.path.join(root, row.folder)
        ):
            os.makedirs(folder, exist_ok=True)
            temp_path = os.path.join(folder, f".{write_id}-{context.taskAttemptId()}")
            for index, row in enumerate(folder_rows):
                with open(temp_path, "wb") as file:
                    file.write((row.content or b"") + b"\n")
                os.replace(
                    temp_path,
                    os.path.join(
                        folder,
                        f"part-{context.partitionId():05d}-{write_id}-{index}.txt",
                    ),
                )

    date_partition = F.coalesce(F.col(FILE_DATE).cast("string"), F.lit(NULL_PARTITION))
    partition_path = F.concat(
        F.lit("feed="), "feed", F.lit(f"/{FILE_DATE}="), date_partition
    )
    output_df = content_df.select(
        partition_path.alias("folder"), F.col("content").cast("binary")
    )
    output_df.sortWithinPartitions("folder", "content").foreachPartition(
        write_partition
    )


def _build_json_arrays(fields_df: DataFrame) -> DataFrame:
    """Build JSON array documents with one record per line.

    Records are chunked by scan position, so duplicates cannot push a document over the size limit.
    """
    record_json = F.to_json(
        F.struct(*(name for name in fields_df.columns if name != FILE_DATE))
    )
    document_id = F.expr(f"monotonically_increasing_id() DIV {RECORDS_PER_ARRAY}")
    chunked_df = fields_df.select(
        FILE_DATE, document_id.alias("document"), record_json.alias("record")
    )
    array_json = F.concat(
        F.lit("[\n"), F.array_join(F.collect_list("record"), ",\n"), F.lit("\n]")
    )
    return (
        chunked_df.groupBy(FILE_DATE, "document")
        .agg(array_json.alias("text"))
        .drop("document")
    )


def _require_layout_by_feed(zone: LandingZone) -> None:
    if zone.arrangement is not DirectoryLayout.BY_FEED:
        raise ValueError(
            "Deliveries can only be written to a landing zone that is arranged by feed."
        )
