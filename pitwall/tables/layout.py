"""Partition layouts that map table rows to partition directories."""

import json
import math
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.predicates import any_of, is_in_null_safe, quoted

Partition = tuple
"""The values of a table's partition columns, in column order."""

BLOCK_ROWS_SETTING = "spark.pitwall.rowsPerBlock"
DEFAULT_BLOCK_ROWS = 50_000
# The driver commits, lists and registers partitions serially. Beyond this count, prefer larger blocks to more blocks.
TARGET_BLOCK_COUNT = 96
MAX_BLOCK_ROWS = 2_000_000
MIN_BLOCKS = 2
MAX_BLOCKS = 65_536
# Use many more shuffle partitions than table partitions, so that few table partitions hash to the same one.
SHUFFLE_PARTITIONS_PER_BLOCK = 4
MIN_SHUFFLE_PARTITIONS = 200


@dataclass(frozen=True)
class Blocks:
    """Partition by ranges of ``width`` consecutive ids, wrapping around after ``count`` partitions.

    Partitioning by id would create millions of directories, and hashing the id would make every
    delivery touch all partitions. Ids are assigned over time, so ranges co-locate a delivery's races
    while keeping the partition count bounded for any set of ids.

    ``oversized`` holds (block, subpartition count) pairs for skewed blocks, such as that of a very
    large race. These blocks are subpartitioned by a hash of the ``split_by`` column.
    """

    column: str
    count: int = 4096
    width: int = 65_536
    split_by: str | None = None
    oversized: tuple[tuple[int, int], ...] = ()

    @classmethod
    def fitted_to(
        cls, df: DataFrame, column: str, split_by: str | None = None
    ) -> "Blocks":
        """Size blocks to cover the ids roughly once, with about ``spark.pitwall.rowsPerBlock`` rows each.

        This is the number of rows rewritten when a single row changes. With ``split_by``, ideally
        another key column of the table, skewed blocks are split to meet the same target. If the
        setting is absent, the blocks of a large table hold up to two million rows.
        """
        stats = df.agg(
            F.count("*").alias("total"), F.approx_count_distinct(column).alias("ids")
        ).first()
        default_rows = min(
            max(DEFAULT_BLOCK_ROWS, math.ceil(stats["total"] / TARGET_BLOCK_COUNT)),
            MAX_BLOCK_ROWS,
        )
        configured_rows = int(
            df.sparkSession.conf.get(BLOCK_ROWS_SETTING, str(default_rows))
        )
        target_rows = max(configured_rows, math.ceil(stats["total"] / MAX_BLOCKS))
        block_count = max(math.ceil(stats["total"] / target_rows), MIN_BLOCKS)
        blocks = cls(
            column, block_count, max(math.ceil(stats["ids"] / block_count), 1), split_by
        )
        if split_by is None or stats["total"] <= target_rows:
            return blocks
        splits_df = df.groupBy(blocks.number()).agg(
            F.round(F.count("*") / target_rows).cast("int").alias("parts")
        )
        return replace(
            blocks,
            oversized=tuple(
                sorted(map(tuple, splits_df.dropna().filter("parts > 1").collect()))
            ),
        )

    @property
    def name(self) -> str:
        """The partition column name. It encodes count and width, so a table cannot be opened with different ones."""
        return f"{self.column}_block_{self.count}x{self.width}"

    @property
    def inputs(self) -> set[str]:
        return {self.column}

    def number(self) -> Column:
        return F.expr(
            f"CAST(pmod({quoted(self.column)} DIV {self.width}, {self.count}) AS INT)"
        )


@dataclass(frozen=True)
class _BlockSubpartitions:
    """The hash subpartition level added when some blocks are oversized."""

    blocks: Blocks

    @property
    def name(self) -> str:
        return f"{self.blocks.split_by}_part_{crc32(json.dumps(self.blocks.oversized).encode()):08x}"

    @property
    def inputs(self) -> set[str]:
        return {self.blocks.column, self.blocks.split_by}

    def number(self) -> Column:
        oversized = dict(self.blocks.oversized)
        split_counts_json = json.dumps(
            [oversized.get(block, 1) for block in range(self.blocks.count)]
        )
        split_count = F.get(
            F.from_json(F.lit(split_counts_json), "ARRAY<INT>"), self.blocks.number()
        )
        return F.pmod(F.hash(quoted(self.blocks.split_by)), split_count)


class Layout:
    """A table's partitioning by data columns and blocks. Block columns are added on write and dropped on read."""

    def __init__(
        self,
        partition_by: Sequence[str | Blocks] = (),
        available_columns: Collection[str] | None = None,
    ):
        self.parts = tuple(partition_by)
        self.blocks = [part for part in self.parts if isinstance(part, Blocks)]
        levels = [
            *self.parts,
            *(
                _BlockSubpartitions(blocks)
                for blocks in self.blocks
                if blocks.oversized
            ),
        ]
        if available_columns is not None:
            levels = [
                level
                for level in levels
                if ({level} if isinstance(level, str) else level.inputs)
                <= set(available_columns)
            ]
        self._derived = [level for level in levels if not isinstance(level, str)]
        self.columns = [
            level if isinstance(level, str) else level.name for level in levels
        ]
        self.hidden = [level.name for level in self._derived]

    def fixed_by(self, keys: Sequence[str]) -> "Layout":
        """Return the subset of the layout that can be derived from the given columns alone."""
        return Layout(self.parts, keys)

    def ids_among(self, keys: Sequence[str]) -> list[str]:
        """Return the key columns used for block partitioning."""
        return [blocks.column for blocks in self.blocks if blocks.column in keys]

    def with_blocks(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumns({level.name: level.number() for level in self._derived})
            if self._derived
            else df
        )

    def regrouped(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid small files, splitting skewed partitions across tasks."""
        if not self.columns:
            return df
        num_partitions = SHUFFLE_PARTITIONS_PER_BLOCK * math.prod(
            blocks.count for blocks in self.blocks
        )
        rebalanced_df = self.with_blocks(df).hint(
            "rebalance", max(num_partitions, MIN_SHUFFLE_PARTITIONS), *self.columns
        )
        return rebalanced_df.drop(*self.hidden)

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partitions of ``df``. Only one row per partition is collected."""
        return set(
            map(tuple, self.with_blocks(df).select(*self.columns).distinct().collect())
        )

    def distinct_partitions(self) -> Column:
        """Return an aggregate that collects distinct partitions. The input must have all partition columns."""
        return F.collect_set(F.struct(*map(quoted, self.columns)))

    def selects(self, partitions: Collection[Partition]) -> Column:
        """Build a predicate that matches the given partitions, using literals to enable partition pruning."""
        if not self.columns:
            return F.lit(bool(partitions))
        return _build_partition_filter(self.columns, partitions)


def _build_partition_filter(
    columns: Sequence[str], partitions: Collection[Partition]
) -> Column:
    """Build one OR branch per distinct set of subpartitions, since every branch is evaluated for every partition."""
    outer_column, *inner_columns = columns
    if not inner_columns:
        return is_in_null_safe(outer_column, (value for (value,) in partitions))
    children_by_value = defaultdict(set)
    values_by_children = defaultdict(list)
    for value, *rest in partitions:
        children_by_value[value].add(tuple(rest))
    for value, children in children_by_value.items():
        values_by_children[frozenset(children)].append(value)
    return any_of(
        [
            is_in_null_safe(outer_column, values)
            & _build_partition_filter(inner_columns, children)
            for children, values in values_by_children.items()
        ]
    )
