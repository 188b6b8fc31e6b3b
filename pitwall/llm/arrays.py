"""Additional array expressions composed from built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 256


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a cumulative aggregate, such as a running sum or maximum, over non-negative integers.

    Appending to an array copies it, so long arrays are scanned in blocks, each initialised
    with the aggregate of the preceding blocks.
    """

    def append_running_total(acc: Column, value: Column) -> Column:
        return F.array_append(acc, combine(F.element_at(acc, -1), value))

    def scan_from(block: Column, initial: Column) -> Column:
        return F.aggregate(block, F.array(initial), append_running_total)

    def scan_blocks(blocks: Column) -> Column:
        block_totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, F.lit(0), lambda acc, x: combine(acc, x)),
        )
        return F.flatten(
            F.zip_with(
                blocks,
                F.slice(scan_from(block_totals, F.lit(0)), 1, F.size(blocks)),
                lambda block, initial: F.slice(
                    scan_from(block, initial), 2, _BLOCK_SIZE
                ),
            )
        )

    def split_into_blocks(array: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(array) + 1, F.lit(_BLOCK_SIZE))
        return F.transform(starts, lambda start: F.slice(array, start, _BLOCK_SIZE))

    return bind_once(bind_once(values, split_into_blocks), scan_blocks)
