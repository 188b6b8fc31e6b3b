"""Corpus mixing to target token proportions by iterative proportional fitting (Deming and Stephan, 1940).

Targets are set per column, such as source, language and topic, but not for combinations of columns.
Spark sums the tokens of each observed combination (a cell). The cells' sampling rates are raked, one
column at a time, until all marginal targets are met, and each document is then sampled at its
cell's rate. Only token counts are aggregated, so a source of any size costs one row per cell.

An iteration over a few cells takes microseconds in NumPy but seconds as Spark jobs. The cells are
therefore counted first, and raked with distributed joins only if there are too many to collect to the
driver, e.g. when every web host is a source. Both paths run the same steps and produce the same rates.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.corpus import deterministic_uniform
from pitwall.operators.joins import fits_broadcast, lookup_join
from pitwall.runtime.scratch import iterate, materialize, materialize_with_metrics

MAX_COLLECTED_CELLS = 1_000_000
MAX_ITERATIONS = 2000
MAX_STALLED_ITERATIONS = 20
TOLERANCE = 1e-9

_MAX_PRODUCT = 1e100


@dataclass(frozen=True)
class Margin:
    """Target token distribution over the values of a column. Null is treated as a regular value.

    Targets are proportional to ``weights``, and unlisted values get zero weight. Without weights, they follow
    the current proportions raised to ``exponent``: 1 preserves the distribution and 0 makes it uniform.
    """

    column: str
    weights: Mapping[object, float] | None = None
    exponent: float = 1.0

    def wanted(self, values: Sequence, available: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return available**self.exponent
        return np.array([self.weights.get(value, 0) for value in values], float)


@dataclass(frozen=True)
class Mixture:
    """A fitted data mixture.

    ``rates`` holds the expected number of copies per document for each cell. ``margins`` holds the
    ``available``, ``target`` and ``expected`` token counts per ``column`` and ``value``; the last two
    differ only if the targets conflict.
    """

    columns: Sequence[str]
    rates: DataFrame
    margins: DataFrame

    def draw(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Add each document's sampling ``rate`` and its number of ``copies``, the stochastically rounded rate.

        Rounding uses a hash of ``doc_id``, or of ``text`` when the id is null, so sampling is
        deterministic across runs and duplicate rows get the same result. Cells not seen during
        fitting have rate 0.
        """
        docs_with_rates = lookup_join(
            docs.drop("rate"), self.rates, self.columns, "left", match_nulls=True
        )
        fallback_keys = (
            [F.when(F.isnull("doc_id"), F.col("text"))]
            if "text" in docs.columns
            else []
        )
        rate = F.coalesce("rate", F.lit(0.0))
        copies = F.floor(rate) + (
            deterministic_uniform(seed, F.lit("mixture"), "doc_id", *fallback_keys)
            < rate % 1
        ).cast("int")
        return docs_with_rates.withColumns({"rate": rate, "copies": copies.cast("int")})

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return the mixed corpus: the output of :meth:`draw` exploded to one row per ``copy``, numbered from 1."""
        sampled = self.draw(docs, seed).filter("copies > 0")
        return sampled.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))


def fit_mixture(
    docs: DataFrame,
    margins: Sequence[Margin],
    size: float,
    max_copies: float = 1.0,
    *,
    tolerance: float = TOLERANCE,
    max_fetched_cells: int = MAX_COLLECTED_CELLS,
) -> Mixture:
    """Fit a mixture with ``size`` times the ``tokens`` of ``docs``, capping sampling rates at ``max_copies``.

    A value with too few tokens for its target is used in full, and the shortfall is redistributed
    proportionally. Null or negative ``tokens`` count as 0, and duplicate rows are all counted. Raking
    stops when the marginal error is within ``tolerance``, as a fraction of all tokens, or stops improving.
    Any number of cells is supported; at most ``max_fetched_cells`` are collected to the driver.
    """
    tokens = F.sum(F.greatest("tokens", F.lit(0))).cast("double").alias("tokens")
    summed = docs.groupBy(*(margin.column for margin in margins)).agg(tokens)
    cells, metrics = materialize_with_metrics(summed, cells=F.count("*"))
    fit = _fit_in_memory if metrics["cells"] <= max_fetched_cells else _fit_distributed
    return fit(cells, margins, size, max_copies, tolerance)


def _fit_in_memory(
    summed: DataFrame,
    margins: Sequence[Margin],
    size: float,
    max_copies: float,
    tolerance: float,
) -> Mixture:
    spark = summed.sparkSession
    columns = [margin.column for margin in margins]
    cells = summed.toArrow().sort_by([(column, "ascending") for column in columns])
    tokens = cells["tokens"].to_numpy()
    encoded = [
        cells[column].combine_chunks().dictionary_encode(null_encoding="encode")
        for column in columns
    ]
    codes = [column.indices.to_numpy() for column in encoded]
    values = [column.dictionary.to_pylist() for column in encoded]
    available = [np.bincount(code, tokens) for code in codes]
    margin_weights = [
        margin.wanted(*distribution)
        for margin, *distribution in zip(margins, values, available)
    ]

    # A cell excluded by one margin cannot contribute to the other margins either.
    usable = (
        max_copies
        * tokens
        * np.all(
            [weights[code] > 0 for weights, code in zip(margin_weights, codes)], axis=0
        )
    )
    total = min(size * tokens.sum(), usable.sum())
    targets = [
        allocate_with_caps(total, weights, np.bincount(code, usable))
        for weights, code in zip(margin_weights, codes)
    ]
    rates = rake(tokens, codes, targets, max_copies, tolerance)

    rates_table = cells.select(columns).append_column(
        "rate", pa.array(rates, pa.float64())
    )
    rates_df = spark.createDataFrame(rates_table)
    report = [
        (column, None if value is None else str(value), *map(float, metrics))
        for column, code, column_values, available_tokens, target in zip(
            columns, codes, values, available, targets
        )
        for value, *metrics in zip(
            column_values, available_tokens, target, np.bincount(code, tokens * rates)
        )
    ]
    return Mixture(
        columns,
        (
            F.broadcast(rates_df)
            if fits_broadcast(spark, rates_table.nbytes)
            else rates_df
        ),
        spark.createDataFrame(
            report,
            "column STRING, value STRING, available DOUBLE, target DOUBLE, expected DOUBLE",
        ),
    )


def allocate_with_caps(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess over ``caps``."""
    is_capped = (caps <= 0) | (weights <= 0)
    while not is_capped.all():
        allocations = np.where(
            is_capped,
            caps,
            (total - caps[is_capped].sum()) * weights / weights[~is_capped].sum(),
        )
        if (allocations <= caps).all():
            return allocations
        is_capped |= allocations > caps
    return caps


def rake(
    tokens: np.ndarray,
    codes: Sequence[np.ndarray],
    targets: Sequence[np.ndarray],
    max_rate: float,
    tolerance: float = TOLERANCE,
) -> np.ndarray:
    """Fit per-cell sampling rates to the targets. Each is a product of one factor per margin, capped at ``max_rate``."""
    products, errors = np.ones(len(tokens)), []
    while not _has_converged(errors, tolerance * tokens.sum()):
        errors.append(0.0)
        for code, target in zip(codes, targets):
            expected = np.bincount(code, tokens * np.minimum(products, max_rate))
            errors[-1] += np.abs(expected - target).sum()
            factors = np.divide(
                target, expected, out=np.zeros(len(target)), where=expected > 0
            )
            products = np.minimum(products * factors[code], _MAX_PRODUCT)
    return np.minimum(products, max_rate)


def _has_converged(errors: Sequence[float], abs_tolerance: float) -> bool:
    """Check the stopping criteria against the error history. With conflicting targets, the error plateaus above zero."""
    recent_errors = errors[-MAX_STALLED_ITERATIONS:]
    is_stalled = (
        len(recent_errors) == MAX_STALLED_ITERATIONS
        and max(recent_errors) - min(recent_errors) <= abs_tolerance
    )
    return bool(errors) and (
        errors[-1] <= abs_tolerance or is_stalled or len(errors) >= MAX_ITERATIONS
    )


def _fit_distributed(
    summed: DataFrame,
    margins: Sequence[Margin],
    size: float,
    max_copies: float,
    tolerance: float,
) -> Mixture:
    """Fit the mixture in Spark, collecting only grand totals. Skewed keys are pre-aggregated before each shuffle."""
    columns = [margin.column for margin in margins]
    keys = [f"key_{index}" for index in range(len(margins))]
    cells = summed.toDF(*keys, "tokens")
    margin_weights = {
        key: materialize(_compute_margin_weights(cells, key, margin))
        for key, margin in zip(keys, margins)
    }

    cells = cells.withColumn("usable", max_copies * F.col("tokens"))
    for key, weights in margin_weights.items():
        cells = _join_margin_metrics(cells, weights.select(key, "weight"))
        cells = cells.withColumn("usable", F.expr("IF(weight > 0, usable, 0)")).drop(
            "weight"
        )
    cells, grand_totals = materialize_with_metrics(
        cells, tokens=F.sum("tokens"), usable=F.sum("usable")
    )
    total = min(size * grand_totals["tokens"], grand_totals["usable"])
    targets = {
        key: _with_target_tokens(
            _join_margin_metrics(
                weights, _sum_by_key(cells, key, usable=F.col("usable"))
            ),
            total,
        )
        for key, weights in margin_weights.items()
    }

    rate = F.least("product", F.lit(float(max_copies)))
    errors = []

    def compute_marginals(raked: DataFrame, key: str) -> DataFrame:
        return _join_margin_metrics(
            targets[key], _sum_by_key(raked, key, expected=F.col("tokens") * rate)
        )

    def run_iteration(raked: DataFrame) -> DataFrame | None:
        if _has_converged(errors, tolerance * grand_totals["tokens"]):
            return None
        errors.append(0.0)
        for key in keys:
            marginals, metrics = materialize_with_metrics(
                compute_marginals(raked, key),
                error=F.expr("sum(abs(expected - target))"),
            )
            errors[-1] += metrics["error"]
            raked = _join_margin_metrics(
                raked,
                marginals.selectExpr(
                    key, "zeroifnull(try_divide(target, expected)) AS factor"
                ),
            )
            raked = raked.withColumn(
                "product", F.least(F.expr("product * factor"), F.lit(_MAX_PRODUCT))
            ).drop("factor")
        return raked

    raked = iterate(
        cells.select(*keys, "tokens", F.lit(1.0).alias("product")), run_iteration
    )
    metric_cols = ("available", "target", "expected")
    reports = (
        compute_marginals(raked, key).select(
            F.lit(column).alias("column"),
            F.col(key).cast("string").alias("value"),
            *metric_cols,
        )
        for key, column in zip(keys, columns)
    )
    return Mixture(
        columns,
        raked.select(*keys, rate).toDF(*columns, "rate"),
        reduce(DataFrame.union, reports),
    )


def _compute_margin_weights(cells: DataFrame, key: str, margin: Margin) -> DataFrame:
    """Return the ``available`` token count and target ``weight`` for each value of a margin."""
    marginals = _sum_by_key(cells, key, available=F.col("tokens"))
    if margin.weights is None:
        return marginals.withColumn("weight", F.pow("available", margin.exponent))
    weight_rows = [(value, float(weight)) for value, weight in margin.weights.items()]
    weights = cells.sparkSession.createDataFrame(
        weight_rows, marginals.toDF(key, "weight").schema
    )
    return _join_margin_metrics(marginals, weights).fillna({"weight": 0.0})


def _with_target_tokens(marginals: DataFrame, total: float) -> DataFrame:
    """Add ``target`` as in :func:`allocate_with_caps`, raising the tokens per unit weight until no more values are capped."""
    marginals = materialize(marginals)
    tokens_per_weight = 0.0
    capped_count = -1
    while True:
        is_capped = F.col("usable") <= tokens_per_weight * F.col("weight")
        metrics = marginals.agg(
            F.count_if(is_capped).alias("short"),
            F.sum(F.when(is_capped, F.col("usable")).otherwise(0.0)).alias("given"),
            F.sum(F.when(~is_capped, F.col("weight"))).alias("weight"),
        ).first()
        if metrics["short"] <= capped_count or not metrics["weight"]:
            return marginals.withColumn(
                "target", F.least("usable", tokens_per_weight * F.col("weight"))
            )
        tokens_per_weight = (total - metrics["given"]) / metrics["weight"]
        capped_count = metrics["short"]


def _sum_by_key(cells: DataFrame, key: str, **metrics: Column) -> DataFrame:
    return cells.groupBy(key).agg(
        *(F.sum(metric).alias(name) for name, metric in metrics.items())
    )


def _join_margin_metrics(df: DataFrame, margin_metrics: DataFrame) -> DataFrame:
    return lookup_join(
        df, margin_metrics, margin_metrics.columns[:1], "left", match_nulls=True
    )
