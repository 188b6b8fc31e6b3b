"""Driver ratings adjusted for team performance.

A result's score is modelled as the global mean plus a team effect plus a driver effect. The effects
are fitted by alternating least squares, with shrinkage toward zero to avoid overfitting small samples.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.scoring import finish_score, is_top_ten
from pitwall.operators.joins import lookup_join
from pitwall.runtime.scratch import iterate, materialize

ITERATIONS = 10
SHRINKAGE = 10


def fit_driver_ratings(
    latest_results: DataFrame,
    iterations: int = ITERATIONS,
    shrinkage: float = SHRINKAGE,
) -> DataFrame:
    """Estimate each driver's expected score in an average car, using classified results with a non-null team.

    The fit only needs the finish count and total score for each (driver, team) pair, so the results
    are scanned once and the iterations run on the much smaller aggregate.
    """
    score = F.when(is_top_ten(), finish_score()).otherwise(0)
    classified = latest_results.filter(
        "constructor_id IS NOT NULL AND position IS NOT NULL"
    )
    pair_stats = classified.groupBy("driver_id", "constructor_id")
    pair_stats = materialize(
        pair_stats.agg(F.count("*").alias("finishes"), F.sum(score).alias("score"))
    )
    global_mean = pair_stats.agg(F.sum("score") / F.sum("finishes")).first()[0] or 0.0

    def estimate_effects(entrant_col: str, with_other_effect: DataFrame) -> DataFrame:
        residual_sum = F.sum(
            F.col("score") - F.col("finishes") * (global_mean + F.col("effect"))
        )
        return with_other_effect.groupBy(entrant_col).agg(
            (residual_sum / (F.sum("finishes") + shrinkage)).alias("effect")
        )

    remaining_iterations = iter(range(iterations))

    def update_driver_effects(driver_effects: DataFrame) -> DataFrame | None:
        if next(remaining_iterations, None) is None:
            return None
        team_effects = estimate_effects(
            "constructor_id", lookup_join(pair_stats, driver_effects, ["driver_id"])
        )
        return estimate_effects(
            "driver_id", lookup_join(pair_stats, team_effects, ["constructor_id"])
        )

    initial_effects = pair_stats.select(
        "driver_id", F.lit(0.0).alias("effect")
    ).distinct()
    with_driver_effect = lookup_join(
        pair_stats, iterate(initial_effects, update_driver_effects), ["driver_id"]
    )
    return with_driver_effect.groupBy("driver_id").agg(
        F.sum("finishes").alias("finishes"),
        (F.sum("score") / F.sum("finishes")).alias("avg_score"),
        (global_mean + F.max("effect")).alias("rating"),
    )
