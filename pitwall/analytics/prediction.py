"""Predict the probability of a top-ten finish with a logistic regression trained on past seasons.

The features are grid position, qualifying position, field size, and driver and team form. Form is
computed only from earlier seasons within the training period, which prevents target leakage in
both training and prediction.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.analytics.timing import with_season
from pitwall.functions.predicates import holds
from pitwall.functions.scoring import LAST_SCORING_POSITION, is_top_ten
from pitwall.operators.joins import lookup_join, disable_broadcast
from pitwall.runtime.scratch import materialize
from pitwall.sources.feeds import ENTRY_KEY

# Cap positions and field sizes at this value so that a single outlier cannot distort the fit.
MAX_FIELD_SIZE = 40
# Additive smoothing for form: this pseudocount is added to the finishes both inside and outside the top ten.
PRIOR_FINISHES = 3
REGULARISATION = 0.001
MAX_ITERATIONS = 30


def top_ten_forecast(
    latest_results: DataFrame,
    latest_qualifying: DataFrame,
    races: DataFrame,
    first_season: int,
) -> DataFrame:
    """Return the predicted top-ten ``probability`` and actual outcome for each entry from ``first_season`` onward."""
    qualifying = latest_qualifying.selectExpr(*ENTRY_KEY, "position AS qualified")
    entries = latest_results.select(
        *ENTRY_KEY, "constructor_id", "grid", holds(is_top_ten()).alias("top_ten")
    )
    entries = materialize(
        with_season(
            entries.join(disable_broadcast(qualifying), list(ENTRY_KEY), "left"), races
        )
    )
    is_training = F.col("race_year") < first_season

    features = _build_features()
    features_df = _with_context_features(entries, is_training).withColumns(features)
    features_df = materialize(
        features_df.select(*ENTRY_KEY, "race_year", "top_ten", *features)
    )
    log_odds = _fit_log_odds(features_df.filter(is_training), list(features))
    return features_df.filter(~is_training).select(
        *ENTRY_KEY, "top_ten", (1 / (1 + F.exp(-log_odds))).alias("probability")
    )


def _with_context_features(entries: DataFrame, is_training: Column) -> DataFrame:
    # Several classes can share a race, so the maximum grid position estimates field size better than the entry count.
    field_sizes = entries.groupBy("race_id").agg(F.max("grid").alias("field"))
    enriched = lookup_join(entries, field_sizes, ["race_id"], "left")
    for entrant_col, output_col in (
        ("driver_id", "driver_form"),
        ("constructor_id", "team_form"),
    ):
        enriched = lookup_join(
            enriched,
            _compute_historical_log_odds(entries, entrant_col, is_training, output_col),
            [entrant_col, "race_year"],
            "left",
        )
    return enriched


def _compute_historical_log_odds(
    entries: DataFrame, entrant_col: str, is_training: Column, output_col: str
) -> DataFrame:
    """Compute the smoothed log-odds of a top-ten finish per entrant and season from earlier training seasons."""
    season_counts = entries.groupBy(entrant_col, "race_year").agg(
        F.count_if(is_training & F.col("top_ten")).alias("inside"),
        F.count_if(is_training & ~F.col("top_ten")).alias("outside"),
    )
    history_window = (
        Window.partitionBy(entrant_col)
        .orderBy("race_year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    positives, negatives = (
        F.zeroifnull(F.sum(count_col).over(history_window)) + PRIOR_FINISHES
        for count_col in ("inside", "outside")
    )
    return season_counts.select(
        entrant_col, "race_year", F.log(positives / negatives).alias(output_col)
    )


def _build_features() -> dict[str, Column]:
    """Build non-null numeric feature expressions, imputing missing values as 0."""

    def offset_from_points_cutoff(*positions: Column) -> Column:
        imputed = F.coalesce(
            *(F.when(position > 0, position) for position in positions),
            F.lit(LAST_SCORING_POSITION)
        )
        return (F.least(imputed, F.lit(MAX_FIELD_SIZE)) - LAST_SCORING_POSITION).cast(
            "double"
        )

    grid = F.col("grid")
    qualifying_position = F.col("qualified")
    start_offset = offset_from_points_cutoff(grid, qualifying_position)
    return {
        "start": start_offset,
        "start_outside": F.greatest(start_offset, F.lit(0.0)),
        "pace": offset_from_points_cutoff(qualifying_position, grid),
        "no_grid_slot": (~holds(grid > 0)).cast("double"),
        "field": offset_from_points_cutoff(F.col("field")),
        "driver_form": F.zeroifnull("driver_form"),
        "team_form": F.zeroifnull("team_form"),
    }


def _fit_log_odds(train_df: DataFrame, feature_cols: list[str]) -> Column:
    """Fit the model and return its log-odds expression. Fall back to the smoothed base rate if a class is missing."""
    positives, negatives = train_df.agg(
        F.count_if("top_ten"), F.count_if(~F.col("top_ten"))
    ).first()
    if not positives or not negatives:
        return F.log(F.lit((positives + 1) / (negatives + 1)))
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        train_df
    )
    regression = LogisticRegression(
        regParam=REGULARISATION, maxIter=MAX_ITERATIONS, tol=1e-4
    )
    model = regression.fit(
        assembled.select("features", F.col("top_ten").cast("double").alias("label"))
    )
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients.toArray())
    )
    return sum(terms, F.lit(model.intercept))
