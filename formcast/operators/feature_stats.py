"""Statistics of model features, which are read from the packed `features` column."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formcast.functions.numbers import COMPARISON_DECIMALS, round_for_comparison
from formcast.operators.ordering import with_running_totals
from formcast.operators.splits import TRAIN, VAL
from formcast.packing import (
    FEATURES_COL,
    constant_array,
    name_at_index,
    get_packed_names,
    with_packed_column,
)
from formcast.schema import LABEL_COL
from formcast.session import (
    materialize,
    materialize_wide,
    settings_changed,
    get_shuffle_partitions,
)
from formcast.sources.tables import create_summary_table

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# A KLL sketch of this size has a rank error below 0.0004, with 99% confidence.
SKETCH_SIZE = 8192

# Number of quantiles used to compare distributions. This adds at most 0.002 of error to a distance.
DRIFT_POINTS = 500

# A full sketch takes about 200 kB.
_MAX_SKETCHES_IN_MEMORY = 2048
_PARTITIONS_PER_SKETCH = 32


def feature_scales(games: DataFrame) -> DataFrame:
    """Compute each feature's population standard deviation as `scale`, using 1 for constant features."""
    moments = _explode_features(games).groupBy("slot")
    moments = moments.agg(
        F.count("*").alias("n_train"),
        F.when(_varies("value"), F.stddev_pop("value")).alias("scale"),
    )
    scales = _join_feature_names(games, moments).withColumn(
        "is_constant", F.col("scale").isNull()
    )
    return scales.fillna({"n_train": 0, "scale": 1.0})


def fit_scales(games: DataFrame) -> dict[str, float]:
    """Return the `feature_scales` keyed by name, computed in one pass without exploding the features."""
    names = get_packed_names(games)
    if games.isEmpty():
        return dict.fromkeys(names, 1.0)
    summary = Summarizer.metrics("count", "variance", "min", "max").summary(
        array_to_vector(FEATURES_COL)
    )
    n_games, *vectors = games.agg(summary).first()[0]
    variance, min_values, max_values = (vector.toArray() for vector in vectors)
    scales = np.sqrt(variance * (n_games - 1) / n_games)
    return dict(
        zip(
            names,
            np.where((min_values < max_values) & (scales > 0), scales, 1.0).tolist(),
        )
    )


def scale_features(games: DataFrame, scales: Mapping[str, float]) -> DataFrame:
    """Divide every feature by its scale, without centring."""
    names = get_packed_names(games)
    divisors = constant_array(scales[name] for name in names)
    return with_packed_column(
        games,
        FEATURES_COL,
        F.zip_with(FEATURES_COL, divisors, lambda value, scale: value / scale),
        names,
    )


def label_correlations(games: DataFrame) -> DataFrame:
    """Compute each feature's Pearson correlation with `home_win`, or null if either is constant."""
    correlation = F.try_divide(
        F.covar_pop("value", LABEL_COL), F.stddev_pop("value") * F.stddev_pop(LABEL_COL)
    )
    clamped = F.when(F.abs(correlation) > 1, F.signum(correlation)).otherwise(
        correlation
    )
    by_feature = _explode_features(games, LABEL_COL).groupBy("slot")
    moments = by_feature.agg(
        F.count_if(F.col("value") != 0).alias("n_nonzero"),
        F.when(_varies("value") & _varies(LABEL_COL), clamped).alias("correlation"),
    )
    return _join_feature_names(games, moments).fillna({"n_nonzero": 0}).drop("slot")


def find_correlated_pairs(games: DataFrame, threshold: float) -> DataFrame:
    """Return the feature pairs whose absolute correlation is at least `threshold`.

    MLlib accumulates one Gram matrix per task, so only feature-by-feature matrices leave the executors.
    It treats a very small variance as zero, so the features are scaled first.
    """
    names, pairs = get_packed_names(games), []
    games = materialize(games.select(FEATURES_COL))
    if len(games.take(2)) == 2:
        vectors = scale_features(games, fit_scales(games)).select(
            array_to_vector(FEATURES_COL).alias("vector")
        )
        corr_matrix = Correlation.corr(vectors, "vector").first()[0].toArray()
        is_correlated = np.triu(
            np.abs(corr_matrix.round(COMPARISON_DECIMALS)) >= threshold, k=1
        )
        pairs = [
            (*sorted((names[i], names[j])), float(corr_matrix[i, j]))
            for i, j in np.argwhere(is_correlated)
        ]
    return create_summary_table(
        games.sparkSession,
        pairs,
        "feature_a string, feature_b string, correlation double",
    )


def feature_profile(games: DataFrame) -> DataFrame:
    """Profile each feature per season: exact count, range and fraction of zeros, plus approximate quartiles."""
    profiles = _sketch_features(
        games,
        "season",
        F.count("*").alias("n_games"),
        F.min("value").alias("min_value"),
        _sketched_quantiles(list(QUARTILES.values())).alias("quartiles"),
        F.max("value").alias("max_value"),
        zero_share(F.col("value")).alias("zero_share"),
    )
    quartiles = [F.col("quartiles")[i].alias(name) for i, name in enumerate(QUARTILES)]
    feature = name_at_index(get_packed_names(games), F.col("slot")).alias("feature")
    return profiles.select(
        "season", feature, "n_games", "min_value", *quartiles, "max_value", "zero_share"
    )


def feature_drift(games: DataFrame) -> DataFrame:
    """Compute each feature's Kolmogorov-Smirnov distance between splits (within 0.005) and per-split zero shares.

    Values are rounded with `round_for_comparison`. Each split is reduced to evenly spaced quantiles
    in one pass, so the games are never sorted by value.
    """
    probabilities = [(i + 0.5) / DRIFT_POINTS for i in range(DRIFT_POINTS)]
    zero_fraction = zero_share(
        F.rint(F.col("value") * 10**COMPARISON_DECIMALS)
    ).alias("zeros")
    summaries = _sketch_features(
        games,
        "split",
        _sketched_quantiles(probabilities).alias("points"),
        zero_fraction,
    )
    quantiles = summaries.select(
        "slot", "split", "zeros", F.explode_outer("points").alias("value")
    )
    cumulative_window = Window.partitionBy("slot").orderBy(
        round_for_comparison(F.col("value"))
    )
    cdf_diffs = quantiles.withColumn(
        "gap",
        F.sum(F.when(F.col("split") == TRAIN, 1).otherwise(-1)).over(cumulative_window),
    )
    drift = cdf_diffs.groupBy("slot").agg(
        F.when(
            F.count("*") == 2 * DRIFT_POINTS, F.max(F.abs("gap")) / DRIFT_POINTS
        ).alias("distance"),
        *[
            F.max(F.when(F.col("split") == name, F.col("zeros"))).alias(
                f"{name}_zero_share"
            )
            for name in (TRAIN, VAL)
        ],
    )
    return _join_feature_names(games, drift).drop("slot")


def zero_share(value: Column) -> Column:
    """Return the fraction of all rows in which `value` equals 0."""
    return F.avg(value.eqNullSafe(0).cast("double"))


def describe_feature(games: DataFrame, column: str) -> DataFrame:
    """Return one row with the count, mean, sample standard deviation, range, exact quartiles and fraction of zeros.

    Spark's exact `percentile` collects all distinct values in one task. To avoid that, running counts
    give the sorted positions each distinct value covers, and the quartiles are looked up by position.
    """
    value_counts = games.groupBy(F.col(column).alias("value")).agg(
        F.count("*").alias("n"), F.sum(column).alias("sum")
    )
    running_totals = with_running_totals(
        value_counts.dropna(), (), ["value"], ["n", "sum"]
    )
    value = F.col("value")
    n = F.col("n")
    total_count = F.sum("n")

    def value_at(position: Column) -> Column:
        return F.max(F.when(F.col("n_before") <= position, value))

    def interpolate_quantile(probability: float) -> Column:
        position = probability * (F.col("n_total") - 1)
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    sum_squared_deviations = F.sum(
        n * F.pow(value - F.col("sum_total") / F.col("n_total"), 2)
    )
    return running_totals.agg(
        F.coalesce(total_count, F.lit(0)).alias("n_games"),
        (F.sum("sum") / total_count).alias("mean_value"),
        F.sqrt(F.try_divide(sum_squared_deviations, total_count - 1)).alias(
            "stddev_value"
        ),
        F.min(value).alias("min_value"),
        *[
            interpolate_quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ],
        F.max(value).alias("max_value"),
        (F.sum(F.when(value == 0, n).otherwise(0)) / total_count).alias("zero_share"),
    )


def _explode_features(games: DataFrame, *kept: str) -> DataFrame:
    """Explode the packed features to one row per game and feature.

    With a plain `posexplode`, Spark would add a size filter and recompute the array to evaluate it.
    """
    return games.select(*kept, F.posexplode_outer(FEATURES_COL).alias("slot", "value"))


def _join_feature_names(games: DataFrame, stats_by_slot: DataFrame) -> DataFrame:
    """Add feature names to `stats_by_slot`, keeping a row for every feature even if there are no games."""
    names = [(name, slot) for slot, name in enumerate(get_packed_names(games))]
    features = create_summary_table(
        games.sparkSession, names, "feature string, slot int"
    )
    return features.join(stats_by_slot, "slot", "left").select(
        "feature", *stats_by_slot.columns
    )


def _varies(column: str) -> Column:
    return F.min(column) < F.max(column)


def _sketch_features(
    games: DataFrame, group_col: str, *aggregates: Column
) -> DataFrame:
    """Aggregate per group and feature, with all of a task's sketches held in memory.

    By default Spark falls back to sort-based aggregation after 128 sketches. A sketch only compresses
    its input beyond tens of thousands of values, so partitions are also coalesced into fewer tasks. The
    games are materialized first; otherwise each of those tasks would also run many of the upstream sorts.
    """
    spark = games.sparkSession
    games = materialize_wide(games.select(group_col, FEATURES_COL))
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        get_shuffle_partitions(spark) // _PARTITIONS_PER_SKETCH,
    )
    with settings_changed(
        spark,
        {
            "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
                _MAX_SKETCHES_IN_MEMORY
            )
        },
    ):
        return materialize(
            _explode_features(games.coalesce(n_tasks), group_col)
            .groupBy(group_col, "slot")
            .agg(*aggregates)
        )


def _sketched_quantiles(probabilities: list[float]) -> Column:
    return F.kll_sketch_get_quantile_double(
        F.kll_sketch_agg_double("value", SKETCH_SIZE), constant_array(probabilities)
    )
