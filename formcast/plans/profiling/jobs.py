"""Jobs that profile features and requests to guide modelling and precomputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from formcast.operators import feature_stats
from formcast.operators.demand import estimate_weekly_demand
from formcast.operators.form import window_errors
from formcast.operators.training_set import build_training_matrix
from formcast.plans.inputs import InputTables


def approx_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every feature per season in one pass, with approximate quartiles."""
    data = InputTables(spark, data_dir)
    return feature_stats.feature_profile(
        build_training_matrix(data.schedules, data.team_stats)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training and holdout sets."""
    return feature_stats.feature_drift(InputTables(spark, data_dir).split_matrix())


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen features by their correlation with the home-win label in the 'train' split."""
    return feature_stats.label_correlations(InputTables(spark, data_dir).train_matrix())


def redundant_features(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.95
) -> DataFrame:
    """Find highly correlated feature pairs in the 'train' split."""
    return feature_stats.find_correlated_pairs(
        InputTables(spark, data_dir).train_matrix(), threshold
    )


def window_length_sweep(
    spark: SparkSession, data_dir: str, *, windows: Sequence[int] = (1, 3, 5, 8, 12)
) -> DataFrame:
    """Evaluate how well each rolling window length predicts a team's next value of each metric."""
    return window_errors(InputTables(spark, data_dir).team_stats, windows)


def approx_matchup_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and cumulative distinct counts of requested pairings and teams."""
    return estimate_weekly_demand(InputTables(spark, data_dir).matchups)
