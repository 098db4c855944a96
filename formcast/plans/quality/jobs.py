"""Jobs that validate input data before it is used for training or forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formcast.models.store import check_bundles
from formcast.operators import quality
from formcast.operators.brackets import check_brackets
from formcast.plans.inputs import InputTables
from formcast.schema import CURRENT_SEASON


def validate_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List schedule issues that would silently drop, duplicate or corrupt training games."""
    return quality.find_schedule_problems(InputTables(spark, data_dir).schedules)


def metric_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each metric's completeness and validity per season, before averaging."""
    return quality.profile_metrics(InputTables(spark, data_dir).team_stats)


def reconcile_stats_with_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed games with missing team statistics, and statistics with no matching completed game."""
    data = InputTables(spark, data_dir)
    return quality.find_unreconciled_team_weeks(data.schedules, data.team_stats)


def validate_brackets(
    spark: SparkSession, data_dir: str, *, season: int = CURRENT_SEASON
) -> DataFrame:
    """Check whether each bracket can be forecast, and list entrants missing from the snapshot."""
    data = InputTables(spark, data_dir)
    return check_brackets(data.brackets, data.snapshot_teams(season))


def validate_model_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which stored bundles can be loaded, and report the components present in invalid ones."""
    data = InputTables(spark, data_dir)
    return check_bundles(data.model_terms, data.bundle_features)
