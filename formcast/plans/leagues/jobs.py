"""Jobs that rank and rate teams without a trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formcast.operators import ratings, standings
from formcast.plans.inputs import InputTables


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by regular-season record per league and season, with strength of schedule."""
    return standings.league_standings(InputTables(spark, data_dir).schedules)


def playoff_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' seeding and playoff experience from earlier seasons for each playoff game."""
    return standings.playoff_features(InputTables(spark, data_dir).schedules)


def league_form_table(
    spark: SparkSession, data_dir: str, *, mean: str = "w8_yards"
) -> DataFrame:
    """Rank teams every week by recent form within their league, so that leagues can be compared."""
    return standings.form_table(InputTables(spark, data_dir).team_stats, mean)


def home_advantage_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate home wins and margins by season, division game status and rest, with all subtotals."""
    return standings.home_advantage(InputTables(spark, data_dir).schedules)


def elo_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly Elo ratings from game results only, as a baseline for trained models."""
    return ratings.elo_ratings(InputTables(spark, data_dir).schedules)


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each team per season by its scoring margins, adjusted for opponent strength."""
    return ratings.margin_ratings(InputTables(spark, data_dir).schedules)
