"""Betting market jobs: implied probabilities, line movement and model benchmarking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from formcast.operators import evaluation, feed, market
from formcast.operators.feature_stats import describe_feature
from formcast.operators.games import completed_games, deduplicate_games
from formcast.plans.inputs import InputTables
from formcast.schema import GAME_KEYS, LIVE_BUNDLE


def market_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each game's spread and odds, and derive implied probabilities with and without the bookmaker margin."""
    games = market.with_market_features(InputTables(spark, data_dir).schedules)
    return deduplicate_games(
        games.select(*GAME_KEYS, *market.MARKET_FEATURES, "fair_home_prob")
    )


def market_diff_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the training set's `market_prob_diff` feature; a high share of zeros indicates missing odds."""
    games = market.with_market_features(
        completed_games(InputTables(spark, data_dir).schedules)
    )
    return describe_feature(games, "market_prob_diff")


def line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each game's line history from the change feed, with a validity interval per version."""
    return feed.line_versions(InputTables(spark, data_dir).schedule_updates)


def closing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each game's opening and last pre-kickoff probability, avoiding leakage from in-game odds."""
    data = InputTables(spark, data_dir)
    return feed.closing_lines(data.schedules, data.schedule_updates)


def model_vs_market(
    spark: SparkSession, data_dir: str, *, bundle: str = LIVE_BUNDLE
) -> DataFrame:
    """Compare the accuracy of model and no-vig market probabilities per league and season."""
    data = InputTables(spark, data_dir)
    return evaluation.compare_with_market(data.scored_games(data.models(bundle)))


def market_edge_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    bundle: str = LIVE_BUNDLE,
    min_edges_pct: Sequence[int] = (0, 5, 10),
) -> DataFrame:
    """Backtest the returns of the model's moneyline bets per season and minimum edge threshold."""
    data = InputTables(spark, data_dir)
    return evaluation.backtest_edges(
        data.scored_games(data.models(bundle)), min_edges_pct
    )
