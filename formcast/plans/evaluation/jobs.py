"""Jobs that evaluate stored model bundles on historical games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.models.bundle import with_calibrated_prob
from formcast.models.store import (
    load_model_bundle,
    load_complete_bundles,
    save_model_bundle,
)
from formcast.operators import evaluation
from formcast.operators.brackets import champion_odds
from formcast.operators.matchups import with_serving_features
from formcast.operators.training_set import GAME_FEATURES, assemble_game_features
from formcast.packing import FEATURES_COL
from formcast.plans.inputs import InputTables
from formcast.schema import GAME_KEYS, LABEL_COL, LIVE_BUNDLE
from formcast.session import resolve_output_dir


def score_past_games(
    spark: SparkSession,
    data_dir: str,
    *,
    bundle: str = LIVE_BUNDLE,
    out_dir: str | None = None,
) -> DataFrame:
    """Export a bundle, reload it, and score every training game with the reloaded copy."""
    data = InputTables(spark, data_dir)
    path = f"{resolve_output_dir(spark, 'score_past_games', out_dir)}/exported_bundle"
    save_model_bundle(spark, data.bundle(bundle), path)
    return data.scored_games(load_model_bundle(spark, path)).select(
        *GAME_KEYS, LABEL_COL, "p_raw", "p_home"
    )


def evaluate_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all loadable bundles by log loss and Brier score per season, before and after calibration.

    The features for all bundles are built once, and every bundle scores the games in a single pass.
    """
    data = InputTables(spark, data_dir)
    bundles = load_complete_bundles(data.model_terms, data.bundle_features)
    form_names = {name for bundle in bundles.values() for name in bundle.form}
    games = assemble_game_features(
        data.games_with_form(form_names, (LABEL_COL, *GAME_FEATURES))
    ).select("season", LABEL_COL, FEATURES_COL)
    forecast_cols = [f"forecast_{index}" for index in range(len(bundles))]
    for column, (name, bundle) in zip(forecast_cols, bundles.items()):
        games = with_calibrated_prob(bundle, games).withColumn(
            column, F.struct(F.lit(name), "p_raw", "p_home")
        )
    forecasts = F.array(*forecast_cols).cast(
        "array<struct<bundle: string, p_raw: double, p_home: double>>"
    )
    unpivoted = evaluation.unpivot_stages(
        games.select("season", LABEL_COL, F.inline(forecasts))
    )
    return unpivoted.groupBy("bundle", "season", "stage").agg(
        F.count("*").alias("n_games"), *evaluation.loss_aggregates()
    )


def calibration_table(
    spark: SparkSession, data_dir: str, *, bundle: str = LIVE_BUNDLE
) -> DataFrame:
    """Compare predicted probabilities with observed win rates on the holdout set."""
    data = InputTables(spark, data_dir)
    return evaluation.calibration_table(
        data.scored_games(data.models(bundle)).filter(~data.holdout.is_train)
    )


def ranking_quality(
    spark: SparkSession, data_dir: str, *, bundle: str = LIVE_BUNDLE
) -> DataFrame:
    """Compute per-season ranking metrics, with home wins as the positive class."""
    data = InputTables(spark, data_dir)
    return evaluation.ranking_quality(data.scored_games(data.models(bundle)))


def brier_confidence_intervals(
    spark: SparkSession, data_dir: str, *, bundle: str = LIVE_BUNDLE
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each season's Brier score, to distinguish real changes from noise."""
    data = InputTables(spark, data_dir)
    return evaluation.brier_intervals(data.scored_games(data.models(bundle)))


def train_serve_gap(
    spark: SparkSession, data_dir: str, *, bundle: str = LIVE_BUNDLE
) -> DataFrame:
    """Measure the effect of training-serving skew on forecast quality.

    Serving has no rest, division or market features, and it imputes missing form before computing differences.
    """
    data = InputTables(spark, data_dir)
    model = data.models(bundle)
    full_scores = with_calibrated_prob(
        model, assemble_game_features(data.games_with_form(model.form))
    )
    games = full_scores.select(
        "season",
        LABEL_COL,
        "home_form",
        "away_form",
        F.lit(1).alias("home_field"),
        F.col("p_home").alias("p_full"),
    )
    serving_scores = with_calibrated_prob(
        model, with_serving_features(games, model.inputs, fill_first=True)
    )
    return evaluation.training_serving_skew(
        serving_scores, full=F.col("p_full"), served=F.col("p_home")
    )


def playoff_backtest(
    spark: SparkSession, data_dir: str, *, bundle: str = LIVE_BUNDLE
) -> DataFrame:
    """Backtest past playoffs from the semifinals, reporting the actual champion's predicted title probability."""
    data = InputTables(spark, data_dir)
    model = data.models(bundle)
    return champion_odds(data.schedules, data.snapshot_for(model, season=None), model)
