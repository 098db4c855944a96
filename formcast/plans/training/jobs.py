"""Model training jobs. The held-out 'val' games are never used to fit a forecasting model."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.models import (
    calibration,
    curve_choice,
    logistic,
    studies,
    team_effects,
    trees,
    uncertainty,
)
from formcast.models.bundle import MODEL_PROBS, Model, with_ensemble_prob
from formcast.models.ensemble import (
    EnsembleSettings,
    fit_bundle,
    fit_calibrated,
    validation_report,
)
from formcast.models.store import tree_group_dir, load_model_bundle, save_model_bundle
from formcast.models.trees import BoostingSettings, ForestSettings
from formcast.models.tuning import TreeGrid, tune_trees
from formcast.operators.brackets import build_four_team_draws
from formcast.operators.evaluation import (
    loss_aggregates,
    split_sizes,
    unpivot_forecasts,
)
from formcast.operators.feature_stats import fit_scales
from formcast.operators.form import team_snapshot
from formcast.operators.games import completed_games
from formcast.operators.splits import (
    TRAIN,
    assign_folds,
    tag_split,
    train_games,
    val_games,
)
from formcast.operators.training_set import build_training_set
from formcast.packing import FEATURES_COL, get_packed_element
from formcast.plans import stages
from formcast.plans.inputs import InputTables
from formcast.schema import CURRENT_SEASON, GAME_KEYS, LABEL_COL, LIVE_BUNDLE
from formcast.session import (
    materialize,
    materialize_wide,
    materialize_with_aggregates,
    resolve_output_dir,
)
from formcast.sources.tables import create_summary_table


def train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: EnsembleSettings = EnsembleSettings(),
    out_dir: str | None = None,
) -> DataFrame:
    """Write the training table, fit and save a calibrated ensemble, and evaluate it on the held-out games."""
    inputs = InputTables(spark, data_dir)
    run_dir = resolve_output_dir(spark, "train_and_evaluate", out_dir)
    games = build_training_set(inputs.schedules, inputs.team_stats)
    stages.write_training_set(games, run_dir, completed_games(inputs.schedules).count())
    return stages.train_bundle(spark, settings, run_dir)


def cross_fitted_bundle(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: EnsembleSettings = EnsembleSettings(calibration_folds=3),
    out_dir: str | None = None,
) -> DataFrame:
    """Fit a bundle on all 'train' games, calibrate it on their out-of-fold scores, and save it.

    Returns every game with each model's probability and the raw and calibrated ensemble mean. 'train' games are
    scored out of fold, and 'val' games by the saved bundle, whose validation losses are also written.
    """
    if not settings.calibration_folds:
        raise ValueError("set calibration_folds to the number of folds")
    games = _materialize_split_matrix(InputTables(spark, data_dir))
    run_dir = resolve_output_dir(spark, "cross_fitted_bundle", out_dir)
    bundle_path = f"{run_dir}/{stages.BUNDLE}"
    fitted_bundle, out_of_fold_df = fit_calibrated(
        train_games(games), settings, tree_group_dir(bundle_path)
    )
    save_model_bundle(spark, fitted_bundle, bundle_path)

    bundle = load_model_bundle(spark, bundle_path)
    val_df = materialize(
        with_ensemble_prob(bundle.models, val_games(games)).drop(FEATURES_COL)
    )
    stages.write_validation(
        validation_report(bundle, val_df, out_of_fold_df.count()), run_dir
    )
    scored_df = out_of_fold_df.unionByName(val_df, allowMissingColumns=True)
    model_prob_cols = [
        get_packed_element(val_df, MODEL_PROBS, name).alias(f"p_{name}")
        for name in bundle.models
    ]
    p_home = bundle.calibrator.apply(F.col("p_raw")).alias("p_home")
    return scored_df.select(
        *GAME_KEYS, "split", "fold", LABEL_COL, *model_prob_cols, "p_raw", p_home
    )


def fit_logistic(
    spark: SparkSession, data_dir: str, *, penalty: float = 1.0
) -> DataFrame:
    """Fit a regularized logistic regression on scaled features and return its probability for every game."""
    return _fit_and_predict(
        InputTables(spark, data_dir), partial(logistic.fit_logistic, penalty=penalty)
    )


def fit_team_effects(
    spark: SparkSession, data_dir: str, *, penalty: float = 1.0
) -> DataFrame:
    """Estimate each team's win odds multiplier per season, controlling for form and the market.

    The model is descriptive rather than predictive, so it uses all games. Only feature scaling is fitted on 'train'.
    """
    games = _materialize_split_matrix(InputTables(spark, data_dir))
    effects = team_effects.fit_team_effects(
        games, penalty, fit_scales(train_games(games))
    ).effects
    return effects.withColumn("odds_factor", F.exp("effect")).drop("effect")


def fit_forest(
    spark: SparkSession, data_dir: str, *, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit the random forest and return its probability for every game."""
    return _fit_and_predict(
        InputTables(spark, data_dir), partial(trees.fit_forest, settings=settings)
    )


def fit_boosted(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Fit the gradient-boosted trees and return their probability for every game."""
    return _fit_and_predict(
        InputTables(spark, data_dir), partial(trees.fit_boosted, settings=settings)
    )


def forest_feature_importance(
    spark: SparkSession, data_dir: str, *, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Rank features by their normalized impurity-based importance in a random forest."""
    forest = trees.fit_forest(
        materialize(InputTables(spark, data_dir).train_matrix()), settings
    )
    ranked = sorted(forest.importances.items(), key=lambda item: (-item[1], item[0]))
    rows = [
        (feature, importance, rank)
        for rank, (feature, importance) in enumerate(ranked, start=1)
    ]
    return create_summary_table(
        spark, rows, "feature string, importance double, importance_rank int"
    )


def fit_calibrator(
    spark: SparkSession, data_dir: str, *, bundle: str = LIVE_BUNDLE
) -> DataFrame:
    """Refit a saved bundle's calibrator on the 'train' games and evaluate it on the held-out games.

    If the 'train' games contain only one class, no calibrator is fitted and only the counts are populated.
    """
    inputs = InputTables(spark, data_dir)
    scored_df = tag_split(
        inputs.scored_games(inputs.models(bundle)), inputs.holdout.is_train
    ).select("split", LABEL_COL, "p_raw")
    train_wins = F.count_if((F.col("split") == TRAIN) & (F.col(LABEL_COL) == 1))
    games, n_train, n_val, n_wins = materialize_with_aggregates(
        scored_df, *split_sizes(), train_wins
    )
    fit_results = (None,) * 4
    if 0 < n_wins < n_train:
        calibrator = calibration.fit_calibrator(train_games(games))
        fit_results = (
            calibrator.slope,
            calibrator.intercept,
            *val_games(games)
            .agg(*loss_aggregates(calibrator.apply(F.col("p_raw"))))
            .first(),
        )
    schema = "n_train bigint, n_val bigint, slope double, intercept double, log_loss double, brier double"
    return create_summary_table(spark, [(n_train, n_val, *fit_results)], schema)


def choose_calibration_curve(
    spark: SparkSession, data_dir: str, *, bundle: str = LIVE_BUNDLE, n_folds: int = 3
) -> DataFrame:
    """Determine whether a saved bundle's raw probability needs calibration, and select the best curve type.

    Returns one row per `curve`, with its coefficients fitted on all 'train' games, its cross-validated log loss `gain`
    over the raw probability, the gain's standard error, and whether it was selected. Losses are computed on the
    held-out games, which do not affect the selection. Use `calibration_curve` for a bundle trained on these games.
    """
    inputs = InputTables(spark, data_dir)
    scored_df = tag_split(
        inputs.scored_games(inputs.models(bundle)), inputs.holdout.is_train
    )
    games = materialize(scored_df.select(*GAME_KEYS, "split", LABEL_COL, "p_raw"))
    train_df = train_games(games)
    trials = curve_choice.try_curves(
        train_df.withColumn("fold", assign_folds(train_df, n_folds)), n_folds
    )
    best_name = curve_choice.best_curve(trials)
    forecasts = {
        name: trial.calibrator.apply(F.col("p_raw")) for name, trial in trials.items()
    }
    val_losses = (
        unpivot_forecasts(val_games(games), "curve", forecasts)
        .groupBy("curve")
        .agg(*loss_aggregates())
    )
    rows = [
        (name, calibrator.slope, calibrator.intercept, *gain_stats, name == best_name)
        for name, (calibrator, *gain_stats) in trials.items()
    ]
    schema = "curve string, slope double, intercept double, gain double, std_error double, is_chosen boolean"
    return create_summary_table(spark, rows, schema).join(val_losses, "curve", "left")


def league_calibrators(
    spark: SparkSession, data_dir: str, *, bundle: str = LIVE_BUNDLE
) -> DataFrame:
    """Fit a separate calibrator on each league's 'train' games, regardless of sample size."""
    inputs = InputTables(spark, data_dir)
    return calibration.fit_calibrators(
        inputs.scored_games(inputs.models(bundle)).filter(inputs.holdout.is_train),
        "league",
    )


def holdout_calibration(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: EnsembleSettings = EnsembleSettings(),
) -> DataFrame:
    """Compare in-sample calibration of the ensemble with calibration on a held-out season."""
    return studies.compare_calibrations(
        _materialize_split_matrix(InputTables(spark, data_dir)), settings
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the logistic model before each season and evaluate it on that season, simulating production use."""
    return studies.walk_forward(_materialize_split_matrix(InputTables(spark, data_dir)))


def tune_logistic_penalty(
    spark: SparkSession, data_dir: str, *, penalties: Sequence[int] = (1, 10, 100, 1000)
) -> DataFrame:
    """Select the logistic model's regularization penalty by log loss on the held-out games."""
    return studies.compare_penalties(
        _materialize_split_matrix(InputTables(spark, data_dir)), penalties
    )


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature group's contribution by retraining the logistic model without it."""
    return studies.ablate_feature_groups(
        _materialize_split_matrix(InputTables(spark, data_dir))
    )


def tune_tree_models(
    spark: SparkSession,
    data_dir: str,
    *,
    grid: TreeGrid = TreeGrid(),
    out_dir: str | None = None,
) -> DataFrame:
    """Tune tree depth, tree count and learning rate with per-season validation, and save the best bundle.

    A rerun with the same `out_dir` fits only the trees that have not been saved yet.
    """
    train_df = materialize(InputTables(spark, data_dir).train_matrix())
    run_dir = resolve_output_dir(spark, "tune_tree_models", out_dir)
    best_settings, candidates = tune_trees(train_df, grid, f"{run_dir}/candidates")
    bundle_path = f"{run_dir}/tuned_bundle"
    save_model_bundle(
        spark,
        fit_bundle(train_df, best_settings, tree_group_dir(bundle_path)),
        bundle_path,
    )
    return candidates


def title_odds_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    season: int = CURRENT_SEASON,
    n_refits: int = uncertainty.N_REFITS,
    peer_refits: int = uncertainty.PEER_REFITS,
    level: float = 0.95,
    settings: EnsembleSettings = EnsembleSettings(),
    out_dir: str | None = None,
) -> DataFrame:
    """Estimate confidence intervals for title odds by refitting the ensemble on resampled training games.

    Trees are saved alongside those of the bundle in `out_dir`, so the job can resume after an interruption and
    reuse the trees of an earlier training run on the same games in that directory.
    """
    inputs = InputTables(spark, data_dir)
    trees_dir = tree_group_dir(
        f"{resolve_output_dir(spark, 'title_odds_intervals', out_dir)}/{stages.BUNDLE}"
    )
    train_df = materialize(inputs.train_matrix())
    draws = materialize(build_four_team_draws(inputs.brackets))
    snapshot = materialize(team_snapshot(inputs.team_stats, season))
    return uncertainty.title_odds_intervals(
        train_df, draws, snapshot, n_refits, peer_refits, level, settings, trees_dir
    )


def _materialize_split_matrix(inputs: InputTables) -> DataFrame:
    return materialize_wide(inputs.split_matrix())


def _fit_and_predict(
    inputs: InputTables, fit_fn: Callable[[DataFrame], Model]
) -> DataFrame:
    games = _materialize_split_matrix(inputs)
    return (
        fit_fn(train_games(games))
        .predict(games, "p_home")
        .select(*GAME_KEYS, "split", LABEL_COL, "p_home")
    )
