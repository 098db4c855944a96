"""Jobs that forecast matchups, the rest of a season and knockout brackets with a stored bundle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.operators import brackets, knockout, matchups, playoff_race, projections
from formcast.operators.form import filter_season_stats, snapshot_history, team_snapshot
from formcast.operators.games import completed_games, contested_games
from formcast.operators.training_set import source_form_names
from formcast.packing import FEATURES_COL
from formcast.plans import stages
from formcast.plans.inputs import InputTables
from formcast.schema import CURRENT_SEASON, GAME_KEYS, LIVE_BUNDLE, REGULAR_SEASON
from formcast.session import materialize, resolve_output_dir
from formcast.sources.tables import write_report


def matchup_features(
    spark: SparkSession,
    data_dir: str,
    *,
    season: int = CURRENT_SEASON,
    bundle: str = LIVE_BUNDLE,
) -> DataFrame:
    """Build each requested matchup's features in the bundle's saved feature order."""
    data = InputTables(spark, data_dir)
    feature_cols = data.feature_order(bundle)
    snapshot = team_snapshot(
        data.team_stats, season, only=source_form_names(feature_cols)
    )
    return matchups.matchup_features(data.requests(), snapshot, feature_cols).select(
        "matchup_id", FEATURES_COL
    )


def score_matchups(
    spark: SparkSession,
    data_dir: str,
    *,
    season: int = CURRENT_SEASON,
    bundle: str = LIVE_BUNDLE,
    strict: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict each requested matchup's home-win probability, and report matchups with unknown teams.

    With `strict`, an unknown team raises an error instead.
    """
    data = InputTables(spark, data_dir)
    model = data.bundle(bundle)
    results = materialize(
        matchups.score_matchups_with_status(
            data.requests(), data.snapshot_for(model, season), model
        )
    )
    is_scored = F.col("status") == matchups.SCORED
    if strict:
        matchups.require_scored(results.filter(~is_scored))
    report_path = (
        f"{resolve_output_dir(spark, 'score_matchups', out_dir)}/unscored_matchups"
    )
    write_report(
        results.filter(~is_scored).drop("p_raw", "p_home"),
        report_path,
        "matchups left unscored",
        "missing_teams",
    )
    return results.filter(is_scored).select(
        "matchup_id", "home_team", "away_team", "p_raw", "p_home"
    )


def score_matchups_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    season: int = CURRENT_SEASON,
    bundle: str = LIVE_BUNDLE,
) -> DataFrame:
    """Score each matchup using point-in-time statistics as of its request time."""
    data = InputTables(spark, data_dir)
    model = data.models(bundle)
    scored = matchups.score_as_of(
        data.requests(), snapshot_history(data.team_stats, season, model.form), model
    )
    return scored.select("matchup_id", "home_week", "away_week", "p_home")


def explain_matchups(
    spark: SparkSession,
    data_dir: str,
    *,
    season: int = CURRENT_SEASON,
    bundle: str = LIVE_BUNDLE,
    top: int = 3,
) -> DataFrame:
    """Return the features with the largest effect on each matchup's forecast."""
    data = InputTables(spark, data_dir)
    model = data.models(bundle)
    features = matchups.matchup_features(
        data.requests(), data.snapshot_for(model, season), model.inputs
    )
    effects = matchups.top_feature_effects(features, model, top)
    return effects.select(
        "matchup_id", "effect_rank", "feature", "input_value", "effect"
    )


def score_upcoming_games(
    spark: SparkSession,
    data_dir: str,
    *,
    season: int = CURRENT_SEASON,
    bundle: str = LIVE_BUNDLE,
) -> DataFrame:
    """Forecast the season's games that have no result yet, using current form and actual game context."""
    data = InputTables(spark, data_dir)
    games = data.upcoming_forecasts(data.models(bundle), season)
    return matchups.pick_winner(games).select(*GAME_KEYS, "game_type", "p_home", "pick")


def season_win_projection(
    spark: SparkSession,
    data_dir: str,
    *,
    season: int = CURRENT_SEASON,
    bundle: str = LIVE_BUNDLE,
) -> DataFrame:
    """Compute the exact distribution of each team's final regular-season win total."""
    data = InputTables(spark, data_dir)
    standings_filter = _is_standings_game(season)
    forecasts = data.upcoming_forecasts(data.models(bundle), season)
    return projections.win_distribution(
        completed_games(data.schedules.filter(standings_filter)),
        forecasts.filter(standings_filter),
    )


def round_robin_strength(
    spark: SparkSession,
    data_dir: str,
    *,
    season: int = CURRENT_SEASON,
    bundle: str = LIVE_BUNDLE,
    max_error: float = 0.01,
) -> DataFrame:
    """Rate each team by its expected neutral-site win rate against the rest of its league."""
    data = InputTables(spark, data_dir)
    model = data.models(bundle)
    leagues = (
        filter_season_stats(data.team_stats, season)
        .groupBy("team")
        .agg(F.max_by("league", "week").alias("league"))
    )
    return projections.round_robin_shares(
        data.snapshot_for(model, season).join(leagues, "team"), model, max_error
    )


def forecast_brackets(
    spark: SparkSession,
    data_dir: str,
    *,
    season: int = CURRENT_SEASON,
    bundle: str = LIVE_BUNDLE,
    strict: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the team snapshot, then use it to write exact, ranked title odds for every four-team bracket.

    With `strict`, an entrant without a snapshot raises an error and no odds are written.
    """
    data = InputTables(spark, data_dir)
    model = data.bundle(bundle)
    out = resolve_output_dir(spark, "forecast_brackets", out_dir)
    stages.write_snapshot(data.team_stats, season, out)
    return stages.write_title_odds(data.brackets, model, out, strict)


def bracket_paths(
    spark: SparkSession,
    data_dir: str,
    *,
    season: int = CURRENT_SEASON,
    bundle: str = LIVE_BUNDLE,
) -> DataFrame:
    """List the eight possible outcomes of each four-team bracket with their probabilities."""
    data = InputTables(spark, data_dir)
    return brackets.bracket_paths(data.scored_draws(data.models(bundle), season)).drop(
        "side", "reach_prob"
    )


def bracket_picks(
    spark: SparkSession,
    data_dir: str,
    *,
    season: int = CURRENT_SEASON,
    bundle: str = LIVE_BUNDLE,
) -> DataFrame:
    """Pick each bracket's semifinal winners and most likely champion, with probabilities as percentages."""
    data = InputTables(spark, data_dir)
    return brackets.bracket_picks(
        materialize(data.scored_draws(data.models(bundle), season))
    )


def neutral_final_odds(
    spark: SparkSession,
    data_dir: str,
    *,
    season: int = CURRENT_SEASON,
    bundle: str = LIVE_BUNDLE,
) -> DataFrame:
    """Measure the sensitivity of title odds to the final's home/away assignment, and compute neutral odds."""
    data = InputTables(spark, data_dir)
    model = data.models(bundle)
    return brackets.neutral_title_odds(
        brackets.build_four_team_draws(data.brackets),
        data.snapshot_for(model, season),
        model,
    )


def knockout_round_odds(
    spark: SparkSession,
    data_dir: str,
    *,
    season: int = CURRENT_SEASON,
    bundle: str = LIVE_BUNDLE,
) -> DataFrame:
    """Compute each team's exact probability of advancing past each round, in brackets of 4, 8, 16 or more teams."""
    data = InputTables(spark, data_dir)
    model = data.models(bundle)
    return knockout.round_odds(data.brackets, data.snapshot_for(model, season), model)


def playoff_race_odds(
    spark: SparkSession,
    data_dir: str,
    *,
    season: int = CURRENT_SEASON,
    bundle: str = LIVE_BUNDLE,
    n_outcomes: int = playoff_race.N_SIMULATIONS,
) -> DataFrame:
    """Estimate each team's top-seed, league playoff and title probabilities for a season in progress."""
    data = InputTables(spark, data_dir)
    model = data.bundle(bundle)
    played_games = contested_games(data.schedules.filter(F.col("season") == season))
    forecasts = data.upcoming_forecasts(model, season).filter(
        _is_standings_game(season)
    )
    return playoff_race.playoff_race_odds(
        played_games, forecasts, data.snapshot_for(model, season), model, n_outcomes
    )


def _is_standings_game(season: int) -> Column:
    return (
        (F.col("season") == season)
        & (F.col("game_type") == REGULAR_SEASON)
        & (F.col("home_team") != F.col("away_team"))
    )
