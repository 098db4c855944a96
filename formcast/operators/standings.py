"""League standings. Leagues can be arbitrarily large, so ranking avoids windows that span a whole league."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formcast.functions.numbers import round_for_comparison
from formcast.operators.form import FORM_MEANS, rolling_features
from formcast.operators.games import (
    completed_games,
    contested_games,
    explode_teams,
    has_margin,
    home_margin,
)
from formcast.operators.lookup import Lookup
from formcast.operators.ordering import with_row_numbers, with_running_totals
from formcast.packing import get_packed_element
from formcast.schema import GAME_KEYS, PLAYOFF_TYPES, TEAM_WEEK_KEYS
from formcast.session import materialize

LEAGUE_SEASON = ("league", "season")


def ranked_records(schedules: DataFrame) -> DataFrame:
    """Return each team's regular-season record and `league_rank`, ranked by win share, point difference, then team."""
    margin = F.col("margin")
    wins = F.count_if(margin > 0)
    ties = F.count_if(margin == 0)
    by_team = _team_results(schedules).groupBy(*LEAGUE_SEASON, "team")
    records = by_team.agg(
        wins.alias("n_wins"),
        F.count_if(margin < 0).alias("n_losses"),
        ties.alias("n_ties"),
        F.sum(margin).alias("point_diff"),
        ((wins + ties / 2) / F.count("*")).alias("win_share"),
    )
    ranked = with_row_numbers(
        records, LEAGUE_SEASON, [F.desc("win_share"), F.desc("point_diff"), "team"]
    )
    return ranked.select(*records.columns, F.col("row_no").alias("league_rank"))


def league_standings(schedules: DataFrame) -> DataFrame:
    """Return the ranked records with strength of schedule: the mean win share of opponents played."""
    records = ranked_records(schedules)
    opponents = Lookup(
        records.select(*LEAGUE_SEASON, F.col("team").alias("opponent"), "win_share")
    )
    opponents_by_team = opponents.attach(
        _team_results(schedules), [*LEAGUE_SEASON, "opponent"]
    ).groupBy(*LEAGUE_SEASON, "team")
    standings = records.join(
        opponents_by_team.agg(F.avg("win_share").alias("opponent_win_share")),
        [*LEAGUE_SEASON, "team"],
    )
    return standings.select(
        *records.drop("league_rank").columns, "opponent_win_share", "league_rank"
    )


def playoff_features(schedules: DataFrame) -> DataFrame:
    """Return each playoff game with both teams' league rank and count of playoff games in earlier seasons."""
    playoffs = schedules.filter(F.col("game_type").isin(*PLAYOFF_TYPES))
    games = playoffs.select(
        *GAME_KEYS, "game_type", "league", has_margin().alias("played")
    ).distinct()
    by_team_season = games.select("season", "played", explode_teams()).groupBy(
        "season", "team"
    )
    n_played = F.count_if("played")
    cumulative_played = F.sum(n_played).over(
        Window.partitionBy("team").orderBy("season")
    )
    experience = Lookup(
        by_team_season.agg((cumulative_played - n_played).alias("experience"))
    )
    ranks = Lookup(
        ranked_records(schedules).select(
            *LEAGUE_SEASON, "team", F.col("league_rank").alias("rank")
        )
    )
    games = experience.attach_sides(
        ranks.attach_sides(games, LEAGUE_SEASON, "left"), ["season"]
    )
    return games.select(
        *GAME_KEYS,
        "game_type",
        "home_rank",
        "away_rank",
        "home_experience",
        "away_experience",
    )


def form_table(stats: DataFrame, mean_name: str) -> DataFrame:
    """Rank teams within each league and week by one form mean. Ties share a rank."""
    group_keys = [*LEAGUE_SEASON, "week"]
    form = rolling_features(stats, only=[mean_name])
    form_values = form.select(
        *TEAM_WEEK_KEYS,
        get_packed_element(form, FORM_MEANS, mean_name).alias(mean_name),
    ).dropna(subset=mean_name)
    team_weeks = form_values.join(
        stats.select(*TEAM_WEEK_KEYS, "league").distinct(), list(TEAM_WEEK_KEYS)
    )
    team_weeks = materialize(
        team_weeks.withColumn("level", round_for_comparison(F.col(mean_name)))
    )
    value_totals = team_weeks.groupBy(*group_keys, "level").agg(
        F.count("*").alias("n"), F.sum(mean_name).alias("sum")
    )
    n_teams = F.col("n_total")
    n_below = F.col("n_before")
    return team_weeks.join(
        with_running_totals(value_totals, group_keys, ["level"], ["n", "sum"]),
        [*group_keys, "level"],
    ).select(
        *TEAM_WEEK_KEYS,
        "league",
        mean_name,
        n_teams.alias("n_teams"),
        (F.col("sum_total") / n_teams).alias("league_mean"),
        (n_teams - n_below - F.col("n") + 1).alias("form_rank"),
        (n_below / F.greatest(n_teams - 1, F.lit(1))).alias("share_below"),
    )


def home_advantage(schedules: DataFrame) -> DataFrame:
    """Compute home win rate and mean margin by season, division game and rest advantage. Subtotals are labelled 'all'."""
    home_rest = F.col("home_rest")
    away_rest = F.col("away_rest")
    dimensions = {
        "season_label": F.col("season").cast("string"),
        "division_label": F.when(F.col("div_game") != 0, "division").otherwise("other"),
        "rest_label": F.when(home_rest > away_rest, "home")
        .when(home_rest < away_rest, "away")
        .otherwise("even"),
    }
    games = completed_games(schedules.filter(has_margin())).withColumns(
        {**dimensions, "margin": home_margin()}
    )
    # Pre-aggregate because the cube expands each input row into eight.
    preaggregated = games.groupBy(*dimensions).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("margin") > 0).alias("wins"),
        F.sum("margin").alias("points"),
    )
    totals = preaggregated.cube(*dimensions).agg(
        F.sum("n").alias("n_games"),
        (F.sum("wins") / F.sum("n")).alias("home_win_rate"),
        (F.sum("points") / F.sum("n")).alias("mean_margin"),
    )
    return totals.fillna("all", list(dimensions))


def _team_results(schedules: DataFrame) -> DataFrame:
    """Unpivot each contested regular-season game into one row per team, with its opponent and margin."""
    margin = F.col("margin")
    team_margins = F.stack(
        F.lit(2), "home_team", "away_team", margin, "away_team", "home_team", -margin
    )
    return contested_games(schedules).select(
        *LEAGUE_SEASON, team_margins.alias("team", "opponent", "margin")
    )
