"""Join game results with both teams' box scores."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.operators.games import explode_teams, has_result, label_home_win
from formcast.operators.lookup import Lookup, find_hot_keys, salted_join
from formcast.schema import GAME_KEYS, LABEL_COL, SIDES, TEAM_WEEK_KEYS

REPORTED_METRICS = ("yards", "turnovers")

# A box score is accepted only if it is published within this interval after kickoff.
REPORTING_DEADLINE = timedelta(hours=168)


def game_results(schedules: DataFrame) -> DataFrame:
    """Return the kickoff time and label of every schedule row that has both scores."""
    return label_home_win(schedules.filter(has_result())).select(
        *GAME_KEYS, "kickoff", LABEL_COL
    )


def team_reports(stats: DataFrame) -> DataFrame:
    """Select the publication time and reported metrics of every box score."""
    return stats.select(*TEAM_WEEK_KEYS, "published_at", *REPORTED_METRICS)


def filter_games_by_team_weeks(results: DataFrame, team_weeks: DataFrame) -> DataFrame:
    """Keep the games whose home or away team matches a (season, week, team) row in `team_weeks`."""
    team_week_lookup = Lookup(
        team_weeks.distinct().withColumn("is_wanted", F.lit(True))
    )
    games = team_week_lookup.attach_sides(results, ["season", "week"], "left")
    return games.filter("home_is_wanted OR away_is_wanted").select(*results.columns)


def reported_games(results: DataFrame, reports: DataFrame) -> DataFrame:
    """Return games with both box scores published on time. `ready_at` is the later publication time."""
    hot_keys = find_hot_keys(results.select("season", "week", explode_teams()))
    for side in SIDES:
        join_keys = ["season", "week", f"{side}_team"]
        side_reports = reports.withColumnsRenamed(
            {
                name: f"{side}_{name}"
                for name in reports.columns
                if name not in join_keys
            }
        )
        delay_micros = F.unix_micros(f"{side}_published_at") - F.unix_micros("kickoff")
        results = salted_join(
            results, side_reports, join_keys, "inner", GAME_KEYS, hot_keys
        )
        results = results.filter(
            delay_micros.between(0, REPORTING_DEADLINE // timedelta(microseconds=1))
        )
    ready_at = F.greatest("home_published_at", "away_published_at").alias("ready_at")
    return results.select(
        *GAME_KEYS,
        ready_at,
        LABEL_COL,
        *[f"{side}_{name}" for name in REPORTED_METRICS for side in SIDES],
    )
