"""Data quality checks for problems in raw tables that would otherwise pass silently into training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.functions.numbers import coerce_numeric, finite_or_null, is_present
from formcast.operators.form import metric_names
from formcast.operators.games import explode_teams, has_result
from formcast.operators.lookup import Lookup
from formcast.operators.market import LINES
from formcast.operators.ordering import deduplicate_by_key
from formcast.packing import double_array, name_at_index, quoted
from formcast.schema import (
    CONTEXT_COLS,
    GAME_KEYS,
    PLAYOFF_TYPES,
    REGULAR_SEASON,
    TEAM_WEEK_KEYS,
)
from formcast.session import materialize


def find_schedule_problems(schedules: DataFrame) -> DataFrame:
    """Return one row per game and detected `problem`. Valid games produce no rows."""
    is_numeric = {line: coerce_numeric(F.col(line)).isNotNull() for line in LINES}
    row_checks = {
        "self_play": F.col("home_team") == F.col("away_team"),
        "unknown_game_type": ~F.col("game_type").isin(REGULAR_SEASON, *PLAYOFF_TYPES),
        "one_score": is_present(F.col("home_score")) != is_present(F.col("away_score")),
        "missing_context": F.greatest(*[F.col(name).isNull() for name in CONTEXT_COLS]),
        "unreadable_line": F.greatest(
            *[F.col(line).isNotNull() & ~is_numeric[line] for line in LINES]
        ),
        "one_moneyline": is_numeric["home_moneyline"] != is_numeric["away_moneyline"],
    }
    flags = {
        "repeated_row": F.count("*") > 1,
        **{name: F.bool_or(condition) for name, condition in row_checks.items()},
    }
    problems = F.array_compact(
        F.array(*[F.when(flag, name) for name, flag in flags.items()])
    )
    games = materialize(schedules.groupBy(*GAME_KEYS).agg(problems.alias("problems")))

    team_games = games.select(*GAME_KEYS, explode_teams())
    duplicate_team_weeks = Lookup(
        team_games.groupBy(*TEAM_WEEK_KEYS).count().filter("count > 1")
    )
    conflicting_games = (
        duplicate_team_weeks.attach(team_games, TEAM_WEEK_KEYS)
        .select(*GAME_KEYS)
        .distinct()
    )
    return games.select(*GAME_KEYS, F.explode("problems").alias("problem")).unionByName(
        conflicting_games.withColumn("problem", F.lit("double_booked"))
    )


def profile_metrics(stats: DataFrame) -> DataFrame:
    """Count null, NaN, infinite and zero values per season and metric, with the min, max and mean of finite values."""
    metrics = metric_names(stats)
    deduplicated = deduplicate_by_key(
        stats.select(
            *TEAM_WEEK_KEYS, double_array(map(quoted, metrics)).alias("values")
        ),
        TEAM_WEEK_KEYS,
    )
    value = F.col("value")
    metric_values = deduplicated.select(
        "season", F.posexplode_outer("values").alias("slot", "value")
    ).dropna(subset="slot")
    report = metric_values.groupBy("season", "slot").agg(
        F.count("*").alias("n_rows"),
        F.count_if(value.isNull()).alias("n_null"),
        F.count_if(F.isnan(value)).alias("n_nan"),
        F.count_if(F.abs(value) == float("inf")).alias("n_infinite"),
        F.count_if(value == 0).alias("n_zero"),
        F.min(finite_or_null(value)).alias("min_value"),
        F.max(finite_or_null(value)).alias("max_value"),
        F.avg(finite_or_null(value)).alias("mean_value"),
    )
    return report.withColumn(
        "slot", name_at_index(metrics, F.col("slot"))
    ).withColumnRenamed("slot", "metric")


def find_unreconciled_team_weeks(schedules: DataFrame, stats: DataFrame) -> DataFrame:
    """Return team-weeks that were played but have no statistics, or have statistics but were not played."""
    scheduled = schedules.select(
        "season", "week", explode_teams(), has_result().alias("played")
    )
    reported = stats.select(*TEAM_WEEK_KEYS, F.lit(True).alias("reported"))
    is_played = F.bool_or("played")
    has_stats = F.count("reported") > 0
    problem = (
        F.when(is_played & ~has_stats, "no_stats")
        .when(has_stats & is_played.isNull(), "no_game")
        .when(has_stats & ~is_played, "no_result")
    )
    team_weeks = scheduled.unionByName(reported, allowMissingColumns=True)
    return (
        team_weeks.groupBy(*TEAM_WEEK_KEYS)
        .agg(problem.alias("problem"))
        .dropna(subset="problem")
    )
