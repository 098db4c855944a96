"""Schedule filters and row-level game features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.functions.numbers import finite_or_zero, is_finite, is_present
from formcast.schema import GAME_KEYS, LABEL_COL, REGULAR_SEASON


def has_result() -> Column:
    """Return whether both scores are present."""
    return is_present(F.col("home_score")) & is_present(F.col("away_score"))


def has_margin() -> Column:
    """Return whether both scores are finite, so that a margin can be computed."""
    return is_finite(F.col("home_score")) & is_finite(F.col("away_score"))


def explode_teams() -> Column:
    """Explode a game into a `team` column with one row per distinct team."""
    return F.explode(F.array_distinct(F.array("home_team", "away_team"))).alias("team")


def deduplicate_games(schedules: DataFrame) -> DataFrame:
    """Deduplicate by game key. Rows with the same key are assumed identical."""
    return schedules.dropDuplicates(list(GAME_KEYS))


def completed_games(
    schedules: DataFrame, game_type: str | None = REGULAR_SEASON
) -> DataFrame:
    """Return deduplicated games that have both scores, filtered to `game_type` unless it is None."""
    return deduplicate_games(
        _filter_game_type(schedules, game_type).filter(has_result())
    )


def contested_games(
    schedules: DataFrame, game_type: str | None = REGULAR_SEASON
) -> DataFrame:
    """Return deduplicated games with finite scores between two different teams, with the home `margin` added."""
    valid_games = _filter_game_type(schedules, game_type).filter(
        has_margin() & (F.col("home_team") != F.col("away_team"))
    )
    return (
        valid_games.select(*GAME_KEYS, "league", "home_score", "away_score")
        .distinct()
        .withColumn("margin", home_margin())
    )


def upcoming_games(schedules: DataFrame, season: int) -> DataFrame:
    """Return the season's deduplicated games that have neither score yet."""
    is_unplayed = ~is_present(F.col("home_score")) & ~is_present(F.col("away_score"))
    return deduplicate_games(
        schedules.filter((F.col("season") == season) & is_unplayed)
    )


def home_margin() -> Column:
    """Return the home score minus the away score."""
    return F.col("home_score").cast("double") - F.col("away_score")


def label_home_win(games: DataFrame) -> DataFrame:
    """Add `home_win`: 1 if the home team scored more, else 0, so a tie counts as a home loss."""
    return games.withColumn(
        LABEL_COL, (F.col("home_score") > F.col("away_score")).cast("int")
    )


def with_context_features(
    games: DataFrame, home_field: Column | None = None
) -> DataFrame:
    """Add `rest_diff`, `div_game` and `home_field`. The first two are 0 when their inputs are missing.

    `home_field` defaults to 1. It is therefore constant in training, and a fitted model cannot learn
    its effect: the intercept absorbs home advantage instead.
    """
    return games.withColumns(
        {
            "rest_diff": finite_or_zero(
                F.col("home_rest").cast("double") - F.col("away_rest")
            ),
            "div_game": finite_or_zero(F.col("div_game").cast("double")).cast("int"),
            "home_field": F.lit(1) if home_field is None else home_field,
        }
    )


def _filter_game_type(schedules: DataFrame, game_type: str | None) -> DataFrame:
    return (
        schedules
        if game_type is None
        else schedules.filter(F.col("game_type") == game_type)
    )
