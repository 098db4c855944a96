"""Key columns, codes and defaults shared by all tables and jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

GAME_KEYS = ("season", "week", "home_team", "away_team")
TEAM_WEEK_KEYS = ("season", "week", "team")
TEAM_SEASON_KEYS = ("season", "team")
SIDES = ("home", "away")
SCORE_COLS = ("home_score", "away_score")
CONTEXT_COLS = ("home_rest", "away_rest", "div_game")
LABEL_COL = "home_win"

REGULAR_SEASON = "REG"
SEMIFINAL = "SF"
FINAL = "FINAL"
PLAYOFF_TYPES = ("QF", SEMIFINAL, FINAL)

INGESTED_SEASONS = (2022, 2023, 2024, 2025)
CURRENT_SEASON = 2025
LIVE_BUNDLE = "live"


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise a ValueError listing any of `columns` that are missing from `df`."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in columns if name not in existing_cols]
    if missing_cols:
        raise ValueError(
            f"{table_name} lacks the required columns: {', '.join(missing_cols)}"
        )
