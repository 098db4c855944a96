"""Parse point spreads and moneylines into numeric features and implied probabilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.functions.numbers import coerce_numeric
from formcast.functions.odds import fair_home_prob, moneyline_to_prob
from formcast.schema import SIDES

LINES = ("spread_line", "home_moneyline", "away_moneyline")
MARKET_FEATURES = (
    "spread_line_home",
    "market_home_prob",
    "market_away_prob",
    "market_prob_diff",
)

# Moneyline column names used by source feeds, in priority order.
MONEYLINE_ALIASES = (
    "{side}_moneyline",
    "{side}_ml",
    "moneyline_{side}",
    "{side}_money_line",
)


def moneyline_aliases(side: str) -> list[str]:
    """Return the accepted column names for the 'home' or 'away' moneyline."""
    return [alias.format(side=side) for alias in MONEYLINE_ALIASES]


def resolve_moneylines(games: DataFrame) -> DataFrame:
    """Coerce `home_moneyline` and `away_moneyline` to numeric, with null for missing or malformed values.

    Each is read from the first alias in the schema, with no fallback for rows where that column is null.
    """
    return games.withColumns(
        {
            f"{side}_moneyline": _resolve_numeric_column(games, moneyline_aliases(side))
            for side in SIDES
        }
    )


def coerce_lines(games: DataFrame) -> DataFrame:
    """Coerce the spread and both moneylines to numeric, with null for missing or malformed values and absent columns."""
    return resolve_moneylines(games).withColumn(
        "spread_line", _resolve_numeric_column(games, ["spread_line"])
    )


def with_spread_feature(games: DataFrame) -> DataFrame:
    """Add `spread_line_home`: the points by which the home team is favoured, 0 if unknown."""
    return games.withColumn(
        "spread_line_home",
        F.coalesce(_resolve_numeric_column(games, ["spread_line"]), F.lit(0.0)),
    )


def with_market_features(games: DataFrame) -> DataFrame:
    """Add the spread feature, both implied probabilities, their difference and `fair_home_prob`.

    The implied probabilities include the bookmaker's margin and default to 0 when the moneyline is missing.
    """
    home_line = F.col("home_moneyline")
    away_line = F.col("away_moneyline")
    home_prob = moneyline_to_prob(home_line)
    away_prob = moneyline_to_prob(away_line)
    return resolve_moneylines(with_spread_feature(games)).withColumns(
        {
            "market_home_prob": home_prob,
            "market_away_prob": away_prob,
            "market_prob_diff": home_prob - away_prob,
            "fair_home_prob": fair_home_prob(home_line, away_line),
        }
    )


def _resolve_numeric_column(games: DataFrame, candidate_cols: Sequence[str]) -> Column:
    existing_cols = [name for name in candidate_cols if name in games.columns]
    return (
        coerce_numeric(F.col(existing_cols[0]))
        if existing_cols
        else F.lit(None).cast("double")
    )
