"""Probabilities implied by American odds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def implied_prob(moneyline: Column) -> Column:
    """Return a numeric moneyline's implied probability, including the bookmaker's margin; null if the line is null.

    -150 stakes 150 to win 100 and implies 0.6; +130 stakes 100 to win 130 and implies 100/230.
    """
    stake = F.when(moneyline < 0, -moneyline).otherwise(100.0)
    return stake / (F.abs(moneyline) + 100.0)


def moneyline_to_prob(moneyline: Column) -> Column:
    """Return the implied probability as a model feature, imputing 0 when the line is missing."""
    return F.coalesce(F.nanvl(implied_prob(moneyline), F.lit(0.0)), F.lit(0.0))


def fair_home_prob(home_moneyline: Column, away_moneyline: Column) -> Column:
    """Return the home-win probability with the bookmaker's margin removed; null if either line is null."""
    home_prob = implied_prob(home_moneyline)
    return F.try_divide(home_prob, home_prob + implied_prob(away_moneyline))
