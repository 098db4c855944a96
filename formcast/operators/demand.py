"""Approximate distinct counts of the pairings and teams in matchup requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formcast.functions.dates import utc_monday

# 2^14 HyperLogLog buckets have a standard error of 0.8%.
SKETCH_BITS = 14


def estimate_weekly_demand(matchups: DataFrame) -> DataFrame:
    """Estimate the distinct pairings and teams per week, and the cumulative distinct pairings.

    Requests are reduced to fixed-size sketches before the shuffle, so the final cumulative union
    processes only one row per calendar week.
    """
    requests = matchups.dropna(subset=["home_team", "away_team"])
    home_sketch, away_sketch, pairing_sketch = (
        F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_BITS)
        for columns in (["home_team"], ["away_team"], ["home_team", "away_team"])
    )
    requests_by_week = requests.groupBy(
        utc_monday(F.col("requested_at")).alias("week_start")
    )
    sketches = requests_by_week.agg(
        pairing_sketch.alias("pairings"),
        F.hll_union(home_sketch, away_sketch).alias("teams"),
    )
    cumulative_sketch = F.hll_union_agg("pairings").over(Window.orderBy("week_start"))
    return sketches.select(
        "week_start",
        F.hll_sketch_estimate("pairings").alias("n_pairings"),
        F.hll_sketch_estimate("teams").alias("n_teams"),
        F.hll_sketch_estimate(cumulative_sketch).alias("n_pairings_so_far"),
    )
