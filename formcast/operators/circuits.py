"""Find circuits: connected components of leagues whose teams never play outside the component.

Ratings are independent across components, so a component of bounded size can be rated in a single
task. Leagues are only the initial grouping; a team that appears in two leagues connects them.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formcast.operators.games import explode_teams
from formcast.operators.lookup import Lookup
from formcast.session import (
    checkpoint_to_parquet,
    materialize,
    materialize_with_aggregates,
)

# About 100 MB as a pandas DataFrame.
MAX_GAMES_PER_TASK = 500_000


class ComponentSplit(NamedTuple):
    """Games in components that fit in one task, labelled by `circuit`, and the remaining games, if any."""

    small: DataFrame
    large: DataFrame | None


def split_by_component_size(
    games: DataFrame, max_games: int, within: Sequence[str] = ()
) -> ComponentSplit:
    """Find connected components per group of the `within` columns, and split the games by component size."""
    games = materialize(games.withColumn("node", F.struct(*within, "league")))
    node_sizes = games.groupBy("node").agg(F.count("*").alias("n_games"))
    nodes = node_sizes.join(_find_connected_leagues(games, within), "node", "left")
    nodes = nodes.withColumn("circuit", F.coalesce("circuit", "node"))
    components = nodes.groupBy("circuit").agg(
        (F.sum("n_games") > max_games).alias("is_large")
    )
    nodes = Lookup(nodes.join(components, "circuit").drop("n_games"))
    labelled_games = nodes.attach(games, ["node"]).drop("node", "league")
    small, large = (
        labelled_games.where(F.col("is_large") == is_large).drop("is_large")
        for is_large in (False, True)
    )
    return ComponentSplit(
        small,
        None if nodes.table.where("is_large").isEmpty() else large.drop("circuit"),
    )


def _find_connected_leagues(games: DataFrame, within: Sequence[str]) -> DataFrame:
    """Label every league that shares a team with the minimum league in its connected component.

    Each iteration hooks a label onto its minimum neighbouring label and applies pointer jumping, so
    long chains of leagues converge in few iterations.
    """
    memberships = games.select(*within, "node", explode_teams()).distinct()
    min_league = F.min("node").over(Window.partitionBy(*within, "team"))
    edges = (
        memberships.select("node", min_league.alias("other"))
        .where("node != other")
        .distinct()
    )
    symmetric_edges = F.stack(F.lit(2), "node", "other", "other", "node").alias(
        "node", "other"
    )
    edges, n_changed = materialize_with_aggregates(
        edges.select(symmetric_edges), F.count("*")
    )
    labels = edges.groupBy("node").agg(
        F.least(F.min("other"), F.col("node")).alias("circuit")
    )
    while n_changed:
        other_labels = labels.toDF("other", "offer")
        neighbours = edges.join(labels, "node").join(other_labels, "other")
        candidate_labels = neighbours.select(
            F.explode(F.array("node", "circuit")).alias("node"), "offer"
        )
        pointer_jumps = labels.join(
            other_labels, F.col("circuit") == F.col("other")
        ).select("node", "offer", "circuit")
        merged = candidate_labels.unionByName(
            pointer_jumps, allowMissingColumns=True
        ).groupBy("node")
        merged = checkpoint_to_parquet(
            merged.agg(
                F.min("offer").alias("least"), F.min("circuit").alias("previous")
            )
        )
        n_changed = merged.where("least != previous").count()
        labels = merged.select("node", F.col("least").alias("circuit"))
    return labels
