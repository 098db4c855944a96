"""Probabilities of reaching and winning a league's four-team playoff while its seeding is undecided.

Seeding depends jointly on all remaining games, so it is estimated by Monte Carlo simulation. Each winner is
sampled from a hash of the game and simulation number, so both teams get the same result without being in the
same partition. Each distinct seeding is then forecast exactly, like any other bracket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formcast.models.bundle import Bundle
from formcast.operators.brackets import bracket_paths, score_draws
from formcast.operators.lookup import Lookup
from formcast.schema import GAME_KEYS
from formcast.session import materialize, get_shuffle_partitions

# The standard error of an estimated probability p is sqrt(p (1 - p)) / 100.
N_SIMULATIONS = 10_000

# Seed 1 hosts seed 4, and seed 2 hosts seed 3.
_SLOT_BY_SEED = {1: "home_0", 4: "away_0", 2: "home_1", 3: "away_1"}
_SIMULATIONS_PER_BLOCK = 500
_LEAGUE_TEAM_KEYS = ["league", "team"]


def playoff_race_odds(
    played_games: DataFrame,
    forecasts: DataFrame,
    snapshot: DataFrame,
    bundle: Bundle,
    n_simulations: int = N_SIMULATIONS,
) -> DataFrame:
    """Return n_open, top_seed_prob, playoff_prob and title_prob per league and contender.

    `played_games` has the home `margin`. Remaining games, in `forecasts`, have `p_home` and add no points.
    Contenders are the teams in these games that are also in the snapshot; leagues with fewer than four are omitted.
    Teams are seeded by win share, then point difference, then team. Results are deterministic.
    """
    p_home = F.col("p_home")
    game_hash = F.xxhash64(*GAME_KEYS).alias("game")
    team_sides = F.stack(
        F.lit(2), "home_team", F.lit(True), "away_team", F.lit(False)
    ).alias("team", "is_home")
    team_forecasts = materialize(
        forecasts.select("league", game_hash, p_home, team_sides)
    )
    snapshot = materialize(snapshot)
    contenders = materialize(
        _aggregate_team_records(played_games, team_forecasts).join(
            snapshot.select("team"), "team", "left_semi"
        )
    )

    seedings = materialize(
        _simulate_seedings(
            _filter_viable_contenders(contenders, n_simulations), team_forecasts
        )
    )
    draws = seedings.select(F.struct("*").alias("bracket_id"), *_SLOT_BY_SEED.values())
    # A team has two paths to the title, one for each opponent in the final.
    paths = bracket_paths(score_draws(draws, snapshot, bundle)).select(
        "bracket_id.*", "champion", "path_prob"
    )
    is_top_seed = (F.col("champion") == F.col(_SLOT_BY_SEED[1])).cast("int")
    odds = paths.groupBy("league", F.col("champion").alias("team")).agg(
        (F.sum(is_top_seed * F.col("count")) / (2 * F.max("n_outcomes"))).alias(
            "top_seed_prob"
        ),
        (F.sum("count") / (2 * F.max("n_outcomes"))).alias("playoff_prob"),
        (F.sum(F.col("path_prob") * F.col("count")) / F.max("n_outcomes")).alias(
            "title_prob"
        ),
    )
    contenders = Lookup(seedings.select("league").distinct()).attach(
        contenders, ["league"]
    )
    return (
        contenders.select(*_LEAGUE_TEAM_KEYS, "n_open")
        .join(odds, _LEAGUE_TEAM_KEYS, "left")
        .fillna(0.0)
    )


def _aggregate_team_records(
    played_games: DataFrame, team_forecasts: DataFrame
) -> DataFrame:
    margin = F.col("margin")
    team_margins = F.stack(F.lit(2), "home_team", margin, "away_team", -margin).alias(
        "team", "margin"
    )
    games = played_games.select("league", team_margins).unionByName(
        team_forecasts.select(*_LEAGUE_TEAM_KEYS), allowMissingColumns=True
    )
    return games.groupBy(*_LEAGUE_TEAM_KEYS).agg(
        F.count("*").alias("n_games"),
        F.count_if(margin.isNull()).cast("int").alias("n_open"),
        (F.count_if(margin > 0) + F.count_if(margin == 0) / 2).alias("wins"),
        F.coalesce(F.sum(margin), F.lit(0.0)).alias("point_diff"),
    )


def _win_share(additional_wins: Column) -> Column:
    return (F.col("wins") + additional_wins) / F.col("n_games")


def _filter_viable_contenders(contenders: DataFrame, n_simulations: int) -> Lookup:
    """Drop contenders guaranteed to finish behind four others. A decided league needs only one simulation."""
    min_win_share = _win_share(F.lit(0))
    rank = F.row_number().over(
        Window.partitionBy("league").orderBy(min_win_share.desc())
    )
    cutoff_teams = contenders.withColumn("place", rank).filter(
        F.col("place") == len(_SLOT_BY_SEED)
    )
    viable_teams = Lookup(
        cutoff_teams.select("league", min_win_share.alias("needed"))
    ).attach(contenders, ["league"])
    viable_teams = viable_teams.filter(_win_share(F.col("n_open")) >= F.col("needed"))
    simulation_counts = viable_teams.groupBy("league").agg(
        F.when(F.max("n_open") > 0, n_simulations).otherwise(1).alias("n_outcomes")
    )
    return Lookup(
        Lookup(simulation_counts)
        .attach(viable_teams, ["league"])
        .drop("needed", "n_open")
    )


def _simulate_seedings(viable_teams: Lookup, team_forecasts: DataFrame) -> DataFrame:
    """Return each league's distinct seedings, with their `count` across its `n_outcomes` simulations."""
    team_games = viable_teams.attach(team_forecasts, _LEAGUE_TEAM_KEYS).unionByName(
        viable_teams.table, allowMissingColumns=True
    )
    max_simulation_id = F.col("n_outcomes") - 1
    # Partition simulations into blocks so even the largest league is spread over many tasks.
    team_games = team_games.withColumn(
        "block",
        F.explode(
            F.sequence(F.lit(0), max_simulation_id, F.lit(_SIMULATIONS_PER_BLOCK))
        ),
    )
    team_games = team_games.repartition(
        get_shuffle_partitions(team_forecasts.sparkSession), *_LEAGUE_TEAM_KEYS, "block"
    )
    simulation_ids = F.sequence(
        "block", F.least(F.col("block") + _SIMULATIONS_PER_BLOCK - 1, max_simulation_id)
    )
    is_home_win = F.shiftrightunsigned(
        F.xxhash64("game", "outcome"), 11
    ) / 2**53 < F.col("p_home")
    by_team_simulation = team_games.withColumn(
        "outcome", F.explode(simulation_ids)
    ).groupBy(*viable_teams.table.columns, "block", "outcome")
    standings = by_team_simulation.agg(
        _win_share(F.count_if(is_home_win == F.col("is_home"))).alias("win_share")
    )

    seed_window = Window.partitionBy("league", "outcome").orderBy(
        F.desc("win_share"), F.desc("point_diff"), "team"
    )
    seeds = standings.withColumn("seed", F.row_number().over(seed_window)).filter(
        F.col("seed") <= len(_SLOT_BY_SEED)
    )
    slot_aggs = [
        F.max(F.when(F.col("seed") == seed, F.col("team"))).alias(slot)
        for seed, slot in _SLOT_BY_SEED.items()
    ]
    seedings = seeds.groupBy("league", "outcome", "n_outcomes").agg(*slot_aggs)
    return seedings.groupBy("league", "n_outcomes", *_SLOT_BY_SEED.values()).count()
