"""Elo and margin-based team ratings, computed from game results only.

Both are iterative. Connected components (circuits) that fit in one task run all iterations there, in parallel.
Larger components run the same algorithm as distributed joins and aggregations, with the same results.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.kernels import compute_component_elo, solve_component_margin_edges
from formcast.operators.circuits import MAX_GAMES_PER_TASK, split_by_component_size
from formcast.operators.games import contested_games, explode_teams
from formcast.operators.lookup import make_reusable_join
from formcast.schema import GAME_KEYS, SIDES, TEAM_SEASON_KEYS
from formcast.session import (
    checkpoint_to_parquet_with_aggregates,
    materialize,
    resolve_output_dir,
)
from formcast.sources.tables import write_table

# Initial rating, K-factor (maximum change per game), and the rating difference that implies 10:1 odds.
ELO_START = 1500.0
ELO_STEP = 20.0
ELO_SPREAD = 400.0

AVERAGE_RATING = 100.0

# The maximum absolute residual bounds every rating's distance from the exact solution.
RESIDUAL_TOLERANCE = 1e-9
MAX_ITERATIONS = 10_000


def elo_ratings(
    schedules: DataFrame, max_games_per_task: int = MAX_GAMES_PER_TASK
) -> DataFrame:
    """Return each contested game with both teams' start-of-week Elo ratings and the implied `p_home`.

    Ratings carry over between seasons. A week's updates are applied as one batch at the end of the week.
    """
    result = (F.signum("margin") + 1) / 2
    games = contested_games(schedules, game_type=None).select(
        *GAME_KEYS, "league", result.alias("result")
    )
    small_components, large_components = split_by_component_size(
        games, max_games_per_task
    )
    rated_games = small_components.groupBy("circuit").applyInPandas(
        lambda component: compute_component_elo(
            component, ELO_START, ELO_STEP, ELO_SPREAD
        ),
        games.select(*GAME_KEYS)
        .schema.add("home_rating", "double")
        .add("away_rating", "double"),
    )
    if large_components is not None:
        rated_games = rated_games.unionByName(_compute_elo_by_week(large_components))
    return rated_games.withColumn("p_home", _elo_win_prob())


def _elo_win_prob() -> Column:
    return 1 / (
        1
        + F.pow(F.lit(10.0), (F.col("away_rating") - F.col("home_rating")) / ELO_SPREAD)
    )


def _compute_elo_by_week(games: DataFrame) -> DataFrame:
    """Compute Elo ratings with one checkpoint write per week.

    A checkpoint holds the week's rated games and all teams' start-of-week ratings, so each week
    reads only the previous checkpoint.
    """
    spark = games.sparkSession
    output_dir = resolve_output_dir(games.sparkSession, "elo")
    games = write_table(
        games.hint("rebalance", "season", "week"),
        f"{output_dir}/games",
        ("season", "week"),
    )
    ratings = games.where(F.lit(False)).select(
        F.col("home_team").alias("team"), F.lit(0.0).alias("gained")
    )
    join = make_reusable_join(games.select(explode_teams()))
    home_delta = ELO_STEP * (F.col("result") - _elo_win_prob())
    team_deltas = F.stack(
        F.lit(3), "team", "gained", "home_team", home_delta, "away_team", -home_delta
    ).alias("team", "gained")
    for step, (season, week) in enumerate(
        sorted(games.select("season", "week").distinct().collect())
    ):
        week_games = games.where((F.col("season") == season) & (F.col("week") == week))
        for side in SIDES:
            week_games = join(
                week_games,
                ratings.toDF(f"{side}_team", f"{side}_rating"),
                [f"{side}_team"],
                "left",
            )
        rating_cols = {
            f"{side}_rating": ELO_START + F.coalesce(f"{side}_rating", F.lit(0.0))
            for side in SIDES
        }
        state = week_games.withColumns(rating_cols).unionByName(
            ratings, allowMissingColumns=True
        )
        state.write.parquet(f"{output_dir}/steps/step={step}")
        reader = spark.read.schema(state.schema)
        ratings = (
            reader.parquet(f"{output_dir}/steps/step={step}")
            .select(team_deltas)
            .where("team IS NOT NULL")
        )
        ratings = ratings.groupBy("team").agg(F.sum("gained").alias("gained"))
    return (
        reader.parquet(f"{output_dir}/steps")
        .where("team IS NULL")
        .select(*GAME_KEYS, "home_rating", "away_rating")
    )


def margin_ratings(
    schedules: DataFrame,
    max_games_per_task: int = MAX_GAMES_PER_TASK,
    max_steps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit per-season team ratings whose differences predict regular-season point margins.

    This is ridge regression: it minimises the squared prediction errors plus each rating's squared distance
    from the average, which makes the solution unique and shrinks teams with few games towards the average.
    Raises an error if the solver has not converged after `max_steps` iterations.
    """
    games = contested_games(schedules).select(
        "season", "league", "home_team", "away_team", "margin"
    )
    small_components, large_components = split_by_component_size(
        games, max_games_per_task, within=["season"]
    )
    rating_offsets = small_components.groupBy("circuit").applyInPandas(
        lambda component: solve_component_margin_edges(
            component, RESIDUAL_TOLERANCE, max_steps
        ),
        games.select("season")
        .schema.add("team", "string")
        .add("n_games", "long")
        .add("edge", "double"),
    )
    if large_components is not None:
        rating_offsets = rating_offsets.unionByName(
            _solve_margin_edges_by_joins(large_components, max_steps)
        )
    return rating_offsets.select(
        *TEAM_SEASON_KEYS, "n_games", (AVERAGE_RATING + F.col("edge")).alias("rating")
    )


def _solve_margin_edges_by_joins(games: DataFrame, max_steps: int) -> DataFrame:
    """Solve for rating offsets with the preconditioned conjugate gradient method.

    Vectors have one row per team, and the matrix-vector product is a join. The Chronopoulos and Gear (1989)
    variant computes an iteration's inner products together, so each iteration is a single Spark action.
    """
    margin = F.col("margin")
    team_margins = F.stack(
        F.lit(2), "home_team", "away_team", margin, "away_team", "home_team", -margin
    )
    matchups = games.select(
        "season", team_margins.alias("team", "opponent", "margin")
    ).groupBy(*TEAM_SEASON_KEYS, "opponent")
    matchups = materialize(
        matchups.agg(F.count("*").alias("n_met"), F.sum(margin).alias("margin"))
    )
    state = matchups.groupBy(*TEAM_SEASON_KEYS).agg(
        F.sum("n_met").alias("n_games"), F.sum(margin).alias("residual")
    )
    state = state.withColumns(dict.fromkeys(("edge", "direction", "image"), F.lit(0.0)))
    join = make_reusable_join(matchups.select("season", "opponent"))

    residual = F.col("residual")
    precond_residual = residual / (F.col("n_games") + 1)
    precond_matvec = residual - F.col("pull")
    global_aggs = (
        F.sum(residual * precond_residual),
        F.sum(precond_matvec * precond_residual),
        F.max(F.abs(residual)),
    )
    state_aggs = [
        F.sum(name).alias(name)
        for name in (*state.drop(*TEAM_SEASON_KEYS).columns, "pull")
    ]
    previous_rho, step_size = math.inf, 1.0
    for _ in range(max_steps):
        opponent_residuals = state.select(
            "season", F.col("team").alias("opponent"), precond_residual.alias("scaled")
        )
        off_diagonal_terms = join(
            matchups, opponent_residuals, ["season", "opponent"]
        ).selectExpr(*TEAM_SEASON_KEYS, "n_met * scaled AS pull")
        merged_state = (
            state.unionByName(off_diagonal_terms, allowMissingColumns=True)
            .groupBy(*TEAM_SEASON_KEYS)
            .agg(*state_aggs)
        )
        state, rho, curvature, max_residual = checkpoint_to_parquet_with_aggregates(
            merged_state, *global_aggs
        )
        if max_residual <= RESIDUAL_TOLERANCE:
            return state.select(*TEAM_SEASON_KEYS, "n_games", "edge")
        beta, previous_rho = rho / previous_rho, rho
        step_size = rho / (curvature - beta * rho / step_size)
        direction = precond_residual + beta * F.col("direction")
        direction_matvec = precond_matvec + beta * F.col("image")
        updates = {
            "edge": F.col("edge") + step_size * direction,
            "residual": residual - step_size * direction_matvec,
        }
        state = state.withColumns(
            {"direction": direction, "image": direction_matvec, **updates}
        ).drop("pull")
    raise RuntimeError(f"the ratings did not converge in {max_steps} steps")
