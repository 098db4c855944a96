"""Projections from single-game win probabilities: season win distributions and round-robin win shares."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.models.bundle import Bundle
from formcast.models.linear import PROBABILITY
from formcast.operators.form import FORM_MEANS
from formcast.operators.lookup import Lookup
from formcast.operators.training_set import diff_names
from formcast.packing import get_packed_names
from formcast.session import (
    checkpoint_to_parquet,
    materialize,
    materialize_with_aggregates,
)

GAMES_PER_BLOCK = 128

# Maximum absolute value of the logistic function's second derivative.
_SIGMOID_MAX_SECOND_DERIVATIVE = 1 / (6 * math.sqrt(3))

TEAMS_PER_TASK = 2_000


def win_distribution(
    played_games: DataFrame,
    forecasts: DataFrame,
    games_per_block: int = GAMES_PER_BLOCK,
) -> DataFrame:
    """Compute the exact probability distribution of each team's final win total.

    `played_games` has scores; remaining games, in `forecasts`, have `p_home`. Remaining games are hashed
    into enough blocks for the team with the most of them, normally one block. Each block's distribution
    is computed within a row, and blocks are then convolved pairwise.
    """
    home_score = F.col("home_score")
    away_score = F.col("away_score")
    p_home = F.col("p_home")
    results = played_games.select(
        F.stack(
            F.lit(2),
            "home_team",
            home_score > away_score,
            "away_team",
            away_score > home_score,
        ).alias("team", "won")
    )
    win_probs = materialize(
        forecasts.select(
            F.xxhash64("week", "home_team", "away_team").alias("game"),
            F.stack(F.lit(2), "home_team", p_home, "away_team", 1 - p_home).alias(
                "team", "chance"
            ),
        )
    )
    records = results.unionByName(win_probs, allowMissingColumns=True).groupBy("team")
    records = records.agg(
        F.count_if("won").cast("int").alias("wins_so_far"),
        F.count("chance").cast("int").alias("n_open"),
    )
    records, max_remaining_games = materialize_with_aggregates(records, F.max("n_open"))

    n_merges = (
        math.ceil((max_remaining_games or 1) / games_per_block) - 1
    ).bit_length()
    blocks = win_probs.groupBy(
        "team", F.pmod("game", F.lit(2**n_merges)).alias("block")
    )
    block_probs = F.aggregate(
        F.sort_array(F.collect_list("chance")), F.array(F.lit(1.0)), _convolve_game
    )
    distributions = blocks.agg(block_probs.alias("probs")).select(
        "team", "block", F.posexplode("probs").alias("wins", "prob")
    )
    for _ in range(n_merges):
        distributions = _merge_blocks(checkpoint_to_parquet(distributions))

    outcomes = records.withColumn("wins", F.explode(F.sequence(F.lit(0), "n_open")))
    return outcomes.join(distributions, ["team", "wins"], "left").select(
        "team",
        (F.col("wins_so_far") + F.col("wins")).alias("final_wins"),
        "wins_so_far",
        "n_open",
        F.coalesce("prob", (F.col("n_open") == 0).cast("double")).alias("prob"),
    )


def _convolve_game(probs: Column, chance: Column) -> Column:
    probs_if_loss = F.array_append(probs, 0.0)
    probs_if_win = F.array_prepend(probs, 0.0)
    return F.zip_with(
        probs_if_loss,
        probs_if_win,
        lambda p_if_loss, p_if_win: p_if_loss * (1 - chance) + p_if_win * chance,
    )


def _merge_blocks(distributions: DataFrame) -> DataFrame:
    """Convolve each even block with the next, skipping zero-probability totals since they contribute nothing."""
    nonzero_probs = distributions.filter("prob > 0").withColumn(
        "pair", F.shiftright("block", 1)
    )
    even_blocks, odd_blocks = (
        nonzero_probs.filter(F.col("block") % 2 == n).selectExpr(
            "team", "pair", f"wins as wins_{n}", f"prob as prob_{n}"
        )
        for n in (0, 1)
    )
    joined = even_blocks.join(odd_blocks, ["team", "pair"], "full").fillna(
        {"wins_0": 0, "wins_1": 0, "prob_0": 1.0, "prob_1": 1.0}
    )
    by_win_total = joined.groupBy(
        "team", F.col("pair").alias("block"), F.expr("wins_0 + wins_1").alias("wins")
    )
    return by_win_total.agg(F.sum(F.expr("prob_0 * prob_1")).alias("prob"))


def round_robin_shares(teams: DataFrame, bundle: Bundle, max_error: float) -> DataFrame:
    """Estimate each team's mean neutral-site win probability against the rest of its league, within `max_error`.

    `teams` is a snapshot with a `league` column. A logistic model reduces a team to a weighted sum of its
    form, so the bundle gives a strength vector with one coordinate per model. Each league's vectors are
    binned on a grid, and a team is scored once against the centroid of each non-empty cell. Every opponent
    is included, but the cost per team scales with the spread of strengths rather than the league's size.
    """
    if bundle.calibrator.curve != PROBABILITY:
        raise ValueError(
            "the error can only be bounded for a calibrator over the raw probability"
        )
    models = bundle.linear_models()
    axes = range(len(models))
    feature_names = diff_names(get_packed_names(teams, FORM_MEANS))
    cell_width = _max_cell_width(bundle.calibrator.slope, max_error)
    strength = F.array(
        *[model.weighted_sum(feature_names, FORM_MEANS) for model in models]
    ).alias("strength")
    team_strengths = teams.select("team", "league", strength)
    team_strengths = materialize(
        team_strengths.withColumn(
            "own_cell",
            F.transform("strength", lambda value: F.rint(value / cell_width)),
        )
    )

    cells = team_strengths.groupBy("league", F.col("own_cell").alias("cell")).agg(
        F.count("*").alias("n_members"),
        F.array(*[F.sum(F.col("strength")[axis]) for axis in axes]).alias("mass"),
    )
    salt_counts = Lookup(
        team_strengths.groupBy("league").agg(
            F.ceil(F.count("*") / TEAMS_PER_TASK).alias("n_parts")
        )
    )
    cells = salt_counts.attach(cells, ["league"]).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
    )
    team_strengths = salt_counts.attach(team_strengths, ["league"]).withColumn(
        "part", F.pmod(F.xxhash64("team"), F.col("n_parts"))
    )
    team_cell_pairs = team_strengths.join(cells.hint("merge"), ["league", "part"])

    is_own_cell = (F.col("cell") == F.col("own_cell")).cast("int")
    n_opponents = F.col("n_members") - is_own_cell
    own_strength = [F.col("strength")[axis] for axis in axes]
    strength_diffs = [
        own_strength[axis]
        - F.try_divide(
            F.col("mass")[axis] - is_own_cell * own_strength[axis], n_opponents
        )
        for axis in axes
    ]
    win_prob_home = bundle.prob_from_log_odds(
        model.intercept + diff for model, diff in zip(models, strength_diffs)
    )
    win_prob_away = 1 - bundle.prob_from_log_odds(
        model.intercept - diff for model, diff in zip(models, strength_diffs)
    )
    return team_cell_pairs.groupBy("team", "league").agg(
        F.sum(n_opponents).alias("n_opponents"),
        F.try_divide(
            F.sum(n_opponents * (win_prob_home + win_prob_away) / 2), F.sum(n_opponents)
        ).alias("win_share"),
    )


def _max_cell_width(slope: float, max_error: float) -> float:
    """Return the largest cell width that keeps the centroid approximation within `max_error`.

    First-order terms cancel around the centroid. The remainder is at most half the curvature of
    the calibrated probability times the within-cell variance, which is at most width^2 / 4.
    """
    curvature = _SIGMOID_MAX_SECOND_DERIVATIVE * (slope**2 / 16 + abs(slope) / 4)
    return math.sqrt(8 * max_error / curvature) if curvature else 1.0
