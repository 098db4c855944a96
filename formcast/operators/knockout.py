"""Exact round-by-round odds for knockout brackets of any power-of-two size.

Teams are assigned bracket slots (`seat`) in draw order. In round r, teams can meet only if their slots
match in all but the lowest r bits, and bit r-1 distinguishes the home half from the away half.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.models.bundle import Bundle, with_calibrated_prob
from formcast.operators.lookup import Lookup
from formcast.operators.matchups import build_form_lookup, with_serving_features
from formcast.session import materialize, materialize_with_aggregates

# Join large bracket halves in blocks of 2^6 slots to distribute the work across tasks.
BLOCK_BITS = 6


def round_odds(
    brackets: DataFrame,
    snapshot: DataFrame,
    bundle: Bundle,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Compute each team's probability of reaching and winning each round, for every valid bracket.

    First-round games are played at the home team's venue and later games at a neutral venue.
    """
    slots, max_teams = materialize_with_aggregates(
        _assign_bracket_slots(brackets, snapshot), F.max("n_teams")
    )
    contenders = slots.withColumn("win_prob", F.lit(1.0))
    results = []
    for round_no in range(1, (max_teams or 2).bit_length()):
        round_probs = materialize(
            _compute_round_probs(contenders, bundle, round_no, block_bits)
        )
        results.append(round_probs.withColumn("round_no", F.lit(round_no)))
        contenders = slots.filter(F.col("n_teams") > 2**round_no).join(
            round_probs.hint("merge"), ["bracket_id", "team"]
        )
    return reduce(DataFrame.unionByName, results).select(
        "bracket_id", "team", "round_no", "win_prob"
    )


def _assign_bracket_slots(brackets: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return each team's slot and form, for brackets whose sides 0 to 2^k - 1 are filled with distinct known teams."""
    games = brackets.select("bracket_id", "side", "home_team", "away_team").distinct()
    slots = games.select(
        "bracket_id",
        "side",
        F.posexplode(F.array("home_team", "away_team")).alias("venue", "team"),
    )
    slots = slots.select(
        "bracket_id",
        "team",
        (F.col("side").cast("bigint") * 2 + F.col("venue")).alias("seat"),
    )
    slots = build_form_lookup(snapshot).attach(slots, ["team"], "left")
    n_teams = F.count("*")
    is_valid = (
        (n_teams >= 4)
        & (F.bit_count(n_teams) == 1)
        & (F.min("seat") == 0)
        & (F.max("seat") == n_teams - 1)
        & (F.count_distinct("seat") == n_teams)
        & (
            F.count_distinct(F.when(F.col("form").isNotNull(), F.col("team")))
            == n_teams
        )
    )
    bracket_sizes = slots.groupBy("bracket_id").agg(
        F.when(is_valid, n_teams).alias("n_teams")
    )
    return Lookup(bracket_sizes.dropna()).attach(slots, ["bracket_id"])


def _compute_round_probs(
    contenders: DataFrame, bundle: Bundle, round_no: int, block_bits: int
) -> DataFrame:
    """Sum each team's win probability over the round's possible matchups, weighted by matchup probability."""
    slot = F.col("seat")
    n_blocks = 2 ** max(round_no - 1 - block_bits, 0)

    def build_join_side(venue: int, side: str, other_side: str) -> DataFrame:
        return contenders.filter(F.getbit(slot, F.lit(round_no - 1)) == venue).select(
            "bracket_id",
            F.shiftright(slot, round_no).alias("game_no"),
            (F.shiftright(slot, block_bits) % n_blocks)
            .cast("int")
            .alias(f"{side}_block"),
            F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias(
                f"{other_side}_block"
            ),
            *[
                F.col(name).alias(f"{side}_{name}")
                for name in ("team", "form", "win_prob")
            ],
        )

    join_keys = ["bracket_id", "game_no", "home_block", "away_block"]
    games = build_join_side(0, "home", "away").join(
        build_join_side(1, "away", "home").hint("merge"), join_keys
    )
    inputs = with_serving_features(
        games.withColumn("home_field", F.lit(float(round_no == 1))), bundle.inputs
    )
    p_matchup = F.col("home_win_prob") * F.col("away_win_prob")
    p_home = F.col("p_home")
    outcomes = F.stack(
        F.lit(2), "home_team", p_matchup * p_home, "away_team", p_matchup * (1 - p_home)
    )
    win_probs = with_calibrated_prob(bundle, inputs).select(
        "bracket_id", outcomes.alias("team", "win_prob")
    )
    return win_probs.groupBy("bracket_id", "team").agg(
        F.sum("win_prob").alias("win_prob")
    )
