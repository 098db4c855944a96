"""Exact title odds for four-team brackets.

`brackets` has one row per opening game: (bracket_id, side, home_team, away_team). A draw is a
valid bracket pivoted to a single row: (bracket_id, home_0, away_0, home_1, away_1). Its `bracket_id`
may be of any type that Spark can group by.

Two semifinals and four possible finals cover every outcome, so each draw requires scoring six games
and no Monte Carlo simulation.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formcast.functions.losses import predicts_home_win
from formcast.functions.numbers import round_for_comparison
from formcast.models.bundle import Bundle
from formcast.operators.games import explode_teams, has_result
from formcast.operators.lookup import Lookup
from formcast.operators.matchups import (
    to_percentage,
    pick_winner,
    require_scored,
    score_matchups,
)
from formcast.schema import FINAL, GAME_KEYS, SEMIFINAL, SIDES

OK = "ok"
SLOTS = ("home_0", "away_0", "home_1", "away_1")

# Games as (home slot, away slot). A final is at a neutral venue, with side 0 in the home slot.
_SEMIFINALS = (SLOTS[:2], SLOTS[2:])
_FINALS = tuple(itertools.product(*_SEMIFINALS))


def bracket_entrants(brackets: DataFrame) -> DataFrame:
    """Return the distinct (bracket_id, team) pairs, excluding null teams."""
    return (
        brackets.select("bracket_id", explode_teams())
        .filter(F.col("team").isNotNull())
        .distinct()
    )


def find_missing_entrants(entrants: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the entrants whose team is missing from the snapshot."""
    return (
        _with_known_flag(entrants, snapshot)
        .filter(F.col("known").isNull())
        .select(*entrants.columns)
    )


def require_known_entrants(brackets: DataFrame, snapshot: DataFrame) -> None:
    """Raise a ValueError listing any unknown teams, for callers that must not skip a bracket."""
    require_scored(
        find_missing_entrants(bracket_entrants(brackets), snapshot).selectExpr(
            "array(team) AS missing_teams"
        )
    )


def check_brackets(brackets: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Validate each bracket, returning its size, `missing_teams` and `status` (the first failed check, or 'ok')."""
    side = F.col("side")
    games = brackets.select("bracket_id", "side", "home_team", "away_team").distinct()
    game_summary = games.groupBy("bracket_id").agg(
        F.count("*").alias("n_games"),
        ((F.count("*") == 2) & (F.min(side) == 0) & (F.max(side) == 1)).alias("paired"),
    )
    entrants_by_bracket = _with_known_flag(
        bracket_entrants(brackets), snapshot
    ).groupBy("bracket_id")
    entrant_summary = entrants_by_bracket.agg(
        F.count("*").alias("n_entrants"),
        F.sort_array(
            F.collect_list(F.when(F.col("known").isNull(), F.col("team")))
        ).alias("missing_teams"),
    )
    bracket_summary = game_summary.join(
        entrant_summary, "bracket_id", "left"
    ).withColumns(
        {
            "n_entrants": F.coalesce("n_entrants", F.lit(0)),
            "missing_teams": F.coalesce("missing_teams", F.array()),
        }
    )
    status = (
        F.when(~F.col("paired"), "not_two_sides")
        .when(F.col("n_entrants") != len(SLOTS), "not_four_teams")
        .when(F.size("missing_teams") > 0, "missing_team")
        .otherwise(OK)
    )
    return bracket_summary.withColumn("status", status).drop("paired")


def build_four_team_draws(brackets: DataFrame) -> DataFrame:
    """Pivot brackets into draws, keeping those with one game on each of sides 0 and 1 and four distinct teams."""
    games = brackets.select("bracket_id", "side", "home_team", "away_team").distinct()
    slot_cols = [
        F.max(F.when(F.col("side") == side, F.col(f"{venue}_team"))).alias(
            f"{venue}_{side}"
        )
        for side in (0, 1)
        for venue in SIDES
    ]
    draws = games.groupBy("bracket_id").agg(F.count("*").alias("n_games"), *slot_cols)
    return draws.filter((F.col("n_games") == 2) & _has_four_teams()).drop("n_games")


def reconstruct_played_draws(schedules: DataFrame) -> DataFrame:
    """Reconstruct the draw for each decided final. `bracket_id` holds the final's game key and its `champion`.

    Each finalist must have exactly one semifinal that season; the home finalist's semifinal is side 0.
    """
    home_won = F.col("home_score") > F.col("away_score")
    champion = (
        F.when(home_won, F.col("home_team"))
        .otherwise(F.col("away_team"))
        .alias("champion")
    )
    is_decided = (
        (F.col("game_type") == FINAL)
        & has_result()
        & (F.col("home_score") != F.col("away_score"))
    )
    finals = schedules.filter(is_decided).select(*GAME_KEYS, champion).distinct()

    game = F.struct("week", "home_team", "away_team").alias("game")
    appearances = schedules.filter(F.col("game_type") == SEMIFINAL).select(
        "season", game, explode_teams()
    )
    semifinals = appearances.groupBy("season", "team").agg(
        F.min("game").alias("game"), F.max("game").alias("last")
    )
    unique_semifinals = semifinals.filter("game = last").select(
        "season", "team", "game.home_team", "game.away_team"
    )
    for side, venue in enumerate(SIDES):
        join_keys = ["season", f"{venue}_team"]
        finals = finals.join(
            unique_semifinals.toDF(*join_keys, *_SEMIFINALS[side]), join_keys
        )
    return finals.filter(_has_four_teams()).select(
        F.struct(*GAME_KEYS, "champion").alias("bracket_id"), *SLOTS
    )


def score_draws(draws: DataFrame, snapshot: DataFrame, bundle: Bundle) -> DataFrame:
    """Add the home-win probabilities of each draw's six games, as `p_<home slot>_<away slot>`.

    Draws with a team missing from the snapshot are dropped. Draws that have a `season` column are
    scored from that season's snapshot.
    """
    season_keys = [name for name in draws.columns if name == "season"]
    pairings = (*_SEMIFINALS, *_FINALS)
    games = [
        F.struct(
            F.lit(game_no).alias("game_no"),
            F.col(home).alias("home_team"),
            F.col(away).alias("away_team"),
            F.lit(float((home, away) in _SEMIFINALS)).alias("home_field"),
        )
        for game_no, (home, away) in enumerate(pairings)
    ]
    scored = score_matchups(
        draws.select("*", F.inline(F.array(*games))), snapshot, bundle, season_keys
    )
    prob_cols = [
        F.max(F.when(F.col("game_no") == game_no, F.col("p_home"))).alias(
            _prob_column(*slots)
        )
        for game_no, slots in enumerate(pairings)
    ]
    scored_draws = scored.groupBy(*draws.columns).agg(
        F.count("*").alias("n_games"), *prob_cols
    )
    return scored_draws.filter(F.col("n_games") == len(pairings)).drop("n_games")


def bracket_paths(scored_draws: DataFrame) -> DataFrame:
    """Expand each scored draw into its eight possible outcomes, with the champion's `side` and `reach_prob`."""
    reach_probs = {}
    for home, away in _SEMIFINALS:
        reach_probs[home] = F.col(_prob_column(home, away))
        reach_probs[away] = 1 - reach_probs[home]
    paths = []
    for finalists in _FINALS:
        pairing_prob = reach_probs[finalists[0]] * reach_probs[finalists[1]]
        p_home = F.col(_prob_column(*finalists))
        for side, (champion, p_final) in enumerate(
            zip(finalists, (p_home, 1 - p_home))
        ):
            paths.append(
                F.struct(
                    F.col(finalists[0]).alias("finalist_0"),
                    F.col(finalists[1]).alias("finalist_1"),
                    F.col(champion).alias("champion"),
                    pairing_prob.alias("pairing_prob"),
                    (pairing_prob * p_final).alias("path_prob"),
                    F.lit(side).alias("side"),
                    reach_probs[champion].alias("reach_prob"),
                )
            )
    return scored_draws.select("bracket_id", F.inline(F.array(*paths)))


def title_odds(paths: DataFrame) -> DataFrame:
    """Compute each team's title probability by summing over the paths it wins."""
    paths_by_team = paths.groupBy(
        "bracket_id", F.col("champion").alias("team"), "side", "reach_prob"
    )
    return paths_by_team.agg(
        F.least(F.sum("path_prob"), F.col("reach_prob")).alias("title_prob")
    )


def rank_title_odds(odds: DataFrame) -> DataFrame:
    """Add `title_rank`, where 1 is each bracket's most likely champion. Ties are broken by team."""
    rank_window = Window.partitionBy("bracket_id").orderBy(
        round_for_comparison(F.col("title_prob")).desc(), "team"
    )
    return odds.withColumn("title_rank", F.row_number().over(rank_window))


def title_favourite(odds: DataFrame) -> DataFrame:
    """Return each bracket's most likely champion as `pick`, with its `win_pct`."""
    favourites = rank_title_odds(odds).filter("title_rank = 1")
    return favourites.select(
        "bracket_id",
        F.col("team").alias("pick"),
        to_percentage(F.col("title_prob")).alias("win_pct"),
    )


def forecast_draws(draws: DataFrame, snapshot: DataFrame, bundle: Bundle) -> DataFrame:
    """Return ranked title odds for every draw whose teams are all in the snapshot."""
    return rank_title_odds(
        title_odds(bracket_paths(score_draws(draws, snapshot, bundle)))
    )


def forecast_brackets(
    brackets: DataFrame, snapshot: DataFrame, bundle: Bundle, strict: bool = False
) -> DataFrame:
    """Return ranked title odds for the brackets whose `check_brackets` status is 'ok'.

    With `strict`, an entrant missing from the snapshot raises an error instead of its bracket being skipped.
    """
    if strict:
        require_known_entrants(brackets, snapshot)
    return forecast_draws(build_four_team_draws(brackets), snapshot, bundle)


def bracket_picks(scored_draws: DataFrame) -> DataFrame:
    """Return three picks per scored draw, one per `stage`: both semifinals and the title."""
    games = [
        F.struct(
            F.lit(f"semifinal_{side}").alias("stage"),
            F.col(home).alias("home_team"),
            F.col(away).alias("away_team"),
            F.col(_prob_column(home, away)).alias("p_home"),
        )
        for side, (home, away) in enumerate(_SEMIFINALS)
    ]
    semifinal_picks = pick_winner(
        scored_draws.select("bracket_id", F.inline(F.array(*games)))
    )
    title_picks = title_favourite(title_odds(bracket_paths(scored_draws))).withColumn(
        "stage", F.lit("title")
    )
    return semifinal_picks.select("bracket_id", "stage", "pick", "win_pct").unionByName(
        title_picks
    )


def picks_from_odds(odds: DataFrame, draws: DataFrame) -> DataFrame:
    """Derive the same picks as `bracket_picks` from ranked title odds, with one row per bracket."""
    teams = odds.join(draws, "bracket_id")
    reach_prob = F.col("reach_prob")
    is_home = F.col("team").isin(F.col("home_0"), F.col("home_1"))
    p_home = F.max(F.when(is_home, reach_prob)).over(
        Window.partitionBy("bracket_id", "side")
    )
    teams = teams.withColumn("is_picked", predicts_home_win(p_home) == is_home)
    pick_specs = [
        (F.col("is_picked") & (F.col("side") == n), f"pick_{n}", reach_prob, f"pct_{n}")
        for n in (0, 1)
    ]
    pick_specs.append(
        (F.col("title_rank") == 1, "favourite", F.col("title_prob"), "title_pct")
    )
    agg_exprs = [
        F.max(F.when(condition, value)).alias(name)
        for condition, team_col, prob, pct_col in pick_specs
        for name, value in ((team_col, F.col("team")), (pct_col, to_percentage(prob)))
    ]
    return teams.groupBy("bracket_id").agg(*agg_exprs)


def neutral_title_odds(
    draws: DataFrame, snapshot: DataFrame, bundle: Bundle
) -> DataFrame:
    """Compute title odds with each side's finalist in the home slot, and the mean of the two.

    The models' intercepts favour the home slot even when `home_field` is 0, so the assignment matters.
    """
    draw_variants = [
        F.struct(
            F.struct(
                F.col("bracket_id").alias("id"), F.lit(swapped).alias("swapped")
            ).alias("bracket_id"),
            *[F.col(source).alias(slot) for source, slot in zip(slot_order, SLOTS)],
        )
        for swapped, slot_order in ((False, SLOTS), (True, SLOTS[2:] + SLOTS[:2]))
    ]
    paths = bracket_paths(
        score_draws(draws.select(F.inline(F.array(*draw_variants))), snapshot, bundle)
    )
    swapped = F.col("bracket_id.swapped")
    prob = F.col("path_prob")
    return paths.groupBy(
        F.col("bracket_id.id").alias("bracket_id"), F.col("champion").alias("team")
    ).agg(
        F.sum(F.when(~swapped, prob)).alias("title_prob"),
        F.sum(F.when(swapped, prob)).alias("swapped_prob"),
        (F.sum(prob) / 2).alias("neutral_prob"),
    )


def champion_odds(
    schedules: DataFrame, snapshots: DataFrame, bundle: Bundle
) -> DataFrame:
    """Return the champion's pre-semifinal title odds and rank for each decided final."""
    odds = forecast_draws(
        reconstruct_played_draws(schedules).withColumn(
            "season", F.col("bracket_id.season")
        ),
        snapshots,
        bundle,
    )
    favourite = F.first("team").over(
        Window.partitionBy("bracket_id").orderBy("title_rank")
    )
    champions = odds.withColumn("favourite", favourite).filter(
        F.col("team") == F.col("bracket_id.champion")
    )
    return champions.select(
        "bracket_id.*",
        F.col("title_prob").alias("champion_prob"),
        F.col("title_rank").alias("champion_rank"),
        "favourite",
    )


def _with_known_flag(entrants: DataFrame, snapshot: DataFrame) -> DataFrame:
    return Lookup(snapshot.select("team", F.lit(True).alias("known"))).attach(
        entrants, ["team"], "left"
    )


def _has_four_teams() -> Column:
    return F.size(F.array_distinct(F.array_compact(F.array(*SLOTS)))) == len(SLOTS)


def _prob_column(home_slot: str, away_slot: str) -> str:
    return f"p_{home_slot}_{away_slot}"
