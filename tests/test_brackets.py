import itertools
import random
from collections import Counter

import pytest

from formcast.models.bundle import Bundle
from formcast.models.linear import Calibrator, LinearModel
from formcast.models.store import save_model_bundle
from formcast.operators import brackets, knockout
from formcast.operators.matchups import pick_winner
from formcast.plans.forecasts import jobs
from tests.brute_force import (
    SIMPLE_BUNDLE,
    sigmoid,
    simple_win_probability,
    make_simple_snapshot,
)
from tests.support import assert_rows_equal, run_definition, table

BRACKETS_SCHEMA = "bracket_id bigint, side int, home_team string, away_team string"


def make_scored_bracket(spark, teams, win_probs):
    games = [
        "home_0_away_0",
        "home_1_away_1",
        "home_0_home_1",
        "home_0_away_1",
        "away_0_home_1",
        "away_0_away_1",
    ]
    columns = [
        "bracket_id int",
        *[f"{slot} string" for slot in brackets.SLOTS],
        *[f"p_{g} double" for g in games],
    ]
    return table(spark, ", ".join(columns), [(1, *teams, *win_probs)])


def test_title_odds_match_worked_example(spark):
    bracket_df = make_scored_bracket(spark, "ABCD", [0.6, 0.7, 0.5, 0.8, 0.25, 0.5])
    odds = brackets.title_odds(brackets.bracket_paths(bracket_df))
    expected = [("C", 0.42, 1), ("A", 0.354, 2), ("B", 0.13, 3), ("D", 0.096, 4)]
    assert_rows_equal(
        brackets.rank_title_odds(odds).select("team", "title_prob", "title_rank"),
        expected,
    )
    assert_rows_equal(brackets.title_favourite(odds), [(1, "C", 42.0)])


def test_ties_resolve_to_home_team_for_games_and_lowest_team_code_for_titles(spark):
    picks = brackets.bracket_picks(make_scored_bracket(spark, "baZB", [0.5] * 6))
    assert_rows_equal(
        picks,
        [
            (1, "semifinal_0", "b", 50.0),
            (1, "semifinal_1", "Z", 50.0),
            (1, "title", "B", 25.0),
        ],
    )


def test_pick_winner_reports_win_pct_of_picked_team(spark):
    game = table(
        spark,
        "home_team string, away_team string, p_home double",
        [("A", "B", 0.24996)],
    )
    assert_rows_equal(pick_winner(game).select("pick", "win_pct"), [("B", 75.0)])


def test_strict_forecast_raises_on_unknown_teams(spark):
    snapshot = make_simple_snapshot(spark, dict.fromkeys("ABC", [1.0, 2.0, 3.0]))
    bracket_df = table(
        spark, BRACKETS_SCHEMA, [(1, 0, "A", "B"), (1, 1, "C", "NOBODY")]
    )
    assert_rows_equal(
        brackets.forecast_brackets(bracket_df, snapshot, SIMPLE_BUNDLE), []
    )
    with pytest.raises(ValueError, match="NOBODY"):
        brackets.forecast_brackets(bracket_df, snapshot, SIMPLE_BUNDLE, strict=True)


def test_bundle_without_form_features_still_requires_known_teams(
    spark, league, tmp_path
):
    venue_only = Bundle(
        {"venue": LinearModel(0.0, {"home_field": 50.0})},
        Calibrator(2.0, -1.0),
        ["home_field"],
    )
    save_model_bundle(spark, venue_only, str(tmp_path))
    odds = jobs.forecast_brackets(spark, league, bundle=str(tmp_path)).filter(
        "title_rank = 1"
    )
    valid_ids = [
        row[0]
        for row in run_definition("validate_brackets", league)[1]
        if row[-1] == "ok"
    ]
    assert_rows_equal(
        odds.select("bracket_id", "title_prob"),
        [(bracket_id, sigmoid(1) / 2) for bracket_id in valid_ids],
    )
    for job in (jobs.score_matchups, jobs.score_matchups_as_of):
        assert job(spark, league, bundle=str(tmp_path)).count() == len(
            run_definition(job.__name__, league)[1]
        )


def test_skipped_brackets_are_reported_with_missing_teams(
    spark, league, tmp_path, caplog
):
    jobs.forecast_brackets(spark, league, out_dir=str(tmp_path))
    invalid_rows = [
        row for row in run_definition("validate_brackets", league)[1] if row[-1] != "ok"
    ]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/skipped_brackets"), invalid_rows)
    assert (
        f"{len(invalid_rows)} brackets left out (missing_teams such as NOBODY)"
        in caplog.text
    )


def test_blockwise_knockout_odds_match_brute_force_enumeration(spark):
    rng = random.Random(3)
    form = {team: [rng.uniform(250, 400) for _ in range(3)] for team in "HGFEDCBA"}
    expected = Counter()

    def accumulate_round_odds(remaining_teams, round_no, prior_prob):
        games = list(zip(remaining_teams[::2], remaining_teams[1::2]))
        for winners in itertools.product(*games):
            path_prob = prior_prob
            for (home, away), winner in zip(games, winners):
                p_home = simple_win_probability(
                    form[home], form[away], float(round_no == 1)
                )
                path_prob *= p_home if winner == home else 1 - p_home
            expected.update({(winner, round_no): path_prob for winner in winners})
            if len(winners) > 1:
                accumulate_round_odds(winners, round_no + 1, path_prob)

    teams = list(form)
    accumulate_round_odds(teams, 1, 1.0)
    bracket_df = table(
        spark,
        BRACKETS_SCHEMA,
        [(9, side, *teams[2 * side : 2 * side + 2]) for side in range(4)],
    )
    odds = knockout.round_odds(
        bracket_df, make_simple_snapshot(spark, form), SIMPLE_BUNDLE, block_bits=0
    )
    assert_rows_equal(odds, [(9, *key, prob) for key, prob in expected.items()])
