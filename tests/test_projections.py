import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from formcast.operators import projections
from formcast.plans.forecasts import jobs
from tests.brute_force import (
    SIMPLE_BUNDLE,
    sigmoid,
    simple_win_probability,
    make_simple_snapshot,
)
from tests.support import assert_rows_equal, run_definition, table


@pytest.mark.parametrize("games_per_block", [128, 3])
def test_win_distribution_matches_full_convolution(spark, games_per_block):
    win_probs = [0.0, 1.0, *np.linspace(0.1, 0.9, 9).tolist()]
    forecasts = [
        (week, "BUSY", f"T{week}", win_prob) for week, win_prob in enumerate(win_probs)
    ]
    completed_games = [("BUSY", "DONE", 3.0, 0.0), ("DONE", "BUSY", 7.0, 7.0)]
    distribution = projections.win_distribution(
        table(
            spark,
            "home_team string, away_team string, home_score double, away_score double",
            completed_games,
        ),
        table(
            spark,
            "week int, home_team string, away_team string, p_home double",
            forecasts,
        ),
        games_per_block,
    )
    wins_pmf = np.ones(1)
    for win_prob in win_probs:
        wins_pmf = np.convolve(wins_pmf, [1 - win_prob, win_prob])
    expected = [
        ("DONE", 0, 0, 0, 1.0),
        *[("BUSY", 1 + wins, 1, 11, prob) for wins, prob in enumerate(wins_pmf)],
    ]
    expected += [
        (team, wins, 0, 1, prob)
        for _, _, team, p in forecasts
        for wins, prob in enumerate((p, 1 - p))
    ]
    assert_rows_equal(distribution, expected)


def test_round_robin_shares_stay_within_error_bound_for_large_league(
    spark, monkeypatch
):
    monkeypatch.setattr(projections, "TEAMS_PER_TASK", 40)
    rng = random.Random(5)
    form = {f"big-{n}": [rng.gauss(330, 50) for _ in range(3)] for n in range(150)}
    form |= {
        "big-outlier": [999.0] * 3,
        "two-a": [300.0] * 3,
        "two-b": [301.0] * 3,
        "one-a": [0.0] * 3,
    }
    teams = make_simple_snapshot(spark, form).withColumn(
        "league", F.substring("team", 1, 3)
    )
    expected = []
    for team, team_form in form.items():
        opp_forms = [
            opp_form
            for opponent, opp_form in form.items()
            if opponent != team and opponent[:3] == team[:3]
        ]
        shares = [
            (
                simple_win_probability(team_form, opp_form, 0)
                + 1
                - simple_win_probability(opp_form, team_form, 0)
            )
            / 2
            for opp_form in opp_forms
        ]
        expected.append(
            (
                team,
                team[:3],
                len(opp_forms),
                float(np.mean(shares)) if opp_forms else None,
            )
        )
    assert_rows_equal(
        projections.round_robin_shares(teams, SIMPLE_BUNDLE, max_error=0.01),
        expected,
        tolerance=0.01,
    )


def test_round_robin_strength_approximates_all_pairs_reference(spark, league):
    teams = [
        row[1:] for row in run_definition("team_strengths", league)[1] if row[0] == 2025
    ]
    expected = []
    for team, team_league, slope, intercept, strength, base, _ in teams:
        diffs = np.array(
            [
                np.subtract(strength, row[4])
                for row in teams
                if row[1] == team_league and row[0] != team
            ]
        )
        p_home_win, p_away_loss = (
            sigmoid(slope * sigmoid(base + diff).mean(axis=1) + intercept)
            for diff in (diffs, -diffs)
        )
        expected.append(
            (
                team,
                team_league,
                len(diffs),
                float(np.mean(p_home_win + 1 - p_away_loss) / 2),
            )
        )
    assert_rows_equal(
        jobs.round_robin_strength(spark, league), expected, tolerance=0.01
    )
