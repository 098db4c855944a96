"""Compare estimated playoff odds with exact odds from enumerating all outcomes of a few unplayed games."""

import itertools
import math
import shutil
from collections import Counter, defaultdict

import pytest

from formcast.plans.forecasts.jobs import playoff_race_odds
from tests.league import read_rows, write_rows
from tests.support import assert_rows_equal, collect_rows, run_definition

# Synthetic games: (league, home, away, home margin). A None margin marks an unplayed game. NEW has no form features.
GAMES = [
    *[
        ("OPEN", *game)
        for game in (
            "AB3",
            "CD3",
            "EF0",
            "BC7",
            "AG9",
            "DG2",
            "FG1",
            "HG1",
            "AH4",
            "CH1",
        )
    ],
    *[
        ("OPEN", home, away, None)
        for home, away in ("AC", "BE", "DF", "EA", "FB", "HD", "GE")
    ],
    ("OPEN", "NEW", "A", 30),
    ("OPEN", "NEW", "B", None),
    ("OPEN", "C", "C", 9),
    *[("SETTLED", *game) for game in ("IJ1", "KL1", "AI0")],
    ("SMALL", "a", "Ä", 1),
    ("SMALL", "NA", "a", None),
]


def reference_seedings(league, p_home):
    games = {
        week: game[1:]
        for week, game in enumerate(GAMES)
        if game[0] == league and game[1] != game[2]
    }
    unplayed_weeks = [week for week in games if week in p_home]
    probs = Counter()
    for outcomes in itertools.product((1, 0), repeat=len(unplayed_weeks)):
        results = {
            week: (int(margin) > 0) + (int(margin) == 0) / 2
            for week, (*_, margin) in games.items()
            if margin
        }
        win_shares, point_diff = defaultdict(list), Counter()
        for week, result in (results | dict(zip(unplayed_weeks, outcomes))).items():
            home, away, margin = games[week]
            win_shares[home].append(result)
            win_shares[away].append(1 - result)
            point_diff.update({home: int(margin or 0), away: -int(margin or 0)})
        standings = sorted(
            set(win_shares) - {"NEW"},
            key=lambda t: (-sum(win_shares[t]) / len(win_shares[t]), -point_diff[t], t),
        )
        probs[tuple(standings[:4])] += math.prod(
            abs(1 - won - p_home[week]) for week, won in zip(unplayed_weeks, outcomes)
        )
    return probs


def test_playoff_odds_approximate_exact_enumeration(spark, league, tmp_path):
    data_dir = shutil.copytree(league, tmp_path / "data")
    template = read_rows(league, "schedules")[0]
    games = [
        template
        | {
            "season": 2025,
            "week": week,
            "game_type": "REG",
            "league": name,
            "home_team": home,
            "away_team": away,
        }
        | {"home_score": margin and float(margin), "away_score": margin and 0.0}
        for week, (name, home, away, margin) in enumerate(GAMES)
    ]
    write_rows(data_dir / "schedules.parquet", games * 2)
    p_home = {
        row[1]: row[5]
        for row in run_definition("score_upcoming_games", str(data_dir))[1]
    }
    seedings = [
        (name, *item)
        for name in ("OPEN", "SETTLED")
        for item in reference_seedings(name, p_home).items()
    ]
    brackets = [
        {
            "bracket_id": bracket_id,
            "side": side,
            "home_team": seeds[side],
            "away_team": seeds[3 - side],
        }
        for bracket_id, (_, seeds, _) in enumerate(seedings)
        for side in (0, 1)
    ]
    write_rows(data_dir / "brackets.parquet", brackets)
    exact_odds = defaultdict(Counter)
    for bracket_id, team, _, _, title_prob, _ in run_definition(
        "forecast_brackets", str(data_dir)
    )[1]:
        name, seeds, prob = seedings[bracket_id]
        exact_odds[name, team].update(
            {0: prob * (team == seeds[0]), 1: prob, 2: prob * title_prob}
        )

    odds = collect_rows(playoff_race_odds(spark, str(data_dir)))
    n_unplayed = Counter(
        team for week in p_home if GAMES[week][0] == "OPEN" for team in GAMES[week][1:3]
    )
    contenders = [
        *[("OPEN", team, n_unplayed[team]) for team in "ABCDEFGH"],
        *[("SETTLED", team, 0) for team in "AIJKL"],
    ]
    assert sorted(row[:3] for row in odds) == contenders
    for name, team, _, *estimates in odds:
        for index, estimate in enumerate(estimates):
            p = min(exact_odds[name, team][index], 1)
            assert estimate == pytest.approx(
                p, abs=0.05 * math.sqrt(p * (1 - p)) + 1e-9
            )
    assert [sum(row[column] for row in odds) for column in (3, 4, 5)] == pytest.approx(
        [2, 8, 2]
    )
    assert_rows_equal(playoff_race_odds(spark, str(data_dir)), odds)
