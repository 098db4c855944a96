import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import PySparkException

from formcast.operators import ratings
from formcast.operators.circuits import split_by_component_size
from formcast.plans.leagues import jobs
from tests.league import read_rows
from tests.support import assert_rows_equal, collect_rows, table

COLUMNS = (
    "season",
    "week",
    "home_team",
    "away_team",
    "game_type",
    "league",
    "home_score",
    "away_score",
)
TYPES = ("int", "int", "string", "string", "string", "string", "double", "double")

# Leagues L1 and L2 share team C, and A plays twice in its first week. L3 is a separate connected component.
GAMES = [
    (2024, 1, "A", "B", "REG", "L1", 30.0, 3.0),
    (2024, 1, "C", "A", "REG", "L1", 7.0, 7.0),
    (2024, 10, "C", "D", "REG", "L2", 0.0, 14.0),
    (2024, 10, "B", "A", "REG", "L1", 20.0, 21.0),
    (2024, 10, "B", "B", "REG", "L1", 20.0, 0.0),
    (2025, 2, "D", "A", "REG", "L2", 9.0, 3.0),
    (2025, 2, "B", "C", "FINAL", "L1", 9.0, 3.0),
    (2025, 2, "C", "D", "REG", "L1", math.inf, 3.0),
    (2024, 1, "X", "Y", "REG", "L3", 3.0, 3.0),
]


def filter_valid_games(games):
    scored_games = [
        game
        for game in games
        if all(score is not None and math.isfinite(score) for score in game[-2:])
    ]
    return sorted({game for game in scored_games if game[2] != game[3]})


def elo_by_hand(games):
    games_by_week = defaultdict(list)
    elo = defaultdict(lambda: 1500.0)
    rows = []
    for game in filter_valid_games(games):
        games_by_week[game[:2]].append(game)
    for week_games in games_by_week.values():
        prev_elo = elo.copy()
        for season, week, home, away, _, _, home_score, away_score in week_games:
            p_home = 1 / (1 + 10 ** ((prev_elo[away] - prev_elo[home]) / 400))
            delta = 20 * (
                (home_score > away_score) + (home_score == away_score) / 2 - p_home
            )
            elo[home], elo[away] = elo[home] + delta, elo[away] - delta
            rows.append(
                (season, week, home, away, prev_elo[home], prev_elo[away], p_home)
            )
    return rows


def ridge_by_hand(games):
    regular_games = [game for game in filter_valid_games(games) if game[4] == "REG"]
    rows = []
    for season in {game[0] for game in regular_games}:
        season_games = [game for game in regular_games if game[0] == season]
        counts = Counter(team for game in season_games for team in game[2:4])
        design = np.array(
            [
                [(team == game[2]) - (team == game[3]) for team in counts]
                for game in season_games
            ]
        )
        margins = np.array([game[6] - game[7] for game in season_games])
        coefs = np.linalg.solve(
            design.T @ design + np.eye(len(counts)), design.T @ margins
        )
        rows += [
            (season, team, n_games, 100 + coef)
            for (team, n_games), coef in zip(counts.items(), coefs)
        ]
    return rows


@pytest.mark.parametrize(
    ("job", "by_hand"),
    [(jobs.elo_baseline, elo_by_hand), (jobs.opponent_adjusted_ratings, ridge_by_hand)],
)
def test_ratings_match_reference_on_dirty_data(spark, league, job, by_hand):
    games = [
        tuple(row[name] for name in COLUMNS) for row in read_rows(league, "schedules")
    ]
    assert_rows_equal(job(spark, league), by_hand(games))


@pytest.mark.parametrize(
    ("rate", "by_hand"),
    [(ratings.elo_ratings, elo_by_hand), (ratings.margin_ratings, ridge_by_hand)],
)
def test_ratings_match_reference_when_component_exceeds_task_limit(
    spark, rate, by_hand
):
    schedules = table(spark, ", ".join(map(" ".join, zip(COLUMNS, TYPES))), GAMES * 2)
    assert_rows_equal(rate(schedules, max_games_per_task=1), by_hand(GAMES))


@pytest.mark.parametrize("max_games_per_task", [1, 100])
def test_solver_raises_on_non_convergence(spark, max_games_per_task):
    schedules = table(spark, ", ".join(map(" ".join, zip(COLUMNS, TYPES))), GAMES)
    with pytest.raises(
        (RuntimeError, PySparkException), match="did not converge in 1 steps"
    ):
        ratings.margin_ratings(schedules, max_games_per_task, max_steps=1).collect()


def test_leagues_linked_by_shared_teams_form_one_component(spark):
    leagues = random.Random(2).sample(range(100), 30)
    edges = [
        (f"L{league}", f"T{n}", f"T{n + 1}")
        for n, league in enumerate(leagues)
        if n != 20
    ]
    games = table(
        spark,
        "league string, home_team string, away_team string",
        [*edges, ("LONE", "X", "Y")],
    )
    small, large = split_by_component_size(games, max_games=19)
    assert_rows_equal(large, [edge[1:] for edge in edges[:20]])
    assert sorted(
        size for _, size in collect_rows(small.groupBy("circuit").count())
    ) == [1, 9]
