"""Small synthetic league datasets for tests. Stronger teams gain more yards and win more often.

The tables deliberately include dirty data: duplicates, nulls, NaN, malformed text, late rows and unusual team codes.
"""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SEASONS = (2021, 2022, 2023, 2024, 2025)
REGULAR_WEEKS = (1, 2, 3, 4, 6, 7, 8, 9, 10, 11, 12)
LEAGUES = {
    "NORTH": ["A", "B", "C", "D", "E", "F", "G", "H", "I", "J", "K", "L"],
    "south": ["a", " A", "Ä", "", "NA", 'q"t', "x,y", "𝔸"],
}
METRICS = ("yards", "turnovers", "pass_yards", "rush_yards", "home_yards", "fg_pct")
MALFORMED_ODDS = (
    None,
    "",
    "EVEN",
    "NaN",
    "inf",
    "1,200",
    "−150",
    "1e999",
    "1d",
    "0",
    "-0",
    " -150 ",
    "+130",
    "-1.1e2",
)

_INT = pa.int32()
_TEXT = pa.string()
_DOUBLE = pa.float64()
_TIME = pa.timestamp("us", "UTC")
_COLUMN_TYPES = {
    **dict.fromkeys(
        (
            "season",
            "week",
            "home_rest",
            "away_rest",
            "div_game",
            "side",
            "slot",
            *METRICS[:-1],
        ),
        _INT,
    ),
    **dict.fromkeys(
        ("update_id", "correction_id", "matchup_id", "bracket_id", "file_id"),
        pa.int64(),
    ),
    **dict.fromkeys(
        ("home_score", "away_score", "home_field", "weight", "fg_pct"), _DOUBLE
    ),
    **dict.fromkeys(("kickoff", "published_at", "requested_at", "fetched_at"), _TIME),
    "is_official": pa.bool_(),
}

_BUNDLES = {
    "live": {
        "recent": {
            "intercept": 0.2,
            "w3_yards_diff": 0.01,
            "w8_unknown_diff": 0.3,
            "rest_diff": 0.02,
        },
        "steady": {
            "intercept": 0.1,
            "w8_yards_diff": 0.008,
            "s_turnovers_diff": -0.1,
            "s_home_yards_diff": 0.01,
        },
        "market": {
            "home_field": 0.25,
            "market_prob_diff": 0.7,
            "spread_line_home": 0.05,
            "div_game": -0.1,
        },
        "calibrator": {"intercept": -2.0, "p_raw": 4.0},
    },
    "unlisted": {
        "only": {"s_fg_pct_diff": 0.02, "home_win": 5.0},
        "calibrator": {"p_raw": 1.0},
    },
    "uncalibrated": {"only": {"intercept": 0.1}},
    "featureless": {"only": {"intercept": 0.1}, "calibrator": {"p_raw": 1.0}},
}


def write_rows(path: Path, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the input tables' column types."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema([(name, _COLUMN_TYPES.get(name, _TEXT)) for name in rows[0]])
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from the data directory as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_league(folder: Path) -> None:
    """Generate all input tables and write them as Parquet files."""
    rng = random.Random(7)
    games, stats = _make_seasons(rng)
    base_tables = {
        "schedules": games,
        "team_stats": stats,
        "schedule_updates": _make_updates(rng, games),
        "stat_corrections": _make_corrections(rng, stats),
        "matchups": _make_matchups(rng),
        "brackets": _make_brackets(rng),
    }
    for name, rows in base_tables.items():
        rows = rows + rng.choices(rows, k=len(rows) // 10)
        write_rows(folder / f"{name}.parquet", rng.sample(rows, len(rows)))
    write_rows(folder / "raw_files.parquet", _make_downloads(rng, games, stats))
    terms = [
        {"bundle": bundle, "component": component, "term": term, "weight": weight}
        for bundle, components in _BUNDLES.items()
        for component, weights in components.items()
        for term, weight in weights.items()
    ]
    write_rows(folder / "model_terms.parquet", terms)
    live_features = sorted(
        {row["term"] for row in terms if row["bundle"] == "live"}
        - {"intercept", "p_raw"}
    )
    features_by_bundle = {
        "live": live_features,
        "unlisted": ["home_field"],
        "uncalibrated": ["div_game"],
        "list_only": ["div_game"],
    }
    features = [
        {"bundle": b, "slot": n, "feature": f}
        for b, names in features_by_bundle.items()
        for n, f in enumerate(names)
    ]
    write_rows(folder / "bundle_features.parquet", features[::-1])


def _kickoff_time(season: int, week: int) -> datetime:
    return datetime(season, 9, 28, 23, tzinfo=UTC) + timedelta(weeks=week)


def _maybe_corrupt(rng: random.Random, value, *replacements):
    return rng.choice(replacements) if rng.random() < 0.06 else value


def _make_seasons(rng: random.Random) -> tuple[list[dict], list[dict]]:
    games, stats = [], []
    for season in SEASONS:
        for league, teams in LEAGUES.items():
            strength = {team: rng.gauss(0, 8) for team in teams}
            schedule = []
            for week in REGULAR_WEEKS:
                shuffled_teams = rng.sample(teams, len(teams))
                schedule += [
                    (week, "REG", home, away)
                    for home, away in zip(shuffled_teams[::2], shuffled_teams[1::2])
                ]
            a, b, c, d = rng.sample(teams, 4)
            schedule += [(13, "SF", a, b), (13, "SF", c, d), (14, "FINAL", d, a)]
            for week, game_type, home, away in schedule:
                games.append(
                    _make_game(
                        rng,
                        league,
                        season,
                        week,
                        game_type,
                        home,
                        away,
                        strength[home] - strength[away],
                    )
                )
                for team, opponent in ((home, away), (away, home)):
                    if rng.random() > 0.04:
                        stats.append(
                            _make_box_score(
                                rng, games[-1], team, opponent, strength[team]
                            )
                        )
    edge_cases = [
        (2, "REG", "A", "A"),
        (5, "REG", "B", "a"),
        (5, "REG", "a", "B"),
        (5, "reg", "C", "D"),
    ]
    edge_cases += [
        (15, "QF", "E", "E"),
        (5, "REG", "NEW", "F"),
        (11, "REG", "NEW", "G"),
    ]
    games += [
        _make_game(rng, "NORTH", season, *game, edge=0)
        for season in (2023, 2025)
        for game in edge_cases
    ]
    stats.append(_make_box_score(rng, games[-1], "ONCE", None, 0))
    return games, stats


def _make_game(
    rng: random.Random,
    league: str,
    season: int,
    week: int,
    game_type: str,
    home: str,
    away: str,
    edge: float,
):
    is_played = (season, week) < (2025, 10)
    favourite_odds = str(-105 - round(12 * abs(edge)))
    underdog_odds = f"+{100 + round(10 * abs(edge))}"
    scores = [
        float(max(round(mean + rng.gauss(0, 6)), 0))
        for mean in (23 + edge / 2, 21 - edge / 2)
    ]
    return {
        "season": season,
        "week": week,
        "game_type": game_type,
        "home_team": home,
        "away_team": away,
        "home_score": (
            _maybe_corrupt(rng, scores[0], None, math.nan, math.inf)
            if is_played
            else None
        ),
        "away_score": scores[1] if is_played else _maybe_corrupt(rng, None, math.nan),
        "home_rest": _maybe_corrupt(rng, rng.randint(6, 8), None),
        "away_rest": rng.randint(6, 8),
        "div_game": _maybe_corrupt(rng, rng.randint(0, 1), None),
        "spread_line": _maybe_corrupt(rng, str(round(edge * 2) / 2), *MALFORMED_ODDS),
        "home_moneyline": _maybe_corrupt(
            rng, favourite_odds if edge >= 0 else underdog_odds, *MALFORMED_ODDS
        ),
        "away_moneyline": _maybe_corrupt(
            rng, underdog_odds if edge >= 0 else favourite_odds, *MALFORMED_ODDS
        ),
        "league": league,
        "kickoff": _maybe_corrupt(rng, _kickoff_time(season, week), None),
        "game_notes": _maybe_corrupt(
            rng, None, "", "NA", ' a, "b" \\ \n c\r\n\r雨 ', "#", '"'
        ),
    }


def _make_box_score(
    rng: random.Random, game: dict, team: str, opponent: str | None, strength: float
) -> dict:
    delay_hours = _maybe_corrupt(rng, 4, -1, 0, 168, 169, 900)
    return {
        "season": game["season"],
        "week": game["week"],
        "team": team,
        "season_type": _maybe_corrupt(
            rng, "REG" if game["game_type"] == "REG" else "POST", "reg"
        ),
        "league": game["league"],
        "opponent_team": _maybe_corrupt(rng, opponent, None),
        "is_official": rng.random() < 0.9,
        "published_at": _kickoff_time(game["season"], game["week"])
        + timedelta(hours=delay_hours),
        "yards": _maybe_corrupt(
            rng, round(330 + 8 * strength + rng.gauss(0, 30)), None
        ),
        "turnovers": _maybe_corrupt(rng, rng.randint(0, 3), None),
        "pass_yards": round(220 + 8 * strength),
        "rush_yards": None if game["season"] == 2025 else rng.randint(40, 180),
        "home_yards": rng.randint(0, 40),
        "fg_pct": _maybe_corrupt(
            rng, rng.randint(0, 400) / 4, None, math.nan, math.inf, -math.inf
        ),
    }


def _make_updates(rng: random.Random, games: list[dict]) -> list[dict]:
    games_to_update = rng.sample(games, 25) + [{**games[0], "week": 30}]
    updates = []
    for update_id in rng.sample(range(1000), 300):
        game = {
            name: value
            for name, value in rng.choice(
                games_to_update + games_to_update[:1] * 12
            ).items()
            if name != "game_notes"
        }
        published_at = _kickoff_time(game["season"], game["week"]) + timedelta(
            hours=6 * rng.randint(-10, 3)
        )
        betting_lines = {
            "spread_line": _maybe_corrupt(rng, "3", *MALFORMED_ODDS),
            "home_moneyline": _maybe_corrupt(
                rng, rng.choice(["+130", "130.0", "130", "140"]), *MALFORMED_ODDS
            ),
            "away_moneyline": "-150",
        }
        change_type = _maybe_corrupt(rng, "upsert", "delete")
        updates.append(
            {
                "update_id": update_id,
                "change_type": change_type,
                "published_at": published_at,
                **game,
                **betting_lines,
            }
        )
    final_delete = {
        **updates[0],
        "update_id": 1000,
        "change_type": "delete",
        "published_at": _kickoff_time(2026, 1),
    }
    return [*updates, final_delete]


def _make_corrections(rng: random.Random, stats: list[dict]) -> list[dict]:
    stats_to_correct = rng.sample(stats, 20)
    return [
        {
            "correction_id": correction_id,
            **{
                key: value
                for key, value in rng.choice(stats_to_correct).items()
                if key in ("season", "week", "team")
            },
            **_maybe_corrupt(rng, {}, {"team": "NOBODY"}),
            "metric": _maybe_corrupt(
                rng, rng.choice(("yards", "fg_pct")), "week", "league", "YARDS"
            ),
            "new_value": rng.choice(
                [str(rng.randint(0, 500)), "12.5", rng.choice(MALFORMED_ODDS)]
            ),
            "published_at": _kickoff_time(2026, rng.randint(1, 3)),
        }
        for correction_id in range(80)
    ]


def _make_matchups(rng: random.Random) -> list[dict]:
    teams = [*LEAGUES["NORTH"], *LEAGUES["south"], "ONCE", "NOBODY", None]
    return [
        {
            "matchup_id": matchup_id,
            "home_team": rng.choice(teams),
            "away_team": rng.choice(teams),
            "home_field": rng.choice([1.0, 1.0, 0.0, 0.5, None, math.nan, math.inf]),
            "requested_at": _kickoff_time(2025, rng.randint(0, 20))
            + timedelta(hours=rng.choice([3, 4, 5])),
        }
        for matchup_id in range(250)
    ]


def _make_brackets(rng: random.Random) -> list[dict]:
    teams = [*LEAGUES["NORTH"], *LEAGUES["south"], "ONCE"]
    entrant_lists = [rng.sample(teams, size) for size in (4,) * 12 + (2, 6, 8, 16)]
    brackets = [
        list(zip(range(len(entrants)), entrants[::2], entrants[1::2]))
        for entrants in entrant_lists
    ]
    brackets += [
        [(0, "A", "B"), (1, "C", "NOBODY")],
        [(0, "A", "B"), (1, "C", "A")],
        [(0, "A", "B"), (1, "C", None)],
        [(0, None, None), (1, None, None)],
        [(0, "A", "B"), (0, "C", "D")],
        [(0, "A", "B"), (2, "C", "D")],
        [(-1, "A", "B"), (1, "C", "D")],
        [(0, "A", "B"), (1, "C", "D"), (1, "E", "F"), (3, "G", "H")],
    ]
    return [
        {"bracket_id": bracket_id, "side": side, "home_team": home, "away_team": away}
        for bracket_id, bracket in enumerate(brackets)
        for side, home, away in bracket
    ]


def _make_downloads(
    rng: random.Random, games: list[dict], stats: list[dict]
) -> list[dict]:
    rename_maps = [
        {},
        {"home_moneyline": "home_ml", "away_moneyline": "moneyline_away"},
        {"spread_line": "home_ml"},
    ]
    files = [
        ("schedules", None),
        ("team_stats", ""),
        ("schedules", "season,week\n"),
        ("team_stats", "a,a\n1,x"),
    ]
    for dataset, rows in (("schedules", games[:80]), ("team_stats", stats[:160])):
        for rename_map in rename_maps:
            columns = [
                name
                for name in rows[0]
                if name not in ("kickoff", "published_at", "game_notes")
            ]
            rng.shuffle(columns)
            lines = [[rename_map.get(name, name) for name in columns]]
            for row in rng.choices(rows, k=len(rows)):
                overrides = {
                    c: _maybe_corrupt(rng, row[c], "x", "NA", " 7 ")
                    for c in columns
                    if c in ("week", "yards")
                }
                cells = [overrides.get(name, row[name]) for name in columns]
                lines.append(
                    _maybe_corrupt(rng, cells, cells[1:], [*cells, ""], [], lines[0])
                )
            body = io.StringIO()
            csv.writer(body, lineterminator=rng.choice(["\n", "\r\n"])).writerows(lines)
            files.append(
                (dataset, rng.choice(["", "\N{BYTE ORDER MARK}"]) + body.getvalue())
            )
    return [
        {
            "file_id": file_id,
            "dataset": dataset,
            "fetched_at": _kickoff_time(2026, rng.randint(1, 2)),
            "body": body,
        }
        for file_id, (dataset, body) in enumerate(files)
    ]
