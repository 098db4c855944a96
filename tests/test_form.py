import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formcast.operators import form
from formcast.packing import get_packed_names, unpack
from formcast.sources.tables import read_table
from tests.support import assert_rows_equal, collect_rows, table

STATS_SCHEMA = "season int, week int, team string, season_type string, x double"

# (week, x, last-3 mean, last-8 mean, season mean). Means cover prior games only. Week 5 is a bye.
SEASON_ROWS = [
    (1, 10.0, None, None, None),
    (2, 20.0, 10.0, 10.0, 10.0),
    (3, None, 15.0, 15.0, 15.0),
    (4, 40.0, 15.0, 15.0, 15.0),
    (6, 50.0, 30.0, 70 / 3, 70 / 3),
    (7, 60.0, 45.0, 30.0, 30.0),
    (8, 70.0, 50.0, 36.0, 36.0),
    (9, 80.0, 60.0, 250 / 6, 250 / 6),
    (10, 90.0, 70.0, 330 / 7, 330 / 7),
    (11, 100.0, 80.0, 410 / 7, 52.5),
]


@pytest.fixture(params=["windows", "vectors"])
def either_method(request, monkeypatch):
    monkeypatch.setattr(
        form, "MAX_WINDOW_COLUMNS", 1000 if request.param == "windows" else 0
    )


def make_season_stats(spark, missing=None):
    return table(
        spark,
        STATS_SCHEMA,
        [
            (2025, week, "A", "REG", missing if x is None else x)
            for week, x, *_ in SEASON_ROWS
        ],
    )


@pytest.mark.parametrize("missing", [None, math.nan, -math.inf])
def test_window_frame_counts_missing_values_but_not_byes(spark, either_method, missing):
    expected = [(2025, week, "A", means) for week, _, *means in SEASON_ROWS]
    stats = make_season_stats(spark, missing)
    assert_rows_equal(form.rolling_features(stats.union(stats)), expected)


def test_snapshot_excludes_latest_game_unless_requested(spark, either_method):
    extra_df = table(
        spark,
        STATS_SCHEMA,
        [
            (2025, 3, "B", "REG", 7.0),
            (2025, 19, "A", "POST", 1.0),
            (2024, 1, "C", "REG", 1.0),
        ],
    )
    stats = make_season_stats(spark).union(extra_df)
    assert_rows_equal(
        form.team_snapshot(stats, 2025),
        [("A", 2025, 11, [80.0, 410 / 7, 52.5]), ("B", 2025, 3, [0.0] * 3)],
    )
    expected_with_latest = [
        ("A", 2025, 11, [90.0, 70.0, 520 / 9]),
        ("B", 2025, 3, [7.0] * 3),
    ]
    assert_rows_equal(
        form.team_snapshot(stats, 2025, include_latest=True), expected_with_latest
    )


def test_extreme_value_outside_window_frame_does_not_affect_mean(spark, either_method):
    stats = table(
        spark,
        STATS_SCHEMA,
        [
            (2025, week, "A", "REG", x)
            for week, x in enumerate([1e300, 1.0, 2.0, 3.0, 0.0])
        ],
    )
    assert_rows_equal(
        form.team_snapshot(stats, 2025, only=["w3_x"]), [("A", 2025, 4, [2.0])]
    )


def test_window_and_vectorized_methods_match_exactly(spark, league, monkeypatch):
    stats = (
        read_table(spark, league, "team_stats")
        .selectExpr("*", "fg_pct / 7 as inexact")
        .repartition(5)
    )
    feature_names = ["w2_inexact", "s_inexact", "w5_yards", "s_rush_yards"]
    window_result = collect_rows(
        form.rolling_features(stats, windows=(2, 5), only=feature_names)
    )
    monkeypatch.setattr(form, "MAX_WINDOW_COLUMNS", 0)
    assert_rows_equal(
        form.rolling_features(stats, windows=(2, 5), only=feature_names),
        window_result,
        tolerance=0,
    )


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.none() | st.floats(width=32)] * 2), min_size=6, max_size=14
    ),
    st.integers(0, 5),
)
def test_rolling_features_do_not_leak_current_or_future_weeks(spark, values, cutoff):
    rows = [(2025, week, "kept", "REG", old) for week, (old, _) in enumerate(values)]
    rows += [
        (2025, week, "changed", "REG", old if week < cutoff else new)
        for week, (old, new) in enumerate(values)
    ]
    means = {
        (team, week): means
        for _, week, team, means in collect_rows(
            form.rolling_features(table(spark, STATS_SCHEMA, rows))
        )
    }
    assert all(
        means["kept", week] == means["changed", week] for week in range(cutoff + 1)
    )


def test_metric_columns_are_inferred_by_type_regardless_of_name(spark):
    schema = "week bigint, `a.b c` int, team string, ok boolean, season bigint, note string, home_yards float"
    stats = table(
        spark,
        schema,
        [(1, 4, "A", True, 2025, "x", 1.5), (2, 6, "A", False, 2025, "3", 2.5)],
    )
    wide_df = unpack(form.rolling_features(stats, windows=[2]))
    assert wide_df.columns == [
        "season",
        "week",
        "team",
        "w2_a.b c",
        "s_a.b c",
        "w2_home_yards",
        "s_home_yards",
    ]
    assert_rows_equal(wide_df.filter("week = 2"), [(2025, 2, "A", 4.0, 4.0, 1.5, 1.5)])


def test_explicit_string_metric_ignores_only_non_numeric_values(spark):
    stats = table(
        spark,
        "season int, week int, team string, x string",
        [(1, n, "A", x) for n, x in enumerate("4?8")],
    )
    features = form.rolling_features(stats, metrics=["x"], windows=[])
    assert get_packed_names(features, form.FORM_MEANS) == ["s_x"]
    assert_rows_equal(
        features.select("week", form.FORM_MEANS), [(0, [None]), (1, [4.0]), (2, [4.0])]
    )


def test_invalid_input_raises_descriptive_error(spark):
    with pytest.raises(ValueError, match="lacks the required columns: team"):
        form.rolling_features(make_season_stats(spark).drop("team"))
    with pytest.raises(ValueError, match="at least one game"):
        form.rolling_features(make_season_stats(spark), windows=[0])
