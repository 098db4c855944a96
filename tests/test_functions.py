import csv
import io
import math
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from formcast.functions.csv_text import split_cells, split_lines
from formcast.functions.dates import utc_date, utc_monday
from formcast.functions.losses import brier_score, log_loss
from formcast.functions.numbers import coerce_integer, coerce_numeric
from formcast.functions.odds import fair_home_prob, moneyline_to_prob
from tests.support import assert_rows_equal, collect_rows, table


def apply_to_values(spark, column_fn, dtype, values):
    return [
        row[0]
        for row in collect_rows(
            table(spark, f"x {dtype}", zip(values)).select(column_fn(F.col("x")))
        )
    ]


def test_coerce_numeric_accepts_only_finite_ascii_decimals(spark):
    valid = {
        "+130": 130.0,
        " -150 ": -150.0,
        "-1.1e2": -110.0,
        ".5": 0.5,
        "5.": 5.0,
        "0": 0.0,
    }
    invalid = [
        None,
        "",
        " ",
        "EVEN",
        "NaN",
        "inf",
        "1e999",
        "1,200",
        "3½",
        "−150",
        "1d",
        "0x1p3",
        "\t5",
        "5\n",
        "٣",
    ]
    assert apply_to_values(spark, coerce_numeric, "string", [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_coerce_numeric_preserves_finite_doubles(spark):
    values = [0.1, -1e-300, 1.7976931348623157e308, math.nan, -math.inf]
    assert apply_to_values(spark, coerce_numeric, "double", values) == [
        *values[:3],
        None,
        None,
    ]


def test_coerce_integer_accepts_only_32_bit_integers(spark):
    texts = [" +7 ", "-2147483648", "2147483648", "7.0", "1e1", "x"]
    assert apply_to_values(spark, coerce_integer, "string", texts) == [
        7,
        -(2**31),
        None,
        None,
        None,
        None,
    ]


def test_converts_moneylines_to_implied_probabilities(spark):
    moneylines = [
        -150.0,
        130.0,
        -100.0,
        100.0,
        0.0,
        None,
        math.nan,
        math.inf,
        -math.inf,
    ]
    assert apply_to_values(
        spark, moneyline_to_prob, "double", moneylines
    ) == pytest.approx([0.6, 10 / 23, 0.5, 0.5, 1, 0, 0, 0, 0])


def test_fair_home_prob_requires_both_moneylines(spark):
    games = table(spark, "home double, away double", [(-110.0, -110.0), (-150.0, None)])
    assert_rows_equal(
        games.select(fair_home_prob(F.col("home"), F.col("away"))), [(0.5,), (None,)]
    )


def test_brier_score_and_log_loss(spark):
    games = table(
        spark, "y int, p double", [(1, 0.9), (0, 0.2), (1, 0.6), (0, 0.5), (1, None)]
    )
    y, p = F.col("y"), F.col("p")
    assert_rows_equal(
        games.agg(brier_score(y, p), log_loss(y, p)),
        [(0.115, 0.383119)],
        tolerance=1e-6,
    )


def test_log_loss_clips_zero_probability_instead_of_dropping_row(spark):
    games = table(spark, "y int, p double", [(1, 0.0), (1, 1.0)])
    assert_rows_equal(
        games.agg(log_loss(F.col("y"), F.col("p"))), [(-math.log(1e-15) / 2,)]
    )


def test_date_and_week_start_use_utc(spark):
    timestamps = [
        datetime(2025, 12, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=UTC),
    ]
    assert apply_to_values(spark, utc_date, "timestamp", timestamps) == [
        date(2025, 12, 1),
        date(1969, 12, 31),
    ]
    assert apply_to_values(spark, utc_monday, "timestamp", timestamps) == [
        date(2025, 12, 1),
        date(1969, 12, 29),
    ]


def test_splits_lines_on_lf_or_crlf_only(spark):
    bodies = ["\N{BYTE ORDER MARK}a\r\n\r\nb\rc\n \nd", "", None]
    assert apply_to_values(spark, split_lines, "string", bodies) == [
        ["a", "b\rc", " ", "d"],
        [],
        None,
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\\雨', max_size=6), min_size=2, max_size=5),
        min_size=30,
        max_size=60,
    )
)
def test_split_cells_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    assert (
        apply_to_values(spark, split_cells, "string", buffer.getvalue().splitlines())
        == records
    )


def test_split_cells_handles_very_long_quoted_cell(spark):
    cell = 'a,"' * 50_000
    assert apply_to_values(
        spark, split_cells, "string", ['1,"' + cell.replace('"', '""') + '",2']
    ) == [["1", cell, "2"]]
