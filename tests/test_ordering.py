"""Order-dependent results must not change when a group is partitioned into multiple slices."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from formcast.catalog import JOBS
from formcast.operators.feature_stats import describe_feature
from formcast.operators.ordering import (
    SLICE_COL,
    assign_ordered_slices,
    with_running_totals,
)
from tests.support import (
    assert_matches_definition,
    assert_rows_equal,
    collect_rows,
    table,
)


def test_skewed_group_is_split_into_balanced_slices(spark, many_slices):
    df = spark.range(13_000).withColumn(
        "group", F.greatest(F.col("id") - 10_000, F.lit(0))
    )
    sizes = [
        size
        for _, size in collect_rows(
            assign_ordered_slices(df, ["group"], ["id"]).groupBy(SLICE_COL).count()
        )
    ]
    assert len(sizes) == 13
    assert max(sizes) < 1_500


def test_running_totals_continue_across_slices(spark, many_slices):
    rng = random.Random(1)
    groups = {
        "hot": rng.choices(range(-9, 9), k=200),
        "lone": [5],
        "other": rng.choices(range(9), k=20),
    }
    expected = [
        (group, -position, amount, prefix_sum, sum(amounts))
        for group, amounts in groups.items()
        for position, (amount, prefix_sum) in enumerate(
            zip(amounts, itertools.accumulate(amounts, initial=0))
        )
    ]
    df = table(
        spark, "group string, place int, amount int", [row[:3] for row in expected]
    )
    totals = with_running_totals(df, ["group"], [F.desc("place")], ["amount"])
    assert_rows_equal(
        totals.select(*df.columns, "amount_before", "amount_total"), expected
    )


@pytest.mark.parametrize(
    "name", ["line_history", "league_standings", "league_form_table", "ranking_quality"]
)
def test_ordered_jobs_match_sql_definitions_when_sliced(
    spark, league, many_slices, name
):
    assert_matches_definition(JOBS[name](spark, league), name, league)


@pytest.mark.parametrize(
    "values", [[0.0, -0.0, 1.0, 3.0], [float(n * n % 37) for n in range(102)]]
)
def test_quartiles_are_interpolated(spark, many_slices, values):
    expected = (
        len(values),
        np.mean(values),
        np.std(values, ddof=1),
        *np.percentile(values, [0, 25, 50, 75, 100]),
    )
    summary = describe_feature(table(spark, "x double", zip(values)), "x")
    assert_rows_equal(summary, [(*expected, values.count(0.0) / len(values))])


def test_statistics_are_null_with_too_few_values(spark):
    assert_rows_equal(
        describe_feature(table(spark, "x double", []), "x"), [(0, *[None] * 8)]
    )
    assert_rows_equal(
        describe_feature(table(spark, "x double", [(2.0,)]), "x"),
        [(1, 2.0, None, *[2.0] * 5, 0.0)],
    )
