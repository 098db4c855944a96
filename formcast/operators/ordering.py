"""Order-dependent operators that scale to groups of any size.

A window function processes each group in a single task, which fails when the data is heavily skewed
towards one game or league. These operators range-partition the rows into balanced slices, compute within
each slice, and combine the results using one summary row per group and slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formcast.session import materialize

SLICE_COL = "_slice"


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key. Map-side partial aggregation means hot keys add no extra cost."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    return df.groupBy(*keys).agg(latest.alias("latest")).select(*keys, "latest.*")


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] = ()
) -> DataFrame:
    """Keep one row per key: the first according to `order_by`, or an arbitrary row if no order is given.

    Spark also applies the rank filter within each task before the shuffle. For wide rows this is
    about twice as fast as `dropDuplicates`, which aggregates every column.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*order_by, *keys)
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def assign_ordered_slices(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Range-partition the rows and add a slice ID that is non-decreasing in each group's sort order.

    The result is materialized so that all downstream consumers and retried tasks see the same slices.
    """
    partitioned = df.repartitionByRange(*group_by, *order_by)
    return materialize(partitioned.withColumn(SLICE_COL, F.spark_partition_id()))


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    value_cols: Sequence[str],
) -> DataFrame:
    """For each value column, add `<col>_before` (sum of the group's preceding rows) and `<col>_total` (group sum).

    `order_by` must be unique within each group, and group keys must not be null.
    """
    sliced = assign_ordered_slices(df, group_by, order_by)
    preceding_frame = (Window.unboundedPreceding, -1)
    slice_window = (
        Window.partitionBy(*group_by, SLICE_COL)
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )
    group_window = Window.partitionBy(*group_by).orderBy(SLICE_COL)
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    slice_sums = sliced.groupBy(*group_by, SLICE_COL).agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    offsets = slice_sums.select(
        *group_by,
        SLICE_COL,
        *[
            F.sum(name)
            .over(group_window.rowsBetween(*preceding_frame))
            .alias(f"{name}_before")
            for name in value_cols
        ],
        *[
            F.sum(name).over(full_group_window).alias(f"{name}_total")
            for name in value_cols
        ],
    )
    zero = F.lit(0)
    running_totals = {
        f"{name}_before": F.coalesce(f"{name}_before", zero)
        + F.coalesce(F.sum(name).over(slice_window), zero)
        for name in value_cols
    }
    return (
        sliced.join(offsets, [*group_by, SLICE_COL])
        .withColumns(running_totals)
        .drop(SLICE_COL)
    )


def with_row_numbers(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add `row_no`, the 1-based row number within each group, and `n_rows`, the group size."""
    running_counts = with_running_totals(
        df.withColumn("_row", F.lit(1)), group_by, order_by, ["_row"]
    )
    numbered = running_counts.withColumns(
        {"row_no": F.col("_row_before") + 1, "n_rows": F.col("_row_total")}
    )
    return numbered.drop("_row", "_row_before", "_row_total")
