"""Broadcast and salted lookup joins for data with skewed join keys."""

from __future__ import annotations

import copy
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from formcast.packing import quoted
from formcast.schema import SIDES
from formcast.session import materialize, materialize_with_aggregates

MAX_BROADCAST_BYTES = 32 * 2**20

# Keys with more rows than this are salted. The hot key list is broadcast, so it is limited to the most
# frequent keys; the rest are joined unsalted, and each accounts for at most 1 / MAX_HOT_KEYS of the rows.
ROWS_PER_PART = 100_000
MAX_HOT_KEYS = 100_000


class Lookup:
    """A lookup table with one or a few rows per key, materialized once along with a size estimate.

    A table of at most `MAX_BROADCAST_BYTES` is broadcast to avoid shuffling the other side.
    A larger one uses a `salted_join`. `may_broadcast` has no benefit when both sides of the join
    have a similar row count.
    """

    def __init__(self, table: DataFrame, may_broadcast: bool = True):
        self.table, n_bytes = materialize_with_aggregates(
            table, F.sum(_estimate_bytes(F.struct("*"), table.schema))
        )
        self.is_small = may_broadcast and (n_bytes or 0) <= MAX_BROADCAST_BYTES

    def revised(self, table: DataFrame) -> Lookup:
        """Return a copy backed by `table`, skipping size estimation. It must be materialized and no larger than this one."""
        lookup = copy.copy(self)
        lookup.table = table
        return lookup

    def attach(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Join `rows` to the lookup table with an inner, left or left anti join."""
        return self._join(rows, self.table, list(keys), how, spread_by, counted=rows)

    def attach_sides(
        self, games: DataFrame, by: Sequence[str] = (), how: str = "inner"
    ) -> DataFrame:
        """Join on `by` and `team` once per side, adding each non-key column c as home_c and away_c."""
        joined = games
        for side in SIDES:
            table = self.table.toDF(
                *[
                    name if name in by else f"{side}_{name}"
                    for name in self.table.columns
                ]
            )
            joined = self._join(
                joined, table, [*by, f"{side}_team"], how, games.columns, counted=games
            )
        return joined

    def keep(self, aggregated: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Filter an aggregated DataFrame to the keys in this table with a left semi join.

        Spark pushes a broadcast semi join below the aggregation, so unmatched groups are never computed.
        """
        return aggregated.join(
            self.table.hint("broadcast" if self.is_small else "merge"),
            list(keys),
            "left_semi",
        )

    def _join(
        self,
        rows: DataFrame,
        table: DataFrame,
        keys: list[str],
        how: str,
        spread_by: Sequence[str],
        counted: DataFrame,
    ) -> DataFrame:
        if self.is_small:
            return rows.join(F.broadcast(table), keys, how)
        return salted_join(
            rows, table, keys, how, spread_by, find_hot_keys(counted.select(*keys))
        )


def find_hot_keys(keys: DataFrame) -> DataFrame:
    """Return the keys that have too many rows for one task, with the number of salt buckets each needs."""
    bucket_counts = keys.groupBy(*keys.columns).agg(
        F.ceil(F.count("*") / ROWS_PER_PART).alias("_n_parts")
    )
    hot_keys = (
        bucket_counts.filter("_n_parts > 1")
        .orderBy(F.desc("_n_parts"), *keys.columns)
        .limit(MAX_HOT_KEYS)
    )
    return hot_keys.select(_composite_key(keys.columns).alias("_key"), "_n_parts")


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
    hot: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that hashes each hot key's rows into salt buckets and replicates its `table` rows to each.

    The salt hashes the `spread_by` columns (default: all). Exact duplicates get the same salt, so deduplicate first.
    `hot` defaults to `find_hot_keys` on the keys of `rows`. Overriding it affects task balance, but not the result.
    """
    rows, table = salt_join_sides(
        rows,
        table,
        keys,
        spread_by,
        find_hot_keys(rows.select(*keys)) if hot is None else hot,
    )
    # Force a sort-merge join: Spark estimates arrays at one element and might broadcast an oversized table.
    return rows.join(table.hint("merge"), [*keys, "_part"], how).drop("_part")


def salt_join_sides(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    hot: DataFrame,
) -> list[DataFrame]:
    """Return both sides of a `salted_join` with the salt column `_part`, for callers that combine them another way."""
    is_hot = _composite_key(keys) == F.col("_key")
    n_buckets = F.coalesce("_n_parts", F.lit(1))
    row_salt = F.pmod(F.xxhash64(*map(quoted, spread_by or rows.columns)), n_buckets)
    all_salts = F.explode(F.sequence(F.lit(0), n_buckets - 1))
    return [
        side.join(F.broadcast(hot), is_hot, "left")
        .withColumn("_part", salt)
        .drop("_key", "_n_parts")
        for side, salt in ((rows, row_salt), (table, all_salts))
    ]


def make_reusable_join(keys: DataFrame) -> Callable[..., DataFrame]:
    """Return a join function of (rows, table, keys, how) for repeated joins on these keys, detecting skew only once."""
    hot = materialize(find_hot_keys(keys))
    return type(keys).join if hot.isEmpty() else partial(salted_join, hot=hot)


def _composite_key(keys: Sequence[str]) -> Column:
    """Combine the keys into a struct for null-safe comparison, independent of column names."""
    return F.struct(*[F.col(name).alias(f"key_{i}") for i, name in enumerate(keys)])


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the value's size in bytes within a Spark row."""
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            start=F.lit(16),
        )
    if isinstance(kind, ArrayType):
        element_bytes = F.aggregate(
            value,
            F.lit(0).cast("long"),
            lambda acc, x: acc + _estimate_bytes(x, kind.elementType),
        )
        is_numeric = isinstance(kind.elementType, NumericType)
        return 24 + F.coalesce(
            8 * F.array_size(value) if is_numeric else element_bytes, F.lit(0)
        )
    if isinstance(kind, StringType | BinaryType):
        return 16 + F.coalesce(F.octet_length(value), F.lit(0))
    return F.lit(8)
