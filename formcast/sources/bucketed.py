"""Parquet tables bucketed by their join keys, so they can be joined without being shuffled.

Spark reads bucketing metadata only from its catalog. The layout is therefore also saved in a sidecar file, which
is used to register the table in sessions that lack it. Tables are external: dropping one keeps its files.
"""

from __future__ import annotations

import hashlib
import json
import math
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formcast.packing import quoted
from formcast.session import settings_changed, get_shuffle_partitions
from formcast.sources.folders import qualified, read_json, write_text

BUCKET_BYTES = 128 * 2**20

_LAYOUT_FILE = "layout.json"
_COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


class BucketedTable(NamedTuple):
    """A bucketed DataFrame with its bucket keys, bucket count and writer-supplied lineage tag (`basis`)."""

    rows: DataFrame
    keys: Sequence[str]
    n_buckets: int
    basis: str

    def attach(
        self,
        df: DataFrame,
        keys: Sequence[Column],
        column: str,
        alias: str,
        **extra_keys: Column,
    ) -> DataFrame:
        """Left join this table's `column` onto `df` by `keys`, naming it `alias`. Only `df` is shuffled.

        If a few stored rows share the same bucket keys, `extra_keys` supplies join keys to disambiguate them.
        """
        join_keys = dict(zip(self.keys, keys)) | extra_keys
        # A key's hash depends on its type. Cast the left side, since casting the stored side would disable bucketing.
        left_keys = {
            f"_{name}": value.cast(self.rows.schema[name].dataType)
            for name, value in join_keys.items()
        }
        right_keys = [f"_stored_{name}" for name in join_keys]
        right_df = self.rows.select(*join_keys, column).toDF(*right_keys, alias)
        left_df = df.withColumns(left_keys).repartition(
            self.n_buckets, *[f"_{name}" for name in self.keys]
        )
        join_conditions = [
            F.col(f"_{name}") == F.col(f"_stored_{name}") for name in self.keys
        ]
        # Use `between`, because Spark would treat an equality as another equi-join key and shuffle both sides.
        join_conditions += [
            F.col(f"_stored_{name}").between(F.col(f"_{name}"), F.col(f"_{name}"))
            for name in extra_keys
        ]
        return left_df.join(right_df.hint("merge"), join_conditions, "left").drop(
            *left_keys, *right_keys
        )


def choose_bucket_count(spark: SparkSession, n_bytes: int) -> int:
    """Return enough buckets for each to fit in a task, and at least the shuffle partition count to avoid a reshuffle."""
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(
        max_buckets,
        max(get_shuffle_partitions(spark), math.ceil(n_bytes / BUCKET_BYTES)),
    )


def write_bucketed(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    n_buckets: int,
    basis: str = "",
    is_grouped: bool = False,
    **options: str,
) -> BucketedTable:
    """Write `df` as one sorted file per bucket, replacing any existing table.

    Data goes to a new subdirectory and the layout is written last, so the previous version stays readable meanwhile.
    Set `is_grouped` if `df` is the result of an aggregation by `keys`, to reuse that shuffle for bucketing.
    `options` are passed to Spark's Parquet writer.
    """
    spark, version = df.sparkSession, uuid.uuid4().hex
    folder = qualified(spark, f"{path}/{version}")
    writer = (
        (df if is_grouped else df.repartition(n_buckets, *keys))
        .write.bucketBy(n_buckets, *keys)
        .sortBy(*keys)
    )
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(n_buckets),
        _COALESCE_PARTITIONS_KEY: "false",
    }
    with settings_changed(spark, shuffle_settings if is_grouped else {}):
        writer.saveAsTable(_table_name(folder), "parquet", path=folder, **options)
    layout = {
        "version": version,
        "keys": list(keys),
        "n_buckets": n_buckets,
        "basis": basis,
    }
    write_text(
        spark,
        f"{path}/{_LAYOUT_FILE}",
        json.dumps({**layout, "schema": df.schema.jsonValue()}),
    )
    return read_bucketed(spark, path)


def read_bucketed(spark: SparkSession, path: str) -> BucketedTable | None:
    """Read the bucketed table written to `path` by any session, or return None if no write has completed."""
    layout = read_json(spark, f"{path}/{_LAYOUT_FILE}")
    if not layout:
        return None
    folder = qualified(spark, f"{path}/{layout['version']}")
    schema = StructType.fromJson(layout["schema"])
    table_name = _table_name(folder)
    keys = ", ".join(map(quoted, layout["keys"]))
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({schema.toNullable().toDDL()}) USING parquet"
        f" CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {layout['n_buckets']:d} BUCKETS LOCATION '{location}'"
    )
    columns = [
        F.col(quoted(field.name)).alias(field.name, metadata=field.metadata)
        for field in schema
    ]
    return BucketedTable(
        spark.table(table_name).select(*columns),
        layout["keys"],
        layout["n_buckets"],
        layout["basis"],
    )


def _table_name(folder: str) -> str:
    return f"formcast_{hashlib.sha256(folder.encode()).hexdigest()[:32]}"
