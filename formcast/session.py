"""Spark session configuration, the shared checkpoint directory, and materialization of intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

T = TypeVar("T")

# These settings only affect performance and can be applied to a running session.
TUNING_SETTINGS = {
    # The JVM does not JIT-compile longer methods, which projections of a hundred metrics would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

RECOMMENDED_SETTINGS = {
    **TUNING_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    # Streaming state has one entry per team or game and may not fit in the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These settings only take effect at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

MAX_CONCURRENT_ACTIONS = 8
# Tree training runs a long sequence of small jobs, which allows higher concurrency.
MAX_CONCURRENT_FITS = 12


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `settings`, using the recommended settings as defaults."""
    builder = SparkSession.builder.appName("formcast")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    tune_session(spark, RECOMMENDED_SETTINGS)
    return spark


def tune_session(
    spark: SparkSession, settings: Mapping[str, str] = TUNING_SETTINGS
) -> None:
    """Apply `settings` to a running session without overriding values that are already set."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def settings_changed(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings within a `with` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action for DataFrames created within a `with` block.

    Otherwise the files remain until JVM garbage collection. An explicit session setting takes precedence.
    """
    was_unset = spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
    if was_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by `spark.checkpoint.dir`, which every executor can reach.

    A local session that names none gets a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="formcast-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(
    spark: SparkSession, job_name: str, out_dir: str | None = None
) -> str:
    """Return `out_dir` if given, otherwise a unique path for this run under the checkpoint directory."""
    if out_dir:
        return str(out_dir).rstrip("/")
    return f"{get_checkpoint_dir(spark)}/formcast/{job_name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_wide(rows: DataFrame) -> DataFrame:
    """Materialize `rows` with shuffle cleanup, for shuffles too large to keep on disk alongside the checkpoint."""
    with shuffles_released(rows.sparkSession):
        return materialize(rows.select("*"))


def materialize_with_aggregates(rows: DataFrame, *aggregates: Column) -> tuple:
    """Materialize `rows` and return the DataFrame followed by the values of `aggregates`."""
    checkpointed_df = materialize(rows)
    return checkpointed_df, *checkpointed_df.agg(*aggregates).first()


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize iterative state as a Parquet table in the checkpoint directory.

    A regular checkpoint retains its plan's size estimate. An iterative self-join squares that estimate
    each time, and after a few dozen iterations the number is large enough to stall the optimizer.
    """
    path = resolve_output_dir(rows.sparkSession, "state")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_to_parquet_with_aggregates(
    rows: DataFrame, *aggregates: Column
) -> tuple:
    """Checkpoint `rows`, which must be non-empty, and return it with the aggregates observed during the write."""
    observation = Observation()
    aliased_aggs = [
        aggregate.alias(f"value_{i}") for i, aggregate in enumerate(aggregates)
    ]
    checkpointed_df = checkpoint_to_parquet(rows.observe(observation, *aliased_aggs))
    return checkpointed_df, *[
        observation.get[f"value_{i}"] for i in range(len(aliased_aggs))
    ]


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
