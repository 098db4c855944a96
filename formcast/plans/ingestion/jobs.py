"""Jobs that ingest external data or export it as CSV."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.operators.form import METRIC_VALUES
from formcast.operators.training_set import build_training_set
from formcast.packing import pack_columns, unpack
from formcast.plans import stages
from formcast.plans.inputs import InputTables
from formcast.schema import GAME_KEYS, INGESTED_SEASONS, TEAM_WEEK_KEYS
from formcast.session import resolve_output_dir, run_concurrently
from formcast.sources import downloads
from formcast.sources.box_score_layout import BOX_SCORE_METRICS
from formcast.sources.csv_tables import (
    normalize_missing_values,
    read_csv_table,
    write_csv_table,
)
from formcast.sources.download_faults import find_download_errors
from formcast.sources.tables import table_path, write_report, write_table


def ingest_seasons(
    spark: SparkSession,
    data_dir: str,
    *,
    seasons: Sequence[int] = INGESTED_SEASONS,
    out_dir: str | None = None,
) -> DataFrame:
    """Land raw schedules and statistics for the given seasons, and return weekly row and distinct key counts."""
    raw_tables = stages.land_raw_tables(
        spark, data_dir, seasons, resolve_output_dir(spark, "ingest_seasons", out_dir)
    )
    schedule_counts, stats_counts = (
        raw_tables[name]
        .groupBy(F.lit(name).alias("dataset"), "season", "week")
        .agg(F.count("*").alias("n_rows"), F.count_distinct(*keys).alias("n_keys"))
        for name, keys in (("schedules", GAME_KEYS), ("team_stats", TEAM_WEEK_KEYS))
    )
    return schedule_counts.unionByName(stats_counts)


def infer_csv_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each downloaded file's schema, to find metrics that a malformed value would turn into strings."""
    return downloads.infer_columns(InputTables(spark, data_dir).raw_files)


def load_schedule_files(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load the downloaded schedule files into one typed table, and quarantine invalid lines."""
    games, rejected = downloads.load_schedules(InputTables(spark, data_dir).raw_files)
    return _write_ingested(
        games,
        rejected,
        "schedules",
        resolve_output_dir(spark, "load_schedule_files", out_dir),
    )


def load_stat_files(
    spark: SparkSession,
    data_dir: str,
    *,
    metrics: Sequence[str] = BOX_SCORE_METRICS,
    out_dir: str | None = None,
) -> DataFrame:
    """Load the downloaded statistics files into one typed table, and quarantine invalid lines."""
    stats, rejected = downloads.load_team_stats(
        InputTables(spark, data_dir).raw_files, metrics
    )
    table = _write_ingested(
        unpack(stats),
        rejected,
        "team_stats",
        resolve_output_dir(spark, "load_stat_files", out_dir),
    )
    return pack_columns(table, metrics, METRIC_VALUES)


def locate_download_faults(
    spark: SparkSession, data_dir: str, *, metrics: Sequence[str] = BOX_SCORE_METRICS
) -> DataFrame:
    """Locate every malformed line and field in the downloads, including values that would load as null."""
    return find_download_errors(InputTables(spark, data_dir).raw_files, metrics)


def training_set_from_files(
    spark: SparkSession,
    data_dir: str,
    *,
    metrics: Sequence[str] = BOX_SCORE_METRICS,
    out_dir: str | None = None,
) -> DataFrame:
    """Save the downloads as files, then build and write the training set using only those files."""
    out = resolve_output_dir(spark, "training_set_from_files", out_dir)
    downloads.save_downloads(InputTables(spark, data_dir).raw_files, f"{out}/downloads")
    files = downloads.read_downloads(spark, f"{out}/downloads")
    load_tasks = [
        partial(downloads.load_schedules, files),
        partial(downloads.load_team_stats, files, metrics),
    ]
    games, stats = run_concurrently(spark, load_tasks)
    write_tasks = [
        partial(
            stages.write_training_set, build_training_set(games.rows, stats.rows), out
        ),
        partial(_quarantine_rejected, games.rejected, "schedules", out),
        partial(_quarantine_rejected, stats.rejected, "team_stats", out),
    ]
    run_concurrently(spark, write_tasks)
    return stages.read_training_set(spark, out)


def schedules_csv_round_trip(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Export the schedule as CSV and read it back with its schema. Missing values are read as null."""
    path = f"{resolve_output_dir(spark, 'schedules_csv', out_dir)}/schedules_csv"
    write_csv_table(
        normalize_missing_values(InputTables(spark, data_dir).schedules), path
    )
    return read_csv_table(spark, path)


def _quarantine_rejected(rejected: DataFrame, name: str, out: str) -> None:
    write_report(rejected, f"{out}/rejected_{name}", f"lines of {name} files rejected")


def _write_ingested(
    df: DataFrame, rejected: DataFrame, name: str, out: str
) -> DataFrame:
    write_tasks = [
        partial(write_table, df, table_path(f"{out}/loaded", name)),
        partial(_quarantine_rejected, rejected, name, out),
    ]
    return run_concurrently(df.sparkSession, write_tasks)[0]
