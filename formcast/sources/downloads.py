"""Parse downloaded CSV files, resolving columns from each file's own header.

Spark's CSV reader applies one schema to all files, but downloads reorder, add, drop and rename
columns. Here each file is a row of (file_id, dataset, fetched_at, body). Its header is resolved once,
and its lines are then repartitioned across the cluster, so one large file is parsed by many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.functions.csv_text import present_cell, split_cells, split_lines
from formcast.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    coerce_integer,
    coerce_numeric,
    matches_pattern,
)
from formcast.operators.form import METRIC_VALUES, NON_METRIC_COLUMNS
from formcast.operators.market import moneyline_aliases
from formcast.operators.ordering import latest_per_key
from formcast.packing import alias_packed
from formcast.schema import GAME_KEYS, SIDES, TEAM_WEEK_KEYS
from formcast.session import materialize, settings_changed, get_shuffle_partitions
from formcast.sources.box_score_layout import BOX_SCORE_METRICS
from formcast.sources.folders import qualified, make_overwrite_writer
from formcast.sources.mounted_files import write_bodies

_FITS_INTEGER = 1
_FITS_DOUBLE = 2
_FITS_BOOLEAN = 4
_DOWNLOAD_PATH_PATTERN = r"/dataset=([^/]+)/download=(-?\d+)_(-?\d+)/[^/]+$"
_LINE_END = "\r\n"


class DatasetLayout(NamedTuple):
    """A dataset's column parsers, required columns and header aliases."""

    dataset: str
    readers: Mapping[str, Callable[[Column], Column]]
    required: Sequence[str]
    aliases: Mapping[str, Sequence[str]]

    def names_of(self, column: str) -> list[str]:
        """Return the accepted header names for a column, in priority order."""
        return list(self.aliases.get(column, [column]))

    def slots(self) -> list[Column]:
        """Return each column's index in `header`, aliased to the column name."""
        return [
            find_header_index(*map(F.lit, self.names_of(column))).alias(column)
            for column in self.readers
        ]

    def values(self) -> dict[str, Column]:
        """Return an expression for each column's typed value. Requires `cells` and the index columns from `slots`."""
        return {
            column: parser(F.get("cells", column))
            for column, parser in self.readers.items()
        }


SCHEDULE_LAYOUT = DatasetLayout(
    "schedules",
    {
        **dict.fromkeys(("season", "week"), coerce_integer),
        **dict.fromkeys(("home_team", "away_team", "game_type"), present_cell),
        **dict.fromkeys(("home_score", "away_score"), coerce_numeric),
        **dict.fromkeys(("home_rest", "away_rest", "div_game"), coerce_integer),
        **dict.fromkeys(
            ("spread_line", "home_moneyline", "away_moneyline"), coerce_numeric
        ),
    },
    required=(*GAME_KEYS, "game_type"),
    aliases={f"{side}_moneyline": moneyline_aliases(side) for side in SIDES},
)

# Metric columns are read in addition to these.
STATS_LAYOUT = DatasetLayout(
    "team_stats",
    {
        "season": coerce_integer,
        "week": coerce_integer,
        "team": present_cell,
        "season_type": present_cell,
    },
    required=(*TEAM_WEEK_KEYS, "season_type"),
    aliases={},
)


class LoadResult(NamedTuple):
    """The latest valid record per key, and the rejected lines with their file and rejection reason."""

    rows: DataFrame
    rejected: DataFrame


def save_downloads(files: DataFrame, folder: str) -> None:
    """Write each body to its own file, encoding the file ID and fetch time in the path.

    On a mounted file system, Spark's writer spawns three processes per file to set permissions and then moves the files
    sequentially. In that case tasks write the files directly, and the writer only sets up and commits the folder.
    """
    download_key = F.concat_ws("_", F.unix_micros("fetched_at"), "file_id")
    bodies = repartition_fixed(
        files.select("dataset", download_key.alias("download"), "body"), "download"
    )
    scheme, _, path = qualified(files.sparkSession, folder).partition(":")
    if scheme == "file":
        sorted_df = bodies.sortWithinPartitions("dataset", "download").withColumn(
            "body", F.col("body").cast("binary")
        )
        bodies = sorted_df.mapInArrow(
            partial(write_bodies, folder=path, line_end=_LINE_END.encode()),
            bodies.schema,
        )
    make_overwrite_writer(bodies, folder).partitionBy("dataset", "download").text(
        folder, lineSep=_LINE_END
    )


def read_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read uncompressed files partitioned as dataset=<name>/download=<fetch time in microseconds>_<file id>."""
    # By default Spark would launch one listing task per download folder.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_shuffle_partitions(spark)
        )
    }
    with settings_changed(spark, listing_conf):
        # The text reader would copy the entire Hadoop configuration for every file.
        files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    dataset, fetched_micros, file_id = (
        F.regexp_extract("_metadata.file_path", _DOWNLOAD_PATH_PATTERN, group)
        for group in (1, 2, 3)
    )
    return files.select(
        file_id.cast("bigint").alias("file_id"),
        dataset.alias("dataset"),
        F.timestamp_micros(fetched_micros.cast("bigint")).alias("fetched_at"),
        F.col("content").cast("string").alias("body"),
    ).coalesce(get_shuffle_partitions(spark))


def load_schedules(files: DataFrame) -> LoadResult:
    """Parse the schedule files into typed rows. Moneylines come from the first alias present in each file."""
    layout = SCHEDULE_LAYOUT
    typed_df = _get_data_lines(files, layout.dataset, layout.slots()).withColumns(
        layout.values()
    )
    return _validate_and_deduplicate(
        typed_df, list(layout.readers), keys=GAME_KEYS, required=layout.required
    )


def load_team_stats(
    files: DataFrame, metrics: Sequence[str] = BOX_SCORE_METRICS
) -> LoadResult:
    """Parse the statistics files into typed rows. Invalid or missing metrics become null without rejecting the row."""
    layout = STATS_LAYOUT
    metric_indices = F.transform(
        F.lit(list(metrics)), lambda name: find_header_index(name)
    ).alias(METRIC_VALUES)
    lines = _get_data_lines(files, layout.dataset, [*layout.slots(), metric_indices])
    columns = layout.values()
    columns[METRIC_VALUES] = F.transform(
        METRIC_VALUES, lambda index: coerce_numeric(F.get("cells", index))
    )
    valid_df, rejected_df = _validate_and_deduplicate(
        lines.withColumns(columns),
        list(columns),
        keys=TEAM_WEEK_KEYS,
        required=layout.required,
    )
    packed_metrics = alias_packed(F.col(METRIC_VALUES), METRIC_VALUES, metrics)
    return LoadResult(
        valid_df.select(*layout.readers, "file_id", packed_metrics), rejected_df
    )


def infer_columns(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-missing values, for each column of each file."""
    lines = _split_lines(files, [F.col("dataset")]).filter(
        F.size("cells") == F.col("width")
    )
    cells = lines.select(
        "file_id",
        "dataset",
        "line_no",
        F.posexplode_outer("cells").alias("slot", "cell"),
    )
    is_data = F.col("line_no") > 0
    cell = F.col("cell")
    type_mask = (
        F.when(matches_pattern(cell, INTEGER_PATTERN), _FITS_INTEGER | _FITS_DOUBLE)
        .when(matches_pattern(cell, f"{DECIMAL_PATTERN}|-?inf"), _FITS_DOUBLE)
        .when(matches_pattern(cell, "(?i:true|false)"), _FITS_BOOLEAN)
        .otherwise(0)
    )
    has_value = is_data & present_cell(cell).isNotNull()
    # Group the header cell separately so that the large aggregation only has to hold counters.
    cell_counts = cells.groupBy(
        "file_id", "dataset", "slot", F.when(~is_data, cell).alias("column_name")
    ).agg(
        F.count_if(is_data).alias("n_cells"),
        F.count_if(has_value).alias("n_present"),
        F.bit_and(F.when(has_value, type_mask)).alias("fits"),
    )
    column_stats = cell_counts.groupBy("file_id", "dataset", "slot").agg(
        F.max("column_name").alias("column_name"),
        F.sum("n_present").alias("n_present"),
        F.sum(F.col("n_cells") - F.col("n_present")).alias("n_missing"),
        _narrowest_type(F.bit_and("fits")).alias("inferred_type"),
    )
    is_metric = (
        (F.col("dataset") == "team_stats")
        & F.col("inferred_type").isin("empty", "integer", "double")
        & ~F.col("column_name").isin(*NON_METRIC_COLUMNS)
    )
    return column_stats.withColumn("is_metric", is_metric).drop("dataset")


def _narrowest_type(type_mask: Column) -> Column:
    return (
        F.when(type_mask.isNull(), "empty")
        .when(type_mask.bitwiseAND(_FITS_INTEGER) > 0, "integer")
        .when(type_mask.bitwiseAND(_FITS_DOUBLE) > 0, "double")
        .when(type_mask.bitwiseAND(_FITS_BOOLEAN) > 0, "boolean")
        .otherwise("string")
    )


def find_header_index(*names: Column) -> Column:
    """Return the 0-based index of the first of `names` present in the header, or null if none is present."""
    positions = [F.array_position("header", name) for name in names]
    return (
        F.coalesce(*[F.when(position > 0, position) for position in positions]) - 1
    ).cast("int")


def repartition_fixed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed partition count, so AQE does not coalesce text that is small but expensive to process."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def _split_lines(files: DataFrame, file_columns: Sequence[Column]) -> DataFrame:
    """Explode files into one row per line with its cells. The header is line 0; `file_columns` may use `header`."""
    split_df = files.withColumn("lines", split_lines(F.col("body")))
    with_header = split_df.withColumn("header", split_cells(F.get("lines", 0))).select(
        "file_id", "fetched_at", "lines", F.size("header").alias("width"), *file_columns
    )
    lines = with_header.select(
        "*", F.posexplode_outer("lines").alias("line_no", "line")
    ).drop("lines")
    lines = repartition_fixed(
        lines.filter(F.col("line").isNotNull()), "file_id", "line_no"
    )
    return lines.withColumn("cells", split_cells(F.col("line")))


def _get_data_lines(
    files: DataFrame, dataset: str, file_columns: Sequence[Column]
) -> DataFrame:
    return _split_lines(files.filter(F.col("dataset") == dataset), file_columns).filter(
        "line_no > 0"
    )


def _validate_and_deduplicate(
    typed_df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    required: Sequence[str],
) -> LoadResult:
    reason = F.when(F.size("cells") != F.col("width"), "wrong_cell_count")
    for name in required:
        reason = reason.when(F.col(name).isNull(), f"unusable_{name}")
    checked_df = typed_df.select(
        *columns, "fetched_at", "file_id", "line_no", "line", reason.alias("reason")
    )
    is_rejected = F.col("reason").isNotNull()
    checked_df = materialize(
        checked_df.withColumn("line", F.when(is_rejected, F.col("line")))
    )
    valid_df = checked_df.filter(~is_rejected).drop("line", "reason")
    latest_df = latest_per_key(
        valid_df, keys, order_by=("fetched_at", "file_id", "line_no")
    )
    return LoadResult(
        latest_df.select(*columns, "file_id"),
        checked_df.filter(is_rejected).select("file_id", "line_no", "reason", "line"),
    )
