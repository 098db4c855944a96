"""Team form: rolling means of each metric over a team's recent games in the same season.

For metric `m`, `w3_m` and `w8_m` cover the last 3 and 8 games and `s_m` the season to date. They are
returned in the packed column `form_means`; `packing.unpack` expands it to one column per mean.

All form features are computed with a single shuffle, which groups rows by team and season and
deduplicates them. Each history has one entry per week, so its size is independent of the table size.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    NumericType,
    StructField,
    StructType,
)

from formcast.functions.numbers import coerce_numeric, finite_or_null, finite_or_zero
from formcast.functions.windows import lagged_expanding_mean, lagged_rolling_mean
from formcast.kernels import (
    PACKED_NUMBER_COLUMNS,
    first_of_key_batches,
    forecast_error_batches,
    form_batches,
    means_of_totals,
    narrow_numbers,
    week_total_batches,
)
from formcast.operators.lookup import salted_join
from formcast.packing import (
    reindex_packed,
    double_array,
    name_at_index,
    alias_packed,
    get_packed_names,
    quoted,
    with_packed_column,
)
from formcast.schema import (
    REGULAR_SEASON,
    TEAM_SEASON_KEYS,
    TEAM_WEEK_KEYS,
    require_columns,
)

METRIC_VALUES = "metric_values"
FORM_MEANS = "form_means"
NON_METRIC_COLUMNS = ("season", "week")

# Rolling window sizes in games, used in addition to the season-to-date mean.
WINDOWS = (3, 8)

# Spark recomputes a sliding frame for every row and column. Above roughly this many means,
# vectorized summation outweighs the Arrow serialization overhead.
MAX_WINDOW_COLUMNS = 40

NARROW_NUMBERS_SCHEMA = StructType(
    [StructField(name, BinaryType()) for name in PACKED_NUMBER_COLUMNS]
)


class _MeanSpec(NamedTuple):
    """One form feature: a metric's mean over `n_back` games, or the season to date if `n_back` is None."""

    metric: str
    n_back: int | None

    @property
    def name(self) -> str:
        return (
            f"s_{self.metric}"
            if self.n_back is None
            else f"w{self.n_back}_{self.metric}"
        )


class RollingForm(NamedTuple):
    """A deferred `rolling_features` computation, evaluated by the downstream step that needs it."""

    stats: DataFrame
    only: Collection[str] | None = None

    @property
    def means(self) -> list[_MeanSpec]:
        """The mean specs in order, each with its `name`, `metric` and `n_back`."""
        return _build_mean_specs(metric_names(self.stats), only=self.only)

    @property
    def metrics(self) -> list[str]:
        """The metrics required to compute the means."""
        return _required_metrics(self.means)

    @property
    def frames(self) -> list[int | None]:
        """The distinct window sizes, with None for the season to date."""
        return list(dict.fromkeys(mean.n_back for mean in self.means))

    @property
    def is_wide(self) -> bool:
        """Whether there are enough means to use the vectorized implementation."""
        return len(self.means) > MAX_WINDOW_COLUMNS


def filter_season_stats(
    stats: DataFrame, season: int | None, season_type: str = REGULAR_SEASON
) -> DataFrame:
    """Filter to one season type in the given season, or in all seasons if `season` is None."""
    filtered = stats.filter(F.col("season_type") == season_type)
    return filtered if season is None else filtered.filter(F.col("season") == season)


def metric_names(stats: DataFrame) -> list[str]:
    """Return the packed metric names if present, otherwise the numeric columns except season and week."""
    if METRIC_VALUES in stats.columns:
        return get_packed_names(stats, METRIC_VALUES)
    numeric_cols = [
        field.name for field in stats.schema if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_cols if name not in NON_METRIC_COLUMNS]


def form_names(stats: DataFrame) -> list[str]:
    """Return the names of the table's default `rolling_features`, in order."""
    return [mean.name for mean in _build_mean_specs(metric_names(stats))]


def has_wide_form(stats: DataFrame) -> bool:
    """Return whether the table has enough default form features to use the vectorized implementation."""
    return RollingForm(stats).is_wide


def pack_numeric_metrics(
    stats: DataFrame, metrics: Sequence[str] | None = None
) -> DataFrame:
    """Pack the metrics into `metric_values` as doubles, replacing NaN and infinities with null.

    String columns listed in `metrics` are parsed per value, so only malformed values become null.
    If the table already has `metric_values`, that column is just reindexed to `metrics`.
    """
    detected_metrics = metric_names(stats)
    metrics = detected_metrics if metrics is None else list(metrics)
    if METRIC_VALUES in stats.columns:
        return reindex_packed(stats, metrics, METRIC_VALUES, absent="null")
    dtypes = dict(stats.dtypes)
    cleaned = {
        name: finite_or_null(F.col(quoted(name)))
        for name in metrics
        if dtypes.get(name) in ("float", "double")
    }
    cleaned |= {
        name: coerce_numeric(F.col(quoted(name)))
        for name in metrics
        if name not in detected_metrics
    }
    other_cols = [
        quoted(name) for name in dtypes if name not in {*detected_metrics, *metrics}
    ]
    values = alias_packed(double_array(map(quoted, metrics)), METRIC_VALUES, metrics)
    return stats.withColumns(cleaned).select(*other_cols, values)


def deduplicate_metrics(stats: DataFrame) -> DataFrame:
    """Apply `pack_numeric_metrics` and deduplicate by team-week. Rows with the same key are assumed identical.

    By default, Spark would sort a whole input split to deduplicate before the shuffle, and a split cast to doubles
    takes many times its size on disk. Deduplicating each batch first reduces heavily duplicated rows in bounded memory.
    """
    packed = pack_numeric_metrics(stats)
    batch_deduped = packed.mapInArrow(
        partial(first_of_key_batches, keys=TEAM_WEEK_KEYS), packed.schema
    )
    return batch_deduped.repartition(*TEAM_WEEK_KEYS).dropDuplicates(
        list(TEAM_WEEK_KEYS)
    )


def season_histories(
    stats: DataFrame, metrics: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per season and team, with a sorted `history` of one (week, metric_values) entry per week."""
    require_columns(stats, TEAM_WEEK_KEYS, "the team statistics table")
    entries = F.collect_set(F.struct("week", METRIC_VALUES))
    return (
        pack_numeric_metrics(stats, metrics)
        .groupBy(*TEAM_SEASON_KEYS)
        .agg(F.sort_array(entries).alias("history"))
    )


def downcast_entries(stats: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return each row's season, team and history `entry`, with every metric downcast to its smallest lossless type."""
    require_columns(stats, TEAM_WEEK_KEYS, "the team statistics table")
    downcast_values = F.arrow_udf(narrow_numbers, NARROW_NUMBERS_SCHEMA)(
        METRIC_VALUES
    ).alias(METRIC_VALUES)
    return pack_numeric_metrics(stats, metrics).select(
        *TEAM_SEASON_KEYS, F.struct("week", downcast_values).alias("entry")
    )


def rolling_features(
    stats: DataFrame,
    metrics: Sequence[str] | None = None,
    windows: Sequence[int] = WINDOWS,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Give every (season, week, team) the team's form going into that week.

    A week's own values never count, and a mean of no values is null. `only` names the means that
    the caller needs; other metrics are then not even read.
    """
    means = _build_mean_specs(
        metric_names(stats) if metrics is None else metrics, windows, only
    )
    return _form(
        season_histories(stats, _required_metrics(means)), means, lag=1, last_only=False
    )


def rolling_totals(stats: DataFrame) -> DataFrame:
    """Compute the default `rolling_features` as sums and counts, which take far fewer bytes than the means.

    The rows come directly from one aggregation by season and team. `means_from_totals` recovers bit-identical means.
    """
    form = RollingForm(stats)
    entries = F.sort_array(F.collect_set("entry")).alias("history")
    histories = (
        downcast_entries(stats, form.metrics).groupBy(*TEAM_SEASON_KEYS).agg(entries)
    )
    kernel = partial(
        week_total_batches, n_metrics=len(form.metrics), frames=form.frames
    )
    schema = StructType(
        [
            *stats.select(*TEAM_WEEK_KEYS).schema,
            StructField(FORM_MEANS, NARROW_NUMBERS_SCHEMA),
        ]
    )
    return with_packed_column(
        histories.mapInArrow(kernel, schema),
        FORM_MEANS,
        F.col(FORM_MEANS),
        form_names(stats),
    )


def means_from_totals(totals: Column) -> Column:
    """Convert the `form_means` column of `rolling_totals` to an array of means. Null input returns null."""
    return F.arrow_udf(means_of_totals, ArrayType(DoubleType()))(
        totals, F.lit(len(WINDOWS) + 1)
    )


def team_snapshot(
    stats: DataFrame,
    season: int | None,
    include_latest: bool = False,
    windows: Sequence[int] = WINDOWS,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Return each team's form as of its last regular-season game, with missing means filled with 0.

    By default that game is excluded, matching the features the models see in training.
    Set `include_latest` to include it. If `season` is None, return one row per team and season.
    """
    means = _build_mean_specs(metric_names(stats), windows, only)
    return _build_snapshot(
        season_histories(filter_season_stats(stats, season), _required_metrics(means)),
        means,
        include_latest,
    )


def form_from_histories(histories: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute the default `rolling_features` from `season_histories` rows containing `metrics`."""
    return _form(histories, _build_mean_specs(metrics), lag=1, last_only=False)


def snapshot_from_histories(histories: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute the default `team_snapshot` from `season_histories` rows containing `metrics`."""
    return _build_snapshot(histories, _build_mean_specs(metrics), include_latest=False)


def snapshot_history(
    stats: DataFrame, season: int, only: Collection[str] | None = None
) -> DataFrame:
    """Return every version of each team's snapshot, one per publication timestamp.

    A version is valid from `valid_from` (inclusive) to `valid_to` (exclusive, null for the current version).
    A late-arriving row is ordered by its week and takes effect when it is published.
    """
    means = _build_mean_specs(metric_names(stats), only=only)
    metrics = _required_metrics(means)
    entries = F.sort_array(
        F.collect_set(F.struct("week", "published_at", METRIC_VALUES)), asc=False
    )
    histories = (
        pack_numeric_metrics(filter_season_stats(stats, season), metrics)
        .groupBy(*TEAM_SEASON_KEYS)
        .agg(entries.alias("history"))
    )
    histories = histories.withColumn(
        "instants", F.sort_array(F.array_distinct("history.published_at"))
    )
    versions = histories.select(
        "*", F.posexplode_outer("instants").alias("number", "valid_from")
    )
    published_entries = F.filter(
        "history", lambda entry: entry["published_at"] <= F.col("valid_from")
    )
    valid_to = F.get("instants", F.col("number") + 1).alias("valid_to")
    exploded = versions.select(
        *TEAM_SEASON_KEYS,
        "valid_from",
        valid_to,
        F.posexplode(published_entries).alias("games_ago", "row"),
    )
    averages = double_array(
        f"avg(row.{METRIC_VALUES}[{metrics.index(metric)}]) filter (where games_ago > 0"
        + (f" and games_ago <= {n_back})" if n_back else ")")
        for metric, n_back in means
    )
    by_version = exploded.groupBy(*TEAM_SEASON_KEYS, "valid_from", "valid_to")
    return by_version.agg(
        F.max("row.week").alias("week"), _fill_with_zeros(averages, means)
    )


def form_by_metric(form: DataFrame) -> DataFrame:
    """Unpivot the full default `form_means` to one row per metric, with columns w3, w8 and season_mean."""
    columns = [*(f"w{n_back}" for n_back in WINDOWS), "season_mean"]
    season_means = get_packed_names(form, FORM_MEANS)[len(WINDOWS) :: len(columns)]
    metrics = F.lit([name.removeprefix("s_") for name in season_means]).cast(
        "array<string>"
    )
    exploded = form.select("*", F.posexplode(metrics).alias("slot", "metric"))
    offset = F.col("slot") * len(columns)
    means = {name: F.col(FORM_MEANS)[offset + i] for i, name in enumerate(columns)}
    return exploded.withColumns(means).drop(FORM_MEANS, "slot")


def defensive_form(stats: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute defensive form: rolling features over the metrics of each week's opponent."""
    team_weeks = stats.select(*TEAM_WEEK_KEYS, "opponent_team").distinct()
    opponent_stats = stats.select(
        "season", "week", F.col("team").alias("opponent_team"), *metrics
    ).distinct()
    return rolling_features(
        salted_join(
            team_weeks, opponent_stats, ["season", "week", "opponent_team"], "left"
        ),
        metrics,
    )


def window_errors(stats: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Compute the mean absolute error of a lagged-mean forecast for each metric and window size."""
    partial_sums = season_histories(stats).mapInArrow(
        partial(forecast_error_batches, frames=list(windows)),
        "slot int, n_back int, n_pairs bigint, total_error double",
    )
    totals = partial_sums.groupBy("slot", "n_back").agg(
        F.sum("n_pairs").alias("n_pairs"),
        F.try_divide(F.sum("total_error"), F.sum("n_pairs")).alias("mean_abs_error"),
    )
    metric = name_at_index(metric_names(stats), F.col("slot"))
    return totals.select(metric.alias("metric"), "n_back", "n_pairs", "mean_abs_error")


def _build_mean_specs(
    metrics: Sequence[str],
    windows: Sequence[int] = WINDOWS,
    only: Collection[str] | None = None,
) -> list[_MeanSpec]:
    if any(n_back < 1 for n_back in windows):
        raise ValueError(f"a window must cover at least one game, got {list(windows)}")
    means = [
        _MeanSpec(metric, n_back) for metric in metrics for n_back in (*windows, None)
    ]
    return [mean for mean in means if only is None or mean.name in only]


def _required_metrics(means: Sequence[_MeanSpec]) -> list[str]:
    return list(dict.fromkeys(mean.metric for mean in means))


def _fill_with_zeros(values: Column, means: Sequence[_MeanSpec]) -> Column:
    return alias_packed(
        F.transform(values, finite_or_zero), FORM_MEANS, [mean.name for mean in means]
    )


def _build_snapshot(
    histories: DataFrame, means: Sequence[_MeanSpec], include_latest: bool
) -> DataFrame:
    latest_form = _form(
        histories, means, lag=0 if include_latest else 1, last_only=True
    )
    return latest_form.select(
        "team", "season", "week", _fill_with_zeros(F.col(FORM_MEANS), means)
    )


def _form(
    histories: DataFrame, means: Sequence[_MeanSpec], lag: int, last_only: bool
) -> DataFrame:
    """Compute the means from histories that contain exactly the required metrics."""
    compute = _form_by_windows if len(means) <= MAX_WINDOW_COLUMNS else _form_by_vectors
    form = compute(histories, _required_metrics(means), means, lag, last_only)
    return form.select(
        *TEAM_WEEK_KEYS,
        alias_packed(F.col(FORM_MEANS), FORM_MEANS, [mean.name for mean in means]),
    )


def _form_by_windows(
    histories: DataFrame,
    metrics: list[str],
    means: Sequence[_MeanSpec],
    lag: int,
    last_only: bool,
) -> DataFrame:
    window_spec = Window.partitionBy(*TEAM_SEASON_KEYS).orderBy("week")
    columns = []
    for metric, n_back in means:
        value = F.expr(f"{METRIC_VALUES}[{metrics.index(metric)}]")
        if n_back is None:
            columns.append(lagged_expanding_mean(value, window_spec, lag))
        else:
            columns.append(lagged_rolling_mean(value, window_spec, n_back, lag))
    with_last_week = histories.selectExpr(
        *TEAM_SEASON_KEYS, "element_at(history, -1).week as last_week", "history"
    )
    form = with_last_week.selectExpr("*", "inline_outer(history)").withColumn(
        FORM_MEANS, F.array(*columns).cast("array<double>")
    )
    return form.filter("week = last_week") if last_only else form


def _form_by_vectors(
    histories: DataFrame,
    metrics: list[str],
    means: Sequence[_MeanSpec],
    lag: int,
    last_only: bool,
) -> DataFrame:
    frames = list(dict.fromkeys(mean.n_back for mean in means))
    mean_indices = [
        metrics.index(metric) * len(frames) + frames.index(n_back)
        for metric, n_back in means
    ]
    fields = histories.schema
    week_field = fields["history"].dataType.elementType["week"]
    schema = StructType([fields["season"], week_field, fields["team"]]).add(
        FORM_MEANS, ArrayType(DoubleType())
    )
    kernel = partial(
        form_batches, frames=frames, wanted=mean_indices, lag=lag, last_only=last_only
    )
    return histories.mapInArrow(kernel, schema)
