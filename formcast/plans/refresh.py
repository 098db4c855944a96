"""Refresh forecasts of upcoming games from downloads, the change feed and corrections in a single run."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.operators import corrections, feed
from formcast.operators.form import METRIC_VALUES, metric_names, pack_numeric_metrics
from formcast.operators.games import upcoming_games
from formcast.operators.lookup import Lookup
from formcast.operators.matchups import require_scored
from formcast.packing import unpack
from formcast.plans.inputs import InputTables
from formcast.schema import (
    CURRENT_SEASON,
    GAME_KEYS,
    LIVE_BUNDLE,
    SIDES,
    TEAM_WEEK_KEYS,
)
from formcast.session import materialize, resolve_output_dir, run_concurrently
from formcast.sources import downloads
from formcast.sources.tables import table_path, write_report, write_table


def refresh_forecasts(
    spark: SparkSession,
    data_dir: str,
    *,
    season: int = CURRENT_SEASON,
    bundle: str = LIVE_BUNDLE,
    strict: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Refresh the forecasts of upcoming games and return a per-game diff.

    New games and team-weeks are appended from the downloads, then the change feed and corrections are
    applied. Writes the updated tables (as a separate `refreshed` data directory), the resulting `forecasts`
    and reports of rejected or skipped records to `out_dir`. With `strict`, an upcoming game involving a team
    without form raises an error and no forecasts are written. The input is never modified, so the job is
    idempotent.
    """
    original = InputTables(spark, data_dir)
    model = original.bundle(bundle)
    out = resolve_output_dir(spark, "refresh_forecasts", out_dir)
    refreshed = InputTables(spark, f"{out}/refreshed")
    run_concurrently(
        spark,
        [
            partial(refresh, original, refreshed.data_dir, out)
            for refresh in (_refresh_schedules, _refresh_team_stats)
        ],
    )

    unscored = _unscored_games(refreshed, season)
    if strict:
        require_scored(unscored)
    write_report(
        unscored,
        f"{out}/unscored_games",
        "upcoming games left unscored",
        "missing_teams",
    )
    old_forecasts, new_forecasts = (
        data.upcoming_forecasts(model, season).select(*GAME_KEYS, "p_home")
        for data in (original, refreshed)
    )
    return _diff_forecasts(
        old_forecasts,
        write_table(new_forecasts, f"{out}/forecasts"),
        refreshed.schedules.filter(F.col("season") == season),
    )


def _refresh_schedules(given: InputTables, dest: str, out: str) -> None:
    incoming, rejected = downloads.load_schedules(given.raw_files)
    games = feed.unrevised_games(
        _append_new_rows(
            given.schedules.select(*GAME_KEYS, *feed.GAME_VALUES), incoming, GAME_KEYS
        )
    )
    merged = feed.current_updates(
        games.unionByName(given.schedule_updates.select(*games.columns))
    )
    write_table(
        merged.filter(~feed.is_delete()).drop("change_type", "published_at"),
        table_path(dest, "schedules"),
    )
    write_report(
        rejected, f"{out}/rejected_schedules", "lines of schedules files rejected"
    )


def _refresh_team_stats(given: InputTables, dest: str, out: str) -> None:
    incoming, rejected = downloads.load_team_stats(
        given.raw_files, metric_names(given.team_stats)
    )
    stats = _append_new_rows(
        pack_numeric_metrics(given.team_stats), incoming, TEAM_WEEK_KEYS
    )
    corrected = corrections.apply_corrections(stats, given.stat_corrections).drop(
        "n_corrected"
    )
    write_table(unpack(corrected), table_path(dest, "team_stats"))
    write_report(
        rejected, f"{out}/rejected_team_stats", "lines of team_stats files rejected"
    )
    unmatched = corrections.unfit_corrections(stats, given.stat_corrections)
    write_report(unmatched, f"{out}/unfit_corrections", "corrections fit no cell")


def _append_new_rows(
    table: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append incoming rows whose key is not in `table`, cast to the table's column types."""
    shared_fields = [field for field in table.schema if field.name in incoming.columns]
    typed_cols = [
        (
            field.name
            if field.name == METRIC_VALUES
            else F.col(field.name).cast(field.dataType)
        )
        for field in shared_fields
    ]
    new_rows = materialize(
        incoming.select(*typed_cols).join(
            table.select(*keys).distinct(), list(keys), "left_anti"
        )
    )
    return table.unionByName(new_rows, allowMissingColumns=True)


def _unscored_games(data: InputTables, season: int) -> DataFrame:
    team_lookup = Lookup(
        data.snapshot_teams(season).select("team", F.lit(True).alias("known"))
    )
    games = team_lookup.attach_sides(
        upcoming_games(data.schedules, season).select(*GAME_KEYS), how="left"
    )
    missing_teams = [
        F.when(F.col(f"{side}_known").isNull(), F.col(f"{side}_team")) for side in SIDES
    ]
    games = games.select(
        *GAME_KEYS,
        F.array_distinct(F.array_compact(F.array(*missing_teams))).alias(
            "missing_teams"
        ),
    )
    return games.filter(F.size("missing_teams") > 0)


def _diff_forecasts(
    old_forecasts: DataFrame, new_forecasts: DataFrame, schedules: DataFrame
) -> DataFrame:
    old_prob = F.col("old_p_home")
    new_prob = F.col("new_p_home")
    games = old_forecasts.toDF(*GAME_KEYS, "old_p_home").join(
        new_forecasts.toDF(*GAME_KEYS, "new_p_home"), list(GAME_KEYS), "full"
    )
    games = games.join(
        schedules.select(*GAME_KEYS, F.lit(True).alias("is_listed")),
        list(GAME_KEYS),
        "left",
    )
    change_kind = (
        F.when(old_prob.isNull(), "added")
        .when(F.col("is_listed").isNull(), "deleted")
        .when(new_prob.isNull(), "played")
        .when(F.abs(new_prob - old_prob) > corrections.MIN_MOVE, "moved")
        .otherwise("same")
    )
    return games.select(
        *GAME_KEYS, change_kind.alias("change_kind"), old_prob, new_prob
    )
