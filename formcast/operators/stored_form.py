"""Precomputed team form, stored as a bucketed table for repeated joins with game tables.

A form row is hundreds of times wider than a game row. Schedules change with every line move, while statistics change
weekly. Games are therefore shuffled to match the form's buckets, and the form is only scanned. Each bucket holds
complete team-seasons, so the tasks that compute the form also write it. Each mean is stored as a sum and a count, and
is divided only after both teams' form has been joined to a game.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.operators.form import FORM_MEANS, means_from_totals, rolling_totals
from formcast.operators.games import explode_teams
from formcast.operators.lookup import Lookup, find_hot_keys
from formcast.packing import get_packed_names, with_packed_column
from formcast.schema import GAME_KEYS, SIDES, TEAM_SEASON_KEYS, TEAM_WEEK_KEYS
from formcast.session import materialize
from formcast.sources.bucketed import (
    BucketedTable,
    choose_bucket_count,
    read_bucketed,
    write_bucketed,
)


def store_form(
    stats: DataFrame, path: str, stats_version: str | None = None
) -> BucketedTable:
    """Store the `rolling_features` of `stats` at `path`, as `rolling_totals` bucketed by season and team.

    Form already stored for the same `stats_version` is reused instead of recomputed.
    """
    existing = read_bucketed(stats.sparkSession, path)
    if (
        existing
        and stats_version
        and existing.basis == stats_version
        and tuple(existing.keys) == TEAM_SEASON_KEYS
    ):
        return existing
    form = rolling_totals(stats)
    n_buckets = choose_bucket_count(
        stats.sparkSession, 8 * len(get_packed_names(form, FORM_MEANS)) * stats.count()
    )
    return write_bucketed(
        form,
        path,
        TEAM_SEASON_KEYS,
        n_buckets,
        stats_version or "",
        is_grouped=True,
        compression="zstd",
    )


def attach_stored_form(games: DataFrame, form: BucketedTable) -> DataFrame:
    """Add `home_form` and `away_form` as `add_team_form` does, without shuffling the form.

    A team-season with too many games for one task would skew its bucket. Form for these hot keys is looked up
    separately first, and their games are spread over all buckets using salted join keys that match no rows.
    """
    hot_teams = materialize(
        find_hot_keys(games.select("season", explode_teams()))
        .select("_key.*")
        .toDF(*TEAM_SEASON_KEYS)
    )
    hot_team_weeks = games.select("season", "week", explode_teams()).join(
        F.broadcast(hot_teams), list(TEAM_SEASON_KEYS), "left_semi"
    )
    hot_form = (
        None
        if hot_teams.isEmpty()
        else _build_hot_form_lookup(Lookup(hot_team_weeks.distinct()), form)
    )
    season, week = F.col("season"), F.col("week")
    for side in SIDES:
        team = F.col(f"{side}_team")
        form_col = f"{side}_form"
        if hot_form is None:
            games = form.attach(games, [season, team], FORM_MEANS, form_col, week=week)
            continue
        flagged_games = hot_form.attach(
            games.withColumn("_team", team),
            ["season", "week", "_team"],
            "left",
            GAME_KEYS,
        )
        is_unskewed = F.col("_is_hot").isNull()
        join_keys = [
            F.when(is_unskewed, season),
            F.when(is_unskewed, team).otherwise(F.hash(*GAME_KEYS).cast("string")),
        ]
        joined = form.attach(
            flagged_games.drop("_team"), join_keys, FORM_MEANS, form_col, week=week
        )
        games = joined.withColumn(form_col, F.coalesce(form_col, "_hot_form")).drop(
            "_is_hot", "_hot_form"
        )
    for form_col in [f"{side}_form" for side in SIDES]:
        games = with_packed_column(
            games,
            form_col,
            means_from_totals(F.col(form_col)),
            get_packed_names(form.rows, FORM_MEANS),
        )
    return games


def _build_hot_form_lookup(hot: Lookup, form: BucketedTable) -> Lookup:
    """Build a lookup of every hot team-week and its form, which is null if missing."""
    matched_form = form.rows.join(
        F.broadcast(hot.table), list(TEAM_WEEK_KEYS), "left_semi"
    )
    hot_form = hot.table.join(matched_form, list(TEAM_WEEK_KEYS), "left").select(
        *TEAM_WEEK_KEYS, FORM_MEANS, F.lit(True)
    )
    return Lookup(hot_form.toDF("season", "week", "_team", "_hot_form", "_is_hot"))
