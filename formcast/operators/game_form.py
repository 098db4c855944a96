"""Add wide home and away form features to games without shuffling a form table.

Joining games to a form table shuffles the whole table, then each game's home form again. Instead, the narrow game rows
are grouped with their home team's season in the shuffle that already aggregates the statistics. They are then
repartitioned by away team, with the home form's sums and counts, and the away form is computed locally. Unlike means,
statistics, sums and counts often fit in one or two bytes, so each is shuffled in its smallest lossless type.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    StructField,
    StructType,
)

from formcast.kernels import (
    PACKED_NUMBER_COLUMNS,
    form_difference_batches,
    home_total_batches,
    side_form_batches,
)
from formcast.operators.form import RollingForm, downcast_entries
from formcast.operators.games import explode_teams
from formcast.operators.lookup import find_hot_keys, salt_join_sides
from formcast.packing import alias_packed, quoted
from formcast.schema import (
    GAME_KEYS,
    SIDES,
    TEAM_SEASON_KEYS,
    TEAM_WEEK_KEYS,
    require_columns,
)

_GROUP_KEYS = (*TEAM_SEASON_KEYS, "_part")


def with_form_differences(
    games: DataFrame, stats: DataFrame, output_col: str
) -> DataFrame:
    """Add the array `output_col` to deduplicated games: the home team's `rolling_features` minus the away team's.

    A difference is 0 if either mean is missing. Skewed teams are salted, and the team's season history is
    replicated to each salt bucket.
    """
    return _with_form(games, RollingForm(stats), form_difference_batches, [output_col])


def with_side_forms(games: DataFrame, form: RollingForm) -> DataFrame:
    """Add packed `home_form` and `away_form` to deduplicated games; null if the team has no stats for that week."""
    outputs = [f"{side}_form" for side in SIDES]
    names = [mean.name for mean in form.means]
    games_with_form = _with_form(games, form, side_form_batches, outputs)
    return games_with_form.select(
        *map(quoted, games.columns),
        *[alias_packed(F.col(output), output, names) for output in outputs],
    )


def _with_form(
    games: DataFrame, form: RollingForm, kernel: Callable, outputs: Sequence[str]
) -> DataFrame:
    """Add the array columns that `kernel` computes from both teams' form."""
    means = form.means
    metrics = form.metrics
    frames = form.frames
    layout = {"n_metrics": len(metrics), "frames": frames}
    team_seasons = _group_by_team_season(games, form)
    schema = _extend_schema(
        team_seasons.select(*_GROUP_KEYS, F.col("games")[0].alias("game")),
        PACKED_NUMBER_COLUMNS,
        BinaryType(),
    )
    totals_and_histories = team_seasons.mapInArrow(
        partial(home_total_batches, **layout), schema
    )

    game = F.col("game")
    team = F.when(game.isNull(), F.col("team")).otherwise(game["away_team"])
    rekey_exprs = {
        "team": team,
        "_part": F.coalesce(game["_away_part"], "_part"),
        "game": game.dropFields("_away_part"),
    }
    by_away_team = totals_and_histories.withColumns(rekey_exprs).repartition(
        *_GROUP_KEYS
    )
    by_away_team = by_away_team.sortWithinPartitions(
        F.xxhash64(*_GROUP_KEYS), *_GROUP_KEYS, game.isNotNull()
    ).drop(*_GROUP_KEYS)
    mean_indices = [
        frames.index(n_back) * len(metrics) + metrics.index(metric)
        for metric, n_back in means
    ]
    schema = _extend_schema(games, outputs, ArrayType(DoubleType()))
    return by_away_team.mapInArrow(
        partial(kernel, outputs=outputs, wanted=mean_indices, **layout), schema
    )


def _group_by_team_season(games: DataFrame, form: RollingForm) -> DataFrame:
    """Aggregate each salted team-season that has games into `history`, home `games` and `travels` (has away games)."""
    require_columns(form.stats, TEAM_WEEK_KEYS, "the team statistics table")
    weekly_stats = downcast_entries(
        form.stats.filter("season IS NOT NULL AND team IS NOT NULL"), form.metrics
    )
    hot = find_hot_keys(games.select("season", explode_teams()))
    salted_away_games, _ = salt_join_sides(
        games.withColumn("team", F.col("away_team")),
        weekly_stats,
        TEAM_SEASON_KEYS,
        GAME_KEYS,
        hot,
    )
    game = F.struct(
        *map(quoted, games.columns), F.col("_part").alias("_away_part")
    ).alias("game")
    sides = salted_away_games.select(
        *GAME_KEYS,
        game,
        F.posexplode(F.array("home_team", "away_team")).alias("side", "team"),
    )
    sides, weekly_stats = salt_join_sides(
        sides, weekly_stats, TEAM_SEASON_KEYS, GAME_KEYS, hot
    )
    sides = sides.select(
        *_GROUP_KEYS, "side", F.when(F.col("side") == 0, F.col("game")).alias("game")
    )
    team_seasons = (
        weekly_stats.unionByName(sides, allowMissingColumns=True)
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.sort_array(F.collect_set("entry")).alias("history"),
            F.collect_list("game").alias("games"),
            (F.count_if(F.col("side") == 1) > 0).alias("travels"),
        )
    )
    return team_seasons.filter("travels OR size(games) > 0")


def _extend_schema(
    df: DataFrame, names: Sequence[str], data_type: DataType
) -> StructType:
    return StructType(
        [*df.schema, *[StructField(name, data_type) for name in names]]
    ).toNullable()
