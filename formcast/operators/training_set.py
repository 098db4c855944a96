"""Model inputs for scheduled games: home-minus-away form, context and market features."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.functions.numbers import finite_or_zero
from formcast.operators.form import (
    FORM_MEANS,
    RollingForm,
    form_names,
    has_wide_form,
    rolling_features,
)
from formcast.operators.game_form import with_form_differences, with_side_forms
from formcast.operators.games import (
    completed_games,
    with_context_features,
    explode_teams,
    label_home_win,
)
from formcast.operators.lookup import find_hot_keys, salted_join
from formcast.operators.market import with_market_features
from formcast.packing import (
    FEATURES_COL,
    is_packed,
    pack_columns,
    alias_packed,
    get_packed_names,
    quoted,
    with_packed_column,
)
from formcast.schema import (
    CONTEXT_COLS,
    GAME_KEYS,
    LABEL_COL,
    SCORE_COLS,
    SIDES,
    TEAM_WEEK_KEYS,
    require_columns,
)

FORM_DIFFS = "form_diffs"
GAME_FEATURES = (
    "rest_diff",
    "div_game",
    "home_field",
    "spread_line_home",
    "market_prob_diff",
)

_DIFF_SUFFIX = "_diff"


def diff_names(mean_names: Iterable[str]) -> list[str]:
    """Return the difference feature name for each form mean."""
    return [name + _DIFF_SUFFIX for name in mean_names]


def source_form_names(feature_names: Iterable[str]) -> set[str]:
    """Return the names of the form means that the given features may be derived from, based on the `_diff` suffix."""
    return {
        name.removesuffix(_DIFF_SUFFIX)
        for name in feature_names
        if name.endswith(_DIFF_SUFFIX)
    }


def build_labelled_games(schedules: DataFrame) -> DataFrame:
    """Return completed regular-season games with their label, context and market features."""
    require_columns(
        schedules,
        (*GAME_KEYS, "game_type", *SCORE_COLS, *CONTEXT_COLS),
        "the schedule table",
    )
    return with_market_features(
        with_context_features(label_home_win(completed_games(schedules)))
    )


def add_team_form(games: DataFrame, form: DataFrame | RollingForm) -> DataFrame:
    """Add `home_form` and `away_form` for the game's exact week, or null if the team has no matching row.

    A form DataFrame is joined to the games. A wide `RollingForm` is computed in the games' partitions
    to avoid shuffling the form.
    """
    if isinstance(form, RollingForm):
        if form.is_wide:
            return with_side_forms(games, form)
        form = rolling_features(form.stats, only=form.only)
    # Use the same hot keys for both sides so both joins reuse one shuffle of the form.
    hot_keys = find_hot_keys(games.select("season", "week", explode_teams()))
    for side in SIDES:
        join_keys = ["season", "week", f"{side}_team"]
        side_form = form.select(*TEAM_WEEK_KEYS, FORM_MEANS).toDF(
            *join_keys, f"{side}_form"
        )
        games = salted_join(games, side_form, join_keys, "left", GAME_KEYS, hot_keys)
    return games


def add_form_diffs(games: DataFrame, zero_fill_inputs: bool = False) -> DataFrame:
    """Add `form_diffs`: `home_form` minus `away_form`, or 0 where either is missing.

    With `zero_fill_inputs`, missing means are set to 0 before subtracting, which preserves the other
    side's value. This matches serving from a zero-filled snapshot.
    """
    mean_names = get_packed_names(games, "home_form")
    zeros = F.array_repeat(F.lit(0.0), len(mean_names))
    home_form, away_form = F.col("home_form"), F.col("away_form")
    if zero_fill_inputs:
        home_form, away_form = (
            F.coalesce(F.transform(form, finite_or_zero), zeros)
            for form in (home_form, away_form)
        )
    diffs = F.coalesce(
        F.zip_with(
            home_form, away_form, lambda home, away: finite_or_zero(home - away)
        ),
        zeros,
    )
    return with_packed_column(games, FORM_DIFFS, diffs, diff_names(mean_names))


def assemble_game_features(games: DataFrame) -> DataFrame:
    """Add the packed `features` column to games that have both teams' form and the game-level features."""
    return pack_columns(add_form_diffs(games), [FORM_DIFFS, *GAME_FEATURES])


def build_training_set(schedules: DataFrame, stats: DataFrame) -> DataFrame:
    """Build one labelled row per completed regular-season game, using only features known before the game."""
    games = build_labelled_games(schedules).select(
        *GAME_KEYS, LABEL_COL, *GAME_FEATURES
    )
    if not has_wide_form(stats):
        return select_training_columns(add_team_form(games, rolling_features(stats)))
    diffs = alias_packed(F.col(FORM_DIFFS), FORM_DIFFS, diff_names(form_names(stats)))
    return with_form_differences(games, stats, FORM_DIFFS).select(
        *GAME_KEYS, LABEL_COL, diffs, *GAME_FEATURES
    )


def select_training_columns(games: DataFrame) -> DataFrame:
    """Select the training columns from `build_labelled_games` output that has both teams' form added."""
    return add_form_diffs(games).select(
        *GAME_KEYS, LABEL_COL, FORM_DIFFS, *GAME_FEATURES
    )


def build_training_matrix(schedules: DataFrame, stats: DataFrame) -> DataFrame:
    """Build the training set with all features packed into a single `features` column."""
    return pack_columns(
        build_training_set(schedules, stats), [FORM_DIFFS, *GAME_FEATURES]
    )


def sanitize_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null, NaN and infinite values with 0 in numeric or packed columns."""
    scalar_exprs = {
        name: finite_or_zero(F.col(quoted(name)).cast("double"))
        for name in columns
        if not is_packed(df, name)
    }
    for name in columns:
        if name not in scalar_exprs:
            df = with_packed_column(
                df, name, F.transform(name, finite_or_zero), get_packed_names(df, name)
            )
    return df.withColumns(scalar_exprs)


def build_feature_matrix(training_set: DataFrame) -> DataFrame:
    """Pack all columns of a stored training table except the keys and label into a sanitized `features` column."""
    require_columns(training_set, (*GAME_KEYS, LABEL_COL), "the training table")
    feature_cols = [
        name for name in training_set.columns if name not in (*GAME_KEYS, LABEL_COL)
    ]
    return sanitize_features(pack_columns(training_set, feature_cols), [FEATURES_COL])
