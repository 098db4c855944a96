"""Input tables in a data directory, and derived views shared across jobs."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.models.bundle import Bundle, with_calibrated_prob
from formcast.models.store import (
    load_model_bundle,
    load_registered_bundle,
    load_registered_features,
    load_registered_models,
)
from formcast.operators.brackets import build_four_team_draws, score_draws
from formcast.operators.form import RollingForm, filter_season_stats, team_snapshot
from formcast.operators.games import (
    completed_games,
    with_context_features,
    upcoming_games,
)
from formcast.operators.market import with_market_features
from formcast.operators.matchups import attach_snapshots
from formcast.operators.splits import Holdout, find_holdout, tag_split
from formcast.operators.training_set import (
    add_team_form,
    assemble_game_features,
    build_labelled_games,
    build_training_matrix,
)
from formcast.schema import FINAL, GAME_KEYS, TEAM_SEASON_KEYS
from formcast.sources.tables import read_table, table_version


def _lazy_table(name: str) -> cached_property:
    return cached_property(
        lambda inputs: read_table(inputs.spark, inputs.data_dir, name)
    )


class InputTables:
    """Lazy accessor for a data directory. Tables are loaded on first access, so unused ones need not exist."""

    schedules = _lazy_table("schedules")
    team_stats = _lazy_table("team_stats")
    schedule_updates = _lazy_table("schedule_updates")
    stat_corrections = _lazy_table("stat_corrections")
    matchups = _lazy_table("matchups")
    brackets = _lazy_table("brackets")
    raw_files = _lazy_table("raw_files")
    model_terms = _lazy_table("model_terms")
    bundle_features = _lazy_table("bundle_features")

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def bundle(self, name: str) -> Bundle:
        """Load a bundle from the registry, or from a path if `name` contains a slash."""
        if "/" in name:
            return load_model_bundle(self.spark, name)
        return load_registered_bundle(self.model_terms, self.bundle_features, name)

    def models(self, name: str) -> Bundle:
        """Like `bundle`, but skip the registry's feature lists, which scoring-only jobs do not need."""
        return (
            self.bundle(name)
            if "/" in name
            else load_registered_models(self.model_terms, name)
        )

    def feature_order(self, name: str) -> Sequence[str]:
        """Return a bundle's saved feature order without loading weights from the registry."""
        return (
            self.bundle(name).feature_cols
            if "/" in name
            else load_registered_features(self.bundle_features, name)
        )

    def version(self, *tables: str) -> str:
        """Return a version string that changes whenever any file in the given tables changes."""
        return table_version(self.spark, self.data_dir, *tables)

    def requests(self) -> DataFrame:
        """Return the deduplicated matchup requests."""
        return self.matchups.distinct()

    def snapshot_for(
        self, bundle: Bundle, season: int | None, include_latest: bool = False
    ) -> DataFrame:
        """Build the team snapshot with only the form features that the bundle uses."""
        return team_snapshot(self.team_stats, season, include_latest, only=bundle.form)

    def snapshot_teams(self, season: int) -> DataFrame:
        """Return the teams in the season's snapshot without computing their form."""
        return (
            filter_season_stats(self.team_stats, season)
            .select(*TEAM_SEASON_KEYS)
            .distinct()
        )

    def scored_draws(self, bundle: Bundle, season: int) -> DataFrame:
        """Return the four-team brackets that can be forecast, with their game probabilities."""
        return score_draws(
            build_four_team_draws(self.brackets),
            self.snapshot_for(bundle, season),
            bundle,
        )

    def games_with_form(
        self,
        form_names: Collection[str] | None = None,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return the training games with both teams' rolling means, optionally limited to `form_names`.

        `columns` selects the non-key columns to keep (default: all). Spark cannot prune unused columns
        when the form data is wide.
        """
        games = build_labelled_games(self.schedules)
        games = games if columns is None else games.select(*GAME_KEYS, *columns)
        return add_team_form(games, RollingForm(self.team_stats, form_names))

    def scored_games(self, bundle: Bundle) -> DataFrame:
        """Return the training games with their schedule columns and the bundle's `p_raw` and `p_home`."""
        return with_calibrated_prob(
            bundle, assemble_game_features(self.games_with_form(bundle.form))
        )

    def upcoming_forecasts(self, bundle: Bundle, season: int) -> DataFrame:
        """Predict `p_home` for the season's games that have no result yet, using both teams' current form."""
        home_field = (F.col("game_type") != FINAL).cast("int")
        games = with_market_features(
            with_context_features(
                upcoming_games(self.schedules, season), home_field=home_field
            )
        )
        snapshot = self.snapshot_for(bundle, season, include_latest=True)
        return with_calibrated_prob(
            bundle, assemble_game_features(attach_snapshots(games, snapshot))
        )

    @cached_property
    def holdout(self) -> Holdout:
        """The train/holdout split, derived from the schedule only."""
        return find_holdout(completed_games(self.schedules))

    def split_matrix(self) -> DataFrame:
        """Build the training matrix with all `features` and a `split` column."""
        return tag_split(
            build_training_matrix(self.schedules, self.team_stats),
            self.holdout.is_train,
        )

    def train_matrix(self) -> DataFrame:
        """Build the 'train' split with all `features`, without reading holdout seasons."""
        is_train, in_train_season = self.holdout
        return build_training_matrix(
            self.schedules.filter(is_train), self.team_stats.filter(in_train_season)
        )
