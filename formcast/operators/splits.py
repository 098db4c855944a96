"""Temporal splits for validating on later games, and hash-based bootstrap resampling for estimating model variance."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from formcast.functions.resampling import times_drawn
from formcast.operators.ordering import with_row_numbers
from formcast.schema import GAME_KEYS

TRAIN, VAL = "train", "val"

# Fraction of games used for training when a full season cannot be held out.
TRAIN_FRACTION = 0.8


class Holdout(NamedTuple):
    """Predicates for the training games and their seasons. They use only key columns, so they push down to the scans."""

    is_train: Column
    in_train_season: Column


def ordered_split(
    games: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Add `row_no` in key order and tag the first `train_fraction` of games as 'train'."""
    n_train = F.floor(F.col("n_rows") * F.lit(train_fraction).cast("decimal(10, 9)"))
    numbered = with_row_numbers(games, group_by=(), order_by=GAME_KEYS)
    return tag_split(numbered, F.col("row_no") <= n_train).drop("n_rows")


def find_holdout(games: DataFrame) -> Holdout:
    """Hold out the latest season or, if there is only one, the validation games from `ordered_split`."""
    first_season, last_season = games.agg(F.min("season"), F.max("season")).first()
    if first_season is None or first_season < last_season:
        is_earlier_season = F.col("season") < F.lit(last_season)
        return Holdout(is_train=is_earlier_season, in_train_season=is_earlier_season)
    first_val_key = (
        val_games(ordered_split(games.select(*GAME_KEYS)))
        .agg(F.min(F.struct(*GAME_KEYS)))
        .first()[0]
    )
    return Holdout(is_train=_is_before(first_val_key), in_train_season=F.lit(True))


def assign_folds(games: DataFrame, n_folds: int) -> Column:
    """Return each game's zero-based fold index among `n_folds` contiguous, equal-sized folds in key order.

    The expression compares the game key with each fold's first key, so only keys are sorted and no join is needed.
    """
    numbered = with_row_numbers(
        games.select(*GAME_KEYS), group_by=(), order_by=GAME_KEYS
    )
    by_fold = numbered.groupBy(F.expr(f"int({n_folds} * (row_no - 1) div n_rows)"))
    fold = F.lit(0)
    for fold_index, first_key in sorted(
        by_fold.agg(F.min(F.struct(*GAME_KEYS))).collect()
    ):
        fold = F.when(_is_before(first_key), fold).otherwise(fold_index)
    return fold


def temporal_split(games: DataFrame) -> DataFrame:
    """Add `split`: 'val' for the games that `find_holdout` holds out and 'train' for the rest."""
    return tag_split(games, find_holdout(games).is_train)


def tag_split(games: DataFrame, is_train: Column) -> DataFrame:
    """Add `split`: 'train' where `is_train` is true, otherwise 'val'."""
    return games.withColumn("split", F.when(is_train, TRAIN).otherwise(VAL))


def train_games(games: DataFrame) -> DataFrame:
    """Return the games in the training split."""
    return games.filter(F.col("split") == TRAIN)


def val_games(games: DataFrame) -> DataFrame:
    """Return the games in the validation split."""
    return games.filter(F.col("split") == VAL)


def resample_games(games: DataFrame, seed: int) -> DataFrame:
    """Return the deterministic bootstrap resample for `seed`, in which each game appears zero or more times."""
    copies = F.array_repeat(F.lit(0), times_drawn(F.xxhash64(*GAME_KEYS, F.lit(seed))))
    return games.withColumn("_copy", F.explode(copies)).drop("_copy")


def _is_before(boundary: Row) -> Column:
    return F.struct(*GAME_KEYS) < F.struct(
        *[F.lit(boundary[key]).alias(key) for key in GAME_KEYS]
    )
