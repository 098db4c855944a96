"""Fit L2-penalised logistic regressions.

Overlapping means of one metric are nearly collinear, so MLlib's `LogisticRegression` needs several hundred passes
over the data to converge, while Newton's method needs about seven. In each pass, tasks compute the gradient and
Hessian of their partitions, and Spark sums the results. The data is read in place and never copied, and models that
differ in penalty, features or training rows share the same passes.

A Newton step needs memory quadratic in the number of features. Very wide models therefore fall back to the
first-order solver, whose memory use is linear in the number of features.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.kernels import newton_sum_batches
from formcast.models.linear import LinearModel
from formcast.operators.feature_stats import fit_scales, scale_features
from formcast.packing import (
    FEATURES_COL,
    reindex_packed,
    double_array,
    get_packed_names,
)
from formcast.schema import LABEL_COL
from formcast.session import materialize

MAX_ITERATIONS = 10_000

# With the intercept, the Hessian of this many features takes 128 MB.
MAX_NEWTON_FEATURES = 4095

# Newton's method checks the change in the weights; L-BFGS checks the change in the loss, which is roughly its square.
_TOLERANCE = 1e-6
_LOSS_TOLERANCE = 1e-15
_ROUNDING_TOLERANCE = 1e-10

# Every task sends one Hessian per model, no matter how few rows it has.
_TASKS_PER_CORE = 2


class ModelVariant(NamedTuple):
    """A model configuration to fit. Uses all features and games unless restricted by `features` or `where`."""

    penalty: float = 1.0
    scales: Mapping[str, float] | None = None
    features: Sequence[str] | None = None
    where: Column | None = None


def count_games(train: DataFrame) -> int:
    """Count the training games, raising a ValueError unless both labels occur."""
    n_games, n_wins = train.agg(F.count("*"), F.count_if(F.col(LABEL_COL) == 1)).first()
    _require_both_labels(n_games, n_wins)
    return n_games


def fit_logistic(
    train: DataFrame, penalty: float = 1.0, scales: Mapping[str, float] | None = None
) -> LinearModel:
    """Fit a model that minimises the total log loss plus `penalty` times half the squared norm of the scaled weights.

    The intercept is not penalised. `scales` default to those of `train`, and are folded into the
    returned weights. `train` is read once per iteration, so it should be materialized.
    """
    return fit_logistic_variants(train, [ModelVariant(penalty, scales)])[0]


def fit_logistic_variants(
    games: DataFrame, variants: Sequence[ModelVariant]
) -> list[LinearModel]:
    """Fit each variant as in `fit_logistic`, using no more Newton passes in total than the slowest variant needs."""
    states = [_FitState(games, variant) for variant in variants]
    for state in states:
        if len(state.names) > MAX_NEWTON_FEATURES:
            scaled_df = scale_features(
                reindex_packed(games.filter(state.is_fitted), state.names), state.scales
            )
            state.weights, state.is_done = (
                np.array(_fit_lbfgs(scaled_df, state.penalty)),
                True,
            )
    for _ in range(MAX_ITERATIONS):
        unconverged = [state for state in states if not state.is_done]
        if not unconverged:
            return [state.model() for state in states]
        for state, sums in zip(unconverged, _newton_sums(games, unconverged)):
            state.advance(sums)
    raise RuntimeError(f"the logistic fit did not converge in {MAX_ITERATIONS} passes")


class _FitState:
    """Solver state for one variant. `weights` holds the scaled features' coefficients, followed by the intercept."""

    def __init__(self, games: DataFrame, variant: ModelVariant):
        if variant.penalty < 0:
            raise ValueError("the penalty must not be negative")
        index_by_name = {name: idx for idx, name in enumerate(get_packed_names(games))}
        self.names = list(
            index_by_name if variant.features is None else variant.features
        )
        self.is_fitted = F.lit(True) if variant.where is None else variant.where
        self.penalty, self.scales = variant.penalty, variant.scales or fit_scales(
            games.filter(self.is_fitted)
        )
        self.slots = np.array([index_by_name[name] for name in self.names], dtype=int)
        self.divisors = np.array(
            [self.scales[name] for name in self.names], dtype=float
        )
        self.weights = self.step = np.zeros(len(self.names) + 1)
        self.loss, self.is_done = np.inf, False

    def advance(self, sums: np.ndarray) -> None:
        """Take a Newton step, or backtrack by half of the previous step if it increased the loss."""
        (n_games, n_wins, loss), gradient, hessian = np.split(
            sums, [3, 3 + len(self.weights)]
        )
        _require_both_labels(int(n_games), int(n_wins))
        if not np.isfinite(sums).all():
            raise ValueError("fitting needs finite features and scales other than 0")
        ridge = np.append(np.full(len(self.names), float(self.penalty)), 0.0)
        loss += ridge @ self.weights**2 / 2
        if loss > self.loss * (1 + _ROUNDING_TOLERANCE):
            self.step = self.step / 2
            self.weights = self.weights + self.step
            return
        system = (
            hessian.reshape(len(ridge), -1) + np.diag(ridge),
            gradient + ridge * self.weights,
        )
        # Without a penalty, collinear features leave the Hessian singular.
        self.step = (
            np.linalg.solve(*system) if self.penalty else np.linalg.lstsq(*system)[0]
        )
        self.weights, self.loss, self.is_done = (
            self.weights - self.step,
            loss,
            np.abs(self.step).max() <= _TOLERANCE,
        )

    def model(self) -> LinearModel:
        """Return a model with the current weights, converted to apply to unscaled features."""
        return LinearModel(
            float(self.weights[-1]),
            dict(zip(self.names, (self.weights[:-1] / self.divisors).tolist())),
        )


def _require_both_labels(n_games: int, n_wins: int) -> None:
    if not 0 < n_wins < n_games:
        raise ValueError(
            f"fitting needs both labels, but {n_wins} of the {n_games} training games are home wins"
        )


def _newton_sums(games: DataFrame, states: Sequence[_FitState]) -> list[np.ndarray]:
    """Aggregate each variant's `newton_sum_batches` output in a single pass over the data."""
    mask_cols = {
        f"fit_{idx}": state.is_fitted.eqNullSafe(True)
        for idx, state in enumerate(states)
    }
    models = [
        (mask_col, state.slots, state.divisors, state.weights)
        for mask_col, state in zip(mask_cols, states)
    ]
    df = games.withColumns(mask_cols).filter(" OR ".join(mask_cols))
    df = df.select(FEATURES_COL, F.col(LABEL_COL).cast("double"), *mask_cols)
    df = df.coalesce(
        _TASKS_PER_CORE * games.sparkSession.sparkContext.defaultParallelism
    )
    chunks = df.mapInArrow(
        partial(newton_sum_batches, models=models), "piece long, sums array<double>"
    )

    def add_arrays(acc: Column, values: Column) -> Column:
        return F.zip_with(
            acc, values, lambda total, value: F.coalesce(total, F.lit(0.0)) + value
        )

    totals = chunks.groupBy("piece").agg(
        F.aggregate(F.collect_list("sums"), double_array([]), add_arrays).alias("sums")
    )
    flat_sums = (
        totals.toArrow().sort_by("piece")["sums"].combine_chunks().flatten().to_numpy()
    )
    end_offsets = np.cumsum(
        [3 + len(state.weights) * (1 + len(state.weights)) for state in states]
    )
    return np.split(
        flat_sums if len(flat_sums) else np.zeros(end_offsets[-1]), end_offsets[:-1]
    )


def _fit_lbfgs(scaled_df: DataFrame, penalty: float) -> list[float]:
    """Fit with L-BFGS and return the weights followed by the intercept.

    MLlib minimises the mean loss, so the penalty is divided by the number of games.
    """
    games = materialize(
        scaled_df.select(array_to_vector(FEATURES_COL).alias("features"), LABEL_COL)
    )
    estimator = LogisticRegression(
        labelCol=LABEL_COL,
        regParam=penalty / count_games(games),
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=_LOSS_TOLERANCE,
    )
    model = estimator.fit(games)
    return [*model.coefficients.toArray().tolist(), model.intercept]
