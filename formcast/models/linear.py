"""Logistic models stored as plain weights and applied as column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.functions.losses import prob_to_log_odds
from formcast.functions.numbers import sigmoid
from formcast.kernels import weighted_sums
from formcast.packing import FEATURES_COL, constant_array, get_packed_names, quoted

# Longer sums run faster as higher-order functions than as generated code, which the JVM would refuse to compile.
MAX_INLINE_TERMS = 32
# Spark interprets higher-order functions term by term. Above about this many terms, an Arrow UDF is cheaper.
MAX_LOOPED_TERMS = 128

PROBABILITY, LOG_ODDS = CURVES = ("probability", "log_odds")


@dataclass(frozen=True)
class LinearModel:
    """A logistic model over named, unscaled features. Features missing from the input are treated as 0."""

    intercept: float
    weights: Mapping[str, float]

    def weighted_sum(
        self, feature_names: Sequence[str], column: str = FEATURES_COL
    ) -> Column:
        """Return the dot product of the weights and an array column ordered as in `feature_names`."""
        weights = [float(self.weights.get(name, 0)) for name in feature_names]
        terms = [
            f"double('{weight!r}') * {quoted(column)}[{idx}]"
            for idx, weight in enumerate(weights)
            if weight
        ]
        if len(terms) <= MAX_INLINE_TERMS:
            return F.expr(" + ".join(["0d", *terms]))
        products = F.zip_with(
            column, constant_array(weights), lambda value, weight: value * weight
        )
        return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)

    def log_odds(self, feature_names: Sequence[str]) -> Column:
        """Return the log-odds of a home win from a `features` column ordered as in `feature_names`."""
        return self.weighted_sum(feature_names) + self.intercept

    def predict(self, games: DataFrame, output_col: str) -> DataFrame:
        """Add the home-win probability as `output_col`."""
        feature_names = get_packed_names(games)
        weights = np.array(
            [self.weights.get(name, 0) for name in feature_names], dtype=float
        )
        if np.count_nonzero(weights) <= MAX_LOOPED_TERMS:
            return games.withColumn(output_col, sigmoid(self.log_odds(feature_names)))

        def weighted_sum(features: pa.Array) -> pa.Array:
            return weighted_sums(features, weights)

        return games.withColumn(
            output_col,
            sigmoid(F.arrow_udf(weighted_sum, "double")(FEATURES_COL) + self.intercept),
        )


@dataclass(frozen=True)
class Calibrator:
    """Logistic calibration of the ensemble's raw probability or its log-odds, depending on `curve`."""

    slope: float
    intercept: float
    curve: str = PROBABILITY

    def apply(self, p_raw: Column) -> Column:
        """Return the calibrated probability."""
        return sigmoid(
            calibration_input(self.curve, p_raw) * self.slope + self.intercept
        )


def calibration_input(curve: str, p_raw: Column) -> Column:
    """Return the raw probability or its log-odds, depending on `curve`, which must be one of `CURVES`."""
    if curve not in CURVES:
        raise ValueError(f"a calibrator's curve must be one of: {', '.join(CURVES)}")
    return prob_to_log_odds(p_raw) if curve == LOG_ODDS else p_raw
