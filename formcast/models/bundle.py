"""Everything needed to score a game: base models, a calibrator and the feature list."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.functions.numbers import sigmoid
from formcast.models.linear import Calibrator, LinearModel
from formcast.models.voting import TreeModel, with_tree_probs
from formcast.operators.training_set import source_form_names
from formcast.packing import alias_packed

Model = LinearModel | TreeModel

MODEL_PROBS = "model_probs"


@dataclass(frozen=True)
class Bundle:
    """Base models by name, the calibrator for their mean probability, and the saved feature order."""

    models: Mapping[str, Model]
    calibrator: Calibrator
    feature_cols: Sequence[str]

    @property
    def inputs(self) -> list[str]:
        """The saved features in order, followed by any others that a linear model has a weight for."""
        linear_features = [
            name
            for model in self.models.values()
            if isinstance(model, LinearModel)
            for name in model.weights
        ]
        return list(dict.fromkeys([*self.feature_cols, *linear_features]))

    @property
    def form(self) -> set[str]:
        """The names of the form averages that the input features are derived from."""
        return source_form_names(self.inputs)

    def linear_models(self) -> list[LinearModel]:
        """Return the base models for analyses that require linearity. Raise ValueError if any is not linear."""
        nonlinear_names = [
            name
            for name, model in self.models.items()
            if not isinstance(model, LinearModel)
        ]
        if nonlinear_names:
            raise ValueError(
                f"this needs a bundle of logistic models, but it also has: {', '.join(nonlinear_names)}"
            )
        return list(self.models.values())

    def prob_from_log_odds(self, log_odds: Iterable[Column]) -> Column:
        """Compute the calibrated probability from every base model's log-odds."""
        return self.calibrator.apply(_mean([sigmoid(value) for value in log_odds]))


def with_ensemble_prob(models: Mapping[str, Model], games: DataFrame) -> DataFrame:
    """Add each model's home-win probability, packed in `model_probs`, and their unweighted mean `p_raw`."""
    models_by_column = {
        f"_prob_{index}": model for index, model in enumerate(models.values())
    }
    for column, model in models_by_column.items():
        games = (
            model.predict(games, column) if isinstance(model, LinearModel) else games
        )
    games = with_tree_probs(
        {
            column: model
            for column, model in models_by_column.items()
            if isinstance(model, TreeModel)
        },
        games,
    )
    model_probs = alias_packed(F.array(*models_by_column), MODEL_PROBS, list(models))
    mean_prob = _mean([F.col(name) for name in models_by_column])
    return games.select("*", model_probs, mean_prob.alias("p_raw")).drop(
        *models_by_column
    )


def with_calibrated_prob(bundle: Bundle, games: DataFrame) -> DataFrame:
    """Add the ensemble's `p_raw` and the calibrated `p_home` to games that have `features`."""
    scored = with_ensemble_prob(bundle.models, games.drop("p_raw", "p_home")).drop(
        MODEL_PROBS
    )
    return scored.withColumn("p_home", bundle.calibrator.apply(F.col("p_raw")))


def _mean(values: Sequence[Column]) -> Column:
    return reduce(operator.add, values) / len(values)
