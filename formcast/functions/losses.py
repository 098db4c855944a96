"""Loss functions and metrics for evaluating predicted probabilities against binary labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PROBABILITY_CLIP = 1e-15


def predicts_home_win(prob: Column) -> Column:
    """Return whether the probability predicts a home win. Exactly 0.5 counts as a home win."""
    return prob >= 0.5


def is_correct(label: Column, prob: Column) -> Column:
    """Return whether the prediction matches the label."""
    return predicts_home_win(prob) == (label == 1)


def squared_error(label: Column, prob: Column) -> Column:
    """Return the per-game squared error used in the Brier score."""
    return F.pow(prob - label, 2)


def brier_score(label: Column, prob: Column) -> Column:
    """Return the mean squared error between probabilities and labels."""
    return F.avg(squared_error(label, prob))


def prob_to_log_odds(prob: Column) -> Column:
    """Convert a probability to log-odds, clipping so that the result stays finite at 0 and 1."""
    eps = F.lit(PROBABILITY_CLIP)
    return F.when(
        prob.isNotNull(), F.log(F.greatest(prob, eps) / F.greatest(1 - prob, eps))
    )


def negative_log_likelihood(
    label: Column, prob: Column, eps: float = PROBABILITY_CLIP
) -> Column:
    """Return the per-game log loss: the negative log of the probability assigned to the observed outcome.

    Spark returns null for log(0), so without clipping the worst forecasts would be excluded from a mean.
    """
    clipped = F.when(prob < eps, eps).when(prob > 1.0 - eps, 1.0 - eps).otherwise(prob)
    return -F.log(F.when(label == 1, clipped).when(label == 0, 1.0 - clipped))


def log_loss(label: Column, prob: Column, eps: float = PROBABILITY_CLIP) -> Column:
    """Return the mean `negative_log_likelihood`."""
    return F.avg(negative_log_likelihood(label, prob, eps))
