"""Form-based forecasts of games, seasons and knockout brackets, on Spark.

This module exports the core API, from input tables to title odds. See `formcast.catalog` for end-to-end jobs.
"""

from formcast.models.bundle import Bundle
from formcast.models.store import describe_bundle, load_model_bundle, save_model_bundle
from formcast.operators.brackets import forecast_brackets
from formcast.operators.form import rolling_features, team_snapshot
from formcast.operators.matchups import score_matchups
from formcast.operators.splits import temporal_split
from formcast.operators.training_set import build_training_set, build_feature_matrix
from formcast.packing import unpack
from formcast.session import build_session, materialize

__all__ = [
    "Bundle",
    "build_session",
    "describe_bundle",
    "forecast_brackets",
    "load_model_bundle",
    "materialize",
    "save_model_bundle",
    "score_matchups",
    "unpack",
]
