"""Shared fixtures for the corpus tests."""

import pytest

from formcast.llm import parcels, tables
from formcast.operators import lookup


@pytest.fixture
def beyond_bounds(monkeypatch, configure):
    """Force the large-data code paths on small inputs: shuffle joins, skewed-key handling and many shards."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookup, "ROWS_PER_PART", 3)
    monkeypatch.setattr(tables, "ROWS_PER_PART", 3)
    monkeypatch.setattr(parcels, "SHARD_BYTES", 2**13)
