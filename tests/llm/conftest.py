"""Small helpers for building test rows."""

from __future__ import annotations

import pytest


@pytest.fixture
def frame(spark):
    """Build a DataFrame over a few partitions from rows and a schema string."""
    return lambda rows, schema: spark.createDataFrame(rows, schema).repartition(3)
