import math
import os
from pathlib import Path

import pytest

from gridspark.operators import joins


@pytest.fixture(scope="session")
def corpus() -> str:
    """Return the directory containing the sample documents, labels, benchmark and pages."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def nothing_is_small(monkeypatch, settings):
    """Simulate joins over a large corpus, where no result is small enough to broadcast."""
    monkeypatch.setattr(joins, "_bytes_of", lambda _: math.inf)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
