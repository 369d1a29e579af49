from __future__ import annotations

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_clashing_columns
from tests.support import settings


@pytest.fixture
def odd_docs(spark):
    """Documents with nulls, empty and long texts, duplicate rows and IDs, and clashing columns."""
    return with_clashing_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to exercise the shuffle joins used for large tables."""
    monkeypatch.setattr("tablemirror.llm.frames.MAX_BROADCAST_BYTES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
