"""Fixtures for corpus operator tests. The operators write many small tables, so tests use few shuffle partitions."""

import pytest

from cutsmith.llm import line_dedup
from tests.support import session_setting


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with session_setting(spark, "spark.sql.shuffle.partitions", "3"):
        yield


@pytest.fixture
def large_corpus_plans(monkeypatch):
    """Lower the thresholds to force the join strategies used when results are too large to broadcast."""
    limits = (
        "frames.BROADCAST_ITEMS",
        "line_dedup.BROADCAST_ITEMS",
        "decontamination._BROADCAST_WINDOWS",
    )
    limits += ("line_dedup._BROADCAST_KEYS", "line_dedup._FREQUENT_KEYS")
    for limit in (
        "operators.joins.BROADCAST_KEYS",
        *(f"llm.{name}" for name in limits),
    ):
        monkeypatch.setattr(f"cutsmith.{limit}", 1)


@pytest.fixture
def compared_lines(monkeypatch):
    """Return a list that records the number of distinct line pairs in each word-level verification call."""
    pair_counts = []
    original_verify = line_dedup._verified

    def verify_spy(pairs, *args):
        pair_counts.append(
            pairs.selectExpr("least(x, y)", "greatest(x, y)").distinct().count()
        )
        return original_verify(pairs, *args)

    monkeypatch.setattr(line_dedup, "_verified", verify_spy)
    return pair_counts
