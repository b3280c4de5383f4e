"""IDF weights are broadcast because the per-business word counts are too large to shuffle and sort by word."""

from collections import Counter

import pytest

from tastetape.dining.documents import with_tfidf
from tastetape.operators.skew import BROADCAST_SETTING
from tastetape.plans.bounds import create_local_dataframe

TACO_BUSINESSES = [f"b{i}" for i in range(20)]


@pytest.fixture
def counts(spark):
    edge_cases = [
        ("a", "rice", 3),
        ("a", "rice", 3),
        ("a", "unknown", 1),
        ("a", None, 0),
        (None, "soup", 1),
    ]
    rows = [*((business_id, "taco", 2) for business_id in TACO_BUSINESSES), *edge_cases]
    return create_local_dataframe(
        spark, rows, "business_id string, word string, count bigint"
    )


@pytest.fixture
def weights(spark):
    rows = [("taco", 20, 0.0), ("rice", 2, 1.5), ("soup", 2, 1.5), ("unused", 3, 1.0)]
    return create_local_dataframe(
        spark, rows, "word string, doc_count bigint, idf double"
    )


def test_tfidf_uses_broadcast_join_without_shuffle(
    like_a_cluster, counts, weights, capsys
):
    with_tfidf(counts, weights).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "numbers", [30, 2**22], ids=["rare words joined", "all broadcast"]
)
def test_tfidf_handles_edge_cases_regardless_of_broadcast_limit(
    like_a_cluster, settings, counts, weights, numbers
):
    settings({BROADCAST_SETTING: str(numbers)})
    tfidf_df = with_tfidf(counts, weights)
    taco_rows = {
        (business_id, "taco", 2, 20, 0.0): 1 for business_id in TACO_BUSINESSES
    }
    assert tfidf_df.columns == ["business_id", "word", "count", "doc_count", "tfidf"]
    assert Counter(tfidf_df.collect()) == {
        **taco_rows,
        ("a", "rice", 3, 2, 4.5): 2,
        (None, "soup", 1, 2, 1.5): 1,
    }
