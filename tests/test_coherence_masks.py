"""Topic coherence aggregates only a few numeric values per document, regardless of the number of top words."""

import itertools
import math

import pytest

from tastetape.plans.bounds import create_local_dataframe
from tastetape.topics import diagnostics


def test_coherence_with_many_top_words_avoids_collect_list(spark, capsys):
    docs = [{f"w{word}" for word in range(0, 70, stride)} for stride in (1, 2, 2, 3, 7)]
    rows = [(0, doc_id, word) for doc_id, doc in enumerate(docs) for word in doc]
    counts = diagnostics.TopicCounts.of(
        create_local_dataframe(spark, rows, "topic int, doc_id int, word string"),
        top_words=70,
    )
    coherence = diagnostics._coherence(counts)
    coherence.explain()
    assert "collect_list" not in capsys.readouterr().out

    def doc_freq(*words: str) -> float:
        return sum(doc.issuperset(words) for doc in docs) + 0.01

    pairs = itertools.combinations(
        sorted(docs[0], key=lambda word: (-doc_freq(word), word)), 2
    )
    assert coherence.first()["coherence"] == pytest.approx(
        sum(math.log(doc_freq(a, b) / doc_freq(a)) for a, b in pairs)
    )
