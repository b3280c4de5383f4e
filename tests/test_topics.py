import math
import random
from collections import Counter

import numpy as np
import pytest
from tastetape.news.phrases import merge_phrases
from tastetape.plans.bounds import create_local_dataframe
from tastetape.sources.tables import read_table
from tastetape.topics import diagnostics, labelled
from tests.support import (
    read_distinct_rows,
    group_rows,
    collect_rows,
    read_output_rows,
    read_table_rows,
    make_word_splitter,
)


def assert_ranked_probabilities(
    rows: list[dict], *keys: str, expected_length: int = 20
):
    for group in group_rows(rows, *keys).values():
        probs = [
            row["probability"]
            for row in sorted(group, key=lambda row: row["word_rank"])
        ]
        assert len({row["word"] for row in group}) == len(group) == expected_length
        assert (
            probs == sorted(probs, reverse=True)
            and probs[-1] > 0
            and sum(probs) <= 1 + 1e-9
        )


def brute_force_coherence(
    texts: list[list[str]], words: list[str], window_size: int
) -> float:
    windows = [
        set(text[i : i + window_size])
        for text in texts
        if text
        for i in range(max(len(text) - window_size + 1, 1))
    ]
    occurrences = np.array(
        [[word in window for word in words] for window in windows], float
    )
    joint = occurrences.T @ occurrences / len(windows) + 1e-12
    marginal = occurrences.mean(axis=0)
    npmi = np.log(joint / np.outer(marginal, marginal)) / -np.log(joint)
    return np.mean(
        [
            row @ npmi.sum(0) / np.linalg.norm(row) / np.linalg.norm(npmi.sum(0))
            for row in npmi
        ]
    )


def test_labelled_topics_respect_labels_and_beat_unigram_baseline(
    spark, odd_dir, tmp_path
):
    rows = collect_rows(
        labelled.category_labelled_topics(spark, odd_dir, str(tmp_path))
    )
    assert_ranked_probabilities(rows, "label")
    word_probs = {
        (row["label"], row["word"]): row["probability"]
        for row in read_output_rows(tmp_path / "label_words")
    }
    shares = group_rows(read_output_rows(tmp_path / "label_shares"), "review_id")
    tokenize = make_word_splitter(odd_dir)
    categories = {
        row["business_id"]: row["categories"] or ""
        for row in read_table_rows(odd_dir, "businesses")
    }
    log_likelihood = 0.0
    word_counts = Counter()
    allowed_pairs = set()
    for review in read_distinct_rows(odd_dir, "reviews"):
        labels = {
            name.strip()
            for name in categories.get(review["business_id"], "").split(",")
        } - {""}
        for word in tokenize(review["text"]) if labels else []:
            mixture = {
                row["label"]: row["share"] for row in shares[review["review_id"]]
            }
            assert mixture.keys() == labels and math.isclose(sum(mixture.values()), 1)
            log_likelihood += math.log(
                sum(share * word_probs[label, word] for label, share in mixture.items())
            )
            word_counts[word] += 1
            allowed_pairs |= {(label, word) for label in labels}
    total_tokens = word_counts.total()
    assert word_probs.keys() == allowed_pairs
    assert log_likelihood > sum(
        count * math.log(count / total_tokens) for count in word_counts.values()
    )


@pytest.fixture
def assignments(spark):
    documents = [("a a b c", "0 0 0 1"), ("c d a", "1 1 0")]
    rows = [
        (doc_id, position, word, int(topic))
        for doc_id, (words, topics) in enumerate(documents)
        for position, (word, topic) in enumerate(zip(words.split(), topics.split()))
    ]
    return create_local_dataframe(
        spark, rows, "doc_id int, position int, word string, topic int"
    )


def test_word_diagnostics_match_expected_values(assignments):
    row = (
        diagnostics.word_diagnostics(diagnostics.TopicCounts.of(assignments))
        .filter("topic = 0")
        .first()
    )
    entropy = -0.75 * math.log(0.75) - 0.25 * math.log(0.25)
    assert list(row)[1:7] == pytest.approx(
        [4, entropy, math.log(4) - entropy, math.log(7 / 4), 1.6, 1]
    )


def test_coherence_and_exclusivity_match_expected_values(assignments):
    row = (
        diagnostics.coherence_and_exclusivity(diagnostics.TopicCounts.of(assignments))
        .filter("topic = 0")
        .first()
    )
    word_probs = [(count + 0.01) / 4.04 for count in (3, 1)]
    assert row["top_words"] == ["a", "b"] and row["coherence"] == pytest.approx(
        math.log(1.01 / 2.01)
    )
    assert row["exclusivity"] == pytest.approx(
        np.mean([prob / (prob + 0.01 / 3.04) for prob in word_probs])
    )


def test_allocation_and_phrases_match_expected_values(assignments):
    allocation_df = diagnostics.allocation_diagnostics(
        assignments, topics=2, concentration=0.0
    )
    assert sorted(allocation_df.collect()) == [
        (0, 2, 0.5, 1.0, 0.5),
        (1, 2, 0.5, 0.5, 0.5),
    ]
    assert sorted(diagnostics.find_top_phrases(assignments).collect()) == [
        (0, 1, "a a b", 1, 1),
        (1, 1, "c d", 1, 1),
    ]


def test_transition_matrix_handles_sequence_spanning_partitions(spark, like_a_cluster):
    rows = [("busy", turn, "xy"[turn % 2]) for turn in range(101)] + [("other", 0, "y")]
    documents_df = create_local_dataframe(
        spark, rows, "who string, turn int, topic string"
    )
    matrix_df = diagnostics.transition_matrix(documents_df, "who", ["turn"])
    expected = [
        ("x", "x", 0, 1 / 52),
        ("x", "y", 50, 51 / 52),
        ("y", "x", 50, 51 / 52),
        ("y", "y", 0, 1 / 52),
    ]
    assert sorted(matrix_df.collect()) == expected
