"""Test that the code paths for large vocabularies and skewed word frequencies do not change model results."""

import numpy as np
import pytest
from tastetape.learning.naive_bayes import NaiveBayes, label_shares
from tastetape.learning.word_vectors import WordVectors
from tastetape.news.meaning import factorise_cooccurrence
from tastetape.operators.skew import BROADCAST_SETTING
from tastetape.plans.bounds import create_local_dataframe
from tastetape.tagging.hidden_markov import hmm_tagger
from tests.support import assert_same_rows, collect_rows

TEXTS = [
    "the soup is good",
    "the soup is cold",
    "the the wine",
    "the bill is long",
    "good wine",
    "unheard",
    "",
]


@pytest.fixture
def documents(spark):
    return create_local_dataframe(
        spark, enumerate(map(str.split, TEXTS)), "id int, words array<string>"
    )


@pytest.fixture
def assert_same_either_way(settings):
    def check(compute, broadcast_threshold: int) -> None:
        expected = collect_rows(compute())
        assert expected
        settings({BROADCAST_SETTING: str(broadcast_threshold)})
        assert_same_rows(compute(), expected)

    return check


def test_naive_bayes_scores(documents, assert_same_either_way):
    train_df = documents.filter("id < 5").withColumn("label", documents.id % 2)
    model = NaiveBayes.fit(
        train_df.withColumn("shares", label_shares("label", [0, 1])), [0, 1]
    )
    assert_same_either_way(lambda: model.predict(documents), broadcast_threshold=70)


def test_mean_word_vectors(spark, documents, assert_same_either_way):
    vocabulary = sorted({word for text in TEXTS[:5] for word in text.split()})
    rows = [
        (word, [float(len(word)), float(index)], 1.0 + index)
        for index, word in enumerate(vocabulary)
    ]
    model = WordVectors(
        create_local_dataframe(
            spark, rows, "word string, vector array<double>, weight double"
        ),
        2,
    )
    assert_same_either_way(lambda: model.embed(documents), broadcast_threshold=70)


def test_hidden_markov_tags(spark, odd_dir, assert_same_either_way):
    assert_same_either_way(
        lambda: hmm_tagger(spark, odd_dir), broadcast_threshold=1_000
    )


def test_word_exceeding_per_task_pair_limit_gets_one_vector(spark):
    vocabulary = ["the", "soup", "stew", "cash", "card"]
    rows = [("the", word, 1.0) for word in vocabulary[1:]] + [
        ("soup", "stew", 9.0),
        ("card", "cash", 9.0),
    ]
    pairs_df = create_local_dataframe(
        spark, rows, "word_a string, word_b string, lift double"
    )
    words_df = create_local_dataframe(spark, zip(vocabulary), "word string")
    embeddings = factorise_cooccurrence(
        pairs_df, words_df, dimensions=2, iterations=1, most=2
    ).collect()
    assert sorted(word for word, _ in embeddings) == sorted(vocabulary)
    assert all(
        len(vector) == 2 and 0 < np.linalg.norm(vector) < np.inf
        for _, vector in embeddings
    )
