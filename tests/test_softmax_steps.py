"""Test that sharded and unsharded training produce the same model when stopped before convergence."""

from unittest import mock

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from tastetape.learning import softmax, text_classifier
from tastetape.learning.linear import fit_logistic
from tastetape.learning.softmax import SoftmaxWeights
from tastetape.learning.text_classifier import TextClassifier
from tastetape.operators.lexicon import Lexicon
from tastetape.plans.bounds import create_local_dataframe
from tastetape.plans.workspace import materialize


@pytest.fixture(scope="module")
def examples(spark):
    """Return training data with seven word-count features: five from rare to common, one always 2 and one always 0."""
    rng = np.random.default_rng(5)
    counts = rng.poisson([0.05, 0.2, 0.5, 1, 4, 0, 0], (80, 7)) + [0, 0, 0, 0, 0, 2, 0]
    labels = (
        (counts - counts.mean(axis=0)) @ rng.normal(size=(7, 3))
        + rng.gumbel(size=(80, 3))
    ).argmax(axis=1)
    features = [Vectors.sparse(7, np.flatnonzero(row), row[row > 0]) for row in counts]
    return materialize(
        spark.createDataFrame(
            zip(labels.tolist(), features), ["label", "features"]
        ).coalesce(1)
    )


@pytest.mark.parametrize(
    "options",
    [
        {"max_iterations": 3},
        {"max_iterations": 3, "prior_variance": 0.001},
        {"tolerance": 0.05},
    ],
    ids=["out of steps", "shortened steps", "level enough"],
)
def test_early_stopped_weights_match_spark_ml(spark, examples, options):
    reference_model = SoftmaxWeights.of(
        spark, fit_logistic(examples, family="multinomial", **options)
    )
    sharded_model = SoftmaxWeights.fit(
        examples, words=7, labels=3, shard_numbers=9, **options
    )
    assert sharded_model.weights == pytest.approx(reference_model.weights, abs=1e-9)


def test_weights_are_unchanged_after_losing_cached_shards_and_documents(
    spark, examples
):
    def fit_weights() -> np.ndarray:
        return SoftmaxWeights.fit(
            examples, words=7, labels=3, max_iterations=2, shard_numbers=9
        ).weights

    def evict_cached_rdds(*_) -> object:
        context = spark.sparkContext._jsc
        for rdd_id in list(context.getPersistentRDDs()):
            context.env().blockManager().master().removeRdd(rdd_id, True)
        return mock.DEFAULT

    expected = fit_weights()
    with mock.patch.object(
        softmax, "_direction", wraps=softmax._direction, side_effect=evict_cached_rdds
    ):
        assert np.array_equal(fit_weights(), expected)


def test_large_classifier_trains_without_collecting_gradients(spark):
    rows = [
        (section, [f"{section}{index}" for index in range(1_250)])
        for section in "abcdefgh"
    ]
    documents_df = create_local_dataframe(
        spark, rows, "section string, words array<string>"
    )
    lexicon = Lexicon(create_local_dataframe(spark, [], "word string, is_stop boolean"))
    with mock.patch.object(
        text_classifier,
        "fit_logistic",
        side_effect=AssertionError("collects every gradient"),
    ):
        classifier = TextClassifier.fit(documents_df, "section", lexicon)
    scored_rows = sorted(classifier.with_probabilities(documents_df).collect())
    assert [
        classifier.labels[np.argmax(probabilities)] for _, probabilities in scored_rows
    ] == list("abcdefgh")
