"""Test that a large text classifier trains without collecting its gradients to the driver."""

from unittest import mock

import pytest

from tastetape.learning import text_classifier
from tastetape.learning.text_classifier import (
    MAX_GRADIENT_SIZE_CONF_KEY,
    TextClassifier,
)
from tastetape.operators.lexicon import Lexicon
from tastetape.plans.bounds import create_local_dataframe


@pytest.mark.parametrize("labels", ["ABB", "AAA"])
def test_probabilities_are_unchanged_above_max_gradient_size(spark, settings, labels):
    documents = create_local_dataframe(
        spark,
        zip(labels, [["x", "x"], ["y"], []]),
        "section string, words array<string>",
    )
    lexicon = Lexicon(create_local_dataframe(spark, [], "word string, is_stop boolean"))

    def fit_and_predict() -> list[float]:
        scored_df = TextClassifier.fit(
            documents, "section", lexicon
        ).with_probabilities(documents)
        return [
            probability
            for row in scored_df.collect()
            for probability in row["probabilities"]
        ]

    expected = fit_and_predict()
    settings({MAX_GRADIENT_SIZE_CONF_KEY: "1"})
    with mock.patch.object(
        text_classifier,
        "fit_logistic",
        side_effect=AssertionError("collects every gradient"),
    ):
        assert fit_and_predict() == pytest.approx(expected, abs=1e-3)
