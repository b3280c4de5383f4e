"""Test that labelled topic weights are independent of the document block size."""

import random
from collections import Counter

import numpy as np
import pytest

from tastetape.plans.bounds import create_local_dataframe
from tastetape.topics.labelled import fit_labelled_topics


@pytest.mark.parametrize("block_choices", [150, 100_000])
def test_blockwise_weights_match_per_document_reference(spark, block_choices):
    rng = random.Random(3)
    rows = [
        (
            doc_id,
            rng.sample("wxyz", doc_id % 3 + 1),
            rng.choices("abcdef", k=doc_id % 7 + 1),
        )
        for doc_id in range(1_100)
    ]
    initial_weights = Counter()
    label_totals = Counter()
    expected = Counter()
    for _, labels, words in rows:
        for word in words:
            initial_weights.update({(label, word): 1 / len(labels) for label in labels})
            label_totals.update(dict.fromkeys(labels, 1 / len(labels)))
    for _, labels, words in rows:
        likelihoods = np.array(
            [
                [
                    (initial_weights[label, word] + 0.01) / (label_totals[label] + 0.06)
                    for label in labels
                ]
                for word in words
            ]
        )
        label_weights = np.ones(len(labels))
        for _ in range(5):
            posteriors = (
                likelihoods * label_weights / (likelihoods @ label_weights)[:, None]
            )
            label_weights = posteriors.sum(axis=0) + 0.1
        for word, posterior in zip(words, posteriors):
            expected.update(
                {
                    (label, word): probability
                    for label, probability in zip(labels, posterior)
                }
            )

    documents = create_local_dataframe(
        spark, rows, "id int, labels array<string>, words array<string>"
    ).coalesce(1)
    model = fit_labelled_topics(documents, "id", passes=2, block_choices=block_choices)
    assert {
        (row.label, row.word): row.weight for row in model.label_words.collect()
    } == pytest.approx(dict(expected))
    assert model.label_shares.count() == sum(len(labels) for _, labels, _ in rows)
