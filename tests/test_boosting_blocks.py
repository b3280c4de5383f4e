"""Boosting results must not depend on how documents are split into blocks."""

import numpy as np
import pytest

from tastetape.learning.boosting import fit_boosted_stumps
from tastetape.plans.bounds import create_local_dataframe


@pytest.mark.parametrize("block_words", [1, 50])
def test_multiclass_margins_match_reference_across_block_sizes(
    spark, like_a_cluster, block_words
):
    rng = np.random.default_rng(8)
    has_word = rng.random((120, 20)) < 0.3
    has_word[:3] = False
    labels = (has_word @ rng.normal(size=(20, 4))).argmax(axis=1)
    signs = np.where(labels[:, None] == np.arange(3), 1, -1)
    margins = np.zeros((120, 3))
    for _ in range(4):
        weights = np.exp(-signs * margins) / np.exp(-signs * margins).sum()
        weight_sums = np.array(
            [
                [mask.T @ (weights * (signs == sign)) for sign in (-1, 1)]
                for mask in (has_word, ~has_word)
            ]
        )
        best_word = np.sqrt(weight_sums.prod(axis=1)).sum(axis=(0, 2)).argmin()
        margins += np.where(
            has_word[:, [best_word]],
            *np.log(
                (weight_sums[:, 1, best_word] + 1e-4)
                / (weight_sums[:, 0, best_word] + 1e-4)
            )
            / 2,
        )

    rows = [
        (int(label), [f"w{word}" for word in np.flatnonzero(row)])
        for label, row in zip(labels, has_word)
    ]
    docs_df = create_local_dataframe(spark, rows, "label int, words array<string>")
    actual = docs_df.select(
        fit_boosted_stumps(docs_df, [0, 1, 2], 4, block_words).margins()
    ).collect()
    assert np.array([doc_margins for (doc_margins,) in actual]) == pytest.approx(
        margins
    )
