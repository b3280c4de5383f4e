"""Toxicity scoring using a linear classifier with counterfactual logit pairing (Garg et al., 2019).

Abusive text often mentions an identity group, so a naive classifier learns that the term itself is toxic. To counter
this, each labelled sentence containing an identity term is paired with copies that mention other groups, and
differences between their logits are penalised. Features are binary indicators for words, stems and bigrams. Weights
are non-negative, so adding benign text around an insult cannot lower its score.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from tastetape.llm.buffers import (
    sliding_uint64,
    to_padded_bytes,
    hash_spans,
    splitmix64,
    slice_texts,
    text_udf,
    word_bounds,
)
from tastetape.llm.rows import text_or_empty
from tastetape.llm.training import (
    Adam,
    Examples,
    sample_examples,
    score_documents,
    sigmoid,
)
from tastetape.registry import job

# Lower-case identity terms. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "latino",
        "mexican",
        "white",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "immigrants",
        "indians",
        "mexicans",
        "refugees",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "straight",
        "transgender",
    ),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)

FEATURE_BITS = 22
STEM_BYTES = (4, 5, 7)
SWAPS_PER_SENTENCE = 3
SPARSITY = 0.3
LEARNING_RATE = 0.3

_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


def _extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and feature hash of every feature occurrence."""
    data, offsets = to_padded_bytes(pc.utf8_lower(texts))
    in_word = _IS_WORD_BYTE[data]
    # In UTF-8, Latin-1 symbols have lead byte C2; dashes, quotation marks and other symbols have E2.
    for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
        in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)] = False
    starts, lengths = word_bounds(in_word)
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    word_hashes = hash_spans(data, starts, lengths)
    prefixes = sliding_uint64(data)[starts]
    is_bigram = text_idx[1:] == text_idx[:-1]
    occurrences = [
        (text_idx, word_hashes),
        (
            text_idx[1:][is_bigram],
            splitmix64(word_hashes[:-1] * 3 + word_hashes[1:])[is_bigram],
        ),
    ]
    occurrences += [
        (
            text_idx[lengths >= size],
            splitmix64(prefixes[lengths >= size] << (64 - 8 * size)),
        )
        for size in STEM_BYTES
    ]
    text_idx, hashes = map(np.concatenate, zip(*occurrences))
    return text_idx, (hashes >> (64 - FEATURE_BITS)).view(np.int64)


def _iter_feature_presence(
    texts: pa.Array, feature_mask: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each slice's distinct (text index, feature) pairs as two arrays, filtered by ``feature_mask``."""
    row_offset = 0
    for batch in slice_texts(texts):
        text_idx, features = _extract_hashed_features(batch)
        is_selected = feature_mask[features]
        packed_keys = np.sort(
            text_idx[is_selected] << FEATURE_BITS | features[is_selected]
        )
        packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) > 0]
        yield (packed_keys >> FEATURE_BITS) + row_offset, packed_keys & (
            2**FEATURE_BITS - 1
        )
        row_offset += len(batch)


class _SparseFeatureMatrix:
    """Sparse binary matrix indicating which of the sorted ``features`` occur in each text."""

    def __init__(self, texts: pa.Array, features: np.ndarray):
        feature_mask = np.zeros(2**FEATURE_BITS, bool)
        feature_mask[features] = True
        empty = np.zeros(0, np.int64)
        self._rows, present_features = map(
            np.concatenate,
            zip((empty, empty), *_iter_feature_presence(texts, feature_mask)),
        )
        self._columns = np.searchsorted(features, present_features)
        self._shape = (len(texts), len(features))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self._rows, weights[self._columns], self._shape[0])

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._columns, values[self._rows], self._shape[1])


class ToxicityModel(NamedTuple):
    """Linear model holding sorted hashed ``features``, their non-zero ``weights``, and a ``bias`` in log odds."""

    features: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return sigmoid(
            _SparseFeatureMatrix(texts, self.features).times(self.weights) + self.bias
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text of any length is toxic.

        The score depends only on the text. Null is treated as empty, and empty text gets the lowest possible score.
        """

        @text_udf("double")
        def score_toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(texts))

        return score_toxicity(text_or_empty(text))


def generate_counterfactuals(
    texts: pa.Array, term_groups: Sequence[Sequence[str]], seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield lower-cased (sentence, counterfactual) pairs, swapping each identity term for another in its group."""
    substitutes = {
        term: [other for other in group if other != term]
        for group in term_groups
        if len(group) > 1
        for term in group
    }
    if not substitutes:
        return
    pattern = re.compile(rf"\b(?:{'|'.join(map(re.escape, substitutes))})\b")
    rng = np.random.default_rng(seed)

    def swap_term(match: re.Match) -> str:
        return substitutes[match[0]][rng.integers(len(substitutes[match[0]]))]

    for batch in slice_texts(texts):
        batch = pc.utf8_lower(batch)
        for text in batch.filter(
            pc.match_substring_regex(batch, "|".join(map(re.escape, substitutes)))
        ).to_pylist():
            for sentence in filter(pattern.search, re.split(r"(?<=[.!?])\s|\n", text)):
                yield from (
                    (sentence, pattern.sub(swap_term, sentence))
                    for _ in range(SWAPS_PER_SENTENCE)
                )


def _select_toxic_features(examples: Examples) -> np.ndarray:
    """Select features significantly overrepresented in toxic examples, correcting for multiple comparisons."""
    counts = np.zeros((2, 2**FEATURE_BITS), np.int32)
    for text_idx, features in _iter_feature_presence(
        examples.texts, np.ones(2**FEATURE_BITS, bool)
    ):
        np.add.at(
            counts.reshape(-1),
            examples.labels[text_idx].astype(np.int64) << FEATURE_BITS | features,
            np.int32(1),
        )
    features = np.flatnonzero(counts[1] > 1)
    positive_rate = examples.labels.mean()
    doc_freq = counts[:, features].sum(axis=0)
    noise_threshold = np.sqrt(
        2 * np.log(len(features) + 1) * doc_freq * positive_rate * (1 - positive_rate)
    )
    return features[counts[1, features] - doc_freq * positive_rate >= noise_threshold]


def train_classifier(
    examples: Examples,
    term_groups: Sequence[Sequence[str]],
    fairness: float,
    steps: int,
) -> ToxicityModel:
    """Minimise L1-regularised log loss plus ``fairness`` times the mean squared counterfactual logit difference."""
    labels = examples.labels
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(
            np.zeros(0, np.int64), np.zeros(0), np.array([examples.log_odds])
        )
    features = _select_toxic_features(examples)
    pairs = list(generate_counterfactuals(examples.texts, term_groups))
    originals, swapped = (
        _SparseFeatureMatrix(
            pa.array([pair[side] for pair in pairs], pa.string()), features
        )
        for side in (0, 1)
    )
    doc_matrix = _SparseFeatureMatrix(examples.texts, features)

    sample_log_odds = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    weights = np.zeros(len(features))
    bias = np.array([sample_log_odds])
    optimiser = Adam(weights, bias)
    for step in range(steps):
        errors = sigmoid(doc_matrix.times(weights) + bias) - labels
        scaled_diffs = (
            (originals.times(weights) - swapped.times(weights))
            * 2
            * fairness
            * len(labels)
            / max(len(pairs), 1)
        )
        fairness_gradient = originals.transposed_times(
            scaled_diffs
        ) - swapped.transposed_times(scaled_diffs)
        gradient = doc_matrix.transposed_times(errors) + SPARSITY + fairness_gradient
        optimiser.step(
            LEARNING_RATE * (1 - step / steps), gradient, errors.sum(keepdims=True)
        )
        np.maximum(weights, 0, out=weights)
    return ToxicityModel(
        features[weights > 0],
        weights[weights > 0],
        bias + examples.log_odds - sample_log_odds,
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    fairness: float = 1.0,
    max_examples: int = 8_000,
    max_bytes: int = 24 * 2**20,
    steps: int = 400,
    key: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Train the classifier on a sample of at most ``max_examples`` labelled documents and ``max_bytes`` of text.

    ``fairness`` scales the penalty on score changes when ``identity_terms`` are swapped; 0 disables it. ``labels``
    has id and label columns, as described in ``sample_examples``. Unless the sample contains both classes, every text
    is scored with the smoothed positive rate, which is 0.5 if there are no labels.
    """
    examples = sample_examples(docs, labels, max_examples, max_bytes, key, text)
    return train_classifier(examples, identity_terms, fairness, steps)


@job
def toxicity_scores(
    spark: SparkSession, data_dir: str, cutoff: float = 0.5
) -> DataFrame:
    """Score the toxicity of every document with a classifier trained to be invariant to identity terms."""
    return score_documents(spark, data_dir, "toxic", fit_toxicity, cutoff)
