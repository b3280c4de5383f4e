"""Score document quality with a byte-level convolutional network (based on Zhang, Zhao and LeCun, 2015).

Each text is split into overlapping chunks. Learned filters are convolved over a chunk's bytes and max-pooled, and a
hidden layer maps the pooled values to the chunk's logit. The document's logit is the mean over its chunks. Byte input
needs no tokenizer or vocabulary, so one network handles all languages.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from tastetape.llm.buffers import (
    to_padded_bytes,
    positions_within_runs,
    slice_texts,
    text_udf,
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

CHUNK_BYTES = 64
FILTER_BYTES = 3
# Chunks overlap just enough for every window of FILTER_BYTES bytes to fit within a single chunk.
STRIDE = CHUNK_BYTES - FILTER_BYTES + 1
FILTERS = 64
HIDDEN_UNITS = 32
INFERENCE_BATCH_CHUNKS = 1024

BATCH_DOCUMENTS = 32
BATCH_CHUNKS_PER_DOCUMENT = 4
LEARNING_RATE = 0.02

# Pads texts shorter than one chunk. This byte never occurs in valid UTF-8.
_PADDING = 0xFF


def _extract_chunks(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a byte matrix with one chunk per column, beginning at ``starts`` and padded beyond ``ends``."""
    indices = starts + np.arange(CHUNK_BYTES)[:, None]
    return np.where(indices < ends, data.take(indices, mode="clip"), _PADDING).astype(
        np.intp
    )


class QualityNetwork(NamedTuple):
    """Network weights. ``filters[offset, byte, filter]`` is a filter's weight for a byte at that window offset."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def _responses(self, chunks: np.ndarray, position: int) -> np.ndarray:
        total = self.filters[0].take(chunks[position], axis=0)
        for offset in range(1, FILTER_BYTES):
            total += self.filters[offset].take(chunks[position + offset], axis=0)
        return total

    def _activations(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(
            np.einsum("cf,fh->ch", pooled, self.hidden) + self.hidden_bias, 0
        )

    def _chunk_logits(self, chunks: np.ndarray) -> np.ndarray:
        pooled = self._responses(chunks, 0)
        for position in range(1, STRIDE):
            np.maximum(pooled, self._responses(chunks, position), out=pooled)
        return (self._activations(pooled) * self.output).sum(axis=1) + self.output_bias

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> "QualityNetwork":
        """Compute gradients of the mean log loss. Each document must have the same number of consecutive ``chunks``."""
        responses = np.stack(
            [self._responses(chunks, position) for position in range(STRIDE)]
        )
        pooled = responses.max(axis=0)
        argmax = (
            (responses == pooled) * np.arange(STRIDE, dtype=np.uint8)[:, None, None]
        ).max(axis=0)
        activations = self._activations(pooled)
        logits = ((activations * self.output).sum(axis=1) + self.output_bias).reshape(
            len(labels), -1
        )
        logit_grads = np.repeat(
            (sigmoid(logits.mean(axis=1)) - labels) / logits.size, logits.shape[1]
        )[:, None]
        hidden_grads = logit_grads * self.output * (activations > 0)
        pooled_grads = np.einsum("ch,fh->cf", hidden_grads, self.hidden).ravel()
        # Max pooling propagates the gradient only to the window with the highest filter response.
        chunk_indices = np.arange(chunks.shape[1])[:, None]
        weight_indices = [
            chunks[argmax + offset, chunk_indices] * FILTERS + np.arange(FILTERS)
            for offset in range(FILTER_BYTES)
        ]
        filter_grads = np.stack(
            [
                np.bincount(indices.ravel(), pooled_grads, 256 * FILTERS)
                for indices in weight_indices
            ]
        )
        return QualityNetwork(
            filter_grads.reshape(self.filters.shape),
            np.einsum("cf,ch->fh", pooled, hidden_grads),
            hidden_grads.sum(axis=0),
            (logit_grads * activations).sum(axis=0),
            logit_grads.sum(axis=0),
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, using the mean logit of all its chunks."""
        data, offsets = to_padded_bytes(texts)
        last_starts = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
        chunk_counts = -(-last_starts // STRIDE) + 1
        doc_indices = np.repeat(np.arange(len(texts)), chunk_counts)
        starts = offsets[doc_indices] + np.minimum(
            positions_within_runs(chunk_counts) * STRIDE, last_starts[doc_indices]
        )
        batches = (
            slice(start, start + INFERENCE_BATCH_CHUNKS)
            for start in range(0, len(starts), INFERENCE_BATCH_CHUNKS)
        )
        logits = [
            self._chunk_logits(
                _extract_chunks(data, starts[batch], offsets[doc_indices[batch] + 1])
            )
            for batch in batches
        ]
        return sigmoid(np.bincount(doc_indices, np.concatenate(logits)) / chunk_counts)

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text of any length is high quality.

        The score depends only on the text. Null is treated as empty, and empty text is scored as one chunk of padding.
        """

        @text_udf("double")
        def score_quality(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [self.probabilities(batch) for batch in slice_texts(texts)]
                )
            )

        return score_quality(text_or_empty(text))


def train_network(examples: Examples, steps: int, seed: int) -> QualityNetwork:
    """Train on class-balanced batches, sampling chunks at random offsets within each text."""
    rng = np.random.default_rng(seed)
    network = QualityNetwork(
        rng.normal(0, 0.1, (FILTER_BYTES, 256, FILTERS)).astype(np.float32),
        rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)).astype(np.float32),
        np.zeros(HIDDEN_UNITS, np.float32),
        np.zeros(HIDDEN_UNITS, np.float32),
        np.zeros(1, np.float32),
    )
    indices_by_class = [np.flatnonzero(examples.labels == label) for label in (0, 1)]
    if all(map(len, indices_by_class)):
        data, offsets = to_padded_bytes(examples.texts)
        last_starts = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
        optimiser = Adam(*network)
        for step in range(steps):
            batch = np.concatenate(
                [
                    rng.choice(indices, BATCH_DOCUMENTS // 2)
                    for indices in indices_by_class
                ]
            )
            doc_indices = np.repeat(batch, BATCH_CHUNKS_PER_DOCUMENT)
            chunks = _extract_chunks(
                data,
                offsets[doc_indices] + rng.integers(last_starts[doc_indices] + 1),
                offsets[doc_indices + 1],
            )
            optimiser.step(
                LEARNING_RATE * (1 - step / steps),
                *network.gradients(chunks, examples.labels[batch]),
            )
    return network._replace(output_bias=network.output_bias + examples.log_odds)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4_000,
    max_bytes: int = 2**24,
    steps: int = 500,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> QualityNetwork:
    """Train the network on a sample of at most ``max_examples`` labelled documents and ``max_bytes`` of text.

    ``labels`` has id and label columns; see ``sample_examples``. If either class is missing from the sample, every text
    is scored as the smoothed proportion of label 1, which is 0.5 when there are no labels.
    """
    return train_network(
        sample_examples(docs, labels, max_examples, max_bytes, key, text), steps, seed
    )


@job
def quality_scores(
    spark: SparkSession, data_dir: str, cutoff: float = 0.3
) -> DataFrame:
    """Score the quality of every document with a byte-level convolutional network trained on the labelled ones."""
    return score_documents(spark, data_dir, "quality", fit_quality, cutoff)
