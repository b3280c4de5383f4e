"""Labelled topic model (Ramage et al., 2009): one topic per label, with each document restricted to its own labels.

The model is fitted by expectation-maximisation. Topics are stored as a table with one row per *cell*, a co-occurring
(label, word) pair. Documents are stored in blocks of bounded size. In each pass, a block joins each of its cells once
and distributes its tokens among their documents' labels. Spark then sums the expected counts, so there is no limit on
the number of labels or the vocabulary size.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.functions.batches import as_lists, flatten_lists, list_lengths
from tastetape.functions.blocks import pack, regrouped, unpack
from tastetape.functions.text import split_comma_list
from tastetape.operators.lexicon import Lexicon
from tastetape.operators.ranking import top_k_per_group
from tastetape.operators.vocabulary import Vocabulary
from tastetape.plans.fitting import choose_task_count
from tastetape.plans.parallel import run_concurrently
from tastetape.plans.workspace import (
    checkpoint_dataframe,
    materialize,
    resolve_output_folder,
    release,
    store_tables,
)
from tastetape.registry import job
from tastetape.sources.tables import deduplicate_reviews, read_table

LABEL_SMOOTHING = 0.1
WORD_SMOOTHING = 0.01
MAX_ASSIGNMENTS_PER_BLOCK = 2**21
_SHARE_UPDATE_ITERATIONS = 5
_DOCUMENT_BATCH_SIZE = 512


class LabelledTopics(NamedTuple):
    """Word probabilities per label (``label_words``) and label proportions per document (``label_shares``)."""

    label_words: DataFrame
    label_shares: DataFrame


def _count_assignments(documents: pa.RecordBatch) -> np.ndarray:
    """Count each document's candidate *assignments*, one per (token, label) pair."""
    return list_lengths(documents["word_ids"]) * list_lengths(documents["label_ids"])


def _get_assignment_indices(documents: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each assignment's indices into the batch's flattened word and label arrays."""
    label_counts = list_lengths(documents["label_ids"])
    word_counts = list_lengths(documents["word_ids"])
    labels_per_token = np.repeat(label_counts, word_counts)
    offsets = np.repeat(label_counts.cumsum() - label_counts, word_counts) - (
        labels_per_token.cumsum() - labels_per_token
    )
    token_idx = np.repeat(np.arange(len(labels_per_token)), labels_per_token)
    return token_idx, np.arange(len(token_idx)) + offsets[token_idx]


def _index_cells(documents: pa.RecordBatch, words: int) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the batch's cells, returning the distinct cells and each assignment's index into them."""
    token_idx, label_idx = _get_assignment_indices(documents)
    cells = (
        flatten_lists(documents["label_ids"])[label_idx] * words
        + flatten_lists(documents["word_ids"])[token_idx]
    )
    encoded = pc.dictionary_encode(cells)
    return encoded.dictionary, encoded.indices.to_numpy()


def _run_e_step(
    documents: pa.RecordBatch, likelihoods: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the E-step, returning each document's label shares and each assignment's expected count."""
    label_counts, (token_idx, label_idx) = list_lengths(
        documents["label_ids"]
    ), _get_assignment_indices(documents)
    shares = np.ones(label_counts.sum())
    for _ in range(_SHARE_UPDATE_ITERATIONS):
        joint = shares[label_idx] * likelihoods
        expected = joint / np.bincount(token_idx, joint)[token_idx]
        shares = np.bincount(label_idx, expected) + LABEL_SMOOTHING
    return (
        shares
        / np.repeat(
            np.add.reduceat(shares, label_counts.cumsum() - label_counts), label_counts
        ),
        expected,
    )


def _run_e_step_on_batches(
    batches: Iterator[pa.RecordBatch], words: int
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """For each block joined to its topics, yield the documents with their ``shares`` and the ``weight`` per cell."""
    for batch in batches:
        for block, topics in zip(batch["documents"], batch["topics"]):
            documents, (topic_cells, probabilities) = (
                unpack(block),
                topics.values.flatten(),
            )
            cells, cell_idx = _index_cells(documents, words)
            likelihoods = probabilities.take(
                pc.index_in(cells, topic_cells)
            ).to_numpy()[cell_idx]
            starts = np.arange(0, documents.num_rows, _DOCUMENT_BATCH_SIZE)
            chunks = np.split(
                likelihoods, _count_assignments(documents).cumsum()[starts[1:] - 1]
            )
            results = [
                _run_e_step(documents.slice(start, _DOCUMENT_BATCH_SIZE), chunk)
                for start, chunk in zip(starts, chunks)
            ]
            shares, expected = map(np.concatenate, zip(*results))
            with_shares = documents.append_column(
                "shares", as_lists(shares, list_lengths(documents["label_ids"]))
            )
            yield with_shares, pa.record_batch(
                {"cell": cells, "weight": np.bincount(cell_idx, expected)}
            )


def _materialize_blocks(
    encoded: DataFrame, words: int, block_choices: int
) -> DataFrame:
    """Pack ``documents`` into checkpointed blocks with their ``cells`` and ``weights`` under uniform assignment."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for documents in regrouped(batches, _count_assignments, block_choices):
            cells, cell_idx = _index_cells(documents, words)
            uniform_weights = np.repeat(
                1 / list_lengths(documents["label_ids"]), _count_assignments(documents)
            )
            list_cols = [
                as_lists(values, [len(cells)])
                for values in (cells, np.bincount(cell_idx, uniform_weights))
            ]
            yield pa.record_batch(
                [pack(documents, "zstd"), *list_cols], ["documents", "cells", "weights"]
            )

    blocks = encoded.mapInArrow(
        build_blocks, "documents binary, cells array<bigint>, weights array<double>"
    )
    return checkpoint_dataframe(
        blocks.withColumn("block", F.monotonically_increasing_id())
    )


def _join_topics(blocks: DataFrame, topics: DataFrame, num_tasks: int) -> DataFrame:
    """Join each block's ``documents`` to the probabilities of its cells, collected in a ``topics`` column."""
    cells = blocks.select("block", F.explode("cells").alias("cell")).join(
        topics.select("cell", "probability"), "cell"
    )
    topics_agg = F.collect_list(F.struct("cell", "probability")).alias("topics")
    block_topics = (
        cells.repartition(num_tasks, "block").groupBy("block").agg(topics_agg)
    )
    return (
        blocks.select("block", "documents")
        .repartition(num_tasks, "block")
        .join(block_topics.hint("merge"), "block")
    )


def _run_m_step(counts: DataFrame, words: int) -> DataFrame:
    """Run the M-step, returning each cell's total ``weight`` and smoothed ``probability`` within its label."""
    cells = counts.groupBy("cell").agg(F.sum("weight").alias("weight"))
    cells = materialize(
        cells.withColumn("label_id", F.call_function("div", "cell", F.lit(words)))
    )
    totals = materialize(
        cells.groupBy("label_id").agg(
            (F.sum("weight") + WORD_SMOOTHING * words).alias("total")
        )
    )
    probability = (F.col("weight") + WORD_SMOOTHING) / F.col("total")
    topics = materialize(
        cells.join(totals, "label_id")
        .withColumn("probability", probability)
        .drop("total")
    )
    release(cells, totals)
    return topics


def fit_labelled_topics(
    documents: DataFrame,
    key: str,
    passes: int = 8,
    block_choices: int = MAX_ASSIGNMENTS_PER_BLOCK,
) -> LabelledTopics:
    """Fit the model on materialized documents with ``words`` and a non-empty array of distinct ``labels``."""
    documents = documents.filter(F.size("words") > 0)
    vocab, label_vocab = run_concurrently(
        documents.sparkSession,
        lambda: Vocabulary.fit(documents),
        lambda: Vocabulary.fit(documents.select(F.col("labels").alias("words"))),
    )
    encoded = label_vocab.id_map.translate(
        vocab.id_map.translate(documents, "words", "word_ids"), "labels", "label_ids"
    )
    vocab_size = vocab.size
    doc_labels = documents.select(key, "labels")
    blocks = _materialize_blocks(
        encoded.select(key, "labels", "word_ids", "label_ids"),
        vocab_size,
        block_choices,
    )
    num_tasks = choose_task_count(
        documents.sparkSession, blocks.count(), least=1, most=4
    )

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (counts for _, counts in _run_e_step_on_batches(batches, vocab_size))

    def compute_label_shares(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.select([key, "labels", "shares"])
            for batch, _ in _run_e_step_on_batches(batches, vocab_size)
        )

    topics = _run_m_step(
        blocks.select(
            F.inline(F.arrays_zip("cells", "weights")).alias("cell", "weight")
        ),
        vocab.size,
    )
    for _ in range(passes - 1):
        counts = _join_topics(blocks, topics, num_tasks).mapInArrow(
            compute_expected_counts, "cell bigint, weight double"
        )
        topics, previous_topics = _run_m_step(counts, vocab.size), topics
        release(previous_topics)

    label_lookup = label_vocab.table.select("word_id", "word", "doc_count").toDF(
        "label_id", "label", "documents"
    )
    label_words = topics.withColumn("word_id", F.col("cell") % vocab.size).join(
        vocab.table, "word_id"
    )
    label_words = label_words.join(label_lookup, "label_id")
    shares_schema = doc_labels.withColumn(
        "shares", F.lit(None).cast("array<double>")
    ).schema
    doc_shares = _join_topics(blocks, topics, num_tasks).mapInArrow(
        compute_label_shares, shares_schema
    )
    label_shares = doc_shares.select(
        key, F.inline(F.arrays_zip("labels", "shares")).alias("label", "share")
    )
    return LabelledTopics(
        label_words.select("label", "documents", "word", "weight", "probability"),
        label_shares,
    )


@job
def category_labelled_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit one topic per business category from review text and return each category's top words.

    Writes the full ``label_words`` table and every review's ``label_shares``.
    """
    businesses = read_table(spark, data_dir, "businesses")
    business_labels = businesses.select(
        "business_id", F.array_distinct(split_comma_list("categories")).alias("labels")
    )
    reviews = read_table(spark, data_dir, "reviews").join(
        business_labels.filter(F.size("labels") > 0), "business_id"
    )
    texts = deduplicate_reviews(reviews).select("review_id", "labels", "text")
    model = fit_labelled_topics(
        materialize(Lexicon.read(spark, data_dir).with_words(texts, "text")),
        "review_id",
    )
    label_words = store_tables(
        model._asdict(), resolve_output_folder(spark, output_dir, "category-topics")
    )["label_words"]
    top_words = top_k_per_group(
        label_words, ["label"], [F.desc("probability"), "word"], 20, "word_rank"
    )
    return top_words.select(
        "label",
        "word_rank",
        F.col("documents").alias("label_reviews"),
        "word",
        "probability",
    )
