"""Multiclass AdaBoost over single-word decision stumps with confidence-rated votes (Schapire and Singer, 1999).

Each document has a weight per class, and each stump votes on all classes. Every round selects the best word in one
pass over the documents. Weights are recomputed from the current model, so they are not persisted between rounds.
An inverted index is built once, in blocks of bounded size, and Spark sums the per-block weights by word.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tastetape.functions import vectors
from tastetape.functions.aggregates import vector_sum
from tastetape.functions.batches import (
    as_lists,
    flatten_lists,
    list_lengths,
    matrix_to_lists,
)
from tastetape.functions.blocks import pack, regrouped, unpack
from tastetape.functions.information import logistic
from tastetape.plans.bounds import nested_literal
from tastetape.plans.fitting import choose_task_count, count_training_examples
from tastetape.plans.workspace import checkpoint_dataframe

# Fraction of the total weight added to the positive and negative weights to keep a pure branch's vote finite.
VOTE_SMOOTHING = 1e-4
WORDS_PER_BLOCK = 2**22


@dataclass
class BoostedStumps:
    """Stump votes summed per label: ``base`` applies to every document and ``votes`` to each word it contains."""

    labels: Sequence
    base: np.ndarray
    votes: dict[str, np.ndarray] = field(default_factory=dict)

    def margins(self) -> Column:
        """Sum the votes for a row's ``words`` into an array with one margin per label."""
        votes = nested_literal(
            {word: vote.tolist() for word, vote in self.votes.items()},
            "map<string, array<double>>",
        )
        base = nested_literal(self.base.tolist(), "array<double>")
        matched_words = F.array_intersect("words", F.map_keys(votes))
        return F.aggregate(
            matched_words, base, lambda acc, word: vectors.add(acc, votes[word])
        )

    def support(self) -> Column:
        """Convert the margins to an array of per-label scores between 0 and 1."""
        return F.transform(self.margins(), lambda margin: logistic(2 * margin))

    def weights(self) -> Column:
        """Return a document's sample weights, two per label: as a negative example, then as a positive one."""

        def weight_pair(label: Column, margin: Column) -> Column:
            is_pos = F.col("label") == label
            return F.array(
                F.when(is_pos, 0.0).otherwise(F.exp(margin)),
                F.when(is_pos, F.exp(-margin)).otherwise(0.0),
            )

        return F.flatten(
            F.zip_with(F.lit(list(self.labels)), self.margins(), weight_pair)
        )

    def add_stump(
        self, word: str, present_weights: np.ndarray, absent_weights: np.ndarray
    ) -> np.ndarray:
        """Add a stump on ``word`` given the summed weights of its two branches, and return the new weight totals."""
        branch_weights = np.stack(
            [present_weights, np.maximum(absent_weights, 0)]
        ).reshape(2, -1, 2)
        votes = np.log(branch_weights / branch_weights.sum() + VOTE_SMOOTHING) @ [
            -0.5,
            0.5,
        ]
        self.base = self.base + votes[1]
        self.votes[word] = self.votes.get(word, 0) + votes[0] - votes[1]
        return (
            (branch_weights * np.exp(votes[:, :, None] * [1, -1])).sum(axis=0).ravel()
        )


def _build_indexed_blocks(
    documents: DataFrame, labels: Sequence, words_per_block: int
) -> DataFrame:
    """Build and checkpoint blocks of document ``classes``, each with an inverted ``index`` by ``word``.

    A class is the one-based index of a document's label in ``labels``, or 0 for any other label. Posting lists
    (``holders``) are sorted by class, and ``runs`` records the ``start`` offset of each (word, class) run.
    """
    num_classes = len(labels) + 1

    def build_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in regrouped(
            batches, lambda batch: list_lengths(batch["words"]) + 1, words_per_block
        ):
            words = pc.dictionary_encode(
                pc.list_flatten(block["words"]), null_encoding="encode"
            )
            word_ids = words.indices.to_numpy().astype(np.int64)
            doc_ids = np.repeat(
                np.arange(block.num_rows, dtype=np.int32), list_lengths(block["words"])
            )
            sort_keys = word_ids * num_classes + block["class"].to_numpy()[doc_ids]
            order = np.argsort(sort_keys, kind="stable")
            run_starts = np.flatnonzero(np.diff(sort_keys[order], prepend=-1))
            run_words, run_classes = np.divmod(
                sort_keys[order[run_starts]], num_classes
            )
            tables = {
                "classes": {"class": block["class"]},
                "index": {
                    "word": words.dictionary,
                    "holders": as_lists(doc_ids[order], np.bincount(word_ids)),
                },
                "runs": {
                    "start": run_starts,
                    "word_id": run_words,
                    "class": run_classes,
                },
            }
            yield pa.record_batch(
                {name: pack(pa.record_batch(table)) for name, table in tables.items()}
            )

    class_id = F.array_position(
        F.transform(F.lit(list(labels)), lambda label: F.col("label") == label), True
    )
    encoded_df = documents.select(
        F.zeroifnull(class_id).cast("int").alias("class"), "words"
    )
    return checkpoint_dataframe(
        encoded_df.mapInArrow(build_index, "classes binary, index binary, runs binary")
    )


def _sum_word_weights(blocks: DataFrame, model: BoostedStumps) -> DataFrame:
    """For each block and ``word``, sum the sample ``weights`` under ``model`` of the documents containing the word."""
    base = model.base
    stump_words = list(model.votes)
    votes = list(model.votes.values())

    def sum_block(
        classes: pa.RecordBatch, index: pa.RecordBatch, runs: pa.RecordBatch
    ) -> pa.RecordBatch:
        doc_ids = flatten_lists(index["holders"]).astype(np.intp)
        offsets = index["holders"].offsets.to_numpy()
        run_starts, run_words, run_classes = (
            column.to_numpy() for column in runs.columns
        )
        vote_ids = (
            pc.index_in(index["word"], pa.array(stump_words, index["word"].type))
            .fill_null(-1)
            .to_numpy()
        )
        doc_votes = [
            (doc_ids[offsets[w] : offsets[w + 1]], votes[vote_ids[w]])
            for w in np.flatnonzero(vote_ids >= 0)
        ]
        sums = np.empty((index.num_rows, 2 * len(base)))
        for i, base_margin in enumerate(base):
            margins = np.full(classes.num_rows, base_margin)
            for postings, vote in doc_votes:
                np.add.at(margins, postings, vote[i])
            weights = np.exp(
                np.where(classes["class"].to_numpy() == i + 1, -margins, margins)
            )
            run_sums = np.add.reduceat(weights[doc_ids], run_starts)
            bins = 2 * run_words + (run_classes == i + 1)
            sums[:, 2 * i : 2 * i + 2] = np.bincount(
                bins, run_sums, 2 * index.num_rows
            ).reshape(-1, 2)
        return pa.record_batch(
            {"word": index["word"], "weights": matrix_to_lists(sums)}
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            sum_block(*map(unpack, block))
            for batch in batches
            for block in zip(*batch.columns)
        )

    return blocks.mapInArrow(process_partition, "word string, weights array<double>")


def _find_best_stump(word_weights: DataFrame, totals: np.ndarray) -> Row | None:
    """Return the ``word`` whose stump minimizes the exponential loss, with its branch weights."""
    pairs = [
        (branch, i)
        for branch in ("present", "absent")
        for i in range(0, len(totals), 2)
    ]
    loss_sql = " + ".join(
        f"sqrt(abs({branch}[{i}] * {branch}[{i + 1}]))" for branch, i in pairs
    )
    total_weights = nested_literal(totals.tolist(), "array<double>")
    branch_weights = (
        word_weights.groupBy("word")
        .agg(vector_sum("weights", len(totals)).alias("present"))
        .withColumn("absent", vectors.subtract(total_weights, "present"))
    )
    # Round to single precision so that summation order doesn't affect tie-breaking.
    return branch_weights.orderBy(F.expr(loss_sql).cast("float"), "word").first()


def fit_boosted_stumps(
    documents: DataFrame,
    labels: Sequence,
    num_stumps: int = 100,
    words_per_block: int = WORDS_PER_BLOCK,
) -> BoostedStumps:
    """Fit a one-vs-rest model for ``labels`` on materialized documents with a ``label`` and distinct ``words``.

    For binary classification, listing one label is enough.
    """
    model = BoostedStumps(labels, np.zeros(len(labels)))
    width = 2 * len(labels)
    num_tasks = choose_task_count(
        documents.sparkSession,
        count_training_examples(documents),
        least=2_000,
        most=500_000,
    )
    # The model has no stumps yet, so the initial weights depend only on the labels.
    labels_df = documents.select(
        "label", F.array().cast("array<string>").alias("words")
    )
    totals = np.array(
        labels_df.select(model.weights().alias("weights"))
        .agg(vector_sum("weights", width))
        .first()[0]
    )
    # Every round waits for the largest partition, so removing skew is worth one shuffle.
    blocks = _build_indexed_blocks(
        documents.select("label", "words").repartition(num_tasks),
        labels,
        words_per_block,
    )
    for _ in range(num_stumps):
        best = _find_best_stump(_sum_word_weights(blocks, model), totals)
        if best is None:
            break
        totals = model.add_stump(
            best["word"], np.array(best["present"]), totals - best["present"]
        )
    return model
