"""Decision trees that split on word presence.

Spark ML's trees use a dense feature representation, which does not scale to a large vocabulary. These trees grow one
level per pass from sparse word counts, and any number of trees can be trained in the same passes.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tastetape.functions.aggregates import class_counts
from tastetape.functions.information import information_gain
from tastetape.plans.bounds import nested_literal

MIN_GAIN = 0.001


@dataclass(eq=False)
class WordTree:
    """A tree node with its per-class weights and, for internal nodes, a split word and two children."""

    weights: list[float]
    word: str | None = None
    present: Self | None = None
    absent: Self | None = None

    def route(self, leaf_fn: Callable[[Self], object]) -> Column:
        """Build an expression that routes each row to a leaf by its ``words`` and returns ``leaf_fn(leaf)``."""
        if self.word is None:
            return F.lit(leaf_fn(self))
        has_word = F.array_contains("words", self.word)
        return F.when(has_word, self.present.route(leaf_fn)).otherwise(
            self.absent.route(leaf_fn)
        )

    def predict(self, labels: Sequence) -> Column:
        """Return the label with the highest weight in each row's leaf."""
        return self.route(lambda leaf: labels[leaf.weights.index(max(leaf.weights))])

    def split(self, word: str, present_weights: list[float]) -> list[Self]:
        """Split this leaf on ``word``, given the class weights of documents containing it, and return the children."""
        self.word = word
        self.present = WordTree(present_weights)
        self.absent = WordTree(
            [total - present for total, present in zip(self.weights, present_weights)]
        )
        return [self.present, self.absent]


def _find_best_splits(
    assignments: DataFrame, labels: Sequence, nodes: list[WordTree]
) -> list[Row]:
    """Return the best split ``word`` and its class weights (``inside``) for each ``node`` that reaches ``MIN_GAIN``."""
    node_weights = nested_literal(
        [node.weights for node in nodes], "array<array<double>>"
    )[F.col("node")]
    candidate_splits = (
        assignments.withColumn("word", F.explode("words"))
        .groupBy("node", "word")
        .agg(class_counts("label", labels, F.col("weight")).alias("inside"))
        .withColumn("gain", information_gain("inside", node_weights))
    )
    best = F.min_by(
        F.struct("word", "inside", "gain"), F.struct(-F.col("gain"), "word")
    ).alias("best")
    best_splits = candidate_splits.groupBy("node").agg(best).select("node", "best.*")
    return best_splits.filter(F.col("gain") >= MIN_GAIN).collect()


def grow_word_trees(
    documents: DataFrame, labels: Sequence, sample_weights: Sequence[Column], depth: int
) -> list[WordTree]:
    """Fit one tree per ``sample_weights`` column on materialized documents with a ``label`` and distinct ``words``."""
    totals = documents.agg(
        *[class_counts("label", labels, weight) for weight in sample_weights]
    ).first()
    trees = frontier = [WordTree(class_weights) for class_weights in totals]
    for _ in range(depth):
        node_ids = {node: node_id for node_id, node in enumerate(frontier)}
        node_weight_pairs = F.arrays_zip(
            F.array(*[tree.route(node_ids.get) for tree in trees]),
            F.array(*sample_weights),
        )
        assignments = documents.select(
            "label", "words", F.inline(node_weight_pairs).alias("node", "weight")
        )
        splits = _find_best_splits(
            assignments.filter(F.col("node").isNotNull() & (F.col("weight") > 0)),
            labels,
            frontier,
        )
        frontier = [
            child
            for row in splits
            for child in frontier[row["node"]].split(row["word"], row["inside"])
        ]
        if not frontier:
            break
    return trees
