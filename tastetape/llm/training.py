"""Shared utilities for document classifiers: the held-out split, bounded example sampling, and an optimiser."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.llm.rows import (
    column,
    ensure_min_partitions,
    read_documents,
    text_or_empty,
)
from tastetape.plans.bounds import nested_literal, create_local_dataframe
from tastetape.sources.tables import read_table

FOLDS = 5


class Examples(NamedTuple):
    """Untruncated texts in a seeded random order, their labels, and the log odds of label 1 among all labelled rows."""

    texts: pa.Array
    labels: np.ndarray
    log_odds: float


def is_held_out(key: str = "doc_id") -> Column:
    """Flag rows in the 20% held-out split. A null id yields null, which also excludes the row from training."""
    return F.crc32(column(key).cast("string")) % FOLDS == 0


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int,
    max_bytes: int,
    key: str = "doc_id",
    text_col: str = "text",
) -> Examples:
    """Sample up to ``max_examples`` labelled texts totalling at most ``max_bytes``, with half of each limit per class.

    ``labels`` has two columns, id and label. Labels other than 0 and 1, ids with conflicting labels, null ids and ids
    without a document are ignored. Duplicate ids yield one example. Ids are sampled first, so only the sampled texts
    are shuffled.
    """
    binary_labels = (
        labels.toDF("id", "label")
        .withColumn("label", F.col("label").cast("int"))
        .filter("label IN (0, 1)")
    )
    binary_labels = binary_labels.groupBy("id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    texts = docs.select(column(key).alias("id"), text_or_empty(text_col).alias("text"))
    valid_labels = binary_labels.filter("label = highest").join(
        texts, "id", "left_semi"
    )
    valid_labels = valid_labels.select(
        "id", "label", F.xxhash64(F.lit("examples"), "id").alias("draw")
    ).cache()
    num_positive, total = valid_labels.agg(
        F.count_if(F.col("label") == 1), F.count("*")
    ).first()

    negative_df, positive_df = (
        valid_labels.filter(F.col("label") == label).orderBy("draw", "id")
        for label in (0, 1)
    )
    sampled_ids = negative_df.limit(max_examples // 2).union(
        positive_df.limit(max_examples // 2)
    )
    sampled_df = (
        texts.join(F.broadcast(sampled_ids), "id")
        .groupBy("id", "label", "draw")
        .agg(F.min("text").alias("text"))
    )
    sampled_df = (
        sampled_df.withColumn("bytes", F.octet_length("text"))
        .filter(F.col("bytes") <= max_bytes // 2)
        .cache()
    )
    bytes_by_label, key_cutoffs = [0, 0], [None, None]
    for random_key, label, size in sorted(
        sampled_df.select("draw", "label", "bytes").collect()
    ):
        bytes_by_label[label] += size
        if bytes_by_label[label] <= max_bytes // 2:
            key_cutoffs[label] = random_key
    sample = sampled_df.filter(
        F.col("draw") <= nested_literal(key_cutoffs, "array<bigint>")[F.col("label")]
    ).toArrow()
    sampled_df.unpersist()
    valid_labels.unpersist()
    sample = sample.sort_by([("draw", "ascending"), ("id", "ascending")])
    log_odds = float(np.log((num_positive + 1) / (total - num_positive + 1)))
    return Examples(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), log_odds
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates ``weights`` in place."""

    def __init__(self, *weights: np.ndarray):
        self._state = [
            (array, np.zeros_like(array), np.zeros_like(array)) for array in weights
        ]
        self._steps = 0

    def step(self, learning_rate: float, *gradients: np.ndarray) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (weights, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def save_model(spark: SparkSession, model: NamedTuple, path: str) -> None:
    """Write a model (a named tuple of arrays) as a new Parquet table."""
    arrays = {name: np.asarray(value) for name, value in model._asdict().items()}
    rows = [
        (name, array.dtype.str, list(array.shape), array.tobytes())
        for name, array in arrays.items()
    ]
    create_local_dataframe(
        spark, rows, "name string, type string, shape array<bigint>, data binary"
    ).write.parquet(path)


def load_model[Model](spark: SparkSession, model_cls: type[Model], path: str) -> Model:
    """Load a ``model_cls`` instance written by ``save_model``."""
    rows = spark.read.parquet(path).collect()
    return model_cls(
        **{
            row.name: np.frombuffer(row.data, row.type).reshape(row.shape)
            for row in rows
        }
    )


def score_documents(
    spark: SparkSession, data_dir: str, label_col: str, fit: Callable, cutoff: float
) -> DataFrame:
    """Fit a classifier to ``label_col`` of the ``labels`` table, excluding held-out rows, and score every document."""
    docs = read_documents(spark, data_dir)
    model = fit(
        docs,
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", label_col),
    )
    scored = ensure_min_partitions(docs).select(
        "doc_id", is_held_out().alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= cutoff).cast("int"))
