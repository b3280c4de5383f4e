"""Multinomial naive Bayes that stores its model as a DataFrame, so it scales to any vocabulary size.

Each training document has a ``shares`` array of per-class weights. Fractions act as soft labels and larger values
act as instance weights. To train an ensemble in one pass, concatenate the members' arrays, using nulls to exclude
the document from a member's training set.
"""

import itertools
import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.functions import vectors
from tastetape.functions.aggregates import vector_sum
from tastetape.operators.skew import join_word_table
from tastetape.plans.bounds import nested_literal, create_local_dataframe
from tastetape.plans.workspace import materialize, release, store_tables

log = logging.getLogger(__name__)


def label_shares(
    label_col: str, labels: Sequence, weights: Sequence[Column] = ()
) -> Column:
    """One-hot encode the label as a ``shares`` array, optionally scaled by each ensemble member's instance weight."""
    one_hot = F.array(
        *[F.col(label_col).eqNullSafe(label).cast("double") for label in labels]
    )
    if not weights:
        return one_hot

    def apply_weight(weight: Column) -> Column:
        return F.transform(
            one_hot, lambda indicator: F.when(weight != 0, weight * indicator)
        )

    return F.flatten(F.transform(F.array(*weights), apply_weight))


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model. ``word_counts`` has a ``counts`` array per ``word``; the null-word row holds document counts.

    That array, ``documents``, ``totals`` and ``vocabulary_sizes`` have one entry per class per ensemble member.
    """

    labels: Sequence
    word_counts: DataFrame
    documents: Sequence[float]
    totals: Sequence[float]
    vocabulary_sizes: Sequence[float]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: Sequence,
        members: int = 1,
        start: Self | None = None,
    ) -> Self:
        """Count the documents' ``words`` weighted by ``shares``, adding the counts of the ``start`` model if given."""
        vector_size = len(labels) * members
        tokens_df = documents.select(
            F.explode(F.array_append("words", None)), "shares"
        ).toDF("word", "counts")
        if start:
            tokens_df = tokens_df.unionByName(start.word_counts)
        word_counts = materialize(
            tokens_df.groupBy("word").agg(
                vector_sum("counts", vector_size).alias("counts")
            )
        )
        return cls._of_counts(labels, word_counts, vector_size)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        labels = [
            row["label"]
            for row in spark.read.parquet(f"{path}/classes").orderBy("place").collect()
        ]
        return cls._of_counts(
            labels, spark.read.parquet(f"{path}/word_counts"), len(labels)
        )

    @classmethod
    def _of_counts(
        cls, labels: Sequence, word_counts: DataFrame, vector_size: int
    ) -> Self:
        is_word = F.col("word").isNotNull()
        stats_df = word_counts.select(
            F.when(~is_word, F.col("counts")).alias("documents"),
            F.when(is_word, F.col("counts")).alias("totals"),
            F.transform(
                "counts", lambda count: (is_word & count.isNotNull()).cast("int")
            ).alias("vocabulary_sizes"),
        )
        sums = stats_df.agg(
            *[vector_sum(name, vector_size) for name in stats_df.columns]
        ).first()
        return cls(
            labels,
            word_counts,
            *[[value or 0.0 for value in values] for values in sums],
        )

    def save(self, path: str) -> None:
        """Write ``classes`` (labels and priors) and ``word_counts``, whose arrays are indexed by class ``place``."""
        rows = zip(
            itertools.count(), map(str, self.labels), map(math.exp, self.log_priors)
        )
        classes = create_local_dataframe(
            self.word_counts.sparkSession, rows, "place int, label string, prior double"
        )
        store_tables({"classes": classes, "word_counts": self.word_counts}, path)

    @property
    def log_priors(self) -> list[float]:
        """The Laplace-smoothed log prior of each class, computed per ensemble member."""
        sizes_by_member = itertools.batched(self.documents, len(self.labels))
        return [
            math.log((size + 1) / (sum(sizes) + len(sizes)))
            for sizes in sizes_by_member
            for size in sizes
        ]

    def log_probabilities(self) -> DataFrame:
        """Return each word's Laplace-smoothed log probabilities in the array column ``logs``."""
        denominators = nested_literal(
            [total + size for total, size in zip(self.totals, self.vocabulary_sizes)],
            "array<double>",
        )
        log_probs = F.zip_with(
            "counts",
            denominators,
            lambda count, denom: F.log(F.try_divide(count + 1, denom)),
        )
        return self.word_counts.filter(F.col("word").isNotNull()).select(
            "word", log_probs.alias("logs")
        )

    def log_scores(self, documents: DataFrame) -> DataFrame:
        """Replace ``words`` with ``scores``, the joint log probability of the document and each class.

        Documents must be unique on their other columns. Out-of-vocabulary words are ignored.
        """
        key_cols = [name for name in documents.columns if name != "words"]
        tokens_df = documents.select(*key_cols, F.explode_outer("words").alias("word"))
        scores_df = (
            join_word_table(
                tokens_df, self.log_probabilities(), len(self.documents), "left"
            )
            .groupBy(*key_cols)
            .agg(vector_sum("logs", len(self.documents)).alias("scores"))
        )
        priors = nested_literal(self.log_priors, "array<double>")
        return scores_df.withColumn(
            "scores",
            F.zip_with(
                priors, "scores", lambda prior, score: prior + F.zeroifnull(score)
            ),
        )

    def predict(self, documents: DataFrame) -> DataFrame:
        """Replace ``words`` with the ``predicted`` label and its ``probability``."""
        return self.decide(self.log_scores(documents))

    def decide(self, scored_df: DataFrame) -> DataFrame:
        """Replace ``scores`` with the ``predicted`` label and its ``probability``. Ties go to the first label."""
        best_index = vectors.argmax(
            F.transform("posterior", lambda prob: F.rint(prob * 1e9))
        )
        posterior_df = scored_df.withColumn(
            "posterior", vectors.softmax("scores")
        ).withColumn("place", best_index)
        output_cols = {
            "predicted": F.get(F.lit(list(self.labels)), "place"),
            "probability": F.get("posterior", "place"),
        }
        return posterior_df.withColumns(output_cols).drop(
            "scores", "posterior", "place"
        )

    def vote(self, member_index: int | Column) -> Column:
        """Return the label that one ensemble member predicts for a row of ``log_scores``."""
        num_classes = len(self.labels)
        return F.get(
            F.lit(list(self.labels)),
            vectors.argmax(
                F.slice("scores", member_index * num_classes + 1, num_classes)
            ),
        )


class SemiSupervisedFit(NamedTuple):
    """The final model, its ``log_scores`` for the unlabelled documents, and the number of EM refits."""

    model: NaiveBayes
    scored: DataFrame
    refits: int


def _log_likelihood(
    model: NaiveBayes,
    labelled_model: NaiveBayes,
    scored_df: DataFrame,
    unlabelled_weight: float,
) -> float:
    """Compute the log likelihood of all documents under ``model``, using aggregated counts for the labelled ones."""
    labelled_terms = labelled_model.word_counts.join(
        model.log_probabilities(), "word"
    ).select(vectors.dot("counts", "logs"))
    unlabelled_terms = scored_df.select(
        unlabelled_weight * vectors.log_sum_exp("scores")
    )
    terms_sum = (
        labelled_terms.union(unlabelled_terms)
        .toDF("part")
        .agg(F.zeroifnull(F.sum("part")))
        .first()[0]
    )
    return terms_sum + math.sumprod(labelled_model.documents, model.log_priors)


def fit_semi_supervised(
    documents: DataFrame,
    key: str,
    label_col: str,
    labels: Sequence,
    tolerance: float = 1e-4,
    unlabelled_weight: float = 1.0,
) -> SemiSupervisedFit:
    """Run expectation-maximisation (Nigam et al., 2000) on materialised documents, some of which have a null label.

    Stops once the change in log likelihood, relative to its current value, falls below ``tolerance``.
    Counts for the labelled documents are computed only once.
    """
    # Unlabelled documents have zero weights here, which adds their words to the vocabulary from the start.
    labelled_model = NaiveBayes.fit(
        documents.withColumn("shares", label_shares(label_col, labels)), labels
    )
    unlabelled_df = documents.filter(F.col(label_col).isNull()).select(key, "words")
    soft_labels = F.transform(
        vectors.softmax("scores"), lambda prob: prob * unlabelled_weight
    )

    model, prev_likelihood = labelled_model, math.inf
    for refits in itertools.count():
        scored_df = materialize(model.log_scores(unlabelled_df))
        likelihood = _log_likelihood(
            model, labelled_model, scored_df, unlabelled_weight
        )
        log.info("Log likelihood after %d refits: %.1f", refits, likelihood)
        if likelihood == prev_likelihood or abs(
            likelihood - prev_likelihood
        ) < tolerance * abs(likelihood):
            return SemiSupervisedFit(model, scored_df, refits)
        if model is not labelled_model:
            release(model.word_counts)
        model = NaiveBayes.fit(
            unlabelled_df.join(scored_df.withColumn("shares", soft_labels), key),
            labels,
            start=labelled_model,
        )
        release(scored_df)
        prev_likelihood = likelihood
