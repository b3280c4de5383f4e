"""Build vocabulary tables and encode documents as word IDs or Spark ML feature vectors."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.functions import vectors
from tastetape.operators.lookup import WordMap
from tastetape.operators.ranking import Order, number_rows
from tastetape.plans.bounds import require_model_fits
from tastetape.plans.workspace import materialize


def compute_word_statistics(
    documents: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``term_count`` and ``doc_count``, grouped by ``keys`` and ``word``.

    Each document's words are concatenated with its distinct words, so one small aggregation produces both counts.
    """
    exploded_words = F.posexplode(F.concat("words", F.array_distinct("words"))).alias(
        "place", "word"
    )
    tokens_df = documents.withColumn("length", F.size("words")).select(
        *keys, "length", exploded_words
    )
    is_occurrence = F.col("place") < F.col("length")
    return tokens_df.groupBy(*keys, "word").agg(
        F.count_if(is_occurrence).alias("term_count"),
        F.count_if(~is_occurrence).alias("doc_count"),
    )


def smoothed_idf(documents: int) -> Column:
    """Return the inverse document frequency from ``doc_count``, smoothed as if one extra document held every word."""
    return F.log((documents + 1) / (F.col("doc_count") + 1))


@dataclass(frozen=True)
class Vocabulary:
    """A table of any size that maps each ``word`` to a dense ``word_id``, which is also its feature index."""

    table: DataFrame
    size: int

    @classmethod
    def of(cls, statistics_df: DataFrame, order: Order | None = None) -> Self:
        """Assign word IDs to the output of ``compute_word_statistics``, most frequent first by default."""
        return cls(
            *number_rows(
                statistics_df, order or [F.desc("term_count"), "word"], "word_id"
            )
        )

    @classmethod
    def fit(cls, documents: DataFrame, min_documents: int = 1) -> Self:
        """Build a vocabulary from the words that occur in at least ``min_documents`` documents."""
        return cls.of(
            compute_word_statistics(documents).filter(
                F.col("doc_count") >= min_documents
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        vocabulary_df = spark.read.parquet(path)
        return cls(vocabulary_df, vocabulary_df.count())

    def save(self, path: str) -> None:
        self.table.write.mode("overwrite").parquet(path)

    @property
    def features(self) -> int:
        """The feature vector length. It is size-checked because Spark ML holds one value per feature in memory."""
        require_model_fits(
            self.table.sparkSession, self.size, "a weight for every word"
        )
        return max(1, self.size)

    @cached_property
    def id_map(self) -> WordMap:
        return WordMap(self.table, "word", "word_id", rank="word_id")

    def encode(self, documents: DataFrame) -> DataFrame:
        """Replace ``words`` with ordered ``word_ids``, counting dropped out-of-vocabulary words in ``unknown_words``."""
        known_ids = F.array_compact("word_ids")
        encoded_df = self.id_map.translate(
            documents, "words", "word_ids", keep_words=False
        )
        return encoded_df.withColumns(
            {
                "word_ids": known_ids,
                "unknown_words": F.size("word_ids") - F.size(known_ids),
            }
        )

    def decode(self, documents: DataFrame) -> DataFrame:
        """Replace ``word_ids`` with the corresponding ``words``."""
        id_to_word = WordMap(self.table, "word_id", "word", rank="word_id")
        return id_to_word.translate(documents, "word_ids", "words").drop("word_ids")

    def vectorise(self, documents: DataFrame) -> DataFrame:
        """Add a sparse ``features`` vector of in-vocabulary term counts, and their total as ``word_count``."""
        encoded_df = self.id_map.translate(documents, "words", "features")
        features_df = encoded_df.withColumn(
            "features", vectors.sparse_vector(self.features, "features")
        )
        word_count = vectors.total(F.unwrap_udt("features")["values"]).cast("bigint")
        return features_df.select(
            *documents.columns, word_count.alias("word_count"), "features"
        )


@dataclass(frozen=True)
class Corpus:
    """A vocabulary and document feature ``vectors``, materialized once for reuse across training iterations."""

    vocabulary: Vocabulary
    vectors: DataFrame

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        min_documents: int = 1,
        is_training: Column | None = None,
    ) -> Self:
        """Vectorise materialized documents, fitting the vocabulary only on rows matching ``is_training``, if given."""
        training_df = (
            documents if is_training is None else documents.filter(is_training)
        )
        vocabulary = Vocabulary.fit(training_df, min_documents)
        return cls(
            vocabulary, materialize(vocabulary.vectorise(documents).drop("words"))
        )
