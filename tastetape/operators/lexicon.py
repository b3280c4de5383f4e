"""Text operators backed by the lexicon table: stopwords, lemmas, sentiment and pretrained vectors.

The library uses three table layouts, each of which preserves any other columns that describe the text:

- *Documents* have one row per text, with its ``words`` as an array. Most operations on them need no shuffle.
- A *token table* has one row per word occurrence, with ``position`` and ``word``.
- A *count table* has one row per ``word`` with its ``count``. It suits aggregated texts too large for a single row,
  such as all reviews of a business.
"""

from collections.abc import Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.functions import vectors
from tastetape.functions.aggregates import vector_sum
from tastetape.functions.text import WORD_PATTERN, words
from tastetape.operators.lookup import WordList, WordMap
from tastetape.sources.tables import read_table


def as_word_sets(documents: DataFrame) -> DataFrame:
    """Deduplicate each document's ``words``, for methods that depend only on word presence."""
    return documents.withColumn("words", F.array_distinct("words"))


def explode_words(documents: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``words`` into a token table. With ``keep_empty``, an empty document keeps one row with a null word."""
    # The outer explode keeps Spark from adding a size filter that would tokenise every text a second time.
    tokens = documents.select(
        "*", F.posexplode_outer("words").alias("position", "word")
    ).drop("words")
    return tokens if keep_empty else tokens.filter(F.col("word").isNotNull())


def count_words(tokens: DataFrame) -> DataFrame:
    """Aggregate a token table into a count table. An empty document's row has count 0."""
    keys = [name for name in tokens.columns if name != "position"]
    return tokens.groupBy(*keys).agg(F.count("word").alias("count"))


class Lexicon:
    """A lookup table with each word's ``lemma``, ``word_class``, ``is_stop``, ``valence`` and ``embedding``.

    Joins use no broadcast hints: Spark broadcasts the lexicon automatically when its files are small enough.
    """

    def __init__(self, table: DataFrame):
        self.table = table
        self.stopwords = WordList(table.filter("is_stop").select("word"))

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        return cls(read_table(spark, data_dir, "lexicon"))

    def save_stopwords(self, path: str) -> None:
        """Save the stopwords as a standalone lexicon alongside a model, so new text is tokenised consistently."""
        self.table.filter("is_stop").write.mode("overwrite").parquet(path)

    def with_words(
        self, documents: DataFrame, text: str, pattern: str = WORD_PATTERN
    ) -> DataFrame:
        """Replace the ``text`` column with ``words``, an ordered array of lowercase tokens excluding stopwords."""
        return self.stopwords.remove(
            documents.withColumn("words", words(text, pattern)).drop(text), "words"
        )

    def tokens(
        self, documents: DataFrame, text: str, keep_empty: bool = False
    ) -> DataFrame:
        """Return the token table for ``text``. Positions are assigned after stopword removal."""
        return explode_words(self.with_words(documents, text), keep_empty)

    def word_counts(
        self, documents: DataFrame, text: str, keep_empty: bool = False
    ) -> DataFrame:
        """Return the count table for ``text``. Rows that match on all other columns form one document."""
        return count_words(self.tokens(documents, text, keep_empty))

    def lemmatise(
        self, documents: DataFrame, drop_classes: Sequence[str] = ()
    ) -> DataFrame:
        """Replace each token in ``words`` with its lemma, if any, and remove words in ``drop_classes``."""
        lemma = F.when(F.col("word_class").isin(*drop_classes), "").otherwise(
            F.col("lemma")
        )
        lemma_lookup = WordMap(self.table.withColumn("lemma", lemma), "word", "lemma")
        lemmatised = F.zip_with(
            "_lemmas",
            "words",
            lambda matched_lemma, word: F.coalesce(matched_lemma, word),
        )
        filtered = F.array_remove(lemmatised, "") if drop_classes else lemmatised
        return (
            lemma_lookup.translate(documents, "words", "_lemmas")
            .withColumn("words", filtered)
            .drop("_lemmas")
        )

    def charged_words(self) -> DataFrame:
        """Return the lexicon entries whose sentiment ``valence`` is neither null nor NaN."""
        return self.table.filter(F.col("valence").isNotNull() & ~F.isnan("valence"))

    def valences(
        self, documents: DataFrame, text: str, skip_stopwords: bool = False
    ) -> DataFrame:
        """Replace ``text`` with ``valence``, the summed sentiment of its words.

        Rows that match on all other columns must be duplicates. They count once, and only their sums are shuffled.
        """
        entries = (
            self.charged_words().filter(~F.col("is_stop"))
            if skip_stopwords
            else self.charged_words()
        )
        keys = [name for name in documents.columns if name != text]
        tokens = documents.select(
            *keys, F.posexplode_outer(words(text)).alias("position", "word")
        )
        scored = tokens.join(entries.select("word", "valence"), "word", "left")
        num_copies = F.count_if(F.zeroifnull("position") == 0)
        return scored.groupBy(*keys).agg(
            (F.zeroifnull(F.sum("valence")) / num_copies).alias("valence")
        )

    @cached_property
    def dimensions(self) -> int:
        """The most common embedding length."""
        lengths = self.table.filter(F.size("embedding") > 0).select(
            F.size("embedding").alias("length")
        )
        return lengths.agg(F.mode("length", deterministic=True)).first()[0] or 1

    def embeddings(self) -> DataFrame:
        """Return ``word`` and ``vector`` for every word with a finite embedding of the expected length."""
        valid_entries = self.table.filter(
            (F.size("embedding") == self.dimensions) & vectors.is_finite("embedding")
        )
        return valid_entries.select(
            "word", F.col("embedding").cast("array<double>").alias("vector")
        )

    def mean_vectors(self, documents: DataFrame, text: str) -> DataFrame:
        """Replace ``text`` with the mean ``vector`` and ``word_count`` of its non-stopwords that have embeddings.

        Rows that match on all other columns form one document. Documents with no such words are dropped.
        """
        keys = [name for name in documents.columns if name != text]
        word_vectors = self.embeddings().join(
            self.table.filter("is_stop").select("word"), "word", "left_anti"
        )
        tokens = documents.select(*keys, F.explode(words(text)).alias("word")).join(
            word_vectors, "word"
        )
        sums = tokens.groupBy(*keys).agg(
            F.count("*").alias("word_count"),
            vector_sum("vector", self.dimensions).alias("vector"),
        )
        return sums.withColumn("vector", vectors.divide("vector", F.col("word_count")))
