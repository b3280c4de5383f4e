"""Multiclass information gain of words, computed from sparse class-word co-occurrence counts."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastetape.functions.information import LN2, xlogx
from tastetape.operators.lexicon import as_word_sets, explode_words
from tastetape.operators.ranking import Order, number_rows, top_k, top_k_per_group
from tastetape.plans.workspace import materialize

ALL_CLASSES = "(all)"


def _round_gain(gain: Column) -> Column:
    return F.floor(gain * 1e9 + 0.5)


def order_by_gain(*tie_breakers: str) -> Order:
    """Order by descending gain, rounded to nine decimals so floating-point summation order cannot break ties."""
    return [_round_gain(F.col("gain")).desc(), *tie_breakers]


def _summed_entropy(count: Column, total: Column) -> Column:
    return xlogx(total) - xlogx(count) - xlogx(total - count)


@dataclass(frozen=True)
class ClassCounts:
    """Document counts per ``label`` (``size``), per ``word`` (``doc_count``) and per label-word pair (``inside``)."""

    classes: DataFrame
    words: DataFrame
    cells: DataFrame
    total: float

    @classmethod
    def of(cls, documents: DataFrame, weight_col: str | None = None) -> Self:
        """Count materialized documents with ``label`` and ``words`` columns, optionally weighted by ``weight_col``."""
        count_expr = F.sum(weight_col) if weight_col else F.count("*")
        classes = materialize(documents.groupBy("label").agg(count_expr.alias("size")))
        cells = (
            explode_words(as_word_sets(documents))
            .groupBy("label", "word")
            .agg(count_expr.alias("inside"))
        )
        cells = materialize(cells.join(classes, "label"))
        # Classes without the word contribute zero to this sum, so the table can stay sparse.
        within_entropy = F.sum(_summed_entropy(F.col("inside"), F.col("size"))).alias(
            "within"
        )
        words = materialize(
            cells.groupBy("word").agg(
                F.sum("inside").alias("doc_count"), within_entropy
            )
        )
        return cls(classes, words, cells, classes.agg(F.sum("size")).first()[0] or 1)

    def _bits(self, doc_count: Column, within_entropy: Column) -> Column:
        """Return the information gain in bits: the entropy of a word's presence minus its entropy given the class."""
        return F.greatest(
            (_summed_entropy(doc_count, F.lit(self.total)) - within_entropy)
            / (self.total * LN2),
            F.lit(0.0),
        )

    def _against_the_rest(self, in_class_count: Column) -> Column:
        size = F.col("size")
        doc_count = F.col("doc_count")
        within_entropy = _summed_entropy(in_class_count, size) + _summed_entropy(
            doc_count - in_class_count, self.total - size
        )
        return self._bits(doc_count, within_entropy)

    def best_overall(self, limit: int) -> DataFrame:
        """Return the top words by multiclass information gain, with ``word_rank`` and ``target`` '(all)'."""
        gain = self._bits(F.col("doc_count"), F.col("within")).alias("gain")
        scored = self.words.select(
            F.lit(ALL_CLASSES).alias("target"), "word", gain, "doc_count"
        )
        return top_k(scored, order_by_gain("word"), limit, "word_rank")

    def _telling_absences(self, limit: int) -> DataFrame:
        """Return candidate (``label``, ``word``) pairs that include the top ``limit`` words absent from each class.

        An absent word's gain increases with its document frequency. It is therefore enough to take the most frequent
        words, up to the class's vocabulary size plus ``limit``, and any others whose rounded gain ties at the cutoff.
        """
        ranked, _ = number_rows(self.words, [F.desc("doc_count"), "word"], "place")
        levels = ranked.groupBy("doc_count").agg(
            F.min("place").alias("first"), F.max("place").alias("last")
        )
        levels, level_count = number_rows(levels, [], "level")
        classes = self.classes.join(
            self.cells.groupBy("label").count(), "label", "left"
        )
        class_levels = classes.withColumn(
            "level", F.explode(F.sequence(F.lit(0), F.lit(level_count)))
        ).join(levels, "level")
        gain = F.when(
            F.col("doc_count") <= self.total - F.col("size"),
            _round_gain(self._against_the_rest(F.lit(0))),
        )
        min_gain = F.min(
            F.when(F.col("first") < F.zeroifnull("count") + limit, gain)
        ).over(Window.partitionBy("label"))
        last_rank = F.least("last", F.col("first") + F.zeroifnull("count") + limit - 1)
        eligible_levels = class_levels.withColumn("bar", min_gain).filter(
            gain >= F.col("bar")
        )
        candidate_ranks = eligible_levels.select(
            "label", "size", F.explode(F.sequence("first", last_rank)).alias("place")
        )
        return candidate_ranks.join(ranked, "place").select("label", "size", "word")

    def best_by_class(self, limit: int) -> DataFrame:
        """Return the top words by one-vs-rest information gain for each ``target`` class, with ``word_rank``."""
        candidates = self.cells.join(
            self._telling_absences(limit), ["label", "size", "word"], "full"
        )
        gain = self._against_the_rest(F.zeroifnull("inside")).alias("gain")
        target = F.col("label").cast("string").alias("target")
        scored = candidates.join(self.words, "word").select(
            target, "word", gain, "doc_count"
        )
        return top_k_per_group(
            scored, ["target"], order_by_gain("word"), limit, "word_rank"
        )
