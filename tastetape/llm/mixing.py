"""Mix corpus sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of its documents in random order, repeated up to a limit. A document's virtual finish time is
``source's cumulative word count including the document / source's target``. Ordering all documents by finish time
keeps every prefix of the mixture in proportion, so the mixture is that sequence truncated at the word budget. Sources
stay in a DataFrame throughout, and running totals are computed in slices so that a source can be arbitrarily large.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.functions.draws import uniform
from tastetape.llm.expressions import split_words
from tastetape.llm.joins import skew_join_summary
from tastetape.llm.rows import pack_row, column, identity, read_documents, unpack_row
from tastetape.llm.totals import with_exclusive_running_total
from tastetape.operators.ranking import number_rows, with_running_totals_and_lags
from tastetape.plans.bounds import nested_literal
from tastetape.plans.workspace import materialize, release
from tastetape.registry import job

DEFAULT_WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3

Weights = DataFrame | Sequence[float]


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Add each source's ``weight``, defaulting to 0."""
    if isinstance(weights, DataFrame):
        valid_weights = weights.toDF("name", "weight").filter(
            "weight > 0 AND NOT isnan(weight)"
        )
        valid_weights = valid_weights.groupBy(F.struct("name").alias("source")).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        return materialize(
            sources.join(valid_weights, "source", "left").fillna(0, "weight")
        )
    if not weights or min(weights) < 0:
        raise ValueError("give at least one weight, and no negative one")
    ranked, _ = number_rows(sources, [F.col("source.name").asc_nulls_last()], "rank")
    weight_index = (F.col("rank") % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", nested_literal(list(weights), "array<double>")[weight_index]
    ).drop("rank")


def _water_filling_level(sources: DataFrame, weight_col: str, budget: float) -> float:
    """Find the lowest level at which the allocations ``min(limit, level * weight)`` sum to ``budget``.

    The excess from saturated sources is redistributed among the rest until no more sources reach their limit.
    Returns infinity if all weighted sources are saturated.
    """
    level, prev_saturated = 0.0, -1
    while True:
        is_saturated = F.col("limit") <= level * F.col(weight_col)
        num_saturated, saturated_total, unsaturated_weight = (
            sources.filter(F.col(weight_col) > 0)
            .agg(
                F.count_if(is_saturated),
                F.sum(F.when(is_saturated, F.col("limit"))),
                F.sum(F.when(~is_saturated, F.col(weight_col))),
            )
            .first()
        )
        if unsaturated_weight is None:
            return math.inf
        if num_saturated <= prev_saturated:
            return level
        level = (budget - (saturated_total or 0)) / unsaturated_weight
        prev_saturated = num_saturated


class Mixture:
    """A sample of ``docs``, weighted by source, with a budget of ``budget_share`` times their total word count.

    ``weights`` is either a DataFrame of source and weight, or a sequence assigned round-robin to the sources in code
    point order, nulls last. No document is sampled more than ``max_repeats`` times; a small source's shortfall is
    redistributed to the others by weight. Documents are never split, so the mixture ends within one document of the
    budget. The result is deterministic for a given ``seed``, regardless of input order or partitioning.

    A null source is treated as a separate source. Sources without a weight and null or blank texts are never sampled.
    Duplicate rows and rows with a null id are treated as regular documents. Output columns overwrite input columns of
    the same name, and empty input yields empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights = DEFAULT_WEIGHTS,
        budget_share: float = 1.0,
        max_repeats: int = MAX_REPEATS,
        seed: str = "mix",
        key: str = "doc_id",
        text: str = "text",
        source: str = "source",
    ):
        if budget_share < 0 or max_repeats < 1:
            raise ValueError(
                "budget_share must not be negative, and max_repeats must be at least 1"
            )
        # Wrap the source in a struct to make the join key null-safe.
        join_keys = identity(key, text), F.struct(column(source).alias("name")).alias(
            "source"
        )
        self._whole_rows = docs.select(pack_row(docs), *join_keys)
        doc_sizes = docs.select(
            pack_row(docs, text), *join_keys, word_count(text).alias("size")
        )
        rows = materialize(
            doc_sizes.withColumn("place", F.monotonically_increasing_id())
        )

        sources = rows.groupBy("source").agg(
            F.count("*").alias("documents"),
            F.sum("size").alias("source_size"),
            F.max("size").alias("longest"),
        )
        sources = _with_source_weights(
            sources.withColumn("limit", F.col("source_size") * max_repeats), weights
        )
        total_words, slack = sources.agg(
            F.zeroifnull(F.sum("source_size")), F.zeroifnull(F.sum("longest"))
        ).first()
        self.budget = total_words * budget_share
        allocation = F.least(
            "limit",
            F.col("weight") * _water_filling_level(sources, "weight", self.budget),
        )
        sources = sources.withColumn(
            "target", F.when(F.col("weight") > 0, allocation).otherwise(0.0)
        )
        self._rows = skew_join_summary(rows, sources, "source", "documents")
        # Each queue lags its allocation by less than its longest document, so the budget is exhausted by this time.
        max_finish_time = _water_filling_level(
            sources, "target", self.budget + slack + 1
        )
        self._draws = self._serve(max_finish_time, max_repeats, seed)

    def _serve(self, max_finish_time: float, max_repeats: int, seed: str) -> DataFrame:
        """Return one row per sampled document and repeat, with its word offset in the mixture as ``position``."""
        eligible = self._rows.filter("size > 0 AND target > 0").drop("row")
        tiebreakers = ["identity", "place"]
        queues = with_exclusive_running_total(
            eligible,
            "source",
            uniform(seed, "identity"),
            tiebreakers,
            F.col("size"),
            "before",
        )
        queues = queues.withColumn(
            "repeat", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))
        )
        finish_time = (
            F.col("repeat") * F.col("source_size") + F.col("before") + F.col("size")
        ) / F.col("target")
        queues = queues.select(
            *tiebreakers, "source", "size", "repeat", finish_time.alias("finish")
        )
        queues = materialize(queues.filter(F.col("finish") <= max_finish_time))
        scheduled = with_running_totals_and_lags(
            queues, [], ["finish", "source"], totals={"position": F.col("size")}
        )
        release(queues)
        return scheduled.filter(F.col("position") + F.col("size") <= self.budget)

    def report(self) -> DataFrame:
        """Return every input row without its text, plus ``size``, ``source_size``, ``target`` and words ``taken``."""
        sampled_words = self._draws.groupBy("place").agg(F.sum("size").alias("taken"))
        rows = self._rows.join(sampled_words, "place", "left").fillna(0, "taken")
        return unpack_row(rows, "size", "source_size", "target", "taken")

    def documents(self, with_position: bool = False) -> DataFrame:
        """Return each input row once for every time it was sampled.

        ``with_position`` adds the zero-based ``repeat`` index and the word offset ``position``.
        """
        join_keys = ["identity", "source"]
        sampled = self._whole_rows.dropDuplicates(join_keys).join(
            self._draws.select(*join_keys, "repeat", "position"), join_keys
        )
        return (
            unpack_row(sampled, "repeat", "position")
            if with_position
            else unpack_row(sampled)
        )


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Null text yields 0."""
    return F.size(split_words(text)).cast("bigint")


@job
def source_mixture(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    budget_share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Mix documents by source weight and report the number of words sampled from each document."""
    mixture = Mixture(
        read_documents(spark, data_dir, "source"), weights, budget_share, max_repeats
    )
    return mixture.report().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )
