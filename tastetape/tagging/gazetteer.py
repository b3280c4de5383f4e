"""Gazetteer matching of single- and multi-token names, used as a baseline for trained taggers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.functions.aggregates import collect_in_order
from tastetape.operators.lookup import WordMap
from tastetape.plans.parallel import with_pushdown_barrier, spread
from tastetape.plans.workspace import resolve_output_table_path, store_table
from tastetape.registry import job
from tastetape.sources.tables import read_table
from tastetape.tagging.markup import spans, parse_tagged_tokens, build_token_table


def build_gazetteer(passages: DataFrame) -> DataFrame:
    """Return each distinct span ``text`` with its most frequent ``label``, breaking ties by the smallest label."""
    counts = (
        spans(build_token_table(passages), ["passage_id"])
        .groupBy("text", "label")
        .count()
    )
    return counts.groupBy("text").agg(
        F.min_by("label", F.struct(-F.col("count"), "label")).alias("label")
    )


def _find_candidate_spans(passages: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the spans of ``tokens`` whose first token and length match a gazetteer entry."""
    entry_tokens = F.split("text", " ")
    lookup = entries.groupBy(entry_tokens[0].alias("head")).agg(
        F.collect_set(F.size(entry_tokens)).alias("lengths")
    )
    enriched = with_pushdown_barrier(
        WordMap(lookup, "head", "lengths").translate(passages, "tokens", "lengths"),
        "lengths",
    )
    start = F.col("first_token")
    length = F.col("length")
    return (
        enriched.select(
            "passage_id",
            "tokens",
            F.posexplode("lengths").alias("first_token", "possible"),
        )
        .withColumn("length", F.explode("possible"))
        .filter(start + length <= F.size("tokens"))
        .withColumn("text", F.array_join(F.slice("tokens", start + 1, length), " "))
        .select(
            "passage_id",
            "first_token",
            (start + length - 1).alias("last_token"),
            "text",
        )
    )


def find_longest_matches(passages: DataFrame, entries: DataFrame) -> DataFrame:
    """Find the non-overlapping, leftmost-longest gazetteer matches in each passage's ``tokens``.

    ``entries`` has a ``label`` for each distinct ``text``, whose tokens are joined by single spaces.
    """

    def append_if_disjoint(acc: Column, match: Column) -> Column:
        overlaps = (
            match["first_token"] <= F.try_element_at(acc, F.lit(-1))["last_token"]
        )
        return F.when(overlaps, acc).otherwise(F.array_append(acc, match))

    span = F.struct("first_token", "last_token", "text", "label")
    sorted_spans = collect_in_order(span, "first_token", -F.col("last_token"))
    matches = (
        _find_candidate_spans(passages, entries)
        .join(entries, "text")
        .groupBy("passage_id")
        .agg(sorted_spans.alias("matches"))
    )
    return matches.select(
        "passage_id",
        F.inline(F.aggregate("matches", F.slice("matches", 1, 0), append_if_disjoint)),
    )


@job
def gazetteer_spans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a ``gazetteer`` of the names tagged in the training passages and match it against the test passages."""
    passages = read_table(spark, data_dir, "tagged_passages").drop("second_markup")
    entries = store_table(
        build_gazetteer(passages.filter(~F.col("is_test"))),
        resolve_output_table_path(spark, output_dir, "gazetteer"),
    )
    test_set = spread(passages.filter("is_test")).select(
        "passage_id", parse_tagged_tokens("markup")["token"].alias("tokens")
    )
    return find_longest_matches(test_set, entries)
