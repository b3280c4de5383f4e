"""Inverted index mapping words to the articles that contain them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.functions.aggregates import collect_in_order
from tastetape.learning.datasets import tokenize_articles
from tastetape.operators.lexicon import Lexicon, explode_words
from tastetape.registry import job
from tastetape.sources.tables import read_table


@job
def inverted_index_segments(
    spark: SparkSession, data_dir: str, segment_bits: int = 16
) -> DataFrame:
    """Build an inverted index with each word's posting list segmented by article ID range.

    Each row holds at most ``2 ** segment_bits`` IDs, so this layout scales to words that occur in billions of articles.
    """
    documents = tokenize_articles(
        read_table(spark, data_dir, "news_articles"), Lexicon.read(spark, data_dir)
    )
    documents = documents.withColumn(
        "segment", F.shiftright("article_id", segment_bits)
    )
    group_keys = ["word", "segment"]
    article_ids = F.sort_array(F.collect_set("article_id")).alias("article_ids")
    postings = (
        explode_words(documents)
        .groupBy(*group_keys)
        .agg(F.count("*").alias("term_count"), article_ids)
    )
    return postings.select(
        *group_keys,
        F.size("article_ids").cast("bigint").alias("doc_count"),
        "term_count",
        "article_ids"
    )


@job
def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index of the articles with one row per word.

    This only concatenates the sorted segments, but each word's full posting list must fit in a single row.
    """
    return (
        inverted_index_segments(spark, data_dir)
        .groupBy("word")
        .agg(
            F.sum("doc_count").alias("doc_count"),
            F.sum("term_count").alias("term_count"),
            F.flatten(collect_in_order("article_ids", "segment")).alias("article_ids"),
        )
    )
