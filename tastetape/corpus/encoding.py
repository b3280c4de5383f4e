"""Encode documents as word ID sequences and expand word counts into token sequences."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.functions import draws
from tastetape.functions.aggregates import collect_in_order
from tastetape.functions.batches import small_batches
from tastetape.functions.text import matches
from tastetape.learning.datasets import NEWS_CUTOFF, before
from tastetape.operators.vocabulary import Vocabulary, compute_word_statistics
from tastetape.plans.parallel import with_pushdown_barrier, spread
from tastetape.plans.workspace import (
    resolve_output_folder,
    resolve_output_table_path,
    store_tables,
)
from tastetape.registry import job
from tastetape.sources.tables import deduplicate_articles, read_table

# Bulk loads strip digits, symbols and control characters without treating them as word boundaries.
# ASCII letters and the space are listed explicitly only because they match faster than their Unicode classes.
BULK_IGNORED_PATTERN = r"[^a-z \p{L}\p{M}\p{Z}\p{P}\t\n\r]+"
BULK_WORD_PATTERN = r"[a-z\p{L}\p{M}_]+"
# At least three characters, with dashes and digits allowed after the first.
COMPOUND_WORD_PATTERN = r"[\p{L}_][\p{L}_\p{Pd}\p{Nd}]{2,}"


def prune_vocabulary(
    word_stats: DataFrame,
    documents: int,
    min_count: int = 1,
    min_documents: int = 1,
    max_percent: int = 100,
    idf_range: tuple[float, float] = (0.0, math.inf),
) -> DataFrame:
    """Add unsmoothed ``idf`` to word statistics and filter by term count, document frequency and IDF range."""
    meets_min_counts = (F.col("term_count") >= min_count) & (
        F.col("doc_count") >= min_documents
    )
    filtered = word_stats.filter(
        meets_min_counts & (F.col("doc_count") * 100 <= documents * max_percent)
    )
    return filtered.withColumn("idf", F.log(documents / F.col("doc_count"))).filter(
        F.col("idf").between(*idf_range)
    )


def counts_to_shuffled_tokens(
    counts: DataFrame, key: str, seed: int = 123
) -> DataFrame:
    """Expand word counts into one ``tokens`` array per document, in a seeded random order."""
    positive_counts = counts.filter(F.col("count") > 0)
    occurrences = positive_counts.select(
        key,
        "word",
        F.explode(F.sequence(F.lit(1), F.col("count").cast("bigint"))).alias("copy"),
    )
    return occurrences.groupBy(key).agg(
        collect_in_order(
            "word", draws.uniform(f"{seed} order", key, "word", "copy")
        ).alias("tokens"),
        F.count("*").cast("int").alias("token_count"),
        F.count_if(F.col("copy") == 1).cast("int").alias("distinct_words"),
    )


@job
def corpus_bulk_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_count: int = 5,
    max_percent: int = 30,
) -> DataFrame:
    """Write a large corpus as a pruned ``vocabulary`` table and a ``documents`` table of word ID sequences.

    Scans the texts twice, once to count and once to encode, without caching them between passes.
    """
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text").dropna()
    tokens = matches(
        F.regexp_replace(F.lower("text"), BULK_IGNORED_PATTERN, ""), BULK_WORD_PATTERN
    )
    documents = spread(texts, "doc_id").select("doc_id", tokens.alias("words"))
    pruned_stats = prune_vocabulary(
        compute_word_statistics(documents),
        texts.count(),
        min_count,
        max_percent=max_percent,
    )
    vocabulary = Vocabulary.of(pruned_stats)
    with small_batches(spark):
        sequences = with_pushdown_barrier(vocabulary.encode(documents), "word_ids")
        tables = {
            "vocabulary": vocabulary.table.select(
                "word", "word_id", "term_count", "doc_count", "idf"
            ),
            "documents": sequences.filter(F.size("word_ids") > 0).select(
                "doc_id", "word_ids"
            ),
        }
        return store_tables(
            tables, resolve_output_folder(spark, output_dir, "bulk-corpus")
        )["vocabulary"]


@job
def vocabulary_reuse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the ``vocabulary`` of pre-cutoff news and encode later news with it, counting out-of-vocabulary words."""
    articles = read_table(spark, data_dir, "news_articles")
    is_before_cutoff = before("published_at", NEWS_CUTOFF)

    def build_documents(condition: Column) -> DataFrame:
        tokens = matches(F.lower("content"), COMPOUND_WORD_PATTERN)
        return deduplicate_articles(articles.filter(condition)).select(
            "article_id", tokens.alias("words")
        )

    pruned_stats = compute_word_statistics(build_documents(is_before_cutoff)).filter(
        F.col("doc_count") >= 2
    )
    path = resolve_output_table_path(spark, output_dir, "vocabulary")
    Vocabulary.of(pruned_stats, order=[F.desc("doc_count"), "word"]).save(path)
    encoded = Vocabulary.load(spark, path).encode(build_documents(~is_before_cutoff))
    return encoded.withColumn("word_ids", F.col("word_ids").cast("array<int>"))
