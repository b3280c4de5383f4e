"""Export a corpus as a document-term matrix for use in other tools."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.corpus.encoding import prune_vocabulary
from tastetape.functions.aggregates import collect_in_order
from tastetape.learning.datasets import tokenize_articles
from tastetape.operators.lexicon import Lexicon, count_words, explode_words
from tastetape.operators.ranking import number_rows
from tastetape.operators.vocabulary import Vocabulary, compute_word_statistics
from tastetape.plans.parallel import repartition_by_document, run_concurrently
from tastetape.plans.workspace import materialize, resolve_output_folder, store_tables
from tastetape.registry import job
from tastetape.sources.tables import read_table


def format_vector_lines(
    matrix: DataFrame, key: str, feature: Column, value: Column
) -> DataFrame:
    """Format each document of a long-format table with ``label_id`` and ``word_id`` like ``3 1:2 7:1 # key``."""
    entries = collect_in_order(F.concat_ws(":", feature, value), "word_id")
    documents = matrix.groupBy(key, "label_id").agg(entries.alias("entries"))
    return documents.select(
        F.concat_ws(" ", "label_id", "entries", F.lit("#"), key).alias("value")
    )


@job
def article_matrix_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_idf: float = 2.0,
    max_idf: float = 7.0,
    by_name: bool = False,
    binary: bool = False,
) -> DataFrame:
    """Export the document-term matrix of labelled articles, restricted to words within an IDF range.

    Writes sparse vector ``lines`` with ``vocabulary`` and ``labels`` lookup tables, and returns the same matrix in
    long format. Features are written as ``word_id`` plus 1, or as the word itself if ``by_name`` is set.
    If ``binary`` is set, every count is written as 1.
    """
    articles = read_table(spark, data_dir, "news_articles").filter(
        F.col("section").isNotNull()
    )
    documents = materialize(
        tokenize_articles(articles, Lexicon.read(spark, data_dir), "section")
    )
    pruned_stats = prune_vocabulary(
        compute_word_statistics(documents),
        documents.count(),
        idf_range=(min_idf, max_idf),
    )
    vocabulary, labels = run_concurrently(
        spark,
        lambda: Vocabulary.of(pruned_stats).table,
        lambda: number_rows(
            documents.select("section").distinct(), ["section"], "label_id"
        ).rows,
    )
    counts = count_words(
        explode_words(repartition_by_document(documents, "article_id"))
    )
    matrix = counts.join(vocabulary.select("word", "word_id"), "word")

    feature = F.col("word") if by_name else F.col("word_id") + 1
    lines = format_vector_lines(
        matrix.join(labels, "section"),
        "article_id",
        feature,
        F.lit(1) if binary else F.col("count"),
    )
    folder = resolve_output_folder(spark, output_dir, "article-matrix")
    run_concurrently(
        spark,
        lambda: lines.write.mode("overwrite").text(f"{folder}/lines"),
        lambda: store_tables({"vocabulary": vocabulary, "labels": labels}, folder),
    )
    return matrix.select(
        "article_id", "section", "word_id", "word", F.col("count").alias("occurrences")
    )
