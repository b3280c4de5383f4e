"""Select class keywords and estimate their target class distributions for training with labelled features.

The three estimates follow Druck, Mann and McCallum (2008).
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastetape.functions.aggregates import collect_in_order
from tastetape.learning.datasets import tokenize_articles
from tastetape.operators.lexicon import Lexicon, count_words, explode_words
from tastetape.plans.bounds import collect_class_sizes, nested_literal
from tastetape.plans.workspace import materialize, resolve_output_table_path
from tastetape.registry import job
from tastetape.selection.class_gains import ClassCounts
from tastetape.sources.tables import read_table

WORDS_PER_CLASS = 100
# Total probability mass that the heuristic assigns to a keyword's associated classes.
OWN_CLASS_SHARE = 0.9
SMOOTHING = 1e-8


def _count_keyword_occurrences(
    documents: DataFrame, counts: ClassCounts, num_classes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the keywords with their associated classes (array ``own``), and the per-document keyword counts."""
    top_words = materialize(
        counts.best_overall(WORDS_PER_CLASS * num_classes).withColumn(
            "gain", F.rint(F.col("gain") * 1e9)
        )
    )
    candidates = top_words.filter(
        F.col("gain") >= F.lit(top_words.agg(F.avg("gain")).first()[0])
    )
    occurrences = materialize(
        count_words(explode_words(documents).join(candidates, "word", "left_semi"))
    )
    by_class = (
        occurrences.dropna(subset="label")
        .groupBy("word", "label")
        .agg(F.sum("count").alias("count"))
    )
    dominant_classes = by_class.withColumn(
        "top", F.max("count").over(Window.partitionBy("word"))
    ).filter("2 * count > top")
    keywords = (
        dominant_classes.groupBy("word")
        .agg(F.collect_list("label").alias("own"))
        .filter(2 * F.size("own") <= num_classes)
    )
    keywords = materialize(keywords)
    return keywords, occurrences.join(keywords, "word")


def _vote_weighted_counts(occurrences: DataFrame, key: str) -> DataFrame:
    """Count keyword occurrences per class, splitting an unlabelled document's counts by its keywords' vote shares."""
    unlabelled = occurrences.filter(F.col("label").isNull()).drop("label")
    votes = (
        unlabelled.select(key, F.explode("own").alias("label"))
        .groupBy(key, "label")
        .count()
    )
    shares = votes.select(
        key,
        "label",
        (F.col("count") / F.sum("count").over(Window.partitionBy(key))).alias("share"),
    )
    weighted_counts = unlabelled.join(shares, key).select(
        "word", "label", (F.col("count") * F.col("share")).alias("voted")
    )
    labelled_counts = occurrences.dropna(subset="label").select(
        "word", "label", "count"
    )
    return (
        weighted_counts.union(labelled_counts)
        .groupBy("word", "label")
        .agg(F.sum("voted").alias("voted"))
    )


def compute_keyword_targets(documents: DataFrame, key: str) -> DataFrame:
    """Estimate each keyword's class distribution heuristically, from labels, and from labels plus keyword votes.

    ``documents`` must be materialized, with ``words`` and a nullable string ``label``. A keyword has high information
    gain and is associated with at most half of the classes.
    """
    labelled = documents.dropna(subset="label")
    labels = list(collect_class_sizes(labelled, "label"))
    counts = ClassCounts.of(labelled)
    keywords, occurrences = _count_keyword_occurrences(documents, counts, len(labels))
    pairs = keywords.withColumn(
        "label", F.explode(nested_literal(labels, "array<string>"))
    )
    pairs = pairs.join(counts.cells, ["word", "label"], "left").join(
        _vote_weighted_counts(occurrences, key), ["word", "label"], "left"
    )

    own_share = OWN_CLASS_SHARE / F.size("own")
    other_share = (1 - OWN_CLASS_SHARE) / (len(labels) - F.size("own"))
    targets = {
        "heuristic_target": F.when(
            F.array_contains("own", F.col("label")), own_share
        ).otherwise(other_share)
    }
    for target_col, count_col in (
        ("observed_target", "inside"),
        ("voted_target", "voted"),
    ):
        smoothed = F.zeroifnull(count_col) + SMOOTHING
        targets[target_col] = smoothed / F.sum(smoothed).over(
            Window.partitionBy("word")
        )
    return pairs.withColumns(targets).select("word", "label", *targets)


@job
def section_keyword_targets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select keywords associated with sections, and estimate each keyword's distribution over all sections.

    Writes one tab-separated line per keyword to ``targets``: the word, then each section and its three estimates.
    """
    articles = read_table(spark, data_dir, "news_articles").withColumnRenamed(
        "section", "label"
    )
    documents = materialize(
        tokenize_articles(articles, Lexicon.read(spark, data_dir), "label")
    )
    targets = materialize(
        compute_keyword_targets(documents, "article_id").withColumnRenamed(
            "label", "section"
        )
    )
    fields = targets.groupBy("word").agg(
        collect_in_order(F.concat_ws("\t", *targets.columns[1:]), "section")
    )
    lines = fields.toDF("word", "fields").select(F.concat_ws("\t", "word", "fields"))
    lines.write.mode("overwrite").text(
        resolve_output_table_path(spark, output_dir, "targets")
    )
    return targets
