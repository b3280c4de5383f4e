"""Distances from sparse vectors to their group centroids. Cost scales only with the number of non-zero entries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.operators.lexicon import Lexicon
from tastetape.operators.ranking import with_running_totals_and_lags
from tastetape.plans.workspace import materialize
from tastetape.registry import job
from tastetape.sources.tables import prepare_articles_for_word_count, read_table

MINKOWSKI_ORDERS = {"manhattan": 1, "euclidean": 2, "minkowski3": 3}


def distances_to_centres(counts: DataFrame, key: str, group_col: str) -> DataFrame:
    """Compute each vector's ``MINKOWSKI_ORDERS`` and ``chebyshev`` distances and ``cosine`` similarity to its centroid.

    ``counts`` should be materialized. Each distance starts from that of the zero vector and is adjusted for the
    vector's non-zero entries. Values are scaled by group size, so the sums are integer-valued and cancel exactly.
    """
    totals = counts.groupBy(group_col, "word").agg(
        F.sum("count").cast("double").alias("total")
    )
    totals = materialize(
        with_running_totals_and_lags(
            totals, [group_col], [F.desc("total"), "word"], {"place": F.lit(1)}
        )
    )
    group_sizes = (
        counts.select(group_col, key)
        .distinct()
        .groupBy(group_col)
        .agg(F.count("*").alias("members"))
    )
    power_sums = [
        F.sum(F.pow("total", order)).alias(f"zero_{name}")
        for name, order in MINKOWSKI_ORDERS.items()
    ]
    group_stats = materialize(
        totals.groupBy(group_col).agg(*power_sums).join(group_sizes, group_col)
    )

    abs_diff = F.abs(F.col("count") * F.col("members") - F.col("total"))
    # Centroid entries are ranked in descending order, so a vector's first missing rank is the largest entry it lacks.
    rank_prefix = F.filter(
        F.sort_array(F.collect_list("place")), lambda rank, index: rank == index
    )
    entries = counts.join(totals, [group_col, "word"]).join(
        group_stats.select(group_col, "members"), group_col
    )
    vector_stats = entries.groupBy(key, group_col).agg(
        F.count("*").cast("int").alias("distinct_words"),
        *[
            F.sum(F.pow(abs_diff, order) - F.pow("total", order)).alias(name)
            for name, order in MINKOWSKI_ORDERS.items()
        ],
        F.max(abs_diff).alias("largest_gap"),
        F.size(rank_prefix).cast("bigint").alias("place"),
        F.sum(F.col("count") * F.col("total")).alias("product"),
        F.sum(F.pow("count", 2)).alias("square"),
    )

    def compute_distance(name: str) -> Column:
        power_sum = F.greatest(F.col(name) + F.col(f"zero_{name}"), F.lit(0.0))
        return (F.pow(power_sum, 1 / MINKOWSKI_ORDERS[name]) / F.col("members")).alias(
            name
        )

    return (
        vector_stats.join(totals, [group_col, "place"], "left")
        .join(group_stats, group_col)
        .select(
            key,
            group_col,
            "distinct_words",
            *map(compute_distance, MINKOWSKI_ORDERS),
            (F.greatest("largest_gap", "total") / F.col("members")).alias("chebyshev"),
            F.least(
                F.col("product") / F.sqrt(F.col("square") * F.col("zero_euclidean")),
                F.lit(1.0),
            ).alias("cosine"),
        )
    )


@job
def article_section_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier articles by the distance from their word counts to their section's centroid."""
    articles = prepare_articles_for_word_count(
        read_table(spark, data_dir, "news_articles").dropna(subset="section"), "content"
    )
    counts = Lexicon.read(spark, data_dir).word_counts(
        articles.select("article_id", "section", "content"), "content"
    )
    return distances_to_centres(materialize(counts), "article_id", "section")
