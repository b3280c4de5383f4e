"""Parallel agglomerative clustering that merges all mutual nearest neighbours in each iteration.

For average, complete and single linkage, this gives the same clusters as merging the best pair one at a time
(Sumengen et al., 2021), in far fewer iterations. A cluster's id is its smallest member id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetape.plans.workspace import intermediates_released, materialize, release


def find_mutual_best_matches(candidates: DataFrame) -> DataFrame:
    """Map ``cluster_id`` to ``into`` for pairs of clusters that are each other's best ``partner`` by ``score``."""
    best_partner = F.min_by("partner", F.struct(-F.col("score"), "partner"))
    best_matches = candidates.groupBy("cluster_id").agg(best_partner.alias("partner"))
    pair_key = [
        F.greatest("cluster_id", "partner").alias("cluster_id"),
        F.least("cluster_id", "partner").alias("into"),
    ]
    return materialize(
        best_matches.groupBy(*pair_key)
        .count()
        .filter(F.col("count") == 2)
        .drop("count")
    )


def apply_merges(df: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace each merged ``cluster_id`` with the id of its target cluster."""
    remapped = df.join(merges, "cluster_id", "left").withColumn(
        "cluster_id", F.coalesce("into", "cluster_id")
    )
    return remapped.select(*df.columns)


def with_cluster_sizes(members: DataFrame) -> DataFrame:
    """Add ``cluster_size`` using a join, since a window would shuffle a very large cluster into one partition."""
    members = materialize(members)
    sizes = materialize(
        members.groupBy("cluster_id").agg(
            F.count("*").cast("int").alias("cluster_size")
        )
    )
    return members.join(sizes, "cluster_id").select(*members.columns, "cluster_size")


def merge_scored_pairs(
    scores: DataFrame, threshold: float, linkage: str = "mean"
) -> DataFrame:
    """Merge clusters, starting from singletons, until no linkage score exceeds ``threshold``.

    ``scores`` has one row of ``a``, ``b`` and ``score`` per candidate pair; missing pairs score 0. The linkage score
    is the 'mean', 'min' or 'max' of the pairwise scores between two clusters. Returns ``member`` and ``cluster_id``
    for every item that appears in a pair.
    """
    total_pairs = F.first("size_a").cast("double") * F.first("size_b")
    linkage_score = {
        "mean": F.sum("score") / total_pairs,
        "min": F.when(F.count("*") == total_pairs, F.min("score")).otherwise(0.0),
        "max": F.max("score"),
    }[linkage]
    symmetric_scores = materialize(
        scores.select("a", "b", "score").union(scores.select("b", "a", "score"))
    )
    members = symmetric_scores.select(
        F.col("a").alias("member"), F.col("a").alias("cluster_id")
    ).distinct()
    members = members.withColumn("cluster_size", F.lit(1))
    while True:
        candidates = (
            symmetric_scores.join(members.toDF("a", "cluster_id", "size_a"), "a")
            .join(members.toDF("b", "partner", "size_b"), "b")
            .filter(F.col("cluster_id") != F.col("partner"))
            .groupBy("cluster_id", "partner")
            .agg(F.round(linkage_score, 12).alias("score"))
        )
        with intermediates_released() as keep:
            merges = find_mutual_best_matches(
                candidates.filter(F.col("score") > threshold)
            )
            if merges.isEmpty():
                return members.drop("cluster_size")
            merged = keep(
                materialize(
                    with_cluster_sizes(
                        apply_merges(members.drop("cluster_size"), merges)
                    )
                )
            )
        release(members)
        members = merged
