"""Name-based entity resolution for business records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.clustering.kernel import find_similar_names
from tastetape.clustering.merging import merge_scored_pairs, with_cluster_sizes
from tastetape.clustering.name_pairs import fit_pair_classifier, score_pairs
from tastetape.functions.text import jaccard, matches
from tastetape.plans.workspace import materialize
from tastetape.registry import job
from tastetape.sources.tables import read_table

CANDIDATE_KERNEL_THRESHOLD = 0.6


def _normalise_business_names(businesses: DataFrame) -> DataFrame:
    return businesses.select(
        "business_id", "postal_code", "address", F.lower(F.trim("name")).alias("name")
    )


def _is_comparable() -> Column:
    return (F.col("name") != "") & (F.col("postal_code") != "")


def _deduplicate_names(records: DataFrame) -> DataFrame:
    """Return the distinct names to compare in each postal code, with their smallest ``business_id`` as ``member``."""
    unique_names = (
        records.filter(_is_comparable())
        .groupBy("postal_code", "name")
        .agg(F.min("business_id").alias("member"))
    )
    return materialize(unique_names)


def cluster_businesses(businesses: DataFrame) -> DataFrame:
    """Cluster business records using a name-pair classifier, trained as described in ``name_pairs``.

    The classifier scores similar names within each postal code. Clusters merge while their mean pairwise match
    probability exceeds 0.5.
    """
    records = _normalise_business_names(businesses)
    unique_names = _deduplicate_names(records)
    candidates = materialize(
        find_similar_names(
            unique_names, "postal_code", "member", CANDIDATE_KERNEL_THRESHOLD
        )
    )
    if candidates.isEmpty():
        scores = candidates.withColumn("score", F.lit(0.0))
    else:
        scores = score_pairs(
            candidates,
            fit_pair_classifier(records.filter(_is_comparable()), candidates),
        )
    merged = merge_scored_pairs(scores, threshold=0.5)
    assigned = records.join(
        materialize(unique_names.join(merged, "member", "left")),
        ["postal_code", "name"],
        "left",
    )
    cluster_id = F.coalesce("cluster_id", "member", "business_id").alias("cluster_id")
    return with_cluster_sizes(
        assigned.select("business_id", "name", "postal_code", cluster_id)
    )


@job
def business_name_matches(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Find potential duplicate businesses within each postal code by name similarity."""
    records = _normalise_business_names(
        read_table(spark, data_dir, "businesses")
    ).filter(_is_comparable())
    unique_names = _deduplicate_names(records)
    fuzzy_matches = find_similar_names(
        unique_names, "postal_code", "member", threshold
    ).drop("a", "b")
    exact_matches = unique_names.select(
        "postal_code",
        F.col("name").alias("name_a"),
        F.col("name").alias("name_b"),
        F.lit(1.0),
    )
    metrics = {
        "edit_distance": F.levenshtein("name_a", "name_b"),
        "jaccard": jaccard(matches("name_a", "[^ ]+"), matches("name_b", "[^ ]+")),
    }
    pairs = materialize(fuzzy_matches.union(exact_matches).withColumns(metrics))
    for side in "ab":
        id_lookup = records.select(
            "postal_code",
            F.col("name").alias(f"name_{side}"),
            F.col("business_id").alias(side),
        )
        pairs = pairs.join(id_lookup, ["postal_code", f"name_{side}"])
    return pairs.filter("name_a != name_b OR a < b").select(
        F.least("a", "b").alias("business_a"),
        F.greatest("a", "b").alias("business_b"),
        "postal_code",
        "kernel",
        *metrics,
    )


@job
def business_learned_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a canonical id to each business record, clustering misspelt and duplicate entries."""
    return cluster_businesses(read_table(spark, data_dir, "businesses"))
