"""Training data from ground-truth clusters: cluster-level train/test splits and labelled pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.functions import draws, vectors
from tastetape.operators.ranking import number_rows, with_running_totals_and_lags
from tastetape.plans.parallel import run_concurrently
from tastetape.plans.workspace import materialize
from tastetape.registry import job
from tastetape.sources.tables import read_table


def train_test_split_by_cluster(
    items: DataFrame, cluster_col: str, min_size: int, train_percent: int, seed: int
) -> DataFrame:
    """Add ``cluster_size`` and ``split``, keeping only clusters with at least ``min_size`` items.

    Clusters go to 'train' in random order until it holds ``train_percent`` of those items; the rest go to 'test'.
    """
    sizes = (
        items.filter(F.col(cluster_col).isNotNull())
        .groupBy(cluster_col)
        .agg(F.count("*").alias("cluster_size"))
    )
    order_by = [draws.uniform(f"{seed} cluster order", cluster_col), cluster_col]
    cumulative = with_running_totals_and_lags(
        sizes.filter(F.col("cluster_size") >= min_size),
        [],
        order_by,
        {"before": F.col("cluster_size")},
    )
    target_train_size = (
        cumulative.agg(F.zeroifnull(F.sum("cluster_size"))).first()[0]
        * train_percent
        // 100
    )
    split = (
        F.when(F.col("before") < target_train_size, "train")
        .otherwise("test")
        .alias("split")
    )
    cluster_splits = materialize(cumulative.select(cluster_col, "cluster_size", split))
    return items.join(cluster_splits, cluster_col).select(
        *items.columns, "cluster_size", "split"
    )


def sample_pairs(
    items: DataFrame, key: str, cluster_col: str, same_share: float, seed: int
) -> DataFrame:
    """Sample item pairs as structs ``a`` and ``b``, about ``same_share`` of them from the same cluster (``is_same``).

    Each item is paired with its predecessor in a random ordering of its cluster and of all items, so the number of
    pairs is linear in the number of items. The overrepresented class is then downsampled to its target fraction.
    """
    item = F.struct(*items.columns)

    def pair_with_previous(*partition_cols: str) -> DataFrame:
        order_by = [draws.uniform(f"{seed} shuffle {partition_cols}", key), key]
        paired = with_running_totals_and_lags(
            items.filter(F.col(cluster_col).isNotNull()),
            partition_cols,
            order_by,
            previous={"b": item},
        )
        return paired.select(
            item.alias("a"),
            "b",
            (F.col(cluster_col) == F.col("b")[cluster_col]).alias("is_same"),
        )

    cluster_pairs, global_pairs = run_concurrently(
        items.sparkSession, lambda: pair_with_previous(cluster_col), pair_with_previous
    )
    is_same = F.col("is_same")
    pairs = materialize(
        cluster_pairs.filter(is_same).union(global_pairs.filter(~is_same))
    )
    num_positive, num_negative = pairs.agg(
        F.count_if(is_same), F.count_if(~is_same)
    ).first()
    class_weights = same_share / max(num_positive, 1), (1 - same_share) / max(
        num_negative, 1
    )
    sampling_rate = F.when(is_same, class_weights[0]).otherwise(class_weights[1]) / max(
        class_weights
    )
    return pairs.filter(
        draws.uniform(f"{seed} thinning", F.col("a")[key], is_same) < sampling_rate
    )


def sample_item_cluster_pairs(
    items: DataFrame, key: str, cluster_col: str, same_share: float, seed: int
) -> DataFrame:
    """Pair each item with a ``candidate`` cluster: its own with probability ``same_share``, else another at random.

    Singletons never form a positive pair, and no negative pairs are produced when there is only one cluster.
    """
    sizes = (
        items.filter(F.col(cluster_col).isNotNull())
        .groupBy(cluster_col)
        .agg(F.count("*").alias("_members"))
    )
    clusters, num_clusters = number_rows(sizes, [cluster_col], "_number")
    is_same = (draws.uniform(f"{seed} own cluster", key) < same_share) & (
        F.col("_members") > 1
    )
    offset = F.when(F.col("is_same"), 0).otherwise(
        1 + draws.random_int(num_clusters - 1, f"{seed} other cluster", key)
    )
    sampled = (
        items.join(clusters, cluster_col)
        .withColumn("is_same", is_same)
        .filter(F.col("is_same") | F.lit(num_clusters > 1))
    )
    sampled = sampled.withColumn(
        "_number", (F.col("_number") + offset) % max(num_clusters, 1)
    )
    pairs = sampled.join(
        clusters.select("_number", F.col(cluster_col).alias("candidate")), "_number"
    )
    return pairs.select(*items.columns, "candidate", "is_same")


@job
def business_cluster_splits(
    spark: SparkSession,
    data_dir: str,
    min_size: int = 2,
    train_percent: int = 80,
    seed: int = 123,
) -> DataFrame:
    """Split businesses into train and test sets by postal code, so that a matcher is evaluated on unseen areas."""
    businesses = read_table(spark, data_dir, "businesses").filter(
        F.col("postal_code") != ""
    )
    items = businesses.select("business_id", "postal_code")
    return train_test_split_by_cluster(
        items, "postal_code", min_size, train_percent, seed
    )


@job
def embedding_training_pairs(
    spark: SparkSession,
    data_dir: str,
    same_share: float = 0.5,
    seed: int = 123,
    dimensions: int = 64,
) -> DataFrame:
    """Sample labelled embedding pairs with their cosine similarity to train or calibrate a same-cluster classifier.

    Embeddings that are null, zero, non-finite or not of length ``dimensions`` are excluded.
    """
    valid_embeddings = read_table(spark, data_dir, "embeddings").filter(
        vectors.is_valid_for_cosine("embedding", dimensions)
    )
    items = valid_embeddings.withColumn(
        "embedding", F.col("embedding").cast("array<double>")
    )
    return sample_pairs(items, "vec_id", "label", same_share, seed).select(
        F.col("a.vec_id").alias("vec_a"),
        F.col("b.vec_id").alias("vec_b"),
        "is_same",
        vectors.cosine("a.embedding", "b.embedding").alias("cosine"),
    )
