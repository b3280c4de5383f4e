"""Centroid-based clustering: k-means and medoid distances between clusters."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.functions import vectors
from tastetape.functions.aggregates import vector_sum
from tastetape.operators.lexicon import Lexicon
from tastetape.operators.pairing import matrix_cells
from tastetape.plans.bounds import nested_literal, create_local_dataframe
from tastetape.plans.fitting import repartition_for_training
from tastetape.plans.workspace import (
    materialize,
    resolve_output_table_path,
    store_table,
)
from tastetape.registry import job
from tastetape.sources.tables import deduplicate_articles, read_table

MINKOWSKI_ORDERS = {
    "euclidean": 2,
    "manhattan": 1,
    "chebyshev": math.inf,
    "minkowski3": 3,
}


def build_article_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each article's mean pretrained word ``vector`` and add it as a Spark ML ``features`` column."""
    articles = deduplicate_articles(
        read_table(spark, data_dir, "news_articles")
    ).select("article_id", "content")
    points = materialize(
        Lexicon.read(spark, data_dir).mean_vectors(articles, "content")
    )
    return points.withColumns(
        {
            "word_count": F.col("word_count").cast("int"),
            "features": array_to_vector("vector"),
        }
    )


def assign_to_centres(points: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Assign each ``vector`` to the ``cluster`` with the nearest centroid and add the ``distance`` to it."""
    centroid_array = nested_literal(centroids, "array<array<double>>")
    neg_distances = F.transform(
        centroid_array,
        lambda centroid: -vectors.norm(vectors.subtract("vector", centroid)),
    )
    assignment_cols = {
        "cluster": vectors.argmax("closeness"),
        "distance": -F.array_max("closeness"),
    }
    return (
        points.withColumn("closeness", neg_distances)
        .withColumns(assignment_cols)
        .drop("closeness")
    )


def compute_cluster_distances(
    points: DataFrame, key: str, label_col: str, dimensions: int
) -> DataFrame:
    """Compute the mean cosine distance between members and the medoid distances for each pair of clusters.

    Mean cosine similarity to a cluster is the dot product with its mean unit vector, which avoids a pairwise join.
    """
    members = points.withColumn("direction", vectors.unit("vector"))
    sums = members.groupBy(label_col).agg(
        vector_sum("direction", dimensions).alias("sum"), F.count("*").alias("size")
    )
    centroids = materialize(
        sums.select(label_col, vectors.divide("sum", F.col("size")).alias("centre"))
    )
    mean_distance = F.round(1 - vectors.dot("direction", "centre"), 9)
    medoid = F.min_by(
        F.struct(key, "vector", "centre"), F.struct(mean_distance, key)
    ).alias("medoid")
    clusters = (
        members.join(centroids, label_col)
        .groupBy(label_col)
        .agg(medoid)
        .select(label_col, "medoid.*")
    )
    return matrix_cells(clusters, label_col, upper_only=True).select(
        *[F.col(f"{side}.{label_col}").alias(f"{label_col}_{side}") for side in "ab"],
        *[F.col(f"{side}.{key}").alias(f"medoid_{side}") for side in "ab"],
        (1 - vectors.dot("a.centre", "b.centre")).alias("mean_distance"),
        (1 - vectors.cosine("a.vector", "b.vector")).alias("cosine"),
        *[
            vectors.minkowski("a.vector", "b.vector", order).alias(name)
            for name, order in MINKOWSKI_ORDERS.items()
        ],
    )


@job
def article_kmeans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, clusters: int = 8
) -> DataFrame:
    """Cluster articles with k-means on their mean word vectors and write the ``centres`` table."""
    points = build_article_vectors(spark, data_dir)
    training_data, _ = repartition_for_training(points.select("features"))
    model = KMeans(k=clusters, tol=0.01, maxIter=100, seed=123).fit(training_data)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    centroids_df = create_local_dataframe(
        spark, enumerate(centroids), "cluster int, centre array<double>"
    )
    store_table(centroids_df, resolve_output_table_path(spark, output_dir, "centres"))
    return assign_to_centres(points, centroids).drop("vector", "features")


@job
def cluster_medoid_distances(
    spark: SparkSession, data_dir: str, dimensions: int = 64
) -> DataFrame:
    """Compute pairwise distances between labelled embedding clusters to identify merge candidates."""
    is_valid = vectors.is_valid_for_cosine("embedding", dimensions)
    embeddings = read_table(spark, data_dir, "embeddings").filter(
        F.col("label").isNotNull() & is_valid
    )
    points = embeddings.select(
        "vec_id", "label", F.col("embedding").cast("array<double>").alias("vector")
    )
    return compute_cluster_distances(points, "vec_id", "label", dimensions)
