"""Exact average-linkage and single-linkage clustering by cosine similarity, within groups of any size.

The mean cosine similarity of two clusters is the dot product of their mean unit vectors, so average linkage only needs
each cluster's ``centre`` and ``size``. Small groups are clustered in a single task; larger ones are first reduced by
distributed merging. Single linkage builds edges per tile and then finds connected components. Both methods partition
large groups into cells and compare each point only with cells that could contain a match.
"""

import math
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.clustering.merging import (
    apply_merges,
    find_mutual_best_matches,
    with_cluster_sizes,
)
from tastetape.dining.documents import get_review_texts
from tastetape.functions import vectors
from tastetape.functions.aggregates import vector_sum
from tastetape.functions.batches import as_matrix
from tastetape.operators.cells import Cells, meet_in_cells
from tastetape.operators.components import connected_components
from tastetape.operators.lexicon import Lexicon
from tastetape.operators.neighbours import search_cells
from tastetape.plans.workspace import intermediates_released, materialize, release
from tastetape.registry import job
from tastetape.sources.tables import read_table

MAX_CLUSTERS_PER_TASK = 4_096


def _normalise_vectors(points: DataFrame, group: str, key: str) -> DataFrame:
    """Materialize each point's unit vector as ``centre``, filtering out zero vectors."""
    unit_vectors = materialize(
        points.select(key, group, vectors.unit("vector").alias("centre"))
    )
    return unit_vectors.where(F.get("centre", 0).isNotNull())


def _as_points(df: DataFrame, key: str, group: str) -> DataFrame:
    return df.select(key, "centre", group).toDF("id", "vector", "scope")


def _build_cells(points: DataFrame, rows_per_cell: int) -> Cells:
    """Fit enough cells to partition the largest group into about ``rows_per_cell`` rows each."""
    max_group_size = points.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
    return Cells.learn(points, math.ceil(max_group_size / rows_per_cell))


def _cluster_small_groups(
    clusters: DataFrame, group: str, threshold: float
) -> DataFrame:
    """Map each ``cluster_id`` to its final cluster, ``into``, for groups that fit in a single task."""

    def run_nn_chain(pdf: pd.DataFrame) -> pd.DataFrame:
        """Run the nearest-neighbour chain algorithm, merging mutual nearest neighbours."""
        pdf = pdf.sort_values("cluster_id")
        centroids = np.stack(pdf["centre"].to_numpy())
        sizes = pdf["size"].to_numpy(float, copy=True)
        labels = np.arange(len(pdf))
        is_active = np.ones(len(pdf), bool)
        chain = []
        while is_active.any():
            chain = chain or [is_active.argmax()]
            scores = np.where(
                is_active, (centroids @ centroids[chain[-1]]).round(12), -np.inf
            )
            scores[chain[-1]] = -np.inf
            nearest = scores.argmax()
            if scores[nearest] < threshold:
                is_active[chain.pop()] = False
            elif nearest not in chain:
                chain.append(nearest)
            else:
                pair = target, source = sorted([chain.pop(), chain.pop()])
                centroids[target], sizes[target] = (
                    sizes[pair] @ centroids[pair] / sizes[pair].sum(),
                    sizes[pair].sum(),
                )
                labels[labels == source], is_active[source] = target, False
        cluster_ids = pdf["cluster_id"].to_numpy()
        return pd.DataFrame({"cluster_id": cluster_ids, "into": cluster_ids[labels]})

    id_type = clusters.schema["cluster_id"].dataType.simpleString()
    return clusters.groupBy(group).applyInPandas(
        run_nn_chain, f"cluster_id {id_type}, `into` {id_type}"
    )


def _merge_mutual_neighbours(
    clusters: DataFrame,
    candidates: DataFrame,
    group: str,
    threshold: float,
    cells: Cells,
    tile_rows: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge mutual nearest neighbours. Returns the merges, the active clusters and the still-valid merge candidates.

    Averaging never increases a cluster's best score, so a cluster without a candidate is final. Only clusters that
    merged, or whose nearest neighbour merged, need another search.
    """
    points = cells.assign(_as_points(clusters, "cluster_id", group))
    queries = points.join(
        candidates.select(F.col("cluster_id").alias("id")), "id", "left_anti"
    )
    new_candidates = search_cells(
        queries, points, cells, 1, threshold, None, tile_rows
    ).drop("neighbour_rank")
    candidates = materialize(
        candidates.join(clusters, "cluster_id", "left_semi").union(new_candidates)
    )
    merges = find_mutual_best_matches(candidates)

    grouped = apply_merges(
        clusters.join(candidates, "cluster_id", "left_semi"), merges
    ).groupBy(group, "cluster_id")
    dimensions = len(clusters.first()["centre"])
    sums = grouped.agg(
        F.sum("size").alias("size"),
        vector_sum("centre", dimensions, "size").alias("centre"),
    )
    merged_ids = merges.select(
        F.explode(F.array("cluster_id", "into")).alias("partner")
    )
    # Rounding can leave stale candidates in a cycle, so discard them all if an iteration produces no merges.
    retained = (
        candidates.limit(0)
        if merges.isEmpty()
        else candidates.join(merged_ids, "partner", "left_anti")
    )
    return (
        merges,
        sums.withColumn("centre", vectors.divide("centre", F.col("size"))),
        retained.select(*candidates.columns),
    )


def average_linkage(
    points: DataFrame,
    group: str,
    key: str,
    threshold: float,
    task_clusters: int = MAX_CLUSTERS_PER_TASK,
) -> DataFrame:
    """Assign ``cluster_id`` and ``cluster_size``, merging while mean cosine similarity is at least ``threshold``."""
    unit_vectors = _normalise_vectors(points, group, key)
    # Identical vectors always merge first, so initialise them as one cluster.
    clusters = materialize(
        unit_vectors.groupBy(group, "centre").agg(
            F.min(key).alias("cluster_id"), F.count("*").alias("size")
        )
    )
    members = unit_vectors.join(clusters, [group, "centre"]).select(
        key, group, "cluster_id"
    )

    small_groups, cells = [], None
    candidates = clusters.select(
        "cluster_id", F.col("cluster_id").alias("partner"), F.lit(0.0).alias("score")
    ).limit(0)
    while not (
        large_groups := clusters.groupBy(group)
        .count()
        .where(F.col("count") > task_clusters)
    ).isEmpty():
        cells = cells or _build_cells(
            _as_points(clusters, "cluster_id", group), task_clusters // 2
        )
        previous_state = members, clusters, candidates
        with intermediates_released() as keep:
            large_groups = materialize(large_groups)
            small_groups.append(
                keep(materialize(clusters.join(large_groups, group, "left_anti")))
            )
            to_merge = clusters.join(large_groups, group, "left_semi")
            merges, clusters, candidates = _merge_mutual_neighbours(
                to_merge, candidates, group, threshold, cells, task_clusters
            )
            state = apply_merges(members, merges), clusters, candidates
            members, clusters, candidates = (keep(materialize(df)) for df in state)
        release(*previous_state)

    merges = _cluster_small_groups(
        reduce(DataFrame.unionByName, small_groups, clusters), group, threshold
    )
    return with_cluster_sizes(apply_merges(members, merges))


def single_linkage(
    points: DataFrame,
    group: str,
    key: str,
    threshold: float,
    block_rows: int = MAX_CLUSTERS_PER_TASK // 2,
) -> DataFrame:
    """Assign ``cluster_id`` and ``cluster_size``, linking points whose cosine similarity is at least ``threshold``."""

    def build_tile_edges(queries: pa.Table, cell_points: pa.Table) -> pa.Table:
        """Link each point to its component's root in the tile, which emits far fewer rows than all similar pairs."""
        adjacency = np.zeros((len(queries), len(cell_points)), bool)
        if adjacency.size:
            adjacency = (
                as_matrix(queries["vector"]) @ as_matrix(cell_points["vector"]).T
            ).round(12) >= threshold
        pending, edges = adjacency.any(axis=1), []
        while pending.any():
            frontier = np.flatnonzero(pending)[:1]
            root, unvisited = frontier[0], np.ones(len(cell_points), bool)
            while len(frontier):
                pending[frontier] = False
                neighbours = adjacency[frontier].any(axis=0) & unvisited
                unvisited &= ~neighbours
                edges += [
                    (root, index)
                    for index in (
                        *frontier,
                        *(np.flatnonzero(neighbours) + len(queries)),
                    )
                ]
                frontier = np.flatnonzero(
                    adjacency[:, neighbours].any(axis=1) & pending
                )
        ids = pa.concat_arrays(
            [side["id"].combine_chunks() for side in (queries, cell_points)]
        )
        return pa.table(
            [ids.take(indices) for indices in np.array(edges, int).reshape(-1, 2).T],
            ["a", "b"],
        )

    unit_vectors = _normalise_vectors(points, group, key)
    id_type = points.schema[key].dataType.simpleString()
    cells = _build_cells(_as_points(unit_vectors, key, group), block_rows)
    assigned = cells.assign(_as_points(unit_vectors, key, group))
    assigned = assigned.withColumns(
        {"floor": F.lit(float(threshold)), "home": F.col("cell")}
    )
    # Similarity is symmetric, so cross-cell pairs only need to be probed in one direction.
    queries = assigned.union(cells.visits(assigned).where("cell > home"))
    edges = meet_in_cells(
        queries, assigned, build_tile_edges, f"a {id_type}, b {id_type}", block_rows
    )
    members = connected_components(unit_vectors.select(key, group), key, edges)
    return with_cluster_sizes(members.withColumnRenamed("component", "cluster_id"))


def _build_business_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean review word ``vector`` for each business that has a ``postal_code``."""
    profiles = Lexicon.read(spark, data_dir).mean_vectors(
        get_review_texts(read_table(spark, data_dir, "reviews")), "text"
    )
    return profiles.join(
        read_table(spark, data_dir, "businesses").where(F.col("postal_code") != ""),
        "business_id",
    )


@job
def business_agglomerative_clusters(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Cluster businesses within each postal code by review similarity, using average linkage."""
    return average_linkage(
        _build_business_vectors(spark, data_dir),
        "postal_code",
        "business_id",
        threshold,
    )


@job
def business_single_link_clusters(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Cluster businesses within each postal code by review similarity, using single linkage."""
    return single_linkage(
        _build_business_vectors(spark, data_dir),
        "postal_code",
        "business_id",
        threshold,
    )
