"""Connected components by alternating star contraction (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size rather than with its diameter, and
a node's neighbours are reduced by aggregation, never collected into a list.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetape.plans.workspace import materialize, release

EDGES_PER_TASK = 250_000


def _contract_edges(edges: DataFrame, task_edges: int) -> DataFrame:
    """Run union-find on chunks of about ``task_edges`` edges, linking each node to its local component's minimum."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parents, edge_count = {}, 0

        def find_root(node):
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = parents[parent]
                node = parent
            return node

        def build_star_edges(schema: pa.Schema) -> pa.RecordBatch:
            leaves = [node for node in parents if find_root(node) != node]
            return pa.RecordBatch.from_pydict(
                {"high": leaves, "low": [find_root(node) for node in leaves]}, schema
            )

        for batch in batches:
            for high, low in zip(batch["high"].to_pylist(), batch["low"].to_pylist()):
                min_root, max_root = sorted((find_root(high), find_root(low)))
                parents[max_root] = min_root
            edge_count += batch.num_rows
            if edge_count >= task_edges:
                yield build_star_edges(batch.schema)
                parents, edge_count = {}, 0
        if parents:
            yield build_star_edges(batch.schema)

    num_partitions = max(1, math.ceil(edges.count() / task_edges))
    return materialize(
        edges.coalesce(num_partitions).mapInArrow(contract_partition, edges.schema)
    )


def _run_large_small_star(edges: DataFrame) -> DataFrame:
    """Run one large-star step followed by one small-star step.

    Large-star links each node's larger neighbours to the minimum of its neighbourhood. Small-star does the same
    for the node itself and its smaller neighbours.
    """
    min_neighbours = materialize(
        edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("smallest"))
    )
    large_star = edges.join(min_neighbours, F.col("low") == F.col("node"), "left")
    large_star = materialize(
        large_star.select("high", F.coalesce("smallest", "low").alias("low"))
    )
    large_star_mins = materialize(
        large_star.groupBy("high").agg(F.min("low").alias("smallest"))
    )
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    small_star = large_star.join(large_star_mins, "high").select(
        new_high.alias("high"), F.col("smallest").alias("low")
    )
    small_star = materialize(small_star.distinct())
    release(min_neighbours, large_star, large_star_mins)
    return small_star


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("degree") > 1)).count() == 0


def connected_components(
    nodes: DataFrame, key: str, edge_list: DataFrame, task_edges: int = EDGES_PER_TASK
) -> DataFrame:
    """Add a ``component`` column holding the smallest ``key`` in each node's connected component.

    ``edge_list`` must have two columns. Each task holds about ``task_edges`` edges in memory at a time.
    """
    non_loop_edges = edge_list.toDF("a", "b").filter(F.col("a") != F.col("b"))
    edges = materialize(
        non_loop_edges.select(
            F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
        )
    )
    while True:
        star_edges = _contract_edges(edges, task_edges)
        release(edges)
        if _is_star_forest(star_edges):
            break
        edges = _run_large_small_star(star_edges)
        release(star_edges)
    labelled = nodes.join(star_edges.toDF(key, "component"), key, "left")
    return labelled.withColumn("component", F.coalesce("component", key))
