"""An interpretable decision tree that predicts a review's star rating from its votes and length."""

import math
from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tastetape.learning.datasets import VOTE_FEATURES, extract_vote_features
from tastetape.plans.bounds import create_local_dataframe
from tastetape.plans.workspace import materialize, resolve_output_table_path
from tastetape.registry import job
from tastetape.sources.tables import read_table

# Assumed probability that a leaf's true error rate exceeds its pessimistic estimate.
PRUNING_CONFIDENCE = 0.25
_LEAVES_SCHEMA = (
    "leaf_rule string, review_total bigint, predicted bigint, correct bigint"
)


class Leaf(NamedTuple):
    """A leaf's decision path, row count, majority class and number of correctly classified rows."""

    conditions: tuple[str, ...]
    size: int
    predicted: int
    correct: int

    def expected_errors(self) -> float:
        """Return the upper bound of the Wilson interval for the error count, which penalizes small leaves."""
        z = NormalDist().inv_cdf(1 - PRUNING_CONFIDENCE)
        errors = self.size - self.correct
        margin = z * math.sqrt(errors * self.correct / self.size + z * z / 4)
        return (errors + z * z / 2 + margin) / (1 + z * z / self.size)


def get_pruned_leaves(
    nodes: dict[int, Row],
    feature_names: Sequence[str],
    node_id: int = 0,
    conditions: tuple = (),
) -> list[Leaf]:
    """Return the leaves of a saved Spark ML tree after pruning splits that do not reduce the expected error."""
    node = nodes[node_id]
    counts = [int(count) for count in node["impurityStats"]]
    collapsed_leaf = Leaf(
        conditions, sum(counts), counts.index(max(counts)), max(counts)
    )
    subtree_leaves = []
    if node["leftChild"] >= 0:
        feature, (threshold,) = (
            feature_names[node["split"]["featureIndex"]],
            node["split"]["leftCategoriesOrThreshold"],
        )
        for child_id, op in ((node["leftChild"], "<="), (node["rightChild"], ">")):
            subtree_leaves += get_pruned_leaves(
                nodes,
                feature_names,
                child_id,
                (*conditions, f"{feature} {op} {threshold}"),
            )
    predictions_differ = len({leaf.predicted for leaf in subtree_leaves}) > 1
    reduces_error = (
        sum(leaf.expected_errors() for leaf in subtree_leaves)
        < collapsed_leaf.expected_errors()
    )
    return subtree_leaves if predictions_differ and reduces_error else [collapsed_leaf]


@job
def review_stars_tree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, depth: int = 6
) -> DataFrame:
    """Fit and prune a tree that predicts a review's stars from its votes and length, and return one row per leaf."""
    reviews = extract_vote_features(read_table(spark, data_dir, "reviews"))
    examples = materialize(reviews).withColumn(
        "features", array_to_vector(F.array(*VOTE_FEATURES))
    )
    if examples.isEmpty():
        return create_local_dataframe(spark, [], _LEAVES_SCHEMA)
    classifier = DecisionTreeClassifier(
        labelCol="stars",
        impurity="entropy",
        maxDepth=depth,
        maxBins=64,
        minInstancesPerNode=2,
        seed=123,
    )
    path = resolve_output_table_path(spark, output_dir, "tree")
    classifier.fit(examples).write().overwrite().save(path)
    # Safe to collect: the maximum depth bounds the number of nodes.
    nodes = {row["id"]: row for row in spark.read.parquet(f"{path}/data").collect()}
    rules = [
        (" and ".join(conditions), *stats)
        for conditions, *stats in get_pruned_leaves(nodes, VOTE_FEATURES)
    ]
    return create_local_dataframe(spark, rules, _LEAVES_SCHEMA)
