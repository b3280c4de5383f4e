"""Metrics for evaluating a clustering against ground truth."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastetape.functions.information import harmonic_mean


def score_clustering(
    items: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute pairwise, B-cubed and MUC precision, recall and F1, plus pairwise accuracy (Rand index).

    All metrics are derived from the contingency table of true and predicted clusters, so pairs are never enumerated.
    """
    contingency = items.groupBy(label_col, prediction_col).agg(
        F.count("*").cast("double").alias("shared")
    )
    sides = F.posexplode(
        F.array(F.col(prediction_col).cast("string"), F.col(label_col).cast("string"))
    )
    cluster_stats = (
        contingency.select("shared", sides.alias("side", "cluster"))
        .groupBy("side", "cluster")
        .agg(
            F.sum("shared").alias("size"),
            F.sum(F.pow("shared", 2)).alias("squares"),
            F.count("*").alias("touched"),
        )
    )
    size = F.col("size")
    sum_squares = F.col("squares")
    total_pairs = size * (size - 1) / 2
    correct_pairs = (sum_squares - size) / 2

    def sum_side(value: Column, side: int) -> Column:
        return F.sum(F.when(F.col("side") == side, value))

    def build_metric(name: str, numerator: Column, denominator: Column) -> Column:
        precision, recall = (
            F.try_divide(sum_side(numerator, side), sum_side(denominator, side))
            for side in (0, 1)
        )
        return F.struct(
            F.lit(name).alias("measure"),
            precision.alias("precision_score"),
            recall.alias("recall_score"),
            harmonic_mean(precision, recall).alias("f1"),
        )

    metrics = F.array(
        build_metric("pairs", correct_pairs, total_pairs),
        build_metric("b_cubed", sum_squares / size, size),
        build_metric("muc", size - F.col("touched"), size - 1),
    )
    error_rate = F.try_divide(
        F.sum(total_pairs - correct_pairs),
        sum_side(size, 0) * (sum_side(size, 0) - 1) / 2,
    )
    summary = cluster_stats.agg(
        metrics.alias("measures"), (1 - error_rate).alias("pair_accuracy")
    )
    return summary.select(F.inline("measures"), "pair_accuracy")
