"""Partition training data for iterative model fitting."""

import math

from pyspark.sql import DataFrame, SparkSession

from tastetape.plans.workspace import checkpoint_dataframe


def count_training_examples(training_df: DataFrame) -> int:
    """Count the training examples. Raise if there are none, to avoid saving an empty model."""
    num_examples = training_df.count()
    if num_examples == 0:
        raise ValueError("there is nothing to learn from: the training set is empty")
    return num_examples


def choose_task_count(spark: SparkSession, num_rows: int, least: int, most: int) -> int:
    """Choose a training task count that uses all cores once each gets ``least`` rows, capped at ``most`` rows per task."""
    active_cores = min(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / least)
    )
    return max(1, active_cores, math.ceil(num_rows / most))


def repartition_for_training(
    training_df: DataFrame, least: int = 20_000, most: int = 500_000
) -> tuple[DataFrame, int]:
    """Stored ``examples`` in as many partitions as pay off over many passes, and their number.

    They are shuffled only if their splits would leave cores idle, and then checkpointed: a shuffle hands on its rows
    in no fixed order, and Spark cannot always retry a fit that samples such rows.
    """
    spark = training_df.sparkSession
    num_examples = count_training_examples(training_df)
    num_partitions = choose_task_count(spark, num_examples, least, most)
    if training_df.rdd.getNumPartitions() >= min(
        num_partitions, spark.sparkContext.defaultParallelism
    ):
        return training_df.coalesce(num_partitions), num_examples
    return checkpoint_dataframe(training_df.repartition(num_partitions)), num_examples
