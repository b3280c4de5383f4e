"""Tests for recovery from executor loss, which drops the executor's shuffle files and cached blocks."""

import pytest

from tastetape.plans.fitting import repartition_for_training
from tastetape.registry import discover_jobs
from tests.support import assert_same_rows, collect_rows


def simulate_executor_loss(spark) -> None:
    """Unregister the local executor's shuffle outputs and remove its cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name", ["news_category_grouping", "review_splits", "conjunction_induction"]
)
def test_result_is_unchanged_after_executor_loss(spark, odd_dir, name):
    result_df = discover_jobs()[name](spark, odd_dir)
    rows_before = collect_rows(result_df)
    simulate_executor_loss(spark)
    assert rows_before
    assert_same_rows(result_df, rows_before)


@pytest.mark.parametrize("splits", [1, 64])
def test_training_data_sampling_is_deterministic(spark, splits):
    training_df, row_count = repartition_for_training(
        spark.range(100, numPartitions=splits), least=10, most=50
    )
    sample = training_df._jdf.rdd().sample(False, 0.5, 1)
    assert row_count == training_df.count() == 100
    assert sample.outputDeterministicLevel().toString() == "DETERMINATE"
