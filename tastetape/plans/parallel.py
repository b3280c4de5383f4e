"""Helpers to repartition for expensive transformations, avoid recomputation and run independent jobs concurrently."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_CONCURRENT_JOBS = 9
AMPLE_SPLITS_PER_CORE = 4
COUNTED_BYTES_SETTING = "spark.tastetape.maxCountedBytes"
DEFAULT_COUNTED_BYTES = 2**22


def spread(
    df: DataFrame, *keys: str, splits_per_core: int = AMPLE_SPLITS_PER_CORE
) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work, by ``keys`` if given.

    Large scans are returned unchanged. An input split reads only whole row groups, so when there are few splits,
    most may be empty.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.rdd.getNumPartitions()
    return (
        df
        if num_splits >= splits_per_core * num_cores
        else df.repartition(max(num_cores, num_splits), *keys)
    )


def repartition_by_document(documents_df: DataFrame, key: str) -> DataFrame:
    """Repartition documents by ``key`` so that regrouping their tokens later needs no shuffle."""
    spark = documents_df.sparkSession
    num_partitions = max(
        documents_df.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )
    return documents_df.repartition(num_partitions, key)


def repartition_fixed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with an explicit partition count, so AQE does not coalesce partitions by byte size."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def repartition_for_word_count(
    df: DataFrame, key: str, text_col: Column | str
) -> DataFrame:
    """Like ``repartition_fixed``, but add partitions if each would exceed ``spark.tastetape.maxCountedBytes``.

    A task holds one entry per (document, word) pair in its partition, so partition size must not grow with the
    corpus. Measuring the size of ``text_col`` costs one scan.
    """
    conf = df.sparkSession.conf
    total_bytes = df.agg(F.zeroifnull(F.sum(F.octet_length(text_col)))).first()[0]
    num_partitions = math.ceil(
        total_bytes / int(conf.get(COUNTED_BYTES_SETTING, str(DEFAULT_COUNTED_BYTES)))
    )
    return df.repartition(
        max(num_partitions, int(conf.get("spark.sql.shuffle.partitions"))), key
    )


def with_pushdown_barrier(df: DataFrame, column: str) -> DataFrame:
    """Block predicate pushdown on an expensive column, which would otherwise make Spark evaluate it twice."""
    return df.withColumn(column, F.explode(F.array(column)))


def map_concurrently(
    spark: SparkSession,
    func: Callable,
    items: Iterable,
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list:
    """Return ``[func(item) for item in items]``, using a thread pool to run the Spark jobs concurrently."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent ``actions`` concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
