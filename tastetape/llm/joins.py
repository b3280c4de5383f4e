"""Skew-aware join of rows to their per-key summary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join_summary(
    df: DataFrame, summary: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Left-join ``df`` to a ``summary`` that has one row per ``key``, with the key's row count in ``count_col``.

    Both inputs should be materialized. The hottest keys, as many as there are shuffle partitions, are broadcast so
    that their rows avoid a shuffle. No remaining key can have more rows than an average partition.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = F.broadcast(
        summary.orderBy(F.desc(count_col), key).limit(num_partitions)
    )
    return df.join(hot_keys, key).unionByName(
        df.join(hot_keys, key, "left_anti").join(summary, key, "left")
    )
