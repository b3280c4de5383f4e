"""Running totals over a random ordering, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES_PER_PARTITION = 4


def with_exclusive_running_total(
    df: DataFrame,
    group_col: str,
    random_key: Column,
    tiebreakers: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over the preceding rows of each group.

    Rows are ordered by ``random_key``, then ``tiebreakers``. The key is uniform between 0 and 1, so equal-width ranges
    split even the largest group into balanced slices. Each task sums within its slices, and only the per-slice totals
    are combined. ``group_col`` must not contain nulls. ``df`` is read twice, so it should be materialized.
    """
    num_slices = SLICES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sliced = df.withColumn("_slice", F.floor(random_key * num_slices))

    def exclusive_cumsum(
        amount: Column, partition_cols: list[str], *order_cols: Column | str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(amount).over(window) - amount

    keys = [group_col, "_slice"]
    totals = sliced.groupBy(*keys).agg(F.sum(value).alias("_total"))
    offsets = totals.select(
        *keys, exclusive_cumsum(F.col("_total"), [group_col], "_slice").alias("_offset")
    )
    partial_sums = sliced.withColumn(
        output_col, exclusive_cumsum(value, keys, random_key, *tiebreakers)
    ).join(offsets, keys)
    return partial_sums.withColumn(
        output_col, F.col(output_col) + F.col("_offset")
    ).drop("_slice", "_offset")
