"""Compute ranks, row numbers and running aggregates without moving a whole table or group to a single partition."""

import itertools
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastetape.plans.bounds import nested_literal
from tastetape.plans.workspace import materialize

Order = Sequence[Column | str]

# ``monotonically_increasing_id`` stores the row's offset within its partition in the low 33 bits.
_ROW_OFFSET_MASK = 2**33 - 1


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers, and its total row count."""

    rows: DataFrame
    total: int


def top_k(df: DataFrame, order: Order, k: int, rank_col: str) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. Each partition emits only its local top ``k``."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    For small ``k``, Spark applies a window group limit before the shuffle. For larger ``k``, groups are salted and
    each salt bucket is limited first, so a skewed group is never sorted by a single task.
    """

    def limit_per_group(input_df: DataFrame, *group_cols: Column | str) -> DataFrame:
        ranked_df = input_df.withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)),
        )
        return ranked_df.filter(F.col(rank_col) <= k)

    conf = df.sparkSession.conf
    if k > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        num_salt_buckets = int(conf.get("spark.sql.shuffle.partitions"))
        df = limit_per_group(
            df, *keys, F.pmod(F.xxhash64(*df.columns), F.lit(num_salt_buckets))
        )
    return limit_per_group(df, *keys)


def number_rows(
    df: DataFrame,
    order: Order,
    output_col: str,
    start: int = 0,
    data_type: str = "bigint",
) -> NumberedRows:
    """Materialize ``df`` and assign consecutive row numbers.

    Each sorted range partition is numbered independently, and only the partition sizes are collected to the driver.
    If ``order`` is empty, rows are numbered in their existing order without being shuffled.
    """
    partitioned_df = (
        df.repartitionByRange(*order).sortWithinPartitions(*order) if order else df
    )
    row_offset = F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    partitioned_df = materialize(
        partitioned_df.withColumns(
            {"_range": F.spark_partition_id(), output_col: row_offset}
        )
    )
    partition_sizes = dict(partitioned_df.groupBy("_range").count().collect())
    ordered_sizes = (
        partition_sizes.get(partition_id, 0)
        for partition_id in range(max(partition_sizes, default=0))
    )
    partition_offsets = nested_literal(
        list(itertools.accumulate(ordered_sizes, initial=start)), "array<bigint>"
    )
    row_count = sum(partition_sizes.values())
    if data_type == "int" and start + row_count > 2**31:
        raise OverflowError(
            f"{row_count} rows cannot be numbered in the 32-bit column {output_col}"
        )
    row_number = (F.col(output_col) + partition_offsets[F.col("_range")]).cast(
        data_type
    )
    return NumberedRows(
        partitioned_df.withColumn(output_col, row_number).drop("_range"), row_count
    )


def with_running_totals_and_lags(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running totals and lagged values within each group, for groups of any size.

    ``totals`` are summed over the preceding rows (0 for the first row), and ``previous`` gives the last preceding
    non-null value. Rows are range-partitioned and sorted. Results for a group that spans several partitions are
    combined using one summary row per partition.
    """
    totals, previous = totals or {}, previous or {}
    group_key = F.struct(*keys) if keys else F.lit(0)
    partitioned_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    helper_cols = {
        "_group": group_key,
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    partitioned_df = materialize(
        partitioned_df.withColumns({**totals, **previous, **helper_cols})
    )

    def aggregate_preceding_rows(
        partition_cols: list[str], order_col: str
    ) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        sums = {name: F.sum(name).over(window) for name in totals}
        return sums | {
            name: F.last(name, ignorenulls=True).over(window) for name in previous
        }

    summaries_df = partitioned_df.groupBy("_group", "_range").agg(
        *[F.sum(name).alias(name) for name in totals],
        *[
            F.max_by(name, F.when(F.col(name).isNotNull(), F.col("_place"))).alias(name)
            for name in previous
        ],
    )
    carryover_cols = {
        f"_carried_{name}": value
        for name, value in aggregate_preceding_rows(["_group"], "_range").items()
    }
    # Only a partition's first group can continue from an earlier partition, so there is at most one row per partition.
    carryover_df = summaries_df.withColumns(carryover_cols).select(
        "_group", "_range", *carryover_cols
    )
    carryover_df = carryover_df.dropna("all", subset=list(carryover_cols))

    result_df = partitioned_df.withColumns(
        aggregate_preceding_rows(["_group", "_range"], "_place")
    )
    result_df = result_df.join(F.broadcast(carryover_df), ["_group", "_range"], "left")
    result_df = result_df.withColumns(
        {name: F.zeroifnull(name) + F.zeroifnull(f"_carried_{name}") for name in totals}
        | {name: F.coalesce(name, f"_carried_{name}") for name in previous}
    )
    return result_df.drop(*helper_cols, *carryover_cols)
