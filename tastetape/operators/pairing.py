"""Pairwise row comparisons, split into tasks of bounded size."""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetape.operators.ranking import number_rows
from tastetape.plans.parallel import repartition_fixed
from tastetape.plans.workspace import materialize

_CELLS_PER_TASK = 2**20


def compare_in_tiles(
    df: DataFrame,
    group_col: str,
    key: str,
    compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
    block_rows: int,
) -> DataFrame:
    """Run ``compare(left, right)`` so that each pair of rows in a group is covered by exactly one call.

    Each group is hashed into blocks of about ``block_rows`` rows. A call receives either two different blocks or the
    same DataFrame object twice, so a skewed group is split into evenly sized tasks. ``compare`` operates on whole
    matrices and returns only matches, so non-matching pairs are never materialized as rows.
    """
    block_counts_df = df.groupBy(group_col).agg(
        F.ceil(F.count("*") / block_rows).alias("_blocks")
    )
    blocks_df = df.join(materialize(block_counts_df), group_col).withColumn(
        "_block", F.pmod(F.xxhash64(key), "_blocks")
    )
    replicated_df = blocks_df.withColumn(
        "_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    )
    tiles_df = replicated_df.select(
        *df.columns,
        "_block",
        F.least("_block", "_other").alias("_left"),
        F.greatest("_block", "_other").alias("_right"),
    )

    def compare_tile(tile_pdf: pd.DataFrame) -> pd.DataFrame:
        if tile_pdf["_left"].iat[0] == tile_pdf["_right"].iat[0]:
            return compare(tile_pdf, tile_pdf)
        is_left = tile_pdf["_block"] == tile_pdf["_left"]
        if is_left.all() or not is_left.any():
            return pd.DataFrame()
        return compare(
            tile_pdf[is_left].reset_index(drop=True),
            tile_pdf[~is_left].reset_index(drop=True),
        )

    tile_keys = [group_col, "_left", "_right"]
    return (
        repartition_fixed(tiles_df, *tile_keys)
        .groupBy(*tile_keys)
        .applyInPandas(compare_tile, schema)
    )


def matrix_cells(axis_df: DataFrame, key: str, upper_only: bool = False) -> DataFrame:
    """Return one row per cell of a square report matrix with the rows of ``axis_df`` on both axes.

    Each cell holds its row and column as the structs ``a`` and ``b``, plus ``axis_size``. Use this only for outputs
    that are inherently a full matrix, such as one over topics or clusters, never to search for matching pairs.
    """
    numbered_df, axis_size = number_rows(axis_df, [key], "_number")
    entries_df = numbered_df.select("_number", F.struct(*axis_df.columns).alias("a"))
    start_index = F.col("_number") + 1 if upper_only else F.lit(0)
    matrix_rows_df = entries_df.where(start_index < axis_size).repartition(
        axis_size * axis_size // _CELLS_PER_TASK + 1, "_number"
    )
    cells_df = matrix_rows_df.select(
        "a", F.explode(F.sequence(start_index, F.lit(axis_size - 1))).alias("_to")
    )
    return cells_df.join(entries_df.toDF("_to", "b"), "_to").select(
        "a", "b", F.lit(axis_size).alias("axis_size")
    )
