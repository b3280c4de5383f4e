"""Skew-aware joins between tokens and a model's word table, where a few words account for most tokens."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetape.plans.workspace import materialize, release

BROADCAST_SETTING = "spark.tastetape.maxBroadcastNumbers"
DEFAULT_BROADCAST_NUMBERS = 2**22
# Memory overhead of a word and its hash table slot, measured in 8-byte values.
_ENTRY_OVERHEAD_NUMBERS = 8


def _broadcast_limit(tokens_df: DataFrame, width: int) -> int:
    max_values = int(
        tokens_df.sparkSession.conf.get(
            BROADCAST_SETTING, str(DEFAULT_BROADCAST_NUMBERS)
        )
    )
    return max(1, max_values // (width + _ENTRY_OVERHEAD_NUMBERS))


def _find_hot_keys(tokens_df: DataFrame, key: str, limit: int) -> DataFrame:
    key_counts_df = materialize(tokens_df.groupBy(key).count())
    num_tokens = key_counts_df.agg(F.zeroifnull(F.sum("count"))).first()[0]
    hot_keys_df = materialize(
        key_counts_df.filter(F.col("count") > num_tokens / limit).select(key)
    )
    release(key_counts_df)
    return hot_keys_df


def split_word_table(
    tokens_df: DataFrame, lookup_df: DataFrame, width: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the lookup rows that ``join_word_table`` would broadcast, and the tokens joined to the rest, if any."""
    limit = _broadcast_limit(tokens_df, width)
    if lookup_df.count() <= limit:
        return lookup_df, None
    hot_keys_df = F.broadcast(_find_hot_keys(tokens_df, "word", limit))
    return lookup_df.join(hot_keys_df, "word", "left_semi"), tokens_df.join(
        hot_keys_df, "word", "left_anti"
    ).join(lookup_df, "word")


def join_word_table(
    tokens_df: DataFrame,
    lookup_df: DataFrame,
    width: int,
    how: Literal["inner", "left"] = "inner",
    keys: Sequence[str] = ("word",),
) -> DataFrame:
    """Join ``tokens_df`` to a materialized ``lookup_df`` that has one row of ``width`` numeric values per join key.

    The result has the same rows as ``tokens_df.join(lookup_df, keys, how)``. ``spark.tastetape.maxBroadcastNumbers``
    determines the maximum number of broadcast entries, ``n``. For a larger table, only hot keys are broadcast: those
    with more than ``1/n`` of the tokens, so there are always fewer than ``n``. Their tokens are not shuffled, even if
    the key is null or missing from the table. Only tokens with rare keys are shuffled.
    """
    keys = list(keys)
    limit = _broadcast_limit(tokens_df, width)
    if lookup_df.count() <= limit:
        return tokens_df.join(F.broadcast(lookup_df), keys, how)

    # Wrap the join keys in a struct for null-safe matching.
    keyed_df = tokens_df.withColumn("_key", F.struct(*keys))
    hot_keys_df = _find_hot_keys(keyed_df, "_key", limit)
    hot_lookup_df = materialize(
        hot_keys_df.select("_key", "_key.*").join(lookup_df, keys, how).drop(*keys)
    )
    rare_joined_df = keyed_df.join(F.broadcast(hot_keys_df), "_key", "left_anti").join(
        lookup_df, keys, how
    )
    return rare_joined_df.unionByName(
        keyed_df.join(F.broadcast(hot_lookup_df), "_key")
    ).drop("_key")
