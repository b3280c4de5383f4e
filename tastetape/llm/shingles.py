"""Compute the set of word shingles in a text as sorted 64-bit hashes.

Two distinct shingles collide with probability 2^-64, and a collision only matters within the pair being compared.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from tastetape.functions.batches import as_lists
from tastetape.llm.buffers import (
    to_padded_bytes,
    hash_spans,
    splitmix64,
    slice_texts,
    text_udf,
    word_bounds,
)

# An odd multiplier (2^64 divided by the golden ratio) that makes the shingle hash sensitive to word order.
_SHINGLE_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct ``words``-word shingle hashes, lowercasing A-Z and splitting on ASCII whitespace.

    A shorter text yields one shingle containing all its words. Null or blank text yields an empty array.
    """
    for batch in slice_texts(texts):
        data, offsets = to_padded_bytes(pc.ascii_lower(batch))
        starts, lengths = word_bounds((data != 32) & (data - np.uint8(9) > 4))
        word_counts = np.diff(np.searchsorted(starts, offsets))
        # Zero-pad each text to complete short shingles and prevent shingles from crossing text boundaries.
        pad_offsets = np.arange(len(batch)) * (words - 1)
        padded = np.zeros(len(starts) + (len(batch) + 1) * (words - 1), np.uint64)
        padded[np.arange(len(starts)) + np.repeat(pad_offsets, word_counts)] = (
            hash_spans(data, starts, lengths)
        )
        hashes = padded[: len(padded) - words + 1]
        for shift in range(1, words):
            hashes = (
                hashes * _SHINGLE_HASH_MULTIPLIER + padded[shift : shift + len(hashes)]
            )
        hashes = splitmix64(hashes)
        for start, count in zip(
            (np.cumsum(word_counts) - word_counts + pad_offsets).tolist(),
            word_counts.tolist(),
        ):
            shingles = np.sort(
                hashes[start : start + max(count - words + 1, min(count, 1))]
            )
            is_first = np.ones(len(shingles), bool)
            np.not_equal(shingles[1:], shingles[:-1], out=is_first[1:])
            yield shingles[is_first]


def set_digest(shingles: np.ndarray) -> tuple[int, int]:
    """Return a set's 119-bit digest as two non-negative integers. The first leaves room for a six-bit suffix."""
    high, low = divmod(xxhash.xxh3_128_intdigest(shingles), 2**64)
    return high >> 8, low >> 1


def shingle_set(text: Column, words: int) -> Column:
    """Return a struct column with the text's ``shingles`` and their ``digest``."""

    @text_udf("digest struct<high: bigint, low: bigint>, shingles array<bigint>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        sets = list(shingle_sets(texts, words))
        digests = pa.array(
            map(set_digest, sets), pa.struct({"high": pa.int64(), "low": pa.int64()})
        )
        shingle_lists = as_lists(
            np.concatenate(sets).view(np.int64),
            np.array([len(shingles) for shingles in sets]),
        )
        return pa.StructArray.from_arrays(
            [digests, shingle_lists], ["digest", "shingles"]
        )

    return compute_shingles(text)
