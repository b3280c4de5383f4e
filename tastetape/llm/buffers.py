"""Helpers for byte-level processing of Arrow string columns as flat NumPy buffers inside Spark tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Small enough for the arrays derived from a slice to fit in the CPU cache.
SLICE_BYTES = 2**18
BATCH_BYTES = 2**22
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    Each batch is buffered several times off-heap and holds 10,000 texts by default.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))


def text_udf(return_type: str) -> Callable:
    """Limit the Arrow batch size and return an ``arrow_udf`` decorator for functions that process whole texts."""
    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(return_type)


def slice_texts(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about ``target_bytes`` bytes without splitting any text. Nulls become empty strings."""
    texts = texts.fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(ends, ends[start] + target_bytes))
        yield texts[start:stop]
        start = stop


def to_padded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of all texts, each padded with a space on both sides, and their boundary offsets."""
    padded = pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
    _, offsets, data = padded.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(padded) + 1).astype(np.int64)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each offset as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, for consecutive runs of the given ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive runs of 64-bit ``values``, wrapping on overflow."""
    prefix_sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=prefix_sums[1:])
    ends = np.cumsum(lengths)
    return prefix_sums[ends] - prefix_sums[ends - lengths]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def word_bounds(word_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and length of each run of true values. The first and last values must be false."""
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
    return boundaries[::2], boundaries[1::2] - boundaries[::2]


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, mixing every eight-byte block with its position."""
    block_counts = (lengths + 7) >> 3
    block_offsets = positions_within_runs(block_counts) << 3
    block_sizes = np.minimum(np.repeat(lengths, block_counts) - block_offsets, 8)
    values = sliding_uint64(data)[np.repeat(starts, block_counts) + block_offsets] << (
        64 - 8 * block_sizes
    ).view(np.uint64)
    return run_sums(
        splitmix64(splitmix64(values) + (block_offsets + block_sizes).view(np.uint64)),
        block_counts,
    )
