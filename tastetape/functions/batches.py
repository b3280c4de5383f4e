"""Conversions between Arrow list columns and NumPy arrays for numeric code that runs on executors."""

import contextlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 2**23


@contextlib.contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to a few megabytes, unless the session already sets a byte limit.

    The default batch holds 10,000 rows, even for long texts, and a worker needs several times the batch size in memory.
    """
    with contextlib.ExitStack() as stack:
        if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
            spark.conf.set(BATCH_BYTES_CONF_KEY, str(SMALL_BATCH_BYTES))
            stack.callback(spark.conf.unset, BATCH_BYTES_CONF_KEY)
        yield


def slice_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices of at most ``max_rows`` rows to bound the size of matrices built from them."""
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a one-dimensional NumPy array."""
    return pc.list_flatten(lists, recursive=True).to_numpy(zero_copy_only=False)


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a float64 matrix with one row per list."""
    return flatten_lists(lists).astype(np.float64).reshape(len(lists), -1)


def as_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    return as_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
