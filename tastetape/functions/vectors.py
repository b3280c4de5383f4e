"""Vector arithmetic on array columns."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tastetape.functions.batches import as_lists, flatten_lists, list_lengths


def total(values: Column | str) -> Column:
    """Sum the elements of an array in double precision."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def add(left: Column | str, right: Column | str) -> Column:
    return F.zip_with(left, right, lambda x, y: x + y)


def subtract(left: Column | str, right: Column | str) -> Column:
    return F.zip_with(left, right, lambda x, y: x - y)


def multiply(left: Column | str, right: Column | str) -> Column:
    return F.zip_with(left, right, lambda x, y: x * y)


def divide(vector: Column | str, divisor: Column) -> Column:
    """Divide each element by ``divisor``, which is evaluated once per row. A zero divisor yields null elements."""
    return F.zip_with(vector, F.array_repeat(divisor, F.size(vector)), F.try_divide)


def dot(left: Column | str, right: Column | str) -> Column:
    return total(multiply(left, right))


def norm(vector: Column | str) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def unit(vector: Column | str) -> Column:
    """L2-normalize a vector. A zero vector yields null elements."""
    return divide(vector, norm(vector))


def cosine(left: Column | str, right: Column | str) -> Column:
    """Compute cosine similarity, rounded to 14 decimals to stay within [-1, 1], or null if either vector is zero."""
    return (
        F.rint(F.try_divide(dot(left, right), norm(left) * norm(right)) * 1e14) / 1e14
    )


def minkowski(left: Column | str, right: Column | str, order: float) -> Column:
    """Compute Minkowski distance: Manhattan for order 1, Euclidean for 2 and Chebyshev for infinity."""
    abs_diffs = F.zip_with(left, right, lambda x, y: F.abs(x - y))
    if math.isinf(order):
        return F.array_max(abs_diffs)
    return F.pow(
        total(F.transform(abs_diffs, lambda diff: F.pow(diff, order))), 1 / order
    )


def is_finite(vector: Column | str) -> Column:
    """Check that no element is null, infinite or NaN."""
    return F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))


def is_nonzero(vector: Column | str) -> Column:
    return F.exists(vector, lambda x: x != 0)


def is_valid_for_cosine(vector: Column | str, dimensions: int) -> Column:
    """Check that a vector has ``dimensions`` elements and is finite and nonzero."""
    return (F.size(vector) == dimensions) & is_finite(vector) & is_nonzero(vector)


def argmax(values: Column | str) -> Column:
    """Return the zero-based index of the first occurrence of the maximum."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def _shifted_exp(scores: Column | str) -> Column:
    repeated_max = F.array_repeat(F.array_max(scores), F.size(scores))
    return F.zip_with(
        scores, repeated_max, lambda score, max_score: F.exp(score - max_score)
    )


def log_sum_exp(scores: Column | str) -> Column:
    """Compute ``log(sum(exp(scores)))`` without overflow or underflow."""
    return F.array_max(scores) + F.log(total(_shifted_exp(scores)))


def softmax(scores: Column | str) -> Column:
    """Convert ``scores`` to probabilities proportional to their exponentials."""
    weights = _shifted_exp(scores)
    return divide(weights, total(weights))


def running_totals(values: Column | str) -> Column:
    """Compute cumulative sums of an integer array. Uses a UDF because Spark's built-ins would take quadratic time."""

    @F.arrow_udf("array<bigint>")
    def accumulate(lists: pa.Array) -> pa.Array:
        lengths = list_lengths(lists)
        prefix_sums = np.concatenate([[0], flatten_lists(lists).cumsum()])
        prior_row_totals = np.repeat(prefix_sums[lengths.cumsum() - lengths], lengths)
        return as_lists(prefix_sums[1:] - prior_row_totals, lengths)

    return accumulate(values)


def sparse_entries(features_col: str) -> list[Column]:
    """Extract a Spark ML vector's indices and values as ``word_ids`` and ``counts`` columns."""
    vector = F.unwrap_udt(features_col)
    dense_indices = F.sequence(F.lit(0), F.size(vector["values"]) - 1)
    return [
        F.coalesce(vector["indices"], dense_indices).alias("word_ids"),
        vector["values"].alias("counts"),
    ]


def sparse_vector(
    size: int, indices: Column | str, values: Column | str | None = None
) -> Column:
    """Build a Spark ML sparse vector. Uses a UDF because Spark SQL has no constructor for one.

    ``values`` default to ones and are summed for duplicate ``indices``. Indices may be unsorted; null ones are skipped.
    """
    arrow_type = to_arrow_type(VectorUDT())

    @F.arrow_udf(VectorUDT())
    def build(*columns: pa.Array) -> pa.Array:
        num_rows = len(columns[0])
        col_indices = pc.list_flatten(columns[0]).fill_null(-1).to_numpy()
        flat_indices = (
            np.repeat(np.arange(num_rows), list_lengths(columns[0])) * size
            + col_indices
        )[col_indices >= 0]
        if len(columns) == 1:
            flat_indices, sums = np.unique(flat_indices, return_counts=True)
        else:
            flat_indices, inverse = np.unique(flat_indices, return_inverse=True)
            sums = np.bincount(inverse, flatten_lists(columns[1])[col_indices >= 0])
        lengths = np.bincount(flat_indices // size, minlength=num_rows)
        fields = {
            "type": np.zeros(num_rows, np.int8),
            "size": np.full(num_rows, size, np.int32),
            "indices": as_lists((flat_indices % size).astype(np.int32), lengths),
            "values": as_lists(sums.astype(np.float64), lengths),
        }
        return pa.record_batch(fields).to_struct_array().cast(arrow_type)

    return build(indices) if values is None else build(indices, values)
