"""Aggregate expressions with no built-in Spark equivalent."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def collect_in_order(value: Column | str, *order_by: Column | str) -> Column:
    """Collect non-null values into an array sorted by ``order_by``. Use only on bounded groups, e.g. one document."""
    value = F.col(value) if isinstance(value, str) else value
    entry = F.when(value.isNotNull(), F.struct(*order_by, value.alias("_value")))
    return F.sort_array(F.collect_list(entry))["_value"]


def vector_sum(vector_col: str, length: int, weight_col: str | None = None) -> Column:
    """Sum vectors element-wise as doubles, optionally weighted, with partial aggregation before the shuffle."""
    factor = f"double(`{weight_col}`)" if weight_col else "1D"
    # A single SQL expression takes one call to Spark; the Column API would take several per element.
    sums = ", ".join(f"sum(`{vector_col}`[{i}] * {factor})" for i in range(length))
    return F.expr(f"CAST(array({sums}) AS array<double>)")


def class_counts(label_col: str, labels: Sequence, weight: Column | int = 1) -> Column:
    """Return an array with the group's row count, or summed ``weight``, for each of ``labels``."""
    return F.array(
        *[
            F.zeroifnull(F.sum(F.when(F.col(label_col) == label, weight)))
            for label in labels
        ]
    )
