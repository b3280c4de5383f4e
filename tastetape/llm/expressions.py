"""Helpers for column expressions that process full texts and must scale linearly with text length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastetape.llm.rows import text_or_empty


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` references it repeatedly."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    # Splitting on a single literal character avoids the regex engine, and the other separators are rare.
    return F.array_remove(
        F.split(F.regexp_replace(text_or_empty(text), r"[\x09-\x0D]", " "), " "), ""
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array in O(log n) passes (Hillis and Steele, 1986)."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(x, acc[i - stride])),
        )

    def scan(initial: Column) -> Column:
        exponents = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(initial), F.lit(1))).cast("int")
        )
        return F.aggregate(exponents, initial, scan_step)

    return bind(values.cast("array<bigint>"), scan)
