"""Document fingerprints: bottom-k sketches of word shingles (Broder, 1997; Beyer et al., 2007).

A sketch is the sorted array of the ``size`` smallest distinct hashes of a set of shingles. Merging two sketches gives
exactly the sketch of the union. A sketch with fewer than ``size`` hashes contains its entire set, so its estimates
are exact. Everything is implemented with column expressions and DataFrame operations.

Null or blank text yields an empty sketch, and a null sketch is treated as empty. Two empty sets have a similarity
of 1, and the empty set is contained in every set.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.llm.expressions import bind, split_words
from tastetape.llm.rows import column, ensure_min_partitions, read_documents, unpack_row
from tastetape.operators.ranking import top_k_per_group
from tastetape.registry import job

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
SHINGLES_PER_PART = 4096


def _sketch_or_empty(sketch: Column | str) -> Column:
    return F.coalesce(sketch, F.array().cast("array<bigint>"))


def _bottom_k(hashes: Column, size: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def merge(left: Column | str, right: Column | str, size: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their sets."""
    return _bottom_k(F.concat(_sketch_or_empty(left), _sketch_or_empty(right)), size)


def sketch(
    text: Column | str,
    size: int = SKETCH_SIZE,
    words: int = SHINGLE_WORDS,
    part_shingles: int = SHINGLES_PER_PART,
) -> Column:
    """Build a sketch of a text's shingles of length ``words``. A shorter text forms a single shingle.

    Words are split on ASCII whitespace and are case-sensitive. Shingles are sketched in batches of ``part_shingles``
    and merged, which bounds the size of the arrays being sorted without changing the result.
    """
    if min(size, words, part_shingles) < 1:
        raise ValueError("size, words and part_shingles must be at least 1")

    def sketch_words(word_hashes: Column) -> Column:
        last_start = F.greatest(F.size(word_hashes) - words, F.lit(0))

        def merge_batch(acc: Column, batch_start: Column) -> Column:
            starts = F.sequence(
                batch_start, F.least(batch_start + (part_shingles - 1), last_start)
            )
            return merge(
                acc,
                F.transform(
                    starts, lambda i: F.xxhash64(F.slice(word_hashes, i + 1, words))
                ),
                size,
            )

        empty_sketch = F.array().cast("array<bigint>")
        merged = F.aggregate(
            F.sequence(F.lit(0), last_start, F.lit(part_shingles)),
            empty_sketch,
            merge_batch,
        )
        return F.when(F.size(word_hashes) > 0, merged).otherwise(empty_sketch)

    return bind(
        F.transform(split_words(text), lambda word: F.xxhash64(word)), sketch_words
    )


def _overlap_ratio(
    left: Column | str, right: Column | str, size: int, of_left: bool
) -> Column:
    """Divide the intersection size by the size of the left set (if ``of_left``) or of the union.

    Only hashes up to the threshold where both sketches are complete are counted.
    """
    left, right = _sketch_or_empty(left), _sketch_or_empty(right)

    def compute_ratio(threshold: Column) -> Column:
        sample = F.filter(
            left if of_left else F.array_union(left, right),
            lambda value: value <= threshold,
        )
        fallback = F.when(F.size(left) == 0, 1.0)
        return F.coalesce(
            F.try_divide(F.size(F.array_intersect(left, right)), F.size(sample)),
            fallback,
        )

    return bind(
        F.least(F.get(left, size - 1), F.get(right, size - 1), F.lit(2**63 - 1)),
        compute_ratio,
    )


def resemblance(
    left: Column | str, right: Column | str, size: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two sketched sets, from 0 to 1."""
    return _overlap_ratio(left, right, size, of_left=False)


def containment(
    part: Column | str, whole: Column | str, size: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the shingles in ``part`` that also appear in ``whole``.

    Returns null if ``whole`` is so much larger that no hash of ``part`` falls within the range of its sketch.
    """
    return _overlap_ratio(part, whole, size, of_left=True)


def distinct_shingles(hashes: Column | str, size: int = SKETCH_SIZE) -> Column:
    """Estimate the cardinality of a set from the fraction of the hash space that its sketch spans."""
    hashes = _sketch_or_empty(hashes)
    hash_space_fraction = F.get(hashes, size - 1) / 2.0**64 + 0.5
    return F.greatest(
        F.try_divide(F.lit(size - 1), hash_space_fraction),
        F.size(hashes).cast("double"),
    )


def to_hex(hashes: Column | str) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return F.array_join(
        F.transform(
            _sketch_or_empty(hashes), lambda value: F.lpad(F.hex(value), 16, "0")
        ),
        "",
    )


def merge_sketches_by_group(
    df: DataFrame, keys: Sequence[str], hashes: str = "sketch", size: int = SKETCH_SIZE
) -> DataFrame:
    """Return one row per group (for example, the pages of a site) with its ``keys`` and merged ``sketch``.

    Each task emits only its smallest hashes, so groups can be arbitrarily large. Null is a valid grouping key.
    """
    group_key = F.struct(*map(column, keys)).alias("row")
    distinct_hashes = df.select(
        group_key, F.explode_outer(column(hashes)).alias("value")
    ).distinct()
    smallest = top_k_per_group(
        distinct_hashes, ["row"], [F.col("value").asc_nulls_last()], size, "rank"
    )
    return unpack_row(
        smallest.groupBy("row").agg(
            F.sort_array(F.collect_list("value")).alias("sketch")
        ),
        "sketch",
    )


@job
def document_fingerprints(
    spark: SparkSession, data_dir: str, size: int = SKETCH_SIZE
) -> DataFrame:
    """Sketch each document for later comparison without its text, and estimate its distinct shingle count."""
    sketched = ensure_min_partitions(read_documents(spark, data_dir)).select(
        "doc_id", sketch("text", size).alias("sketch")
    )
    return sketched.withColumn("distinct_shingles", distinct_shingles("sketch", size))
