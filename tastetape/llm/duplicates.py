"""Exact deduplication using composable polynomial fingerprints, verified by byte comparison.

The fingerprint of the bytes ``b0 b1 ...`` is ``b0 + b1 x + b2 x^2 + ...`` modulo a prime. A chunk at offset ``n``
therefore contributes its own hash times ``x^n``, so the chunks of a large document can be hashed in parallel and
summed in any order. Only documents that share a length and a fingerprint are read again, and those are compared
chunk by chunk. No other text is shuffled.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.llm.bloom import BloomFilter
from tastetape.llm.buffers import text_udf
from tastetape.llm.expressions import bind
from tastetape.llm.joins import skew_join_summary
from tastetape.llm.rows import (
    pack_row,
    column,
    identity,
    read_documents,
    text_or_empty,
    unpack_row,
)
from tastetape.llm.survivors import keep_group_representatives
from tastetape.plans.workspace import materialize, release
from tastetape.registry import job

MODULUS = 2**61 - 1
BASE = 1_000_000_000_000_000_003
CHUNK_BYTES = 2**16
# Powers are split into 31-bit limbs. A limb times a byte, summed over a chunk, must fit in 63 bits.
MAX_CHUNK_BYTES = 2**24

EXACT_DUPLICATES_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM folded
WINDOW equal AS (PARTITION BY text)
"""


def shifted_hash(chunk: Column, offset: Column, ignore_case: bool, base: int) -> Column:
    """Return the contribution of the byte chunk at ``offset`` to its document's fingerprint."""

    @text_udf("bigint")
    def hash_chunks(chunks: pa.Array, offsets: pa.Array) -> pa.Array:
        powers, power_limbs, hashes = [1], np.zeros((2, 0), np.int64), []
        for scalar, start in zip(chunks, offsets.to_pylist()):
            data = scalar.as_py().lower() if ignore_case else scalar.as_py()
            while power_limbs.shape[1] < len(data):
                step = pow(base, len(powers), MODULUS)
                powers += [power * step % MODULUS for power in powers]
                power_limbs = np.stack(np.divmod(np.array(powers), 2**31))
            high, low = (
                power_limbs[:, : len(data)] @ np.frombuffer(data, np.uint8)
            ).tolist()
            hashes.append(((high << 31) + low) * pow(base, start, MODULUS) % MODULUS)
        return pa.array(hashes, pa.int64())

    return hash_chunks(chunk, offset)


def _ascii_lower(data: Column) -> Column:
    @text_udf("binary")
    def lower(chunks: pa.Array) -> pa.Array:
        return pa.array((chunk.as_py().lower() for chunk in chunks), pa.binary())

    return lower(data)


def _explode_chunks(data: Column, chunk_bytes: int) -> Column:
    """Explode binary data into ``(offset, chunk)`` rows. Empty input yields one empty chunk."""

    def split_chunks(content: Column) -> Column:
        offsets = F.sequence(
            F.lit(0), F.greatest(F.length(content) - 1, F.lit(0)), F.lit(chunk_bytes)
        )
        return F.transform(
            offsets,
            lambda i: F.struct(
                i.alias("offset"),
                F.substring(content, i + 1, chunk_bytes).alias("chunk"),
            ),
        )

    return F.inline(bind(data, split_chunks))


def _with_fingerprints(
    docs: DataFrame, key: str, text: str, ignore_case: bool, chunk_bytes: int, base: int
) -> DataFrame:
    """Compute each row's ``fingerprint``, hashing the first chunk map-side and the rest after a repartition."""
    data = text_or_empty(text).cast("binary")
    rows = materialize(
        docs.select(
            pack_row(docs, text),
            identity(key, text),
            F.length(data).alias("length"),
            shifted_hash(
                F.substring(data, 1, chunk_bytes), F.lit(0), ignore_case, base
            ).alias("head"),
            F.substr(data, F.lit(chunk_bytes + 1)).alias("rest"),
        ).withColumn("place", F.monotonically_increasing_id())
    )
    has_tail = F.col("length") > chunk_bytes
    tail_chunks = (
        rows.filter(has_tail)
        .select("place", _explode_chunks(F.col("rest"), chunk_bytes))
        .repartition("place", "offset")
    )
    chunk_hash = shifted_hash(
        F.col("chunk"), F.col("offset") + chunk_bytes, ignore_case, base
    ).cast("decimal(28, 0)")
    tail_hashes = materialize(
        tail_chunks.select("place", chunk_hash.alias("tail"))
        .groupBy("place")
        .agg(F.sum("tail").alias("tail"))
    )
    combined = (
        rows.filter(has_tail)
        .join(tail_hashes, "place")
        .unionByName(rows.filter(~has_tail), allowMissingColumns=True)
    )
    doc_hash = ((F.zeroifnull("tail") + F.col("head")) % MODULUS).cast("bigint")
    return combined.select(
        "row",
        "identity",
        "place",
        F.struct("length", doc_hash.alias("hash")).alias("fingerprint"),
    )


def _with_duplicate_groups(rows: DataFrame) -> DataFrame:
    """Add the group ``size`` and representative (``winner``) to rows that share a ``fingerprint``."""
    representative = F.max(F.struct("identity", "place")).alias("winner")
    groups = materialize(
        rows.groupBy("fingerprint")
        .agg(F.count("*").alias("size"), representative)
        .filter("size > 1")
    )
    return skew_join_summary(rows, groups, "fingerprint", "size")


def _resolve_hash_collisions(chunks: DataFrame) -> DataFrame | None:
    """Return the chunk variants that distinguish documents with colliding fingerprints, or None if none collide.

    Partial aggregation deduplicates chunks map-side, so a large group of duplicates shuffles only one chunk per task
    and offset. Where an offset has several distinct chunks, each document is identified by the variants it contains.
    """
    offset_keys = ["fingerprint", "offset"]
    variant_keys = ["fingerprint", "offset", "chunk"]
    conflicts = materialize(
        chunks.select(*variant_keys)
        .distinct()
        .groupBy(*offset_keys)
        .count()
        .filter("count > 1")
    )
    if conflicts.isEmpty():
        return None
    conflicting_chunks = materialize(chunks.join(conflicts, offset_keys, "left_semi"))
    variant_ids = materialize(
        conflicting_chunks.groupBy(*variant_keys).agg(
            F.min("identity").alias("witness")
        )
    )
    variants = F.sort_array(F.collect_set(F.struct("offset", "witness"))).alias(
        "readings"
    )
    doc_variants = materialize(
        conflicting_chunks.join(variant_ids, variant_keys)
        .groupBy("identity")
        .agg(variants)
    )
    release(conflicts, conflicting_chunks, variant_ids)
    return doc_variants


def _resolve_duplicates(
    docs: DataFrame, key: str, text: str, ignore_case: bool, chunk_bytes: int, base: int
) -> DataFrame:
    if not 0 < chunk_bytes <= MAX_CHUNK_BYTES:
        raise ValueError(f"chunk_bytes must be from 1 to {MAX_CHUNK_BYTES}")
    rows = _with_fingerprints(docs, key, text, ignore_case, chunk_bytes, base)
    grouped = _with_duplicate_groups(rows)
    candidates = materialize(
        grouped.filter("size > 1").select("identity", "fingerprint").distinct()
    )

    texts = docs.select(
        identity(key, text), text_or_empty(text).cast("binary").alias("data")
    )
    texts = (
        BloomFilter(candidates.select("identity"))
        .possible(texts, F.col("identity"))
        .join(candidates, "identity")
    )
    chunks = texts.select(
        "identity", "fingerprint", _explode_chunks(F.col("data"), chunk_bytes)
    )
    doc_variants = _resolve_hash_collisions(
        chunks.withColumn("chunk", _ascii_lower(F.col("chunk")))
        if ignore_case
        else chunks
    )
    release(candidates)
    if doc_variants is not None:
        disambiguated = rows.join(doc_variants, "identity", "left")
        grouped = _with_duplicate_groups(
            disambiguated.withColumn("fingerprint", F.struct("fingerprint", "readings"))
        )

    representative = F.coalesce("winner", F.struct("identity", "place"))
    return grouped.select(
        "row",
        "identity",
        representative["identity"]["id"].alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (representative["place"] == F.col("place")).alias("kept"),
    )


def mark_exact_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    ignore_case: bool = True,
    chunk_bytes: int = CHUNK_BYTES,
    base: int = BASE,
) -> DataFrame:
    """Group rows with identical text and mark the row with the largest id in each group as kept.

    Returns every row without its text, plus ``keep_id``, ``group_size`` and ``kept``, which overwrite input columns
    of the same name. Empty input yields empty output. The result does not depend on ``chunk_bytes`` or ``base``.

    ``ignore_case`` applies to A-Z only. Null text is treated as empty, and a null id sorts lowest. Duplicate rows are
    counted individually, and exactly one row per group is kept even if several share the largest id.
    """
    return unpack_row(
        _resolve_duplicates(docs, key, text, ignore_case, chunk_bytes, base),
        "keep_id",
        "group_size",
        "kept",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    ignore_case: bool = True,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` marks as kept, with all columns unchanged."""
    marked = _resolve_duplicates(
        docs.select(column(key), column(text)),
        key,
        text,
        ignore_case,
        chunk_bytes,
        BASE,
    )
    return keep_group_representatives(docs, key, text, marked.filter("group_size > 1"))


def _case_folded_sha256(text: str) -> Column:
    @text_udf("string")
    def digest(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashlib.sha256(data.as_py().lower()).hexdigest() for data in texts],
            pa.string(),
        )

    return digest(text_or_empty(text).cast("binary"))


@job
def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and mark the largest id in each group as kept."""
    docs = read_documents(spark, data_dir).withColumn(
        "text_sha256", _case_folded_sha256("text")
    )
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )
