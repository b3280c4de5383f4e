"""Pack tokenised documents into training sequences without splitting any that fit in one (Ding et al., 2024).

The corpus is treated as one bin-packing problem, so sharding does not reduce packing efficiency. Spark counts pieces by
length, ``bins`` packs that histogram, and Spark then ranks the pieces within each length and joins them to their
assigned slots. The histogram has at most ``capacity`` rows regardless of corpus size.
"""

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.functions.draws import uniform
from tastetape.llm.bins import BinGroup, pack_histogram
from tastetape.llm.rows import pack_row, column, read_documents, unpack_row
from tastetape.llm.tokens import tokenize_into_pieces
from tastetape.llm.totals import with_exclusive_running_total
from tastetape.plans.bounds import create_local_dataframe
from tastetape.plans.workspace import materialize
from tastetape.registry import job

SEQUENCE_CAPACITY = 4096
EOS_TOKEN_ID = 1
TOKENIZER_NAME = "word_bpe_49k.json"

_SLOT_RANGES_SCHEMA = """
    length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, sequences bigint, first_offset bigint"""


def _iter_slot_ranges(plan: list[BinGroup]) -> Iterator[tuple[int, ...]]:
    """For each bin group and piece length, yield the range of piece ranks and their target sequences and offset."""
    next_rank, first_sequence = Counter(), 0
    for contents, num_bins in plan:
        offset = 0
        for length, pieces_per_bin in contents:
            yield length, next_rank[length], next_rank[
                length
            ] + pieces_per_bin * num_bins, first_sequence, num_bins, offset
            next_rank[length] += pieces_per_bin * num_bins
            offset += pieces_per_bin * length
        first_sequence += num_bins


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    keys: tuple[str, ...] = ("doc_id", "piece"),
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are assigned in a
    pseudorandom order derived from ``keys``, which may be null or duplicated. Duplicates go to different sequences when
    the plan has several with the same layout. Output columns overwrite input columns of the same name, empty input
    produces empty output, and an invalid length raises ``ValueError``.
    """
    piece_key = F.struct(*map(column, keys)).alias("name")
    rows = materialize(
        pieces.select(pack_row(pieces), piece_key, F.col("length").cast("bigint"))
    )
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in rows.groupBy(length_or_zero).count().collect():
        counts[length] = count
    if counts[0]:
        raise ValueError(
            f"{counts[0]} pieces do not have a length from 1 to {capacity}"
        )
    slot_ranges = create_local_dataframe(
        pieces.sparkSession,
        _iter_slot_ranges(pack_histogram(counts)),
        _SLOT_RANGES_SCHEMA,
    )

    ranked = with_exclusive_running_total(
        rows, "length", uniform("packing", "name"), ["name"], F.lit(1), "rank"
    )
    assigned = ranked.join(F.broadcast(slot_ranges), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    position_columns = {
        "sequence_id": F.expr("first_sequence + (rank - first_rank) % sequences"),
        "offset": F.expr("first_offset + (rank - first_rank) DIV sequences * length"),
    }
    return unpack_row(assigned.withColumns(position_columns), *position_columns)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and piece ``lengths`` for attention masks."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    ).alias("ids")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select("sequence_id", ids, F.col("pieces.length").alias("lengths"))
    )


def tokenize_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_CAPACITY,
) -> DataFrame:
    """Run ``tokenize_into_pieces`` and add an ``ids_crc32`` checksum. The default tokenizer is in ``$TOKENIZER_DIR``."""
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    return tokenize_into_pieces(
        docs, tokenizer_file, EOS_TOKEN_ID, capacity
    ).withColumn("ids_crc32", F.crc32("ids"))


@job
def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_CAPACITY,
) -> DataFrame:
    """Tokenise the documents and pack the pieces, aiming to minimise the number of training sequences."""
    return pack_pieces(
        tokenize_documents(
            read_documents(spark, data_dir), tokenizer_file, capacity
        ).drop("ids"),
        capacity,
    )
