"""Document co-occurrence counts for word pairs: the Gram matrix of the document-term matrix.

A long document produces millions of pairs, so they are never exploded into rows. Tasks count them as packed integers
in bounded chunks, then shuffle the partial counts as arrays into blocks that are hash-partitioned by pair. This
prevents frequent words and long documents from skewing a block.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetape.functions.batches import as_lists, flatten_lists, list_lengths
from tastetape.operators.vocabulary import Vocabulary
from tastetape.plans.parallel import spread

# Sized so that a chunk fits in the CPU cache and a block fits in a task's memory.
PAIRS_PER_CHUNK = 2**17
CHUNKS_PER_BLOCK = 32
BLOCKS_PER_TASK = 16
_ID_BITS = 31


def _iter_pair_chunks(id_sets: pa.Array, piece_pairs: int) -> Iterator[np.ndarray]:
    """Yield all pairs within each sorted ID list as packed integers, in chunks of about ``piece_pairs``."""
    ids = flatten_lists(id_sets)
    lengths = list_lengths(id_sets)
    pairs_per_index = np.repeat(lengths.cumsum(), lengths) - np.arange(len(ids)) - 1
    # Sort by word ID to group occurrences of the same pair into the same chunk.
    sort_order = np.argsort(ids)
    split_points = np.searchsorted(
        pairs_per_index[sort_order].cumsum(),
        np.arange(piece_pairs, pairs_per_index.sum(), piece_pairs),
    )
    for left_indices in np.split(sort_order, split_points):
        counts = pairs_per_index[left_indices]
        right_indices = np.arange(counts.sum()) + np.repeat(
            left_indices + 1 - (counts.cumsum() - counts), counts
        )
        yield np.repeat(ids[left_indices] << _ID_BITS, counts) | ids[right_indices]


def _sum_block_counts(block: pa.Table) -> pa.Table:
    partial_counts = pa.table(
        {"pair": flatten_lists(block["pairs"]), "count": flatten_lists(block["counts"])}
    )
    sums = partial_counts.group_by("pair", use_threads=False).aggregate(
        [("count", "sum")]
    )
    id_a, id_b = np.divmod(sums["pair"].to_numpy(), 2**_ID_BITS)
    return pa.table({"id_a": id_a, "id_b": id_b, "shared": sums["count_sum"]})


def count_shared_documents(
    word_sets: DataFrame, vocabulary: Vocabulary, piece_pairs: int = PAIRS_PER_CHUNK
) -> DataFrame:
    """Count the ``shared`` documents of each co-occurring pair of word IDs, where ``id_a`` < ``id_b``.

    ``word_sets`` is a materialized table of each document's distinct ``words``. Out-of-vocabulary words are ignored.
    """
    if vocabulary.size > 2**_ID_BITS:
        raise OverflowError(f"pairs of {vocabulary.size} words do not fit into 64 bits")
    max_pairs = word_sets.agg(
        F.zeroifnull(F.sum(F.pow(F.size("words"), 2) / 2))
    ).first()[0]
    parallelism = word_sets.sparkSession.sparkContext.defaultParallelism
    # Use an odd block count so that a pair's block depends on both word IDs.
    num_blocks = max(math.ceil(max_pairs / piece_pairs / CHUNKS_PER_BLOCK), 1) | 1
    num_partitions = max(min(num_blocks, parallelism), num_blocks // BLOCKS_PER_TASK)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _iter_pair_chunks(batch["ids"], piece_pairs):
                pairs, counts = np.unique(chunk, return_counts=True)
                order = np.argsort(pairs % num_blocks)
                block_ids, sizes = np.unique(pairs % num_blocks, return_counts=True)
                columns = [
                    block_ids,
                    as_lists(pairs[order], sizes),
                    as_lists(counts[order].astype(np.int32), sizes),
                ]
                yield pa.record_batch(columns, names=["block", "pairs", "counts"])

    return (
        vocabulary.encode(spread(word_sets))
        .select(F.sort_array("word_ids").alias("ids"))
        .mapInArrow(count_pairs, "block bigint, pairs array<bigint>, counts array<int>")
        .repartition(num_partitions, "block")
        .groupBy("block")
        .applyInArrow(_sum_block_counts, "id_a bigint, id_b bigint, shared bigint")
    )
