"""Generate candidates for an exact Jaccard join by partitioning the token universe (Deng, Li, Wen and Feng, 2015).

Two similar sets differ in at most ``H`` tokens. Tokens are hash-partitioned into segments, whose number depends on the
size band of the larger set. Each set allocates ``H + 1`` probe units across its segments: the first unit in a segment
finds sets with an identical subset, and the second finds those whose subset differs by one token. A set that no probe
finds differs in at least ``H + 1`` tokens, so no allocation can miss a match. Units are allocated to the shortest
posting lists, which avoids subsets made common by boilerplate.
"""

import dataclasses
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastetape.functions.batches import as_lists, flatten_lists
from tastetape.llm.bloom import BloomFilter
from tastetape.llm.buffers import limit_arrow_batch_size, splitmix64
from tastetape.llm.shingles import set_digest, shingle_sets
from tastetape.plans.workspace import materialize, release

# Minimum ratio of segments to probe units. The extra segments let a set skip its most frequent subsets.
SLACK = Fraction(6, 5)
BUFFER_ENTRIES = 2**19
SHARDS_PER_SPLIT = 8

_BAND_BITS = 6
_MULTIPLE_OWNERS = -1
_INDEX_ENTRY_SCHEMA = "list bigint, node bigint, segments int, segment int, units int"


@dataclasses.dataclass(frozen=True)
class Threshold:
    """A minimum Jaccard similarity of ``shared / whole``, with derived bounds computed in exact arithmetic."""

    shared: int
    whole: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    def is_met(self, overlap, size, other_size):
        """Check whether two sets sharing ``overlap`` tokens meet the threshold. Accepts scalars, arrays or columns."""
        return overlap * self.whole >= (size + other_size - overlap) * self.shared

    def _units(self, size: int, other_size: int) -> int:
        return (self.whole - self.shared) * (size + other_size) // (
            self.whole + self.shared
        ) + 1

    def _band(self, size: int) -> int:
        min_segments = -(
            -self._units(size, size) * SLACK.numerator // SLACK.denominator
        )
        return (min_segments - 1).bit_length()

    def bands(self, size: int) -> Iterator[tuple[int, int]]:
        """Yield ``(band, probe units)`` for a set and its possible larger matches. Band ``b`` has ``2^b`` segments."""
        max_size = size * self.whole // self.shared
        for band in range(self._band(size), self._band(max_size) + 1):
            yield band, min(
                self._units(size, max_size),
                2**band * SLACK.denominator // SLACK.numerator,
            )


def _compute_subset_keys(
    tokens: np.ndarray, band: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's segment and each segment's subset key. Keys are additive: subtract a token to delete it."""
    segments = (tokens >> (64 - band)).view(np.int64)
    keys = splitmix64(np.arange(2**band, 2 ** (band + 1), dtype=np.uint64))
    np.add.at(keys, segments, tokens)
    return segments, keys


def _shard_subset_keys(
    keys_by_owner: dict[int, tuple[np.ndarray, int]], num_shards: int
) -> pa.RecordBatch:
    """Partition a buffer's distinct keys by shard, and emit each owner's partial balance under a negative shard id.

    A balance is the owner's number of shared subsets minus the minimum number required for a match.
    """
    owners = np.array(list(keys_by_owner))
    key_arrays, min_shared = zip(*keys_by_owner.values())
    keys = np.concatenate(key_arrays)
    order = np.argsort(keys)
    keys = keys[order]
    owner_indices = np.repeat(
        np.arange(len(owners)), [len(array) for array in key_arrays]
    )[order]
    is_first = np.concatenate([[True], keys[1:] != keys[:-1]])
    is_shared = ~(is_first & np.roll(is_first, -1))
    balances = np.bincount(owner_indices[is_shared], minlength=len(owners)) - min_shared
    distinct_keys = keys[is_first]
    key_owners = np.where(is_shared, _MULTIPLE_OWNERS, owners[owner_indices])[is_first]
    shard_ids, lengths = np.unique(
        ((distinct_keys >> 32) * num_shards >> 32).view(np.int64), return_counts=True
    )
    lengths = np.append(lengths, len(owners))
    values = np.concatenate([distinct_keys.astype(np.int32), balances.astype(np.int32)])
    return pa.record_batch(
        {
            "shard": np.append(shard_ids, -1 - (owners[0] >> _BAND_BITS) % num_shards),
            "values": as_lists(values, lengths),
            "owners": as_lists(np.concatenate([key_owners, owners]), lengths),
        }
    )


def _count_shared_subsets(shard: pa.Table) -> pa.Table:
    """Return one shard's contribution to the balances, adding one for each subset an owner shares with another."""
    values = flatten_lists(shard["values"])
    owners = flatten_lists(shard["owners"])
    if shard["shard"][0].as_py() >= 0:
        order = np.argsort(values)
        values, owners = values[order], owners[order]
        is_same_key = values[1:] == values[:-1]
        run_ids = np.concatenate([[0], np.cumsum(~is_same_key)])
        is_shared = np.zeros(run_ids[-1] + 1, bool)
        is_shared[run_ids[1:][is_same_key & (owners[1:] != owners[:-1])]] = True
        owners, values = np.unique(
            owners[is_shared[run_ids] & (owners != _MULTIPLE_OWNERS)],
            return_counts=True,
        )
    return pa.table({"owner": owners, "balance": values.astype(np.int64)})


def find_sets_with_candidates(
    texts: DataFrame, words: int, threshold: Threshold
) -> DataFrame:
    """Return the ``high`` digest of each shingle set in the single-column ``texts`` that shares enough subsets to match.

    Most sets have enough unique subsets to rule out a match. This prefilter needs twelve bytes per segment and no
    one-deletion neighbourhood. Each shard holds a fixed fraction of one input partition's output volume, and frequent
    subsets are emitted once per buffer. Keys are truncated before the shuffle, which can only add false positives.
    """
    num_shards = SHARDS_PER_SPLIT * max(1, texts.rdd.getNumPartitions())

    def shard_subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_entries = {}, 0
        for tokens in (
            shingles
            for batch in batches
            for shingles in shingle_sets(batch[0], words)
            if len(shingles)
        ):
            high, _ = set_digest(tokens)
            for band, units in threshold.bands(len(tokens)):
                buffer[high << _BAND_BITS | band] = (
                    _compute_subset_keys(tokens, band)[1],
                    2**band - units + 1,
                )
                num_entries += 2**band
            if num_entries >= BUFFER_ENTRIES:
                yield _shard_subset_keys(buffer, num_shards)
                buffer, num_entries = {}, 0
        if buffer:
            yield _shard_subset_keys(buffer, num_shards)

    limit_arrow_batch_size(texts.sparkSession)
    sharded = texts.mapInArrow(
        shard_subsets, "shard bigint, values array<int>, owners array<bigint>"
    )
    balances = sharded.groupBy("shard").applyInArrow(
        _count_shared_subsets, "owner bigint, balance bigint"
    )
    candidates = (
        balances.groupBy("owner")
        .agg(F.sum("balance").alias("balance"))
        .filter("balance >= 0")
    )
    return materialize(
        candidates.select(F.shiftright("owner", _BAND_BITS).alias("high"))
    )


def _entries(sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Return an index entry for each subset of a set and for each of its one-deletion neighbours.

    Indexing the neighbours allows two probe units per segment, halving the number of segments needed. A full subset has
    an even ``list`` id; sets that produce the same subset by deleting a token use the next, odd id.
    """

    def enumerate_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_entries = [], 0
        for node, shingles in (
            pair
            for batch in batches
            for pair in zip(batch["node"].to_pylist(), batch["shingles"])
        ):
            tokens = shingles.values.to_numpy().view(np.uint64)
            for band, units in threshold.bands(len(tokens)):
                segments, keys = _compute_subset_keys(tokens, band - 1)
                list_ids = np.concatenate(
                    [keys << 1, (keys[segments] - tokens) << 1 | 1]
                ).view(np.int64)
                columns = {
                    "list": list_ids,
                    "node": np.full(len(list_ids), node),
                    "segments": np.full(len(list_ids), len(keys), np.int32),
                    "segment": np.concatenate([np.arange(len(keys)), segments]).astype(
                        np.int32
                    ),
                    "units": np.full(len(list_ids), units, np.int32),
                }
                buffer.append(pa.record_batch(columns))
                num_entries += len(list_ids)
            if num_entries >= BUFFER_ENTRIES:
                yield pa.concat_batches(buffer)
                buffer, num_entries = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    return sets.select("node", "shingles").mapInArrow(
        enumerate_entries, _INDEX_ENTRY_SCHEMA
    )


def _is_full_subset() -> Column:
    return F.col("list").bitwiseAND(1) == 0


def build_index(sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Build an inverted index of the entries that match another set, with ``wholes`` and ``deletions`` counts."""
    entries = _entries(sets, threshold).withColumn("subset", F.shiftright("list", 1))
    counts = entries.groupBy("subset").agg(
        F.count_if(_is_full_subset()).alias("wholes"),
        F.count_if(~_is_full_subset()).alias("deletions"),
    )
    counts = materialize(counts.filter("wholes > 0 AND wholes + deletions > 1"))
    candidates = BloomFilter(counts.select("subset")).possible(entries, F.col("subset"))
    index = materialize(candidates.join(counts, "subset").drop("subset"))
    release(counts)
    return index


def _select_cheapest_lists(entries: dict[str, np.ndarray]) -> tuple[np.ndarray, float]:
    """Return the posting lists to probe for one set and band, and the mean number of other sets sharing a subset."""
    list_ids = entries["list"]
    segment_ids = entries["segment"]
    num_segments = entries["segments"][0]
    is_full = list_ids & 1 == 0
    exact_reads = np.where(is_full, entries["wholes"] - 1, 0)
    near_reads = np.where(is_full, entries["deletions"], entries["wholes"])
    exact_cost, near_cost = (
        np.bincount(segment_ids, reads, num_segments)
        for reads in (exact_reads, near_reads)
    )
    # The second unit (near match) requires the first (exact match), so if it is cheaper, both use their mean cost.
    costs = np.column_stack(
        [
            np.minimum(exact_cost, (exact_cost + near_cost) / 2),
            np.maximum(near_cost, (exact_cost + near_cost) / 2),
        ]
    )
    is_selected = np.zeros(costs.shape, bool)
    is_selected.flat[
        np.argsort(costs, axis=None, kind="stable")[: entries["units"][0]]
    ] = True
    exact_mask = is_selected[segment_ids, 0] & (exact_reads > 0)
    near_mask = is_selected[segment_ids, 1] & (near_reads > 0)
    return (
        np.concatenate([list_ids[exact_mask], list_ids[near_mask] ^ 1]),
        exact_cost.mean(),
    )


def _allocate_node_probes(own: pa.Table) -> pa.Table:
    entries = {name: own[name].to_numpy() for name in own.column_names}
    band_masks = (
        entries["segments"] == num_segments
        for num_segments in np.unique(entries["segments"])
    )
    list_ids, centralities = zip(
        *(
            _select_cheapest_lists(
                {name: values[mask] for name, values in entries.items()}
            )
            for mask in band_masks
        )
    )
    list_ids = np.concatenate(list_ids)
    node = np.full(len(list_ids), entries["node"][0])
    centrality = np.full(len(list_ids), max(centralities))
    return pa.table({"node": node, "centrality": centrality, "list": list_ids})


def allocate_probes(index: DataFrame) -> DataFrame:
    """Return the posting lists each ``node`` probes and its ``centrality``, the mean number of sets sharing a subset.

    The cost of a probe unit is the total length of the lists it reads. Each set allocates its ``units`` cheapest first.
    """
    return materialize(
        index.groupBy("node").applyInArrow(
            _allocate_node_probes, "node bigint, centrality double, list bigint"
        )
    )
