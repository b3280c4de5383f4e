"""Exact verification of Jaccard join candidates, without enumerating all pairs within a large cluster.

A ``label`` is a struct of a set's ``centrality`` and ``node``. Sets that share a label are known to be connected. A
set's probes find all of its matches, so only the lower-labelled set of a pair needs to probe. As a result, members of
a large near-duplicate cluster, which share the highest label, are compared only with the cluster centre.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastetape.functions.batches import flatten_lists, list_lengths
from tastetape.llm.bloom import BloomFilter
from tastetape.llm.pigeonhole import Threshold
from tastetape.plans.parallel import repartition_fixed
from tastetape.plans.workspace import materialize, release

TILE_TOKENS = 2**16


def _node_label() -> Column:
    return F.struct("centrality", "node")


def assign_unique_labels(probes: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the ``size`` and a unique ``label`` for every ``node`` that has candidates."""
    labels = probes.select("node", _node_label().alias("label")).distinct()
    return materialize(labels.join(sets, "node").select("node", "size", "label"))


def assign_centre_labels(
    probes: DataFrame, sets: DataFrame, threshold: Threshold
) -> DataFrame:
    """Like ``assign_unique_labels``, but a set similar to the most central set in its posting lists takes that label."""
    centres = materialize(
        probes.groupBy("list").agg(F.max(_node_label()).alias("centre"))
    )
    node_centres = (
        probes.join(centres, "list")
        .groupBy("node", "centrality")
        .agg(F.max("centre").alias("centre"))
    )
    centre_sets = sets.select(
        F.col("node").alias("centre_node"), F.col("shingles").alias("others")
    )
    pairs = node_centres.join(sets, "node").join(
        centre_sets, F.col("centre.node") == F.col("centre_node")
    )
    overlap = F.size(F.array_intersect("shingles", "others")).cast("bigint")
    label = F.when(
        threshold.is_met(overlap, F.col("size"), F.size("others")), F.col("centre")
    ).otherwise(_node_label())
    labels = materialize(pairs.select("node", "size", label.alias("label")))
    release(centres)
    return labels


def _find_cross_label_lookups(
    probes: DataFrame, index: DataFrame, labels: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the lookups that match an index entry with a higher label, and those matching entries."""
    postings = BloomFilter(probes.select("list")).possible(
        index.select("list", "node"), F.col("list")
    )
    postings = materialize(postings.join(labels, "node"))
    list_stats = materialize(
        postings.groupBy("list").agg(
            F.max("label").alias("top"), F.sum("size").alias("tokens")
        )
    )
    lookups = materialize(
        probes.join(labels, "node").join(list_stats, "list").filter("label < top")
    )
    min_labels = materialize(
        lookups.groupBy("list", "tokens").agg(F.min("label").alias("floor"))
    )
    matched_postings = materialize(
        postings.join(min_labels, "list").filter("label > floor").drop("floor")
    )
    release(postings, list_stats, min_labels)
    return lookups, matched_postings


def _assign_tiles(
    lookups: DataFrame, matched_postings: DataFrame, tile_tokens: int
) -> DataFrame:
    """Assign sets to tiles of about ``tile_tokens`` tokens per side, so that every candidate pair shares a tile.

    Each build-side (indexed) set belongs to one ``block``, a hash bucket of its largest posting list. Each probe-side
    set is sent once to every block that holds entries of its lists. A block's probe side is split by size into batches
    (the ``turn`` column), and its build side is replicated to every batch.
    """

    def count_buckets(tokens: Column) -> Column:
        return F.ceil(tokens / tile_tokens)

    node_lists = matched_postings.groupBy("node", "label").agg(
        F.max(F.struct("tokens", "list")).alias("home"),
        F.collect_list("list").alias("lists"),
    )
    block = F.xxhash64(
        "home.list", F.pmod(F.xxhash64("node"), count_buckets(F.col("home.tokens")))
    )
    build_side = materialize(
        node_lists.select("node", "label", "lists", block.alias("block"))
    )
    list_blocks = materialize(
        build_side.select(F.explode("lists").alias("list"), "block").distinct()
    )
    probe_blocks = (
        lookups.join(list_blocks, "list")
        .groupBy("node", "label", "size")
        .agg(F.collect_set("block").alias("blocks"))
    )
    probe_side = materialize(
        probe_blocks.select("node", "label", "size", F.explode("blocks").alias("block"))
    )
    batch_counts = materialize(
        probe_side.groupBy("block").agg(
            F.least(count_buckets(F.sum("size")), F.count("*")).alias("turns")
        )
    )
    release(list_blocks)

    def assign_batches(df: DataFrame, batch_id: Column, is_probe: bool) -> DataFrame:
        probe_flag = F.lit(is_probe).alias("is_visitor")
        return df.join(batch_counts, "block").select(
            "block", batch_id.alias("turn"), "node", "label", probe_flag
        )

    hashed_batch_id = F.pmod(F.xxhash64("block", "node"), F.col("turns"))
    all_batch_ids = F.explode(F.sequence(F.lit(0), F.col("turns") - 1))
    return assign_batches(probe_side, hashed_batch_id, True).union(
        assign_batches(build_side, all_batch_ids, False)
    )


def find_links_between_labels(
    probes: DataFrame,
    index: DataFrame,
    labels: DataFrame,
    sets: DataFrame,
    threshold: Threshold,
    keep_all_links: bool,
    tile_tokens: int = TILE_TOKENS,
) -> DataFrame:
    """Find similar sets with different labels, returning their labels' nodes ``a``, ``b`` and the sets' ``similarity``.

    Unless ``keep_all_links`` is true, each tile returns only enough pairs to preserve connectivity between labels, at
    most one per set in the tile.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        is_probe = tile["is_visitor"].to_numpy()
        probe_side = tile.filter(is_probe)
        build_side = tile.filter(~is_probe)
        sizes = list_lengths(build_side["shingles"])
        build_labels = build_side["label"].to_numpy()
        vocab, vocab_idx = np.unique(
            flatten_lists(build_side["shingles"]), return_inverse=True
        )
        offsets = np.cumsum(sizes) - sizes
        components = build_labels.copy()
        links = []
        for label, shingles in zip(
            probe_side["label"].to_pylist(), probe_side["shingles"]
        ):
            tokens = shingles.values.to_numpy()
            positions = np.minimum(np.searchsorted(vocab, tokens), len(vocab) - 1)
            in_probe_set = np.zeros(len(vocab), np.int32)
            in_probe_set[positions[vocab[positions] == tokens]] = 1
            overlap = np.add.reduceat(in_probe_set[vocab_idx], offsets).astype(np.int64)
            matches = np.flatnonzero(
                threshold.is_met(overlap, sizes, len(tokens)) & (build_labels != label)
            )
            if len(matches) and not keep_all_links:
                matched_components, first_idx = np.unique(
                    components[matches], return_index=True
                )
                components[np.isin(components, matched_components)] = (
                    matched_components[0]
                )
                matches = matches[first_idx]
            similarities = overlap[matches] / (
                sizes[matches] + len(tokens) - overlap[matches]
            )
            links += [
                (label, *link)
                for link in zip(build_labels[matches].tolist(), similarities.tolist())
            ]
        link_type = pa.struct(
            {"a": pa.int64(), "b": pa.int64(), "similarity": pa.float64()}
        )
        return pa.Table.from_struct_array(pa.array(links, link_type))

    lookups, matched_postings = _find_cross_label_lookups(probes, index, labels)
    tiles = _assign_tiles(lookups, matched_postings, tile_tokens).join(sets, "node")
    release(lookups, matched_postings)
    tiles = tiles.select(
        "block", "turn", "is_visitor", F.col("label.node").alias("label"), "shingles"
    )
    tiles = repartition_fixed(tiles, "block", "turn").groupBy("block", "turn")
    return tiles.applyInArrow(verify_tile, "a bigint, b bigint, similarity double")
