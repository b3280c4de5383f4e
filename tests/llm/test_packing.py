import functools
import itertools
import math
import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tastetape.llm import packing
from tastetape.llm.bins import (
    BinGroup,
    best_fit_decreasing,
    pack_histogram,
    reduce_by_dominance,
)
from tastetape.llm.tokens import Encoder
from tests.llm.corpus import documents, generate_random_text, with_conflicting_columns
from tests.support import group_rows, collect_rows, read_table_rows


def get_tokenizer_path(name: str = packing.TOKENIZER_NAME) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(
    texts: list[str | None], name: str = packing.TOKENIZER_NAME
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def listed(plan: list[BinGroup]) -> list[list[int]]:
    return [
        [size for size, per_bin in contents for _ in range(per_bin)]
        for contents, num_bins in plan
        for _ in range(num_bins)
    ]


@functools.cache
def fewest_bins(
    items: tuple[int, ...], capacity: int, rooms: tuple[int, ...] = ()
) -> int:
    if not items:
        return len(rooms)
    placements = [
        (*rooms[:i], free - items[-1], *rooms[i + 1 :])
        for i, free in enumerate((*rooms, capacity))
    ]
    return min(
        fewest_bins(items[:-1], capacity, tuple(sorted(residuals)))
        for residuals in placements
        if min(residuals) >= 0
    )


def assert_contiguous_packing(rows: list[dict], capacity: int) -> int:
    sequences = group_rows(rows, "sequence_id")
    for pieces in sequences.values():
        offsets, lengths = zip(
            *sorted((row["offset"], row["length"]) for row in pieces)
        )
        assert (
            list(offsets) == [0, *itertools.accumulate(lengths)][:-1]
            and sum(lengths) <= capacity
        )
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, items_per_bin = random.Random(21), Counter()
    for _ in range(1_500):
        items = sorted(
            rng.choices(
                range(rng.randint(1, 9), rng.randint(12, 31)), k=rng.randint(1, 9)
            )
        )
        fixed_groups, counts = reduce_by_dominance(np.bincount(items, minlength=31))
        bins, remaining = (
            listed(fixed_groups),
            np.repeat(np.arange(31), counts).tolist(),
        )
        assert sorted(itertools.chain(remaining, *bins)) == items and all(
            sum(contents) <= 30 for contents in bins
        )
        assert len(bins) + fewest_bins(tuple(remaining), 30) == fewest_bins(
            tuple(items), 30
        )
        items_per_bin.update(map(len, bins))
    assert items_per_bin.keys() == {1, 2, 3}


def test_histogram_packing_matches_per_item_best_fit_decreasing():
    rng = random.Random(22)
    for _ in range(200):
        items, loads = (
            rng.choices(rng.sample(range(1, 51), 8), k=rng.randint(0, 150)),
            [],
        )
        for item in sorted(items, reverse=True):
            best_fit_load = max(
                (load for load in loads if load + item <= 50), default=0
            )
            if best_fit_load:
                loads.remove(best_fit_load)
            loads.append(best_fit_load + item)
        bins = listed(
            best_fit_decreasing(np.bincount(np.array(items, int), minlength=51))
        )
        assert sorted(map(sum, bins)) == sorted(loads) and sorted(
            itertools.chain(*bins)
        ) == sorted(items)


def test_packing_plan_stays_small_for_trillions_of_pieces():
    counts = np.random.default_rng(23).integers(10**10, size=1_025) * (
        np.arange(1_025) > 0
    )
    plan = pack_histogram(counts)
    packed_counts = Counter()
    for contents, num_bins in plan:
        for length, per_bin in contents:
            packed_counts[length] += per_bin * num_bins
    assert [
        packed_counts[length] for length in range(1_025)
    ] == counts.tolist() and len(plan) < 3 * 1_024


@pytest.mark.parametrize("name", [packing.TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_encoder_with_word_cache_matches_reference_tokenizer(name):
    rng = random.Random(24)
    fragments = [
        *"  \t\n\x0b\x1c\u00a0\u2028\u0301\0'sΣİé1.🙂語",
        "<|endoftext|>",
        "'ll",
        "The",
        "word",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(2_000)
    ]
    encoder = Encoder(
        get_tokenizer_path(name).read_text(encoding="utf-8"), remembered_words=300
    )
    actual = []
    for batch in itertools.batched(texts, 100):
        token_ids, lengths = encoder.encode(pa.array(batch))
        actual += [
            doc_tokens.tolist()
            for doc_tokens in np.split(token_ids, np.cumsum(lengths)[:-1])
        ]
    assert actual == reference_token_ids(texts, name)


def test_packed_pieces_splits_only_long_documents_with_minimal_padding(spark, data_dir):
    docs = read_table_rows(data_dir, "documents")
    rows = collect_rows(packing.packed_pieces(spark, data_dir))
    expected = [
        (
            doc["doc_id"],
            piece_index,
            piece_index * 4_096,
            len(tokens),
            zlib.crc32(np.array(tokens, "<u4")),
        )
        for doc, token_ids in zip(
            docs, reference_token_ids([doc["text"] for doc in docs])
        )
        for piece_index, tokens in enumerate(itertools.batched([*token_ids, 1], 4_096))
    ]
    assert sorted(tuple(row.values())[:5] for row in rows) == sorted(expected) and len(
        rows
    ) > len(docs)
    assert assert_contiguous_packing(rows, 4_096) <= math.ceil(
        1.005 * sum(row["length"] for row in rows) / 4_096
    )


def test_edge_case_rows_round_trip_through_assembled_sequences(spark, like_a_cluster):
    rng = random.Random(25)
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, generate_random_text(rng, 20_000)),
        *[(4, "a repeated row")] * 500,
    ]
    rows += [
        (doc_id, generate_random_text(rng, rng.randint(1, 25)))
        for doc_id in range(10, 200)
    ]
    pieces_df = packing.tokenize_documents(
        with_conflicting_columns(documents(spark, rows)), capacity=64
    )
    packed_df = packing.pack_pieces(pieces_df, capacity=64)
    packed_rows = collect_rows(packed_df)
    sequence_rows = collect_rows(packing.assemble_sequences(packed_df))
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4") for row in sequence_rows
    }
    assert assert_contiguous_packing(packed_rows, 64) == len(sequences) and {
        row["rank"] for row in packed_rows
    } == {"extra"}
    actual = Counter(
        (
            row["doc_id"],
            row["piece"],
            *sequences[row["sequence_id"]][row["offset"] :][: row["length"]],
        )
        for row in packed_rows
    )
    tokenized = zip(rows, reference_token_ids([text for _, text in rows]))
    expected = (
        (doc_id, *piece)
        for (doc_id, _), token_ids in tokenized
        for piece in enumerate(itertools.batched([*token_ids, 1], 64))
    )
    assert actual == Counter(
        (doc_id, piece_index, *tokens) for doc_id, piece_index, tokens in expected
    )


def test_pack_pieces_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert packing.pack_pieces(
        packing.tokenize_documents(documents(spark, []))
    ).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_pieces(
            documents(
                spark, [(1, 0, 9), (2, 0, None)], "doc_id int, piece int, length int"
            ),
            8,
        )
