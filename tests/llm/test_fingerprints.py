import random

import pytest

from tastetape.llm.fingerprints import (
    containment,
    distinct_shingles,
    document_fingerprints,
    merge,
    merge_sketches_by_group,
    resemblance,
    sketch,
    to_hex,
)
from tests.llm.corpus import (
    documents,
    generate_random_text,
    get_shingles,
    with_conflicting_columns,
)
from tests.support import write_tables


def estimate_similarities(spark, pairs, size: int = 128) -> list[tuple]:
    sketches = documents(spark, pairs, "a string, b string").select(
        *[sketch(name, size).alias(name) for name in "ab"]
    )
    estimates = sketches.select(
        resemblance("a", "b", size),
        containment("a", "b", size),
        distinct_shingles("a", size),
    )
    return [tuple(row) for row in estimates.collect()]


def compute_exact_similarity(a: str, b: str) -> tuple[float, float, int]:
    left = get_shingles(a, 5)
    right = get_shingles(b, 5)
    return (
        len(left & right) / len(left | right),
        len(left & right) / len(left),
        len(left),
    )


def test_small_set_estimates_are_exact(spark):
    words = generate_random_text(random.Random(7), 100).split()
    pairs = [
        (" ".join(words[:end]), "\n\t".join(words[start:]))
        for end in (3, 5, 60, 100)
        for start in (0, 30, 97)
    ]
    assert estimate_similarities(spark, pairs) == [
        pytest.approx(compute_exact_similarity(*pair)) for pair in pairs
    ]


def test_large_set_estimates_are_within_sampling_error(spark):
    words = generate_random_text(random.Random(8), 60_000).split()
    slice_bounds = [
        (end, start) for end in (30_000, 60_000) for start in (0, 10_000, 30_000)
    ]
    pairs = [
        (" ".join(words[:end]), " ".join(words[start:])) for end, start in slice_bounds
    ]
    for pair, (*scores, count) in zip(
        pairs, estimate_similarities(spark, pairs, size=1_024)
    ):
        *exact_scores, exact_count = compute_exact_similarity(*pair)
        assert scores == pytest.approx(
            exact_scores, abs=0.06
        ) and count == pytest.approx(exact_count, rel=0.1)


def test_null_blank_and_repetitive_texts(spark):
    pairs = [
        (None, " \n"),
        (None, "a"),
        ("a", ""),
        ("a b", "a  b"),
        ("a b", "A b"),
        ("x " * 9_000, "x " * 5),
    ]
    assert estimate_similarities(spark, pairs) == [
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
        (1, 1, 1),
        (0, 0, 1),
        (1, 1, 1),
    ]
    assert estimate_similarities(spark, []) == []


def test_merged_partial_sketches_match_full_text_sketch(spark):
    words = generate_random_text(random.Random(9), 2_000).split()
    # The parts overlap by one word less than the shingle size, so no shingle is lost at a boundary.
    whole_and_parts = [" ".join(part) for part in (words, words[:704], words[700:])]
    texts = documents(spark, [whole_and_parts], "whole string, a string, b string")
    row = texts.select(
        sketch("whole"),
        sketch("whole", part_shingles=7),
        merge(sketch("a"), sketch("b")),
    ).first()
    assert row[0] == row[1] == row[2] == sorted(set(row[0])) and len(row[0]) == 128
    assert texts.select(to_hex(sketch("whole"))).first()[0] == "".join(
        f"{value % 2**64:016X}" for value in row[0]
    )

    parts = [
        ("site", " ".join(words[start : start + 24])) for start in range(0, 2_000, 20)
    ] * 2 + [(None, None)]
    parts = with_conflicting_columns(
        documents(spark, parts, "value string, text string")
    )
    parts = parts.withColumn("sketch", sketch("text"))
    assert dict(merge_sketches_by_group(parts, ["value"]).collect()) == {
        "site": row[0],
        None: [],
    }


def test_job_returns_identical_sketches_for_identical_texts(spark, tmp_path):
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate(["a b c d e f", "a b c d e f", None])
    ]
    first, second, null_row = sorted(
        document_fingerprints(spark, write_tables(tmp_path, documents=rows)).collect()
    )
    assert (
        first[1:] == second[1:]
        and first["distinct_shingles"] == 2
        and null_row == (2, [], 0)
    )
