import itertools
import random
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest

from tastetape.llm import near_duplicates
from tastetape.llm.pigeonhole import Threshold, allocate_probes, build_index
from tastetape.llm.shingles import shingle_sets
from tests.llm.corpus import (
    ascii_lower,
    documents,
    apply_random_edits,
    generate_random_text,
    get_shingles,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, group_rows, collect_rows, run_sql


def brute_force_similar_pairs(
    texts: list[str | None], words: int, similarity: float
) -> dict[tuple[int, int], float]:
    sets = [get_shingles(ascii_lower(text), words) for text in texts]
    pairs = [
        (a, b)
        for a, b in itertools.combinations(range(len(sets)), 2)
        if not sets[a].isdisjoint(sets[b])
    ]
    jaccard_scores = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return {
        pair: float(score)
        for pair, score in jaccard_scores.items()
        if score >= Fraction(str(similarity))
    }


def find_connected_components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for a, b in edges:
        min_label, max_label = sorted((labels[a], labels[b]))
        labels = [min_label if label == max_label else label for label in labels]
    return labels


@pytest.fixture(scope="module")
def texts():
    """Near-duplicates above and below any threshold, chains of overlapping texts, boilerplate, and very short texts."""
    rng = random.Random(3)
    corpus = [None, "", " \n", "a", "A", "a b", "b a", "a\u00a0b", "x " * 500, "x " * 9]
    for length in (6, 12, 25, 40, 58, 61, 115, 125, 240):
        original = generate_random_text(rng, length)
        corpus += [
            apply_random_edits(rng, original, rng.randint(0, 2 + length // 15))
            for _ in range(22)
        ]
    chain_words = generate_random_text(rng, 400).split()
    corpus += [
        " ".join(chain_words[start : 100 + 2 * start]) for start in range(0, 120, 3)
    ]
    boilerplate = generate_random_text(rng, 30)
    corpus += [
        f"{boilerplate} {generate_random_text(rng, rng.randint(0, 12))}"
        for _ in range(50)
    ]
    corpus += [" ".join(rng.choices("pqrstuv", k=rng.randint(1, 9))) for _ in range(60)]
    return rng.sample(corpus, len(corpus))


def test_near_duplicate_groups_match_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, near_duplicates.NEAR_DUPLICATE_GROUPS_SQL)
    assert_same_rows(near_duplicates.near_duplicate_groups(spark, data_dir), expected)


@pytest.mark.parametrize("words", [1, 3, 5])
def test_hashing_preserves_shingle_overlap(texts, words):
    sample = [
        *texts,
        "é" * 5_000 + "a",
        "é" * 5_000 + "b",
        "a\0",
        "abcdefgh",
        "abcdefgh\0",
    ]
    hashed = [set(hashes.tolist()) for hashes in shingle_sets(pa.array(sample), words)]
    unhashed = [get_shingles(ascii_lower(text), words) for text in sample]
    assert list(map(len, hashed)) == list(map(len, unhashed))
    assert sorted(Counter(itertools.chain(*hashed)).values()) == sorted(
        Counter(itertools.chain(*unhashed)).values()
    )


@pytest.mark.parametrize("similarity", [0.3, 0.8, 0.9, 1.0])
def test_similar_set_sizes_share_band_with_enough_units(similarity):
    threshold = Threshold.of(similarity)
    for small, large in itertools.combinations_with_replacement(range(1, 130), 2):
        overlaps = [
            overlap
            for overlap in range(small + 1)
            if threshold.is_met(overlap, small, large)
        ]
        if overlaps:
            band, units = next(threshold.bands(large))
            assert (
                small + large - 2 * overlaps[0]
                < min(units, dict(threshold.bands(small))[band])
                <= 2**band
            )


def test_groups_match_brute_force_across_many_tiles(spark, like_a_cluster, texts):
    actual = near_duplicates.group_near_duplicates(
        documents(spark, enumerate(texts)), tile_tokens=300
    ).collect()
    expected = find_connected_components(
        len(texts), brute_force_similar_pairs(texts, 5, 0.8)
    )
    shingle_counts = [len(get_shingles(ascii_lower(text), 5)) for text in texts]
    assert sorted(actual) == list(zip(range(len(texts)), shingle_counts, expected))


@pytest.mark.parametrize("words, similarity", [(3, 0.9), (1, 0.4)])
def test_finds_all_similar_pairs_between_equivalence_classes(
    spark, texts, words, similarity
):
    docs_df = documents(spark, enumerate(texts))
    pairs_df, members_df = near_duplicates.find_similar_pairs(
        docs_df, words=words, similarity=similarity
    )
    expected = brute_force_similar_pairs(texts, words, similarity)
    class_ids = find_connected_components(
        len(texts), [pair for pair, score in expected.items() if score == 1]
    )
    assert dict(members_df.collect()) == dict(enumerate(class_ids))
    class_pairs = {
        pair: score
        for pair, score in expected.items()
        if all(class_ids[node] == node for node in pair)
    }
    assert sorted(pairs_df.collect()) == sorted(
        (*pair, score) for pair, score in class_pairs.items()
    )


def test_probes_skip_frequent_boilerplate_subsets(spark):
    rng = random.Random(4)
    boilerplate = generate_random_text(rng, 150)
    bodies = [generate_random_text(rng, 50) for _ in range(150)]
    texts = pa.array(
        [f"{boilerplate} {body} {suffix}" for body in bodies for suffix in "xy"]
    )
    rows = [
        (node, hashes.view("int64").tolist())
        for node, hashes in enumerate(shingle_sets(texts, 3))
    ]
    index_df = build_index(
        documents(spark, rows, "node bigint, shingles array<bigint>"), Threshold.of(0.9)
    )
    posting_lists = group_rows(collect_rows(index_df), "list")
    probes = collect_rows(allocate_probes(index_df))
    assert max(map(len, posting_lists.values())) > 20
    candidate_pairs = {
        (probe["node"], entry["node"])
        for probe in probes
        for entry in posting_lists[probe["list"]]
    }
    assert {(a, b) for a, b in candidate_pairs if a != b} == {
        (node, node ^ 1) for node in range(300)
    }


def test_deduplication_keeps_one_complete_row_per_group(spark):
    rng = random.Random(5)
    long_text = generate_random_text(rng, 50_000)
    hot_text = generate_random_text(rng, 200)
    other_text = generate_random_text(rng, 99)
    rows = [
        (1, long_text),
        (2, apply_random_edits(rng, long_text, 50)),
        (3, None),
        (3, None),
        (4, ""),
        (5, "twice"),
        (5, "twice"),
    ]
    rows += [
        (5, "same id"),
        (None, other_text),
        (6, other_text + " more"),
        (None, "no id"),
        (None, "No id"),
    ]
    rows += [
        (doc_id, apply_random_edits(rng, hot_text, 1)) for doc_id in range(10, 1_500)
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = near_duplicates.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(row["doc_id"] for row in collect_rows(deduplicated_df)) == Counter(
        [1, 3, 3, 4, 5, 5, 6, None, 10]
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicates.group_near_duplicates(documents(spark, [])).collect() == []
