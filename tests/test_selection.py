import itertools
import math
from collections import Counter, defaultdict
from statistics import NormalDist, fmean

import numpy as np
import pytest

from tastetape.plans.bounds import create_local_dataframe
from tastetape.selection import association, gains, residuals
from tests.support import (
    assert_same_rows,
    read_distinct_rows,
    entropy,
    information_gain,
    collect_rows,
    read_output_rows,
    read_table_rows,
    make_word_splitter,
    write_tables,
)

SCORED_SCHEMA = "words array<string>, truth array<double>, model array<double>"


@pytest.fixture(scope="module")
def holders(odd_dir):
    """Return labels and an inverted index (word to review indices) for clearly positive or negative reviews."""
    tokenize = make_word_splitter(odd_dir)
    postings = defaultdict(set)
    rated_reviews = [
        row
        for row in read_distinct_rows(odd_dir, "reviews")
        if row["stars"] is not None
    ]
    reviews = [row for row in rated_reviews if row["stars"] == 5 or row["stars"] <= 2]
    for index, row in enumerate(reviews):
        for word in tokenize(row["text"]):
            postings[word].add(index)
    return [row["stars"] == 5 for row in reviews], postings


def test_binormal_separation_of_known_rates(spark):
    texts = [(1, ["a", "b", "a"]), (1, ["a", "c"]), (0, ["c", "d"]), (0, ["d"])]
    documents_df = create_local_dataframe(
        spark, texts, "label int, words array<string>"
    )
    actual = dict(
        gains.binormal_separation(documents_df, 2, 2)
        .select("word", "separation")
        .collect()
    )
    assert actual == pytest.approx({"a": 6.58, "b": 3.29, "c": 0, "d": 6.58}, abs=0.005)


def test_binormal_separation_matches_brute_force(spark, odd_dir, holders):
    (labels, postings), expected = holders, []
    for word, review_indices in postings.items():
        counts = Counter(labels[index] for index in review_indices)
        positive_z, negative_z = (
            NormalDist().inv_cdf(
                np.clip(counts[label] / labels.count(label), 0.0005, 0.9995)
            )
            for label in (1, 0)
        )
        if abs(positive_z - negative_z) > 0.1:
            expected.append(
                {
                    "word": word,
                    "positive_reviews": counts[1],
                    "negative_reviews": counts[0],
                    "separation": abs(positive_z - negative_z),
                }
            )
    assert_same_rows(gains.word_binormal_separation(spark, odd_dir), expected)


def test_conjunctions_match_brute_force(spark, odd_dir, holders):
    labels, postings = holders
    class_counts = Counter(labels)

    def compute_gain(review_indices: set[int]) -> float:
        return information_gain(
            Counter(labels[index] for index in review_indices), class_counts
        )

    ranked_words = sorted(
        postings, key=lambda word: (-round(compute_gain(postings[word]), 9), word)
    )
    pairs = {
        (min(a, b), max(a, b))
        for a in ranked_words[:300]
        for b in ranked_words[:1_000]
        if a != b and postings[a] & postings[b]
    }
    top_pairs = sorted(
        pairs,
        key=lambda pair: (
            -round(compute_gain(postings[pair[0]] & postings[pair[1]]), 9),
            pair,
        ),
    )[:100]
    expected = [
        {
            "pair_rank": rank,
            "word_a": a,
            "word_b": b,
            "review_total": len(postings[a] & postings[b]),
            "gain": compute_gain(postings[a] & postings[b]),
        }
        for rank, (a, b) in enumerate(top_pairs, 1)
    ]
    assert_same_rows(gains.conjunction_induction(spark, odd_dir), expected)


def test_too_few_reviews_give_no_conjunctions(spark, tmp_path):
    reviews = [
        {"review_id": str(index), "stars": 5, "text": "a b"} for index in range(19)
    ]
    assert (
        gains.conjunction_induction(
            spark, write_tables(tmp_path, reviews=reviews, lexicon=[])
        ).collect()
        == []
    )


@pytest.mark.parametrize("folder", ["odd_dir", "data_dir"])
def test_gain_ratios_match_brute_force(spark, request, like_a_cluster, folder):
    folder = request.getfixturevalue(folder)
    reviews = [
        row | {"text_length": len(row["text"] or "")}
        for row in read_distinct_rows(folder, "reviews")
    ]
    reviews = [row for row in reviews if row["stars"] in range(1, 6)]
    class_counts = Counter(row["stars"] for row in reviews)
    splits_by_feature = {}
    for feature in ("useful", "funny", "cool", "text_length"):
        splits_by_feature[feature] = []
        for low, high in itertools.pairwise(
            sorted({row[feature] or 0 for row in reviews})
        ):
            left_counts = Counter(
                row["stars"] for row in reviews if (row[feature] or 0) <= low
            )
            split_sizes, gain = (
                left_counts.total(),
                len(reviews) - left_counts.total(),
            ), information_gain(left_counts, class_counts)
            if min(split_sizes) >= 2:
                splits_by_feature[feature].append(
                    (gain / entropy(split_sizes), gain, -(low + high) / 2)
                )
    gain_threshold = fmean(
        gain for candidates in splits_by_feature.values() for _, gain, _ in candidates
    )
    expected = []
    for feature, candidates in splits_by_feature.items():
        ratio, gain, negated_split_point = max(
            (candidate for candidate in candidates if candidate[1] >= gain_threshold),
            default=(None,) * 3,
        )
        expected.append(
            {
                "feature": feature,
                "candidates": len(candidates),
                "split_point": negated_split_point and -negated_split_point,
                "gain": gain,
                "gain_ratio": ratio,
            }
        )
    assert_same_rows(gains.numeric_gain_ratio(spark, folder), expected)


def test_counts_are_pruned_to_selected_words(spark, odd_dir, tmp_path):
    selected_rows = (
        gains.word_information_gain(spark, odd_dir, str(tmp_path), limit=7)
        .filter("target = '(all)'")
        .collect()
    )
    stored_counts = Counter(
        row["word"] for row in read_output_rows(tmp_path / "pruned_counts")
    )
    assert stored_counts == {row["word"]: row["doc_count"] for row in selected_rows}


def test_word_link_weights_reports_low_idf_words(spark, odd_dir, tmp_path):
    association.word_link_weights(spark, odd_dir, str(tmp_path))
    tokenize = make_word_splitter(odd_dir)
    texts = [
        set(tokenize(row["content"]))
        for row in read_distinct_rows(odd_dir, "news_articles")
        if row["content"] is not None
    ]
    common_words = {
        word
        for word, count in Counter(itertools.chain(*texts)).items()
        if math.log(len(texts) / count) < 3
    }
    assert {
        row["word"] for row in read_output_rows(tmp_path / "common_words")
    } == common_words


def test_gradient_gains_match_hand_computed_values(spark):
    rows = [
        (["a", "a"], [0, 1], [0.25, 0.75]),
        (["a"], [1, 0], [1, 0]),
        (["b"], [1, 0], [0, 1]),
    ]
    assert residuals.compute_gradient_gains(
        create_local_dataframe(spark, rows, SCORED_SCHEMA)
    ).collect() == [("b", 1, 1, 2.0), ("a", 2, 3, 1.0)]


def test_expected_gain_matches_grid_search_over_weights(spark):
    rng = np.random.default_rng(7)
    predicted_probs = rng.uniform(0.05, 0.95, size=60)
    labels_by_word = {
        "helpful": rng.random(60) < predicted_probs**3,
        "useless": rng.random(60) < predicted_probs,
    }
    rows = [
        ([word], [1.0 - y, float(y)], [1 - q, q])
        for word, labels in labels_by_word.items()
        for y, q in zip(labels, predicted_probs)
    ]
    rows += [([], [1, 0], [0.5, 0.5])] * 80
    actual = {
        row["word"]: row
        for row in residuals.compute_likelihood_gains(
            create_local_dataframe(spark, rows, SCORED_SCHEMA)
        ).collect()
    }
    weights = np.linspace(-6, 6, 60_001)[:, None]
    for word, labels in labels_by_word.items():
        log_likelihood_gains = (
            weights * labels - np.log1p(predicted_probs * np.expm1(weights))
        ).sum(axis=1) - weights[:, 0] ** 2 / 20
        assert actual[word]["expected_gain"] == pytest.approx(
            2 * log_likelihood_gains.max(), abs=1e-5
        )
    assert actual["helpful"]["kl_gain"] > actual["useless"]["kl_gain"]


def test_top_expected_gain_words_are_mostly_sentiment_words(spark, data_dir):
    sentiment_words = {
        row["word"] for row in read_table_rows(data_dir, "lexicon") if row["valence"]
    }
    top_words = collect_rows(
        residuals.word_expected_gain(spark, data_dir).filter("word_rank <= 10")
    )
    assert sum(row["word"] in sentiment_words for row in top_words) >= 8
