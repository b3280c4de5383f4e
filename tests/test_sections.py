"""Test the news section jobs against reference implementations and with high-cardinality sections."""

from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest

from tastetape.clustering.distances import article_section_distances
from tastetape.evaluation.sampling import article_resampling
from tastetape.plans.bounds import create_local_dataframe
from tastetape.selection.association import section_divergence
from tastetape.selection.class_gains import ClassCounts
from tastetape.selection.gains import word_information_gain
from tastetape.selection.keywords import section_keyword_targets
from tastetape.topics.labelled import fit_labelled_topics
from tests.support import (
    assert_same_rows,
    read_distinct_rows,
    information_gain,
    collect_rows,
    make_word_splitter,
    write_tables,
)

LARGE_COUNT = 10_001


@pytest.fixture(scope="module")
def bags(odd_dir):
    tokenize = make_word_splitter(odd_dir)
    articles = read_distinct_rows(odd_dir, "news_articles")
    return [
        (row["article_id"], row["section"], Counter(tokenize(row["content"])))
        for row in articles
    ]


def test_sparse_distances_match_dense_reference(spark, odd_dir, bags):
    expected = []
    for section in {section for _, section, bag in bags if section is not None and bag}:
        section_bags = {
            article_id: bag
            for article_id, article_section, bag in bags
            if article_section == section and bag
        }
        words = sorted(set().union(*section_bags.values()))
        matrix = np.array(
            [[bag[word] for word in words] for bag in section_bags.values()]
        )
        centroid, norm_orders = matrix.mean(axis=0), {
            "manhattan": 1,
            "euclidean": 2,
            "minkowski3": 3,
            "chebyshev": np.inf,
        }
        expected += [
            {
                "article_id": article_id,
                "section": section,
                "distinct_words": len(section_bags[article_id]),
            }
            | {
                metric: np.linalg.norm(vector - centroid, order)
                for metric, order in norm_orders.items()
            }
            | {
                "cosine": vector
                @ centroid
                / np.linalg.norm(vector)
                / np.linalg.norm(centroid)
            }
            for article_id, vector in zip(section_bags, matrix)
        ]
    assert_same_rows(article_section_distances(spark, odd_dir), expected)


def test_keyword_targets_match_python_reference(spark, odd_dir, bags, tmp_path):
    section_sizes = Counter()
    doc_freqs = defaultdict(Counter)
    term_freqs = defaultdict(Counter)
    for _, section, bag in bags:
        if section is not None:
            section_sizes[section] += 1
            for word, count in bag.items():
                doc_freqs[word][section] += 1
                term_freqs[word][section] += count
    gains = {
        word: round(information_gain(section_counts, section_sizes), 9)
        for word, section_counts in doc_freqs.items()
    }
    top_words = sorted(gains, key=lambda word: (-gains[word], word))[
        : 100 * len(section_sizes)
    ]
    gain_threshold = fmean(gains[word] for word in top_words)
    keyword_sections = {
        word: [
            name
            for name, count in term_freqs[word].items()
            if count > max(term_freqs[word].values()) / 2
        ]
        for word in top_words
    }
    keyword_sections = {
        word: names
        for word, names in keyword_sections.items()
        if gains[word] >= gain_threshold and len(names) <= len(section_sizes) / 2
    }
    for _, section, bag in bags:
        votes = Counter(
            name
            for word in bag
            for name in keyword_sections.get(word, [])
            if section is None
        )
        for word in bag.keys() & keyword_sections.keys():
            term_freqs[word].update(
                {
                    name: bag[word] * count / votes.total()
                    for name, count in votes.items()
                }
            )

    def compute_smoothed_proportion(counts: Counter, name: str) -> float:
        return (counts[name] + 1e-8) / (counts.total() + 1e-8 * len(section_sizes))

    expected = [
        {"word": word, "section": name}
        | {
            "heuristic_target": (
                0.9 / len(names)
                if name in names
                else 0.1 / (len(section_sizes) - len(names))
            )
        }
        | {
            "observed_target": compute_smoothed_proportion(doc_freqs[word], name),
            "voted_target": compute_smoothed_proportion(term_freqs[word], name),
        }
        for word, names in keyword_sections.items()
        for name in section_sizes
    ]
    assert_same_rows(section_keyword_targets(spark, odd_dir, str(tmp_path)), expected)
    assert (
        spark.read.text(str(tmp_path / "targets")).count() == len(keyword_sections) > 0
    )


def test_document_weight_is_equivalent_to_duplicate_rows(spark):
    rows = [("x", ["a", "b"], 3), ("x", ["b"], 1), ("y", ["a", "c"], 2), ("z", [], 1)]
    weighted_df = create_local_dataframe(
        spark, rows, "label string, words array<string>, weight double"
    )
    class_sizes = Counter(x=4, y=2, z=1)
    doc_freqs = {"a": Counter(x=3, y=2), "b": Counter(x=4), "c": Counter(y=2)}
    gains_df = (
        ClassCounts.of(weighted_df, "weight").best_overall(5).select("word", "gain")
    )
    assert dict(gains_df.collect()) == pytest.approx(
        {
            word: information_gain(counts, class_sizes)
            for word, counts in doc_freqs.items()
        }
    )


def test_supports_high_cardinality_labels(spark, tmp_path):
    articles = [
        {
            "article_id": article_id,
            "section": f"s{article_id}",
            "content": f"w{article_id} " * 2,
        }
        for article_id in range(LARGE_COUNT)
    ]
    input_dir = write_tables(tmp_path, news_articles=articles, lexicon=[])
    assert article_resampling(spark, input_dir).count() == LARGE_COUNT
    top_words = collect_rows(
        word_information_gain(spark, input_dir, limit=1).filter("target != '(all)'")
    )
    assert len(top_words) == LARGE_COUNT and all(
        row["target"][1:] == row["word"][1:] for row in top_words
    )
    divergences = collect_rows(
        section_divergence(spark, input_dir).filter("section_a = 's7'")
    )
    assert [row["kl_bits"] for row in divergences] == pytest.approx(
        [2 * np.log2(3) / (LARGE_COUNT + 2)] * (LARGE_COUNT - 1)
    )

    documents_df = spark.range(LARGE_COUNT).selectExpr(
        "id", "array(string(id)) AS labels", "array(string(id)) AS words"
    )
    topics = collect_rows(fit_labelled_topics(documents_df, "id", passes=2).label_words)
    assert len(topics) == LARGE_COUNT and all(
        row["label"] == row["word"] for row in topics
    )
