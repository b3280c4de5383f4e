import itertools
import random
from collections import Counter
from operator import itemgetter
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastetape.clustering import centres, linkage, merging, names, quality, samples
from tastetape.clustering.kernel import find_similar_names
from tastetape.plans.bounds import create_local_dataframe
from tests.support import (
    group_rows,
    collect_rows,
    read_output_rows,
    read_table_rows,
    write_tables,
)


def reference_agglomerative_clustering(items, score_fn, threshold: float) -> dict:
    clusters = [[item] for item in sorted(items)]
    while len(clusters) > 1:
        first, second = max(
            itertools.combinations(clusters, 2), key=lambda pair: score_fn(*pair)
        )
        if score_fn(first, second) < threshold:
            break
        first += second
        clusters.remove(second)
    return {item: min(cluster) for cluster in clusters for item in cluster}


@pytest.mark.parametrize(
    "link, combine, task_rows",
    [
        (linkage.average_linkage, np.mean, 1_000),
        (linkage.average_linkage, np.mean, 24),
        (linkage.single_linkage, np.max, 7),
    ],
    ids=["average in one task", "average across tasks", "single across tasks"],
)
def test_linkage_matches_reference_clustering(spark, link, combine, task_rows):
    points = np.random.default_rng(8).normal(size=(70, 3))
    points[50:60] = points[49]
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    vectors = [*points.tolist(), [0.0] * 3]
    rows = [
        (item, "hot" if item < 60 else "small", vector)
        for item, vector in enumerate(vectors)
    ]
    vectors_df = create_local_dataframe(
        spark, rows, "item int, area string, vector array<double>"
    )
    actual = link(vectors_df, "area", "item", 0.8, task_rows)

    expected = {}
    for items in (range(60), range(60, 70)):
        expected |= reference_agglomerative_clustering(
            items, lambda a, b: combine(unit_vectors[a] @ unit_vectors[b].T), 0.8
        )
    sizes = Counter(expected.values())
    assert sorted(actual.drop("area").collect()) == sorted(
        (item, label, sizes[label]) for item, label in expected.items()
    )


@pytest.mark.parametrize("name, combine", [("mean", fmean), ("min", min), ("max", max)])
def test_merge_scored_pairs_matches_reference_clustering(spark, name, combine):
    rng = random.Random(9)
    scores = {
        (a, b): rng.random() ** 0.5
        for a, b in itertools.combinations(range(12), 2)
        if b - a in (3, 6)
    }

    def score_clusters(first: list[int], second: list[int]) -> float:
        return combine(
            [scores.get((min(a, b), max(a, b)), 0.0) for a in first for b in second]
        )

    pairs = create_local_dataframe(
        spark,
        [(*pair, value) for pair, value in scores.items()],
        "a int, b int, score double",
    )
    actual = dict(merging.merge_scored_pairs(pairs, 0.5, name).collect())
    assert actual == reference_agglomerative_clustering(range(12), score_clusters, 0.5)


def test_similar_name_prefilter_has_no_false_negatives(spark):
    rng = random.Random(10)
    spellings = [
        "".join(rng.choices("abc !é🙂", k=rng.randint(1, 9))) for _ in range(117)
    ]
    spellings += ["ab\0", "abc" * 20, "abc" * 19]
    bags = [
        Counter(
            subseq
            for size in (1, 2, 3)
            for subseq in itertools.combinations(name, size)
        )
        for name in spellings
    ]

    def dot_product(a: int, b: int) -> int:
        return sum(count * bags[b][subseq] for subseq, count in bags[a].items())

    pairs = itertools.combinations(range(120), 2)
    kernels = {
        (a, b): dot_product(a, b) / (dot_product(a, a) * dot_product(b, b)) ** 0.5
        for a, b in pairs
    }
    names_df = create_local_dataframe(
        spark, enumerate(spellings), "id int, name string"
    ).withColumn("area", F.lit("hot"))
    actual = find_similar_names(names_df, "area", "id", 0.6, block_names=32).collect()
    expected = {
        pair: kernel for pair, kernel in kernels.items() if round(kernel, 9) >= 0.6
    }
    assert len(actual) == len(expected) > 20
    assert {(row["a"], row["b"]): row["kernel"] for row in actual} == pytest.approx(
        expected
    )


def test_misspelt_names_resolve_to_the_same_business(spark, data_dir, tmp_path):
    # Synthetic misspellings, plus similar names that belong to different businesses.
    name_variants = [
        [
            "Golden Lantern House",
            "The Golden Lantern House",
            "GOLDEN LANTERN HOUSE ",
            "Golden Lantrn House",
        ]
        + ["Golden Lantern House Inc"],
        ["Silver Lantern House", "Silver  Lanternn House"],
        ["Pho 88"],
        ["Pho 89"],
        ["Tom's Diner"],
        ["Tim's Diner"],
        ["Harbour Grill"],
        [None],
        [None],
    ]
    extra_rows = [
        {"business_id": f"{entity_id}-{variant_id}", "name": name, "postal_code": "X"}
        for entity_id, spellings in enumerate(name_variants)
        for variant_id, name in enumerate(spellings)
    ]
    extra_rows.append(
        {"business_id": "9-0", "name": "Harbour Grill", "postal_code": "Y"}
    )
    businesses = read_table_rows(data_dir, "businesses") + extra_rows
    clusters = names.business_learned_clusters(
        spark, write_tables(tmp_path, businesses=businesses)
    )
    actual = dict(clusters.select("business_id", "cluster_id").collect())
    assert len(actual) == len(businesses)
    assert [actual[row["business_id"]] for row in extra_rows] == [
        row["business_id"][0] + "-0" for row in extra_rows
    ]


def test_kmeans_assigns_articles_to_nearest_saved_centroid(spark, data_dir, tmp_path):
    rows = collect_rows(centres.article_kmeans(spark, data_dir, str(tmp_path)))
    vectors = dict(
        centres.build_article_vectors(spark, data_dir)
        .select("article_id", "vector")
        .collect()
    )
    points = np.array([vectors[row["article_id"]] for row in rows])
    clusters = np.array([row["cluster"] for row in rows])
    centroids = np.array(
        [
            row["centre"]
            for row in sorted(
                read_output_rows(tmp_path / "centres"), key=itemgetter("cluster")
            )
        ]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) == clusters).all()
    assert [row["distance"] for row in rows] == pytest.approx(distances.min(axis=1))
    assert (distances.min(axis=1) ** 2).sum() < 0.6 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    means = np.array([points[clusters == cluster].mean(axis=0) for cluster in range(8)])
    assert (
        np.linalg.norm(points[:, None] - means, axis=2).argmin(axis=1) == clusters
    ).mean() >= 0.95


@pytest.mark.parametrize(
    "predicted, expected",
    [
        (
            "aaaaabbbbbbb",
            {"pairs": (21 / 31, 1), "b_cubed": (16 / 21, 1), "muc": (0.9, 1)},
        ),
        (
            "aaaaabbaaaaa",
            {"pairs": (21 / 46, 1), "b_cubed": (7 / 12, 1), "muc": (0.9, 1)},
        ),
        ("abcdefghijkl", {"pairs": (None, 0), "b_cubed": (1, 0.25), "muc": (None, 0)}),
    ],
)
def test_cluster_scores_match_bagga_and_baldwin_examples(spark, predicted, expected):
    items = create_local_dataframe(
        spark, zip("xxxxxyyzzzzz", predicted), "truth string, said string"
    )
    for row in quality.score_clustering(items, "truth", "said").collect():
        assert (row["precision_score"], row["recall_score"]) == pytest.approx(
            expected[row["measure"]]
        )


def test_cluster_scores_pooled_over_several_clusterings(spark):
    predictions = ["aaaaabbbbbbb", "aaaaabbaaaaa", "aaaaaaaaaaaa", "abcdefghijkl"]
    rows = [
        (f"{run}{a}", f"{run}{b}")
        for run, pred in enumerate(predictions)
        for a, b in zip("xxxxxyyzzzzz", pred)
    ]
    scores = quality.score_clustering(
        create_local_dataframe(spark, rows, "truth string, said string"),
        "truth",
        "said",
    )
    expected = {"pairs": 0.5550, "b_cubed": 0.7404, "muc": 0.8059}
    assert dict(scores.select("measure", "f1").collect()) == pytest.approx(
        expected, abs=1e-4
    )


def test_split_assigns_whole_clusters_until_train_percent_is_reached(
    spark, like_a_cluster
):
    sizes = {"hot": 40, "single": 1, None: 5} | {
        f"small {index}": 3 for index in range(20)
    }
    items = create_local_dataframe(
        spark, enumerate(Counter(sizes).elements()), "item int, area string"
    )
    rows = collect_rows(
        samples.train_test_split_by_cluster(
            items, "area", min_size=2, train_percent=70, seed=1
        )
    )
    clusters = group_rows(rows, "area", "split", "cluster_size")
    assert len(clusters) == 21
    assert all(
        len(members) == size == sizes[area]
        for (area, _, size), members in clusters.items()
    )
    train_sizes = [size for _, split, size in clusters if split == "train"]
    assert sum(train_sizes) - max(train_sizes) < 70 <= sum(train_sizes) < 100


def test_business_splits_exclude_singleton_clusters(spark, odd_dir):
    businesses = read_table_rows(odd_dir, "businesses")
    sizes = Counter(row["postal_code"] for row in businesses if row["postal_code"])
    expected = {
        row["business_id"]: sizes[row["postal_code"]]
        for row in businesses
        if sizes[row["postal_code"]] > 1
    }
    actual = samples.business_cluster_splits(spark, odd_dir).select(
        "business_id", "cluster_size"
    )
    assert dict(actual.collect()) == expected


def test_sampled_pairs_have_correct_labels_and_positive_rate(spark, odd_dir):
    embeddings = {row["vec_id"]: row for row in read_table_rows(odd_dir, "embeddings")}
    pairs = collect_rows(
        samples.embedding_training_pairs(spark, odd_dir, same_share=0.25)
    )
    assert len(pairs) > len(embeddings) and fmean(
        row["is_same"] for row in pairs
    ) == pytest.approx(0.25, abs=0.06)
    for row in pairs:
        a = embeddings[row["vec_a"]]
        b = embeddings[row["vec_b"]]
        assert a is not b and row["is_same"] == (a["label"] == b["label"])
        norms = np.linalg.norm([a["embedding"], b["embedding"]], axis=1)
        assert row["cosine"] == pytest.approx(
            np.dot(a["embedding"], b["embedding"]) / norms.prod()
        )


def test_item_cluster_sampling_covers_positive_and_negative_pairs(spark):
    items = create_local_dataframe(
        spark, enumerate(["alone", None, *"abc" * 300]), "item int, area string"
    )
    pairs = collect_rows(
        samples.sample_item_cluster_pairs(items, "item", "area", same_share=0.3, seed=1)
    )
    assert len(pairs) == 901 and fmean(
        row["is_same"] for row in pairs
    ) == pytest.approx(0.3, abs=0.06)
    assert all(
        row["is_same"] == (row["area"] == row["candidate"] != "alone") for row in pairs
    )
    assert len(group_rows(pairs, "area", "candidate")) == 3 * 4 + 1


@pytest.mark.parametrize(
    "job, expected",
    [
        (linkage.business_agglomerative_clusters, "aaccef"),
        (linkage.business_single_link_clusters, "aaaaef"),
    ],
)
def test_businesses_are_clustered_by_their_reviews_within_postal_codes(
    spark, tmp_path, job, expected
):
    # Adjacent vectors in a-d are at most 25 degrees apart (cosine 0.906); (a, b) and (c, d) average 45 degrees apart.
    angles = dict(zip("abcdef", np.radians([0, 20, 45, 65, 150, 0])))
    input_dir = write_tables(
        tmp_path,
        lexicon=[
            {"word": key, "is_stop": False, "embedding": [np.cos(angle), np.sin(angle)]}
            for key, angle in angles.items()
        ],
        reviews=[
            {"review_id": key, "business_id": key, "text": f"{key} {key} unknown"}
            for key in "abcdefg"
        ]
        * 2,
        businesses=[
            {"business_id": key, "postal_code": code}
            for key, code in zip("abcdefg", "XXXXXYX")
        ],
    )
    actual = (
        job(spark, input_dir)
        .select("business_id", "cluster_id", "cluster_size")
        .collect()
    )
    assert sorted(actual) == [
        (key, label, expected.count(label)) for key, label in zip(angles, expected)
    ]
