import json
from collections import Counter
from datetime import date
from statistics import correlation, fmean

import numpy as np
import pytest

from tastetape.dining import (
    content,
    documents,
    friends,
    loading,
    profile,
    search,
    sentiment,
)
from tastetape.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    read_distinct_rows,
    group_rows,
    mean_cosine_similarities,
    collect_rows,
    make_word_splitter,
)


def dump(path, rows: list[dict]) -> str:
    path.write_text("".join(json.dumps(row) + "\n" for row in rows))
    return str(path)


def test_businesses_are_upserted(spark, tmp_path):
    initial = [
        {
            "business_id": key,
            "is_open": 1,
            "name": " É\n",
            "hours": [None, ""],
            "attributes": [],
        }
        for key in "abc"
    ]
    updates = [
        {"business_id": "a", "is_open": 1, "name": ""},
        {"business_id": "b", "is_open": 0},
        {"business_id": "d"},
    ]
    for name, rows in (("first", initial), ("later", updates), ("again", updates)):
        loading.load_businesses(spark, dump(tmp_path / name, rows), "guide", "places")
    rows = (
        spark.table("guide.places")
        .select("business_id", "name", "hours", "attributes")
        .collect()
    )
    assert sorted(rows) == [("a", "", None, None), ("c", " É\n", [None, ""], [])]


def test_review_load_is_idempotent_with_stable_ids(spark, tmp_path):
    rows = [
        {"review_id": "r", "review_date": "2018-03-05 10:00", "text": "a\r\n🙂"}
    ] * 2
    path = dump(
        tmp_path / "dump",
        [*rows, {"review_id": "s", "review_date": "2018-02-30", "text": ""}],
    )
    loading.load_reviews(spark, path, "guide")
    table = loading.load_reviews(spark, path, "guide", files=1)
    assert len(table.inputFiles()) == 1
    assert (
        len(
            {
                row["id"]
                for row in table.collect() + spark.table("guide.reviews").collect()
            }
        )
        == 3
    )
    actual = sorted(table.select("review_id", "review_date", "text").collect())
    assert actual == [("r", date(2018, 3, 5), "a\r\n🙂")] * 2 + [("s", None, "")]


@pytest.mark.parametrize("slots", [[["b", "a"], [], None, None], [None], []])
def test_checkin_arrays_are_preserved_regardless_of_inferred_schema(
    spark, tmp_path, slots
):
    rows = [{"business_id": "x", "slots": entries} for entries in slots]
    table = loading.load_checkins(spark, dump(tmp_path / "dump", rows))
    assert table.dtypes == [
        ("id", "string"),
        ("business_id", "string"),
        ("slots", "array<string>"),
    ]
    assert [row["slots"] for row in table.collect()] == slots


def test_downstream_jobs_read_loaded_dumps(spark, tmp_path):
    users_path = dump(
        tmp_path / "users",
        [{"user_id": "u", "friends": "v"}, {"user_id": "v"}, {"user_id": "v"}, {}],
    )
    review = {
        "review_id": "r",
        "user_id": "v",
        "business_id": "b",
        "stars": 5,
        "review_date": "2018-03-05",
    }
    business = {"business_id": "b", "name": "B", "is_open": 1}
    loading.load_reviewers(spark, users_path, "dumps")
    loading.load_reviews(spark, dump(tmp_path / "reviews", [review]), "dumps")
    loading.load_businesses(spark, dump(tmp_path / "businesses", [business]), "dumps")
    recommendations = friends.friend_recommendations(spark, "database:dumps")
    assert recommendations.collect() == [("u", 1, "b", 1, "B", None, None, None)]
    assert friends.friend_network_from_dump(spark, users_path).select(
        "source_id"
    ).collect() == [("u",), ("v",)]


def test_rebuild_overwrites_area_table(spark, data_dir, odd_dir):
    profile.area_restaurants_build(spark, data_dir, "guide", "centre")
    profile.area_restaurants_build(spark, odd_dir, "guide", "centre")
    expected = profile.area_restaurants(
        *(read_table(spark, odd_dir, name) for name in ("businesses", "checkins"))
    )
    assert_same_rows(spark.table("guide.centre"), collect_rows(expected))


def test_network_export_overwrites_single_output_file(
    spark, data_dir, odd_dir, tmp_path
):
    (tmp_path / "notes.txt").write_text("kept")
    friends.friend_network_export(spark, data_dir, str(tmp_path))
    edges = friends.friend_network_export(spark, odd_dir, str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "kept"
    (file,) = tmp_path.glob("edges/*.json")
    assert_same_rows(
        edges, [json.loads(line) for line in file.read_text().splitlines()]
    )


def test_skew_handling_does_not_change_friend_recommendations(spark, data_dir):
    tables = [read_table(spark, data_dir, name) for name in ("reviewers", "reviews")]
    baseline = collect_rows(friends.recommend_from_friends(*tables))
    assert_same_rows(
        friends.recommend_from_friends(*tables, prolific_pairs=6), baseline
    )


def test_content_recommendations_for_one_user(spark, data_dir):
    by_user = group_rows(
        collect_rows(content.content_recommendations(spark, data_dir)), "user_id"
    )
    user_id = min(by_user)
    assert_same_rows(
        content.content_recommendations(spark, data_dir, user_id), by_user[user_id]
    )


def test_business_topic_model_groups_similar_documents_and_reloads(
    spark, data_dir, tmp_path
):
    rows = collect_rows(documents.business_topic_model(spark, data_dir, str(tmp_path)))
    assert all(
        len(row["mixture"]) == 20 and sum(row["mixture"]) == pytest.approx(1)
        for row in rows
    )
    weights = documents.business_tfidf(spark, data_dir).toPandas()
    word_counts = dict(weights.groupby("business_id")["term_count"].sum())
    assert {row["business_id"]: row["word_count"] for row in rows} == word_counts
    matrix = weights.pivot(index="business_id", columns="word", values="tfidf").fillna(
        0
    )
    topics = [row["top_topic"] for row in rows]
    intra_topic, inter_topic = mean_cosine_similarities(
        matrix.loc[[row["business_id"] for row in rows]].to_numpy(), topics
    )
    assert len(set(topics)) >= 3 and intra_topic > inter_topic
    assert_same_rows(
        documents.business_topic_model(spark, data_dir, model_dir=str(tmp_path)), rows
    )


def test_sentiment_correlates_with_stars_and_model_reloads(spark, data_dir, tmp_path):
    rows = collect_rows(
        sentiment.review_sentiment_scores(spark, data_dir, str(tmp_path))
    )
    reviews = read_distinct_rows(data_dir, "reviews")
    by_business = group_rows(
        (row for row in reviews if row["business_id"]), "business_id"
    )
    review_counts = {
        business_id: len(group) for business_id, group in by_business.items()
    }
    assert {row["business_id"]: row["reviews_scored"] for row in rows} == review_counts
    label_counts = Counter(
        row["stars"] == 5 for row in reviews if row["stars"] in (0, 1, 2, 5)
    )
    assert (
        rows[0]["holdout_accuracy"]
        > max(label_counts.values()) / label_counts.total() + 0.05
    )
    mean_stars = [
        fmean(review["stars"] or 0 for review in by_business[row["business_id"]])
        for row in rows
    ]
    assert correlation(mean_stars, [row["sentiment_score"] for row in rows]) > 0.5
    assert len(list((tmp_path / "scores").glob("*.json"))) == 1
    assert_same_rows(
        sentiment.review_sentiment_scores(
            spark, data_dir, model_dir=f"{tmp_path}/model"
        ),
        rows,
    )


def test_word_vector_search_favours_businesses_with_the_query_term(spark, data_dir):
    rows = collect_rows(search.keyword_search_word_vectors(spark, data_dir))
    tokenise = make_word_splitter(data_dir)
    by_business = group_rows(
        (row for row in read_distinct_rows(data_dir, "reviews") if row["business_id"]),
        "business_id",
    )
    words = {
        key: [word for row in reviews for word in tokenise(row["text"])]
        for key, reviews in by_business.items()
    }
    word_counts = Counter(word for document in words.values() for word in document)
    assert all(
        row["word_count"]
        == sum(word_counts[word] >= 5 for word in words[row["business_id"]])
        for row in rows
    )
    similarity = [
        [
            row["similarity"]
            for row in rows
            if ("omelet" in words[row["business_id"]]) == has_term
        ]
        for has_term in (0, 1)
    ]
    assert fmean(similarity[1]) > fmean(similarity[0])


def test_keyword_recommendations_are_relevant_and_reproducible_from_saved_output(
    spark, data_dir, tmp_path
):
    rows = collect_rows(search.keyword_recommendations(spark, data_dir, str(tmp_path)))
    tokenise = make_word_splitter(data_dir)
    reviews = read_distinct_rows(data_dir, "reviews")
    for keywords, recommendations in group_rows(rows, "keywords").items():
        scores = [
            row["sentiment_score"]
            for row in sorted(recommendations, key=lambda row: row["pick_rank"])
        ]
        assert len(scores) == 6 and scores == sorted(scores, reverse=True)
        top_ids, terms = {row["business_id"] for row in recommendations}, tokenise(
            keywords
        )
        hits = [
            (row["business_id"] in top_ids, word in terms)
            for row in reviews
            for word in tokenise(row["text"])
        ]
        assert fmean(hit for is_recommended, hit in hits if is_recommended) > fmean(
            hit for _, hit in hits
        )
    reloaded = group_rows(
        collect_rows(
            search.recommend_from_keywords(spark, str(tmp_path), ["Taco Lunch", "zzzz"])
        ),
        "keywords",
    )
    assert_same_rows(reloaded["Taco Lunch"], group_rows(rows, "keywords")["Taco Lunch"])
    assert len(reloaded["zzzz"]) == 6
