"""Task size for per-business word counts stays bounded as review volume grows. All reviews are synthetic."""

from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tastetape.dining import documents, search
from tastetape.operators.lexicon import Lexicon
from tastetape.plans.bounds import create_local_dataframe
from tastetape.plans.parallel import COUNTED_BYTES_SETTING
from tests.support import write_tables

REVIEW_SCHEMA = "review_id string, business_id string, text string"


@pytest.fixture
def lexicon(spark):
    return Lexicon(
        create_local_dataframe(spark, [("the", True)], "word string, is_stop boolean")
    )


@pytest.fixture
def counted_texts(lexicon, monkeypatch):
    """Capture the texts ``count_business_words`` passes to ``word_counts``, adding the partition ID as ``task``."""
    captured_dfs = []
    original_word_counts = lexicon.word_counts

    def word_counts_spy(texts_df, *args, **kwargs):
        captured_dfs.append(texts_df)
        return original_word_counts(texts_df, *args, **kwargs)

    def capture_texts(reviews_df):
        documents.count_business_words(reviews_df, lexicon, by_business=True)
        return captured_dfs.pop().withColumn("task", F.spark_partition_id())

    monkeypatch.setattr(lexicon, "word_counts", word_counts_spy)
    return capture_texts


@pytest.mark.parametrize("rows, tasks", [(100, 8), (2_000, 20), (4_000, 40)])
def test_partition_count_scales_with_review_volume(
    spark, settings, counted_texts, rows, tasks
):
    settings({"spark.sql.shuffle.partitions": "8", COUNTED_BYTES_SETTING: "500"})
    reviews_df = spark.range(rows).selectExpr(
        "id AS review_id", "id div 10 AS business_id", "'a b a' AS text"
    )
    texts_df = counted_texts(reviews_df)
    assert texts_df.rdd.getNumPartitions() == tasks
    assert texts_df.select("business_id", "task").distinct().count() == rows // 10


@pytest.mark.parametrize("job", [documents.business_tfidf, search.keyword_search_tfidf])
def test_tfidf_jobs_limit_text_bytes_per_partition(spark, settings, tmp_path, job):
    settings({COUNTED_BYTES_SETTING: "50"})
    reviews = [
        {"review_id": str(i), "business_id": str(i // 2), "text": "a b a"}
        for i in range(200)
    ]
    with mock.patch.object(
        Lexicon, "word_counts", autospec=True, side_effect=Lexicon.word_counts
    ) as word_counts_spy:
        job(spark, write_tables(tmp_path, reviews=reviews, lexicon=[]))
    assert word_counts_spy.call_args.args[1].rdd.getNumPartitions() == 20


@pytest.mark.parametrize(
    "text", ["concat('w', id)", "'tasty'"], ids=["different texts", "one text"]
)
@pytest.mark.parametrize(
    "task_bytes, partitions",
    [(500, 8), (2**22, 20)],
    ids=["much text", "many partitions"],
)
def test_skewed_business_is_split_across_partitions(
    spark, like_a_cluster, settings, counted_texts, text, task_bytes, partitions
):
    settings(
        {
            COUNTED_BYTES_SETTING: str(task_bytes),
            "spark.sql.shuffle.partitions": str(partitions),
        }
    )
    texts_df = counted_texts(
        spark.range(2_000).selectExpr(
            "id AS review_id", "'big' AS business_id", f"{text} AS text"
        )
    )
    assert max(Counter(texts_df.select("task").collect()).values()) < 2_000 / 3


def test_word_counts_do_not_shuffle_after_tokenization(spark, lexicon, capsys):
    texts_df = documents.partition_texts_by_business(
        create_local_dataframe(spark, [("1", "a", "taco")], REVIEW_SCHEMA)
    )
    lexicon.word_counts(texts_df, "text", keep_empty=True).explain()
    plan_after_explode, _, plan_before_explode = capsys.readouterr().out.partition(
        "Generate"
    )
    assert "Exchange" in plan_before_explode and "Exchange" not in plan_after_explode


@pytest.mark.parametrize(
    "by_business, task_bytes", [(True, 40), (True, 2**22), (False, 2**22)]
)
def test_duplicate_edge_case_reviews_are_counted_once(
    spark, like_a_cluster, settings, lexicon, by_business, task_bytes
):
    settings({COUNTED_BYTES_SETTING: str(task_bytes)})
    skewed_rows = [
        (f"r{i}", "big", text)
        for i, text in enumerate(["Taco the taco", "rice taco", None, ""] * 5)
    ]
    edge_cases = [
        ("1", "a", "taco"),
        ("2", "mute", None),
        ("3", "stop", "The"),
        ("4", None, "lost"),
        ("4", "b", "rice"),
    ]
    rows = [
        *skewed_rows,
        *skewed_rows,
        *edge_cases,
        *edge_cases,
        (None, "c", "soup"),
        (None, "c", "soup"),
    ]
    counts_df = documents.count_business_words(
        create_local_dataframe(spark, rows, REVIEW_SCHEMA), lexicon, by_business
    )
    expected = [
        ("big", "taco", 15),
        ("big", "rice", 5),
        ("a", "taco", 1),
        ("b", "rice", 1),
        ("c", "soup", 1),
    ]
    assert counts_df.dtypes == [
        ("business_id", "string"),
        ("word", "string"),
        ("count", "bigint"),
    ]
    assert Counter(counts_df.collect()) == Counter(
        [*expected, ("big", None, 0), ("mute", None, 0), ("stop", None, 0)]
    )


def test_deduplicates_review_id_across_businesses(spark, lexicon):
    reviews_df = create_local_dataframe(
        spark, [("1", "a", "taco"), ("1", "b", "taco")], REVIEW_SCHEMA
    )
    counts_df = documents.count_business_words(reviews_df, lexicon, by_business=True)
    assert counts_df.select("word", "count").collect() == [("taco", 1)]


def test_empty_input_returns_no_counts(spark, lexicon):
    assert (
        documents.count_business_words(
            create_local_dataframe(spark, [], REVIEW_SCHEMA), lexicon, by_business=True
        ).collect()
        == []
    )
