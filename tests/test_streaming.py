"""Each stream is stopped, forced to replay its last batch, and resumed. All tweets and reviews are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pytest
from tastetape.sources.tables import read_table
from tastetape.streaming import jobs
from tests.support import write_table, write_tables


@pytest.fixture
def run_interrupted(spark, tmp_path):
    def run(stream_job, table: str, batches: list[list[dict]], **options):
        feed_dir = tmp_path / "feed"
        output_dir = tmp_path / "out"
        feed_dir.mkdir()
        for batch_id, rows in enumerate(batches):
            # Delete the previous batch's commit file to simulate a failure just before the commit.
            for commit_file in Path(output_dir, "checkpoint", "commits").glob(
                f"*{batch_id - 1}*"
            ):
                commit_file.unlink()
            write_table(feed_dir / f"{batch_id}.parquet", table, rows)
            result = stream_job(
                spark, feed_path=str(feed_dir), output_dir=str(output_dir), **options
            )
        return result

    return run


def test_tweets_are_appended_once_and_unchanged(run_interrupted):
    text = ' "$QALPO", a\\"b\r\nc\n '
    created_at = "Sun Feb 25 22:22:12 -0500 2018"
    featured = {
        "tweet_id": 1,
        "lang": "en",
        "text": text,
        "created_at": created_at,
        "retweet_count": 0,
    }
    excluded = [
        featured | {"lang": "de"},
        featured | {"text": "$QALPO.B"},
        {"tweet_id": 2},
    ]
    result = run_interrupted(
        jobs.stream_featured_tweets, "tweets", [[featured, *excluded], [featured]]
    )
    assert result.collect() == [(1, "2018-02-26 03:22:12", text, 0, None)] * 2


def test_headline_counts_include_late_articles_and_exclude_duplicates(
    run_interrupted, odd_dir
):
    on_time = {
        "article_id": 1,
        "published_at": datetime(1970, 1, 10, 23),
        "headline": "great day",
    }
    late = {"article_id": 2, "published_at": datetime(1969, 12, 31), "headline": "bad"}
    batches = [
        [on_time, on_time, {"article_id": 3}],
        [on_time, late, on_time | {"article_id": 4}],
    ]
    result = run_interrupted(
        jobs.stream_headline_counts, "news_articles", batches, data_dir=odd_dir
    )
    assert sorted(result.collect()) == [
        (date(1969, 12, 27), "neutral", 1),
        (date(1970, 1, 6), "positive", 2),
    ]


def test_bounded_state_still_deduplicates_and_counts_old_articles(
    spark, odd_dir, tmp_path
):
    recent = {"article_id": 1, "published_at": datetime(1970, 1, 10)}
    old = {"article_id": 2, "published_at": datetime(1960, 1, 4)}
    (tmp_path / "feed").mkdir()
    for batch_id, rows in enumerate([[recent], [recent, old]]):
        write_table(tmp_path / "feed" / f"{batch_id}.parquet", "news_articles", rows)
    paths = str(tmp_path / "feed"), odd_dir, str(tmp_path / "out")
    result = jobs.stream_headline_counts(
        spark, *paths, files_per_batch=1, memory_days=1
    )
    assert [row["articles"] for row in result.collect()] == [1, 1]


@pytest.mark.parametrize("shuffle_partitions, asked", [(None, 3), ("200", None)])
def test_state_partitions_are_set_without_changing_session_config(
    spark, odd_dir, tmp_path, shuffle_partitions, asked
):
    session = spark.newSession()
    config_key = "spark.sql.shuffle.partitions"
    session.conf.unset(config_key)
    if shuffle_partitions:
        session.conf.set(config_key, shuffle_partitions)
    feed_dir = write_tables(
        tmp_path / "feed",
        news_articles=[{"article_id": 1, "published_at": datetime(2018, 1, 1)}],
    )
    assert (
        jobs.stream_headline_counts(
            session, feed_dir, odd_dir, str(tmp_path), state_partitions=asked
        ).count()
        == 1
    )
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == (
        asked or spark.sparkContext.defaultParallelism
    )
    assert session.conf.get(config_key, None) == shuffle_partitions


def test_streaming_sentiment_model_counts_each_review_once(run_interrupted, odd_dir):
    first = {"review_id": "a", "stars": 5, "text": "Good good food"}
    later = [
        {"review_id": "b", "stars": 0, "text": "the food"},
        {"review_id": "c", "stars": 1, "text": "the"},
    ]
    batches = [[first, {"review_id": "d", "stars": 3, "text": "fine"}], [first, *later]]
    result = run_interrupted(
        jobs.stream_sentiment_model, "reviews", batches, data_dir=odd_dir
    )
    assert sorted(result.collect()) == [
        (0, "food", 1, 1, 2 / 3),
        (1, "food", 1, 1, 0.4),
        (1, "good", 2, 1, 0.6),
    ]
