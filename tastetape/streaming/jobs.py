"""Structured Streaming jobs. Each writes its output and checkpoint under ``output_dir``.

By default a job stops after processing all available data, which suits scheduled runs; ``follow`` keeps it running.
Jobs that deduplicate by id retain state indefinitely, or only for the last ``memory_days`` days if set.
``state_partitions`` defaults to the number of cores.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.functions import vectors
from tastetape.functions.dates import parse_feed_time
from tastetape.learning.datasets import before, tokenize_articles, polarity
from tastetape.markets.tweets import FEATURED_SYMBOLS, extract_cashtags
from tastetape.news.sentiment import BUCKET_DAYS, score_headlines
from tastetape.operators.lexicon import Lexicon
from tastetape.operators.vocabulary import Corpus
from tastetape.plans.workspace import intermediates_released, materialize, store_table
from tastetape.registry import job
from tastetape.sources.files import CSV_OPTIONS, read_csv
from tastetape.sources.filesystem import Folder
from tastetape.sources.stored import CountTable
from tastetape.sources.tables import read_table
from tastetape.streaming.feeds import (
    make_count_batch_handler,
    deduplicate_stream,
    read_feed,
    run_feed,
)
from tastetape.topics.model import TopicModel


def _word_probabilities(model: DataFrame) -> DataFrame:
    """Compute each word's Laplace-smoothed ``probability`` under both labels of a stored sentiment model."""
    is_word = F.col("word").isNotNull()
    label_totals = model.groupBy("label").agg(
        F.sum(F.when(~is_word, F.col("count"))).alias("label_reviews"),
        F.sum(F.when(is_word, F.col("count"))).alias("total"),
    )
    vocab_size = model.agg(F.count_distinct("word")).first()[0]
    words = (
        model.filter(is_word)
        .withColumnRenamed("count", "occurrences")
        .join(F.broadcast(label_totals), "label")
    )
    probability = (F.col("occurrences") + 1) / (F.col("total") + vocab_size)
    return words.select(
        "label",
        "word",
        "occurrences",
        "label_reviews",
        probability.alias("probability"),
    )


@job
def stream_featured_tweets(
    spark: SparkSession,
    feed_path: str,
    output_dir: str,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Append incoming English tweets about the featured stocks to the ``tweets`` CSV directory."""
    is_featured = F.arrays_overlap(
        extract_cashtags("text"), F.lit(list(FEATURED_SYMBOLS))
    )
    tweets = read_feed(spark, feed_path, "tweets", files_per_batch).filter(
        (F.col("lang") == "en") & is_featured
    )
    created_at = parse_feed_time("created_at").cast("string").alias("created_at")
    output = tweets.select(
        "tweet_id", created_at, "text", "retweet_count", "favorite_count"
    )
    path = f"{output_dir}/tweets"
    # An explicit line separator stops the CSV library from normalizing carriage returns inside the tweet text.
    writer = output.writeStream.format("csv").options(
        **CSV_OPTIONS, lineSep="\n", path=path
    )
    run_feed(spark, writer, output_dir, follow)
    return read_csv(spark, path, output.schema.toDDL(), lineSep="\n", multiLine="true")


@job
def stream_headline_counts(
    spark: SparkSession,
    feed_path: str,
    data_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    follow: bool = False,
    memory_days: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain running ``counts`` of positive, neutral and negative headlines per five-day bucket.

    Each article is counted once, even if it arrives late or is duplicated.
    """
    lexicon = Lexicon.read(spark, data_dir)
    table = CountTable(
        spark,
        f"{output_dir}/counts",
        "bucket_start date, polarity string, count bigint",
    )

    def count_batch(articles: DataFrame) -> DataFrame:
        bucket_start = F.date_sub(
            "news_date", F.pmod(F.unix_date("news_date"), F.lit(BUCKET_DAYS))
        )
        return (
            score_headlines(articles, lexicon)
            .groupBy(bucket_start.alias("bucket_start"), "polarity")
            .count()
        )

    feed = read_feed(spark, feed_path, "news_articles", files_per_batch).filter(
        F.col("published_at").isNotNull()
    )
    deduplicated = deduplicate_stream(
        feed.select("article_id", "published_at", "headline"), "article_id", memory_days
    )
    writer = deduplicated.writeStream.foreachBatch(
        make_count_batch_handler(table, count_batch)
    )
    run_feed(spark, writer, output_dir, follow, state_partitions)
    return table.read().withColumnRenamed("count", "articles")


@job
def stream_sentiment_model(
    spark: SparkSession,
    feed_path: str,
    data_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    follow: bool = False,
    memory_days: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Incrementally update a naive Bayes sentiment ``model`` from incoming reviews.

    The model stores a count per label and word. Rows with a null word hold the label's review count.
    """
    lexicon = Lexicon.read(spark, data_dir)
    table = CountTable(
        spark, f"{output_dir}/model", "label int, word string, count bigint"
    )

    def count_batch(reviews: DataFrame) -> DataFrame:
        tokens = lexicon.tokens(reviews.select("label", "text"), "text")
        count_keys = F.when(
            F.col("position") == 0, F.array("word", F.lit(None))
        ).otherwise(F.array("word"))
        return (
            tokens.select("label", F.explode(count_keys).alias("word"))
            .groupBy("label", "word")
            .count()
        )

    feed = read_feed(spark, feed_path, "reviews", files_per_batch).withColumn(
        "label", polarity()
    )
    deduplicated = deduplicate_stream(
        feed.select("review_id", "label", "text").dropna(), "review_id", memory_days
    )
    writer = deduplicated.writeStream.foreachBatch(
        make_count_batch_handler(table, count_batch)
    )
    run_feed(spark, writer, output_dir, follow, state_partitions)
    return _word_probabilities(materialize(table.read()))


@job
def train_feed_topics(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    fetched_before: datetime.date,
    topics: int = 10,
) -> None:
    """Train a topic model on news fetched before the cutoff date and save it for ``stream_article_topics``."""
    articles = read_table(spark, data_dir, "news_articles").filter(
        before("fetched_at", fetched_before)
    )
    corpus = Corpus.of(
        materialize(tokenize_articles(articles, Lexicon.read(spark, data_dir))),
        min_documents=2,
    )
    TopicModel.fit(corpus, topics).save(model_dir)


@job
def stream_article_topics(
    spark: SparkSession,
    feed_path: str,
    data_dir: str,
    model_dir: str,
    output_dir: str,
    fetched_since: datetime.date | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
    memory_days: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Deduplicate incoming articles, infer their topics with a saved model and append the results to ``mixtures``.

    Each micro-batch overwrites its own partition of the table, so replays are idempotent.
    """
    lexicon = Lexicon.read(spark, data_dir)
    model = TopicModel.load(spark, model_dir)
    path = f"{output_dir}/mixtures"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with intermediates_released():
            mixtures = model.infer(lexicon.with_words(batch, "content")).drop("words")
            store_table(
                mixtures.withColumn("top_topic", vectors.argmax("mixture")),
                f"{path}/batch={batch_id}",
            )

    feed = read_feed(spark, feed_path, "news_articles", files_per_batch)
    feed = feed.filter(~before("fetched_at", fetched_since)) if fetched_since else feed
    deduplicated = deduplicate_stream(
        feed.select("article_id", "content"), "article_id", memory_days
    )
    run_feed(
        spark,
        deduplicated.writeStream.foreachBatch(write_batch),
        output_dir,
        follow,
        state_partitions,
    )
    reader = spark.read.schema(
        "article_id bigint, word_count bigint, mixture array<double>, top_topic int"
    )
    stored = reader.parquet(*([path] if Folder(spark, path).exists() else []))
    return stored.select(
        "article_id", F.col("word_count").cast("int"), "mixture", "top_topic"
    )
