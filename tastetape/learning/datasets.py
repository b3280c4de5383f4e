"""Labeled datasets shared by classification, feature scoring and evaluation jobs."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.operators.lexicon import Lexicon
from tastetape.plans.workspace import materialize
from tastetape.sources.tables import (
    prepare_articles_for_word_count,
    deduplicate_articles,
    deduplicate_reviews,
    read_table,
)

# Articles on or after this date are held out from training to simulate unseen news.
NEWS_CUTOFF = datetime.date(2018, 6, 1)
REVIEW_TEST_YEAR = "2018"
STAR_CLASSES = (1, 2, 3, 4, 5)
VOTE_FEATURES = ("useful", "funny", "cool", "text_length")


def before(timestamp_col: str, cutoff_date: datetime.date) -> Column:
    """Check whether a ``timestamp_ntz`` column is earlier than the start of ``cutoff_date``."""
    return F.col(timestamp_col) < F.lit(cutoff_date.isoformat()).cast("timestamp_ntz")


def tokenize_articles(
    articles: DataFrame, lexicon: Lexicon, *columns: str
) -> DataFrame:
    """Deduplicate articles and tokenize their content, returning ``article_id``, ``columns`` and ``words``."""
    return lexicon.with_words(
        deduplicate_articles(articles).select("article_id", *columns, "content"),
        "content",
    )


def count_article_words(articles: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count the words in each distinct article's content, keyed by ``article_id``, in tasks of bounded size."""
    return lexicon.word_counts(
        prepare_articles_for_word_count(articles, "content").select(
            "article_id", "content"
        ),
        "content",
    )


def polarity() -> Column:
    """Return the sentiment label: 1 for five stars, 0 for two or fewer, otherwise null."""
    return F.when(F.col("stars") == 5, 1).when(F.col("stars") <= 2, 0)


def get_polarity_reviews(reviews: DataFrame) -> DataFrame:
    """Return deduplicated positive and negative reviews with ``review_id``, ``label``, ``is_test`` and ``text``."""
    polarity_reviews = deduplicate_reviews(
        reviews.filter((F.col("stars") == 5) | (F.col("stars") <= 2))
    )
    is_test = F.coalesce(
        F.col("review_date").startswith(REVIEW_TEST_YEAR), F.lit(False)
    )
    return polarity_reviews.select(
        "review_id", polarity().alias("label"), is_test.alias("is_test"), "text"
    )


def load_tokenized_polarity_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the polarity reviews, replace their text with tokenized ``words``, and materialize them for reuse."""
    reviews = get_polarity_reviews(read_table(spark, data_dir, "reviews"))
    return materialize(Lexicon.read(spark, data_dir).with_words(reviews, "text"))


def extract_vote_features(reviews: DataFrame) -> DataFrame:
    """Return ``stars`` and numeric features for each distinct review with a valid rating, filling nulls with 0."""
    rated_df = reviews.filter(F.col("stars").isin(*STAR_CLASSES)).withColumn(
        "text_length", F.length("text")
    )
    features = [F.zeroifnull(name).cast("double").alias(name) for name in VOTE_FEATURES]
    return deduplicate_reviews(rated_df).select("stars", *features)
