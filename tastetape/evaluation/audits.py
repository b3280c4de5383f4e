"""Data profiling and quality audits for the raw tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.operators.calendar import find_calendar_gaps
from tastetape.operators.summaries import describe, key_repeats
from tastetape.registry import job
from tastetape.sources.tables import deduplicate_reviews, read_table

JOIN_KEYS = {
    "reviews": ["review_id"],
    "checkins": ["business_id"],
    "tweets": ["tweet_id"],
    "news_articles": ["article_id"],
    "stock_prices": ["symbol", "trade_date"],
}


@job
def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate join keys in each raw table, since they cause join fan-out."""
    audits = (
        key_repeats(read_table(spark, data_dir, table), key_cols).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, key_cols in JOIN_KEYS.items()
    )
    return reduce(DataFrame.union, audits)


@job
def news_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date ranges in which a publisher has no articles, since gaps distort time series counts."""
    articles = read_table(spark, data_dir, "news_articles")
    return find_calendar_gaps(
        articles, F.col("published_at").cast("date"), ["publisher"]
    )


@job
def review_length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of review text length for each star rating."""
    reviews = read_table(spark, data_dir, "reviews").filter(F.col("text").isNotNull())
    lengths = deduplicate_reviews(
        reviews.select("review_id", "stars", F.length("text").alias("length"))
    )
    return describe(lengths, "length", keys=["stars"]).withColumnRenamed(
        "rows", "review_total"
    )
