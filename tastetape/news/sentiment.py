"""Lexicon-based sentiment analysis of news headlines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.operators.lexicon import Lexicon
from tastetape.operators.ranking import top_k_per_group
from tastetape.registry import job
from tastetape.sources.tables import read_table

POLARITIES = ("positive", "neutral", "negative")
BUCKET_DAYS = 5
# Normalises a valence sum to the range (-1, 1), as in Hutto and Gilbert (2014).
NORMALISATION_ALPHA = 15
# Headlines of up to this many characters are fragments and count as neutral.
FRAGMENT_LENGTH = 3


def polarity_name(valence: Column) -> Column:
    """Label a valence as 'positive', 'negative' or 'neutral' based on its sign."""
    return (
        F.when(valence > 0, "positive")
        .when(valence < 0, "negative")
        .otherwise("neutral")
    )


def normalise_valence(valence: Column) -> Column:
    """Normalise a summed valence to a score between -1 and 1."""
    return valence / F.sqrt(valence * valence + NORMALISATION_ALPHA)


def select_dated_headlines(articles: DataFrame, *columns: str) -> DataFrame:
    """Select ``article_id``, ``news_date``, the ``text`` to score and ``columns`` from rows with a publication date."""
    return articles.filter(F.col("published_at").isNotNull()).select(
        "article_id",
        F.col("published_at").cast("date").alias("news_date"),
        F.when(F.length("headline") > FRAGMENT_LENGTH, F.col("headline")).alias("text"),
        *columns,
    )


def score_headlines(articles: DataFrame, lexicon: Lexicon, *columns: str) -> DataFrame:
    """Return ``news_date``, ``score``, ``polarity`` and the given ``columns`` for each distinct dated article."""
    score_cols = {
        "score": normalise_valence(F.col("valence")),
        "polarity": polarity_name(F.col("valence")),
    }
    return lexicon.valences(
        select_dated_headlines(articles, *columns), "text"
    ).withColumns(score_cols)


@job
def headline_sentiment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's positive, neutral and negative headlines and average their scores."""
    scored = score_headlines(
        read_table(spark, data_dir, "news_articles"), Lexicon.read(spark, data_dir)
    )
    mean_score = F.avg("score")
    return scored.groupBy("news_date").agg(
        F.count("*").alias("headlines"),
        *[F.count_if(F.col("polarity") == name).alias(name) for name in POLARITIES],
        # Zero out floating-point error so that scores that cancel give 0 regardless of summation order.
        F.when(F.abs(mean_score) <= 1e-12, 0.0)
        .otherwise(mean_score)
        .alias("mean_score"),
    )


@job
def sentiment_buckets_vs_index(
    spark: SparkSession, data_dir: str, bucket_days: int = BUCKET_DAYS
) -> DataFrame:
    """Compare positive and negative headline shares on trading days with the mean index, per ``bucket_days`` days."""
    index_prices = read_table(spark, data_dir, "index_prices")
    min_date, max_date = index_prices.agg(
        F.min("trade_date"), F.max("trade_date")
    ).first()
    start_date = F.lit(min_date).cast("date")
    daily = index_prices.join(
        headline_sentiment_daily(spark, data_dir),
        F.col("trade_date") == F.col("news_date"),
        "left",
    )
    daily = daily.withColumn(
        "bucket", F.floor(F.datediff("trade_date", start_date) / bucket_days)
    )
    all_buckets = spark.range(
        0,
        (max_date - min_date).days // bucket_days + 1 if min_date else 0,
        numPartitions=1,
    )
    daily = daily.unionByName(all_buckets.toDF("bucket"), allowMissingColumns=True)
    buckets = daily.groupBy("bucket").agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in ("headlines", *POLARITIES)],
        F.avg("index_value").alias("mean_index"),
    )
    return buckets.select(
        F.date_add(start_date, (F.col("bucket") * bucket_days).cast("int")).alias(
            "bucket_start"
        ),
        *POLARITIES,
        *[
            F.try_divide(name, "headlines").alias(f"{name}_share")
            for name in ("positive", "negative")
        ],
        "mean_index",
    )


@job
def headline_word_clouds(
    spark: SparkSession, data_dir: str, limit: int = 3_000
) -> DataFrame:
    """Return the most frequent headline words per quarter and polarity, excluding neutral headlines."""
    lexicon = Lexicon.read(spark, data_dir)
    scored = score_headlines(
        read_table(spark, data_dir, "news_articles"), lexicon, "headline"
    )
    non_neutral = scored.filter(F.col("valence") != 0)
    headlines = non_neutral.select(
        F.trunc("news_date", "quarter").alias("quarter_start"), "polarity", "headline"
    )
    counts = lexicon.word_counts(headlines, "headline").withColumnRenamed(
        "count", "occurrences"
    )
    return top_k_per_group(
        counts,
        ["quarter_start", "polarity"],
        [F.desc("occurrences"), "word"],
        limit,
        "word_rank",
    )
