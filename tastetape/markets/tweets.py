"""Extract stock tweets from the archive, normalise their text, and count words and mentions."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.functions.dates import parse_feed_time
from tastetape.functions.text import matches, strip_accents
from tastetape.markets.prices import get_closing_prices
from tastetape.operators.calendar import roll_forward
from tastetape.operators.lexicon import Lexicon
from tastetape.operators.lookup import WordList
from tastetape.operators.ranking import top_k
from tastetape.plans.parallel import spread, run_concurrently
from tastetape.plans.workspace import materialize, resolve_output_folder
from tastetape.registry import job
from tastetape.sources.filesystem import Folder
from tastetape.sources.stored import replace_partitions
from tastetape.sources.tables import SCHEMAS, read_table

# Stocks that get their own category, in order of precedence.
FEATURED_SYMBOLS = ("QALPO", "QBORU", "QCENI", "QDUNA", "QELMY")
# Words too common in the feed to be informative in a word cloud.
FEED_STOP_WORDS = ("food", "now", "one", "rt", "url")
# Regex patterns and their placeholders. Order matters: each is applied to the output of the previous one.
PLACEHOLDERS = (
    (r"RT", "{RT|RETWEET}"),
    (r"http\S+", "{URL}"),
    (r"\$(\d+)", "{NUMBER|$1}"),
    (r"(\d+)", "{NUMBER|$1}"),
    (r"\$(\w+)", "{TICKER|$1}"),
    (r"#(\w+)", "{HASH|$1}"),
    (r"@(\w+)", "{USER|$1}"),
)


def extract_cashtags(text: Column | str) -> Column:
    """Extract ticker symbols from cashtags such as ``$ABC`` or ``$ABC.D``."""
    return matches(text, r"\$([A-Z]+(?:\.[A-Z]+)?)", 1)


def label_stock_tweets(tweets: DataFrame, symbols: WordList) -> DataFrame:
    """Return English stock tweets with a ``category``: the highest-priority featured symbol mentioned, or 'General'."""
    tagged = tweets.filter(F.col("lang") == "en").withColumn(
        "tags", extract_cashtags("text")
    )
    featured_symbol = F.coalesce(
        *[
            F.when(F.array_contains("tags", symbol), symbol)
            for symbol in FEATURED_SYMBOLS
        ]
    )
    with_known_tags = symbols.keep(
        tagged.withColumn("category", featured_symbol), "tags"
    )
    labelled = with_known_tags.withColumn(
        "category", F.coalesce("category", F.when(F.size("tags") > 0, "General"))
    )
    return labelled.filter(F.col("category").isNotNull()).drop("tags")


def insert_placeholders(text: Column | str) -> Column:
    """Replace retweet markers, URLs, numbers, cashtags, hashtags and mentions with placeholders, and strip accents."""
    for pattern, placeholder in PLACEHOLDERS:
        text = F.regexp_replace(text, pattern, placeholder)
    return strip_accents(text)


def tweet_tokens(tweets: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Tokenise ``tagged`` into ASCII alphanumeric ``tokens``, dropping ``{TYPE|value}`` placeholders."""
    plain_text = F.regexp_replace(
        F.regexp_replace("tagged", r"\{\w+\|\w+\}", ""), r"[^A-Za-z0-9\s]", ""
    )
    tokenised = lexicon.with_words(
        tweets.withColumn("plain", plain_text), "plain", pattern=r"\S+"
    )
    return tokenised.withColumnRenamed("words", "tokens")


def count_mentions_per_trading_day(tweets: DataFrame, prices: DataFrame) -> DataFrame:
    """Count distinct tweets per symbol and trading day, rolling non-trading days forward to the next trading day."""
    day = parse_feed_time("created_at").cast("date").alias("day")
    mentions = tweets.select(
        "tweet_id", day, F.explode(extract_cashtags("text")).alias("symbol")
    )
    mentions, prices = run_concurrently(
        tweets.sparkSession, lambda: materialize(mentions), lambda: materialize(prices)
    )
    aligned = roll_forward(
        mentions.dropna(), "day", prices, "trade_date", keys=["symbol"]
    )
    counts = aligned.groupBy("symbol", "trade_date").agg(
        F.count_distinct("tweet_id").alias("tweet_count")
    )
    return counts.join(prices, ["symbol", "trade_date"])


@job
def parse_tweet_archive(
    spark: SparkSession,
    archive_path: str,
    data_dir: str,
    output_dir: str,
    days: Sequence[datetime.date] | None = None,
) -> DataFrame:
    """Extract stock tweets from an archive of ``yyyy/MM/dd`` folders and write them partitioned by month and day.

    The tracked stocks are those quoted in ``data_dir``. Each day overwrites its own partition, so reprocessing
    a day is idempotent. If ``days`` is omitted, the whole archive is read.
    """
    paths = (
        [archive_path]
        if days is None
        else sorted({f"{archive_path}/{day:%Y/%m/%d}" for day in days})
    )
    existing_paths = [path for path in paths if Folder(spark, path).exists()]
    archive = spark.read.schema(SCHEMAS["tweets"]).json(
        existing_paths, recursiveFileLookup=True
    )
    day = F.regexp_extract("_metadata.file_path", r"(\d{4}/\d\d/\d\d)/[^/]+\z", 1)
    archive = archive.withColumn("day", F.translate(day, "/", "-"))

    symbols = WordList(
        read_table(spark, data_dir, "stock_prices").select("symbol").distinct()
    )
    stock_tweets = label_stock_tweets(archive, symbols).select(
        "tweet_id",
        F.concat(parse_feed_time("created_at").cast("string"), F.lit(" +0000")).alias(
            "created_at"
        ),
        "category",
        "text",
        "favorite_count",
        "retweet_count",
        "reply_count",
        "quote_count",
        "author.followers_count",
        F.substring("day", 1, 7).alias("month"),
        "day",
    )
    replace_partitions(stock_tweets, output_dir, "month", "day", file_format="json")
    return spark.read.schema(stock_tweets.schema).json(output_dir).drop("month", "day")


@job
def tweet_reformat_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalise and tokenise English tweets, appending the results to the ``rewritten`` and ``tokens`` folders."""
    folder = resolve_output_folder(spark, output_dir, "tweet-tokens")
    english_tweets = read_table(spark, data_dir, "tweets").filter(
        (F.col("lang") == "en") & F.col("text").isNotNull()
    )
    author_columns = ["followers_count", "favourites_count", "friends_count"]
    texts = spread(
        english_tweets.select(
            "tweet_id", "text", *[f"author.{name}" for name in author_columns]
        )
    )
    normalised = materialize(
        texts.select(
            "tweet_id", insert_placeholders("text").alias("tagged"), *author_columns
        )
    )
    tokens = tweet_tokens(normalised, Lexicon.read(spark, data_dir))
    run_concurrently(
        spark,
        lambda: normalised.write.mode("append").json(f"{folder}/rewritten"),
        lambda: tokens.drop("tagged").write.mode("append").json(f"{folder}/tokens"),
    )
    return tokens.select("tweet_id", "tagged", "tokens", *author_columns)


@job
def tweet_word_frequencies(
    spark: SparkSession, data_dir: str, limit: int = 1_000
) -> DataFrame:
    """Return the most frequent words in deduplicated English tweets, for use in a word cloud."""
    english_tweets = read_table(spark, data_dir, "tweets").filter(
        (F.col("lang") == "en") & F.col("text").isNotNull()
    )
    texts = english_tweets.select("tweet_id", "text").distinct()
    without_urls = texts.select(F.regexp_replace("text", r"http\S*", "").alias("text"))
    tokens = (
        Lexicon.read(spark, data_dir)
        .tokens(without_urls, "text")
        .filter(~F.col("word").isin(*FEED_STOP_WORDS))
    )
    counts = tokens.groupBy("word").agg(F.count("*").alias("occurrences"))
    return top_k(counts, [F.desc("occurrences"), "word"], limit, "word_rank")


@job
def cashtag_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join tweet counts to closing prices by stock and trading day."""
    prices = get_closing_prices(read_table(spark, data_dir, "stock_prices"))
    return count_mentions_per_trading_day(read_table(spark, data_dir, "tweets"), prices)
