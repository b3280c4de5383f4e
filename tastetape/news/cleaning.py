"""Build the cleaned news table for downstream jobs, and the histogram used to choose its length limits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.operators.lexicon import Lexicon
from tastetape.operators.summaries import histogram
from tastetape.plans.parallel import with_pushdown_barrier
from tastetape.plans.workspace import resolve_output_table_path, store_table
from tastetape.registry import job
from tastetape.sources.tables import deduplicate_articles, read_table

# Advertising labels that page extraction leaves at the start of an article.
BOILERPLATE_PATTERN = r"\A(?:Supported by)?(?:AdvertisementSupported by)?"


def clean_articles(
    articles: DataFrame, lexicon: Lexicon, min_words: int = 21, max_words: int = 1_199
) -> DataFrame:
    """Deduplicate articles that have a date and content, strip boilerplate, filter by word count and lemmatise."""
    deduped = deduplicate_articles(
        articles.filter(
            F.col("published_at").isNotNull() & F.col("content").isNotNull()
        )
    )
    cleaned = deduped.withColumn(
        "content", F.regexp_replace("content", BOILERPLATE_PATTERN, "")
    )
    documents = with_pushdown_barrier(
        lexicon.with_words(cleaned.withColumn("text", F.col("content")), "text"),
        "words",
    )
    return lexicon.lemmatise(
        documents.filter(F.size("words").between(min_words, max_words))
    ).select(
        "article_id",
        F.col("published_at").cast("date").alias("news_date"),
        "headline",
        "content",
        F.size("words").alias("content_length"),
        F.col("words").alias("lemmas"),
    )


@job
def news_preprocess(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild ``processed_news``, the table of cleaned, lemmatised articles."""
    cleaned = clean_articles(
        read_table(spark, data_dir, "news_articles"), Lexicon.read(spark, data_dir)
    )
    return store_table(
        cleaned, resolve_output_table_path(spark, output_dir, "processed_news")
    )


@job
def news_length_histogram(
    spark: SparkSession, data_dir: str, bins: int = 1_000
) -> DataFrame:
    """Compute a histogram of article word counts with equal-width bins."""
    documents = Lexicon.read(spark, data_dir).with_words(
        read_table(spark, data_dir, "news_articles"), "content"
    )
    lengths = deduplicate_articles(
        documents.select("article_id", F.size("words").alias("length"))
    )
    return histogram(lengths, "length", bins, at_least=1).withColumnRenamed(
        "rows", "articles"
    )
