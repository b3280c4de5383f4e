"""Input tables, each stored as a Parquet file or directory named ``<name>.parquet`` in a data directory.

Pass ``database:NAME`` instead of a directory to read that database's tables, such as those written by the dump loaders.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastetape.plans.parallel import repartition_fixed, repartition_for_word_count

DATABASE_PREFIX = "database:"

SCHEMAS = {
    "businesses": """
        business_id string, name string, neighborhood string, address string, city string, state string,
        postal_code string, latitude float, longitude float, stars float, review_count bigint, is_open int,
        attributes array<string>, categories string, hours array<string>""",
    "reviewers": "user_id string, name string, review_count bigint, friends string",
    "reviews": """
        review_id string, user_id string, business_id string, stars bigint, review_date string, text string,
        useful bigint, funny bigint, cool bigint""",
    "checkins": "business_id string, slots array<string>",
    "tweets": """
        tweet_id bigint, fetched_at timestamp_ntz, created_at string, text string, lang string,
        author struct<screen_name: string, followers_count: bigint, favourites_count: bigint,
                      friends_count: bigint>,
        favorite_count bigint, retweet_count bigint, reply_count bigint, quote_count bigint""",
    "news_articles": """
        article_id bigint, publisher string, published_at timestamp_ntz, fetched_at timestamp_ntz,
        section string, category string, headline string, content string, translation string""",
    "crawl_files": """
        file_id bigint, publisher string, kind string, file_path string, fetched_at timestamp_ntz,
        body string""",
    "stock_prices": """
        symbol string, trade_date date, open_price double, close_price double, volume bigint,
        fetched_at timestamp_ntz""",
    "index_prices": "trade_date date, index_value double, high_value double, low_value double",
    "lexicon": """
        word string, lemma string, word_class string, is_stop boolean, valence double,
        embedding array<float>""",
    "school_records": "record_id bigint, dataset string, raw_line string",
    "tagged_passages": "passage_id bigint, is_test boolean, markup string, second_markup string",
    "sentiment_modifiers": "word string, role string, strength double",
    "corpus_files": "file_id bigint, layout string, body string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Timestamps are timezone-naive and represent UTC."""
    if str(data_dir).startswith(DATABASE_PREFIX):
        return spark.table(f"{data_dir.removeprefix(DATABASE_PREFIX)}.{name}").to(
            StructType.fromDDL(SCHEMAS[name])
        )
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate by ``review_id``. Duplicates are identical, so filter first to allow predicate pushdown."""
    return reviews.dropDuplicates(["review_id"])


def deduplicate_articles(articles: DataFrame) -> DataFrame:
    """Deduplicate by ``article_id``. Duplicates are identical, so filter first to allow predicate pushdown."""
    return articles.dropDuplicates(["article_id"])


def prepare_articles_for_word_count(
    articles: DataFrame, text_col: str | None = None
) -> DataFrame:
    """Repartition and deduplicate articles for word counting.

    Partitions are not coalesced, because counting words takes far more memory than the text itself.
    If ``text_col`` names the column to be counted, the amount of text per task is bounded.
    """
    repartitioned = (
        repartition_for_word_count(articles, "article_id", text_col)
        if text_col
        else repartition_fixed(articles, "article_id")
    )
    return deduplicate_articles(repartitioned)
