"""Parse publishers' search-result files and reconcile their entries with the downloaded pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.functions.dates import leading_date
from tastetape.plans.parallel import run_concurrently
from tastetape.plans.workspace import materialize, resolve_output_folder, store_table
from tastetape.registry import job
from tastetape.sources.tables import read_table

# Per-publisher mapping from output column to JSON field path.
PUBLISHER_FIELD_MAPPINGS = {
    "gazette": {
        "story_id": "_id",
        "url": "web_url",
        "time": "pub_date",
        "headline": "headline.main",
        "category": "news_desk",
        "section": "section_name",
    },
    "courier": {
        "story_id": "id",
        "url": "webUrl",
        "time": "fields.firstPublicationDate",
        "headline": "fields.headline",
        "category": "sectionId",
        "section": "sectionName",
    },
}
_ENTRY_SCHEMA = """
    _id string, web_url string, pub_date string, headline struct<main: string>, news_desk string,
    section_name string, id string, webUrl string, fields struct<firstPublicationDate: string, headline: string>,
    sectionId string, sectionName string"""


def _extract_entry_json(body_col: str) -> Column:
    """Return a file's entries across all result pages as JSON strings, or null if any part of it is malformed.

    Spark stops reading after the first JSON value. Parsing the body as the first of two array elements makes
    trailing content a parse error.
    """
    strict_options = {"allowSingleQuotes": "false"}
    items = F.from_json(
        F.concat(F.lit("["), body_col, F.lit(",[]]")),
        "array<array<array<string>>>",
        strict_options,
    )
    validated = F.transform(
        F.array(items), lambda parsed: F.when(F.size(parsed) == 2, F.get(parsed, 0))
    )
    return F.flatten(F.array_compact(validated[0]))


def parse_search_results(files: DataFrame) -> DataFrame:
    """Parse search-result files into one row per entry, with a common schema across publishers.

    A file without entries keeps one row with a null ``entry_no``; ``is_valid`` indicates whether it parsed.
    """
    index_files = files.filter(
        (F.col("kind") == "index") & F.col("publisher").isin(*PUBLISHER_FIELD_MAPPINGS)
    )
    index_files = index_files.select(
        "file_id", "file_path", "publisher", _extract_entry_json("body").alias("texts")
    )
    entries = index_files.withColumn("is_valid", F.col("texts").isNotNull())
    entries = entries.select("*", F.posexplode_outer("texts").alias("place", "text"))

    def extract_field(name: str) -> Column:
        candidates = [
            F.when(F.col("publisher") == publisher, F.col(f"entry.{paths[name]}"))
            for publisher, paths in PUBLISHER_FIELD_MAPPINGS.items()
        ]
        return F.coalesce(*candidates).alias(name)

    return entries.withColumn("entry", F.from_json("text", _ENTRY_SCHEMA)).select(
        "file_id",
        "file_path",
        "publisher",
        "is_valid",
        (F.col("place") + 1).alias("entry_no"),
        *map(
            extract_field,
            ("story_id", "url", "time", "headline", "category", "section"),
        ),
    )


def file_key(url: Column | str) -> Column:
    """Return the crawler's file name for a page: its URL with the scheme removed and '/' replaced by ':'."""
    return F.translate(F.regexp_replace(url, r"\Ahttps?://", ""), "/", ":")


def audit_downloads(files: DataFrame) -> DataFrame:
    """Count how often each page was listed and downloaded, using a union and aggregation to avoid a full outer join."""
    listed = parse_search_results(files).select(
        "publisher", file_key("url").alias("file_key")
    )
    downloaded = files.filter(F.col("kind").isin("article", "live")).select(
        "publisher",
        F.substring_index("file_path", "/", -1).alias("file_key"),
        F.struct("fetched_at", "file_id").alias("download"),
    )
    combined = listed.dropna().unionByName(downloaded, allowMissingColumns=True)
    return combined.groupBy("publisher", "file_key").agg(
        F.count_if(F.col("download").isNull()).alias("times_listed"),
        F.count("download").alias("downloads"),
        F.max("download")["file_id"].alias("latest_file_id"),
    )


@job
def news_index_flatten(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten search results into ``headlines``, partitioned by publisher and year; list bad files in ``unparsed``."""
    output_path = resolve_output_folder(spark, output_dir, "news-index")
    entries = materialize(
        parse_search_results(read_table(spark, data_dir, "crawl_files")).drop("url")
    )
    headlines = entries.filter(F.col("entry_no").isNotNull()).select(
        "file_id",
        "entry_no",
        "publisher",
        "story_id",
        leading_date("time").alias("news_date"),
        "headline",
        "category",
        "section",
    )
    rebalanced = headlines.withColumn("year", F.year("news_date")).hint(
        "rebalance", "publisher", "year"
    )
    writer = rebalanced.write.partitionBy("publisher", "year")
    unparsed = entries.filter(~F.col("is_valid")).select(
        "file_id", "publisher", "file_path"
    )
    run_concurrently(
        spark,
        lambda: writer.mode("overwrite").parquet(f"{output_path}/headlines"),
        lambda: store_table(unparsed, f"{output_path}/unparsed"),
    )
    return headlines


@job
def news_download_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile search results with downloads to identify pages the crawler missed."""
    return audit_downloads(read_table(spark, data_dir, "crawl_files"))
