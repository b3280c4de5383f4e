"""Extract articles, live updates and stock listings from downloaded HTML pages."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.functions.dates import leading_date, parse_written_date
from tastetape.functions.html import (
    Selector,
    descendants,
    elements,
    find_all,
    find_first,
)
from tastetape.plans.parallel import spread
from tastetape.plans.workspace import materialize, resolve_output_table_path
from tastetape.registry import job
from tastetape.sources.tables import read_table

# Paragraphs containing any of these markers are publisher boilerplate.
NOTICES = ("RELATED LINKS", "Please email")
# Datelines omit the year when it matches the crawl year.
CRAWL_YEAR = 2019

_PARAGRAPH = Selector("p")
_STORY_TITLE = Selector("h1", "class", "story-title")


class PageRule(NamedTuple):
    """Publisher-specific selectors and date parser for extracting article fields."""

    headline: Selector
    date: Selector
    read_date: Callable[[Column], Column]
    body: Selector


def _parse_datetime_attribute(element: Column) -> Column:
    return leading_date(element["attributes"]["datetime"])


def _parse_dateline(element: Column) -> Column:
    return parse_written_date(element["text"], CRAWL_YEAR)


RULES = {
    "gazette": PageRule(
        headline=Selector("h1", "itemprop", "headline"),
        date=Selector("time"),
        read_date=_parse_datetime_attribute,
        body=Selector("article"),
    ),
    "courier": PageRule(
        headline=_STORY_TITLE,
        date=Selector("span", "class", "dateline"),
        read_date=_parse_dateline,
        body=Selector("div", "class", "story-body"),
    ),
}


def _parse_pages(
    files: DataFrame, text_tags: set[str], other_tags: set[str], *columns: str
) -> DataFrame:
    bodies = spread(files.filter(F.col("body").isNotNull()).select(*columns, "body"))
    return bodies.select(
        *columns, elements("body", text_tags, other_tags).alias("page")
    )


def _join_non_empty(texts: Column) -> Column:
    return F.array_join(F.array_remove(texts, ""), " ")


def extract_articles(files: DataFrame) -> DataFrame:
    """Extract the headline, date and content of each article page, dropping pages without a headline."""
    page = F.col("page")

    def is_content(text: Column) -> Column:
        return ~F.exists(F.lit(list(NOTICES)), lambda notice: text.contains(notice))

    def extract_fields(rule: PageRule) -> Column:
        body_elements = F.flatten(
            F.transform(find_all(page, rule.body), lambda body: descendants(page, body))
        )
        # Deduplicate by position, since nested body elements would repeat their paragraphs.
        positions = F.array_distinct(find_all(body_elements, _PARAGRAPH)["position"])
        paragraphs = F.transform(
            positions, lambda position: F.element_at(page, position)["text"]
        )
        return F.struct(
            find_first(page, rule.headline)["text"].alias("headline"),
            rule.read_date(find_first(page, rule.date)).alias("news_date"),
            _join_non_empty(F.filter(paragraphs, is_content)).alias("content"),
        )

    text_tags = {_PARAGRAPH.tag} | {
        selector.tag
        for rule in RULES.values()
        for selector in (rule.headline, rule.date)
    }
    pages = files.filter((F.col("kind") == "article") & F.col("publisher").isin(*RULES))
    pages = _parse_pages(
        pages,
        text_tags,
        {rule.body.tag for rule in RULES.values()},
        "file_id",
        "publisher",
    )
    fields = F.coalesce(
        *[
            F.when(F.col("publisher") == name, extract_fields(rule))
            for name, rule in RULES.items()
        ]
    )
    return pages.select("file_id", "publisher", F.inline(F.array(fields))).filter(
        F.col("headline") != ""
    )


def split_live_pages(files: DataFrame) -> DataFrame:
    """Return one row per update block of each live-coverage page."""
    pages = _parse_pages(
        files.filter(F.col("kind") == "live"),
        {"h1", "h2", "p"},
        {"time", "div"},
        "file_id",
    )
    page = F.col("page")
    blocks = F.transform(
        find_all(page, Selector("div", "class", "block")),
        lambda block: descendants(page, block),
    )
    page_blocks = pages.select(
        "file_id",
        find_first(page, _STORY_TITLE)["text"].alias("page_headline"),
        _parse_datetime_attribute(find_first(page, Selector("time"))).alias(
            "news_date"
        ),
        blocks.alias("blocks"),
    )
    return page_blocks.select(
        "*", F.posexplode("blocks").alias("place", "block")
    ).select(
        "file_id",
        (F.col("place") + 1).alias("block_no"),
        "page_headline",
        "news_date",
        F.coalesce(find_first(F.col("block"), Selector("h2"))["text"], F.lit("")).alias(
            "headline"
        ),
        _join_non_empty(find_all(F.col("block"), _PARAGRAPH)["text"]).alias("content"),
    )


def build_symbol_dictionary(files: DataFrame) -> DataFrame:
    """Map each stock symbol to the company name in its most recently fetched listing."""
    listings = files.filter(F.col("kind") == "listing")
    pages = _parse_pages(listings, {"td", "th"}, {"tr"}, "file_id", "fetched_at")
    page = F.col("page")
    odd_row = Selector("tr", "class", "ro")
    even_row = Selector("tr", "class", "re")

    def parse_row(row: Column) -> Column:
        cells = F.filter(
            descendants(page, row), lambda cell: cell["parent"] == row["position"]
        )
        return F.struct(
            even_row.accepts(row).alias("is_even"),
            row["position"].alias("place"),
            cells["text"].alias("cells"),
        )

    rows = F.transform(
        F.filter(page, lambda row: odd_row.accepts(row) | even_row.accepts(row)),
        parse_row,
    )
    entries = pages.select("file_id", "fetched_at", F.inline(rows))
    entries = entries.withColumns(
        {"symbol": F.get("cells", 0), "company_name": F.get("cells", 1)}
    )
    valid_entries = entries.filter(
        (F.col("symbol") != "") & F.col("company_name").isNotNull()
    )
    latest_name = F.max_by(
        "company_name", F.struct("fetched_at", "file_id", "is_even", "place")
    )
    return valid_entries.groupBy("symbol").agg(
        latest_name.alias("company_name"), F.count("*").alias("entries")
    )


@job
def news_page_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the downloaded ``articles`` and write them as JSON Lines, partitioned by publisher, year and month."""
    articles = materialize(extract_articles(read_table(spark, data_dir, "crawl_files")))
    partition_cols = ["publisher", "year", "month"]
    dated_articles = articles.withColumns(
        {"year": F.year("news_date"), "month": F.month("news_date")}
    )
    writer = (
        dated_articles.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .partitionBy(*partition_cols)
    )
    writer.json(resolve_output_table_path(spark, output_dir, "articles"))
    return articles


@job
def news_live_page_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each live-coverage page into its updates, so that they can be treated like articles."""
    return split_live_pages(read_table(spark, data_dir, "crawl_files"))


@job
def symbol_dictionary_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup table of stock symbols and company names from the downloaded listings."""
    return build_symbol_dictionary(read_table(spark, data_dir, "crawl_files"))
