"""Business profiling jobs and curated tables for the city centre."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.functions.dates import leading_date
from tastetape.functions.text import split_comma_list
from tastetape.operators.ranking import number_rows
from tastetape.registry import job
from tastetape.sources.stored import CatalogTable
from tastetape.sources.tables import deduplicate_reviews, read_table

_OPENING_HOURS_PATTERN = r"\A([A-Za-z]+),(\d\d?):(\d\d?)-(\d\d?):(\d\d?)\z"


class BoundingBox(NamedTuple):
    """A bounding box extending ``margin`` degrees of latitude and longitude from its centre."""

    latitude: float
    longitude: float
    margin: float

    def holds_business(self) -> Column:
        def is_within_margin(col_name: str, centre: float) -> Column:
            return (
                F.col(col_name)
                .cast("double")
                .between(centre - self.margin, centre + self.margin)
            )

        return is_within_margin("latitude", self.latitude) & is_within_margin(
            "longitude", self.longitude
        )


CITY_CENTRE = BoundingBox(latitude=36.181271, longitude=-115.134132, margin=0.015)


def is_food(category: Column | str) -> Column:
    """Check a category or category list for 'food' or 'restaurant'. Matches substrings, so 'Seafood' counts."""
    return F.lower(category).rlike("food|restaurant")


def filter_open_businesses(businesses: DataFrame) -> DataFrame:
    return businesses.filter(F.col("is_open") == 1)


def filter_food_businesses(businesses: DataFrame, area: BoundingBox) -> DataFrame:
    """Return the open businesses in ``area`` that have a food category."""
    return filter_open_businesses(businesses).filter(
        area.holds_business() & is_food("categories")
    )


def with_business_details(
    df: DataFrame, businesses: DataFrame, *columns: str
) -> DataFrame:
    """Left join ``columns`` from ``businesses`` on ``business_id``. Unmatched rows get nulls."""
    details = businesses.select("business_id", *columns)
    return df.join(details, "business_id", "left").select(*df.columns, *columns)


def area_restaurants(
    businesses: DataFrame, checkins: DataFrame, area: BoundingBox = CITY_CENTRE
) -> DataFrame:
    """Return the open food businesses in ``area`` with their food category and check-in entry counts."""
    entry_count = F.when(F.col("slots").isNull(), 1).otherwise(F.size("slots"))
    checkin_counts = checkins.groupBy("business_id").agg(
        F.nullifzero(F.sum(entry_count)).alias("num_checkin")
    )
    food_category_count = F.size(F.filter(F.split("categories", ","), is_food)).cast(
        "bigint"
    )
    restaurants = filter_food_businesses(businesses, area).select(
        "business_id",
        "name",
        "address",
        "city",
        "state",
        "postal_code",
        "latitude",
        "longitude",
        "stars",
        "review_count",
        food_category_count.alias("num_category_restaurants"),
    )
    return restaurants.join(checkin_counts, "business_id", "left")


def area_reviews(
    businesses: DataFrame, reviews: DataFrame, area: BoundingBox = CITY_CENTRE
) -> DataFrame:
    """Return all reviews of the open food businesses in ``area``, plus one null-padded row per unreviewed business.

    Uses an inner join and an anti join because an outer join would prevent Spark from broadcasting the
    businesses or splitting skewed review partitions.
    """
    restaurants = filter_food_businesses(businesses, area).select(
        "business_id", "name", "city"
    )
    reviewed = deduplicate_reviews(reviews.join(restaurants, "business_id"))
    unreviewed = restaurants.join(
        reviews.select("business_id").distinct(), "business_id", "left_anti"
    )
    return reviewed.unionByName(unreviewed, allowMissingColumns=True).select(
        "business_id",
        "review_id",
        "name",
        "city",
        "user_id",
        "stars",
        leading_date("review_date").alias("review_date"),
        "text",
        "useful",
        "funny",
        "cool",
    )


def flatten_attributes(businesses: DataFrame) -> DataFrame:
    """Return one row per flat ``name,value`` entry and per pair in a nested ``name,{key: value, ...}`` entry."""

    def build_attribute(name: Column, value: Column) -> Column:
        return F.struct(name.alias("attribute"), value.alias("attribute_value"))

    def split_key_value(text: Column, separator: str) -> tuple[Column, Column]:
        parts = F.split(text, separator, 2)
        return F.trim(F.get(parts, 0)), F.trim(F.get(parts, 1))

    def parse_nested_pair(pair: Column) -> Column:
        key, nested_value = split_key_value(pair, ":")
        return build_attribute(F.concat_ws("_", "name", key), nested_value)

    entries = businesses.select("business_id", F.explode("attributes").alias("entry"))
    entries = entries.filter(F.col("entry").contains(","))
    entries = entries.withColumns(
        dict(zip(("name", "value"), split_key_value(F.col("entry"), ",")))
    )
    value = F.col("value")
    pairs = F.filter(
        F.split(F.substring(value, 2, F.length(value) - 2), ","),
        lambda pair: pair.contains(":"),
    )
    nested = F.when(
        value.startswith("{") & value.endswith("}"),
        F.transform(pairs, parse_nested_pair),
    )
    return entries.select(
        "business_id",
        F.inline(nested.otherwise(F.array(build_attribute(F.col("name"), value)))),
    )


def parse_opening_hours(businesses: DataFrame) -> DataFrame:
    """Parse ``Day,H:M-H:M`` entries into a weekday and times in minutes after midnight, dropping malformed ones."""

    def extract_minute_of_day(hour_group: int) -> Column:
        hours, minutes = (
            F.regexp_extract("entry", _OPENING_HOURS_PATTERN, hour_group + offset)
            for offset in (0, 1)
        )
        return hours.try_cast("int") * 60 + minutes.try_cast("int")

    entries = businesses.select("business_id", F.explode("hours").alias("entry"))
    return entries.filter(F.col("entry").rlike(_OPENING_HOURS_PATTERN)).select(
        "business_id",
        F.substring_index("entry", ",", 1).alias("weekday"),
        extract_minute_of_day(2).alias("opening_minute"),
        extract_minute_of_day(4).alias("closing_minute"),
    )


@job
def area_restaurants_build(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    table: str = "area_restaurants",
) -> DataFrame:
    """Rebuild the table of the city centre's open food businesses, with their check-in counts."""
    restaurants = area_restaurants(
        read_table(spark, data_dir, "businesses"),
        read_table(spark, data_dir, "checkins"),
    )
    return CatalogTable(spark, database, table).replace(restaurants)


@job
def area_reviews_build(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    table: str = "area_reviews",
) -> DataFrame:
    """Rebuild the table of reviews of the city centre's open food businesses."""
    reviews = area_reviews(
        read_table(spark, data_dir, "businesses"),
        read_table(spark, data_dir, "reviews"),
    )
    return CatalogTable(spark, database, table).replace(reviews)


@job
def city_review_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by the total review count of their open businesses to show where data coverage is best."""
    businesses = filter_open_businesses(read_table(spark, data_dir, "businesses"))
    totals = businesses.groupBy("city").agg(
        F.sum("review_count").alias("total_reviews"),
        F.sum(F.when(CITY_CENTRE.holds_business(), F.col("review_count"))).alias(
            "area_reviews"
        ),
    )
    order = [F.desc_nulls_last("total_reviews"), F.asc_nulls_last("city")]
    return number_rows(totals, order, "city_rank", start=1, data_type="int").rows


@job
def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count category occurrences among open businesses, both overall and in the city centre."""
    categories = F.coalesce(split_comma_list("categories"), F.array(F.lit("Empty")))
    listings = filter_open_businesses(
        read_table(spark, data_dir, "businesses")
    ).withColumn("category", F.explode(categories))
    counts = listings.groupBy("category").agg(
        F.count("*").alias("listings"),
        F.count_if(CITY_CENTRE.holds_business()).alias("area_listings"),
    )
    return counts.withColumn("is_food", is_food("category"))


@job
def business_attributes_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten business attributes into one row per business and attribute."""
    return flatten_attributes(read_table(spark, data_dir, "businesses"))


@job
def opening_hours_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank weekday and opening time combinations by their frequency across businesses."""
    hours = parse_opening_hours(read_table(spark, data_dir, "businesses"))
    opening_stats = hours.groupBy("weekday", "opening_minute").agg(
        (F.col("opening_minute") / 60).alias("opening_hour"),
        F.count("*").alias("entries"),
        (F.avg("closing_minute") / 60).alias("mean_closing_hour"),
    )
    order = [F.desc("entries"), "weekday", "opening_minute"]
    return number_rows(
        opening_stats, order, "popularity_rank", start=1, data_type="int"
    ).rows
