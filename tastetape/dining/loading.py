"""Load JSON Lines dumps of businesses, users, reviews and check-ins into catalog tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.functions.dates import leading_date
from tastetape.plans.bounds import create_local_dataframe
from tastetape.registry import job
from tastetape.sources.stored import CatalogTable
from tastetape.sources.tables import SCHEMAS


@job
def load_businesses(
    spark: SparkSession,
    input_path: str,
    database: str | None = None,
    table: str = "businesses",
) -> DataFrame:
    """Merge a business dump into the table of open businesses.

    Open businesses are upserted by ``business_id`` and closed ones are deleted. Existing rows that are
    absent from the dump are left unchanged.
    """
    raw_df = (
        spark.read.schema(SCHEMAS["businesses"])
        .json(input_path)
        .filter(F.col("business_id").isNotNull())
    )
    businesses = (
        raw_df.filter(F.col("is_open") == 1)
        .drop("neighborhood")
        .dropDuplicates(["business_id"])
    )
    target = CatalogTable(spark, database, table)
    existing_df = target.read()
    if existing_df is not None:
        businesses = businesses.unionByName(
            existing_df.join(raw_df.select("business_id"), "business_id", "left_anti")
        )
    return target.replace(businesses)


@job
def load_reviewers(
    spark: SparkSession,
    input_path: str,
    database: str | None = None,
    table: str = "reviewers",
) -> DataFrame:
    """Overwrite the table with a user dump, deduplicated by ``user_id``."""
    raw_df = (
        spark.read.schema(SCHEMAS["reviewers"])
        .json(input_path)
        .filter(F.col("user_id").isNotNull())
    )
    return CatalogTable(spark, database, table).replace(
        raw_df.dropDuplicates(["user_id"])
    )


@job
def load_reviews(
    spark: SparkSession,
    input_path: str,
    database: str | None = None,
    table: str = "reviews",
    files: int | None = None,
) -> DataFrame:
    """Load a review dump, parsing dates and generating a UUID for each row.

    The table is overwritten in one step, so reruns do not duplicate rows. If ``files`` is not set, each input
    split is written as one file with no shuffle.
    """
    raw_df = spark.read.schema(SCHEMAS["reviews"]).json(input_path)
    reviews = (raw_df.repartition(files) if files else raw_df).withColumn(
        "review_date", leading_date("review_date")
    )
    return CatalogTable(spark, database, table).replace(
        reviews.select(F.uuid().alias("id"), "*")
    )


@job
def load_checkins(
    spark: SparkSession,
    input_path: str,
    database: str | None = None,
    table: str = "checkins",
) -> DataFrame:
    """Load a check-in dump, inferring its schema and generating a UUID for each row.

    Columns of the expected schema are always included, even if no record populates them.
    """
    template_df = create_local_dataframe(spark, [], SCHEMAS["checkins"])
    raw_df = spark.read.json(input_path)
    # Spark infers an all-null field as a string, regardless of its expected type.
    non_string_cols = {name for name, dtype in template_df.dtypes if dtype != "string"}
    all_null_cols = [
        name
        for name, dtype in raw_df.dtypes
        if dtype == "string" and name in non_string_cols
    ]
    checkins = template_df.unionByName(
        raw_df.drop(*all_null_cols), allowMissingColumns=True
    )
    return CatalogTable(spark, database, table).replace(
        checkins.select(F.uuid().alias("id"), "*")
    )
