"""Group similar news category names and count headline prefixes (kickers) by calendar period."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastetape.functions.text import matches
from tastetape.operators.components import connected_components
from tastetape.operators.ranking import number_rows
from tastetape.plans.workspace import materialize
from tastetape.registry import job
from tastetape.sources.tables import deduplicate_articles, read_table


def group_similar_names(names: DataFrame, name_col: str) -> DataFrame:
    """Label each distinct name with its connected ``component`` in a name similarity graph.

    Two names are linked if they share a token and neither has more than twice as many tokens as the other. To avoid
    enumerating all pairs, names with the same token and token count link to one representative, which links only to
    the next shorter representative for that token. This produces exactly the same components.
    """
    tokens = matches(
        F.regexp_replace(F.lower(name_col), r"(?U)[^\p{L}\p{N}_\s]", ""), r"(?U)\S+"
    )
    exploded = names.select(
        name_col,
        F.size(tokens).alias("length"),
        F.explode(F.array_distinct(tokens)).alias("token"),
    )
    representatives = materialize(
        exploded.groupBy("token", "length").agg(F.min(name_col).alias("delegate"))
    )
    same_length = exploded.join(representatives, ["token", "length"]).select(
        name_col, "delegate"
    )
    shorter = F.lag(F.struct("length", "delegate")).over(
        Window.partitionBy("token").orderBy("length")
    )
    near_length = representatives.withColumn("shorter", shorter).filter(
        F.col("shorter.length") * 2 >= F.col("length")
    )
    return connected_components(
        names,
        name_col,
        same_length.union(near_length.select("delegate", "shorter.delegate")),
    )


def count_by_calendar_period(
    df: DataFrame, timestamp_col: str, description_col: str
) -> DataFrame:
    """Count rows by ``reason`` (the description text before the first colon) across six calendar dimensions."""
    prefix = F.lower(F.trim(F.regexp_extract(description_col, r"\A([^:]*):", 1)))
    hourly = df.groupBy(
        F.col(timestamp_col).cast("date").alias("date"),
        F.hour(timestamp_col).alias("hour"),
        F.when(prefix != "", prefix).otherwise("(none)").alias("reason"),
    ).count()
    date = F.col("date").cast("string")
    periods = {
        "all": F.lit("all"),
        "hour": F.lpad(F.col("hour").cast("string"), 2, "0"),
        "weekday": (F.weekday("date") + 1).cast("string"),
        "day": F.substring_index(date, "-", -1),
        "month": F.substring_index(date, "-", 2),
        "date": date,
    }
    buckets = F.array(
        *[
            F.struct(F.lit(name).alias("dimension"), col.alias("bucket"))
            for name, col in periods.items()
        ]
    )
    counts = hourly.select(F.inline(buckets), "reason", "count").groupBy(
        "dimension", "bucket", "reason"
    )
    counts = materialize(counts.agg(F.sum("count").alias("items")))
    totals = counts.groupBy("dimension", "bucket").agg(
        F.sum("items").alias("bucket_items")
    )
    # Safe to broadcast: one row per calendar bucket, regardless of the number of distinct reasons.
    return counts.join(F.broadcast(totals), ["dimension", "bucket"])


@job
def news_category_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group similar free-form category names and rank the groups by article count."""
    articles = read_table(spark, data_dir, "news_articles").filter(
        ~F.col("category").isin("", "None")
    )
    categories = materialize(
        deduplicate_articles(articles)
        .groupBy("category")
        .agg(F.count("*").alias("articles"))
    )
    components = group_similar_names(categories, "category")
    groups = components.groupBy("component").agg(
        F.min_by("category", F.struct(-F.length("category"), "category")).alias(
            "group_name"
        ),
        F.sum("articles").alias("group_articles"),
    )
    ranked = number_rows(
        groups,
        [F.desc("group_articles"), "group_name"],
        "group_rank",
        start=1,
        data_type="int",
    )
    joined = components.join(ranked.rows, "component")
    return joined.select(
        "category", "group_name", "articles", "group_articles", "group_rank"
    )


@job
def headline_calendar_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles by headline prefix (kicker): overall and by hour, weekday, day, month and date."""
    articles = read_table(spark, data_dir, "news_articles").filter(
        F.col("published_at").isNotNull()
    )
    counts = count_by_calendar_period(
        deduplicate_articles(articles), "published_at", "headline"
    )
    return counts.withColumnsRenamed(
        {"items": "articles", "bucket_items": "bucket_articles"}
    )
