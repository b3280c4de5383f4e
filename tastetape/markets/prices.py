"""Merge daily quote deliveries and build clean price series for the models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastetape.operators.calendar import min_max_scale
from tastetape.operators.summaries import exact_quantiles
from tastetape.plans.bounds import create_local_dataframe
from tastetape.plans.parallel import repartition_fixed, run_concurrently
from tastetape.registry import job
from tastetape.sources.files import read_csv
from tastetape.sources.filesystem import Folder
from tastetape.sources.stored import PartitionedTable
from tastetape.sources.tables import SCHEMAS, read_table

INDEX_SYMBOL = "^INDEX"
# Deduplication keeps the quote that sorts highest on these columns, compared in order.
QUOTE_PRECEDENCE_COLUMNS = ("fetched_at", "close_price", "open_price", "volume")
MEASURE_COLUMNS = ("open_price", "close_price", "volume")


def has_valid_close() -> Column:
    """Check that the closing price is positive. Spark orders NaN above every number, so it is excluded explicitly."""
    return (F.col("close_price") > 0) & ~F.isnan("close_price")


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """Deduplicate quotes, keeping the most recently fetched row for each symbol and day."""
    value_columns = [
        name for name in QUOTE_PRECEDENCE_COLUMNS if name in quotes.columns
    ]
    key_columns = [name for name in quotes.columns if name not in value_columns]
    latest = quotes.groupBy(*key_columns).agg(
        F.max(F.struct(*value_columns)).alias("quote")
    )
    return latest.select(*key_columns, "quote.*").select(*quotes.columns)


def get_closing_prices(quotes: DataFrame) -> DataFrame:
    """Return the latest valid ``close_price`` for each symbol and trading day, so corrections take precedence."""
    valid_quotes = quotes.filter(has_valid_close()).select(
        "symbol", "trade_date", "fetched_at", "close_price"
    )
    return latest_quotes(valid_quotes).drop("fetched_at")


def build_index_series(index_prices: DataFrame) -> DataFrame:
    """Convert the index to a price series. A missing value fails the job, since it would shift every target."""
    value = F.col("index_value")
    error = F.raise_error(
        F.format_string(
            "the index has no value on %s", F.col("trade_date").cast("string")
        )
    )
    price = F.when(value.isNull() | F.isnan(value), error).otherwise(value)
    return index_prices.select(
        F.lit(INDEX_SYMBOL).alias("symbol"), "trade_date", price.alias("price")
    )


def scale_series(series: DataFrame) -> DataFrame:
    """Add ``scaled_price`` by min-max scaling each symbol's ``price`` to the range [0, 1]."""
    symbol_window = Window.partitionBy("symbol")
    scaled_price = min_max_scale(
        F.col("price"),
        F.min("price").over(symbol_window),
        F.max("price").over(symbol_window),
    )
    return series.withColumn("scaled_price", scaled_price)


def read_scaled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and scale the price series of the index and every stock."""
    stocks = get_closing_prices(
        read_table(spark, data_dir, "stock_prices")
    ).withColumnRenamed("close_price", "price")
    series = stocks.unionByName(
        build_index_series(read_table(spark, data_dir, "index_prices"))
    )
    return scale_series(repartition_fixed(series, "symbol"))


def compute_index_changes(index_prices: DataFrame) -> DataFrame:
    """Compute the index change to the next trading day as ``next_change``, keeping only non-zero changes."""
    change = F.lead("index_value").over(Window.orderBy("trade_date")) - F.col(
        "index_value"
    )
    return index_prices.select("trade_date", change.alias("next_change")).filter(
        F.col("next_change") != 0
    )


def _upsert_quotes(
    quotes: DataFrame, table: PartitionedTable, rejects_path: str
) -> None:
    has_key = F.col("symbol").isNotNull() & F.col("trade_date").isNotNull()
    is_valid = F.coalesce(has_key & has_valid_close(), F.lit(False))
    valid_quotes = quotes.filter(is_valid).withColumn(
        "trade_month", F.trunc("trade_date", "month")
    )
    run_concurrently(
        quotes.sparkSession,
        lambda: table.upsert(valid_quotes, latest_quotes),
        lambda: quotes.filter(~is_valid).write.mode("overwrite").parquet(rejects_path),
    )


@job
def merge_price_deliveries(
    spark: SparkSession, deliveries_path: str, table_path: str
) -> DataFrame:
    """Upsert each new CSV delivery of quotes into the price table, rewriting only the affected month partitions.

    Every entry in ``deliveries_path`` is one delivery. Quotes with a missing key or invalid closing price are written
    to ``table_path/rejected``. Processed deliveries are recorded in ``table_path/applied`` and skipped on later runs,
    although the merge itself is idempotent and order-independent.
    """
    table = PartitionedTable(
        spark, table_path, f"{SCHEMAS['stock_prices']}, trade_month date", "trade_month"
    )
    applied_markers = Folder(spark, table_path).child("applied")
    for delivery_name in sorted(
        set(Folder(spark, deliveries_path).names()) - set(applied_markers.names())
    ):
        if not delivery_name.startswith(("_", ".")):
            quotes = read_csv(
                spark, f"{deliveries_path}/{delivery_name}", SCHEMAS["stock_prices"]
            )
            _upsert_quotes(quotes, table, f"{table_path}/rejected/{delivery_name}")
            applied_markers.mark(delivery_name)
    fetched_on = F.col("fetched_at").cast("date").alias("fetched_on")
    return table.read().select(
        "symbol", "trade_date", "open_price", "close_price", "volume", fetched_on
    )


@job
def quote_quantiles(
    spark: SparkSession, data_dir: str, shares: Sequence[float]
) -> DataFrame:
    """Compute exact price and volume quantiles of the latest quotes at the probabilities in ``shares`` (0 to 1)."""
    quotes = latest_quotes(
        read_table(spark, data_dir, "stock_prices").filter(has_valid_close())
    )
    stats = exact_quantiles(
        quotes.unpivot([], list(MEASURE_COLUMNS), "measure", "value"),
        "measure",
        "value",
        shares,
    )
    requested_rows = [
        (measure, float(prob))
        for measure in MEASURE_COLUMNS
        for prob in dict.fromkeys(shares)
    ]
    requested_df = create_local_dataframe(
        spark, requested_rows, "measure string, share double"
    )
    return requested_df.join(stats, ["measure", "share"], "left").fillna(
        0, "value_count"
    )


@job
def quote_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every percentile of opening price, closing price and volume for the latest quotes."""
    quantiles = quote_quantiles(
        spark, data_dir, [percent / 100 for percent in range(101)]
    )
    percent = F.round(F.col("share") * 100).cast("int").alias("percent")
    return quantiles.select("measure", percent, "value_count", "quantile")
