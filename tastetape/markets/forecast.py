"""Forecast prices from a sliding window of recent prices and news sentiment."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastetape.evaluation.measures import regression_metrics
from tastetape.markets.prices import (
    build_index_series,
    read_scaled_series,
    scale_series,
)
from tastetape.news.sentiment import headline_sentiment_daily
from tastetape.operators.calendar import min_max_unscale, time_split
from tastetape.plans.bounds import create_local_dataframe
from tastetape.plans.fitting import repartition_for_training
from tastetape.plans.parallel import run_concurrently
from tastetape.plans.workspace import materialize, resolve_output_folder, store_table
from tastetape.registry import job
from tastetape.sources.tables import read_table

WINDOW_DAYS = 15
_FORECAST_SCHEMA = "trade_date date, days_ahead int, actual double, predicted double"


def with_sentiment(series: DataFrame, daily_sentiment: DataFrame) -> DataFrame:
    """Add each trading day's mean headline score as ``sentiment``, defaulting to 0 on days without news."""
    scores = daily_sentiment.select(
        F.col("news_date").alias("trade_date"), F.col("mean_score").alias("sentiment")
    )
    # Safe to broadcast: one row per calendar day, regardless of news volume.
    return series.join(F.broadcast(scores), "trade_date", "left").fillna(
        {"sentiment": 0.0}
    )


def build_sliding_windows(series: DataFrame, days: int) -> DataFrame:
    """Return each day's scaled price as ``target``, with the ``prices`` and ``sentiments`` of the preceding days."""
    lookback_window = (
        Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(-days, -1)
    )
    windows = series.select(
        "symbol",
        "trade_date",
        F.collect_list("scaled_price").over(lookback_window).alias("prices"),
        F.collect_list("sentiment").over(lookback_window).alias("sentiments"),
        F.col("scaled_price").alias("target"),
    )
    return windows.filter(F.size("prices") == days).withColumn(
        "split", time_split(["symbol"], "trade_date")
    )


@job
def sentiment_price_windows(
    spark: SparkSession, data_dir: str, days: int = WINDOW_DAYS
) -> DataFrame:
    """Build training and test windows of news sentiment and scaled prices for the index and every stock."""
    series = with_sentiment(
        read_scaled_series(spark, data_dir), headline_sentiment_daily(spark, data_dir)
    )
    return build_sliding_windows(series, days)


@job
def roll_forecast(
    spark: SparkSession, model_dir: str, days_ahead: int = 5
) -> DataFrame:
    """Forecast the index recursively from a saved model, feeding each prediction back in with neutral sentiment."""
    model = LinearRegressionModel.load(f"{model_dir}/model")
    state = spark.read.parquet(f"{model_dir}/state").first()
    weights = model.coefficients
    intercept = model.intercept
    prices = state["prices"]
    sentiments = state["sentiments"]
    rows = []
    for step in range(1, days_ahead + 1):
        scaled_prediction = float(weights.dot(prices + sentiments) + intercept)
        prices = [*prices[1:], scaled_prediction]
        sentiments = [*sentiments[1:], 0.0]
        rows.append(
            (
                state["trade_date"],
                step,
                None,
                min_max_unscale(scaled_prediction, state["low"], state["high"]),
            )
        )
    return create_local_dataframe(spark, rows, _FORECAST_SCHEMA)


def _get_final_state(series: DataFrame, days: int) -> DataFrame:
    """Return one row with the scaling bounds, last date and final window of the index series."""
    latest = F.slice(
        F.sort_array(
            F.collect_list(F.struct("trade_date", "scaled_price", "sentiment"))
        ),
        -days,
        days,
    )
    return series.agg(
        F.min("price").alias("low"),
        F.max("price").alias("high"),
        F.max("trade_date").alias("trade_date"),
        latest["scaled_price"].alias("prices"),
        latest["sentiment"].alias("sentiments"),
    )


@job
def index_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: int = WINDOW_DAYS,
    days_ahead: int = 5,
) -> DataFrame:
    """Train and evaluate a next-day index model on recent prices and headline sentiment, then forecast future days.

    Writes the ``model``, its ``state`` (scaling bounds and the latest window) and the test ``errors``.
    """
    index_series = scale_series(
        build_index_series(read_table(spark, data_dir, "index_prices"))
    )
    series = materialize(
        with_sentiment(index_series, headline_sentiment_daily(spark, data_dir))
    )
    examples = build_sliding_windows(series, days).join(
        series.select("trade_date", "price"), "trade_date"
    )
    examples = materialize(
        examples.withColumn(
            "features", array_to_vector(F.concat("prices", "sentiments"))
        )
    )
    train_df, _ = repartition_for_training(examples.filter(F.col("split") == "train"))
    model = LinearRegression(labelCol="target", regParam=1e-4, solver="normal").fit(
        train_df
    )

    folder = resolve_output_folder(spark, output_dir, "index-forecast")
    bounds = store_table(_get_final_state(series, days), f"{folder}/state").first()
    test_predictions = model.transform(
        examples.filter(F.col("split") == "test")
    ).select(
        "trade_date",
        F.lit(0).alias("days_ahead"),
        F.col("price").alias("actual"),
        min_max_unscale(F.col("prediction"), bounds["low"], bounds["high"]).alias(
            "predicted"
        ),
    )
    run_concurrently(
        spark,
        lambda: model.write().session(spark).overwrite().save(f"{folder}/model"),
        lambda: store_table(
            test_predictions.agg(*regression_metrics("actual", "predicted")),
            f"{folder}/errors",
        ),
    )
    return test_predictions.unionByName(roll_forecast(spark, folder, days_ahead))
