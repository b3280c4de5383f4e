"""Baselines for the news models that predict the next day's price and direction from today's price alone."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastetape.evaluation.measures import accuracy
from tastetape.markets.prices import read_scaled_series
from tastetape.operators.calendar import time_split
from tastetape.plans.workspace import resolve_output_folder, store_table
from tastetape.registry import job

MIN_PAIRS = 5
FOLDS = 10
PENALTIES = np.logspace(4, -4, 10)


def _next_day_value(column: str) -> Column:
    return F.lead(column).over(Window.partitionBy("symbol").orderBy("trade_date"))


def fit_price_lines(series: DataFrame) -> DataFrame:
    """Fit a least-squares regression of the next scaled price on the current one per symbol; test on later days."""
    pairs = series.select(
        "symbol",
        "trade_date",
        F.col("scaled_price").alias("x"),
        _next_day_value("scaled_price").alias("y"),
    )
    pairs = pairs.where(F.col("y").isNotNull()).withColumn(
        "split", time_split(["symbol"], "trade_date")
    )
    symbol_window = Window.partitionBy("symbol")
    is_training = F.col("split") == "train"
    train_x = F.when(is_training, F.col("x"))
    train_y = F.when(is_training, F.col("y"))
    slope = F.try_divide(
        F.covar_pop(train_x, train_y).over(symbol_window),
        F.var_pop(train_x).over(symbol_window),
    )
    fitted = pairs.withColumn("slope", F.coalesce(slope, F.lit(0.0)))
    fitted = fitted.withColumn(
        "intercept",
        F.avg(train_y).over(symbol_window)
        - F.col("slope") * F.avg(train_x).over(symbol_window),
    )

    test_y = F.when(~is_training, F.col("y"))
    test_mse = F.avg(
        F.pow(test_y - F.col("intercept") - F.col("slope") * F.col("x"), 2)
    )
    summary_df = fitted.groupBy("symbol").agg(
        F.count(train_y).alias("train_rows"),
        F.count(test_y).alias("test_rows"),
        F.first("slope").alias("slope"),
        F.first("intercept").alias("intercept"),
        test_mse.alias("test_mse"),
        (1 - F.try_divide(test_mse, F.var_pop(test_y))).alias("test_r2"),
    )
    return summary_df.where(F.col("train_rows") + F.col("test_rows") >= MIN_PAIRS)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic_models(
    design: np.ndarray,
    labels: np.ndarray,
    train_masks: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Fit a logistic intercept and slope by Newton's method for each L2 penalty and row mask in ``train_masks``."""
    ridge = penalties[:, None, None, None] * np.diag([0.0, 1.0]) + 1e-10 * np.eye(2)
    outer_products = (design[:, :, None] * design[:, None, :]).reshape(len(design), 4)
    weights = np.zeros((len(penalties), len(train_masks), 2))
    for _ in range(50):
        probs = _sigmoid(weights @ design.T)
        gradient = (((probs - labels) * train_masks) @ design)[
            ..., None
        ] + ridge @ weights[..., None]
        hessian = ((probs * (1 - probs) * train_masks) @ outer_products).reshape(
            *weights.shape, 2
        ) + ridge
        step = np.linalg.solve(hessian, gradient)[..., 0]
        weights -= step
        if np.abs(step).max() < 1e-7:
            break
    return weights


def _predict_symbol_rises(days: pd.DataFrame) -> pd.DataFrame:
    """Score one symbol's test days, using the penalty with the lowest log loss in stratified cross-validation."""
    days = days.sort_values("trade_date")
    train = days[days["split"] == "train"]
    test = days[days["split"] == "test"]
    design = np.column_stack([np.ones(len(train)), train["scaled_price"]])
    labels = train["label"].to_numpy()
    by_label = train.groupby("label")["label"]
    held_out = (
        by_label.cumcount() * FOLDS // by_label.transform("size")
    ).to_numpy() == np.arange(FOLDS)[:, None]

    logits = _fit_logistic_models(design, labels, ~held_out, PENALTIES) @ design.T
    best_idx = (
        ((np.logaddexp(0, logits) - labels * logits) * held_out)
        .sum(axis=(1, 2))
        .argmin()
    )
    intercept, slope = _fit_logistic_models(
        design, labels, np.ones((1, len(train))), PENALTIES[[best_idx]]
    )[0, 0]
    return test.drop(columns="split").assign(
        probability_up=_sigmoid(intercept + slope * test["scaled_price"])
    )


def predict_rises(series: DataFrame) -> DataFrame:
    """Fit a cross-validated logistic regression per symbol and predict next-day rises over the later test period."""
    label = (_next_day_value("price") > F.col("price")).cast("int").alias("label")
    days = series.select("symbol", "trade_date", "scaled_price", label).where(
        F.col("label").isNotNull()
    )
    days = days.withColumn("split", time_split(["symbol"], "trade_date"))
    class_counts = [
        F.count_if((F.col("split") == "train") & (F.col("label") == value)).over(
            Window.partitionBy("symbol")
        )
        for value in (0, 1)
    ]
    eligible_df = (
        days.withColumn("rarer", F.least(*class_counts))
        .where(F.col("rarer") >= FOLDS)
        .drop("rarer")
    )
    schema = "symbol string, trade_date date, scaled_price double, label int, probability_up double"
    predictions = eligible_df.groupBy("symbol").applyInPandas(
        _predict_symbol_rises, schema
    )
    return predictions.withColumn(
        "prediction", (F.col("probability_up") > 0.5).cast("int")
    )


@job
def price_baseline_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and evaluate a linear regression of the next day's price on today's, for the index and every stock."""
    return fit_price_lines(read_scaled_series(spark, data_dir))


@job
def price_baseline_direction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a rise from today's price alone, for the index and every stock, and write per-symbol accuracy."""
    folder = resolve_output_folder(spark, output_dir, "price-direction")
    predictions = store_table(
        predict_rises(read_scaled_series(spark, data_dir)), f"{folder}/predictions"
    )
    store_table(predictions.groupBy("symbol").agg(accuracy()), f"{folder}/accuracy")
    return predictions
