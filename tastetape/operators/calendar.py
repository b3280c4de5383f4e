"""Operators on daily time series. Each series has one row per day, so the date range bounds every window's size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastetape.plans.workspace import materialize


def roll_forward(
    events: DataFrame,
    day_col: str,
    open_days: DataFrame,
    open_day_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join each event to the earliest open day on or after ``day_col``, dropping events after the last open day.

    The window runs over distinct days rather than events, so it is unaffected by skewed days or keys.
    """
    event_dates = events.select(*keys, F.col(day_col), F.lit(False).alias("_open"))
    open_dates = open_days.select(
        *keys, F.col(open_day_col).alias(day_col), F.lit(True).alias("_open")
    )
    days = (
        event_dates.union(open_dates)
        .groupBy(*keys, day_col)
        .agg(F.bool_or("_open").alias("_open"))
    )
    descending_window = Window.partitionBy(*keys).orderBy(F.desc(day_col))
    next_open = F.min(F.when(F.col("_open"), F.col(day_col))).over(descending_window)
    mapping = days.select(*keys, day_col, next_open.alias(open_day_col)).dropna()
    return events.join(materialize(mapping), [*keys, day_col])


def find_calendar_gaps(
    df: DataFrame, day: Column, keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``first_day``, ``last_day`` and ``days`` for each gap between consecutive observed dates."""
    days = df.select(*keys, day.alias("day")).dropna(subset="day").distinct()
    with_previous = days.withColumn(
        "previous", F.lag("day").over(Window.partitionBy(*keys).orderBy("day"))
    )
    gap_days = F.datediff("day", "previous") - 1
    return with_previous.filter(gap_days > 0).select(
        *keys,
        F.date_add("previous", 1).alias("first_day"),
        F.date_sub("day", 1).alias("last_day"),
        gap_days.alias("days"),
    )


def min_max_scale(value: Column, min_value: Column, max_value: Column) -> Column:
    """Scale ``value`` so that ``min_value`` maps to 0 and ``max_value`` to 1; return 0 if they are equal."""
    return F.when(max_value == min_value, 0.0).otherwise(
        F.try_divide(value - min_value, max_value - min_value)
    )


def min_max_unscale(
    scaled: Column | float, min_value: float, max_value: float
) -> Column | float:
    """Convert a min-max scaled value back to its original units."""
    return min_value + scaled * (max_value - min_value)


def time_split(keys: Sequence[str], day_col: str, train_percent: int = 80) -> Column:
    """Label the earliest ``train_percent`` of each series' rows (rounded down) 'train' and the rest 'test'."""
    window = Window.partitionBy(*keys)
    is_train = (
        F.row_number().over(window.orderBy(day_col)) * 100
        <= F.count("*").over(window) * train_percent
    )
    return F.when(is_train, "train").otherwise("test")
