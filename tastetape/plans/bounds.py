"""Size-checked transfers of small datasets between Spark and the driver."""

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CLASSES = 10_000
MODEL_SIZE_SETTING = "spark.tastetape.maxModelNumbers"
DEFAULT_MODEL_NUMBERS = 2**28


def collect_if_small(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect ``df`` if it has at most ``limit`` rows; otherwise return None."""
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def require_model_fits(spark: SparkSession, num_values: int, description: str) -> None:
    """Fail fast if a model is too large for a single process, rather than silently fitting a smaller one."""
    limit = int(spark.conf.get(MODEL_SIZE_SETTING, str(DEFAULT_MODEL_NUMBERS)))
    if num_values > limit:
        raise ValueError(
            f"{description} takes {num_values} numbers, over the {limit} of {MODEL_SIZE_SETTING}: "
            "prune rare words first, or raise that setting along with the memory of all processes"
        )


def collect_class_sizes(
    df: DataFrame, label_col: str, weight: str | None = None
) -> dict:
    """Return the row count, or the sum of ``weight``, for each non-null class, sorted by label.

    The number of classes is limited because models store one value per class and feature.
    """
    size_expr = F.sum(weight) if weight else F.count("*")
    class_sizes = collect_if_small(
        df.where(F.col(label_col).isNotNull()).groupBy(label_col).agg(size_expr),
        MAX_CLASSES,
    )
    if class_sizes is None:
        raise ValueError(
            f"column {label_col} has more than {MAX_CLASSES} values, too many for a class label"
        )
    return dict(sorted(class_sizes))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the planner knows its size and no Python task runs."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def nested_literal(value: list | dict | None, data_type: str) -> Column:
    """Build a nested literal from one JSON string instead of sending each element to Spark separately."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
