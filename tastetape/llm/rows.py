"""Helpers for passing input columns through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.plans.parallel import spread
from tastetape.sources.tables import read_table


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(column(text) if isinstance(text, str) else text, F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {existing.lower() for existing in df.columns}
    while name in existing_names:
        name += "_"
    return name


def pack_row(df: DataFrame, *exclude: str) -> Column:
    """Pack all columns except ``exclude`` into a ``row`` struct to avoid collisions with intermediate columns."""
    return F.struct(
        *[column(name) for name in df.columns if name not in exclude]
    ).alias("row")


def unpack_row(df: DataFrame, *result_columns: str) -> DataFrame:
    """Expand the ``row`` struct and append ``result_columns``, which replace any fields of the same name."""
    replaced_names = {name.lower() for name in result_columns}
    field_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in field_names], *result_columns
    )


def identity(key: str, text: str) -> Column:
    """Build an ``identity`` struct of id and text hash to match rows across scans, even with null or duplicate ids."""
    return F.struct(
        column(key).alias("id"), F.xxhash64(column(text)).alias("tag")
    ).alias("identity")


def ensure_min_partitions(docs: DataFrame) -> DataFrame:
    """Ensure ``docs`` has at least one partition per core, shuffling only if cores would otherwise be idle."""
    return spread(docs, splits_per_core=1)


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``doc_id``, ``text`` and any additional ``columns`` from the ``documents`` table."""
    return read_table(spark, data_dir, "documents").select("doc_id", "text", *columns)
