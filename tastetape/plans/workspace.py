"""Manage intermediate tables and default output folders on the cluster's shared storage."""

import contextlib
import functools
import logging
import os
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tastetape.plans.parallel import map_concurrently
from tastetape.sources.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LOCAL_FOLDER_VARIABLE = "TASTETAPE_LOCAL_DIR"

log = logging.getLogger(__name__)

_intermediates: WeakKeyDictionary[DataFrame, tuple[TemporaryFolder, str]] = (
    WeakKeyDictionary()
)
_scope: ContextVar[set[DataFrame]] = ContextVar("scope")


def resolve_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, set up for checkpoints.

    Only a single-machine session may leave it unset. It then works in ``$TASTETAPE_LOCAL_DIR``, or in its warehouse.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = (
            os.environ.get(LOCAL_FOLDER_VARIABLE)
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/tastetape"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique folder path on shared storage.

    Jobs write only to named tables inside the folder, so its other contents are unaffected.
    """
    folder = output_dir or f"{resolve_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    log.info("Writing %s to %s", name, folder)
    return folder


def resolve_output_table_path(
    spark: SparkSession, output_dir: str | None, name: str
) -> str:
    """Return the output path of the table ``name`` for a job that writes a single table."""
    return f"{resolve_output_folder(spark, output_dir, name)}/{name}"


@functools.cache
def _scratch_folder(spark: SparkSession, parent: str) -> TemporaryFolder:
    return TemporaryFolder(spark, parent)


def scratch_path(spark: SparkSession) -> str:
    """Return an unused path on shared storage, inside a temporary folder that is deleted on application exit."""
    return _scratch_folder(spark, resolve_shared_folder(spark)).new_path()


def release_intermediates(spark: SparkSession) -> None:
    """Delete the session's intermediate tables early. Results of earlier jobs must already be written or consumed."""
    _scratch_folder(spark, resolve_shared_folder(spark)).empty()


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write the tables concurrently under ``folder`` and return DataFrames that read them back, keyed by name."""
    spark = next(iter(tables.values())).sparkSession
    return dict(
        zip(
            tables,
            map_concurrently(
                spark,
                lambda name: store_table(tables[name], f"{folder}/{name}"),
                tables,
            ),
        )
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to an intermediate table that persists until it is released or the application exits.

    The table survives executor loss and truncates lineage in loops. It also gives the planner accurate size
    statistics for joins, so Spark broadcasts it only when it is small, and otherwise uses a plain shuffle whose
    skewed partitions AQE can split.
    """
    folder = _scratch_folder(df.sparkSession, resolve_shared_folder(df.sparkSession))
    path = folder.new_path()
    materialized_df = store_table(df, path)
    _intermediates[materialized_df] = folder, path
    _scope.get(set()).add(materialized_df)
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``, which must not be read afterwards. Other DataFrames are ignored."""
    for table in tables:
        if table in _intermediates:
            folder, path = _intermediates.pop(table)
            folder.discard(path)


@contextlib.contextmanager
def intermediates_released() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, release tables this thread materialized in the block, except those passed to the yielded function."""
    outer_scope = _scope.get(set())
    current_scope = set()

    def retain(table: DataFrame) -> DataFrame:
        current_scope.discard(table)
        outer_scope.add(table)
        return table

    token = _scope.set(current_scope)
    try:
        yield retain
    finally:
        _scope.reset(token)
        release(*current_scope)


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage. Unlike writing a table, this preserves its partitioning."""
    resolve_shared_folder(df.sparkSession)
    return df.checkpoint()
