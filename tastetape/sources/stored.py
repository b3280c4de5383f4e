"""Persisted Parquet tables that tolerate a job failing partway through an update."""

import itertools
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.plans.workspace import resolve_output_folder, store_table
from tastetape.sources.filesystem import Folder


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def replace_partitions(
    df: DataFrame, path: str, *partition_cols: str, file_format: str = "parquet"
) -> None:
    """Overwrite only the partitions present in ``df``, so the write is idempotent."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_cols).format(file_format).save(path)


class SnapshotTable:
    """A versioned table that is fully replaced on each write.

    Versions rotate through three directories, and each is committed by writing a marker file. A new version can
    therefore be computed from the current one, and readers never see a partial write.
    """

    _SLOTS = 3
    _MARKER = "_VERSION-"

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def _slot(self, version: int) -> Folder:
        return self._folder.child(f"slot-{version % self._SLOTS}")

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        names = [
            name for slot in range(self._SLOTS) for name in self._slot(slot).names()
        ]
        markers = [name for name in names if name.startswith(self._MARKER)]
        return max(
            (int(name.removeprefix(self._MARKER)) for name in markers), default=-1
        )

    def read(self) -> DataFrame | None:
        """Read the latest committed version, or return None if there is none."""
        version = self.version()
        return (
            self._spark.read.parquet(self._slot(version).path) if version >= 0 else None
        )

    def publish(self, df: DataFrame) -> str:
        """Commit ``df`` as the next version and return its path."""
        version = self.version() + 1
        slot = self._slot(version)
        df.write.mode("overwrite").parquet(slot.path)
        slot.mark(f"{self._MARKER}{version}")
        return slot.path


class CountTable:
    """A ``count`` per key, updated incrementally by numbered batches. Each batch writes only its own counts.

    Batches are summed on read. To keep reads fast, every ``run`` batches are compacted into a snapshot of the totals.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, run: int = 100):
        self._spark = spark
        self._schema = schema
        self._run = run
        self._batches = Folder(spark, path).child("batches")
        self._totals = SnapshotTable(spark, f"{path}/totals-of-{run}")

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return self._batches.child(f"{batch_id}/_COMPLETE").exists()

    def _unfolded(self) -> list[str]:
        batch_ids = itertools.takewhile(
            self.has, itertools.count((self._totals.version() + 1) * self._run)
        )
        return [self._batches.child(str(batch_id)).path for batch_id in batch_ids]

    def _sum(self, batch_paths: list[str]) -> DataFrame:
        counts = self._spark.read.schema(self._schema).parquet(*batch_paths)
        totals = self._totals.read()
        counts = counts if totals is None else counts.unionByName(totals)
        return counts.groupBy(*counts.drop("count").columns).agg(
            F.sum("count").alias("count")
        )

    def read(self) -> DataFrame:
        """Return the totals across all committed batches."""
        return self._sum(self._unfolded())

    def add(self, counts: DataFrame, batch_id: int) -> None:
        """Commit the counts of the next batch. Batch IDs must be consecutive, starting at 0."""
        folder = self._batches.child(str(batch_id))
        counts.write.mode("overwrite").parquet(folder.path)
        folder.mark("_COMPLETE")
        if batch_id + 1 >= (self._totals.version() + 2) * self._run:
            self._totals.publish(self._sum(self._unfolded()[: self._run]))


class CatalogTable:
    """A snapshot table registered in the catalog as ``database.table``.

    If no database is given, a new one is created on shared storage.
    """

    def __init__(self, spark: SparkSession, database: str | None, table: str):
        location_clause = (
            ""
            if database
            else f"LOCATION {_quote_sql_string(resolve_output_folder(spark, None, 'database'))}"
        )
        database = database or f"tastetape_{uuid.uuid4().hex}"
        if not all(re.fullmatch(r"\w+", name) for name in (database, table)):
            raise ValueError(f"{database}.{table} is not a plain table name")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` {location_clause}")
        self.name = f"`{database}`.`{table}`"
        self._spark = spark
        self._snapshots = SnapshotTable(
            spark, f"{spark.catalog.getDatabase(database).locationUri}/{table}"
        )

    def read(self) -> DataFrame | None:
        """Read the latest snapshot, or return None if there is none."""
        return self._snapshots.read()

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the updated table."""
        snapshot_path = self._snapshots.publish(df)
        if self._spark.catalog.tableExists(self.name):
            self._spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {_quote_sql_string(snapshot_path)}"
            )
        else:
            schema_ddl = df.schema.toNullable().toDDL()
            self._spark.sql(
                f"CREATE TABLE {self.name} ({schema_ddl}) USING parquet LOCATION {_quote_sql_string(snapshot_path)}"
            )
        return self._spark.table(self.name)


class PartitionedTable:
    """A large table whose upserts rewrite only the affected partitions.

    New partitions are written to a staging directory first. If a job fails while copying them into the table,
    the next upsert completes the copy before reading the table.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_col: str):
        self._spark = spark
        self._schema = schema
        self._partition = partition_col
        self._rows = Folder(spark, path).child("rows")
        self._pending = Folder(spark, path).child("pending")

    def read(self) -> DataFrame:
        """Read the table, which is empty before the first upsert."""
        paths = [self._rows.path] if self._rows.exists() else []
        return self._spark.read.schema(self._schema).parquet(*paths)

    def upsert(
        self, changes: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert ``changes``, using ``deduplicate`` to reduce the existing and new rows to one row per key."""
        self._finish_pending()
        affected_rows = self.read().join(
            changes.select(self._partition).distinct(), self._partition, "left_semi"
        )
        store_table(deduplicate(affected_rows.unionByName(changes)), self._pending.path)
        self._pending.mark("_READY")
        self._finish_pending()

    def _finish_pending(self) -> None:
        if (
            self._pending.child("_READY").exists()
            and not self._pending.child("_COPIED").exists()
        ):
            staged_rows = self._spark.read.schema(self._schema).parquet(
                self._pending.path
            )
            replace_partitions(
                staged_rows.hint("rebalance", self._partition),
                self._rows.path,
                self._partition,
            )
            self._pending.mark("_COPIED")
