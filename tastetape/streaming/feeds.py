"""Shared streaming helpers for reading file sources, running queries and writing batch counts idempotently."""

import contextlib
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tastetape.sources.stored import CountTable
from tastetape.sources.tables import SCHEMAS

# The deduplication state holds the IDs seen so far. RocksDB keeps it off-heap, and changelog checkpointing writes only
# the new IDs for each batch.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None
) -> DataFrame:
    """Stream the Parquet files arriving at ``path``, using the schema of the input ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def deduplicate_stream(
    stream: DataFrame, key: str, retention_days: int | None
) -> DataFrame:
    """Deduplicate a stream by ``key``.

    By default keys stay in state indefinitely, since a duplicate may arrive at any time. If duplicates are known to
    arrive within ``retention_days``, older keys are evicted to bound the state. The watermark uses processing time,
    so no row is dropped as late data.
    """
    if retention_days is None:
        return stream.dropDuplicates([key])
    watermarked = stream.withColumn("_arrived", F.current_timestamp()).withWatermark(
        "_arrived", f"{retention_days} days"
    )
    return watermarked.dropDuplicatesWithinWatermark([key]).drop("_arrived")


@contextlib.contextmanager
def _apply_state_settings(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily set the shuffle partition count and any unset state store options while a query starts."""
    query_conf = {
        name: spark.conf.get(name, None) or value
        for name, value in STATE_SETTINGS.items()
    }
    query_conf["spark.sql.shuffle.partitions"] = str(partitions)
    original_conf = {name: spark.conf.get(name, None) for name in query_conf}
    for name, value in query_conf.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_feed(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    follow: bool,
    state_partitions: int | None = None,
) -> None:
    """Resume from ``output_dir/checkpoint`` and process the available files; with ``follow``, keep watching for more.

    Every state partition is committed on every batch, so their number is set independently of the session's shuffle
    partitions. It defaults to one per core and cannot change after the first run.
    """
    writer = writer.option("checkpointLocation", f"{output_dir}/checkpoint")
    with _apply_state_settings(
        spark, state_partitions or spark.sparkContext.defaultParallelism
    ):
        query = (writer if follow else writer.trigger(availableNow=True)).start()
    query.awaitTermination()


def make_count_batch_handler(
    table: CountTable, count_batch: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """Return an idempotent ``foreachBatch`` handler that adds the counts from ``count_batch`` to ``table``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # A replayed batch must still be consumed so that the state store records its IDs.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.add(count_batch(batch_df), batch_id)

    return process_batch
