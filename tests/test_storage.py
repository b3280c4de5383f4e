from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tastetape.plans.bounds import create_local_dataframe
from tastetape.plans.workspace import (
    intermediates_released,
    materialize,
    resolve_output_table_path,
    release,
    release_intermediates,
    resolve_shared_folder,
    store_table,
)
from tastetape.sources.filesystem import Folder
from tastetape.sources.stored import (
    CatalogTable,
    CountTable,
    PartitionedTable,
    SnapshotTable,
)


def test_intermediates_are_written_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_release_intermediates_preserves_outputs(spark):
    session = spark.newSession()
    intermediate_df = materialize(session.range(3))
    output_df = store_table(
        session.range(3), resolve_output_table_path(session, None, "kept")
    )
    release_intermediates(session)
    assert [
        Folder(spark, df.inputFiles()[0]).exists()
        for df in (intermediate_df, output_df)
    ] == [False, True]
    assert materialize(output_df).count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_failed_write_preserves_latest_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    assert table.read() is None
    table.publish(spark.range(1))
    for _ in range(3):
        table.publish(table.read().withColumn("id", F.col("id") + 1))
    with pytest.raises(Exception, match="stopped"):
        table.publish(
            table.read().withColumn(
                "id", F.when(F.col("id") > 0, F.raise_error("stopped")).otherwise(0)
            )
        )
    assert (table.version(), table.read().collect()) == (3, [(3,)])


def test_catalog_table_rejects_path_like_names(spark):
    with pytest.raises(ValueError):
        CatalogTable(spark, "guide", "../elsewhere")


def test_upsert_rewrites_only_affected_partitions_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    schema = "key int, value int, month date"
    january = date(2018, 1, 1)
    march = date(2018, 3, 1)
    table = PartitionedTable(spark, str(tmp_path), schema, "month")

    def upsert(*rows):
        max_value = F.max("value").alias("value")
        table.upsert(
            create_local_dataframe(spark, rows, schema),
            lambda combined_df: combined_df.groupBy("key", "month").agg(max_value),
        )

    def raise_interrupted(*_):
        raise InterruptedError

    upsert((1, 1, january), (2, 1, march))
    january_files = set((tmp_path / "rows" / "month=2018-01-01").iterdir())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("tastetape.sources.stored.replace_partitions", raise_interrupted)
        upsert((2, 5, march))
    upsert((3, 1, march))
    assert sorted(table.read().collect()) == [
        (1, 1, january),
        (2, 5, march),
        (3, 1, march),
    ]
    assert set((tmp_path / "rows" / "month=2018-01-01").iterdir()) == january_files


def test_count_table_writes_batch_deltas_and_compaction_preserves_totals(
    spark, tmp_path
):
    schema = "word string, count bigint"
    table = CountTable(spark, str(tmp_path), schema, run=2)
    assert table.read().isEmpty()
    for batch_id in range(5):
        assert not table.has(batch_id)
        table.add(
            create_local_dataframe(
                spark, [("all", 1), (f"word {batch_id}", 2)], schema
            ),
            batch_id,
        )
        assert dict(table.read().collect()) == {"all": batch_id + 1} | {
            f"word {index}": 2 for index in range(batch_id + 1)
        }
    assert spark.read.parquet(f"{tmp_path}/batches/4").count() == 2
    assert not any("/batches/3/" in path for path in table.read().inputFiles())


def test_release_deletes_only_intermediates(spark, tmp_path):
    output_df = store_table(spark.range(1), str(tmp_path / "result"))
    with intermediates_released() as retain:
        tables = [output_df, retain(materialize(output_df)), materialize(output_df)]
        files = [Path(table.inputFiles()[0].removeprefix("file:")) for table in tables]
    assert [file.exists() for file in files] == [True, True, False]
    release(*tables)
    assert [file.exists() for file in files] == [True, False, False]
