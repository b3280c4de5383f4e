"""Tests for reading directories with many small files."""

import gzip

from tastetape.corpus.importing import read_labelled_files


def test_small_files_are_coalesced_into_few_partitions(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "1m"})
    cores = spark.sparkContext.defaultParallelism
    texts = {str(index): f"café\r\n{index}" for index in range(10 * cores)}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    files_df = read_labelled_files(spark, [str(tmp_path)])
    assert files_df.rdd.getNumPartitions() <= 4 * cores
    assert dict(files_df.select("name", "text").collect()) == texts


def test_gzip_files_are_decompressed(spark, tmp_path):
    (tmp_path / "1").write_text("plain")
    (tmp_path / "2.gz").write_bytes(gzip.compress(b"packed"))
    files_df = read_labelled_files(spark, [str(tmp_path)])
    assert dict(files_df.select("name", "text").collect()) == {
        "1": "plain",
        "2.gz": "packed",
    }
