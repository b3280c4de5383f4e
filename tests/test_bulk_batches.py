"""Long texts are sent to Python workers in small Arrow batches."""

from pyspark.sql import functions as F

from tastetape.corpus import encoding
from tastetape.operators import lookup
from tests.support import read_output_rows, write_tables

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_bulk_load_limits_lookup_batch_size(spark, settings, monkeypatch, tmp_path):
    settings({MAX_BATCH_BYTES_KEY: "1"})
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    original_list_lengths = lookup.list_lengths

    def list_lengths_with_size_check(lists):
        if lists.nbytes > 2**24:
            raise MemoryError(f"a batch of {lists.nbytes} bytes")
        return original_list_lengths(lists)

    monkeypatch.setattr(lookup, "list_lengths", list_lengths_with_size_check)
    monkeypatch.setattr(encoding, "spread", lambda df, key: df.coalesce(1))
    input_dir = write_tables(
        tmp_path,
        documents=[
            {"doc_id": doc_id, "text": f"{'a' * 499} " * 50} for doc_id in range(1_000)
        ],
    )
    vocabulary_df = encoding.corpus_bulk_load(
        spark, input_dir, str(tmp_path / "out"), max_percent=100
    )
    assert vocabulary_df.agg(F.sum("term_count")).first()[0] == 50_000
    assert [
        row["word_ids"] for row in read_output_rows(tmp_path / "out" / "documents")
    ] == [[0] * 50] * 1_000
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None
