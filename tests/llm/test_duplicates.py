import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tastetape.llm import duplicates
from tests.llm.corpus import (
    ascii_lower,
    documents,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, group_rows, collect_rows, run_sql

LONG_TEXT = generate_random_text(random.Random(1), 60_000)
EDGE_CASE_ROWS = [
    *[(1, "Same text"), (2, "sAME TEXT"), (3, "same text "), (4, "É"), (5, "é")],
    *[(6, None), (7, ""), (8, "repeated"), (8, "repeated"), (8, "other text, same id")],
    *[
        (None, "no id"),
        (None, "no id"),
        (None, "É"),
        (9, LONG_TEXT),
        (10, LONG_TEXT.upper()),
        (11, LONG_TEXT[:-1] + "!"),
    ],
]


def assert_duplicate_flags(rows: list[dict]) -> None:
    for group in group_rows(rows, "folded").values():
        max_id = max(
            (row["doc_id"] for row in group if row["doc_id"] is not None), default=None
        )
        assert {(row["keep_id"], row["group_size"]) for row in group} == {
            (max_id, len(group))
        }
        assert [row["doc_id"] for row in group if row["kept"]] == [max_id]


def create_documents_with_lowercase(spark, rows):
    return documents(
        spark,
        [(*row, ascii_lower(row[1])) for row in rows],
        "doc_id bigint, text string, folded string",
    )


def test_job_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        duplicates.exact_duplicates(spark, data_dir),
        run_sql(data_dir, duplicates.EXACT_DUPLICATES_SQL),
    )


def test_groups_edge_case_rows_and_keeps_one_per_group(spark, like_a_cluster):
    rows = collect_rows(
        duplicates.mark_exact_duplicates(
            with_conflicting_columns(
                create_documents_with_lowercase(spark, EDGE_CASE_ROWS)
            )
        )
    )
    assert len(rows) == len(EDGE_CASE_ROWS) and {row["place"] for row in rows} == {
        row["a.b"] for row in rows
    } == {"extra"}
    assert_duplicate_flags(rows)


def test_fingerprint_collisions_are_not_treated_as_duplicates(spark):
    # With a base of 1 the fingerprint is the sum of the bytes, so all anagrams collide.
    rng = random.Random(2)
    texts = ["".join(rng.sample("aabbC", 5)) for _ in range(90)]
    assert_duplicate_flags(
        collect_rows(
            duplicates.mark_exact_duplicates(
                create_documents_with_lowercase(spark, enumerate(texts)),
                chunk_bytes=2,
                base=1,
            )
        )
    )


@pytest.mark.parametrize("size", [1, 7, 1_000])
def test_shifted_chunk_hashes_sum_to_polynomial_hash(spark, size):
    data = "Grüße 🙂 ".encode() * 20
    chunks = documents(
        spark,
        [(i, data[i : i + size]) for i in range(0, len(data), size)],
        "at int, chunk binary",
    )
    hashes = chunks.select(
        duplicates.shifted_hash(F.col("chunk"), F.col("at"), False, duplicates.BASE)
    ).collect()
    expected = sum(byte * duplicates.BASE**offset for offset, byte in enumerate(data))
    assert (
        sum(value for (value,) in hashes) % duplicates.MODULUS
        == expected % duplicates.MODULUS
    )


def test_deduplication_preserves_schema_and_handles_hot_key(spark):
    rows = [*EDGE_CASE_ROWS, *((doc_id, "hot") for doc_id in range(100, 3_000))]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = duplicates.drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    deduplicated = collect_rows(deduplicated)
    assert Counter(ascii_lower(row["text"]) for row in deduplicated) == {
        ascii_lower(text): 1 for _, text in rows
    }
    assert Counter(row["doc_id"] for row in deduplicated) == Counter(
        [2, 3, 4, 5, 7, 8, 8, None, 10, 11, 2_999]
    )


def test_case_sensitive_deduplication_and_empty_input(spark):
    docs = documents(spark, [(1, "a"), (2, "A"), (3, "a")])
    assert sorted(
        duplicates.drop_exact_duplicates(docs, ignore_case=False).collect()
    ) == [(2, "A"), (3, "a")]
    assert duplicates.drop_exact_duplicates(docs.limit(0)).isEmpty()
