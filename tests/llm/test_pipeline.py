import random
from collections import Counter

import corpus_pipeline
from tastetape.plans.workspace import materialize
from tastetape.sources.tables import read_table
from tests.llm.corpus import apply_random_edits, generate_random_text
from tests.support import assert_same_rows, collect_rows, write_tables
from tests.test_recovery import simulate_executor_loss


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(26)
    clean_texts = {
        doc_id: generate_random_text(rng, 100, "abcd") for doc_id in range(120)
    }
    dirty_texts = {
        200: None,
        201: "12345 !!",
        202: generate_random_text(rng, 50, "αβγδ"),
    }
    dirty_texts |= {
        203: clean_texts[0].upper(),
        204: apply_random_edits(rng, clean_texts[1], 1) + " ab",
    }
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "xx" if doc_id in clean_texts else None,
            "source": "ab"[doc_id % 2],
        }
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    input_dir = write_tables(tmp_path, documents=[*rows, rows[5]])
    docs_df, id_counts_by_stage = read_table(spark, input_dir, "documents"), []
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, input_dir)
        simulate_executor_loss(spark)
        assert (
            result_df.dtypes == docs_df.dtypes or name == corpus_pipeline.STAGES[-1][0]
        )
        docs_df = materialize(result_df)
        id_counts_by_stage.append(
            Counter(row["doc_id"] for row in collect_rows(docs_df))
        )

    language_filtered, exact_deduped, near_deduped, mixed, packed = id_counts_by_stage
    assert language_filtered == Counter([*clean_texts, 5, 203, 204])
    assert language_filtered - exact_deduped == {
        0: 1,
        5: 1,
    } and exact_deduped - near_deduped == {204: 1}
    assert (
        mixed.keys() < near_deduped.keys()
        and abs(sum(count for doc_id, count in mixed.items() if doc_id % 2) - 80) <= 1
    )
    assert packed == mixed
    assert_same_rows(corpus_pipeline.run(spark, input_dir), collect_rows(docs_df))


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, documents=[])).isEmpty()
