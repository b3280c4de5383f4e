import random
import string
from statistics import fmean

import pyarrow as pa
import pytest

from tastetape.llm.language import LanguageFilters, fit_languages, language_predictions
from tastetape.llm.training import load_model, save_model
from tests.llm.corpus import documents, generate_random_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows, read_table_rows, write_tables

LABELLED_TEXT_SCHEMA = "lang string, text string"
# Ten synthetic languages, so the language bitmask needs more than one byte.
ALPHABETS = dict(
    zip(
        "ABCDEFGHIJ",
        ["abc", "cde", "efg", "ghi", "ijk", "klm", "mno", "opq", "абв", "的一是"],
    )
)


@pytest.fixture(scope="module")
def filters(spark, tmp_path_factory):
    rng = random.Random(18)
    path = str(tmp_path_factory.mktemp("filters") / "model")
    rows = [
        (lang, generate_random_text(rng, 100, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for _ in range(20)
    ]
    docs = with_conflicting_columns(
        documents(
            spark,
            [*rows, (None, "xyz xyz"), ("A", None), ("A", "")],
            LABELLED_TEXT_SCHEMA,
        )
    )
    save_model(spark, fit_languages(docs), path)
    return load_model(spark, LanguageFilters, path)


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    docs = read_table_rows(data_dir, "documents")
    rows = collect_rows(language_predictions(spark, data_dir))
    predictions = {row["doc_id"]: row["lang_pred"] for row in rows if row["held_out"]}
    assert len(rows) == len(docs) and all(0 <= row["score"] <= 1 for row in rows)
    assert (
        fmean(
            predictions[row["doc_id"]] == row["lang"]
            for row in docs
            if row["doc_id"] in predictions
        )
        > 0.98
    )
    relabelled = [
        row | {"lang": "xx"} if row["doc_id"] in predictions else row for row in docs
    ]
    assert_same_rows(
        language_predictions(spark, write_tables(tmp_path, documents=relabelled)), rows
    )


def test_identifies_all_languages_and_handles_edge_cases(spark, filters):
    rng = random.Random(19)
    expected = {
        generate_random_text(rng, 8, alphabet).upper(): lang
        for lang, alphabet in ALPHABETS.items()
    }
    expected[
        f"{generate_random_text(rng, 60_000, 'abc')} {generate_random_text(rng, 90_000, 'opq')}"
    ] = "H"
    expected |= dict.fromkeys([None, "", "12 -- 🙂"], "und")
    docs = documents(spark, [(None, text) for text in expected] * 2)
    predictions = docs.select(
        "text", filters.identify("text").alias("found"), filters.accepts("text")
    ).collect()
    assert len(predictions) == 2 * len(expected)
    for text, (language, score), is_accepted in predictions:
        assert language == expected[text] and is_accepted == (score > 0) == (
            language != "und"
        )
    assert (
        documents(spark, [(1, "xyz xyz"), (2, "αβγ δεζ")])
        .filter(filters.accepts("text"))
        .isEmpty()
    )


def test_corrects_for_false_positives_in_saturated_filter(spark):
    rng = random.Random(20)
    rows = [
        ("crowded", generate_random_text(rng, 600, string.ascii_lowercase)),
        ("sparse", "αβγ δεζ"),
    ]
    filters = fit_languages(documents(spark, rows, LABELLED_TEXT_SCHEMA), cell_bits=13)
    assert filters.false_rates[0] > 0.5 > 0.01 > filters.false_rates[1]
    (shares,) = filters.shares(
        pa.array(
            [
                generate_random_text(rng, 3_000, "абвгдежзиклмнопрстуф")
                + " αβγ δεζ" * 400
            ]
        )
    )
    assert shares == pytest.approx([0, 0.14], abs=0.1) and shares[1] > shares[0]


def test_ties_resolve_to_first_language_and_empty_model_predicts_undetermined(spark):
    docs = documents(
        spark, [("b", "same words"), ("a", "same words")], LABELLED_TEXT_SCHEMA
    )
    assert docs.select(fit_languages(docs).identify("text")).first()[0] == ("a", 1)
    empty_model = fit_languages(docs.limit(0))
    assert docs.select(
        empty_model.identify("text"), empty_model.accepts("text")
    ).first() == (("und", 0), True)


def test_duplicate_training_texts_do_not_change_model(spark):
    rng = random.Random(27)
    rows = [
        (lang, generate_random_text(rng, 60, alphabet))
        for lang, alphabet in (("xx", "abcd"), ("yy", "cdef"))
        for _ in range(20)
    ]
    baseline, with_duplicates = (
        fit_languages(
            documents(
                spark, rows + [("xx", "cdef fedc deed")] * copies, LABELLED_TEXT_SCHEMA
            )
        )
        for copies in (1, 2_000)
    )
    assert (baseline.masks == with_duplicates.masks).all()
