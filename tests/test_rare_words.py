"""Test that word lookups over the broadcast limit give the same results without a second pass over the text."""

from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from tastetape.corpus.encoding import corpus_bulk_load
from tastetape.functions.batches import BATCH_BYTES_CONF_KEY, SMALL_BATCH_BYTES
from tastetape.operators import lookup, vocabulary
from tastetape.operators.lookup import WordMap
from tastetape.plans.bounds import create_local_dataframe
from tastetape.plans.workspace import materialize
from tastetape.streaming.jobs import stream_article_topics
from tests.support import read_output_rows, write_tables


@pytest.fixture
def two_words_broadcast(monkeypatch, like_a_cluster):
    monkeypatch.setattr(vocabulary, "WordMap", partial(WordMap, limit=2))


@pytest.fixture
def letters(spark, two_words_broadcast):
    return vocabulary.Vocabulary(
        create_local_dataframe(
            spark, zip("abcd", range(4)), "word string, word_id bigint"
        ),
        4,
    )


def test_encode_tokenizes_each_text_once(spark, letters):
    call_count = spark.sparkContext.accumulator(0)

    @F.udf("array<string>")
    def tokenize(text):
        call_count.add(1)
        return text.split()

    texts_df = create_local_dataframe(
        spark, enumerate(["a d x d", "b a", "c"]), "id int, text string"
    )
    encoded_df = letters.encode(texts_df.select("id", tokenize("text").alias("words")))
    assert sorted(encoded_df.collect()) == [
        (0, [0, 3, 3], 1),
        (1, [1, 0], 0),
        (2, [2], 0),
    ]
    assert call_count.value == 3


def test_encode_does_not_shuffle_words_column(spark, letters, capsys):
    letters.encode(
        create_local_dataframe(spark, [(1, list("adx"))], "id int, words array<string>")
    ).explain()
    plan = capsys.readouterr().out
    assert "Exchange" in plan and "words#" not in plan.replace("unknown_words#", "")


def test_bulk_load_preserves_rare_words_in_edge_case_rows(
    spark, two_words_broadcast, tmp_path
):
    texts = [
        (1, "a d b c"),
        (1, "a d b c"),
        (1, "e a e"),
        (None, "c once b"),
        (2, "a b"),
        (3, None),
        (4, ""),
        (5, "7"),
    ]
    input_dir = write_tables(
        tmp_path,
        documents=[
            {"doc_id": doc_id, "text": text} for doc_id, text in [*texts, (6, "alone")]
        ],
    )
    vocabulary_df = corpus_bulk_load(
        spark, input_dir, str(tmp_path / "out"), min_count=2, max_percent=100
    )
    assert dict(vocabulary_df.select("word", "word_id").collect()) == dict(
        zip("abcde", range(5))
    )
    row_counts = Counter(
        (row["doc_id"], *row["word_ids"])
        for row in read_output_rows(tmp_path / "out" / "documents")
    )
    assert row_counts == {(1, 0, 3, 1, 2): 2, (1, 4, 0, 4): 1, (2, 0, 1): 1}


def test_bulk_load_materializes_lookups_in_small_batches(
    spark, two_words_broadcast, monkeypatch, tmp_path
):
    batch_sizes = []

    def materialize_spy(df):
        batch_sizes.append(spark.conf.get(BATCH_BYTES_CONF_KEY))
        return materialize(df)

    monkeypatch.setattr(lookup, "materialize", materialize_spy)
    corpus_bulk_load(
        spark,
        write_tables(tmp_path, documents=[{"doc_id": 1, "text": "a b c " * 5}]),
        max_percent=100,
    )
    assert batch_sizes == [str(SMALL_BATCH_BYTES)]


@pytest.mark.parametrize(
    "value_type, values",
    [
        ("string", ["A", None, "", None, "E"]),
        ("boolean", [True, None, False, None, True]),
        ("array<int>", [[1], None, [], None, [2, 3]]),
    ],
)
def test_rare_word_lookup_supports_any_value_type(
    spark, like_a_cluster, value_type, values
):
    value_by_word = dict(zip("abcde", values))
    lookup_df = create_local_dataframe(
        spark,
        zip(value_by_word, values, range(5)),
        f"word string, value {value_type}, rank int",
    )
    texts = [list("edcbaxe"), list("edcbaxe"), ["a"], ["d"], [None, "c"], [], None]
    documents_df = create_local_dataframe(
        spark, enumerate(texts), "id int, words array<string>"
    )
    result_df = WordMap(lookup_df, "word", "value", rank="rank", limit=2).translate(
        documents_df, "words", "found"
    )
    expected = [
        (doc_id, text, text and list(map(value_by_word.get, text)))
        for doc_id, text in enumerate(texts)
    ]
    assert sorted(result_df.collect()) == expected
