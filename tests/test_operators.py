import itertools
import random
import string
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tastetape.functions.batches import flatten_lists
from tastetape.operators.calendar import roll_forward
from tastetape.operators.components import connected_components
from tastetape.operators.cooccurrence import count_shared_documents
from tastetape.operators.lookup import WordList, WordMap
from tastetape.operators.pairing import compare_in_tiles
from tastetape.operators.ranking import (
    number_rows,
    top_k_per_group,
    with_running_totals_and_lags,
)
from tastetape.operators.skew import BROADCAST_SETTING, join_word_table
from tastetape.operators.vocabulary import Corpus, Vocabulary
from tastetape.plans.bounds import MODEL_SIZE_SETTING, create_local_dataframe


@pytest.fixture
def skewed():
    """Return (key, unique sort key, value) rows, most of which share one hot key."""
    rng = random.Random(1)
    sort_keys = rng.sample(range(1_000), 300)
    return [
        (
            rng.choice(["hot"] * 6 + [None, "a", "z"]),
            sort_key,
            rng.choice([None, None, 1, 5]),
        )
        for sort_key in sort_keys
    ]


def test_number_rows_across_partitions(spark, like_a_cluster, skewed):
    numbered_df, row_count = number_rows(
        create_local_dataframe(spark, skewed, "key string, turn int, x int"),
        [F.desc("turn")],
        "n",
        1,
    )
    assert row_count == 300
    assert [row["n"] for row in numbered_df.orderBy(F.desc("turn")).collect()] == list(
        range(1, 301)
    )


def test_running_totals_and_lags_with_skewed_key(spark, like_a_cluster, skewed):
    df = create_local_dataframe(spark, skewed, "key string, turn int, x int")
    actual = with_running_totals_and_lags(
        df, ["key"], ["turn"], {"total": F.col("x")}, {"last": F.col("x")}
    ).collect()
    assert len(actual) == len(skewed)
    for row in actual:
        preceding = sorted(
            (turn, x)
            for key, turn, x in skewed
            if key == row["key"] and turn < row["turn"] and x
        )
        assert (row["total"], row["last"]) == (
            sum(x for _, x in preceding),
            preceding[-1][1] if preceding else None,
        )


def test_salted_top_k_is_exact(spark, settings, skewed):
    settings({"spark.sql.optimizer.windowGroupLimitThreshold": "2"})
    top_k_df = top_k_per_group(
        create_local_dataframe(spark, skewed, "key string, turn int, x int"),
        ["key"],
        ["turn"],
        5,
        "place",
    )
    expected = sorted(turn for key, turn, _ in skewed if key == "hot")[:5]
    assert [
        row["turn"] for row in top_k_df.where("key = 'hot'").orderBy("place").collect()
    ] == expected


@pytest.mark.parametrize("inline_limit", [1, 100])
def test_word_list_results_match_when_inlined_or_joined(spark, inline_limit):
    word_list = WordList(
        create_local_dataframe(spark, ["a", "b"], "word string"), inline_limit
    )
    documents_df = create_local_dataframe(
        spark,
        enumerate([list("axbxa"), list("axbxa"), ["x"], []]),
        "id int, words array<string>",
    )

    def collect_words(df):
        return [row["words"] for row in df.orderBy("id").collect()]

    assert collect_words(word_list.keep(documents_df, "words")) == [
        list("aba"),
        list("aba"),
        [],
        [],
    ]
    assert collect_words(word_list.remove(documents_df, "words")) == [
        list("xx"),
        list("xx"),
        ["x"],
        [],
    ]
    assert collect_words(word_list.blank(documents_df, "words"))[0] == [
        None,
        "x",
        None,
        "x",
        None,
    ]


@pytest.mark.parametrize("listed", [[], ["", "it's", "a\\", "${x}", "é🙂"]])
def test_word_list_handles_empty_list_and_special_characters(spark, listed):
    word_list = WordList(
        create_local_dataframe(spark, [(word,) for word in listed], "word string")
    )
    df = create_local_dataframe(
        spark, [("a", [*listed, "a"])], "word string, words array<string>"
    )
    assert word_list.remove(df, "words").collect() == [("a", ["a"])]
    assert word_list.keep(df, "words").collect() == [("a", listed)]


@pytest.mark.parametrize("limit", [2, 100], ids=["rare words joined", "all broadcast"])
def test_word_map_preserves_token_positions(spark, like_a_cluster, limit):
    word_ids = {word: word_id for word_id, word in enumerate("abcde")}
    texts = [
        list("eaxeb"),
        list("eaxeb"),
        ["x"],
        [],
        ["d", None],
        *map(list, itertools.product("acx", repeat=2)),
    ]
    lookup_df = create_local_dataframe(
        spark, word_ids.items(), "word string, number int"
    )
    documents_df = create_local_dataframe(
        spark, enumerate(texts), "id int, words array<string>"
    )
    result_df = WordMap(
        lookup_df, "word", "number", rank="number", limit=limit
    ).translate(documents_df, "words", "numbers")
    assert sorted(result_df.collect()) == [
        (doc_id, text, list(map(word_ids.get, text)))
        for doc_id, text in enumerate(texts)
    ]


def test_unknown_words_are_prefiltered_before_join(spark):
    lookup_df = spark.range(2_000).select(
        F.col("id").alias("word"), F.lit(True).alias("value")
    )
    documents_df = create_local_dataframe(
        spark, [(list(range(20_000)),), ([],)], "words array<int>"
    )
    filtered_df = WordMap(lookup_df, "word", "value", limit=10).keep_possible(
        documents_df, "words"
    )
    empty_words, candidates = sorted(words for (words,) in filtered_df.collect())
    assert (
        empty_words == []
        and candidates[:2_000] == list(range(2_000))
        and len(candidates) < 2_000 + 0.02 * 18_000
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_keeps_hot_keys_spread_across_partitions(
    spark, like_a_cluster, settings, how
):
    words = (
        ["the"] * 90
        + [None] * 60
        + ["unknown"] * 60
        + [*string.ascii_lowercase, "stranger"]
    )
    tokens_df = create_local_dataframe(
        spark, enumerate(words), "id int, word string"
    ).repartition(8, "id")
    lookup_df = create_local_dataframe(
        spark,
        zip(["the", *string.ascii_letters], itertools.count()),
        "word string, number int",
    )
    settings({BROADCAST_SETTING: "90"})
    joined_df = join_word_table(tokens_df, lookup_df, 1, how)
    expected_df = tokens_df.join(lookup_df, "word", how)
    assert joined_df.columns == expected_df.columns and Counter(
        joined_df.collect()
    ) == Counter(expected_df.collect())
    assert (
        max(
            Counter(joined_df.select("word", F.spark_partition_id()).collect()).values()
        )
        < 30
    )
    assert join_word_table(tokens_df.limit(0), lookup_df, 1, how).isEmpty()


def test_shared_document_counts_match_brute_force(spark, like_a_cluster):
    rng = random.Random(13)
    texts = [
        rng.sample(string.ascii_lowercase, length)
        for length in [0, 1, 26, *rng.choices(range(8), k=60)]
    ]
    documents_df = create_local_dataframe(
        spark, [(text,) for text in texts], "words array<string>"
    )
    vocabulary = Vocabulary.fit(documents_df, min_documents=8)
    word_ids = dict(vocabulary.table.select("word", "word_id").collect())
    expected = Counter()
    for text in texts:
        expected.update(
            itertools.combinations(
                sorted(word_ids[word] for word in text if word in word_ids), 2
            )
        )
    pair_counts_df = count_shared_documents(documents_df, vocabulary, piece_pairs=4)
    assert 5 < len(word_ids) < 26
    assert sorted(pair_counts_df.collect()) == sorted(
        (*pair, count) for pair, count in expected.items()
    )


def test_large_vocabulary_assigns_unique_feature_indices(spark, tmp_path):
    words = F.transform(
        F.sequence(F.lit(0), F.lit(99)),
        lambda offset: (F.col("id") * 100 + offset).cast("string"),
    )
    documents_df = spark.range(3_000).withColumn("words", words)
    Vocabulary.fit(documents_df).save(str(tmp_path))
    features_df = (
        Vocabulary.load(spark, str(tmp_path))
        .vectorise(documents_df)
        .select(F.unwrap_udt("features")["indices"])
    )
    assert sorted(flatten_lists(features_df.toArrow()[0])) == list(range(300_000))


def test_oversized_model_raises_instead_of_truncating(spark):
    session = spark.newSession()
    session.conf.set(MODEL_SIZE_SETTING, "2")
    with pytest.raises(ValueError, match="takes 3 numbers"):
        Corpus.of(
            create_local_dataframe(session, [(list("abc"),)], "words array<string>")
        )


def test_connected_components_of_chain_and_star_graphs(spark, like_a_cluster):
    chain = random.Random(2).sample(range(200), 200)
    edges = [
        *itertools.pairwise(chain),
        *((299, leaf) for leaf in range(200, 299)),
        (300, 300),
    ]
    components_df = connected_components(
        spark.range(302),
        "id",
        create_local_dataframe(spark, edges, "a bigint, b bigint"),
        task_edges=40,
    )
    assert dict(components_df.collect()) == {
        node: 0 if node < 200 else 200 if node < 300 else node for node in range(302)
    }


def test_tiles_compare_each_pair_within_group_once(spark):
    def list_pairs(left, right):
        pairs = (
            itertools.combinations(left["id"], 2)
            if left is right
            else itertools.product(left["id"], right["id"])
        )
        return pd.DataFrame([sorted(pair) for pair in pairs], columns=["a", "b"])

    df = spark.range(33).withColumn("side", F.col("id") < 30)
    pairs_df = compare_in_tiles(
        df, "side", "id", list_pairs, "a bigint, b bigint", block_rows=4
    )
    expected = [
        *itertools.combinations(range(30), 2),
        *itertools.combinations(range(30, 33), 2),
    ]
    assert sorted(map(tuple, pairs_df.collect())) == expected


def test_roll_forward(spark):
    events_df = create_local_dataframe(
        spark, [(date(2018, 1, day),) for day in (1, 5, 6, 9)], "day date"
    )
    open_days_df = create_local_dataframe(
        spark, [(date(2018, 1, day),) for day in (5, 8)], "open date"
    )
    rolled = roll_forward(events_df, "day", open_days_df, "open").collect()
    assert {row["day"].day: row["open"].day for row in rolled} == {1: 5, 5: 5, 6: 8}
