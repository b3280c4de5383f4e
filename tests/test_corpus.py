from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from tastetape.corpus import (
    encoding,
    exporting,
    features,
    importing,
    languages,
    segments,
)
from tastetape.operators.lookup import WordList
from tastetape.plans.bounds import create_local_dataframe
from tests.support import (
    assert_same_rows,
    read_distinct_rows,
    collect_rows,
    read_output_rows,
    write_tables,
)


def test_line_import_applies_custom_steps_and_assigns_offsets_and_dense_ids(
    spark, tmp_path
):
    lines = ["b\tx\t🙂 The it's, ÜBER\tab drop e-mail...", "a\ty\t", "no label\there"]
    stopwords, blocklist = (
        WordList(create_local_dataframe(spark, [(word,)], "word string"))
        for word in ("the", "drop")
    )
    imported = importing.import_lines(
        create_local_dataframe(spark, [(line,) for line in lines], "value string"),
        stopwords,
        str(tmp_path),
        text_step=lambda df: df.withColumn(
            "text", F.replace("text", F.lit("mail"), F.lit("book"))
        ),
        token_step=lambda documents: blocklist.blank(documents, "words"),
    )
    expected = [("a", "y", [], []), ("b", "x", ["it's", "über", "e-book"], [6, 12, 25])]
    assert sorted(imported.collect()) == expected
    assert (
        sorted(importing.read_line_corpus(spark, str(tmp_path)).collect()) == expected
    )
    assert spark.read.text(f"{tmp_path}/rejected").collect() == [(lines[2],)]
    for table, key, size in (
        ("instances", "instance_id", 2),
        ("vocabulary", "word_id", 3),
        ("labels", "label_id", 2),
    ):
        assert sorted(row[key] for row in read_output_rows(tmp_path / table)) == list(
            range(size)
        )


def test_folder_import_derives_labels_from_paths_and_skips_headers(spark, tmp_path):
    # Synthetic messages, one with a line that looks like an encoded attachment.
    texts = {
        "a b+c/1.txt": "From: x\nTo: y\n\nOne two\n\nM" + "xy" * 30 + "\nONE a brrr",
        "d/2": "\nfirst\n\nsecond",
    }
    for name, text in texts.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text(text)
    imported = importing.import_folder_corpus(spark, [str(tmp_path)])
    assert sorted(imported.collect()) == [(1, "a b+c", 3, 2), (2, "d", 2, 2)]
    imported_file = importing.import_folder_corpus(
        spark, [f"{tmp_path}/a b+c/1.txt"], label_pattern=r"\.(\w+)\z"
    )
    assert imported_file.collect() == [(1, "txt", 3, 2)]


def test_sparse_vector_import_sums_repeated_features_and_computes_moments(
    spark, tmp_path
):
    (tmp_path / "lines").write_text(
        "+1 a:0.25 a:0.25 u:v:-2 bare # one\n1 a:0\n# only a comment\n\n-1 a:1\n"
    )
    moments = importing.import_sparse_vectors(
        spark, str(tmp_path / "lines"), str(tmp_path)
    )
    expected = [
        ("-1", "a", 1, 1, None),
        ("1", "a", 1, 0.25, 0.125),
        ("1", "bare", 1, 0.5, 0.5),
        ("1", "u:v", 1, -1, 2),
    ]
    assert sorted(moments.collect()) == expected
    vector = {
        row["feature"]: row["value"]
        for row in read_output_rows(tmp_path / "matrix")
        if row["comment"] == "one"
    }
    assert vector == {"a": 0.5, "u:v": -2, "bare": 1}


@pytest.mark.parametrize(
    "line, separator, expected",
    [
        ("box w=2.5 open", "=", {"w": 2.5, "open": 1}),
        ("nest 3\t-0.5 n/a", "", {"V0": 3, "V1": -0.5, "V2": None}),
    ],
)
def test_parses_named_and_positional_features(spark, line, separator, expected):
    matrix = importing.parse_vector_lines(
        create_local_dataframe(spark, [(line,)], "value string"), separator
    )
    assert dict(matrix.select("feature", "value").collect()) == expected


@pytest.mark.parametrize("by_name", [False, True])
def test_matrix_export_round_trips(spark, odd_dir, tmp_path, by_name):
    cells = collect_rows(
        exporting.article_matrix_export(
            spark, odd_dir, str(tmp_path), by_name=by_name, binary=by_name
        )
    )
    labels = {
        row["section"]: str(row["label_id"])
        for row in read_output_rows(tmp_path / "labels")
    }
    expected = [
        {
            "comment": str(cell["article_id"]),
            "label": labels[cell["section"]],
            "feature": cell["word"] if by_name else str(cell["word_id"] + 1),
            "value": 1.0 if by_name else float(cell["occurrences"]),
        }
        for cell in cells
    ]
    assert_same_rows(
        importing.parse_vector_lines(spark.read.text(f"{tmp_path}/lines")).drop(
            "instance"
        ),
        expected,
    )


def test_documents_are_segmented_by_lines_regex_matches_and_brackets(spark, tmp_path):
    text = '\n---\n1) one "a" "b\ntwo (x (🙂) y)() z)\n\n* *\nthree (open\nend'
    input_dir = write_tables(
        tmp_path,
        documents=[
            {"doc_id": 1, "text": text},
            {"doc_id": 2},
            {"doc_id": 3, "text": ""},
        ],
    )
    assert sorted(segments.document_segments(spark, input_dir).collect()) == [
        (1, "brackets", 0, "(x (🙂) y)"),
        (1, "brackets", 1, "()"),
        (1, "brackets", 2, "(open\nend"),
        (1, "lines", 0, '1) one "a" "b\ntwo (x (🙂) y)() z)'),
        (1, "lines", 1, "three (open\nend"),
        (1, "match", 0, "a"),
    ]


def test_stopwords_are_removed_per_language(spark, tmp_path):
    documents = [
        {"doc_id": key, "lang": lang, "text": "The die DIE x"}
        for key, lang in enumerate(["en", "de", None])
    ]
    (tmp_path / "extra.txt").write_text("X y\n")
    input_dir = write_tables(
        tmp_path, documents=[*documents, {"doc_id": 9, "lang": "fr"}]
    )
    actual = languages.language_word_frequencies(
        spark, input_dir, [str(tmp_path / "extra.txt")]
    )
    assert set(actual.collect()) == {
        ("en", 1, "die", 2),
        ("de", 1, "the", 1),
        (None, 1, "die", 2),
        (None, 2, "the", 1),
    }


def test_html_is_converted_to_plain_and_xml_escaped_text(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, pages=[{"page_id": 1, "html": "<p>🙂 &amp; b</p>"}, {"page_id": 2}]
    )
    texts = importing.html_to_text(spark, input_dir)
    assert sorted(texts.collect()) == [
        (1, "🙂 & b", 5, "🙂 &amp; b"),
        (2, None, None, None),
    ]


def test_bulk_loaded_documents_decode_to_in_vocabulary_tokens(spark, tmp_path):
    texts = ["ab1cd all x ABCD", "all x_y abcd x_y", "all rare", "all"]
    input_dir = write_tables(
        tmp_path,
        documents=[
            {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)
        ],
    )
    vocabulary = encoding.corpus_bulk_load(
        spark, input_dir, str(tmp_path / "out"), min_count=2, max_percent=50
    )
    words = {row["word_id"]: row["word"] for row in vocabulary.collect()}
    decoded = {
        row["doc_id"]: [words[key] for key in row["word_ids"]]
        for row in read_output_rows(tmp_path / "out/documents")
    }
    assert decoded == {0: ["abcd", "abcd"], 1: ["x_y", "abcd", "x_y"]}


def test_shuffled_token_order_is_independent_of_partitioning(spark):
    word_counts = {"a": 9, "b": 7, "c": 1}
    rows = [(1, word, count) for word, count in word_counts.items()]
    counts = create_local_dataframe(
        spark, [*rows, (2, "z", 0)], "doc int, word string, count int"
    )
    (row,) = encoding.counts_to_shuffled_tokens(counts, "doc").collect()
    assert (Counter(row["tokens"]), row["token_count"], row["distinct_words"]) == (
        word_counts,
        17,
        3,
    )
    assert (
        sum(
            token != next_token
            for token, next_token in zip(row["tokens"], row["tokens"][1:])
        )
        > 2
    )
    assert encoding.counts_to_shuffled_tokens(
        counts.repartition(3), "doc"
    ).collect() == [row]
    assert encoding.counts_to_shuffled_tokens(counts, "doc", seed=1).collect() != [row]


def reference_phrase_scan(
    tokens: list[str], phrases, keep_matches: bool
) -> tuple[list[str], int]:
    result, match_count, pos = [], 0, 0
    while pos < len(tokens):
        phrase = next(
            (
                words
                for words in map(str.split, phrases)
                if tokens[pos : pos + len(words)] == words
            ),
            None,
        )
        result += ["_".join(phrase)] * keep_matches if phrase else [tokens[pos]]
        match_count, pos = match_count + bool(phrase), pos + len(phrase or [None])
    return result, match_count


@pytest.mark.parametrize("folder", ["odd_dir", "data_dir"])
def test_phrase_rewrite_matches_reference_scan(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = []
    for row in read_distinct_rows(folder, "reviews"):
        if row["text"] is not None:
            tokens, replacements = reference_phrase_scan(
                regex.findall(r"[\p{L}\p{N}'-]+", row["text"].lower()),
                features.DISH_PHRASES,
                True,
            )
            tokens, deletions = reference_phrase_scan(
                tokens, features.STOP_PHRASES, False
            )
            expected.append(
                {
                    "review_id": row["review_id"],
                    "rewritten": " ".join(tokens),
                    "replacements": replacements,
                    "deletions": deletions,
                }
            )
    assert_same_rows(features.phrase_rewrite(spark, folder), expected)


def test_word_pairs_respect_max_distance(spark):
    documents = create_local_dataframe(
        spark, [(1, list("aba"))], "doc int, words array<string>"
    )
    pairs = features.expand_word_pairs(documents, "doc", max_distance=1).drop("doc")
    assert dict(pairs.collect()) == {"a": 2, "b": 1, "a+b": 1, "b+a": 1}


def test_files_are_split_into_records_by_layout(spark, tmp_path):
    files = [
        ("lines", "a O\r\nb O\r \t\u00a0\rc O\n\n"),
        ("pattern", "x<P>a\nb</p><pre>y<p></p><p id=1>open<p>end"),
    ]
    files += [
        ("brackets", ") (S (N a))\n(V b)"),
        ("other", "(a)"),
        (None, "a"),
        ("lines", None),
    ]
    rows = [
        {"file_id": key, "layout": layout, "body": body}
        for key, (layout, body) in enumerate(files)
    ]
    expected = [
        ["a O\nb O", "c O"],
        ["a\nb", "", "open", "end"],
        ["(S (N a))", "(V b)"],
    ]
    actual = segments.corpus_file_records(
        spark, write_tables(tmp_path, corpus_files=rows)
    ).collect()
    assert sorted(actual) == [
        (key, *record)
        for key, texts in enumerate(expected)
        for record in enumerate(texts)
    ]
