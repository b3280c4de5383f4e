"""Tests for the news jobs. The HTML pages are synthetic, and some are intentionally malformed."""

import itertools
from collections import Counter
from datetime import date, datetime

import numpy as np
import pytest

from tastetape.news import meaning, pages, phrases, search_results, sentiment, tone
from tastetape.operators.lexicon import Lexicon
from tastetape.plans.bounds import create_local_dataframe
from tests.support import (
    assert_same_rows,
    read_distinct_rows,
    group_rows,
    mean_cosine_similarities,
    collect_rows,
    split_words,
    read_output_rows,
    read_table_rows,
    write_tables,
)


def write_crawl_files(tmp_path, kind: str, *files: tuple[str, str | None]) -> str:
    rows = [
        {
            "file_id": file_id,
            "kind": kind,
            "publisher": publisher,
            "body": body,
            "fetched_at": datetime(2018, 1, 9 - file_id),
        }
        for file_id, (publisher, body) in enumerate(files)
    ]
    return write_tables(tmp_path / "tables", crawl_files=rows)


def test_articles_are_extracted_by_publisher(spark, tmp_path):
    gazette = """<h1>Masthead</h1><H1 class=big itemprop='headline'> A&nbsp;<em>b</em>c &amp;lt;</H1>
        <time datetime="2018-03-05T23:00:00-05:00"></time><time datetime="2001-01-01"></time><p>outside</p>
        <article><p>one<script>var p = "<p>no</p>"</script><!-- <p>no</p> --></p><p> </p>
        <article><div><p>two\n two</div></article><p>RELATED LINKS: x</p><p>please email<p>last"""
    courier = """<h1 class="story-title-x">no</h1><h1 class="wide story-title">T</h1>
        <span class="dateline"> Oct. 6 </span><div class="story-body"><div><p>in</p></div><p>still<br>in</p></div>
        <div><p>out</p></div>"""
    files = [
        ("gazette", gazette),
        ("courier", courier),
        (
            "gazette",
            '<h1 itemprop="headline">Bare</h1><time></time><time datetime="2018-01-01"></time><![bad x',
        ),
        ("gazette", '<h1 itemprop="headline"> </h1>'),
        ("gazette", courier),
        ("courier", None),
        ("board", gazette),
    ]
    articles_df = pages.news_page_extract(
        spark, write_crawl_files(tmp_path, "article", *files), str(tmp_path / "out")
    )
    assert sorted(articles_df.collect()) == [
        (0, "gazette", "A bc &lt;", date(2018, 3, 5), "one two two please email last"),
        (1, "courier", "T", date(2019, 10, 6), "in stillin"),
        (2, "gazette", "Bare", None, ""),
    ]
    assert list(
        tmp_path.glob("out/articles/publisher=gazette/year=2018/month=3/*.json")
    )


def test_live_pages_are_split_into_blocks(spark, tmp_path):
    page = """<h1 class="story-title">Live</h1><time datetime="2018-02-30"></time>
        <div class="key block"><div class="block-text"><h2>First</h2><p>a</p></div><h2>no</h2><p></p><p>b</p></div>
        <p>between</p><div class="block"></div>"""
    blocks_df = pages.news_live_page_split(
        spark,
        write_crawl_files(
            tmp_path, "live", ("courier", page), ("x", "<p>a"), ("x", None)
        ),
    )
    assert sorted(blocks_df.collect()) == [
        (0, 1, "Live", None, "First", "a b"),
        (0, 2, "Live", None, "", ""),
    ]


def test_symbol_dictionary_keeps_latest_listing_entry(spark, tmp_path):
    newer = """<tr class="re"><td> <a>A</a> <td>first even<tr class="re"><td>A</td><td>Soci&eacute;t&eacute;</td></tr>
        <tr class="ro"><td>A</td><td>odd</td></tr><tr class="ro"><td colspan=3>note</td></tr>
        <tr class="ro"><td></td><td>no symbol</td></tr><tr class="head"><td>Code</td><td>Name</td></tr>"""
    older = '<tr class="re"><td>A</td><td>old</td></tr><tr class="ro"><td>a</td><td></td></tr>'
    symbols_df = pages.symbol_dictionary_extract(
        spark,
        write_crawl_files(tmp_path, "listing", ("board", newer), ("board", older)),
    )
    assert sorted(symbols_df.collect()) == [("A", "Société", 4), ("a", "", 1)]


def test_unparsed_search_results_are_reported(spark, odd_dir, tmp_path):
    headlines_df = search_results.news_index_flatten(spark, odd_dir, str(tmp_path))
    reported_ids = {
        row["file_id"] - 900_000 for row in read_output_rows(tmp_path / "unparsed")
    }
    assert reported_ids & set(range(100)) == {0, 1, 4, 5, 6}
    assert spark.read.parquet(f"{tmp_path}/headlines").count() == headlines_df.count()


def merge_phrases_left_to_right(words: list[str], known_phrases) -> list[str]:
    merged = []
    bigrams = iter(zip(words, [*words[1:], None]))
    for pair in bigrams:
        merged.append("_".join(pair) if pair in known_phrases else pair[0])
        if pair in known_phrases:
            next(bigrams)
    return merged


def test_overlapping_phrases_merge_left_to_right(spark):
    known_phrases = {("a", "a"), ("a", "b"), ("b", "_")}
    texts = [
        list(letters)
        for length in (0, 1, 5)
        for letters in itertools.product("ab_", repeat=length)
    ]
    documents_df = create_local_dataframe(
        spark, enumerate(texts), "id int, words array<string>"
    )
    merged_df = phrases.merge_phrases(
        documents_df,
        create_local_dataframe(
            spark, known_phrases, "left_word string, right_word string"
        ),
    )
    assert sorted(merged_df.collect()) == [
        (doc_id, merge_phrases_left_to_right(text, known_phrases))
        for doc_id, text in enumerate(texts)
    ]


def test_rule_valences_match_hand_computed_values(spark):
    expected = {
        "good": 2,
        "not good": 2 * -0.74,
        "isn't a very good day": (2 + 0.293) * -0.74,
        "not one two three good": 2,
        "AT&T gets good award": 2,
        "a T-shirt, good": 2,
        "CAN’T BE GOOD": 2 * -0.74,
        "slightly, then bad": -1 + 0.293 * 0.95,
        "good but bad": 2 * 0.5 - 1 * 1.5,
        "a BAD day!!!!!!": -1 - 0.733 - 4 * 0.292,
        "BAD DAY": -1,
        "good bad bad!": 0,
        "": 0,
        None: 0,
    }
    lexicon_rows = [("good", False, 2), ("bad", False, -1)]
    lexicon_df = create_local_dataframe(
        spark, lexicon_rows, "word string, is_stop boolean, valence double"
    )
    texts_df = create_local_dataframe(
        spark, [(text, text) for text in expected], "headline string, text string"
    )
    scored_df = tone.compute_rule_valences(texts_df, Lexicon(lexicon_df))
    assert dict(
        scored_df.select("headline", "rule_valence").collect()
    ) == pytest.approx(expected)


def test_sentiment_modifiers_are_read_from_table(spark, tmp_path):
    modifiers = [
        ("nix", "negation", None),
        ("mega", "degree", 0.5),
        ("yet", "contrast", None),
    ]
    input_dir = write_tables(
        tmp_path,
        sentiment_modifiers=[
            dict(zip(("word", "role", "strength"), row)) for row in modifiers
        ],
        lexicon=[{"word": "good", "is_stop": False, "valence": 2.0}],
        news_articles=[
            {
                "article_id": 1,
                "published_at": datetime(2018, 1, 1),
                "headline": "Yet nix mega good",
            }
        ],
    )
    valence = 2.5 * -0.74 * 1.5
    assert tone.headline_rule_sentiment(spark, input_dir).first()[-1] == pytest.approx(
        valence / (valence**2 + 15) ** 0.5
    )


def test_daily_sentiment_is_mean_of_plain_headline_scores(spark, odd_dir):
    scored_rows = collect_rows(tone.headline_rule_sentiment(spark, odd_dir))
    daily_means = {
        day: np.mean([row["plain_score"] for row in rows])
        for day, rows in group_rows(scored_rows, "news_date").items()
    }
    daily_df = sentiment.headline_sentiment_daily(spark, odd_dir).select(
        "news_date", "mean_score"
    )
    assert daily_means == pytest.approx(dict(daily_df.collect()))


def test_phrase_detection_matches_python_reference(spark, data_dir):
    texts, expected = [
        split_words(row["content"])
        for row in read_distinct_rows(data_dir, "news_articles")
    ], []
    for pass_no in (1, 2):
        unigram_counts = Counter(itertools.chain(*texts))
        bigram_counts = Counter(
            pair for text in texts for pair in itertools.pairwise(text)
        )
        vocab_size = len(unigram_counts) + len(bigram_counts)
        scores = {
            (a, b): (count - 5) * vocab_size / (unigram_counts[a] * unigram_counts[b])
            for (a, b), count in bigram_counts.items()
        }
        known_phrases = {pair for pair, score in scores.items() if score > 100}
        expected += [
            {
                "pass_no": pass_no,
                "left_word": a,
                "right_word": b,
                "pair_count": bigram_counts[a, b],
                "score": scores[a, b],
            }
            for a, b in known_phrases
        ]
        texts = [merge_phrases_left_to_right(text, known_phrases) for text in texts]
    assert_same_rows(phrases.news_phrase_detection(spark, data_dir), expected)


def cosine_similarity_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def test_cooccurring_words_have_similar_vectors(spark, data_dir):
    embeddings = collect_rows(meaning.headline_word_vectors(spark, data_dir))
    pairs = collect_rows(meaning.headline_cooccurrence(spark, data_dir))
    assert {row["word"] for row in embeddings} == {
        row[column] for row in pairs for column in ("word_a", "word_b")
    }
    frequent_rows = [row for row in embeddings if row["occurrences"] >= 10]
    word_index = {row["word"]: index for index, row in enumerate(frequent_rows)}
    word_counts = {row["word"]: row["occurrences"] for row in frequent_rows}
    pairs = [
        row
        for row in pairs
        if row["word_a"] in word_index and row["word_b"] in word_index
    ]
    pairs.sort(
        key=lambda row: -row["weight"]
        / word_counts[row["word_a"]]
        / word_counts[row["word_b"]]
    )
    similarity = cosine_similarity_matrix(
        np.array([row["vector"] for row in frequent_rows])
    )
    assert (
        np.mean(
            [
                similarity[word_index[row["word_a"]], word_index[row["word_b"]]]
                for row in pairs[:100]
            ]
        )
        > similarity.mean()
    )


def test_article_vectors_cluster_by_section_and_model_embeds_new_text(
    spark, data_dir, tmp_path
):
    articles = {
        row["article_id"]: row for row in read_table_rows(data_dir, "news_articles")
    }
    rows = collect_rows(meaning.article_vectors(spark, data_dir, str(tmp_path)))
    rows = [row for row in rows if articles[row["article_id"]]["section"]]
    vectors = np.array([row["vector"] for row in rows])
    sections = [articles[row["article_id"]]["section"] for row in rows]
    intra_similarity, inter_similarity = mean_cosine_similarities(
        vectors - vectors.mean(axis=0), sections
    )
    assert vectors.shape[1] == 10 and intra_similarity > inter_similarity + 0.1
    text = articles[rows[0]["article_id"]]["content"] + " neverseenbefore"
    assert meaning.embed_texts(spark, str(tmp_path), [text]).first()[
        "vector"
    ] == pytest.approx(rows[0]["vector"])
