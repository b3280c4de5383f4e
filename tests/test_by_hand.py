"""End-to-end job tests on small synthetic inputs with hand-computed expected results."""

import math
from datetime import date, datetime

import pytest

from tastetape.registry import discover_jobs
from tests.odd_rows import CITY_CENTRE_FIELDS, NOON
from tests.support import write_tables

LEXICON = [
    {"word": "the", "is_stop": True},
    {"word": "ran", "is_stop": False, "lemma": "run"},
    {"word": "good", "is_stop": False, "valence": 2.0},
]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name: str, **tables: list[dict]) -> list[tuple]:
        input_dir = write_tables(tmp_path, lexicon=LEXICON, **tables)
        return sorted(
            map(tuple, discover_jobs()[job_name](spark, input_dir).collect()), key=repr
        )

    return run_job


def assign_ids(key: str, rows: list[dict], id_type: type = str) -> list[dict]:
    return [{key: id_type(index), **row} for index, row in enumerate(rows)]


def make_quotes(
    symbol: str, prices: dict[int, float], fetched_at: datetime = NOON
) -> list[dict]:
    common_fields = {"symbol": symbol, "fetched_at": fetched_at}
    return [
        {"trade_date": date(2018, 1, day), "close_price": price, **common_fields}
        for day, price in prices.items()
    ]


def test_area_reviews(run):
    overrides = [
        {"categories": "Food"},
        {"categories": "RESTAURANTS"},
        {"categories": "Bars"},
    ]
    overrides += [
        {"categories": "Food", "is_open": 0},
        {"categories": "Food", "latitude": 36.2},
    ]
    review = {"stars": 4, "review_date": "2018-02-03 10:00"}
    reviews = assign_ids("review_id", [review | {"business_id": key} for key in "0234"])
    businesses = assign_ids(
        "business_id", [CITY_CENTRE_FIELDS | row for row in overrides]
    )
    rows = run("area_reviews_build", businesses=businesses, reviews=reviews * 2)
    assert [(*row[:2], *row[5:7]) for row in rows] == [
        ("0", "0", 4, date(2018, 2, 3)),
        ("1", None, None, None),
    ]


def test_city_totals_and_categories(run):
    business_rows = [
        CITY_CENTRE_FIELDS
        | {"city": "A", "review_count": 2, "categories": "Food , Bars,Food"},
        {"is_open": 1, "city": "A", "review_count": 3, "categories": "Bars,"},
        {"is_open": 1, "city": "a", "review_count": 9},
        {"is_open": 0, "city": "A", "review_count": 99, "categories": "Bars"},
    ]
    businesses = assign_ids("business_id", business_rows)
    assert run("city_review_totals", businesses=businesses) == [
        ("A", 5, 2, 2),
        ("a", 9, None, 1),
    ]
    categories = [("Bars", 2, 1, False), ("Empty", 1, 0, False), ("Food", 2, 2, True)]
    assert run("category_frequencies", businesses=businesses) == categories


def test_hours_and_attributes(run):
    hours = ["Mon,9:0-17:30", "Mon,09:00-18:30", "Tue,7:15-2:0", "closed"]
    businesses = [
        {
            "business_id": "b",
            "hours": hours,
            "attributes": ["Wifi, a,b", "P,{'x': 1, 'y': 2}", "bare"],
        }
    ]
    expected_hours = [("Mon", 540, 9, 2, 18, 1), ("Tue", 435, 7.25, 1, 2, 2)]
    assert run("opening_hours_popularity", businesses=businesses) == expected_hours
    expected_attributes = {
        ("b", "Wifi", "a,b"),
        ("b", "P_'x'", "1"),
        ("b", "P_'y'", "2"),
    }
    assert (
        set(run("business_attributes_flatten", businesses=businesses))
        == expected_attributes
    )


def test_keyword_search(run):
    # "taco", "lunch" and "rice" each occur in two of four documents, so their IDF is equal; "omelet" is too rare.
    texts = {
        "a": "taco lunch",
        "b": "Taco taco rice",
        "c": "lunch rice rice rice",
        "d": "the omelet",
    }
    reviews = assign_ids(
        "review_id", [{"business_id": key, "text": text} for key, text in texts.items()]
    )
    scores = [("a", 1), ("b", 2 / math.sqrt(10)), ("c", 1 / math.sqrt(20))]
    expected = [
        pytest.approx(("Taco Lunch", rank, *score))
        for rank, score in enumerate(scores, 1)
    ]
    assert run("keyword_search_tfidf", reviews=reviews + reviews[:1]) == expected


def test_cashtags_roll_forward_to_the_next_trading_day(run):
    posts = [("Fri Jan 05 10:00:00 +0000", "$AB $AB")]
    posts += [
        ("Fri Jan 05 22:00:00 -0500", "$AB"),
        ("Sun Jan 07 10:00:00 +0000", "$AB"),
    ]
    posts += [
        ("Fri Jan 05 10:00:00 +0000", "$ABC $ab"),
        ("Tue Jan 09 10:00:00 +0000", "$AB"),
    ]
    tweets = assign_ids(
        "tweet_id",
        [{"created_at": f"{time} 2018", "text": text} for time, text in posts],
        int,
    )
    prices = make_quotes("AB", {5: 10, 6: 0, 8: 11}) + make_quotes(
        "AB", {8: 9}, datetime(2019, 1, 1)
    )
    expected = [("AB", date(2018, 1, 5), 1, 10), ("AB", date(2018, 1, 8), 2, 9)]
    assert (
        run("cashtag_daily_prices", tweets=tweets * 2, stock_prices=prices) == expected
    )


def test_news_is_cleaned_and_lemmatised(run):
    contents = ["Supported byThe " + "ran far " * 11, "the " * 9 + "far " * 20]
    articles = assign_ids(
        "article_id",
        [{"published_at": NOON, "content": text} for text in contents],
        int,
    )
    expected = (0, NOON.date(), None, "The " + "ran far " * 11, 22, ["run", "far"] * 11)
    assert run("news_preprocess", news_articles=articles * 2) == [expected]


def test_price_regression_and_quote_percentiles(run):
    # The scaled prices are 0, 1/8, 2/8, 3/8, 4/8 and 1. The model fits steps of 1/8, so the last residual is 3/8.
    prices = make_quotes("AB", dict(enumerate([10, 11, 12, 13, 14, 18], 1)))
    (row,) = run("price_baseline_regression", stock_prices=prices, index_prices=[])
    assert row == pytest.approx(("AB", 4, 1, 1, 1 / 8, 9 / 64, None))

    rows = {
        row[:2]: row[2:] for row in run("quote_percentiles", stock_prices=prices * 2)
    }
    assert len(rows) == 303 and rows["volume", 50] == (0, None)
    expected = [pytest.approx((6, value)) for value in (10, 10, 10.75, 12.5, 16.4, 18)]
    assert [
        rows["close_price", percentile] for percentile in (0, 10, 25, 50, 80, 100)
    ] == expected


def test_field_extraction_metrics(run):
    truth = "<org>A.</org> b <org>C</org> A"
    predicted = "A. <org>b</org> C <org>A</org>"
    passage = {"passage_id": 1, "markup": truth, "second_markup": predicted}
    rows = [
        row
        for row in run("field_extraction_evaluation", tagged_passages=[passage])
        if row[1] == "org"
    ]
    assert rows == [
        ("all", "org", 2, 2, 1, 0.5, 0.5, 0.5, None),
        ("first", "org", 1, 1, 0, 0, 0, 0, None),
    ]


def test_news_category_grouping_and_headline_counts(run):
    categories = ["World", "World News", "Local news!", "Sport", "Sport", "None"]
    articles = [
        {"category": name, "headline": f"{name[:1]} : x", "published_at": NOON}
        for name in categories
    ]
    articles = assign_ids("article_id", articles, int)
    grouped = [(name, "Local news!", 1, 3, 1) for name in categories[:3]]
    assert set(run("news_category_grouping", news_articles=articles)) == {
        *grouped,
        ("Sport", "Sport", 2, 2, 2),
    }
    mondays = [
        row[1:]
        for row in run("headline_calendar_counts", news_articles=articles)
        if row[0] == "weekday"
    ]
    assert mondays == [
        ("1", reason, count, 6) for reason, count in zip("lnsw", (1, 1, 2, 2))
    ]


def test_word_ngrams_do_not_span_removed_tokens(run):
    reviews = assign_ids("review_id", [{"text": "A, b the a b 7 c"}] * 3)
    assert run("word_ngram_counts", reviews=reviews) == [
        ("a", 1, 6, 3),
        ("a_b", 2, 6, 3),
        ("b", 1, 6, 3),
    ]


def test_headlines_are_labelled_with_next_index_change(run):
    index = [
        {"trade_date": date(2018, 1, day), "index_value": value}
        for day, value in ((4, 7), (5, 7), (8, 5))
    ]
    headlines = [
        (4, 1, "World", "flat"),
        (5, 9, "World", "The B2b"),
        (5, 8, "Opinion", "First"),
        (5, 7, "Arts", "no"),
    ]
    articles = [
        {"published_at": datetime(2018, 1, *time), "section": name, "headline": text}
        for *time, name, text in headlines
    ]
    rows = run(
        "daily_headline_dataset",
        news_articles=assign_ids("article_id", articles, int),
        index_prices=index,
    )
    assert rows == [
        (date(2018, 1, 5), ["First", "The B2b"], "first b b", -2, -1, "train")
    ]


def test_threshold_curve_deduplicates_reviews(run):
    rated_texts = [(5, "good good"), (5, None), (1, "good"), (2, "the"), (3, "good")]
    reviews = assign_ids(
        "review_id", [{"stars": stars, "text": text} for stars, text in rated_texts]
    )
    rows = {
        row[0]: row[1:] for row in run("sentiment_threshold_curve", reviews=reviews * 3)
    }
    assert (rows[2], rows[3]) == (
        (1, 1, 1, 1, 0.5, 0.5, 0.5, 50),
        (1, 0, 1, 2, 1, 0.5, 0, 25),
    )
    assert rows[5] == (0, 0, 2, 2, None, 0, 0, 0)
