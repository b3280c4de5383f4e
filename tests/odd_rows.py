"""Edge-case rows for every table. All rows, including the corrupted texts, are synthetic test data."""

from datetime import date, datetime

NOON = datetime(2018, 3, 12, 12)
# This time does not exist in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2018, 3, 11, 2, 30)
CITY_CENTRE_FIELDS = {"latitude": 36.18, "longitude": -115.13, "is_open": 1}
EDGE_CASE_LABEL = 99


def _assign_ids(
    key: str, rows: list[dict], as_text: bool = False, **defaults
) -> list[dict]:
    return [
        {key: f"odd-{row_id}" if as_text else row_id, **defaults, **row}
        for row_id, row in enumerate(rows, 900_000)
    ]


BUSINESSES = [
    {},
    {"is_open": 1, "city": "", "categories": " , ,", "attributes": [], "hours": [None]},
    {
        **CITY_CENTRE_FIELDS,
        "name": "Café 🙂 Uno",
        "postal_code": "X",
        "categories": "SEAFOOD,Food , Food",
        "city": " Netha ",
    },
    {
        **CITY_CENTRE_FIELDS,
        "name": " café 🙂 uno",
        "postal_code": "X",
        "categories": "Restaurants",
        "review_count": 3,
    },
    {
        "name": "Cafe 🙂  Unno",
        "postal_code": "X",
        "city": "netha",
        "hours": ["Monday,09:00-25:5", "Monday,9:0-5:0\n"],
    },
    {
        "name": "x",
        "postal_code": "X",
        "hours": ["Monday,900:0-1:0", "Mon day,9:0-1:0", ""],
    },
    {
        "name": " ",
        "postal_code": "X",
        "attributes": [
            None,
            "bare",
            ",",
            "a, b,c ",
            "n, {x, 'k': 1:2,:} ",
            "o,{",
            "e,{}",
        ],
    },
]
USERS = [
    {},
    {"friends": " , ,", "review_count": 10**6},
    {"friends": "odd-900002,odd-900003 , odd-900003,nobody", "review_count": 10**6},
    {"friends": "odd-900002", "review_count": 10**6},
]
REVIEWS = [
    {},
    {
        "stars": 5,
        "business_id": "odd-900002",
        "user_id": "odd-900003",
        "review_date": "2018-02-30",
        "text": "",
    },
    {
        "stars": 5,
        "business_id": "odd-900002",
        "user_id": "odd-900003",
        "review_date": "2018-3-5",
        "text": "the of",
    },
    {
        "stars": 4,
        "business_id": "unlisted",
        "user_id": "odd-900003",
        "review_date": "2018-03-05x",
    },
    {
        "stars": -1,
        "business_id": "odd-900000",
        "text": "Of the\r\nit was 𝐀𝐁 b2b a_b 🙂 GOOD good bad",
        "useful": -1,
    },
    {
        "stars": 7,
        "text": "of of the the chicken cheese cheese burger xchicken cheese it's taco-salsa pizza, crust",
    },
]
TWEETS = [
    {},
    {
        "text": ' "$QALPO", a\\"b\r\nc\rd\n ',
        "lang": "en",
        "created_at": "Sun Mar 11 08:00:00 +0530 2018",
    },
    {
        "text": "$QALPO.B $qalpo $QELMY$QBORU $5 5% ART #é_1 ﬁ",
        "lang": "en",
        "created_at": "Fri Feb 30 10:00:00 +0000 2018",
    },
    {
        "text": "#$QCENI",
        "lang": "en",
        "created_at": "Xyz Dec 31 23:59:59 -0500 2015",
        "retweet_count": 0,
    },
    {
        "text": "$FLAT.X http",
        "lang": "en",
        "created_at": "Mon Mar 12 24:00:00 +0000 2018",
    },
    {
        "text": "$FLAT.X $FLAT.X",
        "lang": "EN",
        "created_at": "Mon Mar 05 23:00:00 -0200 2018",
    },
    {"text": "$FLAT.X", "lang": "en", "created_at": "Mon Mar 05 23:00:00 +0000 2029"},
    {"text": "", "lang": "en", "created_at": "Mon Foo 05 23:00:00 +0000 2018"},
]
ARTICLES = [
    {},
    {
        "published_at": DST_GAP_TIMESTAMP,
        "headline": "bad",
        "category": "!!!",
        "section": "World",
        "content": "",
    },
    {
        "published_at": NOON,
        "headline": " : good bad",
        "category": "Alpha",
        "section": "Business",
    },
    {
        "published_at": NOON,
        "headline": "Über\nAll : win win win",
        "category": "alpha beta",
        "section": "Rare",
    },
    {
        "published_at": NOON,
        "headline": "",
        "category": "be-ta x y z",
        "section": "World",
        "content": "the",
    },
    {"category": "z z z z z z z z z", "section": "World", "content": "market " * 3_000},
    {
        "published_at": datetime(2018, 6, 1),
        "content": "Supported byAdvertisementSupported by" + "x-ray 4k shares " * 9,
    },
]
CRAWL_FILES = [
    {"body": None},
    {"body": ""},
    {"body": "[]"},
    {
        "body": '[[], [{"_id": "a", "pub_date": "2018-13-01", "web_url": "http://x/http://y"}, {}]]'
    },
    {"body": '[[{"_id": "b", "headline": {"main": "\\u00e9 \\"q\\""}}]] trailing'},
    {"body": '[[{"_id": "c"}, {"_id": "d", "headline": {"main": "cut'},
    {"body": "[[{'_id': 'single quotes'}]]"},
    {
        "body": ' [[{"id": "e", "_id": "wrong", "fields": {"headline": "\\u00e9\\n"}}]]\n',
        "publisher": "courier",
    },
    {"body": '[[{"_id": "f", "headline": "flat", "section_name": "Kept"}]]'},
    {"body": '[[{"_id": "g"}]]', "publisher": "other"},
    {"kind": "article", "file_path": "a/x:http:::y"},
    {"kind": "live", "file_path": "x:http:::y", "body": "<![broken <div class"},
]
QUOTES = [
    *({"trade_date": date(2018, 3, day), "close_price": 0.1} for day in range(1, 25)),
    {"trade_date": date(2018, 3, 1), "close_price": 0.1, "open_price": 1.0},
    {
        "trade_date": date(2018, 3, 1),
        "close_price": 0.1,
        "open_price": 1.0,
        "volume": 0,
    },
    {
        "trade_date": date(2018, 3, 2),
        "close_price": 9.0,
        "fetched_at": NOON.replace(microsecond=1),
    },
    {
        "trade_date": date(2018, 3, 2),
        "close_price": 0.1,
        "fetched_at": NOON.replace(microsecond=2),
    },
    {
        "trade_date": date(2018, 3, 3),
        "close_price": float("nan"),
        "fetched_at": datetime(2019, 1, 1),
    },
    {
        "trade_date": date(2018, 3, 4),
        "close_price": -1.0,
        "fetched_at": datetime(2019, 1, 1),
    },
    {"trade_date": date(2018, 3, 5), "close_price": 2.0, "symbol": ' A,"B" '},
]
SCHOOL_LINES = [
    ("directory", '99Z1,"Cut off, inside a quote'),
    ("directory", '99Z2,"The ""Best"", Really","1 Road\n(1.5, -2)"'),
    ("directory", '99Z3,,"(1.5, -2)\nnot last"'),
    ("survey", "99Z2\t1\t€\t"),
    ("survey", "99Z3\t1\t2\t3"),
    ("survey", "99Z3\t1\t9\t3\t4"),
    ("graduation", "99Z2,Total Cohort,2006,1e2"),
    ("graduation", "99Z3,Total Cohort,2006, 5"),
    ("exam", "99Z2,x,1,NaN,1,1"),
    ("exam", "99Z3,x,1,600,600,600"),
    ("exam", "99Z3,x,1,1,1"),
    ("exam", ""),
    ("demographics", "99Z3,20112012,0,1,70"),
    ("class_size", "99,Z3,09-12,GEN ED,1,s"),
    ("unknown", "99Z3,1"),
]
PASSAGES = [
    {"markup": "", "second_markup": ""},
    {"markup": " <org></org> ", "is_test": True},
    {
        "markup": "a\n\nb %0A\t< <org>A&B</org><org>É ,</org>x <day>open",
        "second_markup": "other tokens",
    },
    {
        "markup": "<org>A . B</org> <org>A B</org>",
        "second_markup": "<org>A .</org> B <org>A B</org>",
        "is_test": True,
    },
    {"markup": "one", "second_markup": "<novel>one</novel>", "is_test": True},
]
DOCUMENTS = [
    {},
    {"text": "", "lang": "en"},
    {"text": "\n\n🙂𝐀🙂\r\nab1cd a b x$y é aaah", "lang": "EN"},
    {"text": "M" + "ab " * 20 + "\nM" + "cd " * 20 + "e\n" + "M" + "🙂" * 58 + "fg"},
]
VECTORS = [None, [0.0] * 64, [1.0] * 63, [float("nan")] * 64, [None] + [1.0] * 63]

EDGE_CASE_ROWS = {
    "businesses": _assign_ids("business_id", BUSINESSES, as_text=True),
    "reviewers": _assign_ids("user_id", USERS, as_text=True),
    "reviews": _assign_ids("review_id", REVIEWS, as_text=True) * 3,
    "checkins": [{"business_id": "odd-900002"}] * 2
    + [{"business_id": "odd-900003", "slots": []}],
    "tweets": _assign_ids("tweet_id", TWEETS, fetched_at=DST_GAP_TIMESTAMP) * 2,
    "news_articles": _assign_ids(
        "article_id", ARTICLES, publisher="gazette", fetched_at=NOON
    )
    * 2,
    "crawl_files": _assign_ids(
        "file_id",
        CRAWL_FILES,
        publisher="gazette",
        kind="index",
        file_path="i",
        fetched_at=NOON,
    ),
    "stock_prices": [
        {"symbol": "FLAT.X", "fetched_at": NOON, **quote} for quote in QUOTES
    ],
    "index_prices": [],
    "lexicon": [{"word": "b2b_zero", "is_stop": False, "embedding": [0.0] * 16}],
    "school_records": _assign_ids(
        "record_id",
        [{"dataset": name, "raw_line": line} for name, line in SCHOOL_LINES],
    ),
    "tagged_passages": _assign_ids("passage_id", PASSAGES, is_test=False),
    "sentiment_modifiers": [
        {"word": "roleless"},
        {"word": "weightless", "role": "degree"},
    ],
    "documents": _assign_ids("doc_id", DOCUMENTS),
    "pages": _assign_ids("page_id", [{}, {"html": ""}]),
    "embeddings": _assign_ids(
        "vec_id", [{"embedding": vector} for vector in VECTORS], label=EDGE_CASE_LABEL
    ),
}
