import math
from collections import Counter
from datetime import date
from statistics import NormalDist, fmean, pvariance

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from tastetape.functions import dates, draws, html, information, text, vectors
from tastetape.plans.bounds import create_local_dataframe


def assert_column_results(
    spark, column_fn, cases: list[tuple], data_type: str = "string"
):
    input_df = create_local_dataframe(
        spark, [case[:1] for case in cases], f"x {data_type}"
    ).coalesce(1)
    assert [value for (value,) in input_df.select(column_fn(F.col("x"))).collect()] == [
        case[1] for case in cases
    ]


def test_words_tokenises_and_lowercases_unicode(spark):
    assert_column_results(
        spark,
        text.words,
        [
            ("Über_2 it's 味楽🙂Б", ["über_2", "it", "s", "味楽", "б"]),
            ("", []),
            (None, []),
        ],
    )


def test_word_ngrams_do_not_span_null_tokens(spark):
    cases = [
        (["a", "b", "c", None, "d", "e"], ["a_b", "b_c", "d_e"]),
        (["a"], []),
        ([], []),
    ]
    assert_column_results(
        spark, lambda tokens: text.word_ngrams(tokens, 2), cases, "array<string>"
    )


def test_char_ngrams_count_code_points(spark):
    assert_column_results(
        spark,
        lambda value: text.char_ngrams(value, 2),
        [("a🙂\n𝐀", ["a🙂", "🙂\n", "\n𝐀"]), ("a", [])],
    )


def test_accents_are_stripped(spark):
    assert_column_results(
        spark, text.strip_accents, [("Ñé ﬁ ß", "Ne fi ß"), (None, None)]
    )


def test_leading_date_is_strict(spark):
    invalid = ["2018-02-30", "2018-3-5", " 2018-03-05", "0000-01-01", "", None]
    assert_column_results(
        spark,
        dates.leading_date,
        [("2016-02-29T23", date(2016, 2, 29)), *((value, None) for value in invalid)],
    )


def test_parse_feed_time_converts_to_utc(spark):
    cases = [
        ("Sun Feb 25 22:22:12 -0530 2018", "2018-02-26 03:52:12"),
        ("Mon Mar 11 02:30:00 +0000 2018", "2018-03-11 02:30:00"),
        ("Sun Feb 25 10:22:60 +0000 2018", None),
        ("2018-03-04T10:00:00Z", None),
    ]
    assert_column_results(
        spark, lambda value: dates.parse_feed_time(value).cast("string"), cases
    )


def test_parse_written_date(spark):
    valid = ["March 5, 2018", "Mar. 5 2018", "Mar 05, 2018"]
    invalid = ["Marc 5, 2018", "February 29", "yesterday", "", None]
    cases = [
        *((value, date(2018, 3, 5)) for value in valid),
        *((value, None) for value in invalid),
    ]
    assert_column_results(
        spark,
        lambda value: dates.parse_written_date(value, 2019),
        [*cases, ("May. 7", date(2019, 5, 7))],
    )


def test_plain_text(spark):
    # Synthetic, deliberately malformed HTML.
    cases = [
        ("<title>T</title><P>a<b>b</b></P>", "T a b"),
        ('a<SCRIPT x>"</p><!--"</script >b<style>c</style>d<scripted>e', "a b d e"),
        ("a<!-- <script> -->b<!-- open", "a b"),
        ("1 < 2 <3 <a href", "1 < 2 <3"),
        ("a<script>never closed", "a"),
        (
            "&amp;lt; &eacute;&#65;&#x42;&nbsp;&nope; &amp &notit;",
            "&lt; éAB &nope; &amp &notit;",
        ),
        ("", ""),
        (None, None),
    ]
    assert_column_results(spark, html.plain_text, cases)


def test_vector_arithmetic(spark):
    result_df = create_local_dataframe(
        spark, [([3.0, 4.0], [0.0, 8.0])], "a array<double>, b array<double>"
    ).select(
        vectors.cosine("a", "b"),
        vectors.cosine("a", F.array(F.lit(0.0), F.lit(0.0))),
        *[vectors.minkowski("a", "b", order) for order in (1, 2, math.inf)],
        vectors.unit("a"),
    )
    assert list(result_df.first()) == [0.8, None, 7, 5, 4, [0.6, 0.8]]


def test_sparse_vector_sums_values_at_duplicate_indices(spark):
    entries = [([5, 2, None, 5], [1.5, 3.0, 9.0, 2.5]), ([], []), ([None], [1.0])]
    input_df = create_local_dataframe(
        spark, entries, "places array<int>, amounts array<double>"
    ).coalesce(1)
    actual = input_df.select(
        vectors.sparse_vector(9, "places", "amounts"),
        vectors.sparse_vector(9, "places"),
    ).collect()
    zero = SparseVector(9, {})
    assert actual == [
        (SparseVector(9, {2: 3, 5: 4}), SparseVector(9, {2: 1, 5: 2})),
        (zero, zero),
        (zero, zero),
    ]


def test_running_totals_reset_for_each_row(spark):
    assert_column_results(
        spark,
        vectors.running_totals,
        [([1, 2, 3], [1, 3, 6]), ([], []), ([4, 0], [4, 4])],
        "array<int>",
    )


def test_log_sum_exp_and_softmax_are_numerically_stable(spark):
    values = [53, 1.56e4, 0.0045, 672.563, 1e-15]
    result_df = spark.range(1).select(
        vectors.log_sum_exp(F.lit([math.log(value) for value in values])),
        vectors.softmax(F.lit([-9e5, -9e5, -1e6])),
    )
    assert list(result_df.first()) == [
        pytest.approx(math.log(sum(values))),
        [0.5, 0.5, 0.0],
    ]


def test_information_measures(spark):
    result_df = spark.range(1).select(
        information.entropy_bits(F.lit([1, 1, 2, 0])),
        information.information_gain(F.lit([4, 0]), F.lit([4, 4])),
        information.kl_term(F.lit(0.5), F.lit(0.0)),
        information.normal_quantile(F.lit(0.0005)),
    )
    assert list(result_df.first()) == pytest.approx(
        [1.5, 1.0, math.inf, NormalDist().inv_cdf(0.0005)], rel=1e-12
    )


def test_normal_quantile_is_accurate_in_extreme_tails(spark):
    probabilities = [1e-6, 1e-3, 0.3, 0.5, 0.975, 1 - 1e-6]
    row = (
        spark.range(1)
        .select(
            F.transform(F.lit(probabilities), lambda p: information.normal_quantile(p))
        )
        .first()
    )
    assert row[0] == pytest.approx(
        [NormalDist().inv_cdf(p) for p in probabilities], rel=1e-10
    )


def test_random_draws_match_expected_distributions(spark):
    samples_df = spark.range(20_000).select(
        draws.poisson(F.lit(1.0), "a", "id"),
        draws.bootstrap_copies("a", "id"),
        draws.choice({"x": 3, "y": 1}, "b", "id"),
        draws.random_int(4, "c", "id"),
    )
    poisson_counts, bootstrap_counts, choices, integers = zip(*samples_df.collect())
    assert bootstrap_counts == poisson_counts
    assert (
        fmean(poisson_counts),
        pvariance(poisson_counts),
        poisson_counts.count(0) / 20_000,
    ) == pytest.approx((1, 1, 0.368), abs=0.04)
    assert choices.count("x") == pytest.approx(15_000, abs=300)
    assert Counter(integers) == pytest.approx(dict.fromkeys(range(4), 5_000), abs=300)
    assert spark.range(200).agg(F.avg(draws.poisson(F.lit(2e3), "d", "id"))).first()[
        0
    ] == pytest.approx(2e3, abs=15)
