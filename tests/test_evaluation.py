import math
from collections import Counter
from statistics import fmean, stdev

import pytest

from tastetape.evaluation import audits, measures, sampling
from tastetape.plans.bounds import create_local_dataframe
from tests.support import (
    assert_same_rows,
    read_distinct_rows,
    group_rows,
    collect_rows,
    read_output_rows,
    read_table_rows,
    write_tables,
)


def assert_proportions_close(values: list, proportions: dict):
    counts = Counter(values)
    assert counts.keys() == proportions.keys()
    for value, p in proportions.items():
        assert abs(counts[value] - p * len(values)) <= 5 * math.sqrt(
            len(values) * p * (1 - p)
        )


def test_reports_handle_empty_predictions(spark):
    empty_df = create_local_dataframe(
        spark, [], "label int, prediction int, score double"
    )
    assert measures.classification_report(empty_df, [0]).collect() == [
        (0, 0, [0], 1, 1, 1, None)
    ]
    assert measures.threshold_curve(empty_df, "score", [3]).collect() == [
        (3, 0, 0, 0, 0, None, None, None, None)
    ]
    curve = measures.accuracy_by_coverage(empty_df, ["score"]).collect()
    assert curve == [(percent, 0, None, None) for percent in range(1, 101)]


def test_coverage_row_count_rounds_half_up(spark):
    predictions = create_local_dataframe(
        spark, [(1, 1, 1), (1, 0, 2)], "label int, prediction int, turn int"
    )
    curve = measures.accuracy_by_coverage(predictions, ["turn"]).collect()
    assert [tuple(row)[1:] for row in curve] == [(0, None, None)] * 24 + [
        (1, 1, None)
    ] * 50 + [(2, 0.5, None)] * 26


def test_regression_metrics_match_hand_computed_values(spark):
    predictions = create_local_dataframe(
        spark, [(2.0, 3.0), (4.0, 3.0)], "actual double, said double"
    )
    assert list(
        predictions.agg(*measures.regression_metrics("actual", "said")).first()
    ) == [1, 1, 1, 37.5, 0]


def test_splits_have_expected_proportions_and_ignore_input_order(
    spark, data_dir, tmp_path
):
    rows = collect_rows(
        sampling.review_splits(spark, data_dir, str(tmp_path)).orderBy("row_index")
    )
    reviews = read_distinct_rows(data_dir, "reviews")
    reviews.sort(
        key=lambda row: (
            row["review_date"] is None,
            row["review_date"],
            row["review_id"],
        )
    )
    assert [row["row_index"] for row in rows] == list(range(len(reviews)))
    assert [row["review_id"] for row in rows] == [row["review_id"] for row in reviews]
    assert [row["ordered_split"] for row in rows].index("test") == len(rows) * 4 // 5
    assert [row for row in rows if row["is_tenth"]] == rows[::10]
    assert_proportions_close(
        [row["random_split"] for row in rows], {"train": 0.8, "valid": 0.1, "test": 0.1}
    )
    assert_proportions_close(
        [row["fold"] for row in rows], dict.fromkeys(range(10), 0.1)
    )
    user_splits = group_rows(rows, "user_id", "user_split")
    assert len(user_splits) == len(group_rows(rows, "user_id"))
    assert_proportions_close(
        [split for _, split in user_splits], {"train": 0.8, "test": 0.2}
    )
    saved_splits = {
        row["review_id"]: row["split"] for row in read_output_rows(tmp_path / "splits")
    }
    assert saved_splits == {row["review_id"]: row["random_split"] for row in rows}
    assert_same_rows(
        sampling.review_splits(spark, write_tables(tmp_path, reviews=reviews[::-1])),
        rows,
    )


def test_resampling_has_expected_rates_and_ignores_input_order(
    spark, data_dir, tmp_path
):
    rows = collect_rows(sampling.article_resampling(spark, data_dir, str(tmp_path)))
    label_changed = [row["noisy_section"] != row["section"] for row in rows]
    expectations = [
        (label_changed, 0.1 * 7 / 8),
        ([row["in_sample"] for row in rows], 0.2),
        ([row["hidden_section"] is None for row in rows], 0.5),
        ([row["bootstrap_copies"] == 0 for row in rows], 0.368),
        ([row["bootstrap_copies"] for row in rows], 1),
        ([row["weighted_copies"] for row in rows], 1),
    ]
    for values, mean in expectations:
        assert abs(sum(values) - mean * len(rows)) <= 5 * math.sqrt(mean * len(rows))
    assert read_output_rows(tmp_path / "label_noise")[0][
        "changed_share"
    ] == pytest.approx(fmean(label_changed))
    articles = read_table_rows(data_dir, "news_articles")
    length_by_id = {row["article_id"]: len(row["headline"] or "") for row in articles}
    headline_lengths = [length_by_id[row["article_id"]] for row in rows]
    assert fmean(headline_lengths, [row["weighted_copies"] for row in rows]) > fmean(
        headline_lengths
    )
    assert_same_rows(
        sampling.article_resampling(
            spark, write_tables(tmp_path, news_articles=articles[::-1])
        ),
        rows,
    )


def test_review_length_summary_statistics_and_quartiles(spark, odd_dir):
    by_stars = group_rows(
        (
            row
            for row in read_distinct_rows(odd_dir, "reviews")
            if row["text"] is not None
        ),
        "stars",
    )
    rows = collect_rows(audits.review_length_summary(spark, odd_dir))
    assert {row["stars"] for row in rows} == by_stars.keys()
    for row in rows:
        lengths = sorted(len(review["text"]) for review in by_stars[row["stars"]])
        size = len(lengths)
        assert (row["review_total"], row["min_length"], row["max_length"]) == (
            size,
            lengths[0],
            lengths[-1],
        )
        assert row["mean_length"] == pytest.approx(fmean(lengths))
        assert row["sd_length"] == pytest.approx(stdev(lengths) if size > 1 else None)
        for percentile in (25, 50, 75):
            within_tolerance = [
                value
                for rank, value in enumerate(lengths, 1)
                if abs(rank - size * percentile / 100) <= size / 1e3 + 1
            ]
            assert row[f"q{percentile}"] in within_tolerance


@pytest.mark.parametrize(
    "options, trained", [({"train_share": 0.29}, 29), ({"train_count": 7}, 7)]
)
def test_splits_respect_custom_options(spark, tmp_path, options, trained):
    input_dir = write_tables(
        tmp_path, reviews=[{"review_id": f"{index:02}"} for index in range(100)]
    )
    rows = collect_rows(
        sampling.review_splits(
            spark, input_dir, random_shares=(1, 0, 1), every=25, folds=3, **options
        )
    )
    assert sorted(
        row["row_index"] for row in rows if row["ordered_split"] == "train"
    ) == list(range(trained))
    assert sorted(row["row_index"] for row in rows if row["is_tenth"]) == [
        0,
        25,
        50,
        75,
    ]
    assert {row["fold"] for row in rows} == {0, 1, 2} and {
        row["random_split"] for row in rows
    } == {"train", "test"}
