import json
import re
import unicodedata
from collections import Counter
from datetime import date, timedelta
from operator import itemgetter
from statistics import fmean

import numpy as np
import pytest

from tastetape.markets import baselines, direction, forecast, prices, tweets
from tastetape.plans.bounds import create_local_dataframe
from tests.support import (
    assert_same_rows,
    group_rows,
    compute_majority_baseline,
    collect_rows,
    compute_accuracy,
    read_output_rows,
    read_table_rows,
    make_word_splitter,
)

QUOTE_HEADER = "symbol,trade_date,open_price,close_price,volume,fetched_at\n"


def test_overlapping_archive_loads_do_not_drop_or_duplicate_tweets(
    spark, odd_dir, tmp_path
):
    days = [date(2018, 1, 31), date(2018, 2, 1), date(2018, 2, 2)]
    for tweet_id, day in enumerate(days):
        folder = tmp_path / "archive" / f"{day:%Y/%m/%d}"
        folder.mkdir(parents=True)
        # Synthetic tweets.
        records = [
            {"tweet_id": tweet_id, "lang": "en", "text": text}
            for text in ("$QBORU $QALPO", "$FLAT.X", "$NONE")
        ]
        (folder / "00.json").write_text("\n".join(map(json.dumps, records)))
    for batch_days in (days[:2], [*days[1:], date(2018, 2, 3)]):
        tweets_df = tweets.parse_tweet_archive(
            spark, str(tmp_path / "archive"), odd_dir, str(tmp_path / "out"), batch_days
        )
    expected = [
        (tweet_id, category)
        for tweet_id in range(3)
        for category in ("General", "QALPO")
    ]
    assert sorted(tweets_df.select("tweet_id", "category").collect()) == expected
    assert sorted(path.name for path in (tmp_path / "out").glob("month=*")) == [
        "month=2018-01",
        "month=2018-02",
    ]


def test_tweet_reformatting_matches_regex_reference(spark, odd_dir, tmp_path):
    tokenise = make_word_splitter(odd_dir)
    expected = []
    for row in read_table_rows(odd_dir, "tweets"):
        if row["lang"] == "en" and row["text"] is not None:
            text = re.sub(
                r"http\S+",
                "{URL}",
                row["text"].replace("RT", "{RT|RETWEET}"),
                flags=re.ASCII,
            )
            for prefix, char_class, tag in [
                ("[$]", "d", "NUMBER"),
                ("", "d", "NUMBER"),
                ("[$]", "w", "TICKER"),
            ]:
                text = re.sub(
                    rf"{prefix}(\{char_class}+)", rf"{{{tag}|\1}}", text, flags=re.ASCII
                )
            text = re.sub(
                r"(?a)@(\w+)", r"{USER|\1}", re.sub(r"(?a)#(\w+)", r"{HASH|\1}", text)
            )
            tagged = "".join(
                char
                for char in unicodedata.normalize("NFKD", text)
                if not unicodedata.combining(char)
            )
            plain = re.sub(
                r"(?a)[^A-Za-z0-9\s]", "", re.sub(r"(?a)\{\w+\|\w+\}", "", tagged)
            )
            expected.append(
                {
                    "tweet_id": row["tweet_id"],
                    "tagged": tagged,
                    "tokens": tokenise(plain),
                }
            )
    for _ in range(2):
        result_df = tweets.tweet_reformat_tokens(spark, odd_dir, str(tmp_path))
    assert_same_rows(result_df.select("tweet_id", "tagged", "tokens"), expected)
    assert {
        spark.read.text(f"{tmp_path}/{name}").count()
        for name in ("rewritten", "tokens")
    } == {2 * len(expected)}


def test_incremental_price_upsert_ignores_stale_updates(spark, tmp_path):
    def ingest_file(filename: str, *lines: str):
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / filename).write_text(QUOTE_HEADER + "\n".join(lines))
        merged_df = prices.merge_price_deliveries(
            spark, str(tmp_path / "in"), str(tmp_path / "table")
        )
        return sorted(merged_df.select("symbol", "open_price", "close_price").collect())

    assert ingest_file("b.csv", "A,2017-12-29,,2.0,,2018-01-05 00:00:00") == [
        ("A", None, 2.0)
    ]
    late_records = [
        "A,2017-12-29,1.0,9.0,5,2017-12-29 22:00:00",
        "B,2017-12-29,1.0,3.0,5,2017-12-29 22:00:00",
    ]
    assert ingest_file(
        "a.csv", *late_records, "A,2017-12-29,1,n/a,5,2019-01-01 00:00:00"
    ) == [("A", None, 2.0), ("B", 1.0, 3.0)]
    assert len(read_output_rows(tmp_path / "table" / "rejected" / "a.csv")) == 1


def test_null_index_value_raises(spark):
    index_df = create_local_dataframe(
        spark, [(date(2018, 1, 2), None)], "trade_date date, index_value double"
    )
    with pytest.raises(Exception, match="no value on 2018-01-02"):
        prices.build_index_series(index_df).collect()


def test_price_direction_model_is_trained_per_symbol(spark):
    def make_series(symbol: str, values: list[float]) -> list[tuple]:
        return [
            (symbol, date(2018, 1, 1) + timedelta(day), value)
            for day, value in enumerate(values)
        ]

    rows = (
        make_series("SAW", [1.0, 2.0] * 30)
        + make_series("FLAT", [1.0] * 60)
        + make_series("SHORT", [1.0, 2.0] * 5)
    )
    scaled_df = prices.scale_series(
        create_local_dataframe(
            spark, rows, "symbol string, trade_date date, price double"
        )
    )
    predictions = collect_rows(baselines.predict_rises(scaled_df))
    assert Counter(row["symbol"] for row in predictions) == {"SAW": 12}
    assert compute_accuracy(predictions) == 1


def test_probability_up_is_monotonic_in_price(spark, data_dir, tmp_path):
    by_symbol = group_rows(
        collect_rows(
            baselines.price_baseline_direction(spark, data_dir, str(tmp_path))
        ),
        "symbol",
    )
    for rows in by_symbol.values():
        diffs = np.diff(
            [
                row["probability_up"]
                for row in sorted(rows, key=lambda row: row["scaled_price"])
            ]
        )
        assert (diffs >= 0).all() or (diffs <= 0).all()
    accuracies = [
        {"symbol": symbol, "accuracy": compute_accuracy(rows)}
        for symbol, rows in by_symbol.items()
    ]
    assert_same_rows(read_output_rows(tmp_path / "accuracy"), accuracies)


def test_forecast_beats_mean_baseline_and_extends_horizon(spark, data_dir, tmp_path):
    by_horizon = group_rows(
        collect_rows(forecast.index_forecast(spark, data_dir, str(tmp_path))),
        "days_ahead",
    )
    values = [
        row["index_value"]
        for row in sorted(
            read_table_rows(data_dir, "index_prices"), key=itemgetter("trade_date")
        )
    ]
    targets, test_rows = values[15:], by_horizon[0]
    train_size = len(targets) * 4 // 5
    assert sorted(row["actual"] for row in test_rows) == sorted(targets[train_size:])
    mse = fmean((row["predicted"] - row["actual"]) ** 2 for row in test_rows)
    assert mse < fmean(
        (fmean(targets[:train_size]) - value) ** 2 for value in targets[train_size:]
    )
    assert read_output_rows(tmp_path / "errors")[0]["mse"] == pytest.approx(mse)
    extended_forecast = collect_rows(
        forecast.roll_forecast(spark, str(tmp_path), days_ahead=7)
    )
    assert len(extended_forecast) == 7 and extended_forecast[:5] == [
        by_horizon[step][0] for step in range(1, 6)
    ]
    assert extended_forecast[0]["predicted"] == pytest.approx(values[-1], rel=0.05)


def test_svm_trains_with_balanced_class_weights(spark, data_dir, tmp_path):
    splits = group_rows(
        collect_rows(direction.market_direction_svm(spark, data_dir, str(tmp_path))),
        "gram_size",
        "split",
    )
    for ngram_size, report in group_rows(
        read_output_rows(tmp_path / "report"), "gram_size"
    ).items():
        train_rows = splits[ngram_size, "train"]
        assert compute_accuracy(train_rows) > compute_majority_baseline(train_rows)
        assert sum(
            row["class_weight"] for row in train_rows if row["label"] == 1
        ) == pytest.approx(len(train_rows) / 2)
        assert {row["class_weight"] for row in splits[ngram_size, "test"]} == {None}
        assert [row["accuracy"] for row in report] == [
            pytest.approx(compute_accuracy(splits[ngram_size, "test"]))
        ] * 2


def mean_probabilities_by_label(rows: list[dict]) -> list[float]:
    by_label = group_rows((row for row in rows if row["split"] == "train"), "label")
    return [
        fmean(row["probability_up"] for row in by_label[label])
        for label in sorted(by_label)
    ]


def test_random_forest_scores_up_days_higher(spark, data_dir):
    down_mean, up_mean = mean_probabilities_by_label(
        group_rows(
            collect_rows(direction.market_direction_forest(spark, data_dir)),
            "gram_size",
        )[1]
    )
    assert 0 < down_mean < up_mean < 1


def test_windowed_vector_models_score_up_days_higher(spark, data_dir):
    by_window = group_rows(
        collect_rows(direction.market_direction_from_vectors(spark, data_dir)),
        "window_days",
    )
    assert len(by_window[5]) == len(by_window[15]) + 10
    for rows in by_window.values():
        down_mean, up_mean = mean_probabilities_by_label(rows)
        assert down_mean < up_mean
        splits = [
            row["split"] for row in sorted(rows, key=lambda row: row["trade_date"])
        ]
        assert splits.index("test") == splits.count("train") == len(rows) * 4 // 5


def test_gaussian_bayes_matches_dense_reference(spark, data_dir):
    days = collect_rows(direction.daily_headline_dataset(spark, data_dir))
    expected = []
    labels = np.array([day["label"] for day in days])
    train_mask = np.array([day["split"] == "train" for day in days])
    for ngram_size in (1, 2, 3):
        ngram_counters = [
            Counter(
                zip(*(day["document"].split()[offset:] for offset in range(ngram_size)))
            )
            for day in days
        ]
        vocabulary = {
            ngram
            for counter, is_training in zip(ngram_counters, train_mask)
            if is_training
            for ngram in counter
        }
        counts = np.array(
            [[counter[ngram] for ngram in vocabulary] for counter in ngram_counters],
            float,
        )
        scores = []
        for label in (-1, 1):
            class_features = counts[train_mask & (labels == label)]
            variance = (
                class_features.var(axis=0) + 1e-9 * counts[train_mask].var(axis=0).max()
            )
            nll_terms = (
                np.log(variance)
                + (counts - class_features.mean(axis=0)) ** 2 / variance
            )
            scores.append(np.log(len(class_features)) - nll_terms.sum(axis=1) / 2)
        expected += [
            {
                "gram_size": ngram_size,
                "trade_date": day["trade_date"],
                "label": day["label"],
                "prediction": 1 if is_up else -1,
            }
            for day, is_up in zip(days, scores[1] > scores[0])
            if day["split"] == "test"
        ]
    assert_same_rows(
        direction.market_direction_gaussian_bayes(spark, data_dir), expected
    )
