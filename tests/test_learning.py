import math
from collections import Counter
from datetime import datetime
from statistics import fmean, pstdev

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tastetape.learning import ensembles, preferences, regression, sections, star_tree
from tastetape.learning.boosting import fit_boosted_stumps
from tastetape.learning.curves import sentiment_learning_curve
from tastetape.learning.naive_bayes import NaiveBayes, label_shares
from tastetape.learning.text_classifier import label_text_files
from tastetape.learning.winnow import fit_winnow
from tastetape.learning.word_trees import grow_word_trees
from tastetape.plans.bounds import create_local_dataframe
from tests.support import (
    assert_same_rows,
    read_distinct_rows,
    group_rows,
    compute_majority_baseline,
    collect_rows,
    compute_accuracy,
    read_output_rows,
    make_word_splitter,
    write_tables,
)


def write_section_articles(folder, article_specs: list[tuple]) -> str:
    """Write one article per (section, content, year) tuple and return the data directory."""
    articles = [
        {
            "article_id": article_id,
            "section": section,
            "content": content,
            "published_at": datetime(year, 1, 1),
        }
        for article_id, (section, content, year) in enumerate(article_specs)
    ]
    return write_tables(folder, news_articles=articles, lexicon=[])


def create_labelled_words_df(spark, *texts: tuple[int, str]):
    rows = [
        (doc_id, label, text.split()) for doc_id, (label, text) in enumerate(texts, 1)
    ]
    return create_local_dataframe(
        spark, rows, "doc int, label int, words array<string>"
    )


def test_ensemble_members_match_individually_trained_models(spark):
    documents = create_labelled_words_df(
        spark, (0, "win win puck"), (1, "win vote vote vote"), (1, "speech")
    )
    weights = [F.col("doc") * 1.0, (F.col("doc") < 3).cast("double")]

    def fit_and_score(member_weights) -> np.ndarray:
        weighted_df = documents.withColumn(
            "shares", label_shares("label", (0, 1), member_weights)
        )
        model = NaiveBayes.fit(weighted_df, (0, 1), len(member_weights))
        return np.array(
            [
                row["scores"]
                for row in model.log_scores(documents).orderBy("doc").collect()
            ]
        )

    ensemble_scores = fit_and_score(weights)
    assert ensemble_scores == pytest.approx(
        np.hstack([fit_and_score([weight]) for weight in weights])
    )
    assert ensemble_scores[0, 2] == pytest.approx(
        math.log(1 / 2 * (3 / 6) ** 2 * (2 / 6))
    )
    assert ensemble_scores[2, 2:] == pytest.approx([math.log(1 / 2)] * 2)


def test_length_normalised_model_predictions_match_after_reload(spark, tmp_path):
    article_specs = [("A", "x " * 6, 2017), ("B", "y", 2017), (None, "x new", 2019)]
    folder = write_section_articles(tmp_path, article_specs)
    model_dir = str(tmp_path / "model")
    predictions = collect_rows(
        sections.naive_bayes_sections(spark, folder, model_dir, normal_length=2)
    )
    joint = (1 / 3 + 1) * 3 / 4, (2 + 1) * 1 / 4
    expected = {
        "article_id": 2,
        "section": None,
        "predicted": "A",
        "probability": joint[0] / sum(joint),
    }
    assert_same_rows(predictions, [expected])
    assert_same_rows(
        sections.predict_sections(spark, folder, model_dir).where("section IS NULL"),
        predictions,
    )


def test_empty_training_set_returns_no_predictions(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        news_articles=[{"article_id": 1, "content": "a", "section": "S"}],
        lexicon=[],
    )
    assert sections.naive_bayes_sections(spark, folder).collect() == []


def test_model_is_not_saved_without_training_examples(spark, tmp_path):
    with pytest.raises(ValueError, match="nothing to learn from"):
        sections.maxent_sections(
            spark,
            write_section_articles(tmp_path, [("A", "late", 2019)]),
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()


def test_semi_supervised_bayes_matches_dense_reference(spark, odd_dir):
    tokenise = make_word_splitter(odd_dir)
    articles = [
        row
        for row in read_distinct_rows(odd_dir, "news_articles")
        if tokenise(row["content"])
    ]
    counts = (
        pd.DataFrame([Counter(tokenise(row["content"])) for row in articles])
        .fillna(0)
        .to_numpy()
    )
    labels = sorted({row["section"] for row in articles} - {None})
    one_hot = np.array(
        [[row["section"] == label for label in labels] for row in articles], float
    )
    is_unlabelled, posteriors, log_likelihoods = one_hot.sum(axis=1) == 0, one_hot, []
    while len(log_likelihoods) < 2 or abs(
        log_likelihoods[-1] - log_likelihoods[-2]
    ) >= 1e-4 * abs(log_likelihoods[-1]):
        word_counts = posteriors.T @ counts + 1
        priors = posteriors.sum(axis=0) + 1
        log_joint = counts @ np.log(
            word_counts / word_counts.sum(axis=1, keepdims=True)
        ).T + np.log(priors / priors.sum())
        log_evidence = np.logaddexp.reduce(log_joint, axis=1)
        log_likelihoods.append(
            (log_joint * one_hot).sum() + log_evidence[is_unlabelled].sum()
        )
        posteriors = np.where(
            is_unlabelled[:, None], np.exp(log_joint - log_evidence[:, None]), one_hot
        )
    expected = [
        {
            "article_id": row["article_id"],
            "predicted": labels[posterior.argmax()],
            "probability": float(posterior.max()),
            "rounds": len(log_likelihoods) - 1,
        }
        for row, posterior in zip(articles, posteriors)
        if row["section"] is None
    ]
    assert_same_rows(sections.naive_bayes_semi_supervised(spark, odd_dir), expected)


def test_maxent_predicts_sections_of_held_out_articles(spark, data_dir, tmp_path):
    rows = collect_rows(sections.maxent_sections(spark, data_dir, str(tmp_path)))
    accuracy = compute_accuracy(rows, "section", "predicted")
    assert accuracy >= compute_majority_baseline(rows, "section") + 0.2
    labels = sorted({row["section"] for row in rows})
    for row in rows:
        probabilities = np.array(row["probabilities"])
        assert (
            probabilities.sum() == pytest.approx(1)
            and row["predicted"] == labels[probabilities.argmax()]
        )
        assert (
            row["true_rank"]
            == (probabilities > probabilities[labels.index(row["section"])]).sum()
        )
    report = {
        "accuracy": accuracy,
        "mean_true_rank": fmean(row["true_rank"] for row in rows),
    }
    assert_same_rows(read_output_rows(tmp_path / "report"), [report])


def test_maxent_converges_and_returns_null_rank_for_unseen_section(spark, tmp_path):
    article_specs = [
        ("A", "x x", 2017),
        ("B", "y", 2017),
        ("B", None, 2017),
        ("C", "x new", 2019),
    ]
    (row,) = sections.maxent_sections(
        spark, write_section_articles(tmp_path, article_specs)
    ).collect()

    def predict_proba(counts: np.ndarray) -> np.ndarray:
        return np.exp(counts @ weights) / np.exp(counts @ weights).sum(
            axis=-1, keepdims=True
        )

    counts, targets, weights = (
        np.array([[2, 0, 1], [0, 1, 1], [0, 0, 1]]),
        np.eye(2)[[0, 1, 1]],
        np.zeros((3, 2)),
    )
    for _ in range(2_000):
        weights += 0.1 * (
            counts.T @ (targets - predict_proba(counts)) - weights * [[1], [1], [0]]
        )
    assert row["probabilities"] == pytest.approx(
        predict_proba(np.array([1, 0, 1])), abs=0.005
    )
    assert (row["predicted"], row["true_rank"]) == ("B", None)


def test_trees_and_stumps_learn_two_word_rule(spark):
    texts = [(1, "good")] * 5 + [(0, "good not")] * 3 + [(0, "meh")] * 5 + [(0, "")]
    documents = create_labelled_words_df(spark, *texts)
    tree, zero_weight_tree = grow_word_trees(
        documents, (0, 1), [F.lit(1.0), F.lit(0.0)], depth=4
    )
    assert (tree.word, tree.present.word, tree.absent.word, zero_weight_tree.word) == (
        "good",
        "not",
        None,
        None,
    )
    support = fit_boosted_stumps(documents, [1], 30).support()[0]
    predictions = documents.select(
        "label", tree.predict((0, 1)), support > 0.5
    ).collect()
    assert all(
        label == tree_pred == stumps_pred
        for label, tree_pred, stumps_pred in predictions
    )


def test_boosted_stumps_predict_sections_of_held_out_articles(spark, data_dir):
    rows = collect_rows(sections.boosted_sections(spark, data_dir))
    assert (
        compute_accuracy(rows, "section", "predicted")
        >= compute_majority_baseline(rows, "section") + 0.2
    )
    assert all(0 < row["support"] <= 1 for row in rows)


def test_trained_classifiers_beat_the_baselines(spark, data_dir):
    by_trainer = group_rows(
        collect_rows(ensembles.classifier_trials(spark, data_dir)), "trainer"
    )
    labelled_count = sum(
        row["stars"] in (0, 1, 2, 5) for row in read_distinct_rows(data_dir, "reviews")
    )
    for rows in by_trainer.values():
        scores = [row["accuracy"] for row in rows]
        assert (
            len(rows) == 5
            and sum(row["test_rows"] for row in rows)
            == rows[0]["total_rows"]
            == labelled_count
        )
        assert (rows[0]["mean_accuracy"], rows[0]["sd_accuracy"]) == pytest.approx(
            (fmean(scores), pstdev(scores))
        )
    means = {trainer: rows[0]["mean_accuracy"] for trainer, rows in by_trainer.items()}
    assert (
        min(means["naive_bayes"], means["decision_tree"], means["winnow"])
        > means["majority"]
    )
    assert means["random"] == pytest.approx(0.5, abs=0.05)


def test_bagging_and_boosting_beat_majority_baseline(spark, data_dir):
    by_method = group_rows(
        collect_rows(ensembles.bagging_boosting_sentiment(spark, data_dir)), "method"
    )
    assert len(by_method["bagging"]) == len(by_method["boosting"])
    assert all(
        compute_accuracy(rows) > compute_majority_baseline(rows)
        for rows in by_method.values()
    )
    assert {row["score"] for row in by_method["bagging"]} == {
        votes / 10 for votes in range(11)
    }


def test_ensemble_confidence_is_higher_for_correct_predictions(spark, data_dir):
    rows = collect_rows(ensembles.ensemble_confidence(spark, data_dir))
    assert compute_accuracy(rows) > compute_majority_baseline(rows)
    incorrect, correct = (
        [
            row["confidence"]
            for row in rows
            if (row["label"] == row["prediction"]) == is_correct
        ]
        for is_correct in (0, 1)
    )
    assert fmean(correct) > fmean(incorrect)
    for row in rows:
        mean = (row["bayes_score"] + row["logistic_score"]) / 2
        assert row["ensemble_score"] == pytest.approx(
            math.exp(mean) / (math.exp(mean) + math.exp(1 - mean))
        )


def test_held_out_favourites_exceed_uniform_probability(spark, tmp_path):
    def make_review(user_id: int, index: int, stars: int, text: str | None) -> dict:
        return {
            "review_id": f"{user_id}-{index}",
            "user_id": str(user_id),
            "stars": stars,
            "text": text,
        }

    ratings = [(5, "superb meal"), (3, "plain meal"), (3, None), (0, "invalid stars")]
    reviews = [
        make_review(user_id, index, *rating)
        for user_id in range(80)
        for index, rating in enumerate(ratings)
    ]
    reviews += [make_review(80, 0, 5, "tied"), make_review(80, 1, 5, "tied")] + [
        make_review(81, 0, 5, "alone")
    ] * 2
    rows = collect_rows(
        preferences.favourite_review_ranking(
            spark, write_tables(tmp_path, reviews=reviews, lexicon=[])
        )
    )
    groups = group_rows(rows, "user_id", "split")
    assert len(groups) == 80 and {row["group_size"] for row in rows} == {3}
    assert all(
        sum(row["probability"] for row in group) == pytest.approx(1)
        for group in groups.values()
    )
    assert (
        min(
            row["probability"]
            for row in rows
            if row["is_favourite"] and row["split"] == "test"
        )
        > 0.7
    )


def test_favourite_ranking_beats_random_baseline(spark, data_dir):
    favourites = collect_rows(
        preferences.favourite_review_ranking(spark, data_dir).where(
            "is_favourite AND split = 'test'"
        )
    )
    assert fmean(row["probability"] for row in favourites) > fmean(
        1 / row["group_size"] for row in favourites
    )


def test_each_review_matches_exactly_one_leaf(spark, data_dir):
    leaves = collect_rows(star_tree.review_stars_tree(spark, data_dir))
    reviews = pd.DataFrame(read_distinct_rows(data_dir, "reviews")).query(
        "1 <= stars <= 5"
    )
    reviews = (
        reviews.assign(text_length=reviews["text"].str.len())
        .select_dtypes("number")
        .fillna(0)
    )
    match_counts = Counter()
    for leaf in leaves:
        stars = reviews.query(leaf["leaf_rule"])["stars"]
        match_counts.update(stars.index)
        assert len(stars) >= 2
        assert list(leaf.values())[1:] == [
            len(stars),
            stars.mode().min(),
            stars.value_counts().max(),
        ]
    assert match_counts == Counter(reviews.index)
    assert (
        sum(leaf["correct"] for leaf in leaves) > reviews["stars"].value_counts().max()
    )
    parents = [
        (*leaf["leaf_rule"].rsplit(" ", 2)[::2], leaf["predicted"]) for leaf in leaves
    ]
    assert len(set(parents)) == len(parents)


def build_design_matrix(folder: str) -> tuple[np.ndarray, np.ndarray]:
    reviews = pd.DataFrame(read_distinct_rows(folder, "reviews")).dropna(
        subset=["useful", "stars", "funny", "cool", "text"]
    )
    features = reviews.assign(text_length=reviews["text"].str.len())[
        list(regression.FEATURES)
    ]
    return features.to_numpy(float), reviews["useful"].to_numpy(float)


def test_ridge_matches_normal_equations(spark, odd_dir, tmp_path):
    features, target = build_design_matrix(odd_dir)
    design = np.column_stack([features, np.ones(len(target))])
    expected = np.linalg.solve(design.T @ design + np.eye(5), design.T @ target)
    rows = collect_rows(regression.useful_votes_ridge(spark, odd_dir, str(tmp_path)))
    residuals = target - design @ expected
    assert [row["coefficient"] for row in rows] == pytest.approx(expected, rel=1e-9)
    assert rows[0]["mse"] == pytest.approx(residuals @ residuals / (len(target) - 5))
    assert sorted(
        row["residual"] for row in read_output_rows(tmp_path / "residuals")
    ) == pytest.approx(sorted(residuals))


def test_lasso_satisfies_kkt_conditions(spark, data_dir):
    features, target = build_design_matrix(data_dir)
    standardised = (features - features.mean(axis=0)) / features.std(axis=0)
    for penalty_percent, rows in group_rows(
        collect_rows(regression.useful_votes_lasso(spark, data_dir)), "penalty_percent"
    ).items():
        *weights, intercept = (row["coefficient"] for row in rows)
        neg_gradients = (
            standardised.T @ (target - intercept - standardised @ weights) / len(target)
        )
        assert intercept == pytest.approx(target.mean())
        for weight, neg_gradient in zip(weights, neg_gradients):
            assert (
                neg_gradient == pytest.approx(np.sign(weight) * penalty_percent / 100)
                if weight
                else abs(neg_gradient) <= penalty_percent / 100
            )


def test_lasso_assigns_zero_weight_to_constant_feature(spark):
    df = create_local_dataframe(
        spark,
        [(0.1, float(x), 2.0 * x) for x in range(7)],
        "flat double, x double, y double",
    )
    assert regression.Moments.of(df, ["flat", "x"], "y").lasso(0.5) == pytest.approx(
        [0, 3.5, 6]
    )


def test_boosted_stumps_match_exhaustive_split_search(spark):
    rng = np.random.default_rng(5)
    has_word = rng.random((200, 60)) < 0.3
    signs = np.where(has_word @ rng.normal(size=60) > 0, 1, -1)
    texts = [
        (int(sign > 0), " ".join(f"w{word}" for word in np.flatnonzero(row)))
        for sign, row in zip(signs, has_word)
    ]
    margins = np.zeros(200)
    for _ in range(12):
        weights = np.exp(-signs * margins) / np.exp(-signs * margins).sum()
        weight_sums = np.array(
            [
                [(weights * (signs == sign)) @ mask for sign in (-1, 1)]
                for mask in (has_word, ~has_word)
            ]
        )
        best_word = np.sqrt(weight_sums.prod(axis=1)).sum(axis=0).argmin()
        margins += np.where(
            has_word[:, best_word],
            *np.log(weight_sums[:, :, best_word] + 1e-4) @ [-0.5, 0.5],
        )
    documents = create_labelled_words_df(spark, *texts)
    actual = documents.select(
        fit_boosted_stumps(documents, [1], 12).margins()[0]
    ).collect()
    assert [margin for (margin,) in actual] == pytest.approx(margins)


def test_winnow_model_is_independent_of_partitioning(spark, settings):
    rng = np.random.default_rng(6)
    texts = [
        (index % 2, " ".join(map(str, {*rng.integers(index % 2 * 5, 30, 8)})))
        for index in range(300)
    ]
    models = []
    for num_partitions in (1, 8):
        settings({"spark.sql.shuffle.partitions": str(num_partitions)})
        documents = (
            create_labelled_words_df(spark, *texts)
            .withColumn("key", F.xxhash64("words"))
            .repartition(num_partitions)
        )
        models.append(
            collect_rows(fit_winnow(documents, "key", [F.lit(True)], passes=3))
        )
    assert_same_rows(*models)
    assert {row["word"]: row["exponents"][0] for row in models[0]}["0"] < 0


def test_ensemble_probability_applies_member_weights(spark):
    score = (
        spark.range(1)
        .select(
            ensembles.weighted_ensemble_probability([F.lit(0.9), F.lit(0.2)], [1, 3])
        )
        .first()[0]
    )
    assert score == pytest.approx(
        math.exp(0.9 + 0.6) / (math.exp(0.9 + 0.6) + math.exp(0.1 + 2.4))
    )


def test_saved_classifier_labels_lines_and_files(spark, tmp_path):
    article_specs = [
        ("A", "x x", 2017),
        ("B", "y", 2017),
        ("B", None, 2017),
        ("A", "x new", 2019),
    ]
    model_dir = str(tmp_path / "saved")
    (test_row,) = sections.maxent_sections(
        spark, write_section_articles(tmp_path, article_specs), model_dir
    ).collect()
    (tmp_path / "lines.txt").write_text("y X, unseen\nbare\n")
    rows = collect_rows(
        label_text_files(spark, model_dir, str(tmp_path / "lines.txt"), str(tmp_path))
    )
    probabilities = {
        (row["instance_name"], row["label"], row["label_rank"]): row["probability"]
        for row in rows
    }
    assert probabilities.keys() == {
        ("y", "B", 1),
        ("y", "A", 2),
        ("bare", "B", 1),
        ("bare", "A", 2),
    }
    assert [probabilities["y", "A", 2], probabilities["y", "B", 1]] == pytest.approx(
        test_row["probabilities"]
    )
    lines = sorted(
        line.split("\t")
        for (line,) in spark.read.text(str(tmp_path / "labelled")).collect()
    )
    assert lines[1][:2] == ["y", "A"] and list(
        map(float, lines[1][2::2])
    ) == pytest.approx(test_row["probabilities"])
    assert (
        label_text_files(
            spark, model_dir, str(tmp_path / "lines.txt"), whole_files=True
        ).count()
        == 2
    )


def fit_reference_naive_bayes(train_docs: list[tuple], labels: list):
    """Fit naive Bayes and return a function mapping words to each label's unnormalised joint log probability."""
    counts = {
        label: Counter(
            word
            for doc_label, words in train_docs
            if doc_label == label
            for word in words
        )
        for label in labels
    }
    vocabulary = set().union(*counts.values())
    doc_counts = Counter(label for label, words in train_docs if words)
    denominators = {label: counts[label].total() + len(vocabulary) for label in labels}

    def score(label, words: list[str]) -> float:
        log_likelihood = sum(
            math.log((counts[label][word] + 1) / denominators[label])
            for word in words
            if word in vocabulary
        )
        return math.log(doc_counts[label] + 1) + log_likelihood

    return lambda words: np.array([score(label, words) for label in labels])


def test_learning_curve_matches_individually_trained_models(spark, odd_dir):
    tokenise = make_word_splitter(odd_dir)
    reviews = sorted(
        read_distinct_rows(odd_dir, "reviews"), key=lambda row: row["review_id"]
    )
    polar_reviews = [
        row
        for row in reviews
        if row["stars"] is not None and (row["stars"] <= 2 or row["stars"] == 5)
    ]
    documents = [(row["stars"] == 5, tokenise(row["text"])) for row in polar_reviews]
    rows = collect_rows(sentiment_learning_curve(spark, odd_dir))
    assert len(rows) == 20
    for row in rows:
        train_mask = [
            (index - row["first_fold"]) % 5 < row["train_folds"]
            for index in range(len(documents))
        ]
        train_docs, test_docs = (
            [
                doc
                for doc, is_training in zip(documents, train_mask)
                if is_training == is_train_split
            ]
            for is_train_split in (True, False)
        )
        score_words = fit_reference_naive_bayes(train_docs, [False, True])
        accuracy = fmean(
            (np.diff(score_words(words))[0] > 5e-10) == label
            for label, words in test_docs
        )
        assert (row["train_rows"], row["test_rows"], row["accuracy"]) == (
            len(train_docs),
            len(test_docs),
            accuracy,
        )


def test_calibration_bins_match_reference_counts(spark, odd_dir):
    tokenise = make_word_splitter(odd_dir)
    train_docs = []
    test_docs = []
    for row in read_distinct_rows(odd_dir, "news_articles"):
        if row["section"] is not None and row["published_at"]:
            split_docs = (
                train_docs if row["published_at"] < datetime(2018, 6, 1) else test_docs
            )
            split_docs.append((row["section"], tokenise(row["content"])))
    labels = sorted({section for section, words in train_docs if words})
    score_words = fit_reference_naive_bayes(train_docs, labels)
    posteriors = [
        (section, np.exp(score_words(words) - np.logaddexp.reduce(score_words(words))))
        for section, words in test_docs
    ]
    rows = collect_rows(sections.section_score_calibration(spark, odd_dir))
    assert len(rows) == 10 * len(labels)
    for row in rows:
        section_scores = [
            (true_label == row["section"], posterior[labels.index(row["section"])])
            for true_label, posterior in posteriors
        ]
        binned = [
            (is_correct, min(int(round(probability * 10, 9)), 9))
            for is_correct, probability in section_scores
        ]
        in_bin = [
            is_correct for is_correct, bin_index in binned if bin_index == row["band"]
        ]
        at_or_above_bin = [
            is_correct for is_correct, bin_index in binned if bin_index >= row["band"]
        ]
        assert (row["articles"], row["correct"]) == (len(in_bin), sum(in_bin))
        assert row["threshold_precision"] == (
            fmean(at_or_above_bin) if at_or_above_bin else None
        )
