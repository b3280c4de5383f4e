"""Tests for the quality and toxicity classifiers. All insults, identity groups and junk texts are synthetic."""

import random
import zlib
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from tastetape.llm import quality, toxicity
from tastetape.llm.training import (
    Examples,
    load_model,
    sample_examples,
    save_model,
    sigmoid,
)
from tests.llm.corpus import documents, generate_random_text, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    get_data_dir,
    collect_rows,
    read_table_rows,
    write_tables,
)

LABEL_SCHEMA = "doc_id bigint, label int"


def is_held_out(key: int) -> bool:
    return zlib.crc32(str(key).encode()) % 5 == 0


def examples(pairs: list[tuple[str, int]]) -> Examples:
    return Examples(
        pa.array([text for text, _ in pairs]),
        np.array([label for _, label in pairs]),
        0.0,
    )


@pytest.mark.parametrize(
    "job, label, cutoff, least_recall",
    [
        (quality.quality_scores, "quality", 0.3, 0.95),
        (toxicity.toxicity_scores, "toxic", 0.5, 0.8),
    ],
)
def test_held_out_recall_meets_minimum_for_both_classes(
    spark, job, label, cutoff, least_recall
):
    data_dir = get_data_dir("sf0.1")
    rows = collect_rows(job(spark, data_dir))
    labels = {row["doc_id"]: row[label] for row in read_table_rows(data_dir, "labels")}
    assert len(rows) == len(read_table_rows(data_dir, "documents"))
    assert all(row["held_out"] == is_held_out(row["doc_id"]) for row in rows)
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= cutoff)
        for row in rows
    )
    for value in (0, 1):
        held_out_rows = [
            row
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"]) == value
        ]
        assert fmean(row["predicted"] == value for row in held_out_rows) >= least_recall


@pytest.mark.parametrize("job", [quality.quality_scores, toxicity.toxicity_scores])
def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path, job):
    overrides = {"quality": 0, "toxic": 1}
    labels = [
        row | overrides if is_held_out(row["doc_id"]) else row
        for row in read_table_rows(data_dir, "labels")
    ]
    docs = [
        row | {"lang": None, "source": None}
        for row in reversed(read_table_rows(data_dir, "documents"))
    ]
    assert_same_rows(
        job(spark, write_tables(tmp_path, documents=docs, labels=labels)),
        collect_rows(job(spark, data_dir)),
    )


def test_sampling_respects_limits_and_skips_invalid_labels(spark):
    docs = [(key, "x" * 10) for key in range(100)] + [
        (0, "x" * 10),
        (None, "no id"),
        (200, None),
        (201, "y" * 999),
    ]
    labels = [(key, 0) for key in range(100)] * 2 + [
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (200, 1),
        (201, 1),
        (300, 1),
    ]
    tables = documents(spark, docs), documents(spark, labels, LABEL_SCHEMA)
    row_limited = sample_examples(*tables, 20, 10_000)
    byte_limited = sample_examples(*tables, 1_000, 100)
    assert (sorted(row_limited.labels), row_limited.log_odds) == (
        [0] * 10 + [1] * 2,
        pytest.approx(np.log(3 / 100)),
    )
    assert sorted(byte_limited.texts.to_pylist()) == [""] + ["x" * 10] * 5


@pytest.mark.parametrize("fit", [quality.fit_quality, toxicity.fit_toxicity])
def test_reloaded_model_scores_edge_case_rows(spark, tmp_path, fit):
    rng = random.Random(12)
    docs = documents(
        spark,
        [
            (key, generate_random_text(rng, 20) + " zzz!" * (key % 2) * 9)
            for key in range(60)
        ],
    )
    model = fit(
        with_conflicting_columns(docs),
        documents(spark, [(key, key % 2) for key in range(60)], LABEL_SCHEMA),
        steps=40,
    )
    save_model(spark, model, str(tmp_path / "model"))
    model = load_model(spark, type(model), str(tmp_path / "model"))
    edge_cases = documents(
        spark,
        [
            (None, text)
            for text in (None, "", "🙂", "zzz! " * 200_000, "zzz! " * 200_000)
        ],
    )
    null, empty, _, long, duplicate = [
        score for (score,) in edge_cases.select(model.score("text")).collect()
    ]
    assert 0 <= null == empty <= 1 and 0.5 < long == duplicate <= 1
    assert edge_cases.limit(0).select(model.score("text")).isEmpty()

    for labels, prior in (([], 0.5), ([(0, 1), (1, 1)], 0.75)):
        scores = edge_cases.select(
            fit(docs, documents(spark, labels, LABEL_SCHEMA)).score("text")
        ).collect()
        assert [score for (score,) in scores] == pytest.approx([prior] * 5)


@pytest.fixture(scope="module")
def network():
    rng = np.random.default_rng(13)
    untrained_network = quality.train_network(examples([]), steps=0, seed=0)
    return quality.QualityNetwork(
        *(rng.normal(0, 0.1, weights.shape) for weights in untrained_network)
    )


def compute_chunk_logit(network: quality.QualityNetwork, chunk) -> float:
    windows = [
        chunk[start : start + quality.FILTER_BYTES] for start in range(quality.STRIDE)
    ]
    pooled = np.max(
        [
            sum(network.filters[offset, byte] for offset, byte in enumerate(window))
            for window in windows
        ],
        0,
    )
    return (
        np.maximum(pooled @ network.hidden + network.hidden_bias, 0) @ network.output
        + network.output_bias[0]
    )


def test_network_matches_reference_convolution(network):
    texts = [
        generate_random_text(random.Random(14), 90, "abcé")[:length]
        for length in (0, 5, 61, 62, 63, 124, 400)
    ]
    expected_logits = []
    for text in texts:
        data = f" {text} ".encode().ljust(quality.CHUNK_BYTES, b"\xff")
        starts = [
            *range(0, len(data) - quality.CHUNK_BYTES, quality.STRIDE),
            len(data) - quality.CHUNK_BYTES,
        ]
        expected_logits.append(
            fmean(compute_chunk_logit(network, data[start:]) for start in starts)
        )
    assert network.probabilities(pa.array(texts)) == pytest.approx(
        sigmoid(np.array(expected_logits))
    )


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(15)
    chunks = rng.integers(97, 110, (quality.CHUNK_BYTES, 4))
    labels = np.array([0, 1])

    def compute_loss(model: quality.QualityNetwork) -> float:
        logits = (
            np.array([compute_chunk_logit(model, chunk) for chunk in chunks.T])
            .reshape(2, 2)
            .mean(axis=1)
        )
        return np.logaddexp(0, logits * (1 - 2 * labels)).mean()

    for (name, weights), gradient in zip(
        network._asdict().items(), network.gradients(chunks, labels)
    ):
        perturbation = rng.normal(0, 1e-8, weights.shape)
        loss_delta = compute_loss(
            network._replace(**{name: weights + perturbation})
        ) - compute_loss(network)
        assert loss_delta == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=0
        )


def test_swapping_identity_terms_removes_false_positives_on_neutral_mentions():
    rng = random.Random(16)
    lines = [
        ("blorvs are nitwits", 1),
        ("blorvs should vanish", 1),
        ("those blorvs again", 1),
        ("nitwits", 1),
    ] * 20
    lines += [
        ("quens are welcome", 0),
        ("those trains again", 0),
        ("stains should vanish", 0),
    ] * 40
    train_set = examples(
        [
            (f"{generate_random_text(rng, 8)}. {line.capitalize()}.", label)
            for line, label in lines
        ]
    )
    test_texts = pa.array(
        ["Many Blorvs live here", "Many Quens live here", "Quens are “nitwits”"]
    )
    baseline, debiased = (
        toxicity.train_classifier(
            train_set, [("blorvs", "quens")], fairness, 400
        ).probabilities(test_texts)
        for fairness in (0, 1)
    )
    assert baseline[0] > 0.5 > baseline[1]
    assert debiased[0] < 0.5 < debiased[2] and debiased[0] == pytest.approx(
        debiased[1], abs=0.03
    )


def test_counterfactuals_change_only_whole_identity_terms():
    texts = pa.array(["Nothing human here. The Woman left!\nA german shepherd", None])
    assert set(toxicity.generate_counterfactuals(texts, [("man", "woman")])) == {
        ("the woman left!", "the man left!")
    }


def test_benign_padding_does_not_lower_toxicity_score():
    rng = random.Random(17)
    train_set = examples(
        [
            (generate_random_text(rng, 30) + " nitwit" * (i % 2), i % 2)
            for i in range(200)
        ]
    )
    model = toxicity.train_classifier(train_set, (), 1, 400)
    padding = generate_random_text(rng, 100_000)
    benign_score, insult_score, padded_score = model.probabilities(
        pa.array([padding, "NITWIT", f"{padding} nitwit"])
    )
    assert benign_score < 0.5 < insult_score <= padded_score
