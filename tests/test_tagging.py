import itertools
import math
import re
from collections import Counter
from statistics import fmean

import numpy as np
import pytest

from tastetape.plans.bounds import create_local_dataframe
from tastetape.tagging import hidden_markov, markup, scoring
from tastetape.tagging.comparison import tagger_test_report
from tastetape.tagging.decoding import viterbi_decode
from tastetape.tagging.feature_tagger import feature_tagger, tag_passages
from tastetape.tagging.features import token_context_features, with_token_features
from tastetape.tagging.gazetteer import gazetteer_spans
from tests.support import (
    assert_same_rows,
    group_rows,
    collect_rows,
    compute_accuracy,
    read_output_rows,
    read_table_rows,
    write_tables,
)


def parse_labelled_tokens(text: str) -> list[tuple[str, str]]:
    label, tokens = "O", []
    for part in filter(None, re.split(r"(<[^<> ]+>)| ", text)):
        if re.fullmatch(r"<[^<> ]+>", part):
            label = "O" if part[1] == "/" else part[1:-1]
        else:
            tokens.append((part, label))
    return tokens


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(11)
    lengths = np.array([2, 5, 1, 4, 5])
    initial_scores = rng.normal(size=(17, 3))
    transition_scores = rng.normal(size=(17, 3, 3))
    states, scores = viterbi_decode(
        lengths, lambda idx: initial_scores[idx], lambda idx: transition_scores[idx]
    )

    def score_path(start: int, path: tuple[int, ...]) -> float:
        transitions = enumerate(itertools.pairwise(path), start + 1)
        return initial_scores[start, path[0]] + sum(
            transition_scores[idx][pair] for idx, pair in transitions
        )

    for start, length, score in zip(lengths.cumsum() - lengths, lengths, scores):
        path_scores = {
            path: score_path(start, path)
            for path in itertools.product(range(3), repeat=length)
        }
        assert tuple(states[start : start + length]) == max(
            path_scores, key=path_scores.get
        )
        assert score == pytest.approx(max(path_scores.values()))


def test_hmm_tagger_finds_most_likely_labels(spark, odd_dir, tmp_path):
    passages = read_table_rows(odd_dir, "tagged_passages")
    train = [
        parse_labelled_tokens(row["markup"]) for row in passages if not row["is_test"]
    ]
    emissions = Counter(itertools.chain(*train))
    label_counts = Counter(label for _, label in emissions.elements())
    vocab_size = len({token for token, _ in emissions})
    transitions = Counter(
        pair
        for tokens in train
        for pair in itertools.pairwise([None, *(label for _, label in tokens)])
    )

    def score_step(prev: str | None, label: str, token: str) -> float:
        transition_prob = (transitions[prev, label] + 1) / sum(
            transitions[prev, other] + 1 for other in label_counts
        )
        return math.log(
            transition_prob
            * (emissions[token, label] + 1)
            / (label_counts[label] + vocab_size)
        )

    test_passages = {
        row["passage_id"]: parse_labelled_tokens(row["markup"])
        for row in passages
        if row["is_test"]
    }
    rows = collect_rows(hidden_markov.hmm_tagger(spark, odd_dir, str(tmp_path)))
    lengths = {
        passage_id: len(sequence)
        for passage_id, sequence in test_passages.items()
        if sequence
    }
    assert {row["passage_id"]: row["token_count"] for row in rows} == lengths
    for row in rows:
        tokens, best = [token for token, _ in test_passages[row["passage_id"]]], {
            None: 0.0
        }
        for token in tokens:
            best = {
                label: max(
                    score + score_step(prev, label, token)
                    for prev, score in best.items()
                )
                for label in label_counts
            }
        path_score = sum(
            map(score_step, [None, *row["predicted"]], row["predicted"], tokens)
        )
        assert [row["log_probability"], path_score] == pytest.approx(
            [max(best.values())] * 2
        )
    assert sum(
        row["probability"] for row in read_output_rows(tmp_path / "transitions")
    ) == pytest.approx(len(label_counts))
    known_token_probs = [
        row["probability"]
        for row in read_output_rows(tmp_path / "emissions")
        if row["token"]
    ]
    assert sum(known_token_probs) == pytest.approx(len(label_counts))


def test_feature_tagger_is_accurate_without_label_leakage(spark, data_dir, tmp_path):
    tagged_df = feature_tagger(spark, data_dir, str(tmp_path), min_confidence=0.8)
    rows = collect_rows(tagged_df)
    assert compute_accuracy(rows, "true_tag", "predicted_tag") >= 0.85
    incorrect_confidences, correct_confidences = (
        [
            row["confidence"]
            for row in rows
            if (row["true_tag"] == row["predicted_tag"]) == is_correct
        ]
        for is_correct in (0, 1)
    )
    assert fmean(correct_confidences) > fmean(incorrect_confidences)
    assert min(row["confidence"] for row in read_output_rows(tmp_path / "spans")) >= 0.8
    assert (
        scoring.score_segments(tagged_df)
        .filter("level = 'segment' AND label = '(all)'")
        .first()["f1"]
        > 0.8
    )

    test_passages = [
        row for row in read_table_rows(data_dir, "tagged_passages") if row["is_test"]
    ]
    untagged = [
        row | {"markup": re.sub(r"<[^<> ]+>", " ", row["markup"])}
        for row in test_passages
    ]
    retagged_df = tag_passages(
        spark, write_tables(tmp_path, tagged_passages=untagged), str(tmp_path)
    )
    assert_same_rows(retagged_df, collect_rows(tagged_df.drop("true_tag")))


def test_gazetteer_selects_leftmost_longest_match(spark, tmp_path):
    # Fictional names.
    train_markup = "<place>New Vusk</place> <org>New Vusk Times</org> <place>Times Row</place> <b>Row</b> <a>Row</a>"
    test_texts = ["New Vusk Times Row and New Vusk", "Times Row New", "new vusk", ""]
    passages = [
        {"passage_id": idx, "is_test": True, "markup": text}
        for idx, text in enumerate(test_texts)
    ]
    passages.append({"passage_id": 9, "is_test": False, "markup": train_markup})
    assert sorted(
        gazetteer_spans(
            spark, write_tables(tmp_path, tagged_passages=passages)
        ).collect()
    ) == [
        (0, 0, 2, "New Vusk Times", "org"),
        (0, 3, 3, "Row", "a"),
        (0, 5, 6, "New Vusk", "place"),
        (1, 0, 1, "Times Row", "place"),
    ]


def test_context_features_match_expected_values(spark, tmp_path):
    passages = [
        {"passage_id": 1, "markup": "mr <person>Vusk</person> , 2 AB Vusk"},
        {"passage_id": 2, "markup": ""},
    ]
    lexicon = [{"word": "vusk", "is_stop": False, "embedding": [1.0, 2.0]}]
    input_dir = write_tables(tmp_path, tagged_passages=passages, lexicon=lexicon)
    rows = collect_rows(token_context_features(spark, input_dir).orderBy("token_no"))
    assert [row["vector"] for row in rows] == [None, [1, 2], None, None, None, [1, 2]]
    flags = [[name for name in row["features"] if "=" not in name] for row in rows]
    assert flags[:5] == [
        [],
        ["capitalised"],
        ["punctuation"],
        ["has_digit"],
        ["all_capitals", "capitalised"],
    ]
    assert rows[5]["features"] == [
        "@-1,0=ab_&_vusk",
        "@-2,-1=2_&_ab",
        "@0,1=vusk_&_<END>",
        "@1,2=<END>_&_<END>",
        "capitalised",
        "first_mention=mr_&_,",
        "gram=usk",
        "gram=vus",
        "near=,",
        "near=2",
        "near=ab",
    ]


def test_span_starts_at_begin_tag_or_label_change(spark):
    tags = ["I-a", "I-a", "B-a", "I-b", "O", "I-b"]
    tokens_df = create_local_dataframe(
        spark,
        [(1, i, str(i), tag) for i, tag in enumerate(tags)],
        "id int, token_no int, token string, bio string",
    )
    assert sorted(
        markup.spans(tokens_df, ["id"]).select("text", "label").collect()
    ) == [("0 1", "a"), ("2", "a"), ("3", "b"), ("5", "b")]


def test_label_scores_match_expected_values(spark):
    rows = [(1, "org", "org"), (1, "O", "O"), (2, "org", "O"), (2, "O", "O")]
    tokens_df = create_local_dataframe(
        spark, rows, "passage_id int, label string, predicted string"
    )
    scores_df = scoring.score_labels(
        tokens_df,
        create_local_dataframe(spark, [("O",), ("day",), ("org",)], "label string"),
    )
    overall = (0.8 + 2 / 3) / 3, 0.5
    expected = [
        ("O", 2, 3, 2, 0.8, *overall),
        ("day", 0, 0, 0, 0, *overall),
        ("org", 2, 1, 1, 2 / 3, *overall),
    ]
    assert sorted(map(tuple, scores_df.collect())) == [
        pytest.approx(row) for row in expected
    ]


def test_both_taggers_are_evaluated_on_same_tokens(spark, data_dir):
    reports = group_rows(collect_rows(tagger_test_report(spark, data_dir)), "tagger")
    assert reports.keys() == {"hmm", "features"}
    for rows in reports.values():
        actual, predicted, correct = (
            sum(row[f"{kind}_tokens"] for row in rows)
            for kind in ("true", "predicted", "correct")
        )
        assert (
            len(rows) == 6
            and actual == predicted
            and correct > 0.85 * actual
            and rows[0]["macro_f1"] > 0.6
        )


def test_last_label_with_and_without_current_token(spark):
    passages_df = create_local_dataframe(
        spark, [(1, "<org>a</org> b <day>c</day>")], "passage_id int, markup string"
    )
    tokens_df = markup.build_token_table(passages_df)
    for include_current, expected in (
        (False, ["O", "org", "org"]),
        (True, ["org", "org", "day"]),
    ):
        assert [
            row["last_label"]
            for row in collect_rows(
                with_token_features(tokens_df, include_current).orderBy("token_no")
            )
        ] == expected
