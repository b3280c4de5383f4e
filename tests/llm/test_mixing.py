import itertools
import random
from collections import Counter

import pytest

from tastetape.llm.mixing import Mixture, source_mixture
from tests.llm.corpus import (
    documents,
    generate_random_text,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import assert_same_rows, group_rows, collect_rows, read_table_rows

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def compute_capped_targets(sizes: dict, weights: dict, max_repeats: int = 3) -> dict:
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            max_repeats * sizes[name] for name in capped
        )
        scale = remaining_budget / sum(
            weight for name, weight in weights.items() if name not in capped
        )
        over_cap = {
            name
            for name in sizes.keys() - capped
            if scale * weights[name] > max_repeats * sizes[name]
        }
        if not over_cap:
            return {
                name: (
                    max_repeats * sizes[name]
                    if name in capped
                    else scale * weights[name]
                )
                for name in sizes
            }
        capped |= over_cap


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    sources = rng.choices(
        ["Hot", "a", "b", "tiny", "é", None], [60, 2, 15, 1, 12, 10], k=600
    )
    docs = [
        (doc_id, generate_random_text(rng, rng.randint(1, 30)), source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *docs,
        (600, None, "a"),
        (601, " \t", "blank"),
        (None, "no id", "b"),
        docs[0],
        (602, "x " * 3_000, "Hot"),
    ]


def test_sources_approximate_redistributed_targets(spark, like_a_cluster, rows):
    report = collect_rows(
        Mixture(
            with_conflicting_columns(documents(spark, rows, SOURCE_DOCUMENT_SCHEMA))
        ).report()
    )
    expected_doc_sizes = Counter(
        (doc_id, len(split_on_whitespace(text))) for doc_id, text, _ in rows
    )
    assert Counter((row["doc_id"], row["size"]) for row in report) == expected_doc_sizes
    by_source = group_rows(report, "source")
    sizes = {
        name: sum(row["size"] for row in group) for name, group in by_source.items()
    }
    weights = dict(
        zip(["Hot", "a", "b", "blank", "tiny", "é", None], itertools.cycle([1, 2, 3]))
    )
    targets = compute_capped_targets(sizes, weights)
    assert targets["tiny"] == 3 * sizes["tiny"] and targets["Hot"] < sizes["Hot"]
    for name, group in by_source.items():
        assert all(
            (row["source_size"], row["target"])
            == pytest.approx((sizes[name], targets[name]))
            for row in group
        )
        repeats = {row["taken"] / row["size"] for row in group if row["size"]}
        assert (
            repeats <= {0, 1, 2, 3}
            and max(repeats, default=0) - min(repeats, default=0) <= 1
        )
    assert 0 <= sum(sizes.values()) - sum(row["taken"] for row in report) < 3_000


def test_every_mixture_prefix_preserves_source_proportions(spark, rows):
    docs = documents(spark, rows[:-1], SOURCE_DOCUMENT_SCHEMA)
    weights = documents(
        spark,
        [("Hot", 1.0), ("b", 2.0), (None, 1.0), ("absent", 5.0)],
        "name string, weight double",
    )
    mixture = Mixture(docs, weights, budget_share=0.5)
    tokens_by_source, position = Counter(), 0
    for row in sorted(
        collect_rows(mixture.documents(with_position=True)),
        key=lambda row: row["position"],
    ):
        assert (
            row["position"] == position
            and (row["doc_id"], row["text"], row["source"]) in rows
        )
        tokens_by_source[row["source"]] += len(split_on_whitespace(row["text"]))
        position = tokens_by_source.total()
        for name, share in (("Hot", 0.25), ("b", 0.5), (None, 0.25)):
            assert abs(tokens_by_source[name] - share * position) < 45
    assert (
        tokens_by_source.keys() == {"Hot", "b", None}
        and 0 <= mixture.budget - position < 30
    )


def test_job_meets_targets_and_is_independent_of_partitioning(
    spark, data_dir, settings
):
    report = collect_rows(source_mixture(spark, data_dir))
    assert len(report) == len(read_table_rows(data_dir, "documents"))
    for group in group_rows(report, "source").values():
        assert abs(sum(row["taken"] for row in group) - group[0]["target"]) <= max(
            row["size"] for row in group
        )
    settings({"spark.sql.shuffle.partitions": "3"})
    assert_same_rows(source_mixture(spark, data_dir), report)


@pytest.mark.parametrize(
    "rows, drawn", [([], 0), ([(1, None, None)], 0), ([(1, "a b", "x")] * 2, 2)]
)
def test_handles_empty_and_minimal_corpora(spark, rows, drawn):
    assert (
        Mixture(documents(spark, rows, SOURCE_DOCUMENT_SCHEMA)).documents().collect()
        == rows[:drawn]
    )
