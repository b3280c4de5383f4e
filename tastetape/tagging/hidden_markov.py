"""A hidden Markov model (HMM) tagger. Emissions stay distributed; only the transition matrix is sent to tasks."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.functions.aggregates import class_counts, collect_in_order
from tastetape.functions.batches import as_lists, flatten_lists, list_lengths
from tastetape.operators.skew import join_word_table
from tastetape.plans.bounds import (
    collect_class_sizes,
    nested_literal,
    create_local_dataframe,
)
from tastetape.plans.parallel import spread, run_concurrently
from tastetape.plans.workspace import materialize, resolve_output_folder, store_tables
from tastetape.registry import job
from tastetape.sources.tables import read_table
from tastetape.tagging.decoding import viterbi_decode
from tastetape.tagging.markup import (
    bio_to_label,
    parse_tagged_tokens,
    build_token_table,
)

_TAGGED_SCHEMA = "passage_id bigint, token_count int, log_probability double, predicted array<string>"


def _event_counts(passages: DataFrame) -> DataFrame:
    """Count occurrences by ``token``, ``label`` and previous label (``source``, null at the start of a passage)."""
    tokens = passages.select(parse_tagged_tokens("markup").alias("tokens"))
    tokens = tokens.select(
        "tokens", F.posexplode_outer("tokens").alias("place", "tagged")
    ).dropna(subset="place")
    source = bio_to_label(F.get("tokens", F.col("place") - 1)["bio"])
    return tokens.groupBy(
        source.alias("source"),
        bio_to_label("tagged.bio").alias("label"),
        "tagged.token",
    ).count()


@dataclass(frozen=True)
class HiddenMarkovModel:
    """A Laplace-smoothed HMM. ``emissions`` has an array per ``token``; ``unseen`` covers out-of-vocabulary tokens."""

    labels: list[str]
    initial: np.ndarray
    transitions: np.ndarray
    emissions: DataFrame
    unseen: list[float]

    @classmethod
    def fit(cls, passages: DataFrame) -> Self:
        """Estimate the probabilities from the label and token counts in the passages' ``markup``."""
        events = materialize(_event_counts(passages))
        label_counts = collect_class_sizes(events, "label", weight="count")
        labels = list(label_counts)
        vocab_size, transition_counts = run_concurrently(
            passages.sparkSession,
            events.select("token").distinct().count,
            events.groupBy("source", "label").sum("count").collect,
        )

        # The last row holds the initial state distribution.
        transitions = np.ones((len(labels) + 1, len(labels)))
        for source, label, count in transition_counts:
            transitions[
                -1 if source is None else labels.index(source), labels.index(label)
            ] += count
        transitions /= np.maximum(transitions.sum(axis=1, keepdims=True), 1)

        unseen = [1 / (total + vocab_size) for total in label_counts.values()]
        counts = events.groupBy("token").agg(
            class_counts("label", labels, F.col("count")).alias("counts")
        )
        probs = F.zip_with(
            "counts",
            nested_literal(unseen, "array<double>"),
            lambda count, scale: (count + 1) * scale,
        )
        emissions = materialize(counts.select("token", probs.alias("probabilities")))
        return cls(labels, transitions[-1], transitions[:-1], emissions, unseen)

    def save(self, path: str) -> None:
        """Write the ``initial``, ``transitions`` and ``emissions`` tables. A null token represents unseen tokens."""
        spark = self.emissions.sparkSession
        transition_rows = [
            (self.labels[source], self.labels[target], prob)
            for (source, target), prob in np.ndenumerate(self.transitions)
        ]
        unseen_row = create_local_dataframe(
            spark, [(None, self.unseen)], "token string, probabilities array<double>"
        )
        emissions = self.emissions.union(unseen_row)
        label_probs = F.arrays_zip(
            nested_literal(self.labels, "array<string>"), "probabilities"
        )
        tables = {
            "initial": create_local_dataframe(
                spark,
                zip(self.labels, self.initial),
                "label string, probability double",
            ),
            "transitions": create_local_dataframe(
                spark,
                transition_rows,
                "source string, target string, probability double",
            ),
            "emissions": emissions.select("token", F.inline(label_probs)).toDF(
                "token", "label", "probability"
            ),
        }
        store_tables(tables, path)

    def tag(self, tokens: DataFrame) -> DataFrame:
        """Return the most likely label sequence and its joint log probability for each passage in a token table."""
        if not self.labels:
            return create_local_dataframe(tokens.sparkSession, [], _TAGGED_SCHEMA)
        labels = np.array(self.labels, object)
        initial = np.log(self.initial)
        transitions = np.log(self.transitions)
        emission_probs = F.coalesce(
            "probabilities", nested_literal(self.unseen, "array<double>")
        )
        joined = join_word_table(
            tokens, self.emissions, len(labels), "left", keys=["token"]
        )
        passages = joined.groupBy("passage_id").agg(
            collect_in_order(emission_probs, "token_no").alias("chances")
        )

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lengths, emissions = list_lengths(batch["chances"]), np.log(
                    flatten_lists(batch["chances"])
                )
                emissions = emissions.reshape(-1, len(labels))
                states, scores = viterbi_decode(
                    lengths,
                    lambda idx: initial + emissions[idx],
                    lambda idx: transitions + emissions[idx, None],
                )
                columns = [
                    batch["passage_id"],
                    lengths.astype(np.int32),
                    scores,
                    as_lists(labels[states], lengths),
                ]
                yield pa.record_batch(
                    columns,
                    names=["passage_id", "token_count", "log_probability", "predicted"],
                )

        return passages.mapInArrow(decode, _TAGGED_SCHEMA)


@job
def hmm_tagger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a hidden Markov model on the training passages, and label the test passages with it."""
    passages = read_table(spark, data_dir, "tagged_passages").drop("second_markup")
    model = HiddenMarkovModel.fit(spread(passages.filter(~F.col("is_test"))))
    model.save(resolve_output_folder(spark, output_dir, "hidden-markov"))
    return model.tag(build_token_table(passages.filter("is_test")).drop("label", "bio"))
