"""A maximum entropy Markov model (MEMM) tagger.

Logistic regression predicts each tag from the token, its shape, its neighbours and the previous tag. Features are
hashed, so the model's size does not depend on the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.functions.aggregates import collect_in_order
from tastetape.functions.batches import (
    as_lists,
    flatten_lists,
    list_lengths,
    slice_batches,
)
from tastetape.learning.linear import fit_logistic
from tastetape.plans.bounds import (
    collect_class_sizes,
    nested_literal,
    create_local_dataframe,
)
from tastetape.plans.parallel import run_concurrently
from tastetape.plans.workspace import materialize, resolve_output_folder, store_table
from tastetape.registry import job
from tastetape.sources.tables import read_table
from tastetape.tagging.decoding import viterbi_decode
from tastetape.tagging.features import (
    AFFIX_LENGTH,
    BEFORE_START,
    value_at_offset,
    word_shape,
)
from tastetape.tagging.markup import spans, build_token_table

HASHED_FEATURES = 2**14
_PREVIOUS_TAG_PREFIX = "previous tag="
_PASSAGES_PER_BATCH = 1_024


def _with_observation_features(tokens: DataFrame) -> DataFrame:
    """Add a ``cues`` column with each token's tag-independent features as ``name=value`` strings."""
    word, shape = F.col("word"), F.col("shape")
    feature_columns = {
        "word": word,
        "shape": shape,
        "prefix": F.left(word, F.lit(AFFIX_LENGTH)),
        "suffix": F.right(word, F.lit(AFFIX_LENGTH)),
        **{
            f"word{offset:+}": value_at_offset(word, offset)
            for offset in (-2, -1, 1, 2)
        },
        **{f"shape{offset:+}": value_at_offset(shape, offset) for offset in (-1, 1)},
    }
    named_features = F.array(
        *[F.concat(F.lit(f"{name}="), value) for name, value in feature_columns.items()]
    )
    enriched = tokens.withColumns(
        {"word": F.lower("token"), "shape": word_shape("token")}
    )
    return enriched.select(*tokens.columns, named_features.alias("cues"))


def _build_hasher(features: int) -> HashingTF:
    return HashingTF(inputCol="cues", outputCol="features", numFeatures=features)


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    shifted = scores - scores.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


class _Weights(NamedTuple):
    """Weights sent to executors. ``previous_tags`` holds the feature index of each tag, then of the start marker."""

    features: np.ndarray
    intercepts: np.ndarray
    previous_tags: list[int]

    def best_tags(
        self, tokens: pa.StructArray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's tag index and probability, given sparse feature vectors and passage lengths."""
        sizes = list_lengths(tokens.field("indices"))
        terms = (
            self.features[flatten_lists(tokens.field("indices"))]
            * flatten_lists(tokens.field("values"))[:, None]
        )
        token_logits = np.add.reduceat(terms, sizes.cumsum() - sizes) + self.intercepts
        transitions = self.features[self.previous_tags]
        states, _ = viterbi_decode(
            lengths,
            opening=lambda idx: _log_softmax(token_logits[idx] + transitions[-1]),
            step=lambda idx: _log_softmax(token_logits[idx, None] + transitions[:-1]),
        )
        previous_states = np.roll(states, 1)
        previous_states[lengths.cumsum() - lengths] = -1
        return states, np.exp(
            _log_softmax(token_logits + transitions[previous_states])[
                np.arange(len(states)), states
            ]
        )


@dataclass(frozen=True)
class FeatureTagger:
    """A trained classifier and its tags, ordered by class index."""

    tags: list[str]
    classifier: LogisticRegressionModel

    @classmethod
    def fit(cls, tokens: DataFrame, features: int = HASHED_FEATURES) -> Self:
        """Train on a token table with the true tags in ``bio``."""
        previous_tag = F.concat(F.lit(_PREVIOUS_TAG_PREFIX), value_at_offset("bio", -1))
        featurized = _with_observation_features(tokens).withColumn(
            "cues", F.array_append("cues", previous_tag)
        )
        examples = materialize(
            _build_hasher(features).transform(featurized).select("bio", "features")
        )
        tags = list(collect_class_sizes(examples, "bio"))
        label = (
            F.array_position(nested_literal(tags, "array<string>"), F.col("bio")) - 1
        )
        return cls(
            tags,
            fit_logistic(
                examples.withColumn("label", label),
                max_iterations=30,
                family="multinomial",
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        tags = [tag for _, tag in sorted(spark.read.parquet(f"{path}/tags").collect())]
        return cls(tags, LogisticRegressionModel.load(f"{path}/classifier"))

    def save(self, spark: SparkSession, path: str) -> None:
        self.classifier.write().session(spark).overwrite().save(f"{path}/classifier")
        store_table(
            create_local_dataframe(
                spark, enumerate(self.tags), "label int, tag string"
            ),
            f"{path}/tags",
        )

    def tag(self, tokens: DataFrame) -> DataFrame:
        """Add the Viterbi-decoded ``predicted_tag`` and its probability given the previous tag as ``confidence``."""
        hasher = _build_hasher(self.classifier.numFeatures)
        tags = np.array(self.tags, object)
        weights = _Weights(
            features=self.classifier.coefficientMatrix.toArray().T,
            intercepts=self.classifier.interceptVector.toArray(),
            previous_tags=[
                hasher.indexOf(_PREVIOUS_TAG_PREFIX + tag)
                for tag in (*self.tags, BEFORE_START)
            ],
        )

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, _PASSAGES_PER_BATCH):
                lengths = list_lengths(batch["features"])
                states, probs = weights.best_tags(batch["features"].flatten(), lengths)
                columns = [
                    batch["row"],
                    as_lists(tags[states], lengths),
                    as_lists(probs, lengths),
                ]
                yield pa.record_batch(
                    columns, names=["row", "predicted_tag", "confidence"]
                )

        entry = F.struct(
            F.struct(*tokens.columns).alias("row"),
            F.unwrap_udt("features").alias("features"),
        )
        passages = (
            hasher.transform(_with_observation_features(tokens))
            .groupBy("passage_id")
            .agg(collect_in_order(entry, "token_no").alias("entries"))
            .select("entries.row", "entries.features")
        )
        row_type = passages.schema["row"].dataType.simpleString()
        decoded = passages.mapInArrow(
            decode,
            f"row {row_type}, predicted_tag array<string>, confidence array<double>",
        )
        return decoded.select(F.inline(F.arrays_zip(*decoded.columns))).select(
            "row.*", "predicted_tag", "confidence"
        )


@job
def feature_tagger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Train and save a tagger on token shape and context, and tag the test passages.

    Spans whose lowest tag confidence is at least ``min_confidence`` are written to ``spans``, alongside ``model``.
    """
    folder = resolve_output_folder(spark, output_dir, "feature-tagger")
    passages = read_table(spark, data_dir, "tagged_passages")
    tagger = FeatureTagger.fit(build_token_table(passages.filter(~F.col("is_test"))))

    def tag_and_write_spans() -> DataFrame:
        test_tokens = (
            build_token_table(passages.filter("is_test"))
            .drop("label")
            .withColumnRenamed("bio", "true_tag")
        )
        tagged = materialize(tagger.tag(test_tokens))
        span_confidence = F.min("confidence").alias("confidence")
        predicted_spans = spans(
            tagged.withColumnRenamed("predicted_tag", "bio"),
            ["passage_id"],
            span_confidence,
        )
        store_table(
            predicted_spans.filter(F.col("confidence") >= min_confidence),
            f"{folder}/spans",
        )
        return tagged

    return run_concurrently(
        spark, tag_and_write_spans, lambda: tagger.save(spark, f"{folder}/model")
    )[0]


@job
def tag_passages(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Tag every passage with a model saved by ``feature_tagger``. Existing tags are ignored."""
    tokens = build_token_table(read_table(spark, data_dir, "tagged_passages")).drop(
        "label", "bio"
    )
    return FeatureTagger.load(spark, f"{model_dir}/model").tag(tokens)
