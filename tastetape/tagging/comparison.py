"""Comparison of the HMM and feature-based taggers on the test set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.plans.parallel import map_concurrently, spread
from tastetape.plans.workspace import materialize
from tastetape.registry import job
from tastetape.sources.tables import read_table
from tastetape.tagging.feature_tagger import FeatureTagger
from tastetape.tagging.hidden_markov import HiddenMarkovModel
from tastetape.tagging.markup import bio_to_label, build_token_table
from tastetape.tagging.scoring import score_labels


def _tag_with_hmm(training: DataFrame, tokens: DataFrame) -> DataFrame:
    tagged = HiddenMarkovModel.fit(spread(training)).tag(tokens)
    return tagged.select(
        "passage_id", F.posexplode("predicted").alias("token_no", "predicted")
    )


def _tag_with_features(training: DataFrame, tokens: DataFrame) -> DataFrame:
    tagged = FeatureTagger.fit(build_token_table(training)).tag(tokens)
    return tagged.select(
        "passage_id", "token_no", bio_to_label("predicted_tag").alias("predicted")
    )


TAGGERS = {"hmm": _tag_with_hmm, "features": _tag_with_features}


@job
def tagger_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both taggers and compare their per-label F1, macro F1 and passage-level accuracy."""
    passages = read_table(spark, data_dir, "tagged_passages").drop("second_markup")
    labels = materialize(build_token_table(passages).select("label").distinct())
    test_tokens = build_token_table(passages.filter("is_test"))

    def evaluate_tagger(name: str) -> DataFrame:
        predictions = TAGGERS[name](
            passages.filter(~F.col("is_test")), test_tokens.drop("label", "bio")
        )
        joined = materialize(
            test_tokens.join(predictions, ["passage_id", "token_no"]).drop(
                "token", "bio"
            )
        )
        return score_labels(joined, labels).select(F.lit(name).alias("tagger"), "*")

    return DataFrame.union(*map_concurrently(spark, evaluate_tagger, TAGGERS))
