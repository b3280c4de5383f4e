"""A maximum entropy text classifier, saved as a self-contained directory with everything needed for inference."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.learning.linear import fit_logistic
from tastetape.learning.softmax import SoftmaxWeights
from tastetape.operators.lexicon import Lexicon
from tastetape.operators.vocabulary import Corpus, Vocabulary
from tastetape.plans.bounds import (
    collect_class_sizes,
    nested_literal,
    require_model_fits,
    create_local_dataframe,
)
from tastetape.plans.parallel import run_concurrently
from tastetape.plans.workspace import (
    materialize,
    resolve_output_table_path,
    store_table,
)
from tastetape.registry import job
from tastetape.sources.filesystem import Folder

MAX_GRADIENT_SIZE_CONF_KEY = "spark.tastetape.maxGradientNumbers"
DEFAULT_MAX_GRADIENT_SIZE = 2**16


@dataclass(frozen=True)
class TextClassifier:
    """A fitted text classifier: stopwords, vocabulary, sorted labels and model weights."""

    lexicon: Lexicon
    vocabulary: Vocabulary
    labels: list[str]
    model: SoftmaxWeights

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        label: str,
        lexicon: Lexicon,
        prior_variance: float = 1.0,
        l1_ratio: float = 0.0,
    ) -> Self:
        """Fit a classifier for the ``label`` column on the word counts of materialized documents.

        The ``words`` column must have been tokenized by ``lexicon``. Models with more weights than
        ``spark.tastetape.maxGradientNumbers`` keep them on the executors during training, unless a nonzero
        ``l1_ratio`` requests sparse weights.
        """
        spark = documents.sparkSession
        corpus, labels = run_concurrently(
            spark,
            lambda: Corpus.of(documents.select(label, "words")),
            lambda: list(collect_class_sizes(documents, label)),
        )
        label_index = (
            F.array_position(nested_literal(labels, "array<string>"), F.col(label)) - 1
        )
        examples = corpus.vectors.withColumn("label", label_index)
        num_features = corpus.vocabulary.features
        require_model_fits(
            spark, num_features * len(labels), "a weight for every word and label"
        )
        if l1_ratio or num_features * len(labels) <= int(
            spark.conf.get(MAX_GRADIENT_SIZE_CONF_KEY, str(DEFAULT_MAX_GRADIENT_SIZE))
        ):
            model = SoftmaxWeights.of(
                spark,
                fit_logistic(examples, prior_variance, l1_ratio, family="multinomial"),
            )
        else:
            model = SoftmaxWeights.fit(
                examples, num_features, len(labels), prior_variance
            )
        return cls(lexicon, corpus.vocabulary, labels, model)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved classifier. Also supports the legacy format, which stores the weights as a Spark ML model."""
        if Folder(spark, f"{path}/weights").exists():
            model = SoftmaxWeights.load(spark, f"{path}/weights")
        else:
            model = SoftmaxWeights.of(
                spark,
                LogisticRegressionModel.read().session(spark).load(f"{path}/model"),
            )
        return cls(
            Lexicon(spark.read.parquet(f"{path}/stopwords")),
            Vocabulary.load(spark, f"{path}/vocabulary"),
            [
                label
                for _, label in sorted(spark.read.parquet(f"{path}/labels").collect())
            ],
            model,
        )

    def save(self, path: str) -> None:
        spark = self.vocabulary.table.sparkSession
        run_concurrently(
            spark,
            lambda: self.lexicon.save_stopwords(f"{path}/stopwords"),
            lambda: self.vocabulary.save(f"{path}/vocabulary"),
            lambda: store_table(
                create_local_dataframe(
                    spark, enumerate(self.labels), "place int, label string"
                ),
                f"{path}/labels",
            ),
            lambda: self.model.save(f"{path}/weights"),
        )

    def with_probabilities(self, documents: DataFrame) -> DataFrame:
        """Replace ``words`` with ``probabilities``, one per label. Out-of-vocabulary words are ignored."""
        probabilities = self.model.probabilities("features").alias("probabilities")
        return self.vocabulary.vectorise(documents).select(
            *documents.drop("words").columns, probabilities
        )


def _read_instances(spark: SparkSession, path: str, whole_files: bool) -> DataFrame:
    if whole_files:
        files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
        return files.select(
            F.col("_metadata.file_path").alias("instance_name"),
            F.col("value").alias("text"),
        )
    parts = F.split("value", " ", 2)
    lines = spark.read.text(path).filter(F.col("value") != "")
    return lines.select(parts[0].alias("instance_name"), F.get(parts, 1).alias("text"))


@job
def label_text_files(
    spark: SparkSession,
    model_dir: str,
    path: str,
    output_dir: str | None = None,
    whole_files: bool = False,
) -> DataFrame:
    """Predict the probability of each label for new text, using a classifier saved by ``maxent_sections``.

    Each line under ``path`` is a name and a text separated by a space; with ``whole_files``, each file is one document.
    The ``labelled`` text output has one tab-separated line per instance: its name, then each label and its probability.
    """
    classifier = TextClassifier.load(spark, model_dir)
    documents = classifier.lexicon.with_words(
        _read_instances(spark, path, whole_files), "text"
    )
    scored = materialize(classifier.with_probabilities(documents))
    labels = nested_literal(classifier.labels, "array<string>")
    fields = F.zip_with(
        labels,
        "probabilities",
        lambda label, probability: F.concat_ws("\t", label, probability),
    )
    lines = scored.select(F.concat_ws("\t", "instance_name", fields))
    lines.write.mode("overwrite").text(
        resolve_output_table_path(spark, output_dir, "labelled")
    )

    def build_sort_key(probability: Column, label: Column) -> Column:
        return F.struct((-probability).alias("less"), label.alias("name"))

    sort_keys = F.zip_with("probabilities", labels, build_sort_key)
    ranked = scored.select(
        "instance_name", F.posexplode(F.sort_array(sort_keys)).alias("place", "entry")
    )
    return ranked.select(
        "instance_name",
        F.col("entry.name").alias("label"),
        F.abs("entry.less").alias("probability"),
        (F.col("place") + 1).alias("label_rank"),
    )
