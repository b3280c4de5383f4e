"""Word embeddings trained on a text corpus, and document embeddings derived from them."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.functions import draws, vectors
from tastetape.functions.aggregates import vector_sum
from tastetape.functions.batches import flatten_lists, list_lengths, matrix_to_lists
from tastetape.learning.least_squares import gram_matrix
from tastetape.operators.lexicon import explode_words
from tastetape.operators.skew import join_word_table, split_word_table
from tastetape.operators.vocabulary import smoothed_idf, compute_word_statistics
from tastetape.plans.bounds import nested_literal, require_model_fits
from tastetape.plans.fitting import choose_task_count
from tastetape.plans.workspace import materialize, release


def _sum_word_terms(lookup_df: DataFrame, width: int) -> Column:
    """Sum the ``terms`` vectors of each row's ``words``. ``lookup_df`` must be small enough to broadcast."""
    table = lookup_df.toArrow()
    terms_by_dim = np.vstack(
        [flatten_lists(table["terms"]).reshape(-1, width), np.zeros(width)]
    ).T.copy()
    broadcast_lookup = lookup_df.sparkSession.sparkContext.broadcast(
        (table["word"].combine_chunks(), terms_by_dim)
    )

    @F.arrow_udf("array<double>")
    def sum_terms(word_lists: pa.Array) -> pa.Array:
        (vocabulary, term_matrix), lengths = broadcast_lookup.value, list_lengths(
            word_lists
        )
        word_indices = (
            pc.index_in(pc.list_flatten(word_lists), vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()
            .astype(np.intp)
        )
        sums = np.zeros((width, len(word_lists)))
        nonempty_rows = np.flatnonzero(lengths)
        starts = (lengths.cumsum() - lengths)[nonempty_rows]
        for dim_sums, dim_terms in zip(sums, term_matrix):
            dim_sums[nonempty_rows] = np.add.reduceat(dim_terms[word_indices], starts)
        return matrix_to_lists(sums.T)

    return sum_terms("words")


@dataclass(frozen=True)
class WordVectors:
    """An embedding table of ``word``, ``vector`` and the per-occurrence ``weight`` used in a document's mean."""

    table: DataFrame
    dimensions: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        table = spark.read.parquet(path)
        first_row = table.first()
        return cls(table, len(first_row["vector"]) if first_row else 1)

    def save(self, path: str) -> None:
        self.table.write.mode("overwrite").parquet(path)

    def embed(self, documents: DataFrame) -> DataFrame:
        """Replace ``words`` with the ``word_count`` and weighted mean ``vector`` of the in-vocabulary words.

        Rows are grouped into documents by all other columns; documents with no in-vocabulary words are dropped.
        Vectors are pre-aggregated within each row, and only the rare words of a large table require a join.
        """
        keys = [name for name in documents.columns if name != "words"]
        width = self.dimensions + 2
        weight = F.col("weight").cast("double")
        terms = F.concat(
            F.array(F.lit(1.0), weight),
            F.transform("vector", lambda value: value * weight),
        )
        word_terms = self.table.select("word", terms.alias("terms"))
        common_words, rare_tokens = split_word_table(
            explode_words(documents), word_terms, self.dimensions
        )
        partial_sums = documents.select(
            *keys, _sum_word_terms(common_words, width).alias("terms")
        )
        partial_sums = (
            partial_sums
            if rare_tokens is None
            else partial_sums.union(rare_tokens.select(*partial_sums.columns))
        )
        sums = (
            partial_sums.groupBy(*keys)
            .agg(vector_sum("terms", width).alias("terms"))
            .filter(F.col("terms")[0] > 0)
        )
        mean = vectors.divide(F.slice("terms", 3, self.dimensions), F.col("terms")[1])
        return sums.select(
            *keys,
            F.col("terms")[0].cast("bigint").alias("word_count"),
            mean.alias("vector"),
        )


def fit_skip_gram_vectors(
    sentences: DataFrame,
    dimensions: int,
    min_count: int,
    window_size: int = 5,
    seed: int = 123,
) -> WordVectors:
    """Fit skip-gram Word2Vec embeddings for the ``words`` that occur at least ``min_count`` times.

    Every task holds all vectors during training, so the model size is checked first.
    """
    counts = explode_words(sentences.select("words")).groupBy("word").count()
    vocabulary = materialize(counts.filter(F.col("count") >= min_count)).withColumn(
        "weight", F.lit(1.0)
    )
    vocab_size, num_tokens = vocabulary.agg(F.count("*"), F.sum("count")).first()
    if vocab_size == 0:
        return WordVectors(
            vocabulary.select(
                "word", F.array().cast("array<double>").alias("vector"), "weight"
            ),
            1,
        )
    require_model_fits(
        sentences.sparkSession, vocab_size * dimensions, "a vector for every word"
    )
    num_tasks = choose_task_count(
        sentences.sparkSession, num_tokens, least=125_000, most=50_000_000
    )
    word2vec = Word2Vec(
        vectorSize=dimensions,
        minCount=min_count,
        windowSize=window_size,
        numPartitions=num_tasks,
        seed=seed,
    )
    embeddings = vocabulary.join(
        word2vec.setInputCol("words").fit(sentences.select("words")).getVectors(),
        "word",
    )
    return WordVectors(
        embeddings.select("word", vector_to_array("vector").alias("vector"), "weight"),
        dimensions,
    )


def _orthonormalise(embeddings: DataFrame, dimensions: int) -> WordVectors:
    """Orthonormalise the columns of a materialized embedding matrix. Components with negligible eigenvalues are zeroed."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        gram_matrix(embeddings, "vector", dimensions)
    )
    norms = np.sqrt(
        np.where(eigenvalues > 1e-12 * eigenvalues.max(), eigenvalues, np.inf)
    )
    basis = nested_literal((eigenvectors / norms).T.tolist(), "array<array<double>>")
    projected = F.transform(basis, lambda axis: vectors.dot(axis, "vector"))
    return WordVectors(embeddings.withColumn("vector", projected), dimensions)


def fit_lsa_vectors(
    documents: DataFrame,
    key: str,
    dimensions: int,
    min_count: int,
    passes: int = 4,
    seed: int = 123,
) -> WordVectors:
    """Fit latent semantic vectors (Deerwester et al., 1990) for the ``words`` that occur at least ``min_count`` times.

    The vectors span the dominant subspace of the materialized documents' TF-IDF matrix and are computed by subspace
    iteration: each document gets the mean of its word vectors, then each word gets the sum of its document vectors.
    Words and documents both stay in DataFrames, so neither is limited in number.
    """
    vocabulary = compute_word_statistics(documents).filter(
        F.col("term_count") >= min_count
    )
    initial_vector = F.transform(
        F.lit(list(range(dimensions))),
        lambda dim: draws.uniform(f"{seed} start", "word", dim) - 0.5,
    )
    idf = 1 + smoothed_idf(documents.count())
    model = WordVectors(
        materialize(
            vocabulary.select(
                "word", initial_vector.alias("vector"), idf.alias("weight")
            )
        ),
        dimensions,
    )
    weights = model.table.drop("vector")
    to_release = []
    for _ in range(passes):
        tokens = explode_words(
            documents.join(model.embed(documents.select(key, "words")), key)
        )
        tokens = join_word_table(tokens, weights, width=1)
        sums = tokens.groupBy("word", "weight").agg(
            vector_sum("vector", dimensions, "weight").alias("vector")
        )
        sums = materialize(sums)
        release(*to_release)
        model = _orthonormalise(sums, dimensions)
        to_release = [sums]
    return model
