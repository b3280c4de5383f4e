"""Multinomial logistic regression that keeps its weights on the executors during training.

Spark ML sends the full gradient to the driver at every step. Here, words are partitioned into shards and documents
into blocks. Each step joins every block to the weights of the words it contains and aggregates the gradients by shard.
The driver collects only the loss and the dot products needed for the next step (vector-free L-BFGS, Chen et al., 2014).

Large fits hit the iteration limit before converging, so the weights depend on the optimisation path. Initialisation,
feature standardisation, step lengths and stopping criteria therefore match those of ``fit_logistic``.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, TaskContext
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.functions.batches import (
    as_matrix,
    flatten_lists,
    list_lengths,
    matrix_to_lists,
)
from tastetape.functions.blocks import pack, regrouped, unpack
from tastetape.functions.vectors import sparse_entries
from tastetape.plans.bounds import collect_class_sizes
from tastetape.plans.fitting import choose_task_count
from tastetape.plans.workspace import resolve_shared_folder

ENTRIES_PER_BLOCK = 2**23
VALUES_PER_SHARD = 2**17
_ENTRIES_PER_BATCH = 2**16
_LBFGS_HISTORY_SIZE = 10
_CONVERGENCE_WINDOW = 20
_CHECKPOINT_INTERVAL = 15
_MAX_LINE_SEARCH_TRIALS = 20


def _log_probabilities(
    weights: np.ndarray, lengths: np.ndarray, indices: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Compute (label, document) log probabilities from (label, word) ``weights`` whose last column is the intercept."""
    scores = np.zeros((len(weights), len(lengths)))
    non_empty = lengths > 0
    offsets = (lengths.cumsum() - lengths)[non_empty]
    for label, label_weights in enumerate(weights):
        scores[label, non_empty] = np.add.reduceat(
            label_weights[indices] * counts, offsets
        )
    scores += weights[:, -1:]
    scores -= scores.max(axis=0)
    return scores - np.log(np.exp(scores).sum(axis=0))


class _DocumentBlock(NamedTuple):
    """Documents batched as ``parts`` of (labels, lengths, ``word_ids`` indices, counts). The intercept's id is last."""

    word_ids: np.ndarray
    parts: list[tuple[np.ndarray, ...]]

    @classmethod
    def of(cls, payloads: Iterable[bytes], words: int) -> Self:
        batches = [
            unpack(pa.scalar(payload)) for payload in sorted(map(bytes, payloads))
        ]
        seen = np.arange(words + 1) == words
        for batch in batches:
            seen[flatten_lists(batch["word_ids"])] = True
        local_indices = (seen.cumsum() - 1).astype(np.min_scalar_type(seen.sum()))
        parts = []
        for labels, word_ids, counts in (batch.columns for batch in batches):
            flat_counts = flatten_lists(counts)
            downcast_counts = flat_counts.astype(
                np.min_scalar_type(int(flat_counts.max(initial=0)))
            )
            parts.append(
                (
                    labels.to_numpy(),
                    list_lengths(counts),
                    local_indices[flatten_lists(word_ids)],
                    downcast_counts,
                )
            )
        return cls(np.flatnonzero(seen), parts)

    def moments(self) -> np.ndarray:
        """Return the sum and the sum of squares of each word's counts."""
        sums = np.zeros((2, len(self.word_ids)))
        for _, _, indices, counts in self.parts:
            for power, power_sums in enumerate(sums, 1):
                np.add.at(power_sums, indices, counts.astype(np.float64) ** power)
        return sums

    def loss_and_gradient(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = 0.0, np.zeros_like(weights)
        for labels, lengths, indices, counts in self.parts:
            indices = indices.astype(np.intp)
            counts = counts.astype(np.float64)
            target_index = (labels, np.arange(len(labels)))
            log_probs = _log_probabilities(weights, lengths, indices, counts)
            errors = np.exp(log_probs)
            errors[target_index] -= 1
            loss -= log_probs[target_index].sum()
            gradient[:, -1] += errors.sum(axis=1)
            for label_gradient, label_errors in zip(gradient, errors):
                np.add.at(
                    label_gradient, indices, np.repeat(label_errors, lengths) * counts
                )
        return loss, gradient


class _WeightShard(NamedTuple):
    """One partition of the weights, equal to ``point * scale``. ``wants`` maps each block to the indices it needs.

    The weights apply to counts centred on their ``mean`` over all ``documents``. Centring shifts every document's
    scores equally, so the counts can stay sparse. The rows of ``basis`` are the L-BFGS history of alternating steps
    and gradient differences, oldest first, followed by the current gradient.
    """

    word_ids: np.ndarray
    wants: dict[int, np.ndarray]
    documents: int
    penalty: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    point: np.ndarray
    basis: np.ndarray
    loss: float = 0.0

    def step(self, mix: np.ndarray) -> np.ndarray:
        return (mix @ self.basis).reshape(self.point.shape)

    def weights_and_shift(
        self, step: np.ndarray | float = 0.0
    ) -> tuple[np.ndarray, np.ndarray]:
        weights = (self.point + step) * self.scale
        return weights, weights @ self.mean

    def offers(
        self, mix: np.ndarray
    ) -> Iterator[tuple[int, tuple[int, np.ndarray, np.ndarray]]]:
        weights, shift = self.weights_and_shift(self.step(mix))
        return (
            (block_id, (int(self.word_ids[0]), weights[:, indices], shift))
            for block_id, indices in self.wants.items()
        )

    def moved(
        self,
        mix: np.ndarray,
        gradient_messages: Iterable[tuple[int, float, np.ndarray, np.ndarray]],
    ) -> Self:
        step = self.step(mix)
        weights = (self.point + step) * self.scale
        gradient = weights * self.penalty
        errors = np.zeros(len(weights))
        loss = (gradient * weights).sum() / 2
        for block_id, block_loss, block_gradient, block_errors in gradient_messages:
            gradient[:, self.wants[block_id]] += block_gradient
            loss += block_loss
            errors += block_errors
        gradient = (
            (gradient - np.outer(errors, self.mean)) * self.scale
        ).ravel() / self.documents
        history = (
            [*self.basis[:-1], step.ravel(), gradient - self.basis[-1]]
            if len(mix)
            else []
        )
        basis = np.stack([*history[-2 * _LBFGS_HISTORY_SIZE :], gradient])
        return self._replace(
            point=self.point + step, basis=basis, loss=loss / self.documents
        )


class _OptimizerState(NamedTuple):
    """The persisted weight ``shards``, their mean ``loss`` and the pairwise dot ``products`` of the basis vectors."""

    shards: RDD
    loss: float
    products: np.ndarray


class _LineSearchPoint(NamedTuple):
    """The ``loss`` and its directional derivative (``slope``) at a given step ``length``."""

    length: float
    loss: float
    slope: float


def _blocks(train_df: DataFrame, words: int) -> RDD:
    entries = train_df.select(F.col("label").cast("int"), *sparse_entries("features"))
    num_entries = entries.agg(F.sum(F.size("counts") + 1)).first()[0]
    num_blocks = choose_task_count(
        train_df.sparkSession,
        num_entries,
        least=_ENTRIES_PER_BATCH,
        most=ENTRIES_PER_BLOCK,
    )

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = regrouped(
            batches, lambda batch: list_lengths(batch["counts"]) + 1, _ENTRIES_PER_BATCH
        )
        for index, part in enumerate(parts, TaskContext.get().partitionId()):
            yield pa.record_batch({"block": [index % num_blocks], "part": pack(part)})

    parts_by_block = (
        entries.mapInArrow(assign_blocks, "block bigint, part binary")
        .rdd.map(tuple)
        .groupByKey(num_blocks)
    )
    return parts_by_block.mapValues(partial(_DocumentBlock.of, words=words)).persist(
        StorageLevel.MEMORY_AND_DISK
    )


def _init_shards(
    blocks: RDD, words: int, sizes: list[int], prior_variance: float, count: int
) -> RDD:
    """Initialise weights to zero and intercepts from the class ``sizes``. Zero-variance features keep a zero weight."""
    num_documents = sum(sizes)
    log_priors = np.log1p(sizes)

    def build_requests(block_id: int, block: _DocumentBlock) -> Iterator[tuple]:
        moments, (indices, shard_ids) = block.moments(), np.divmod(
            block.word_ids, count
        )
        return (
            (i, (block_id, indices[shard_ids == i], moments[:, shard_ids == i]))
            for i in range(count)
        )

    def init_shard(
        shard_id: int, requests: Iterable[tuple]
    ) -> tuple[int, _WeightShard]:
        word_ids = np.arange(shard_id, words + 1, count)
        indices_by_block = {}
        penalty = (word_ids < words) / prior_variance
        sums = np.zeros((2, len(word_ids)))
        for block_id, indices, moments in requests:
            indices_by_block[block_id] = indices.astype(np.int32)
            sums[:, indices] += moments
        mean = sums[0] / num_documents
        variance = (sums[1] - sums[0] * mean) / max(1, num_documents - 1)
        scale = np.where(variance > 0, variance, np.inf) ** -0.5 + (word_ids == words)
        point = np.outer(log_priors - log_priors.mean(), word_ids == words)
        return shard_id, _WeightShard(
            word_ids,
            indices_by_block,
            num_documents,
            penalty,
            mean,
            scale,
            point,
            np.zeros((0, point.size)),
        )

    requests = blocks.flatMap(lambda pair: build_requests(*pair)).groupByKey(count)
    return requests.map(lambda pair: init_shard(*pair), preservesPartitioning=True)


def _join_messages(state_rdd: RDD, messages: RDD) -> RDD:
    """Join each value in ``state_rdd`` with the list of ``messages`` for its key, sorted by sender id.

    Sorting keeps floating-point sums deterministic across task retries. ``cogroup`` is avoided because it would pass
    the state values through Python twice.
    """
    num_partitions = state_rdd.getNumPartitions()
    grouped = (
        messages.partitionBy(num_partitions)
        .groupByKey(num_partitions)
        .mapValues(partial(sorted, key=itemgetter(0)))
    )
    return (
        state_rdd.union(grouped)
        .groupByKey(num_partitions)
        .mapValues(partial(sorted, key=lambda x: isinstance(x, list)))
    )


def _apply_step(
    shards: RDD, blocks: RDD, labels: int, mix: np.ndarray, checkpoint: bool
) -> _OptimizerState:
    """Apply the step ``mix @ basis`` to every shard and return the new optimiser state."""
    num_shards = shards.getNumPartitions()

    def compute_gradients(pair: tuple) -> Iterator[tuple]:
        block_id, (block, weight_messages) = pair
        weights = np.empty((labels, len(block.word_ids)))
        shard_ids = block.word_ids % num_shards
        for shard_id, shard_weights, _ in weight_messages:
            weights[:, shard_ids == shard_id] = shard_weights
        weights[:, -1] -= sum(shift for _, _, shift in weight_messages)
        loss, gradient = block.loss_and_gradient(weights)
        errors = gradient[:, -1]
        return (
            (i, (block_id, loss / num_shards, gradient[:, shard_ids == i], errors))
            for i in range(num_shards)
        )

    def update_shard(pair: tuple) -> _WeightShard:
        shard, gradient_messages = pair
        return shard.moved(mix, gradient_messages)

    weight_messages = shards.values().flatMap(lambda shard: shard.offers(mix))
    gradient_messages = _join_messages(blocks, weight_messages).flatMap(
        compute_gradients
    )
    new_shards = (
        _join_messages(shards, gradient_messages)
        .mapValues(update_shard)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    if checkpoint:
        new_shards.checkpoint()
    losses, products = zip(
        *new_shards.values()
        .map(lambda shard: (shard.loss, shard.basis @ shard.basis.T))
        .collect()
    )
    # Without explicit cleanup, shuffle files from every step accumulate until the driver runs garbage collection.
    new_shards.cleanShuffleDependencies()
    return _OptimizerState(new_shards, sum(losses), sum(products))


def _direction(products: np.ndarray) -> np.ndarray:
    """Compute the search direction as basis coefficients, using the L-BFGS two-loop recursion on the dot products."""
    coefficients = -np.eye(len(products))[-1]
    alphas = {}
    steps = [
        step for step in range(0, len(products) - 1, 2) if products[step, step + 1] > 0
    ]
    for step in reversed(steps):
        alphas[step] = products[step] @ coefficients / products[step, step + 1]
        coefficients[step + 1] -= alphas[step]
    if steps:
        coefficients *= (
            products[steps[-1], steps[-1] + 1] / products[steps[-1] + 1, steps[-1] + 1]
        )
    for step in steps:
        coefficients[step] += (
            alphas[step] - products[step + 1] @ coefficients / products[step, step + 1]
        )
    return coefficients


def _interpolate_step_length(lower: _LineSearchPoint, upper: _LineSearchPoint) -> float:
    """Return the step length that minimises the cubic interpolant of two points, clipped away from both endpoints."""
    width = upper.length - lower.length
    d1 = lower.slope + upper.slope - 3 * (upper.loss - lower.loss) / width
    d2 = math.sqrt(max(0.0, d1**2 - lower.slope * upper.slope))
    denominator = upper.slope - lower.slope + 2 * d2
    return upper.length - width * (
        np.clip((upper.slope + d2 - d1) / denominator, 0.1, 0.9) if denominator else 0.5
    )


def _line_search(
    start: _OptimizerState, step_fn: Callable[[np.ndarray], _OptimizerState]
) -> _OptimizerState | None:
    """Return the state after a step that satisfies the strong Wolfe conditions, or None if rounding prevents one."""
    direction = _direction(start.products)
    initial_slope = start.products[-1] @ direction
    step_length = 1.0 if len(direction) > 1 else start.products[-1, -1] ** -0.5
    best = _LineSearchPoint(0.0, start.loss, initial_slope)
    bracket_end = None
    for _ in range(_MAX_LINE_SEARCH_TRIALS):
        trial_state = step_fn(step_length * direction)
        candidate = _LineSearchPoint(
            step_length, trial_state.loss, trial_state.products[-1, -3] / step_length
        )
        if (
            candidate.loss > start.loss + 1e-4 * step_length * initial_slope
            or candidate.loss >= best.loss
        ):
            bracket_end = candidate
        elif abs(candidate.slope) <= 0.9 * abs(initial_slope):
            return trial_state
        elif (
            candidate.slope * (bracket_end.length - best.length if bracket_end else 1)
            >= 0
        ):
            best, bracket_end = candidate, best
        else:
            best = candidate
        trial_state.shards.unpersist()
        step_length = (
            _interpolate_step_length(*sorted([best, bracket_end]))
            if bracket_end
            else 1.5 * step_length
        )
    return None


@dataclass(frozen=True)
class SoftmaxWeights:
    """A (label, word) matrix of ``weights`` whose last column holds the intercepts."""

    spark: SparkSession
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        words: int,
        labels: int,
        prior_variance: float = 1.0,
        max_iterations: int = 100,
        tolerance: float = 1e-4,
        shard_numbers: int = VALUES_PER_SHARD,
    ) -> Self:
        """Fit ``label`` on materialised ``features`` of integer word counts, with a Gaussian prior on the weights."""
        resolve_shared_folder(train_df.sparkSession)
        blocks = _blocks(train_df, words)
        num_shards = min(words + 1, math.ceil((words + 1) * labels / shard_numbers))
        sizes = collect_class_sizes(train_df, "label")
        shards = _init_shards(
            blocks,
            words,
            [sizes.get(label, 0) for label in range(labels)],
            prior_variance,
            num_shards,
        )
        state = _apply_step(shards, blocks, labels, np.zeros(0), checkpoint=False)
        losses = [state.loss]
        for iteration in range(1, max_iterations + 1):
            recent_losses = losses[1:][-_CONVERGENCE_WINDOW:]
            gradient_converged = state.products[-1, -1] ** 0.5 <= max(
                tolerance * state.loss, 1e-8
            )
            if gradient_converged or (
                len(recent_losses) > 1
                and recent_losses[0] - recent_losses[-1] <= tolerance * losses[0]
            ):
                break
            step_fn = partial(
                _apply_step,
                state.shards,
                blocks,
                labels,
                checkpoint=iteration % _CHECKPOINT_INTERVAL == 0,
            )
            next_state = _line_search(state, step_fn)
            if next_state is None:
                break
            state.shards.unpersist()
            state = next_state
            losses = [*losses, next_state.loss]
        weights = np.empty((labels, words + 1))
        shift = np.zeros(labels)
        for shard_id, (shard_weights, shard_shift) in state.shards.mapValues(
            _WeightShard.weights_and_shift
        ).toLocalIterator():
            weights[:, shard_id::num_shards] = shard_weights
            shift += shard_shift
        weights[:, -1] -= shift
        state.shards.unpersist()
        blocks.unpersist()
        return cls(train_df.sparkSession, weights)

    @classmethod
    def of(cls, spark: SparkSession, model: LogisticRegressionModel) -> Self:
        """Extract a multinomial Spark ML model's weights, clamping the infinite intercept of a single-class model."""
        intercepts = np.nan_to_num(model.interceptVector.toArray())
        return cls(
            spark, np.column_stack([model.coefficientMatrix.toArray(), intercepts])
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            spark,
            as_matrix(
                spark.read.parquet(path).toArrow().sort_by("word_id")["weights"]
            ).T,
        )

    def save(self, path: str) -> None:
        table = pa.table(
            {
                "word_id": np.arange(self.weights.shape[1]),
                "weights": matrix_to_lists(self.weights.T),
            }
        )
        self.spark.createDataFrame(table).write.mode("overwrite").parquet(path)

    @cached_property
    def _shared(self) -> Broadcast:
        return self.spark.sparkContext.broadcast(np.ascontiguousarray(self.weights))

    def probabilities(self, features: str) -> Column:
        """Return the class probabilities for the word count vectors in the ``features`` column."""
        broadcast_weights = self._shared

        @F.arrow_udf("array<double>")
        def score(word_ids: pa.Array, counts: pa.Array) -> pa.Array:
            log_probs = _log_probabilities(
                broadcast_weights.value,
                list_lengths(counts),
                flatten_lists(word_ids),
                flatten_lists(counts),
            )
            return matrix_to_lists(np.exp(log_probs).T)

        return score(*sparse_entries(features))
