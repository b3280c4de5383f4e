"""Fuzzy name matching using a string subsequence kernel (Lodhi et al., 2002) with no gap penalty."""

from typing import NamedTuple, Self

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetape.operators.pairing import compare_in_tiles

NAMES_PER_BLOCK = 2_048
_CHARACTER_CLASSES = 32
_CELLS_PER_BATCH = 2**17


def _count_common_subsequences(char_matches: np.ndarray) -> np.ndarray:
    """Count the common subsequences of length one to three from two names' character match matrix.

    Each match is counted on its own, with every earlier match, and with every combination of an earlier and a later
    match. The last axis indexes name pairs.
    """
    padded = np.zeros(
        (char_matches.shape[0] + 2, char_matches.shape[1] + 2, char_matches.shape[2])
    )
    padded[1:-1, 1:-1] = char_matches
    prefix_counts = padded.cumsum(0).cumsum(1)[:-2, :-2]
    suffix_counts = padded[::-1, ::-1].cumsum(0).cumsum(1)[::-1, ::-1][2:, 2:]
    return (char_matches * (1 + prefix_counts * (1 + suffix_counts))).sum(axis=(0, 1))


def _upper_bound_vector(codes: np.ndarray) -> np.ndarray:
    """Build a compact vector whose dot product with another name's is an upper bound on their kernel value.

    Characters are bucketed into classes, which can only add matches. Counts of subsequences starting with the same
    two classes are then replaced by their L2 norm, which preserves the bound by the Cauchy-Schwarz inequality.
    """
    one_hot = np.eye(_CHARACTER_CLASSES, dtype=np.float32)[codes % _CHARACTER_CLASSES]
    prefix_counts = one_hot.cumsum(0) - one_hot
    suffix_counts = one_hot.sum(0) - one_hot.cumsum(0)
    pairs = (prefix_counts[:, :, None] * one_hot[:, None]).reshape(len(codes), -1)
    return np.concatenate(
        [
            one_hot.sum(0),
            np.sqrt(pairs.sum(0) ** 2 + ((suffix_counts.T @ pairs) ** 2).sum(0)),
        ]
    )


class _EncodedNames(NamedTuple):
    """A block of names encoded as code points, one name per column, with their lengths."""

    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, names: pd.Series) -> Self:
        return cls(
            names.to_numpy(str).view(np.uint32).reshape(len(names), -1).T,
            names.str.len().to_numpy(),
        )

    def products(
        self, left_idx: np.ndarray, other: Self, right_idx: np.ndarray
    ) -> np.ndarray:
        """Count common subsequences for pairs of names from this block and ``other``, batched by similar length."""
        sizes = np.maximum(self.lengths[left_idx], other.lengths[right_idx])
        products = np.empty(len(left_idx))
        pending = np.argsort(-sizes)
        while len(pending):
            size = sizes[pending[0]]
            batch, pending = np.split(pending, [max(_CELLS_PER_BATCH // size**2, 1)])
            left = self._padded(left_idx[batch], size, -1)
            right = other._padded(right_idx[batch], size, -2)
            products[batch] = _count_common_subsequences(left[:, None] == right)
        return products

    def norms_and_outlines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each name's kernel norm and its upper-bound vector divided by that norm."""
        indices = np.arange(len(self.lengths))
        norms = np.sqrt(self.products(indices, self, indices))
        bounds = np.stack(
            [
                _upper_bound_vector(codes[:length])
                for codes, length in zip(self.codes.T, self.lengths)
            ]
        )
        return norms, bounds / norms[:, None].astype(np.float32)

    def _padded(self, indices: np.ndarray, size: int, pad_value: int) -> np.ndarray:
        codes = self.codes[:size, indices].astype(np.int32)
        return np.where(
            np.arange(len(codes))[:, None] < self.lengths[indices], codes, pad_value
        )


def find_similar_names(
    df: DataFrame,
    group_col: str,
    key: str,
    threshold: float,
    block_names: int = NAMES_PER_BLOCK,
) -> DataFrame:
    """Find pairs of non-empty names within each group whose normalised ``kernel`` is at least ``threshold``.

    One matrix product of upper-bound vectors prunes most pairs in a tile; the kernel is computed only for the rest.
    Returns the keys ``a`` and ``b``, smaller first, with ``name_a`` and ``name_b``.
    """

    def compare_tile(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        left_names = _EncodedNames.of(left["name"])
        right_names = _EncodedNames.of(right["name"])
        left_norms, left_bounds = left_names.norms_and_outlines()
        right_norms, right_bounds = (
            (left_norms, left_bounds)
            if left is right
            else right_names.norms_and_outlines()
        )
        # The tolerance is well above float32 rounding error.
        is_candidate = left_bounds @ right_bounds.T >= threshold - 1e-3
        left_idx, right_idx = np.nonzero(
            np.triu(is_candidate, 1) if left is right else is_candidate
        )
        kernels = left_names.products(left_idx, right_names, right_idx) / (
            left_norms[left_idx] * right_norms[right_idx]
        )
        is_match = kernels.round(9) >= threshold
        sides = [
            left[[group_col, key, "name"]].iloc[left_idx[is_match]],
            right[[key, "name"]].iloc[right_idx[is_match]],
        ]
        columns = [side[name].to_numpy() for side in sides for name in side]
        return pd.DataFrame(dict(enumerate([*columns, kernels[is_match].round(14)])))

    key_type, group_type = (
        df.schema[name].dataType.simpleString() for name in (key, group_col)
    )
    schema = f"{group_col} {group_type}, a {key_type}, name_a string, b {key_type}, name_b string, kernel double"
    pairs = compare_in_tiles(
        df.select(group_col, key, "name"),
        group_col,
        key,
        compare_tile,
        schema,
        block_names,
    )
    swaps = {"a": "b", "b": "a", "name_a": "name_b", "name_b": "name_a"}
    is_ordered = F.col("a") < F.col("b")
    ordered_cols = {
        name: F.when(is_ordered, F.col(name)).otherwise(F.col(other))
        for name, other in swaps.items()
    }
    return pairs.withColumns(ordered_cols)
