"""Task-local feature matrices. One-hot features are stored sparsely, so row size does not grow with cardinality."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

MAX_DENSE_CELLS = 2**22


@dataclass(frozen=True)
class FeatureMatrix:
    """Dense numeric features (`numbers`), followed by one-hot groups with at most one active indicator each.

    `groups[feature]` is an indicator's group, or -1 for a numeric feature. `places[row][group]` is the index of the
    active feature, or `width` if none is active.
    """

    numbers: np.ndarray
    places: np.ndarray
    groups: np.ndarray

    def __len__(self) -> int:
        return len(self.numbers)

    @classmethod
    def concatenate(cls, matrices: Sequence[Self]) -> Self:
        """Concatenate the rows of matrices with the same `shape`, for use with `dense`."""
        numeric, active_indices = zip(
            *((matrix.numbers, matrix.places) for matrix in matrices)
        )
        return cls(
            np.concatenate(numeric), np.concatenate(active_indices), matrices[0].groups
        )

    @property
    def width(self) -> int:
        """The number of encoded features."""
        return len(self.groups)

    @property
    def shape(self) -> tuple[int, int, int]:
        """The number of numeric features, one-hot groups and encoded features per row."""
        return self.numbers.shape[1], self.places.shape[1], self.width

    def take(self, row_indices: np.ndarray) -> Self:
        """Select the given rows."""
        return replace(
            self, numbers=self.numbers[row_indices], places=self.places[row_indices]
        )

    def without(self, drop_mask: np.ndarray) -> Self:
        """Return the matrix without the indicators selected by `drop_mask`."""
        keep_mask = np.append(~drop_mask, False)
        new_indices = np.where(keep_mask, keep_mask.cumsum() - 1, keep_mask.sum())
        return replace(
            self, places=new_indices[self.places], groups=self.groups[~drop_mask]
        )

    def dense(self, row_indices: np.ndarray) -> np.ndarray:
        """Return the given rows as a dense array, with features along a new last axis."""
        return np.ascontiguousarray(self.dense_with_ones(row_indices)[..., :-1])

    def dense_with_ones(self, row_indices: np.ndarray) -> np.ndarray:
        """Return the same array as `dense`, with a trailing intercept column of ones."""
        flat_indices = row_indices.ravel()
        stride = self.width + 1
        x = np.zeros((len(flat_indices), stride), self.numbers.dtype)
        x.put(
            self.places.take(flat_indices, axis=0)
            + np.arange(0, x.size, stride)[:, None],
            1,
        )
        x[:, : self.numbers.shape[1]] = self.numbers.take(flat_indices, axis=0)
        x[:, -1] = 1
        return x.reshape(*row_indices.shape, stride)

    def slabs(self) -> Iterator[np.ndarray]:
        """Yield all row indices in chunks small enough to bound the size of their `dense` form."""
        chunk_size = max(1, MAX_DENSE_CELLS // (self.width + 1))
        return (
            np.arange(start, min(start + chunk_size, len(self)))
            for start in range(0, len(self), chunk_size)
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by `weights[input][unit]`.

        Floating-point rounding in a standard matrix product depends on a row's position in its batch. Accumulating
        one column at a time gives identical rows identical results, which ranking metrics rely on.
        """
        padded = np.concatenate(
            [weights, np.zeros((1, weights.shape[1]), weights.dtype)]
        )
        product = np.zeros((len(self), weights.shape[1]), weights.dtype)
        for i, column in enumerate(self.numbers.T):
            product += column[:, None] * weights[i]
        for active_indices in self.places.T:
            product += padded.take(active_indices, axis=0)
        return product

    def exceeds(self, index: int, threshold: float) -> np.ndarray:
        """Return a mask of rows where feature `index` exceeds `threshold` (must be between 0 and 1 for indicators)."""
        group = self.groups[index]
        return (
            self.numbers[:, index] > threshold
            if group < 0
            else self.places[:, group] == index
        )
