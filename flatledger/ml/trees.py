"""Histogram-based symmetric (oblivious) decision trees, the base learners for gradient boosting.

All nodes at a level share the same split, so finding a sample's leaf takes only a few comparisons. Growing
a tree requires only sums per leaf and bin, which can be aggregated across tasks.

`points` is always a matrix of shape (n_features, n_samples) with no missing values.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np

from flatledger.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

# (feature index, threshold). Samples above the threshold go to the right child.
Split = tuple[int, float]


@dataclass(frozen=True)
class Tree:
    """A symmetric tree with one split per level, and a value and total training weight per leaf."""

    splits: Sequence[Split]
    values: np.ndarray
    weights: np.ndarray

    def predict(self, points: np.ndarray) -> np.ndarray:
        return self.values.take(predict_leaves(points, self.splits))


def predict_leaves(points: np.ndarray, splits: Sequence[Split]) -> np.ndarray:
    """Return each sample's leaf index. The first split determines the most significant bit."""
    return _leaf_indices(
        [_evaluate_split(points, split) for split in splits], points.shape[1]
    )


def predict(forest: Iterable[Tree], points: np.ndarray) -> np.ndarray:
    """Sum the trees' predictions. Split results are cached because thousands of trees share a few hundred splits."""
    evaluate_cached = cache(partial(_evaluate_split, points))
    predictions = np.zeros(points.shape[1])
    for tree in forest:
        predictions += tree.values.take(
            _leaf_indices(list(map(evaluate_cached, tree.splits)), len(predictions))
        )
    return predictions


def _evaluate_split(points: np.ndarray, split: Split) -> np.ndarray:
    feature, threshold = split
    return (points[feature] > threshold).view(np.uint8)


def _leaf_indices(split_masks: Sequence[np.ndarray], num_samples: int) -> np.ndarray:
    indices = np.zeros(num_samples, np.min_scalar_type((1 << len(split_masks)) - 1))
    for mask in split_masks:
        indices += indices
        indices += mask
    return indices


class Bins:
    """Candidate split thresholds and the bins between them, indexed globally across all features."""

    def __init__(self, thresholds: Iterable[Iterable[float]]):
        self._tops = [np.unique([*values, np.inf]) for values in thresholds]
        self.top = np.concatenate(self._tops)
        self.feature = np.repeat(
            np.arange(len(self._tops)), [len(upper_edges) for upper_edges in self._tops]
        )

    def of(self, points: np.ndarray) -> np.ndarray:
        """Return the global bin index of every value, with shape (n_samples, n_features)."""
        feature_offsets = np.searchsorted(self.feature, np.arange(len(self._tops)))
        return (
            np.stack(list(map(np.searchsorted, self._tops, points)), axis=1)
            + feature_offsets
        )

    def ranks(self, points: np.ndarray) -> np.ndarray:
        """Quantize `points` to per-feature bin indices to save memory."""
        dtype = np.min_scalar_type(max(map(len, self._tops)))
        return np.stack(list(map(np.searchsorted, self._tops, points))).astype(dtype)

    def ranked(self, splits: Sequence[Split]) -> list[Split]:
        """Convert splits on raw values to the equivalent splits on the output of `ranks`."""
        return [
            (feature, int(self._tops[feature].searchsorted(threshold)))
            for feature, threshold in splits
        ]

    def histogram(
        self,
        points: np.ndarray,
        bin_indices: np.ndarray,
        neg_gradients: np.ndarray,
        hessians: np.ndarray,
        splits: Sequence[Split],
        side: int,
    ) -> np.ndarray:
        """Sum the negative gradients and hessians by leaf of `splits` and by bin.

        Only one leaf of each sibling pair is aggregated: the left (`side` 0) or the right (`side` 1).
        """
        leaf_indices = predict_leaves(points, splits)
        shape = (1 << max(len(splits) - 1, 0), len(self.top))
        sample_indices = np.flatnonzero((leaf_indices & 1 == side) & (hessians > 0))
        cell_indices = bin_indices.take(sample_indices, axis=0)
        cell_indices += (leaf_indices[sample_indices, None] >> 1).astype(
            np.intp
        ) * shape[1]
        repeated_values = (
            values[sample_indices].repeat(len(points))
            for values in (neg_gradients, hessians)
        )
        sums = [
            np.bincount(cell_indices.ravel(), values, shape[0] * shape[1])
            for values in repeated_values
        ]
        return np.array(sums, float).reshape(2, *shape)


def grow_tree(
    bins: Bins,
    histogram_fn: Callable[[list[Split], int], np.ndarray],
    depth: int,
    learning_rate: float,
    l2: float,
) -> Tree:
    """Grow a tree by choosing the highest-gain split at each level. Leaf values are damped Newton steps."""
    splits = []
    is_candidate = np.isfinite(bins.top)
    cumulative_hist = histogram_fn([], 0).cumsum(axis=2)
    while True:
        # Each feature's bins cover every sample once, so the cumulative sums grow by one leaf total per feature.
        totals = cumulative_hist[:, :, -1:] / (bins.feature[-1] + 1)
        left = cumulative_hist - totals * bins.feature
        right = totals - left
        gains = sum(
            (neg_gradients**2 / (np.abs(hessians) + l2)).sum(axis=0)
            for neg_gradients, hessians in (left, right)
        )
        best_bin = np.where(is_candidate, gains, -1).argmax()
        is_candidate[best_bin] = False
        splits.append((int(bins.feature[best_bin]), float(bins.top[best_bin])))
        neg_gradients, hessians = np.stack(
            [left[:, :, best_bin], right[:, :, best_bin]], axis=2
        )
        if len(splits) >= depth:
            return Tree(
                splits,
                (learning_rate * neg_gradients / (np.abs(hessians) + l2)).ravel(),
                np.abs(hessians).ravel(),
            )
        # Histogram subtraction: aggregate only the side with the smaller hessian sum; derive the other from the parents.
        side = int(hessians.sum(axis=0).argmin())
        smaller_hist = histogram_fn(splits, side).cumsum(axis=2)
        children = (
            (cumulative_hist - smaller_hist, smaller_hist)
            if side
            else (smaller_hist, cumulative_hist - smaller_hist)
        )
        cumulative_hist = np.stack(children, axis=2).reshape(2, -1, len(bins.top))
