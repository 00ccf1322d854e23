"""An R-tree over set count vectors, with a similarity join pruned by a Jaccard upper bound.

Tokens are hashed into buckets, and each set is represented by its vector of counts per bucket.
The overlap of two sets is at most the sum of the element-wise minima of their vectors (Zhang, Wu,
Wang and Xing, 2020). The same bound holds for the upper corners of two bounding boxes.
"""

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np

LEAF_SIZE = 16
FAN_OUT = 4
# The bound is tight at about one token per bucket, so the bucket count scales with the set size.
GROUP_RANGE = (16, 4096)


class Node(NamedTuple):
    """An R-tree node: the row indices of its points, their bounding box, and its children."""

    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: tuple


def count_vectors(token_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one vector per set of hashed tokens: the set size, then its count in each bucket."""
    n_buckets = int(np.clip(sum(map(len, token_sets)) // len(token_sets), *GROUP_RANGE))
    points = np.empty((len(token_sets), 1 + n_buckets), np.int32)
    for point, tokens in zip(points, token_sets):
        point[0], point[1:] = len(tokens), np.bincount(
            tokens % n_buckets, minlength=n_buckets
        )
    return points


def bulk_load(points: np.ndarray, rows: np.ndarray) -> Node:
    """Build a tree over ``rows`` top-down, splitting each bounding box on its widest dimension."""
    node_points = points[rows]
    low = node_points.min(axis=0)
    high = node_points.max(axis=0)
    if len(rows) <= LEAF_SIZE:
        return Node(rows, low, high, ())
    splits = np.array_split(
        rows[np.argsort(node_points[:, np.argmax(high - low)])], FAN_OUT
    )
    return Node(
        rows, low, high, tuple(bulk_load(points, child_rows) for child_rows in splits)
    )


def join_trees(
    points: np.ndarray,
    left: Node,
    right: Node,
    threshold: Fraction,
    should_compare: Callable[[np.ndarray, np.ndarray], bool],
) -> Iterator[tuple[int, int]]:
    """Yield pairs of rows, one from each tree, whose Jaccard upper bound meets ``threshold``.

    A self-join yields each pair once. A pair of nodes is pruned if ``should_compare`` returns
    false for their rows.
    """
    if not should_compare(left.rows, right.rows):
        return
    upper_bounds = np.minimum(left.high, right.high)
    max_overlap = min(int(upper_bounds[0]), int(upper_bounds[1:].sum()))
    if not meets_threshold(
        max_overlap, int(left.low[0]) + int(right.low[0]), threshold
    ):
        return
    if left.children or right.children:
        child_pairs = product(left.children or [left], right.children or [right])
        for pair in (
            combinations_with_replacement(left.children, 2)
            if left is right
            else child_pairs
        ):
            yield from join_trees(points, *pair, threshold, should_compare)
        return
    left_points = points[left.rows, None]
    right_points = points[None, right.rows]
    overlap_bounds = np.minimum(left_points[..., 1:], right_points[..., 1:]).sum(axis=2)
    is_candidate = meets_threshold(
        overlap_bounds, left_points[..., 0] + right_points[..., 0], threshold
    )
    for i, j in zip(
        *np.nonzero(np.triu(is_candidate, 1) if left is right else is_candidate)
    ):
        yield left.rows[i], right.rows[j]


def meets_threshold(
    overlap: int | np.ndarray, summed_sizes: int | np.ndarray, threshold: Fraction
) -> bool | np.ndarray:
    """Check whether the Jaccard similarity is at least ``threshold``, using exact arithmetic."""
    return (
        overlap * threshold.denominator
        >= (summed_sizes - overlap) * threshold.numerator
    )
