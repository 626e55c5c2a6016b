"""Simple tree matching (Yang, 1991): a maximum matching of same-label nodes that preserves ancestry and sibling order.

Identical subtrees share one ID and are matched only once. Tree traversal is iterative and no full table of sibling
pairs is stored, so trees may have any depth and width.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import takewhile
from operator import eq

import numpy as np

from plumecast.llm.dom import Tree

type Pairs = list[tuple[int, int]]


def align(tree: Tree, reference: Tree) -> dict[int, int]:
    """Map each matched node of ``tree`` to the corresponding node of ``reference``."""
    index = _SubtreeIndex()
    children = tree.children()
    ref_children = reference.children()
    subtree_ids = index.add(tree.labels, children)
    ref_subtree_ids = index.add(reference.labels, ref_children)
    alignments = index.pairings(subtree_ids[0], ref_subtree_ids[0])
    matches, stack = {}, [(0, 0)]
    while stack:
        node, ref_node = stack.pop()
        matches[node] = ref_node
        child_pairs = alignments.get(
            (subtree_ids[node], ref_subtree_ids[ref_node]),
            [(i, i) for i in range(len(children[node]))],
        )
        stack += [
            (children[node][i], ref_children[ref_node][j]) for i, j in child_pairs
        ]
    return matches


class _SubtreeIndex:
    """Index that deduplicates subtrees by ID. A subtree's ID is always greater than those of its children."""

    def __init__(self) -> None:
        self._numbers: dict[tuple[str, tuple[int, ...]], int] = {}
        self._n_paired: dict[tuple[int, int], int] = {}

    def add(self, labels: list[str], children: list[list[int]]) -> list[int]:
        """Index a tree and return the subtree ID of each node."""
        subtree_ids = [0] * len(labels)
        for node in reversed(range(len(labels))):
            child_ids = tuple(subtree_ids[child] for child in children[node])
            subtree_ids[node] = subtree_id = self._numbers.setdefault(
                (labels[node], child_ids), len(self._numbers)
            )
            self._n_paired[subtree_id, subtree_id] = 1 + sum(
                self._n_paired[child, child] for child in child_ids
            )
        return subtree_ids

    def pairings(self, left_root: int, right_root: int) -> dict[tuple[int, int], Pairs]:
        """Return the best alignment of child positions for each candidate pair of differing subtrees under two roots."""
        labels, children = zip(*self._numbers, strict=True)
        candidates, stack = {}, [(left_root, right_root)]
        while stack:
            left_id, right_id = pair = stack.pop()
            if left_id != right_id and pair not in candidates:
                rows, columns = _trim_common_affixes(
                    children[left_id], children[right_id]
                )
                by_label = defaultdict(set)
                for column in columns:
                    by_label[labels[children[right_id][column]]].add(
                        children[right_id][column]
                    )
                candidates[pair] = {
                    children[left_id][row]: by_label[labels[children[left_id][row]]]
                    for row in rows
                }
                stack += [
                    (child, candidate)
                    for child, candidate_ids in candidates[pair].items()
                    for candidate in candidate_ids
                ]

        alignments = {}
        for left_id, right_id in sorted(candidates):
            left, right = children[left_id], children[right_id]
            alignments[left_id, right_id] = child_pairs = self._pair_children(
                left, right, candidates[left_id, right_id]
            )
            self._n_paired[left_id, right_id] = 1 + sum(
                self._n_paired[left[row], right[column]] for row, column in child_pairs
            )
        return alignments

    def _pair_children(
        self, left: Sequence[int], right: Sequence[int], candidates: dict[int, set[int]]
    ) -> Pairs:
        unique_ids, inverse = np.unique_inverse(np.array(right, int))

        def get_weights(row: int, columns: range) -> np.ndarray:
            weights = np.zeros(len(unique_ids), int)
            candidate_ids = list(candidates[left[row]])
            weights[np.searchsorted(unique_ids, candidate_ids)] = [
                self._n_paired[left[row], candidate] for candidate in candidate_ids
            ]
            return weights[inverse[columns.start : columns.stop]]

        rows, columns = _trim_common_affixes(left, right)
        suffix_pairs = zip(
            range(rows.stop, len(left)), range(columns.stop, len(right)), strict=True
        )
        return [
            *((i, i) for i in range(rows.start)),
            *_max_weight_alignment(get_weights, rows, columns),
            *suffix_pairs,
        ]


def _trim_common_affixes(
    left: Sequence[int], right: Sequence[int]
) -> tuple[range, range]:
    """Return both sequences' index ranges without the common prefix and suffix, which are already optimally aligned."""
    prefix_len = sum(takewhile(bool, map(eq, left, right)))
    suffix_len = sum(
        takewhile(
            bool, map(eq, reversed(left[prefix_len:]), reversed(right[prefix_len:]))
        )
    )
    return range(prefix_len, len(left) - suffix_len), range(
        prefix_len, len(right) - suffix_len
    )


def _max_weight_alignment(
    get_weights: Callable[[int, range], np.ndarray], rows: range, columns: range
) -> Pairs:
    """Return the order-preserving (row, column) pairs with the maximum total weight (Hirschberg, 1975)."""
    if not rows or not columns:
        return []
    if len(rows) == 1:
        row_weights = get_weights(rows[0], columns)
        return [(rows[0], columns[row_weights.argmax()])] if row_weights.any() else []

    def score_splits(half: range, step: int) -> np.ndarray:
        scores = np.zeros(len(columns) + 1, int)
        for row in half[::step]:
            scores[1:] = np.maximum.accumulate(
                np.maximum(scores[1:], scores[:-1] + get_weights(row, columns)[::step])
            )
        return scores[::step]

    upper = rows[: len(rows) // 2]
    lower = rows[len(rows) // 2 :]
    split = (score_splits(upper, 1) + score_splits(lower, -1)).argmax()
    return _max_weight_alignment(
        get_weights, upper, columns[:split]
    ) + _max_weight_alignment(get_weights, lower, columns[split:])
