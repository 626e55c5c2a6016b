"""Fitted models stored as NumPy arrays. Each maps a matrix of scaled features to one scaled output per horizon."""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import count, product, takewhile
from typing import Self

import numpy as np

from plumecast.models.blocks import chunk_slices

type Arrays = dict[str, np.ndarray]

# Up to this depth, evaluating every node on whole columns is cheaper than a per-row node lookup.
_TOP_LEVELS = 4


def add_key_prefix(prefix: str, arrays: Arrays) -> Arrays:
    """Prepend ``prefix/`` to the key of each array."""
    return {f"{prefix}/{name}": array for name, array in arrays.items()}


def extract_by_prefix(prefix: str, arrays: Arrays) -> Arrays:
    """Return the arrays whose keys start with ``prefix/``, with the prefix removed."""
    return {
        name.removeprefix(f"{prefix}/"): array
        for name, array in arrays.items()
        if name.startswith(f"{prefix}/")
    }


@dataclass(frozen=True)
class DenseNetwork:
    """Dense layers of ``(weights[output, input], bias)`` with ReLU between them. A single layer is a linear model."""

    layers: tuple[tuple[np.ndarray, np.ndarray], ...]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return the predictions for each row of ``x``."""
        weights, bias = self.layers[0]
        return self.after_first_layer(x @ weights.T + bias)

    def after_first_layer(self, pre_activations: np.ndarray) -> np.ndarray:
        """Complete the forward pass from the first layer's pre-activations."""
        for weights, bias in self.layers[1:]:
            pre_activations = np.maximum(pre_activations, 0) @ weights.T + bias
        return pre_activations

    def to_arrays(self) -> Arrays:
        """Return the model parameters as named arrays."""
        indexed_layers = enumerate(self.layers, start=1)
        return {
            f"{i}/{name}": array
            for i, layer in indexed_layers
            for name, array in zip(("weights", "bias"), layer)
        }

    @classmethod
    def from_arrays(cls, arrays: Arrays) -> Self:
        """Rebuild the model from the output of ``to_arrays``."""
        layer_indices = takewhile(lambda i: f"{i}/bias" in arrays, count(1))
        return cls(
            tuple((arrays[f"{i}/weights"], arrays[f"{i}/bias"]) for i in layer_indices)
        )


def find_leaves(
    x: np.ndarray,
    feature: np.ndarray,
    threshold: np.ndarray,
    columns: np.ndarray | None = None,
) -> np.ndarray:
    """Return each row's leaf index in a single tree, or in every tree of a batch.

    Trees are complete: node ``i`` routes a row to ``2i + 2`` if its feature exceeds the threshold, else to ``2i + 1``.
    A node without a split has a threshold that no value exceeds. Passing ``columns``, a copy of ``x.T``, is worthwhile
    when evaluating many trees.
    """
    *batch_shape, n_nodes = feature.shape
    tree_indices = np.arange(math.prod(batch_shape)).reshape(*batch_shape, 1)
    row_indices = np.arange(len(x))
    x_flat = x.ravel()
    row_offsets = row_indices * x.shape[1]
    root_offsets = tree_indices * n_nodes
    n_top_levels = 0 if columns is None else min(_TOP_LEVELS, n_nodes.bit_length())
    node = root_offsets + (
        _traverse_top_levels(columns, feature, threshold, n_top_levels)
        if n_top_levels
        else np.zeros_like(row_indices)
    )
    left_child_offset = 1 - root_offsets
    for _ in range(n_top_levels, n_nodes.bit_length()):
        goes_right = x_flat.take(feature.take(node) + row_offsets) > threshold.take(
            node
        )
        node += node
        node += left_child_offset
        node += goes_right
    return node - (root_offsets + n_nodes)


def _traverse_top_levels(
    columns: np.ndarray, feature: np.ndarray, threshold: np.ndarray, n_levels: int
) -> np.ndarray:
    """Return the node that each row reaches after the first ``n_levels`` levels, computed bottom-up."""
    candidates = np.arange(2**n_levels - 1, 2 ** (n_levels + 1) - 1, dtype=np.uint8)[
        :, None
    ]
    for level in reversed(range(n_levels)):
        nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
        left = candidates[..., ::2, :]
        goes_right = (
            columns.take(feature[..., nodes], axis=0) > threshold[..., nodes, None]
        )
        candidates = left + goes_right.view(np.uint8) * (
            candidates[..., 1::2, :] - left
        )
    return candidates[..., 0, :]


@dataclass(frozen=True)
class BoostedTrees:
    """Boosted trees: ``base[output]`` plus one leaf ``value`` per tree. Arrays are indexed by output, tree and node."""

    base: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    @property
    def n_trees(self) -> int:
        """The number of trees per output."""
        return self.value.shape[1]

    def trees(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield every tree as ``(output, feature, threshold, value)``."""
        for output, tree in np.ndindex(self.value.shape[:2]):
            yield output, self.feature[output, tree], self.threshold[
                output, tree
            ], self.value[output, tree]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return the predictions for each row of ``x``."""
        outputs = np.tile(self.base, (len(x), 1))
        for row_slice in chunk_slices(len(x), 256):
            x_chunk = np.ascontiguousarray(x[row_slice])
            columns = x[row_slice].T.copy()
            for output, tree_slice in product(
                range(len(self.base)), chunk_slices(self.n_trees, 32)
            ):
                leaves = find_leaves(
                    x_chunk,
                    self.feature[output, tree_slice],
                    self.threshold[output, tree_slice],
                    columns,
                )
                leaf_values = self.value[output, tree_slice]
                leaves += leaf_values.shape[1] * np.arange(len(leaf_values))[:, None]
                outputs[row_slice, output] += leaf_values.take(leaves).sum(axis=0)
        return outputs

    def to_arrays(self) -> Arrays:
        """Return the model parameters as named arrays."""
        return dict(vars(self))

    @classmethod
    def from_arrays(cls, arrays: Arrays) -> Self:
        """Rebuild the model from the output of ``to_arrays``."""
        return cls(
            arrays["base"],
            arrays["feature"].astype(np.intp),
            arrays["threshold"],
            arrays["value"],
        )


@dataclass(frozen=True)
class ModelEnsemble:
    """Named models evaluated together. Their predictions are concatenated column-wise, sorted by model name."""

    members: Mapping[str, DenseNetwork | BoostedTrees]

    @property
    def names(self) -> list[str]:
        """The member names in output order."""
        return sorted(self.members)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return the concatenated predictions of all members for each row of ``x``."""
        return np.hstack([self.members[name].predict(x) for name in self.names])


@dataclass(frozen=True)
class StackedEnsemble:
    """A linear ``head`` over base model predictions, stored with those models so retraining one cannot invalidate it."""

    panel: ModelEnsemble
    head: DenseNetwork

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return the predictions for each row of ``x``."""
        return self.head.predict(self.panel.predict(x))

    def to_arrays(self) -> Arrays:
        """Return the model parameters as named arrays."""
        arrays = add_key_prefix("head", self.head.to_arrays())
        for name, member in self.panel.members.items():
            arrays |= add_key_prefix(f"members/{name}", member.to_arrays())
        return arrays

    @classmethod
    def from_arrays(cls, arrays: Arrays) -> Self:
        """Rebuild the model from the output of ``to_arrays``."""
        names = {
            name.partition("/")[0] for name in extract_by_prefix("members", arrays)
        }
        members = {
            name: estimator_from_arrays(extract_by_prefix(f"members/{name}", arrays))
            for name in names
        }
        return cls(
            ModelEnsemble(members),
            DenseNetwork.from_arrays(extract_by_prefix("head", arrays)),
        )


type Estimator = DenseNetwork | BoostedTrees | StackedEnsemble


def estimator_from_arrays(arrays: Arrays) -> Estimator:
    """Rebuild an estimator from named arrays, inferring its type from the keys."""
    if "threshold" in arrays:
        return BoostedTrees.from_arrays(arrays)
    return (
        StackedEnsemble.from_arrays(arrays)
        if extract_by_prefix("head", arrays)
        else DenseNetwork.from_arrays(arrays)
    )
