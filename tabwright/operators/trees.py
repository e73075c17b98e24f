"""Binary trees stored as flat arrays, so a task can evaluate many trees on a batch of rows at once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

# Maximum (row, tree) pairs and trees per traversal batch; larger batches would not fit in the CPU cache.
_STEP_CELLS, _STEP_TREES = 16_384, 64

Split = tuple[int, float]


@dataclass(frozen=True)
class Trees:
    """Node arrays for one or more trees. A row goes left if its feature value is at most the threshold.

    ``children`` has a left and a right column. Leaves point to themselves, so traversing past a leaf is a no-op.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    depth: np.ndarray

    @classmethod
    def grow(
        cls, points: np.ndarray, choose_split: Callable[[np.ndarray, int], Split | None]
    ) -> Trees:
        """Grow a tree breadth-first on a small matrix, calling ``choose_split`` with each node's rows and depth."""
        node_rows = [np.arange(len(points))]
        depths = [0]
        nodes = []
        for node, rows in enumerate(node_rows):
            split = choose_split(points[rows], depths[node])
            left_mask = points[rows, split[0]] <= split[1] if split else None
            if left_mask is None or left_mask.all() or not left_mask.any():
                nodes.append((0, 0.0, (node, node)))
            else:
                nodes.append((*split, (len(node_rows), len(node_rows) + 1)))
                node_rows += [rows[left_mask], rows[~left_mask]]
                depths += [depths[node] + 1] * 2
        return cls(
            np.zeros(1, dtype=int), *map(np.array, zip(*nodes)), np.array(depths)
        )

    @classmethod
    def from_nodes(
        cls,
        tree_no: np.ndarray,
        feature: np.ndarray,
        threshold: np.ndarray,
        children: np.ndarray,
    ) -> Trees:
        """Build trees from nodes grouped by tree, with each root first.

        Child indices are relative to their tree and are negative for leaves.
        """
        _, roots, tree_index = np.unique(
            tree_no, return_index=True, return_inverse=True
        )
        is_split = children[:, 0] >= 0
        children = np.where(
            is_split[:, None],
            children + roots[tree_index, None],
            np.arange(len(tree_index))[:, None],
        )
        depth = np.zeros(len(tree_index), dtype=np.int16)
        frontier = roots
        while len(frontier := frontier[is_split[frontier]]):
            depth[children[frontier]] = depth[frontier, None] + 1
            frontier = children[frontier].ravel()
        return cls(
            roots,
            np.where(is_split, feature, 0).astype(np.int32),
            threshold,
            children.astype(np.int32),
            depth,
        )

    @classmethod
    def concat(cls, forests: Sequence[Trees]) -> Trees:
        """Concatenate the forests in order, offsetting their node indices."""
        offsets = np.cumsum([0, *(forest.size for forest in forests)])
        return cls(
            np.concatenate(
                [forest.roots + offset for forest, offset in zip(forests, offsets)]
            ),
            np.concatenate([forest.feature for forest in forests]),
            np.concatenate([forest.threshold for forest in forests]),
            np.concatenate(
                [forest.children + offset for forest, offset in zip(forests, offsets)]
            ),
            np.concatenate([forest.depth for forest in forests]),
        )

    @property
    def size(self) -> int:
        """The number of nodes."""
        return len(self.feature)

    @property
    def is_leaf(self) -> np.ndarray:
        """A boolean mask of the leaf nodes."""
        return self.children[:, 0] == np.arange(self.size)

    @property
    def tree_of_node(self) -> np.ndarray:
        """The tree index of each node."""
        return np.searchsorted(self.roots, np.arange(self.size), side="right") - 1

    def first(self, n_trees: int) -> Trees:
        """Return the first ``n_trees`` trees, preserving node indices."""
        end = self.roots[n_trees] if n_trees < len(self.roots) else self.size
        return Trees(
            self.roots[:n_trees],
            self.feature[:end],
            self.threshold[:end],
            self.children[:end],
            self.depth[:end],
        )

    def cut(self, prune_mask: np.ndarray) -> Trees:
        """Prune the trees by turning the nodes in ``prune_mask`` into leaves."""
        children = np.where(
            prune_mask[:, None], np.arange(self.size)[:, None], self.children
        )
        return Trees(self.roots, self.feature, self.threshold, children, self.depth)

    def ancestors(self, depth: int) -> np.ndarray:
        """Return each node's ancestor at ``depth``, or the node itself if it is no deeper than that."""
        ancestor_ids = np.arange(self.size)
        is_split = ~self.is_leaf
        frontier = np.flatnonzero(self.depth == depth)
        while len(frontier := frontier[is_split[frontier]]):
            ancestor_ids[self.children[frontier]] = ancestor_ids[frontier, None]
            frontier = self.children[frontier].ravel()
        return ancestor_ids

    def apply(
        self, points: np.ndarray, aggregate: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Call ``aggregate`` on each batch's (n_rows, n_trees) matrix of leaf indices and concatenate the results."""
        max_depth = self.depth[~self.is_leaf].max(initial=-1) + 1
        feature = self.feature.astype(np.intp)
        children = self.children.astype(np.intp).ravel()
        batch_size = _STEP_CELLS // min(len(self.roots), _STEP_TREES)
        results = []
        for start in range(0, max(len(points), 1), batch_size):
            batch = np.ascontiguousarray(points[start : start + batch_size])
            row_offsets = np.arange(len(batch)) * batch.shape[1]
            leaves = np.empty((len(batch), len(self.roots)), dtype=np.intp)
            for tree_start in range(0, len(self.roots), _STEP_TREES):
                nodes = self.roots[tree_start : tree_start + _STEP_TREES, None]
                for _ in range(max_depth):
                    right_mask = _take_unchecked(
                        batch, _take_unchecked(feature, nodes) + row_offsets
                    ) > _take_unchecked(self.threshold, nodes)
                    nodes = _take_unchecked(children, 2 * nodes + right_mask)
                leaves[:, tree_start : tree_start + _STEP_TREES] = nodes.T
            results.append(aggregate(leaves))
        return np.concatenate(results)

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf index of each row in each tree."""
        return self.apply(points, lambda nodes: nodes)

    def importances(self, gains: np.ndarray, n_features: int) -> np.ndarray:
        """Sum the split ``gains`` per feature into an (n_trees, n_features) matrix."""
        sums = np.zeros((len(self.roots), n_features))
        np.add.at(
            sums,
            (self.tree_of_node, self.feature),
            np.where(self.is_leaf, 0.0, gains[: self.size]),
        )
        return sums


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take values at indices known to be in bounds; NumPy's bounds check would double the runtime."""
    return values.take(indices, mode="clip")
