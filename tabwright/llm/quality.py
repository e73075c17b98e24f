"""Document quality classifier using histogram-based gradient-boosted trees over text statistics.

All trees are complete and stored in level order in flat arrays, so a batch of documents traverses the whole ensemble
with one vectorized operation per level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, min_by, xxhash64

from tabwright.llm.text_statistics import (
    STATISTICS,
    compute_batch_statistics,
    text_statistics,
)

MAX_TRAINING_ROWS = 100_000


@dataclass(frozen=True)
class BoostingParams:
    """Ensemble size and regularization hyperparameters for gradient boosting with logistic loss."""

    n_trees: int = 80
    depth: int = 4
    learning_rate: float = 0.1
    n_bins: int = 64
    l2: float = 1.0
    min_leaf_hessian: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """A gradient-boosted tree ensemble in which row t of each array describes tree t.

    Node i has children 2i + 1 (values at or below its threshold) and 2i + 2 (values above it).
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        params: BoostingParams = BoostingParams(),
        max_rows: int = MAX_TRAINING_ROWS,
    ) -> QualityModel:
        """Train on the binary ``labels.quality`` column, using a hash-based sample of at most ``max_rows`` ids.

        Labels with a null id, a null value or no matching document are skipped, and labels for the same id are
        averaged. Documents sharing an id are deduplicated by smallest text hash. With no labels, every score is 0.5.
        """
        avg_labels = (
            labels.select("doc_id", "quality")
            .dropna()
            .groupBy("doc_id")
            .agg(avg("quality").alias("label"))
        )
        matched_labels = avg_labels.join(
            docs.select("doc_id").distinct(), "doc_id", "semi"
        ).orderBy(xxhash64("doc_id"), "doc_id")
        texts = docs.select("doc_id", "text").join(
            broadcast(matched_labels.limit(max_rows)), "doc_id"
        )
        featurized = texts.select(
            "doc_id",
            "label",
            xxhash64("text").alias("tie"),
            text_statistics().alias("values"),
        )
        sample = (
            featurized.groupBy("doc_id", "label")
            .agg(min_by("values", "tie").alias("values"))
            .toArrow()
        )
        sample = sample.sort_by("doc_id")
        values = (
            sample["values"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(STATISTICS))
        )
        return cls.boost(values, sample["label"].to_numpy(), params)

    @classmethod
    def boost(
        cls,
        values: np.ndarray,
        labels: np.ndarray,
        params: BoostingParams = BoostingParams(),
    ) -> QualityModel:
        """Train on a feature matrix. Each tree takes a Newton step on the loss of the ensemble built so far."""
        quantiles = np.arange(1, params.n_bins) / params.n_bins
        bin_edges = np.full((values.shape[1], params.n_bins), np.inf, np.float32)
        if len(values):
            bin_edges[:, :-1] = np.quantile(values, quantiles, axis=0).T
        bins = np.stack(
            [edges.searchsorted(column) for edges, column in zip(bin_edges, values.T)]
        ).astype(np.uint16)

        bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        margins, trees = np.full(len(labels), bias), []
        for _ in range(params.n_trees):
            probs = _sigmoid(margins)
            features, split_bins, leaf_values, leaf_indices = _grow_tree(
                bins, probs - labels, probs * (1 - probs), params
            )
            margins += leaf_values[leaf_indices]
            trees.append((features, bin_edges[features, split_bins], leaf_values))
        return cls(bias, *map(np.stack, zip(*trees)))

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of a feature matrix."""
        n_trees, n_internal_nodes = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(values), n_trees), np.int64)
        for _ in range(n_internal_nodes.bit_length()):
            feature_values = np.take_along_axis(
                values, self.features[trees, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (feature_values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.bias + self.leaves[trees, nodes - n_internal_nodes].sum(axis=1)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that the text is high quality.

        All rows are preserved, and each score depends only on the row's full text. Null and empty texts are scored
        as an all-zero feature vector. Empty input produces empty output.
        """

        @arrow_udf("double")
        def predict_quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                pa.array(self.predict(values))
                for values in compute_batch_statistics(batches)
            )

        return docs.withColumn("score", predict_quality("text"))


def _grow_tree(
    bins: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, ...]:
    """Grow one tree and return its split features, split bins, leaf values and each row's leaf index.

    A node's split bin is the last bin routed to its left child.
    """
    n_bins = params.n_bins
    rows = np.arange(bins.shape[1])
    nodes, features, split_bins = np.zeros_like(rows), [], []
    for level in range(params.depth):
        node_offsets, size = nodes * n_bins, n_bins << level
        histograms = [
            [np.bincount(indices, w, size) for w in (gradients, hessians)]
            for indices in node_offsets + bins
        ]
        # Axes: statistic (gradient or hessian), node, feature, bin.
        left = (
            np.reshape(histograms, (len(bins), 2, 1 << level, n_bins))
            .transpose(1, 2, 0, 3)
            .cumsum(axis=-1)
        )
        total = left[..., -1:]
        gains = (
            _structure_score(left, params.l2)
            + _structure_score(total - left, params.l2)
            - _structure_score(total, params.l2)
        )
        gains = np.where(
            np.minimum(left[1], total[1] - left[1]) >= params.min_leaf_hessian, gains, 0
        )
        gains = gains.reshape(1 << level, -1)
        # If no split has a positive gain, route all of the node's rows to the left child.
        feature, split_bin = np.divmod(
            np.where(gains.max(axis=1) > 1e-9, gains.argmax(axis=1), n_bins - 1), n_bins
        )
        nodes = 2 * nodes + (bins[feature[nodes], rows] > split_bin[nodes])
        features.append(feature)
        split_bins.append(split_bin)
    gradient_sums, hessian_sums = (
        np.bincount(nodes, weights, 1 << params.depth)
        for weights in (gradients, hessians)
    )
    leaf_values = -params.learning_rate * gradient_sums / (hessian_sums + params.l2)
    return np.concatenate(features), np.concatenate(split_bins), leaf_values, nodes


def _structure_score(sums: np.ndarray, l2: float) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + l2)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
