"""Helpers for preparing MLlib training data and extracting fitted trees."""

from __future__ import annotations

import math

from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from tabwright.functions.arrays import to_matrix
from tabwright.functions.columns import column
from tabwright.operators.classifiers.ensembles import Ensemble, most_nodes
from tabwright.operators.labelled import LabelledDataset
from tabwright.operators.sampling import TRAIN
from tabwright.operators.trees import Trees
from tabwright.runtime import ROWS_PER_TASK, materialize
from tabwright.sources.files import scratch_folder

_MIN_TASK_ROWS = 4_096
_SMALL_INPUT_TASKS = 8
# MLlib caches about 12 bytes per row per tree.
ROW_TREES_PER_TASK = 20_000_000
_MAX_SERIALIZED_NODES = 1 << 13


def count_fit_partitions(n_rows: int) -> int:
    """Return the partition count for an iterative fit that scans its input many times."""
    return max(
        min(math.ceil(n_rows / _MIN_TASK_ROWS), _SMALL_INPUT_TASKS),
        math.ceil(n_rows / ROWS_PER_TASK),
    )


def count_training_partitions(data: LabelledDataset) -> int:
    """Return the partition count for the training set, using :func:`count_fit_partitions`."""
    return count_fit_partitions(data.require_classes().size(TRAIN))


def labelled_vectors(data: LabelledDataset, df: DataFrame) -> DataFrame:
    """Convert a subset of the dataset to ``(label, features)``. Labels must be small non-negative integers."""
    # Declare the class and feature counts in metadata so MLlib does not scan the data to infer them.
    label_metadata = {
        "ml_attr": {
            "type": "nominal",
            "num_vals": max(data.require_classes().class_sizes()) + 1,
        }
    }
    feature_metadata = {"ml_attr": {"num_attrs": len(data.features)}}
    label = column(data.label).cast("double").alias("label", metadata=label_metadata)
    return df.select(
        label, array_to_vector(data.vector).alias("features", metadata=feature_metadata)
    )


def training_frame(data: LabelledDataset, n_trees: int = 1) -> DataFrame:
    """Materialize the training set as :func:`labelled_vectors`, partitioned for fitting ``n_trees`` trees.

    MLlib samples per partition, so rows are partitioned and sorted by ID alone. This makes the fit
    reproducible: the same seed gives the same model on any cluster.
    """
    id_col = column(data.id_column)
    n_partitions = max(
        count_training_partitions(data),
        math.ceil(data.size(TRAIN) * n_trees / ROW_TREES_PER_TASK),
    )
    partitioned_df = data.train.repartition(n_partitions, id_col).sortWithinPartitions(
        id_col
    )
    return materialize(labelled_vectors(data, partitioned_df))


def fit_trees(
    train_df: DataFrame, estimator: DecisionTreeClassifier | RandomForestClassifier
) -> Ensemble:
    """Fit on a :func:`training_frame` and collect the tree nodes. Limit the depth so they fit on the driver.

    MLlib uses a 10,000-row sample only to find candidate thresholds; splits are selected using all rows.
    """
    is_forest = isinstance(estimator, RandomForestClassifier)
    # Caching node IDs avoids sending all partial trees to the tasks at each level. The cache holds one ID per row
    # per tree and is rebuilt at every level, so it is only worthwhile for trees with many nodes.
    max_nodes = most_nodes(
        estimator.getNumTrees() if is_forest else 1, estimator.getMaxDepth()
    )
    model = estimator.fit(
        train_df, {estimator.cacheNodeIds: max_nodes > _MAX_SERIALIZED_NODES}
    )

    # Deriving shallower trees needs the class counts of internal nodes, which only the saved model exposes to Python.
    spark = train_df.sparkSession
    with scratch_folder(spark, "trees") as model_dir:
        model.write().session(spark).save(model_dir)
        model_df = spark.read.parquet(f"{model_dir}/data")
        model_df = (
            model_df.select("treeID", "nodeData.*")
            if is_forest
            else model_df.selectExpr("0 AS treeID", "*")
        )
        nodes = model_df.selectExpr(
            "treeID AS tree_no",
            "id",
            "split.featureIndex AS feature",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
            "array(leftChild, rightChild) AS children",
            "impurityStats AS counts",
            "greatest(gain, 0D) * rawCount AS gain",
        ).toArrow()
    nodes = nodes.sort_by([("tree_no", "ascending"), ("id", "ascending")])
    splits = (nodes[name].to_numpy() for name in ("tree_no", "feature", "threshold"))
    trees = Trees.from_nodes(*splits, to_matrix(nodes["children"]))
    return Ensemble.voting(trees, nodes["gain"].to_numpy(), to_matrix(nodes["counts"]))
