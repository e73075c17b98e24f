"""A flight cancellation decision tree of arbitrary size, stored and evaluated as a node table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabwright.operators.classifiers.decision_trees import fit_trees
from tabwright.operators.classifiers.pages import NODE
from tabwright.operators.classifiers.storage import load_model, save_model
from tabwright.plans.datasets import flight_cases
from tabwright.runtime import run_concurrently
from tabwright.sources.output import Output


def fully_grown_tree(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an unpruned Gini tree on all training flights, save it, and score every row with the saved model.

    Returns the training and test sample counts for each node, which show where the tree starts to overfit.
    """
    output = Output.of(spark, output_dir, "fully_grown_tree")
    data = flight_cases(spark, source)
    save_model(fit_trees(data, [{"criterion": "gini"}])[0], output.below("model"))
    tree = load_model(output.below("model"))

    def write_node_stats() -> DataFrame:
        test_cols = {"n_test": lit(1), "n_test_positive": col(data.label)}
        df = (
            tree.described()
            .join(tree.visits(data.test, test_cols), list(NODE), "left")
            .fillna(0, list(test_cols))
        )
        train_exprs = [
            "counts[0] + counts[1] AS n_train",
            "counts[1] AS n_train_positive",
        ]
        df = df.selectExpr(
            "path", "feature", "threshold", *train_exprs, *test_cols, "prediction"
        )
        return output.keep("nodes.parquet", df)

    return run_concurrently(
        spark,
        write_node_stats,
        lambda: output.write(
            {"predictions.parquet": tree.predict(data.rows, data.id_column)}
        ),
        lambda: output.write({"importances.csv": tree.importances().to_table(spark)}),
    )[0]
