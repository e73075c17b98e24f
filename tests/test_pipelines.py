"""Tests for MLlib and custom pipeline stages in model comparison, persistence and hyperparameter search."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Transformer
from pyspark.ml.feature import StandardScaler
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from tabwright.operators.classifiers.model import build_param_grid
from tabwright.operators.classifiers.study import hyperparameter_table
from tabwright.operators.labelled import LabelledDataset
from tabwright.sources.origin import fingerprint_source
from tests.brute_force import TrainTestData


class ProductTransformer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Custom stage that multiplies columns a and b, with no dependency on this library."""

    def _transform(self, dataset):
        return dataset.withColumn("product", dataset.a * dataset.b)


@pytest.fixture(scope="module")
def data(spark):
    """Return a dataset labelled by thresholding the product of two features, plus a high-variance noise feature."""
    features_pdf = pd.DataFrame(
        np.random.default_rng(6).normal(size=(500, 3)) * [1, 1, 500],
        columns=["a", "b", "no. 3"],
    )
    split_pdf = features_pdf.assign(
        id=features_pdf.index,
        set_tag=np.where(features_pdf.index < 350, "Train", "Test"),
    )
    df = spark.createDataFrame(
        split_pdf.assign(label=features_pdf.a * features_pdf.b > 0.1)
    )
    return LabelledDataset.of(df.coalesce(2).checkpoint(), "label", "id")


def transform_cases(dataset: TrainTestData, step: str) -> TrainTestData:
    train, test = dataset.train, dataset.test
    if step == "maxabs":
        train, test = (
            features / train.abs().max().replace(0, 1) for features in (train, test)
        )
    elif step == "binary":
        train, test = (train > 0) * 1.0, (test > 0) * 1.0
    elif step != "keep":
        components = np.linalg.eigh(train.cov())[1][:, ::-1][
            :, : int(step.removeprefix("pca"))
        ]
        train, test = train @ components, test @ components
    return dataset._replace(train=train, test=test)


def compute_margins(dataset: TrainTestData) -> pd.Series:
    sq_dist_0, sq_dist_1 = (
        ((dataset.test - dataset.train[dataset.train_labels == c].mean()) ** 2).sum(
            axis=1
        )
        for c in (0, 1)
    )
    return sq_dist_0 - sq_dist_1


def test_hyperparameter_table_supports_mixed_types(spark):
    first_param = StandardScaler().withMean
    second_param = StandardScaler().withMean
    param_maps = [
        {"layers": [2, 3], "rate": 1, first_param: True},
        {"rate": 0.5, second_param: False},
    ]
    result_df = hyperparameter_table(
        spark, [(params, {"n": 7}) for params in param_maps], "n long"
    )
    assert result_df.columns == [
        "layers",
        "rate",
        str(first_param),
        str(second_param),
        "n",
    ]
    assert result_df.collect() == [
        ("[2, 3]", 1.0, True, None, 7),
        (None, 0.5, None, False, 7),
    ]


def test_fingerprint_depends_on_stage_params_not_uid(spark, folders):
    path = f"{folders['tiny']}/crashes.parquet"
    fingerprints = [
        fingerprint_source(spark, path, StandardScaler(withMean=with_mean))
        for with_mean in (True, True, False)
    ]
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]
