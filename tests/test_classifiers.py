"""Tests that each classifier family learns a synthetic signal from the full Train split and can be saved."""

import numpy as np
import pandas as pd
import pytest
from tabwright.operators.classifiers.model import build_param_grid
from tabwright.operators.labelled import LabelledDataset
from tabwright.operators.metrics import confusion_matrix
from tabwright.operators.sampling import MAX_CLASSES


@pytest.fixture(scope="module")
def frame():
    """Return labelled data with two informative features, one noise feature and one constant feature."""
    features_pdf = pd.DataFrame(
        np.random.default_rng(3).normal(size=(1000, 3)),
        columns=["first", "the, 2.nd", "noise"],
    )
    signal = features_pdf["first"] + features_pdf["the, 2.nd"]
    split_tags = np.where(features_pdf.index < 700, "Train", "Test")
    return features_pdf.assign(
        constant=1.0,
        id=features_pdf.index,
        set_tag=split_tags,
        label=signal > 0,
        third=np.digitize(signal, [-0.6, 0.6]),
    )


@pytest.fixture(scope="module")
def data(spark, frame):
    return LabelledDataset.of(
        spark.createDataFrame(frame.drop(columns="third")), "label", "id"
    ).require_classes()


def test_confusion_matrix_rejects_too_many_labels(spark):
    diagonal_df = spark.range(MAX_CLASSES + 1).selectExpr(
        "id AS true_label", "id AS predicted_label", "1L AS n"
    )
    with pytest.raises(ValueError, match="labels"):
        confusion_matrix(diagonal_df)
