"""Scaling, outlier removal, class balancing and feature selection are fitted on Train only, never on Test."""

import numpy as np
import pytest

from tabwright.operators.balancing import smote
from tabwright.operators.labelled import LabelledDataset
from tabwright.operators.scaling import Scaler, minmax_scale, standard_scale
from tests.brute_force import nearest


@pytest.fixture
def cases(table):
    def make_dataset(train, test=(), labels=None):
        tagged = [("Train", row) for row in train] + [("Test", row) for row in test]
        rows = [
            (i, tag, labels[i] if labels else i % 2, *map(float, row))
            for i, (tag, row) in enumerate(tagged)
        ]
        feature_schema = ", ".join(
            f"{name} double" for name in "abcdef"[: len(train[0])]
        )
        return LabelledDataset.of(
            table(rows, f"id long, set_tag string, label int, {feature_schema}"),
            "label",
            "id",
        )

    return make_dataset


def values(dataset: LabelledDataset) -> list[tuple]:
    return [row[3:] for row in sorted(dataset.rows.collect())]


def test_scaling_fits_on_train_only_and_does_not_clip(cases):
    dataset = cases([(0, 5), (10, 5)], [(20, 7)])
    assert values(minmax_scale(dataset)) == [(0, 0), (1, 0), (2, 2)]
    assert values(standard_scale(dataset)) == [(-1, 0), (1, 0), (3, 2)]


def test_reloaded_scaler_is_invertible(spark, cases):
    dataset = cases([(1, 5), (4, 5)], [(-2, 7)])
    scaler = Scaler.from_table(
        Scaler.fit(dataset.train, dataset.features, "standard").to_table(spark)
    )
    assert (
        scaler.invert(scaler.transform(dataset.rows)).collect()
        == dataset.rows.collect()
    )


def test_smote_oversamples_minority_classes_with_at_least_two_samples(cases):
    balanced = smote(
        cases([(x,) for x in range(8)], [(0,)], labels=[0, 0, 0, 0, 0, 1, 1, 2, 1])
    )
    assert balanced.class_sizes() == {0: 5, 1: 5, 2: 1} and balanced.size("Test") == 1
    assert balanced.rows.select("id").distinct().count() == 12
