"""Tests for one-hot encoding from a vocabulary table and for handling outliers without dropping rows."""

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.sql.functions import col
from tabwright.operators.indicators import Vocabulary


def test_high_cardinality_encoding_avoids_collect_and_trains_classifier(
    spark, monkeypatch
):
    monkeypatch.setattr("tabwright.operators.joins.BROADCAST_BYTES", 1 << 20)
    df = spark.range(-50_000, 100_000).selectExpr("id", "greatest(id, 0) AS code")
    df = df.selectExpr(
        "*",
        "code div 1000 AS major",
        "code % 1000 AS minor",
        "int(code % 3 = 1) AS label",
    )
    vocabulary = Vocabulary.fit(df, {"cross": ["major", "minor"]})
    encoded_df = vocabulary.transform(df).checkpoint()
    assert (
        vocabulary.size == 100_000
        and encoded_df.where("positions = array(int(code))").count() == 150_000
    )
    scored_df = (
        NaiveBayes(featuresCol="indicators", smoothing=0.01)
        .fit(encoded_df)
        .transform(encoded_df)
    )
    assert scored_df.where(col("prediction") != col("label")).isEmpty()
