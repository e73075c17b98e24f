"""Tests for counting duplicate rows with bounded partition sizes."""

from pyspark.sql.functions import spark_partition_id

from tabwright.operators.profiling import distinct_rows


def test_partition_count_scales_with_distinct_rows(spark, monkeypatch):
    monkeypatch.setattr("tabwright.runtime.ROWS_PER_TASK", 100)
    monkeypatch.setattr("tabwright.operators.profiling.ROWS_PER_TASK", 100)
    df = spark.range(3_001).selectExpr(
        "CASE WHEN id < 2000 THEN double(id) WHEN id = 3000 THEN -0.0D END AS x"
    )
    result_pdf = distinct_rows(df).withColumn("task", spark_partition_id()).toPandas()
    assert result_pdf.fillna(-1).set_index("x").copies.to_dict() == dict.fromkeys(
        range(2_000), 1
    ) | {0: 2, -1: 1_000}
    assert len(result_pdf) == 2_001 and result_pdf.task.value_counts().max() < 150
