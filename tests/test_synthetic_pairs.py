"""Tests for the join between SMOTE's random draws and their neighbour pairs."""

from tabwright.operators.balancing import synthetic_cases
from tabwright.operators.joins import LookupTable
from tabwright.operators.labelled import LabelledDataset


def test_large_neighbour_pair_table_is_not_broadcast(spark, monkeypatch):
    feature_exprs = [f"id * {i} AS x{i}" for i in range(1, 21)]
    df = spark.range(7_000).selectExpr(
        "id", "'Train' AS set_tag", "id < 3000 AS y", *feature_exprs
    )
    broadcast_flags, join = [], LookupTable.join
    monkeypatch.setattr(
        LookupTable,
        "join",
        lambda self, *args: broadcast_flags.append(self.is_small) or join(self, *args),
    )
    synthetic_df = synthetic_cases(LabelledDataset.of(df, "y", "id"))
    assert (
        synthetic_df.where(
            "features[0] = base_id + gap * (neighbour_id - base_id)"
        ).count()
        == 1_000
    )
    assert broadcast_flags == [False]
