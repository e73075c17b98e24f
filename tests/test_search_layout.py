"""Tests for how a k-NN join partitions and batches rows across tasks."""

import numpy as np

from tabwright.operators.neighbours import join
from tabwright.operators.neighbours.parcels import pack_batches


def test_knn_join_skips_index_for_small_candidate_set(spark, monkeypatch):
    monkeypatch.delattr(join.CellIndex, "of")
    points_df = spark.range(40_000).selectExpr("id", "array(double(id), 0D) AS vector")
    result = (
        join.knn_join(points_df.where("id IN (0, 39000)"), points_df, 3)
        .sort("id")
        .collect()
    )
    assert [[neighbour.id for neighbour in row.neighbours] for row in result] == [
        [0, 1, 2],
        [39_000, 38_999, 39_001],
    ]


def test_high_dimensional_vectors_reduce_rows_per_cell(spark):
    dfs = [
        spark.range(1).selectExpr(f"array_repeat(0D, {n_dims}) AS vector")
        for n_dims in (2, 1_000)
    ]
    assert list(map(join.rows_per_cell, dfs)) == [
        join.MAX_CELL_ROWS,
        join.CELL_NUMBERS // 1_000,
    ]


def test_pack_batches_round_trips_cell_rows_in_few_batches(spark):
    df = spark.range(0, 9_000, 1, 1).selectExpr(
        "id", "id % 2 AS _cell", "array(double(nullif(id, 3))) AS vector"
    )
    batches_df, unpack = pack_batches(df)
    cell_batches = batches_df.where("_cell = 1").toArrow()
    assert len(cell_batches) == 3 and len(unpack(cell_batches[:0])) == 0
    assert (
        unpack(cell_batches).to_pylist() == df.where("_cell = 1").toArrow().to_pylist()
    )


def test_pruning_duplicates_keeps_lowest_ids_per_vector(spark):
    df = (
        spark.range(900)
        .selectExpr("id", "array(double(id % 7), double('nan')) AS vector")
        .repartition(3)
    )
    np.testing.assert_array_equal(
        sorted(row.id for row in join.prune_duplicate_vectors(df, 900, 2).collect()),
        range(14),
    )


def test_merge_partition_count_scales_with_total_neighbours(spark, monkeypatch):
    n_partitions = spark.sparkContext.defaultParallelism + 3
    monkeypatch.setattr(join, "MERGED_NEIGHBOURS", 60, raising=False)
    df = spark.range(20 * n_partitions).selectExpr(
        "id", "array(double(id), 0D) AS vector"
    )
    result_df = join.knn_join(df, df, 3, cell_rows=64).selectExpr(
        "id", "neighbours.id", "spark_partition_id()"
    )
    ids, neighbour_ids, partition_ids = zip(*sorted(result_df.collect()))
    assert list(neighbour_ids[1:-1]) == [
        [query_id, query_id - 1, query_id + 1] for query_id in ids[1:-1]
    ]
    assert len(ids) == 20 * n_partitions and len(set(partition_ids)) == n_partitions
