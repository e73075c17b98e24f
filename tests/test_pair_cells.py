"""Tests for contingency table cell counts over all column pairs."""

from collections import Counter

from pyspark.sql.functions import col

from tabwright.operators.profiling import _cell_counts


def test_counts_cells_by_group_without_exploding_column_pairs(table):
    rows = [([None, "a", "A"][n % 3], n % 4, n * n % 4, n // 7 % 4) for n in range(200)]
    counts_df = _cell_counts(
        table(rows, "g string, x int, y int, z int").repartition(2),
        ["g"],
        [*map(col, "xyz")],
        4,
    )
    column_pairs = [(0, 1), (0, 2), (1, 2)]
    expected = Counter(
        (g, ((3 * x + y) * 4 + bins[x]) * 4 + bins[y])
        for g, *bins in rows
        for x, y in column_pairs
    )
    assert {(g, cell): n for g, cell, n in counts_df.collect()} == expected
    assert "Generate" not in counts_df._jdf.queryExecution().executedPlan().toString()
