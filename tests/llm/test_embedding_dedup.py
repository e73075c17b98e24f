"""Test embedding deduplication against the full cosine similarity matrix. All vectors are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import greatest, least, lit

from tabwright.llm.embedding_dedup import LshBands, EmbeddingDedup
from tabwright.llm.queries import NEAR_DUPLICATE_VECTORS_SQL, near_duplicate_vectors
from tabwright.llm.rotation_codes import QuantizedVectors, Rotation
from tabwright.llm.tiles import find_oversized_cells, assign_blocks, with_partner_blocks
from tests.comparison import assert_same_table, run_sql
from tests.llm.corpus import to_sorted_tuples

SCHEMA = "vec_id long, embedding array<double>"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def normalise_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(rng, vectors, cosines):
    """Return unit vectors rotated in random directions to the given cosine similarities with the inputs."""
    vectors, noise, cosines = (
        normalise_vectors(vectors),
        rng.normal(size=vectors.shape),
        np.reshape(cosines, (-1, 1)),
    )
    orthogonal = normalise_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def brute_force(vectors):
    adjacency = normalise_vectors(vectors) @ normalise_vectors(vectors).T >= 0.95
    (src, dst), roots = np.nonzero(adjacency), np.arange(len(vectors))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
    return [
        (i, n - 1, root, i == root)
        for i, (n, root) in enumerate(
            zip(adjacency.sum(axis=1).tolist(), roots.tolist())
        )
    ]


def run_dedup(table, vectors, **settings):
    result_df = EmbeddingDedup(**settings).mark(
        table(enumerate(vectors.tolist()), SCHEMA).repartition(3)
    )
    return sorted(map(tuple, result_df.select(*RESULT_COLUMNS).collect()))


@pytest.mark.parametrize(("width", "cosine"), [(64, 0.95), (3, 0.5), (100, 0.0)])
def test_cosine_estimates_are_unbiased_and_within_error_bounds(width, cosine):
    pair = np.zeros((2, width))
    pair[0, 0], pair[1, :2] = 1.0, (cosine, np.sqrt(1 - cosine**2))
    first, second = slice(0, 1), slice(1, 2)
    codes_by_seed = [
        QuantizedVectors.of(Rotation(width, seed).encode(pair)) for seed in range(600)
    ]
    errors = np.array(
        [codes.estimates(first, second).item() - cosine for codes in codes_by_seed]
    )
    z_scores = errors / [
        codes.deviations(first, second, cosine).item() for codes in codes_by_seed
    ]
    assert abs(errors.mean()) < 3 * errors.std() / np.sqrt(len(errors))
    assert 0.8 < z_scores.std() < 1.08 and abs(z_scores).max() < 4.5


def test_bounds_prune_dissimilar_pairs_and_keep_pairs_at_threshold():
    rng = np.random.default_rng(0)
    vectors = normalise_vectors(rng.normal(size=(1000, 64)))
    codes = QuantizedVectors.of(
        Rotation(64, 1).encode(np.vstack([vectors, rotate_vectors(rng, vectors, 0.95)]))
    )
    candidate_mask = codes.may_reach(slice(0, 1000), slice(1000, 2000), 0.95, 5.0)
    assert candidate_mask.diagonal().all() and candidate_mask.sum() < 1010


@pytest.mark.parametrize("n_rows", [0, 10**5, 10**11])
def test_lsh_false_negative_rate_is_bounded_at_any_row_count(n_rows):
    bands = LshBands.of(n_rows, 0.95, 1e-4)
    assert (
        1 - (1 - np.arccos(0.95) / np.pi) ** bands.bits
    ) ** bands.count <= 1e-4 and n_rows >> bands.bits <= 512


def test_pairs_near_threshold_match_brute_force(table):
    rng = np.random.default_rng(1)
    bases = rng.normal(size=(900, 64))
    neighbours = rotate_vectors(
        rng, bases, 0.95 + rng.choice([-1e-2, -1e-9, 1e-9, 1e-2], 900)
    )
    vectors = rng.permutation(
        np.vstack([bases, 7 * neighbours, bases[:50], bases[:20]])
    )
    assert run_dedup(table, vectors) == brute_force(vectors)


def test_large_clusters_and_long_chains_match_brute_force_with_small_blocks(table):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(3, 24))
    cluster = rotate_vectors(rng, centres[[0] * 300], rng.uniform(0.955, 0.9999, 300))
    chain = [centres[1:2]]
    for _ in range(250):
        chain.append(rotate_vectors(rng, chain[-1], 0.975))
    singletons = rng.normal(size=(99, 24))
    vectors = rng.permutation(
        np.vstack([cluster, cluster[:30], *chain, centres[[2] * 200], singletons])
    )
    assert run_dedup(table, vectors, block_rows=40) == brute_force(vectors)


def test_tiling_is_linear_when_one_clique_dominates_a_cell(spark):
    nodes_df = spark.range(10_000).selectExpr(
        "0L AS cell", "id AS node", "IF(id < 20, NULL, 1L) AS clique"
    )
    tiles_df = with_partner_blocks(
        assign_blocks(nodes_df, find_oversized_cells(nodes_df, 100))
    )
    sizes = (
        tiles_df.groupBy(least("block", "partner"), greatest("block", "partner"))
        .count()
        .toPandas()["count"]
    )
    assert len(sizes) == 101 and sizes.max() < 200 and sizes.sum() < 13_000


def test_handles_edge_case_vectors_ids_and_conflicting_columns(table):
    cases = {
        (1, None): (0, 1),
        (2, ()): (0, 2),
        (3, (0.0, 0.0)): (0, 3),
        (4, (0.0, -0.0)): (0, 4),
        (5, (1.0, None, 2.0)): (0, 5),
        (6, (1.0, float("nan"))): (0, 6),
        (7, (float("inf"), 1.0)): (0, 7),
        (8, (1.0, 2.0, 0.0)): (0, 8),
        (9, (1.0, 2.0)): (3, -9),
        (-9, (0.8e308, 1.6e308)): (3, -9),
        (None, (1e-300, 2e-300)): (3, -9),
        (9, (-1.0, -2.0)): (0, 9),
        (None, (5.0,)): (0, None),
    }
    rows = [*cases, (9, (1.0, 2.0)), (3, (0.0, 0.0))]
    internal_cols = ["digest", "node", "vector", "weight", "code"]
    vectors_df = table(rows, SCHEMA).withColumns(
        dict.fromkeys([*internal_cols, "n_links", "kept"], lit("mine"))
    )
    result_df = EmbeddingDedup().mark(vectors_df)
    expected = [(row[0], *cases[row], row[0] == cases[row][1]) for row in rows]
    assert to_sorted_tuples(
        result_df.select(*RESULT_COLUMNS).collect()
    ) == to_sorted_tuples(expected)
    assert result_df.select(internal_cols).distinct().collect() == [
        ("mine",) * len(internal_cols)
    ]


def test_empty_input_returns_no_rows(table):
    assert EmbeddingDedup().mark(table([], SCHEMA)).collect() == []


def test_job_matches_reference_sql(spark, folders, tmp_path):
    embeddings = pq.read_table(f"{folders['tiny']}/embeddings.parquet")
    rng = np.random.default_rng(3)
    vectors = np.array(embeddings["embedding"].to_pylist()[:60] * 3)
    extra = [
        None,
        [0.0] * 64,
        *rotate_vectors(rng, vectors, rng.uniform(0.93, 1.0, len(vectors))).tolist(),
    ]
    extra = pa.Table.from_pylist(
        [{"vec_id": -i, "embedding": x} for i, x in enumerate(extra, 1)],
        embeddings.schema,
    )
    pq.write_table(
        pa.concat_tables([embeddings, extra]), tmp_path / "embeddings.parquet"
    )
    actual = near_duplicate_vectors(spark, str(tmp_path)).toArrow()
    assert_same_table(actual, run_sql(NEAR_DUPLICATE_VECTORS_SQL, str(tmp_path)))
    assert max(actual["n_links"].to_pylist()) >= 3
