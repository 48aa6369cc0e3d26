import math

import numpy as np
import pyarrow as pa
import pytest

from rostersift.llm import neighbours, queries
from rostersift.llm.kd_tree import KdCells, KdTree
from rostersift.llm.neighbours import (
    TILE_VALUES,
    SearchSettings,
    TableSize,
    chi_square_quantile,
    nearest_neighbours,
    tile_counts,
)
from tests.llm.support import create_df
from tests.support.frames import to_multiset, read_rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def assert_high_recall(results, vectors, query_ids):
    unit_vectors = {
        vec_id: np.array(vector) / np.linalg.norm(vector)
        for vec_id, vector in vectors.items()
    }
    hits = 0
    for query_id in query_ids:
        cosines = {
            vec_id: unit_vectors[query_id] @ vector
            for vec_id, vector in unit_vectors.items()
            if vec_id != query_id
        }
        rows = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in rows] == [1, 2, 3, 4, 5]
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert all(abs(row.score - cosines[row.vec_id]) < 1e-12 for row in rows)
        hits += len(
            {row.vec_id for row in rows} & set(sorted(cosines, key=cosines.get)[-5:])
        )
    assert hits / (5 * len(query_ids)) >= 0.95


def test_recall_on_sample_embeddings(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(data_dir, "embeddings")
    }
    results = queries.find_embedding_neighbours(spark, data_dir).collect()
    assert_high_recall(
        results, vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0]
    )


def test_recall_over_many_shards_and_blocks(spark):
    values = np.random.default_rng(0).standard_normal((900, 16), np.float32)
    vectors = dict(enumerate(values.tolist()))
    vectors_df = create_df(spark, VECTOR_SCHEMA, vectors.items())
    settings = SearchSettings(6, 0.97, 300, 20)
    results = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id < 50"), 5, settings
    ).collect()
    assert_high_recall(results, vectors, range(50))


def test_prunes_most_candidates_for_clustered_vectors_across_cells(spark):
    rng = np.random.default_rng(0)
    values = np.repeat(rng.normal(size=(800, 32)), 10, 0) + rng.normal(
        0, 0.02, (8000, 32)
    )
    vectors = dict(enumerate(values.astype(np.float32).tolist()))
    vectors_df = create_df(spark, VECTOR_SCHEMA, vectors.items())
    verified_count = spark.sparkContext.accumulator(0)
    settings_16_cells = SearchSettings(shard_rows=500)
    result_df = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 50 = 0"),
        5,
        settings_16_cells,
        verified_count,
    )
    assert_high_recall(result_df.collect(), vectors, range(0, 8000, 50))
    assert 5 * 160 <= verified_count.value < 0.05 * 160 * 8000


def test_search_across_cells_handles_skewed_direction_and_rare_dimension(spark):
    rng = np.random.default_rng(1)
    random_vectors = rng.standard_normal((400, 4), np.float32).tolist()
    # Scaling by powers of two keeps cosine similarities exactly equal, and no split can separate these vectors.
    parallel_vectors = [[2.0 ** (n % 100 - 50), 0.0, 0.0, 0.0] for n in range(900)]
    vectors_2d = [[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0]]
    vectors_df = create_df(
        spark,
        VECTOR_SCHEMA,
        enumerate([*parallel_vectors, *vectors_2d, *random_vectors]),
    )
    query_df = vectors_df.filter("vec_id IN (0, 3, 700, 900)")
    result_df = nearest_neighbours(
        vectors_df, query_df, 5, SearchSettings(shard_rows=60, block_rows=2)
    )
    ties = {0: [1, 2, 3, 4, 5], 3: [0, 1, 2, 4, 5], 700: [0, 1, 2, 3, 4]}
    expected = [
        (query_id, rank, vec_id, 1.0)
        for query_id, ids in ties.items()
        for rank, vec_id in enumerate(ids, 1)
    ]
    assert to_multiset(result_df) == to_multiset(
        [*expected, (900, 1, 902, 0.0), (900, 2, 901, -1.0)]
    )


def test_duplicate_vectors_return_lowest_ids_excluding_self(spark):
    vectors_df = create_df(
        spark, VECTOR_SCHEMA, [(n, [3.0, 4.0]) for n in range(300)] * 2
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IN (0, 299)"), 2
    )
    assert to_multiset(result_df) == to_multiset(
        [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (299, 1, 0, 1.0), (299, 2, 1, 1.0)]
    )


def test_query_cell_and_candidate_cells_cover_all_points_within_radius():
    points = np.random.default_rng(0).standard_normal((4000, 3))
    cells = KdCells(points[:1000], depth=6)
    squared_radii = np.linspace(0, 1, 50)
    cell_ids = cells.cell_of(points)
    candidate_cells = list(zip(*cells.others_within(points[:50], squared_radii)))
    query_indices, point_indices = np.nonzero(
        ((points[:50, None] - points) ** 2).sum(axis=2) <= squared_radii[:, None]
    )
    query_cells = set(enumerate(cell_ids[:50]))
    assert set(zip(query_indices, cell_ids[point_indices])) - query_cells <= set(
        candidate_cells
    )
    assert (
        len(set(candidate_cells) - query_cells)
        == len(candidate_cells)
        < 50 * cells.count / 3
    )
    assert np.bincount(cell_ids).max() < 2 * len(points) / cells.count


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (7, [2.0, 0.0]),
        (7, [2.0, 0.0]),
        (3, [4.0, 0.0]),
        (5, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, 0.0, 0.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    vectors_df = create_df(spark, VECTOR_SCHEMA, rows, score="clash", shard=1, rank=2)
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10"), 5
    )
    assert to_multiset(result_df) == to_multiset(
        [(0, 1, 3, 1.0), (0, 2, 7, 1.0), (0, 3, 5, -1.0)]
    )


def test_empty_input_returns_no_neighbours(spark):
    empty_df = create_df(spark, VECTOR_SCHEMA, [])
    assert nearest_neighbours(empty_df, empty_df, 5).isEmpty()


def test_search_stops_early_when_neighbours_are_close(monkeypatch):
    rng = np.random.default_rng(0)
    values = np.repeat(rng.normal(size=(300, 32)), 10, 0) + rng.normal(
        0, 0.02, (3000, 32)
    )
    shard = pa.table({"vec_id": range(3000), "embedding": values.tolist()})
    verified_counts = []
    original_cosines = neighbours._Vectors.cosines

    def cosines_spy(left, left_rows, right, right_rows):
        verified_counts.append(len(right_rows))
        return original_cosines(left, left_rows, right, right_rows)

    monkeypatch.setattr(neighbours._Vectors, "cosines", cosines_spy)
    results = neighbours.search_shard(
        shard, shard[:100], 5, SearchSettings()
    ).to_pylist()
    assert all(row["query_id"] // 10 == row["vec_id"] // 10 for row in results)
    assert len(results) == 500 <= sum(verified_counts) < 0.01 * 100 * 3000


def test_results_are_independent_of_query_batch_size(monkeypatch):
    values = np.random.default_rng(0).normal(size=(500, 16))
    shard = pa.table({"vec_id": range(500), "embedding": values.tolist()})
    expected = neighbours.search_shard(shard, shard[:50], 5, SearchSettings())
    monkeypatch.setattr(neighbours, "_QUERIES_AT_ONCE", 7)
    assert neighbours.search_shard(shard, shard[:50], 5, SearchSettings()) == expected


@pytest.mark.parametrize("dimensions", [64, 4096])
def test_large_search_fills_tiles_close_to_size_limit(dimensions):
    table_sizes = [
        TableSize(num_rows, num_rows * dimensions) for num_rows in (10**8, 2 * 10**6)
    ]
    for table_size, num_partitions in zip(
        table_sizes, tile_counts(*table_sizes, SearchSettings())
    ):
        assert 0.9 * TILE_VALUES < table_size.values / num_partitions <= TILE_VALUES


def test_shell_query_returns_exactly_the_points_in_distance_range():
    points = np.random.default_rng(0).standard_normal((1000, 4))
    inner, outer = np.full(9, 0.5), np.full(9, 2.0)
    shells = KdTree(points).in_shells(points[:9], inner, outer, np.arange(9))
    squared_distances = ((points[:9, None] - points) ** 2).sum(axis=2)
    expected = zip(*np.nonzero((squared_distances > 0.5) & (squared_distances <= 2.0)))
    assert sorted(pair for batch in shells for pair in zip(*batch)) == sorted(expected)


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 2) == pytest.approx(5.991, abs=0.001)
    assert chi_square_quantile(0.99, 12) == pytest.approx(26.217, abs=0.001)
