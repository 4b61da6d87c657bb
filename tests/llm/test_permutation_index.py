"""Test that the permutation index has high recall against brute-force search and returns exact distances."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from sellthrough.llm import permutation_index, queries
from sellthrough.llm.frames import read_table
from sellthrough.llm.permutation_index import InvertedIndex, PermutationIndex
from sellthrough.llm.pivot_cells import VoronoiCells, find_nearest_pivots
from tests.llm.corpora import with_clashing_columns
from tests.support import assert_same_rows, make_df

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(results: list, vectors: dict[int, list[float]]) -> float:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    hits = 0
    for row in results:
        assert row.score == pytest.approx(
            math.dist(vectors[row.query_id], vectors[row.vec_id]), rel=1e-12
        )
        hits += (
            row.vec_id
            in ids[
                np.linalg.norm(matrix - vectors[row.query_id], axis=1).argsort()[1:11]
            ]
        )
    return hits / len(results)


def test_inverted_index_computes_footrule_distance_for_truncated_permutations():
    permutations = np.random.default_rng(1).random((50, 12)).argsort()[:, :5]
    ranks = np.full((50, 12), 5)
    np.put_along_axis(ranks, permutations, np.arange(5), axis=1)
    assert np.array_equal(
        InvertedIndex(permutations, 12).footrule(permutations[7]),
        np.abs(ranks - ranks[7]).sum(axis=1),
    )


def test_report_meets_recall_target(spark, large):
    vectors = dict(
        read_table(spark, large, "embeddings").select("vec_id", "embedding").collect()
    )
    results = queries.run_nearest_embeddings(spark, large).collect()
    assert sorted(row[:2] for row in results) == [
        (i, rank) for i in sorted(vectors)[::100] for rank in range(1, 11)
    ]
    assert compute_recall(results, vectors) >= 0.95


def test_recall_on_clustered_vectors_across_shards_and_query_blocks(
    as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(permutation_index, "QUERY_BLOCK", 16)
    rng = np.random.default_rng(2)
    matrix = (
        100
        + rng.normal(0, 3, (20, 24))[rng.integers(20, size=5000)]
        + rng.normal(size=(5000, 24))
    )
    vectors = dict(enumerate(matrix.tolist()))
    df = make_df(VECTORS_SCHEMA, vectors.items())
    index = PermutationIndex.build(df, shard_size=2000)
    query_df = df.filter("vec_id % 100 = 0")
    results = index.search(query_df).collect()
    assert len(results) == 500 and index.entries.count() == 5000
    assert index.recall(query_df) == compute_recall(results, vectors) >= 0.95


def test_pruning_keeps_all_cells_with_vectors_within_radius():
    rng = np.random.default_rng(3)
    matrix = rng.integers(12, size=(2000, 3)).astype(float)
    pivots = np.unique(matrix[:60], axis=0)
    radii = rng.integers(4, size=200).astype(float)
    cell_ids = find_nearest_pivots(matrix, pivots, 1)[:, 0]
    probe_masks = VoronoiCells(pivots, np.bincount(cell_ids), 100).reached(
        matrix[-200:], radii
    )
    for query, radius, probe_mask in zip(matrix[-200:], radii, probe_masks):
        assert probe_mask[
            cell_ids[np.linalg.norm(matrix - query, axis=1) <= radius]
        ].all()
    assert probe_masks.mean() < 0.25


def test_splits_oversized_cell_and_prunes_distant_shards():
    rng = np.random.default_rng(4)
    matrix = rng.normal(0, 10, (20, 16))[rng.integers(20, size=3000)] + rng.normal(
        size=(3000, 16)
    )
    matrix[2000:] = 50.0
    index = PermutationIndex.build(
        make_df(VECTORS_SCHEMA, enumerate(matrix.tolist())), shard_size=100
    )
    sizes = [size for _, size in index.entries.groupBy("shard").count().collect()]
    assert len(sizes) == 30 and max(sizes) < 150

    routes = (
        index.entries.filter("id < 2000")
        .select(index.cells.shards_within("vector", lit(6.0)))
        .collect()
    )
    assert (
        max(
            sum(last - first + 1 for first, last in shard_ranges)
            for (shard_ranges,) in routes
        )
        <= 4
    )
    results = index.search(make_df(VECTORS_SCHEMA, [(2999, matrix[-1].tolist())]), k=3)
    assert_same_rows(results, [(2999, rank, 1999 + rank, 0.0) for rank in (1, 2, 3)])


def test_breaks_ties_by_smallest_id_and_ignores_invalid_vectors():
    rows = (
        [(n, [1.0, 1.0]) for n in range(300, 0, -1)]
        + [(0, [4.0, 5.0])] * 2
        + [(None, [4.0, 5.0])]
    )
    rows += [
        (-n, v)
        for n, v in enumerate(
            [None, [], [0.0, 0.0], [4.0, None], [math.nan, 5.0], [4.0, 5.0, 0.0]], 1
        )
    ]
    df = with_clashing_columns(make_df(VECTORS_SCHEMA, rows))
    results = PermutationIndex.build(df).search(df.filter("vec_id <= 1"), k=2)
    assert_same_rows(
        results, [(0, 1, 1, 5.0), (0, 2, 2, 5.0), (1, 1, 2, 0.0), (1, 2, 3, 0.0)]
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_small_index_returns_all_candidates(count):
    df = make_df(VECTORS_SCHEMA, [(n, [n + 1.0]) for n in range(count)])
    assert PermutationIndex.build(df).search(df).count() == count * (count - 1)
