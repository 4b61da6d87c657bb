"""Test that lattice hashing finds the same pairs as brute-force cosine similarity, with none below the threshold."""

import math

import numpy as np
import pytest

from sellthrough.llm.lattice_dedup import (
    E8_ROOTS,
    LatticeHash,
    find_near_duplicate_vectors,
    nearest_e8,
)
from tests.llm.corpora import brute_force_components, with_clashing_columns
from tests.support import assert_same_rows, make_df

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def test_e8_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(1).normal(0, 3, (5000, 8))
    nearest = nearest_e8(points)
    assert len(E8_ROOTS) == 240 and ((E8_ROOTS**2).sum(axis=1) == 2).all()
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    assert ((points - nearest) @ E8_ROOTS.T).max() <= 1


@pytest.mark.parametrize("rows", [1000, 10**8])
def test_hashes_collide_at_threshold_but_not_for_unrelated_vectors(rows):
    bases = np.linalg.qr(np.random.default_rng(2).normal(size=(3000, 64, 2)))[0]
    vectors, orthogonal = bases[..., 0], bases[..., 1]
    hash_keys = LatticeHash.plan(rows, 0.98, 1e-4).keys

    def collision_rate(other: np.ndarray) -> float:
        return np.mean(
            [
                not set(a).isdisjoint(b)
                for a, b in zip(hash_keys(vectors).tolist(), hash_keys(other).tolist())
            ]
        )

    assert collision_rate(0.98 * vectors + math.sqrt(1 - 0.98**2) * orthogonal) >= 0.998
    assert collision_rate(orthogonal) <= 0.001


@pytest.mark.parametrize("block_nodes", [2048, 16])
def test_edges_and_components_match_brute_force(as_on_a_cluster, block_nodes):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(3, 32))
    vectors = [
        centres[n % 3] + rng.normal(0, rng.uniform(0.05, 0.2), 32) for n in range(150)
    ]
    vectors += [
        *np.cumsum([centres[0] * -1, *rng.normal(0, 0.13, (20, 32))], axis=0),
        *rng.normal(size=(50, 32)),
    ]
    rows = [
        (900 - n, np.float32(vector).tolist(), int(n % 10 == 0))
        for n, vector in enumerate(vectors)
    ]
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    rows += [
        (n, vector, 0)
        for n, vector in enumerate(
            invalid * 2 + [[1.0, 2.0], [3e37, 6e37], [1.0, 2.0, 0.0]]
        )
    ]
    rows += [
        rows[1],
        rows[1],
        (None, *rows[2][1:]),
        (50, rows[1][1], None),
        (51, rows[1][1], None),
    ]

    def is_near_duplicate(i: int, j: int) -> bool:
        (_, a, label), (_, b, other_label) = rows[i], rows[j]
        if (
            a in invalid
            or b in invalid
            or label is None
            or label != other_label
            or len(a) != len(b)
        ):
            return False
        return np.dot(a, b) >= 0.98 * np.linalg.norm(a) * np.linalg.norm(b)

    ids = [row[0] for row in rows]
    expected = [
        (i, degree, min_id, i == min_id)
        for i, (min_id, degree) in zip(
            ids, brute_force_components(ids, is_near_duplicate)
        )
    ]
    df = with_clashing_columns(make_df(EMBEDDINGS_SCHEMA, rows))
    assert_same_rows(
        find_near_duplicate_vectors(df, scope="label", block_nodes=block_nodes),
        expected,
    )


def test_empty_input_returns_no_rows():
    assert find_near_duplicate_vectors(make_df(EMBEDDINGS_SCHEMA, [])).collect() == []
