"""Find near-duplicate embeddings with locality-sensitive hashing (LSH) on the E8 lattice.

Each hash table randomly projects a unit vector to several 8-dimensional blocks and quantizes each block to its
nearest E8 point. Together, these points identify a cell. Multi-probing also assigns the vector to the neighbouring
cells with the closest boundaries. Vectors that share a cell are verified by double-precision cosine similarity.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    lit,
    size,
    struct,
    to_json,
    when,
)

from sellthrough.llm.frames import text_digest
from sellthrough.llm.linking import (
    BLOCK_NODES,
    find_similarity_components,
    with_identity,
    with_component_ids,
)
from sellthrough.llm.vectors import as_matrix, is_valid_vector
from sellthrough.llm.words import hash_strings, mix64
from sellthrough.workspace import materialize

# The 240 shortest vectors of E8, which are the offsets from a Voronoi cell to the cells that share a facet with it.
E8_ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if root.count(0) == 6]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)

# Projected per-coordinate distance, in lattice units, between two vectors at the similarity threshold.
SPREAD = 0.1
HASH_BATCH_SIZE = 1024


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Quantize the last axis to the nearest E8 point: all-integer or all-half-integer coordinates with an even sum."""
    integer = _nearest_with_even_sum(points)
    half_integer = _nearest_with_even_sum(points - 0.5) + 0.5
    integer_is_nearer = ((points - integer) ** 2 - (points - half_integer) ** 2).sum(
        axis=-1, keepdims=True
    ) <= 0
    return np.where(integer_is_nearer, integer, half_integer)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH with ``tables`` hash functions, each using ``blocks`` E8 points and ``probes`` adjacent cells."""

    scale: float
    blocks: int
    tables: int = 1
    probes: int = 4
    seed: int = 0

    @classmethod
    def plan(
        cls, num_rows: int, threshold: float, miss_rate: float, seed: int = 0
    ) -> "LatticeHash":
        """Choose enough blocks to make false collisions rare and enough tables to meet the miss rate at the threshold.

        About 1% of unrelated vectors collide in a single block. The per-table collision probability of two
        vectors depends only on their angle, so it is estimated from random displacements without reading any data.
        """
        single_table = cls(
            SPREAD / math.sqrt(max(2 - 2 * threshold, 1e-12)),
            math.ceil(math.log(num_rows + 1, 100)) + 1,
        )
        rng = np.random.default_rng(seed)
        points = rng.uniform(0, 2, (2 * HASH_BATCH_SIZE, single_table.blocks, 8))
        cells = single_table.cells(points)
        perturbed_cells = single_table.cells(
            points + rng.normal(0, SPREAD, points.shape)
        )
        collision_rate = (
            (cells[:, :, None] == perturbed_cells[:, None, :]).any(axis=(1, 2)).mean()
        )
        return replace(
            single_table,
            tables=math.ceil(
                math.log(miss_rate) / math.log(1 - min(collision_rate, 0.9))
            ),
            seed=seed,
        )

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the hash keys of each unit vector's own cell and probed cells across all tables."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        keys = []
        for table in range(self.tables):
            projection = rng.normal(
                0, self.scale, (unit_vectors.shape[1], self.blocks * 8)
            )
            points = unit_vectors @ projection + rng.uniform(0, 2, self.blocks * 8)
            keys.append(
                mix64(
                    self.cells(points.reshape(len(unit_vectors), self.blocks, 8))
                    + np.uint64(table)
                )
            )
        return np.hstack(keys)

    def cells(self, points: np.ndarray) -> np.ndarray:
        """Return the hashes of each row's cell and of the adjacent cells with the closest boundaries."""
        coefficients = (
            mix64(np.arange(1, self.blocks * 8 + 1, dtype=np.uint64))
            .view(np.int64)
            .reshape(self.blocks, 8)
        )
        nearest = nearest_e8(points)
        # The hash is linear in the doubled coordinates, so moving along a root vector adds a constant to it.
        base_hash = ((2 * nearest).astype(np.int64) * coefficients).sum(axis=(1, 2))[
            :, None
        ]
        hash_deltas = (coefficients @ (2 * E8_ROOTS).astype(np.int64).T).ravel()
        probe_scores = ((points - nearest).reshape(-1, 8) @ E8_ROOTS.T).reshape(
            len(points), -1
        )
        cells = [base_hash]
        for _ in range(self.probes):
            nearest_facet = probe_scores.argmax(axis=1, keepdims=True)
            np.put_along_axis(probe_scores, nearest_facet, -np.inf, axis=1)
            cells.append(base_hash + hash_deltas[nearest_facet])
        return np.hstack(cells).view(np.uint64)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    scope: str | None = None,
    miss_rate: float = 1e-4,
    id_column: str = "vec_id",
    vector: str = "embedding",
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (lowest id in its connected component) and ``kept`` flag.

    Rows are linked if their cosine similarity is at least ``threshold``, their vectors have the same dimension and
    their ``scope`` column, if given, is equal and non-null. A pair exactly at the threshold is missed with
    probability about ``miss_rate``, closer pairs less often, and identical vectors never. Vectors that are null,
    empty or zero, or that contain a null or non-finite value, are never linked. Rows with duplicate or null ids are
    compared normally, but a null id never identifies a component. Empty input gives empty output, and other
    columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("The threshold and the miss rate must lie between 0 and 1.")
    scope_key = col(scope).cast("string") if scope else lit("")
    content = struct(
        concat_ws(":", size(vector), scope_key).alias("scope"),
        col(vector).alias("vector"),
    )
    scoped_vectors = vectors.select(
        col(id_column).alias("id"),
        when(is_valid_vector(col(vector)) & scope_key.isNotNull(), content).alias(
            "content"
        ),
    )
    dimension = coalesce(array_size("content.vector"), lit(0))
    scoped_vectors = with_identity(scoped_vectors, text_digest(to_json("content")))
    rows = materialize(scoped_vectors.select("id", "digest", dimension.alias("size")))

    contents = scoped_vectors.filter(col("content").isNotNull())
    hashing = LatticeHash.plan(rows.count(), threshold, miss_rate)
    keys = contents.select("handle", "content").mapInArrow(
        partial(_generate_lsh_keys, hashing), "handle bigint, key bigint"
    )
    compare = partial(_compare, threshold)
    components = find_similarity_components(
        rows, keys, contents, compare, count_links=True, block_nodes=block_nodes
    )
    is_canonical = col("id").eqNullSafe(col("component_id")).alias("kept")
    return with_component_ids(rows, components).select(
        col("id").alias(id_column), "n_links", "component_id", is_canonical
    )


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    """Round each coordinate; if the sum is odd, round the one with the largest rounding error the other way."""
    rounded = np.rint(points)
    error = points - rounded
    is_max_error = np.arange(8) == np.abs(error).argmax(axis=-1, keepdims=True)
    return rounded + is_max_error * np.copysign(
        rounded.sum(axis=-1, keepdims=True) % 2, error
    )


def _normalize_by_dimension(
    contents: pa.StructArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a row mask and the L2-normalized vectors for each distinct vector dimension."""
    vectors = contents.field("vector")
    dimensions = vectors.value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        matrix = as_matrix(vectors.filter(dimensions == dimension))
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        yield dimensions == dimension, matrix / np.linalg.norm(
            matrix, axis=1, keepdims=True
        )


def _generate_lsh_keys(
    hashing: LatticeHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), HASH_BATCH_SIZE):
            handles, contents = batch.slice(offset, HASH_BATCH_SIZE).columns
            scope_hashes = hash_strings(contents.field("scope"))
            for row_mask, unit_vectors in _normalize_by_dimension(contents):
                keys = (hashing.keys(unit_vectors) ^ scope_hashes[row_mask, None]).view(
                    np.int64
                )
                key_handles = np.repeat(handles.to_numpy()[row_mask], keys.shape[1])
                yield pa.record_batch({"handle": key_handles, "key": keys.ravel()})


def _compare(
    threshold: float,
    contents: pa.StructArray,
    left: np.ndarray,
    right: np.ndarray,
    wanted: np.ndarray,
) -> np.ndarray:
    scope_ids = contents.field("scope").dictionary_encode().indices.to_numpy()
    padded = np.zeros(
        (len(contents), contents.field("vector").value_lengths().to_numpy().max())
    )
    for row_mask, unit_vectors in _normalize_by_dimension(contents):
        padded[row_mask, : unit_vectors.shape[1]] = unit_vectors
    return (
        wanted
        & (scope_ids[left, None] == scope_ids[right])
        & (padded[left] @ padded[right].T >= threshold)
    )
