"""Partition vectors into bounded-size shards that preserve locality, so a search can prune distant shards.

A pivot's Voronoi *cell* contains the vectors whose nearest pivot it is. Cells are ordered so that neighbours are
adjacent, then split into shards: small cells share a shard, and a large cell is hash-partitioned across several.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from sellthrough.functions.columns import ColumnLike
from sellthrough.llm.vectors import as_matrix
from sellthrough.llm.words import lengths_to_offsets, mix64

PIVOT_RANKING_BATCH_SIZE = 1024

_ROUNDING_TOLERANCE = 1e-6


def find_nearest_pivots(
    matrix: np.ndarray, pivots: np.ndarray, depth: int
) -> np.ndarray:
    """Return the indices of each row's ``depth`` nearest pivots, nearest first."""
    orders = []
    for start in range(0, len(matrix), PIVOT_RANKING_BATCH_SIZE):
        distances = _squared_distances(
            matrix[start : start + PIVOT_RANKING_BATCH_SIZE], pivots
        )
        nearest = np.argpartition(distances, depth - 1)[:, :depth]
        orders.append(
            np.take_along_axis(
                nearest, np.take_along_axis(distances, nearest, 1).argsort(), 1
            )
        )
    return np.vstack(orders).astype(np.int32)


def order_by_greedy_tour(pivots: np.ndarray) -> np.ndarray:
    """Order the pivots by a greedy tour that always moves to the nearest unvisited pivot."""
    centred, tour = pivots - pivots.mean(axis=0), [0]
    squared_norms = (centred**2).sum(axis=1)
    while len(tour) < len(pivots):
        squared_norms[tour[-1]] = np.inf
        tour.append((squared_norms - centred @ (2 * centred[tour[-1]])).argmin())
    return pivots[tour]


@dataclass(frozen=True)
class VoronoiCells:
    """Shard layout defined by the ``pivots``, the vector count of each cell and the target shard size."""

    pivots: np.ndarray
    sizes: np.ndarray
    shard_size: int

    def shard_of(self, cell: ColumnLike, row_id: ColumnLike) -> Column:
        """Return a row's shard, based on its cell and a hash of its id."""

        def assign_shards(cells: pa.Array, ids: pa.Array) -> pa.Array:
            cells = cells.to_numpy()
            id_hashes = mix64(ids.to_numpy().view(np.uint64)).view(np.int64)
            positions = lengths_to_offsets(self.sizes)[cells] + id_hashes % np.maximum(
                self.sizes[cells], 1
            )
            return pa.array(positions // self.shard_size)

        return arrow_udf(assign_shards, "bigint")(cell, row_id)

    def shards_within(self, vector: ColumnLike, radius: ColumnLike) -> Column:
        """Return the disjoint shard ranges, ``first`` to ``last``, that may contain a vector within the radius."""

        def find_shard_ranges(vectors: pa.Array, radii: pa.Array) -> pa.Array:
            batches = (
                slice(start, start + PIVOT_RANKING_BATCH_SIZE)
                for start in range(0, len(vectors), PIVOT_RANKING_BATCH_SIZE)
            )
            cell_masks = (
                self.reached(as_matrix(vectors[batch]), radii[batch].to_numpy())
                for batch in batches
            )
            return pa.concat_arrays([self._runs(cell_mask) for cell_mask in cell_masks])

        return arrow_udf(
            find_shard_ranges, "array<struct<first: bigint, last: bigint>>"
        )(vector, radius)

    def reached(self, matrix: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return a mask, per row, of the non-empty cells that a ball of its radius may intersect.

        A cell lies entirely beyond the hyperplane that bisects its pivot and the row's nearest pivot, so a ball
        that does not reach that hyperplane contains none of the cell's vectors.
        """
        distances = _squared_distances(matrix, self.pivots)
        pivot_distances = np.sqrt(
            _squared_distances(self.pivots[distances.argmin(axis=1)], self.pivots)
        )
        excess = (
            distances
            - distances.min(axis=1, keepdims=True)
            - _ROUNDING_TOLERANCE * distances.max(axis=1, keepdims=True)
        )
        plane_distances = np.divide(
            excess,
            2 * pivot_distances,
            out=np.zeros_like(excess),
            where=pivot_distances > 0,
        )
        return ~(plane_distances > radii[:, None]) & (self.sizes > 0)

    def _runs(self, cell_mask: np.ndarray) -> pa.Array:
        offsets = lengths_to_offsets(self.sizes)
        last_shards = np.where(cell_mask, (offsets[1:] - 1) // self.shard_size, -1)
        next_uncovered = np.pad(
            np.maximum.accumulate(last_shards, axis=1)[:, :-1] + 1, ((0, 0), (1, 0))
        )
        first_shards = np.maximum(offsets[:-1] // self.shard_size, next_uncovered)
        non_empty = first_shards <= last_shards
        ranges = pa.StructArray.from_arrays(
            [first_shards[non_empty], last_shards[non_empty]], ["first", "last"]
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(non_empty.sum(axis=1)).astype(np.int32), ranges
        )


def _squared_distances(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    centroid = pivots.mean(axis=0)
    matrix = matrix - centroid
    pivots = pivots - centroid
    return np.maximum(
        (matrix**2).sum(axis=1, keepdims=True)
        + (pivots**2).sum(axis=1)
        - 2 * matrix @ pivots.T,
        0,
    )
