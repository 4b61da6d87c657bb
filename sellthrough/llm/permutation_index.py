"""Approximate nearest neighbour search by Euclidean distance, using a permutation index.

See Amato and Savino, "Approximate Similarity Search in Metric Spaces using Inverted Files" (2008). Nearby vectors
rank a fixed set of pivots in nearly the same order. Each vector is added to the posting lists of its nearest
pivots, along with each pivot's position. A query reads the posting lists of its own nearest pivots, ranks the
vectors by the Spearman footrule between the two orders, and reranks the top candidates by exact distance.

The index is sharded by nearest pivot. A query searches its home shard first, and then only the shards that could
contain a closer vector than those found there. Queries are sent to each shard in blocks of bounded size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from sellthrough.functions.columns import hash_to_unit_interval
from sellthrough.llm.pivot_cells import (
    VoronoiCells,
    order_by_greedy_tour,
    find_nearest_pivots,
)
from sellthrough.llm.vectors import as_matrix, is_valid_vector
from sellthrough.llm.words import lengths_to_offsets, concat_ranges
from sellthrough.operators.joins import broadcast_if_small, lookup_join
from sellthrough.operators.ordering import top_n
from sellthrough.workspace import materialize

QUERY_BLOCK = 8192
INITIAL_RERANK_DEPTH = 12

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class PermutationIndex:
    """Voronoi cells and materialized ``entries``: each ``id`` with its ``vector``, ``shard`` and ordered ``pivots``."""

    cells: VoronoiCells
    depth: int
    entries: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        pivots: int = 1024,
        depth: int = 96,
        shard_size: int = 8192,
        id_column: str = "vec_id",
        vector: str = "embedding",
    ) -> "PermutationIndex":
        """Index each vector under its ``depth`` nearest pivots, using a hash-based sample of up to ``pivots`` rows.

        Rows with a null id are dropped, as are vectors that are null or zero, contain a null or non-finite
        component, or do not have the most common dimension. Rows are deduplicated by id, keeping the minimum vector.
        Other columns are ignored, and an empty index returns no results.
        """
        if not 0 < pivots <= 2**15:
            raise ValueError("An index takes 1 to 32,768 pivots.")
        valid_vectors = _filter_valid_vectors(vectors, id_column, vector)
        dimension_counts = valid_vectors.groupBy(
            F.size("vector").alias("length")
        ).count()
        dimension, _ = dimension_counts.orderBy(desc("count"), "length").first() or (
            1,
            0,
        )
        rows = materialize(_deduplicate_by_id(valid_vectors, dimension))

        row_count = rows.count()
        id_hash = hash_to_unit_interval("id")
        sample = (
            rows.filter(id_hash * row_count <= 2 * pivots)
            .orderBy(id_hash)
            .limit(pivots)
            .toArrow()["vector"]
        )
        pivot_vectors = (
            order_by_greedy_tour(np.unique(as_matrix(sample), axis=0))
            if len(sample)
            else np.zeros((1, dimension))
        )
        depth = min(depth, len(pivot_vectors))
        entries = materialize(
            rows.withColumn("pivots", _pivot_order(pivot_vectors, depth))
        )

        cell_sizes = np.zeros(len(pivot_vectors), np.int64)
        for cell, size in entries.groupBy(col("pivots")[0]).count().collect():
            cell_sizes[cell] = size
        cells = VoronoiCells(pivot_vectors, cell_sizes, shard_size)
        return cls(
            cells,
            depth,
            materialize(
                entries.withColumn("shard", cells.shard_of(col("pivots")[0], "id"))
            ),
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        id_column: str = "vec_id",
        vector: str = "embedding",
        exhaustive: bool = False,
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query.

        The result has ``query_id``, a 1-based ``rank``, the neighbour's id and the distance as ``score``.
        Self-matches are excluded, ties go to the smaller id, and queries are filtered and deduplicated as in `build`.
        The rerank depth doubles until the results stop changing. ``exhaustive`` reranks every vector.
        """
        valid_queries = _deduplicate_by_id(
            _filter_valid_vectors(queries, id_column, vector),
            self.cells.pivots.shape[1],
        )
        home_shard = self.cells.shard_of(_pivot_order(self.cells.pivots, 1)[0], "id")
        valid_queries = materialize(valid_queries.withColumn("home", home_shard))
        infinity = lit(math.inf)
        home_probes = valid_queries.withColumns(
            {"shard": col("home"), "radius": infinity}
        )
        home_results = materialize(self._visit(home_probes, k, exhaustive))

        radius = infinity if exhaustive else when(count("*") == k, F.max("score"))
        radii = home_results.groupBy(col("query_id").alias("id")).agg(
            radius.alias("radius")
        )
        with_radius = valid_queries.join(radii, "id", "left").withColumn(
            "radius", coalesce("radius", infinity)
        )
        routed = materialize(
            with_radius.withColumn("runs", self.cells.shards_within("vector", "radius"))
        )
        other_probes = routed.select(*with_radius.columns, inline("runs"))
        other_probes = other_probes.withColumn(
            "shard", explode(sequence("first", "last"))
        ).filter("shard != home")

        candidates = home_results.union(self._visit(other_probes, k, exhaustive))
        top_k = top_n(candidates, ["query_id"], ["score", "id"], k)
        return top_k.select("query_id", "rank", col("id").alias(id_column), "score")

    def recall(
        self,
        queries: DataFrame,
        k: int = 10,
        id_column: str = "vec_id",
        vector: str = "embedding",
    ) -> float:
        """Return the recall@k of `search` on these queries, or 1 if they have no true neighbours."""
        approx, exact = (
            self.search(queries, k, id_column, vector, exhaustive)
            for exhaustive in (False, True)
        )
        hits = exact.join(
            approx.select("query_id", id_column, lit(1).alias("hit")),
            ["query_id", id_column],
            "left",
        )
        return hits.agg(
            coalesce(try_divide(count("hit"), count("*")), lit(1.0))
        ).first()[0]

    def _visit(self, probes: DataFrame, k: int, exhaustive: bool) -> DataFrame:
        """Search each query's ``shard`` within its ``radius``. Shards with no queries are pruned."""
        probes = probes.select("id", "vector", "radius", "shard")
        block_counts = materialize(
            probes.groupBy("shard").agg(ceil(count("*") / QUERY_BLOCK).alias("blocks"))
        )
        probes = lookup_join(probes, block_counts, ["shard"]).withColumn(
            "block", pmod(xxhash64("id"), "blocks")
        )
        entries = self.entries.join(broadcast_if_small(block_counts), "shard")
        entries = entries.withColumn(
            "block", explode(sequence(lit(0), col("blocks") - 1))
        )
        search = partial(_search_shard, self.cells.pivots, self.depth, k, exhaustive)

        def search_block(block: pa.Table, shard: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                search(block, shard), _RESULT_SCHEMA
            ).combine_chunks()

        blocks, shards = (
            df.drop("blocks").groupBy("shard", "block") for df in (probes, entries)
        )
        return blocks.cogroup(shards).applyInArrow(
            search_block, "query_id bigint, id bigint, score double"
        )


class InvertedIndex:
    """Posting lists that map each pivot to the rows that list it and its position in each row's pivot order."""

    def __init__(self, orders: np.ndarray, pivots: int) -> None:
        self.count, self.depth = orders.shape
        self.rows, self.positions = np.divmod(
            np.argsort(orders.ravel(), kind="stable"), self.depth
        )
        self.lengths = np.bincount(orders.ravel(), minlength=pivots)
        self.starts = lengths_to_offsets(self.lengths)

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """Return each row's Spearman footrule distance from ``order``, ranking unlisted pivots just after the last.

        This is computed as the distance between two disjoint orders, minus a reduction for each shared pivot.
        """
        postings = concat_ranges(self.starts[order], self.lengths[order])
        max_positions = np.maximum(
            self.positions[postings],
            np.repeat(np.arange(self.depth), self.lengths[order]),
        )
        reductions = np.bincount(
            self.rows[postings], self.depth - max_positions, self.count
        )
        max_distance = self.depth * (self.depth + 1)
        return (max_distance - 2 * reductions).astype(np.min_scalar_type(max_distance))


def _filter_valid_vectors(vectors: DataFrame, id_column: str, vector: str) -> DataFrame:
    rows = vectors.select(
        col(id_column).cast("long").alias("id"), col(vector).alias("vector")
    )
    return rows.filter(col("id").isNotNull() & is_valid_vector(col("vector")))


def _deduplicate_by_id(df: DataFrame, dimension: int) -> DataFrame:
    return (
        df.filter(F.size("vector") == dimension)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _pivot_order(pivots: np.ndarray, depth: int) -> Column:
    def rank_pivots(vectors: pa.Array) -> pa.Array:
        orders = find_nearest_pivots(as_matrix(vectors), pivots, depth)
        return pa.FixedSizeListArray.from_arrays(orders.ravel(), depth).cast(
            pa.list_(pa.int16())
        )

    return arrow_udf(rank_pivots, "array<smallint>")("vector")


def _search_shard(
    pivots: np.ndarray,
    depth: int,
    k: int,
    exhaustive: bool,
    block: pa.Table,
    shard: pa.Table,
) -> Iterator[pa.RecordBatch]:
    if not (len(block) and len(shard)):
        return
    shard = shard.sort_by("id")
    ids = shard["id"].to_numpy()
    matrix = as_matrix(shard["vector"])
    queries = as_matrix(block["vector"])
    index = InvertedIndex(
        shard["pivots"].combine_chunks().flatten().to_numpy().reshape(-1, depth),
        len(pivots),
    )
    orders = find_nearest_pivots(queries, pivots, depth)
    for query_id, radius, query, order in zip(
        block["id"].to_numpy(), block["radius"].to_numpy(), queries, orders
    ):
        candidates = np.argsort(index.footrule(order), kind="stable")
        candidates = candidates[ids[candidates] != query_id]
        rows, scores = _rerank(
            matrix,
            query,
            candidates,
            k,
            len(candidates) if exhaustive else INITIAL_RERANK_DEPTH * k,
        )
        rows = rows[scores <= radius]
        scores = scores[scores <= radius]
        yield pa.record_batch(
            [np.full(len(rows), query_id), ids[rows], scores], schema=_RESULT_SCHEMA
        )


def _rerank(
    matrix: np.ndarray, query: np.ndarray, candidates: np.ndarray, k: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest rows and their exact distances, doubling ``limit`` until the top ``k`` stop improving."""
    rows = candidates[:0]
    scores = np.empty(0)
    start = 0
    while start < len(candidates):
        batch = candidates[start:limit]
        rows = np.append(rows, batch)
        scores = np.append(scores, np.sqrt(((matrix[batch] - query) ** 2).sum(axis=1)))
        top_k = np.lexsort((rows, scores))[:k]
        improved = top_k.max() >= len(rows) - len(batch)
        rows = rows[top_k]
        scores = scores[top_k]
        start = limit if improved else len(candidates)
        limit = 2 * limit
    return rows, scores
