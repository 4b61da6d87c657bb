"""Compute connected components and link counts from blocking keys, without materializing candidate pairs.

1. Identical contents are deduplicated into one *node*, which is routed by a 64-bit hash, its *handle*.
2. Keys shared by several nodes are grouped by their lowest handle, the *leader*, into *neighbourhoods*. Near
   duplicates share most of their keys, so each is shuffled to a few leaders rather than once per key.
3. Each neighbourhood is hash-partitioned into blocks of bounded size. Each pair of blocks, a *tile*, is an
   independent unit of work, so a very large group of near duplicates is distributed across the cluster.
4. A tile returns one row per linked node, with its link count and one edge to its local component's root.
   A pair is counted only under its lowest common leader, so it is counted exactly once.

Counting links requires every tile. Finding components needs far fewer: blocks are first compared along a binary
tree, which connects a group of near duplicates in linear work. Only the remaining nodes are compared to all others.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    nullif,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from sellthrough.llm.frames import join_by_digest, apply_bloom_filter
from sellthrough.operators.components import with_component
from sellthrough.operators.joins import broadcast_if_small
from sellthrough.workspace import materialize

BLOCK_NODES = 2048
BLOCK_VALUES = 1 << 21

_SENTINEL_ID = 2**63 - 1
_NODE_SCHEMA = "struct<id: bigint, digest: binary>"

PairComparator = Callable[[pa.Array, np.ndarray, np.ndarray, np.ndarray], np.ndarray]
"""Takes contents, two index arrays into them and a mask of candidate pairs, and returns the mask of linked pairs."""


def with_identity(contents: DataFrame, digest: Column) -> DataFrame:
    """Add the ``digest`` that identifies each content and its 64-bit hash, ``handle``, which may collide."""
    return contents.withColumn("digest", digest).withColumn(
        "handle", xxhash64("digest")
    )


def find_similarity_components(
    df: DataFrame,
    keys: DataFrame,
    contents: DataFrame,
    compare: PairComparator,
    count_links: bool,
    block_nodes: int = BLOCK_NODES,
    min_shared_keys: Column | None = None,
) -> DataFrame:
    """Return each linked ``digest`` with its component's ``lowest_id`` and, if ``count_links`` is set, ``n_links``.

    ``df`` is a materialized table of ``id``, content ``digest`` and content ``size`` in values. Rows of size 0
    never link; otherwise, equal digests always do. ``contents`` holds each ``content`` with the `with_identity`
    columns, and ``keys`` pairs a ``handle`` with a long ``key``. Contents are candidates only if they share a key,
    or ``min_shared_keys`` keys (an expression over ``size``) if given. ``compare`` verifies the candidates.

    ``is_root`` is true for exactly one content per linked component, one with the lowest id. ``copies`` is the
    row count of the digest.
    """
    lowest_id = coalesce(F.min("id").cast("long"), lit(_SENTINEL_ID))
    nodes = materialize(
        df.filter(col("size") > 0)
        .groupBy("digest", "size")
        .agg(lowest_id.alias("id"), count("*").alias("copies"))
        .transform(with_identity, col("digest"))
    )
    members = _build_neighbourhoods(
        nodes, keys, lit(1) if min_shared_keys is None else min_shared_keys
    )
    comparator = _TileComparator(contents, compare, block_nodes)
    linked = (
        _resolve_components(comparator.links(members, _all_partner_blocks()))
        if count_links
        else comparator.components(members)
    )

    groups = nodes.join(linked, "digest", "left").select(
        "digest",
        "copies",
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        nullif(coalesce("root.id", "id"), lit(_SENTINEL_ID)).alias("lowest_id"),
        (coalesce("root.digest", "digest") == col("digest")).alias("is_root"),
    )
    groups = groups.filter(col("n_links") > 0)
    return materialize(groups if count_links else groups.drop("n_links"))


def with_component_ids(df: DataFrame, components: DataFrame) -> DataFrame:
    """Join the `find_similarity_components` result to its input. Unlinked rows use their own id as ``component_id``."""
    joined = join_by_digest(df, components, "id")
    joined = (
        joined.fillna(0, ["n_links"]) if "n_links" in components.columns else joined
    )
    return joined.withColumn("component_id", least("lowest_id", col("id").cast("long")))


def _build_neighbourhoods(
    nodes: DataFrame, keys: DataFrame, min_shared_keys: Column
) -> DataFrame:
    """Return one row per node and ``leader``. The largest group already compared under a lower leader is ``settled``."""
    handle_ranges = keys.groupBy("key").agg(
        F.min("handle").alias("leader"), F.max("handle").alias("last")
    )
    shared = materialize(handle_ranges.filter(col("leader") < col("last")).drop("last"))
    grouped = (
        apply_bloom_filter(keys, shared, "key")
        .join(broadcast_if_small(shared), "key")
        .groupBy("handle", "leader")
    )
    node_window = Window.partitionBy("handle")
    members = grouped.count().select(
        "handle",
        "leader",
        nullif(F.min("leader").over(node_window), col("leader")).alias("group"),
        F.sum("count").over(node_window).alias("shared_keys"),
    )
    has_enough_keys = col("shared_keys") >= min_shared_keys * col("copies")
    return _mark_largest_group(
        members.join(nodes, "handle")
        .filter(has_enough_keys)
        .drop("handle", "shared_keys")
    )


def _mark_largest_group(members: DataFrame) -> DataFrame:
    """Mark each neighbourhood's largest ``group`` as ``settled``. Nodes in the same group need not be compared."""
    members = materialize(members)
    group_sizes = (
        members.filter(col("group").isNotNull()).groupBy("leader", "group").count()
    )
    largest = materialize(
        group_sizes.groupBy("leader").agg(max_by("group", "count").alias("largest"))
    )
    is_settled = coalesce(col("group") == col("largest"), lit(False))
    marked = members.join(broadcast_if_small(largest), "leader", "left").withColumn(
        "settled", is_settled
    )
    return materialize(marked.drop("group", "largest"))


def _resolve_components(edges: DataFrame) -> DataFrame:
    """Return the ``digest``, total ``links`` and component ``root`` of each linked node in the tile output."""
    nodes = edges.groupBy("node").agg(F.sum("links").alias("links"))
    return with_component(nodes, edges, [], "node", "root").withColumn(
        "digest", col("node.digest")
    )


def _all_partner_blocks() -> Column:
    """Pair a block with all blocks, skipping pairs of settled blocks, which are numbered after the ``loose`` ones."""
    return sequence(
        lit(0),
        when(col("block") < col("loose"), col("blocks")).otherwise(col("loose")) - 1,
    )


def _tree_partner_blocks() -> Column:
    """Pair a block with itself and with its parent and children in a binary tree."""
    block = col("block")
    partners = array_distinct(
        array(shiftright(block, 1), block, 2 * block, 2 * block + 1)
    )
    return F.filter(partners, lambda partner: partner < col("blocks"))


@dataclass(frozen=True)
class _TileComparator:
    """Groups the contents of neighbourhood members into tiles and compares them within each tile."""

    contents: DataFrame
    compare: PairComparator
    block_nodes: int

    def components(self, members: DataFrame) -> DataFrame:
        """Return exact components, skipping pairs already connected in a neighbourhood's largest component."""
        linked = _resolve_components(self.links(members, _tree_partner_blocks()))
        # With at most two blocks, the tree pass already covers every tile.
        pending_leaders = materialize(
            self._block_counts(members).filter(col("blocks") > 2).select("leader")
        )
        if pending_leaders.isEmpty():
            return linked
        linked = materialize(linked)
        pending = members.join(broadcast_if_small(pending_leaders), "leader").join(
            linked, "digest", "left"
        )
        pending = pending.select(
            *members.columns, coalesce("root.digest", "digest").alias("group")
        )
        new_edges = self.links(_mark_largest_group(pending), _all_partner_blocks())
        return _resolve_components(
            new_edges.unionByName(
                linked.select("node", col("root").alias("other"), "links")
            )
        )

    def links(self, members: DataFrame, partners: Column) -> DataFrame:
        """Compare each block with its ``partners`` and return one row per linked node in each tile."""
        assignments = self._seats(members)
        compare = self.compare
        contents = apply_bloom_filter(
            self.contents.select("digest", "content"), assignments, "digest"
        ).dropDuplicates(["digest"])
        node_columns = ["id", "digest", "copies", "content"]
        assigned = contents.join(broadcast_if_small(assignments), "digest").select(
            *node_columns, col("seats.leader").alias("leaders"), inline("seats")
        )
        tiles = assigned.withColumn("partner", explode(partners)).select(
            *node_columns,
            *("leaders", "leader", "block"),
            least("block", "partner").alias("low_block"),
            greatest("block", "partner").alias("high_block"),
        )

        def link_tile(key: tuple, tile: pa.Table) -> pa.Table:
            return _link_tile(compare, tile, *(part.as_py() for part in key))

        tiles = tiles.groupBy("leader", "low_block", "high_block")
        return materialize(
            tiles.applyInArrow(
                link_tile, f"node {_NODE_SCHEMA}, other {_NODE_SCHEMA}, links bigint"
            )
        )

    def _seats(self, members: DataFrame) -> DataFrame:
        """Assign nodes to blocks. ``seats`` lists each of a node's leaders, its block counts and the assigned block."""
        digest_hash = F.hash("digest")
        n_loose = col("loose")
        block = when(
            col("settled"), n_loose + pmod(digest_hash, col("blocks") - n_loose)
        ).otherwise(pmod(digest_hash, n_loose))
        assignments = collect_list(
            struct("leader", "loose", "blocks", block.alias("block"))
        )
        joined = members.join(
            broadcast_if_small(materialize(self._block_counts(members))), "leader"
        )
        return materialize(
            joined.groupBy("id", "digest", "copies").agg(assignments.alias("seats"))
        )

    def _block_counts(self, members: DataFrame) -> DataFrame:
        """Count the total (``blocks``) and unsettled (``loose``) blocks of each neighbourhood with pairs to compare."""

        def count_blocks(condition: Column) -> Column:
            n_values = F.sum(when(condition, least("size", lit(BLOCK_VALUES))))
            return ceil(
                greatest(
                    count_if(condition) / self.block_nodes, n_values / BLOCK_VALUES
                )
            ).cast("int")

        n_loose = count_blocks(~col("settled"))
        n_settled = count_blocks(col("settled"))
        counts = members.groupBy("leader").agg(
            n_loose.alias("loose"),
            (n_loose + n_settled).alias("blocks"),
            count("*").alias("nodes"),
        )
        return counts.filter((col("nodes") > 1) & (col("loose") > 0)).drop("nodes")


def _link_tile(
    compare: PairComparator,
    tile: pa.Table,
    leader: int,
    low_block: int,
    high_block: int,
) -> pa.Table:
    tile = (
        tile.sort_by([("id", "ascending"), ("digest", "ascending")])
        .combine_chunks()
        .to_batches()[0]
    )
    blocks = tile["block"].to_numpy()
    copies = tile["copies"].to_numpy()
    left = np.flatnonzero(blocks == low_block)
    right = np.flatnonzero(blocks == high_block)
    candidates = ~_has_lower_common_leader(tile["leaders"], leader, left, right)
    if low_block == high_block:
        candidates = np.triu(candidates, 1)
    linked = (
        compare(tile["content"], left, right, candidates)
        if candidates.any()
        else candidates
    )

    link_counts = np.zeros(len(tile), np.int64)
    link_counts[left] += np.einsum("ij,j->i", linked, copies[right])
    link_counts[right] += np.einsum("ij,i->j", linked, copies[left])
    nodes = tile.select(["id", "digest"]).to_struct_array()
    roots = nodes.take(_find_local_roots(len(tile), left, right, linked))
    return pa.table({"node": nodes, "other": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _has_lower_common_leader(
    leaders: pa.ListArray, leader: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs that share a lower leader and are therefore compared in another neighbourhood."""
    values = leaders.flatten().to_numpy()
    is_lower = values < leader
    node_idx = leaders.value_parent_indices().to_numpy()[is_lower]
    leader_idx = np.unique(values[is_lower], return_inverse=True)[1]
    shares_leader = np.zeros((len(left), len(right)), bool)
    for chunk in np.unique(leader_idx // BLOCK_NODES):
        in_chunk = leader_idx // BLOCK_NODES == chunk
        columns = leader_idx[in_chunk] % BLOCK_NODES
        membership = np.zeros((len(leaders), columns.max() + 1), np.float32)
        membership[node_idx[in_chunk], columns] = 1
        shares_leader |= membership[left] @ membership[right].T > 0
    return shares_leader


def _find_local_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray, linked: np.ndarray
) -> np.ndarray:
    """Return the lowest node index reachable from each node, using only the links within the tile."""
    masked_min = partial(np.min, where=linked, initial=n_nodes)
    roots = np.arange(n_nodes)
    while True:
        new_roots = roots.copy()
        np.minimum.at(
            new_roots,
            roots[left],
            masked_min(np.broadcast_to(roots[right], linked.shape), axis=1),
        )
        np.minimum.at(
            new_roots,
            roots[right],
            masked_min(np.broadcast_to(roots[left, None], linked.shape), axis=0),
        )
        new_roots = new_roots[new_roots]
        if np.array_equal(new_roots, roots):
            return roots
        roots = new_roots
