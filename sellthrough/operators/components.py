"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count never grows,
and the number of iterations grows only with the logarithm of a component's size, even for a long chain.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from sellthrough.operators.joins import broadcast_if_small, with_group_aggregate
from sellthrough.workspace import materialize


def with_component(
    nodes: DataFrame,
    edges: DataFrame,
    group_keys: Sequence[str],
    node_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the minimum node id in each node's component. An isolated node gets its own id.

    ``edges`` connects ``node_col`` to the ``other`` column within each group. ``group_keys`` must be non-null.
    """
    canonical_edges = edges.filter(col(node_col) != col("other")).select(
        *group_keys,
        greatest(node_col, "other").alias("high"),
        least(node_col, "other").alias("low")
    )
    canonical_edges = materialize(canonical_edges.distinct())
    while not _is_star_forest(canonical_edges, group_keys):
        canonical_edges = materialize(
            _small_star(_large_star(canonical_edges, group_keys), group_keys)
        )
    components = canonical_edges.select(
        *group_keys, col("high").alias(node_col), col("low").alias(output_col)
    )
    return nodes.join(
        broadcast_if_small(components), [*group_keys, node_col], "left"
    ).withColumn(output_col, coalesce(output_col, node_col))


def _symmetrize_edges(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return each edge in both directions."""
    directions = (
        struct(col(a).alias("node"), col(b).alias("other"))
        for a, b in [("high", "low"), ("low", "high")]
    )
    return edges.select(*group_keys, inline(array(*directions)))


def _large_star(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    neighbours = with_group_aggregate(
        _symmetrize_edges(edges, group_keys),
        [*group_keys, "node"],
        "other",
        F.min,
        lowest="other",
    )
    larger_neighbours = neighbours.filter(col("other") > col("node"))
    return larger_neighbours.select(
        *group_keys, col("other").alias("high"), least("node", "lowest").alias("low")
    )


def _small_star(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    smaller_neighbours = with_group_aggregate(
        edges, [*group_keys, "high"], "low", F.min, lowest="low"
    )
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return smaller_neighbours.select(
        *group_keys, high.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame, group_keys: Sequence[str]) -> bool:
    """Check for convergence: every node with a smaller neighbour must have degree 1."""
    by_node = _symmetrize_edges(edges, group_keys).groupBy(*group_keys, "node")
    node_status = by_node.agg(
        ((F.min("other") < col("node")) & (count("*") > 1)).alias("unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
