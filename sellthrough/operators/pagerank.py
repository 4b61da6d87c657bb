"""Weighted PageRank with a fixed number of iterations.

In every iteration each node receives the same teleport mass, which includes the mass of dangling nodes,
and its previous score propagates one step along the edges. A final score is therefore a sum over k of the
teleport mass added k iterations before the end, times the flow that reaches the node in k steps if every node
starts with 1. The flows do not depend on the teleport mass, so several steps can run in one Spark job over one
shuffle of the edges, with no global aggregation between them.
"""

from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from sellthrough.operators.joins import broadcast_if_small
from sellthrough.workspace import materialize

STEPS_PER_JOB = 5
EDGES_PER_SHARD = 200_000


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score every ``node`` of any type, given edges with ``source``, ``target`` and a positive ``weight``.

    The result includes each node's total ``weight_in`` and ``weight_out``. Scores start uniform and sum to 1.
    """
    edges = materialize(edges)
    indexed_nodes = materialize(
        _compute_node_stats(nodes, edges).withColumn(
            "id", monotonically_increasing_id()
        )
    )
    transitions = materialize(
        _compute_transition_weights(indexed_nodes, edges, damping)
    )
    flows = reduce(
        DataFrame.unionByName, _iterate_flows(indexed_nodes, transitions, iterations)
    )
    flow_by_step = dict(flows.groupBy("step").agg(F.sum("flow")).collect())
    teleport_mass = lit(_compute_teleport_mass(flow_by_step, iterations)[::-1])[
        col("step")
    ]
    scores = flows.groupBy("id").agg(F.sum(teleport_mass * col("flow")).alias("score"))
    return indexed_nodes.join(scores, "id").select(
        "node", "weight_in", "weight_out", "score"
    )


def _compute_node_stats(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each node's weighted in- and out-degree, and the shard count used to split a hub's outgoing edges."""
    endpoints = [
        edges.select(col("source").alias("node"), col("weight").alias("weight_out")),
        edges.select(col("target").alias("node"), col("weight").alias("weight_in")),
    ]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        endpoints,
        nodes.select("node"),
    )
    return unioned.groupBy("node").agg(
        *(
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("weight_in", "weight_out")
        ),
        ceil(count("weight_out") / EDGES_PER_SHARD).alias("shards"),
    )


def _compute_transition_weights(
    indexed_nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Map edges to numeric node ids and compute each edge's damped transition probability as ``share``."""
    sources = indexed_nodes.select(
        col("node").alias("source"), "id", "shards", "weight_out"
    )
    targets = indexed_nodes.select(
        col("node").alias("target"),
        col("id").alias("next_id"),
        col("shards").alias("next_shards"),
    )
    return (
        edges.join(sources, "source")
        .join(targets, "target")
        .select(
            "id",
            (pmod(xxhash64("next_id"), "shards") + 1).alias("shard"),
            "next_id",
            "next_shards",
            (damping * col("weight") / col("weight_out")).alias("share"),
        )
    )


def _iterate_flows(
    indexed_nodes: DataFrame, transitions: DataFrame, iterations: int
) -> Iterator[DataFrame]:
    """Yield batches of the ``flow`` reaching each node at each ``step``, starting from 1 at every node."""
    batch = indexed_nodes.select(
        "id", "shards", lit(1.0).alias("flow"), lit(0).alias("step")
    )
    yield batch
    for completed_steps in range(0, iterations, STEPS_PER_JOB):
        flow = batch.filter(col("step") == completed_steps)
        step_flows = []
        for step in range(
            completed_steps + 1, min(completed_steps + STEPS_PER_JOB, iterations) + 1
        ):
            flow = _propagate_flow(flow, transitions)
            step_flows.append(flow.withColumn("step", lit(step)))
        batch = materialize(reduce(DataFrame.unionByName, step_flows))
        yield batch


def _propagate_flow(flow: DataFrame, transitions: DataFrame) -> DataFrame:
    replicated_flow = flow.withColumn(
        "shard", explode(sequence(lit(1), greatest("shards", lit(1))))
    )
    contributions = replicated_flow.join(
        broadcast_if_small(transitions), ["id", "shard"]
    )
    by_target = contributions.groupBy(
        col("next_id").alias("id"), col("next_shards").alias("shards")
    )
    return by_target.agg(F.sum(col("flow") * col("share")).alias("flow"))


def _compute_teleport_mass(
    flow_by_step: Mapping[int, float], iterations: int
) -> list[float]:
    """Return each iteration's teleport mass: the score not propagated along edges, split evenly across nodes."""
    teleport_masses = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            mass * flow_by_step.get(lag, 0.0)
            for lag, mass in enumerate(reversed(teleport_masses), start=1)
        )
        teleport_masses.append((1 - propagated_mass) / flow_by_step.get(0, 1.0))
    return teleport_masses
