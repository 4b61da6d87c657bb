"""Pack pieces of token ids into as few fixed-length sequences as possible.

Packing patterns are fitted to the global length histogram by non-negative least squares. Each piece's sequence
and offset are then computed from its rank among pieces of the same length, so the packing is global even though
each task holds only one range partition of a single sort.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from sellthrough.llm.pack_patterns import PackingPattern, plan_patterns
from sellthrough.operators.ordering import with_rank
from sellthrough.workspace import materialize

_SLOT_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in ("length", "first", "end", "each", "sequence", "offset")
)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps between pieces.

    Requires a ``length`` column and raises ``ValueError`` if any length is null or outside 1 to ``capacity``.
    Pieces of equal length are ordered by row hash, so results are deterministic, and duplicate rows each get their
    own position. Empty input gives empty output. Existing ``sequence_id`` and ``offset`` columns are overwritten,
    and all other columns pass through.
    """
    rows = pieces.select(
        struct("*").alias("row"), col("length").cast("long").alias("length")
    )
    # The materialized serial number only breaks ties between duplicate rows, so the sort can spread them over tasks.
    rows = materialize(rows.withColumn("serial", monotonically_increasing_id()))
    ranked = with_rank(rows, ["length"], [xxhash64(to_json("row")), "serial"])
    plan = plan_patterns(_build_length_histogram(ranked, capacity))
    # Safe to broadcast: the number of slots depends only on the capacity, not on the number of pieces.
    slots = broadcast(
        pieces.sparkSession.createDataFrame(
            pa.Table.from_pylist(list(_iter_slots(plan)), _SLOT_SCHEMA)
        )
    )

    index_in_slot = col("rank") - 1 - col("first")
    assigned = ranked.join(slots, "length").filter(
        (index_in_slot >= 0) & (col("rank") <= col("end"))
    )
    packed_row = (
        col("row")
        .withField(
            "sequence_id",
            col("sequence") + call_function("div", index_in_slot, col("each")),
        )
        .withField(
            "offset", col("offset") + index_in_slot % col("each") * col("length")
        )
    )
    return assigned.select(packed_row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return one row per sequence with its unpadded ``ids`` and its ``pieces`` (document id, offset and length)."""
    piece = struct("offset", "length", id_column, "ids")
    sequences = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _build_length_histogram(df: DataFrame, capacity: int) -> np.ndarray:
    length_bucket = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in df.groupBy(length_bucket).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}.")
    return histogram


def _iter_slots(plan: list[PackingPattern]) -> Iterator[dict[str, int]]:
    """Yield one slot per run of each pattern, with the range of ranks it covers among pieces of that length."""
    assigned_counts, sequence_id = Counter(), 0
    for pattern in plan:
        offset = 0
        for length, pieces_per_sequence in pattern.runs:
            start = assigned_counts[length]
            assigned_counts[length] += pieces_per_sequence * pattern.repeats
            yield dict(
                zip(
                    _SLOT_SCHEMA.names,
                    (
                        length,
                        start,
                        assigned_counts[length],
                        pieces_per_sequence,
                        sequence_id,
                        offset,
                    ),
                )
            )
            offset += pieces_per_sequence * length
        sequence_id += pattern.repeats
