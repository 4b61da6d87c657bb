"""Format pairs of a chosen and a rejected conversation for preference training, in built-in expressions only.

The turns with which both begin are rendered once, as the prompt. What follows on each side is its completion,
with a mask that marks the characters on which the loss is taken.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    exists,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from sellthrough.functions.columns import integer_divide
from sellthrough.operators.joins import broadcast_if_small, lookup_join
from sellthrough.operators.ordering import with_rank
from sellthrough.workspace import materialize

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written: ``opening``, role, ``divider``, text, ``closing``, ``separator``. ChatML by default."""

    opening: str = "<|im_start|>"
    divider: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        """The text of an array of turns."""
        ending = lit(self.closing + self.separator)
        return array_join(
            transform(
                turns, lambda turn: concat(self._header(turn), turn.text, ending)
            ),
            "",
        )

    def mask(self, turns: Column) -> Column:
        """Where, in `render`'s text, the trained role's texts and their closing marks start and end."""

        def advance(state: Column, turn: Column) -> Column:
            start = state.offset + length(self._header(turn))
            end = start + length(turn.text) + len(self.closing)
            extended = array_append(
                state.spans, struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn.role == self.trained_role, extended).otherwise(
                state.spans
            )
            return struct(
                (end + len(self.separator)).alias("offset"), spans.alias("spans")
            )

        blank = struct(lit(0), array()).cast(
            "struct<offset: long, spans: array<struct<start: long, end: long>>>"
        )
        return aggregate(turns, blank, advance, lambda state: state.spans)

    def _header(self, turn: Column) -> Column:
        return concat(lit(self.opening), turn.role, lit(self.divider))


def format_preferences(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1024,
    id_column: str = "conv_id",
) -> DataFrame:
    """Per pair: ``shared_turns``, ``prompt``, ``chosen`` and ``rejected`` with a mask each, and ``trainable``.

    ``turns`` holds the pair's id, ``side`` (one of `SIDES`), ``turn`` (any numbers that order that side), ``role`` and
    ``text``. A mask lists ``start`` and exclusive ``end`` in code points of its completion. A pair is trainable if
    both masks hold something, which equal conversations and a missing side do not. Texts are written verbatim.

    A pair has one row, ``part`` 0, and a further one for every ``part_turns`` turns beyond, so that no row or task
    holds an unbounded conversation. Its prompt and completions are then those of its parts, in order, and all
    parts bear the whole pair's ``trainable``.

    Rows without an id, a turn or a known side cannot be placed and are left out. A null text is empty, a null
    role is the template's unknown one, repeated rows count once, and turns of one number are ordered by role and
    text. No rows give no rows, and other columns are ignored.
    """
    placed = turns.filter(
        col(id_column).isNotNull() & col("turn").isNotNull() & col("side").isin(*SIDES)
    )
    placed = placed.select(
        col(id_column).alias("id"),
        "side",
        "turn",
        coalesce("role", lit(template.unknown_role)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    return _group_into_chunks(placed, part_turns, template.trained_role).select(
        col("id").alias(id_column),
        "part",
        col("shared").cast("long").alias("shared_turns"),
        template.render(F.slice("chosen", 1, col("shared"))).alias("prompt"),
        *(template.render(_completion(side)).alias(side) for side in SIDES),
        *(template.mask(_completion(side)).alias(f"{side}_mask") for side in SIDES),
        "trainable",
    )


def _group_into_chunks(
    turns: DataFrame, part_turns: int, trained_role: str
) -> DataFrame:
    """The `_sides` of every part, how many of its turns are ``shared``, and whether its pair is ``trainable``.

    A pair that fits one part is shuffled once. Only longer ones are numbered first, by a sort across the cluster.
    """
    chosen, rejected = (
        exists(_completion(side), lambda turn: turn.role == trained_role)
        for side in SIDES
    )
    lengths = turns.groupBy("id").agg(
        greatest(*(count_if(col("side") == side) for side in SIDES)).alias("turns")
    )
    long_pairs = materialize(lengths.filter(col("turns") > part_turns).select("id"))
    whole = _collect_turns_by_side(
        lookup_join(turns, long_pairs, ["id"], "left_anti").withColumn(
            "part", lit(0).cast("long")
        )
    )
    whole = whole.withColumn("shared", _common_prefix_length()).withColumn(
        "trainable", chosen & rejected
    )
    if long_pairs.isEmpty():
        return whole

    long_turns = lookup_join(turns, long_pairs, ["id"], "left_semi").distinct()
    numbered = with_rank(long_turns, ["id", "side"], ["turn", "role", "text"])
    cut = materialize(
        _collect_turns_by_side(
            numbered.withColumn("part", integer_divide(col("rank") - 1, part_turns))
        )
    )
    forks = materialize(
        cut.filter(col("chosen") != col("rejected"))
        .groupBy("id")
        .agg(F.min("part").alias("fork"))
    )
    shared = (
        when(col("part") > col("fork"), 0)
        .otherwise(_common_prefix_length())
        .alias("shared")
    )
    parts = cut.join(broadcast_if_small(forks), "id", "left").select(
        *cut.columns, shared
    )
    verdicts = materialize(
        parts.groupBy("id").agg(
            (bool_or(chosen) & bool_or(rejected)).alias("trainable")
        )
    )
    return whole.unionByName(lookup_join(parts, verdicts, ["id"]))


def _common_prefix_length() -> Column:
    agree = zip_with(*SIDES, lambda one, other: one.eqNullSafe(other))
    return (array_position(array_append(agree, False), False) - 1).cast("int")


def _completion(side: str) -> Column:
    return F.slice(side, col("shared") + 1, size(side))


def _collect_turns_by_side(turns: DataFrame) -> DataFrame:
    """Per part of a pair, each side as an array of role and text in turn order."""

    def ordered(side: str) -> Column:
        distinct = collect_set(
            when(col("side") == side, struct("turn", "role", "text"))
        )
        return transform(
            sort_array(distinct), lambda turn: turn.dropFields("turn")
        ).alias(side)

    return turns.groupBy("id", "part").agg(*map(ordered, SIDES))
