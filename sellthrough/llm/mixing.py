"""Mix sources according to target weights, truncating each at its exact word budget.

Each document gets a pseudorandom hash key. A range sort by source and key, with prefix sums over bounded blocks,
finds the cutoff key for each source's final, partial epoch. Only keys and sizes are sorted. Documents are then
filtered against the cutoff in their own partitions, so no text is shuffled and no source is collected in one task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from sellthrough.functions.columns import sum_if
from sellthrough.llm.words import NON_SPACE_PATTERN, SPACE_PATTERN, WORD_PATTERN
from sellthrough.operators.joins import lookup_join
from sellthrough.operators.ordering import with_rank, with_running_total
from sellthrough.workspace import materialize


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    ``weights`` maps sources to weights, and unlisted sources are excluded. A sequence is instead assigned
    round-robin to the sources in code-point order, nulls last. The total budget is ``volume`` times the corpus
    word count. Each source is capped at ``max_epochs`` times its own size; any shortfall is redistributed by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_epochs) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers may be negative."
            )


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each row's id, ``size`` in words, its source's ``source_size`` and ``target``, and the words ``taken``.

    Each source contributes its target, rounded down to a whole word, regardless of partitioning. Null and empty
    texts have size 0, and null is a valid source or id. Rows with the same id and text share a key. If the cutoff
    falls on that key, they all contribute the same number of words, so the source may fall short by less than one
    word per duplicate. Empty input produces empty output, and other columns are ignored.
    """
    doc_sizes = materialize(
        _compute_document_sizes(docs, config, id_column, text_column, source_column)
    )
    partial_epoch_words = (
        when(col("key") < col("cut_key"), col("size"))
        .when(col("key") == col("cut_key"), least("size", "cut_words"))
        .otherwise(0)
    )
    return lookup_join(
        doc_sizes, _compute_cutoffs(doc_sizes, config), ["source"]
    ).select(
        col("id").alias(id_column),
        "size",
        "source_size",
        "target",
        (col("epochs") * col("size") + partial_epoch_words).alias("taken"),
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    epoch: str | None = "epoch",
) -> DataFrame:
    """Build the mix described by `plan_mix`, emitting each row once per epoch that samples words from it.

    The document at a source's cutoff is truncated after its last sampled word, and texts with no words are dropped.
    All other columns pass through. ``epoch`` names a column to add or replace with the zero-based epoch number.
    """
    cutoffs = _compute_cutoffs(
        materialize(
            _compute_document_sizes(
                docs, config, id_column, text_column, source_column
            ).drop("id")
        ),
        config,
    )
    keyed = docs.filter(col(text_column).rlike(NON_SPACE_PATTERN)).select(
        struct("*").alias("row"),
        *_sort_columns(config, id_column, text_column, source_column),
    )
    at_cutoff = (col("key") == col("cut_key")) & (col("cut_words") > 0)
    repeats = col("epochs") + ((col("key") < col("cut_key")) | at_cutoff).cast("long")
    repeated = lookup_join(keyed, cutoffs, ["source"]).withColumn(
        "epoch", explode(when(repeats > 0, sequence(lit(0), repeats - 1)))
    )
    full_text = col("row")[text_column]
    truncated = array_join(
        F.slice(
            split(full_text, f"(?<={NON_SPACE_PATTERN})(?={SPACE_PATTERN})"),
            1,
            col("cut_words"),
        ),
        "",
    )
    sampled_text = when(
        at_cutoff & (col("epoch") == col("epochs")), truncated
    ).otherwise(full_text)
    row = col("row").withField(text_column, sampled_text)
    row = row.withField(epoch, col("epoch")) if epoch else row
    return repeated.select(row.alias("row")).select("row.*")


def _sort_columns(
    config: MixConfig, id_column: str, text_column: str, source_column: str
) -> list[Column]:
    """Return the source, wrapped in a struct for null-safe joins, and a pseudorandom sort key within that source."""
    return [
        struct(col(source_column).alias("name")).alias("source"),
        xxhash64(lit(config.seed), id_column, text_column).alias("key"),
    ]


def _compute_document_sizes(
    docs: DataFrame,
    config: MixConfig,
    id_column: str,
    text_column: str,
    source_column: str,
) -> DataFrame:
    word_count = regexp_count(coalesce(text_column, lit("")), lit(WORD_PATTERN)).cast(
        "long"
    )
    sort_columns = _sort_columns(config, id_column, text_column, source_column)
    return docs.select(
        col(id_column).alias("id"), *sort_columns, word_count.alias("size")
    )


def _compute_cutoffs(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's full ``epochs``, the ``cut_key`` ending its partial epoch, and the ``cut_words`` taken there."""
    key_totals = doc_sizes.groupBy("source", "key").agg(
        F.sum("size").alias("words"), count("*").alias("copies")
    )
    running_totals = with_running_total(key_totals, ["source"], ["key"], "words")
    budget = floor("target")
    size = greatest("source_size", lit(1))
    remaining = budget % size - (col("running_total") - col("words"))
    is_cutoff = when(col("source_size") == 0, col("rank") == 1).otherwise(
        (remaining >= 0) & (remaining < col("words"))
    )
    cutoffs = lookup_join(
        running_totals, _compute_source_targets(doc_sizes, config), ["source"]
    ).filter(is_cutoff)
    return materialize(
        cutoffs.select(
            "source",
            "source_size",
            "target",
            call_function("div", budget, size).alias("epochs"),
            col("key").alias("cut_key"),
            call_function("div", remaining, col("copies"))
            .cast("int")
            .alias("cut_words"),
        )
    )


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's size and target, which is its weight times a shared scale factor, capped at its ceiling."""
    sources = _with_weights(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        config.weights,
    )
    sources = materialize(
        sources.withColumn("ceiling", col("source_size") * float(config.max_epochs))
    )
    target = least(
        "ceiling", col("weight") * _solve_words_per_weight(sources, config.volume)
    )
    return sources.select("source", "source_size", target.alias("target"))


def _solve_words_per_weight(sources: DataFrame, volume: float) -> float:
    """Solve for the words per unit of weight that meet the budget, or that cap every source if it cannot be met.

    Each iteration redistributes the capped sources' shortfall among the others. This is Newton's method on a concave,
    piecewise linear function, so the scale factor never decreases and is exact after a few iterations.
    """
    scale, prev_uncapped = 0.0, None
    while True:
        is_uncapped = col("weight") * scale < col("ceiling")
        remaining = volume * F.sum("source_size") - sum_if(~is_uncapped, "ceiling")
        n_uncapped, next_scale = sources.agg(
            count_if(is_uncapped), try_divide(remaining, sum_if(is_uncapped, "weight"))
        ).first()
        if n_uncapped == prev_uncapped or next_scale is None:
            return scale
        scale = max(scale, next_scale)
        prev_uncapped = n_uncapped


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    name = col("source.name")
    if isinstance(weights, Mapping):
        weight_cases = (
            when(name.eqNullSafe(key), float(value)) for key, value in weights.items()
        )
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    cyclic_weight = lit([float(weight) for weight in weights])[
        ((col("rank") - 1) % len(weights)).cast("int")
    ]
    return with_rank(sources, [], [name.asc_nulls_last()]).select(
        *sources.columns, cyclic_weight.alias("weight")
    )
