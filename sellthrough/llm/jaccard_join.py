"""Exact Jaccard similarity self-join of documents over their word shingles.

Signature trees find the similar pairs. A single tree over the whole corpus would prune nothing, because its
upper-node bitmaps saturate, so prefix filtering first groups candidates without separating any similar pair.

Shingles are sorted in a global order after a shared start sentinel, and each adjacent pair in a set forms a *key*.
A shingle present in only one of two sets removes at most one shared key. So at a similarity ``t`` above 0.5,
sets of ``n`` shingles share ``k`` of their first ``2 (1 - t) n + k`` keys, and only that prefix is emitted.
Unrelated documents rarely share a key, and one that shares too few, e.g. through a quotation, is not shuffled.

Boilerplate sorts last. A set whose prefix would extend into boilerplate emits its first ``(1 - t) n + k`` single
shingles in place of those keys. Two similar sets that both do so share ``k`` of these, so boilerplate only
produces candidates among documents that are mostly boilerplate.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    least,
    lit,
    log2,
    struct,
    to_json,
)

from sellthrough.llm.frames import join_by_digest, text_digest, with_bloom_match
from sellthrough.llm.linking import (
    BLOCK_NODES,
    find_similarity_components,
    with_identity,
    with_component_ids,
)
from sellthrough.llm.signature_tree import find_similar_pairs
from sellthrough.llm.words import (
    hash_strings,
    iter_slices,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    split_words,
)
from sellthrough.operators.ordering import top_n
from sellthrough.workspace import materialize

SHINGLE_BITS = 59
FREQUENCY_SLOTS = 1 << 20
# A shingle is boilerplate if its slot's log2 repeat count is at least this far above the median slot's.
BOILERPLATE_LEVELS = 4

_MAX_FREQUENCY_LEVEL = 2 ** (64 - SHINGLE_BITS) - 1


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    id_column: str = "doc_id",
    text: str = "text",
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (lowest id in its connected component) and ``n_links``.

    Each document is a set of distinct ``width``-word shingles, ASCII-lowercased and hashed to `SHINGLE_BITS` bits.
    A shorter text yields one shingle, and a text that is null or has no words is never linked.
    Two rows are linked if their exact similarity is at least ``threshold``. Rows with duplicate or null ids are
    compared normally, but a null id never identifies a component. Empty input gives empty output, and other
    columns are ignored.

    Counting links is quadratic in the size of a near-duplicate group. Disabling ``count_links`` omits ``n_links``
    and finds the same components at a cost proportional to the group size times its number of low-degree members.
    """
    return with_component_ids(
        *_link_documents(
            docs, width, threshold, count_links, id_column, text, block_nodes
        )
    ).select(
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        "component_id",
        *["n_links"] * count_links,
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping the lowest-id row of each `jaccard_join` component and all unlinked rows.

    If several rows in a component share that id, only one is kept. All columns are preserved, and most unlinked
    rows are not shuffled.
    """
    _, components = _link_documents(
        docs, width, threshold, False, id_column, text, BLOCK_NODES
    )
    rows = docs.select(struct("*").alias("row"), text_digest(col(text)).alias("digest"))
    rows = with_bloom_match(rows, components, "digest")

    candidates = join_by_digest(rows.filter("possible"), components, "row")
    is_canonical = col("is_root") & col("row")[id_column].eqNullSafe(col("lowest_id"))
    retained_rows = materialize(
        candidates.filter(col("is_root").isNull() | is_canonical)
    )
    canonical_rows = top_n(
        retained_rows.filter("is_root"), ["digest"], [to_json("row")], 1
    )
    parts = [
        rows.filter(~col("possible")),
        retained_rows.filter(col("is_root").isNull()),
        canonical_rows,
    ]
    return reduce(DataFrame.union, (part.select("row.*") for part in parts))


def build_shingle_sets(
    texts: pa.Array, width: int, commonness: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct shingle hashes, and the per-text offsets into it.

    If given, ``commonness`` (per-slot log frequency) is stored in each hash's high bits so rare shingles sort first.
    """
    words = split_words(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    # Zero-pad each text so shingles never cross text boundaries and short texts still yield a full shingle.
    starts = lengths_to_offsets(lengths + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = hash_strings(words.vocabulary)[
        words.codes
    ]
    hashes = np.zeros(starts[-1], np.uint64)
    for position in range(width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += padded[position : position + len(hashes)]
    counts = np.maximum(lengths - width + 1, lengths > 0)
    shingles = mix64(hashes[concat_ranges(starts[:-1], counts)]) >> np.uint64(
        64 - SHINGLE_BITS
    )
    if commonness is not None:
        shingles |= commonness[_get_frequency_slots(shingles)].astype(
            np.uint64
        ) << np.uint64(SHINGLE_BITS)

    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_duplicate = np.zeros(len(shingles) + 1, bool)
    is_duplicate[1:-1] = shingles[1:] == shingles[:-1]
    is_duplicate[offsets] = False
    return shingles[~is_duplicate[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_duplicate), offsets
    )


def _link_documents(
    docs: DataFrame,
    width: int,
    threshold: float,
    count_links: bool,
    id_column: str,
    text: str,
    block_nodes: int,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's id, digest and shingle count, along with the `find_similarity_components` result."""
    similarity = Fraction(threshold).limit_denominator(1_000_000)
    if width < 1 or not Fraction(1, 2) < similarity <= 1:
        raise ValueError(
            "Shingles need a word at least, and the threshold must be above 0.5 and at most 1."
        )
    texts = docs.select(
        col(id_column).cast("long").alias("id"),
        col(text).cast("string").alias("content"),
    )
    contents = with_identity(texts, text_digest(col("content")))
    profile = materialize(
        contents.mapInArrow(
            partial(_profile_shingles, width),
            "id bigint, digest binary, size bigint, slot bigint, repeats bigint",
        )
    )
    keys = contents.mapInArrow(
        partial(
            _generate_prefix_keys, width, similarity, _compute_log_frequencies(profile)
        ),
        "handle bigint, key bigint",
    )
    rows = profile.filter(col("size").isNotNull()).select("id", "digest", "size")
    # The smaller set in a pair determines the guaranteed number of shared keys.
    min_shared_ratio = similarity * _extra_key_ratio(similarity)
    min_shared_keys = greatest(floor(col("size") * float(min_shared_ratio)), lit(1))
    compare = partial(_compare, width, similarity)
    return rows, find_similarity_components(
        rows, keys, contents, compare, count_links, block_nodes, min_shared_keys
    )


def _extra_key_ratio(similarity: Fraction) -> Fraction:
    """Return the extra keys to emit per shingle, beyond the prefix that guarantees similar sets one shared key."""
    return (2 * similarity - 1) / 24


def _get_frequency_slots(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.int64) & (FREQUENCY_SLOTS - 1)


def _profile_shingles(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield two row types in one pass: per-text shingle counts, and per-slot repeat counts within each slice."""
    count_fields = [(name, pa.int64()) for name in ("size", "slot", "repeats")]
    schema = pa.schema([("id", pa.int64()), ("digest", pa.binary()), *count_fields])

    def build_batch(num_rows: int, **columns) -> pa.RecordBatch:
        return pa.record_batch(
            [
                columns.get(field.name, pa.nulls(num_rows, field.type))
                for field in schema
            ],
            schema,
        )

    for batch in batches:
        sizes = []
        for texts in iter_slices(batch["content"]):
            shingles, offsets = build_shingle_sets(texts, width)
            sizes.append(np.diff(offsets))
            shingles.sort()
            slots, repeats = np.unique(
                _get_frequency_slots(shingles[1:][shingles[1:] == shingles[:-1]]),
                return_counts=True,
            )
            yield build_batch(len(slots), slot=slots, repeats=repeats)
        yield build_batch(
            len(batch),
            id=batch["id"],
            digest=batch["digest"],
            size=np.concatenate(sizes),
        )


def _compute_log_frequencies(profile: DataFrame) -> np.ndarray:
    """Return the log repeat count for each of the `FREQUENCY_SLOTS` slots. Affects performance, never results."""
    level = least(floor(log2(F.sum("repeats"))) + 1, lit(_MAX_FREQUENCY_LEVEL)).cast(
        "tinyint"
    )
    slot_levels = (
        profile.filter(col("slot").isNotNull())
        .groupBy("slot")
        .agg(level.alias("level"))
        .toArrow()
    )
    levels = np.zeros(FREQUENCY_SLOTS, np.uint8)
    levels[slot_levels["slot"].to_numpy()] = slot_levels["level"].to_numpy()
    return levels


def _generate_prefix_keys(
    width: int,
    similarity: Fraction,
    commonness: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    boilerplate_cutoff = np.uint64(
        min(int(np.median(commonness)) + BOILERPLATE_LEVELS, _MAX_FREQUENCY_LEVEL)
        << SHINGLE_BITS
    )
    for batch in batches:
        row_offset = 0
        for texts in iter_slices(batch["content"]):
            handles = batch["handle"].slice(row_offset, len(texts)).to_numpy()
            row_offset = row_offset + len(texts)
            shingles, offsets = build_shingle_sets(texts, width, commonness)
            starts, sizes = offsets[:-1], np.diff(offsets)
            rare_counts = np.diff(
                np.searchsorted(np.flatnonzero(shingles < boilerplate_cutoff), offsets)
            )
            single_counts, pair_counts = (
                _prefix_lengths(
                    sizes, span * (1 - similarity) + _extra_key_ratio(similarity)
                )
                for span in (1, 2)
            )
            single_counts = np.where(rare_counts < pair_counts, single_counts, 0)
            pair_counts = np.minimum(pair_counts, rare_counts)

            positions = concat_ranges(starts, pair_counts)
            previous = shingles[positions - 1]
            previous[lengths_to_offsets(pair_counts)[:-1][pair_counts > 0]] = 1
            keys = np.append(
                mix64(previous) + shingles[positions],
                shingles[concat_ranges(starts, single_counts)],
            )
            key_handles = np.append(
                np.repeat(handles, pair_counts), np.repeat(handles, single_counts)
            )
            yield pa.record_batch({"handle": key_handles, "key": keys.view(np.int64)})


def _prefix_lengths(sizes: np.ndarray, ratio: Fraction) -> np.ndarray:
    return np.minimum(sizes, sizes * ratio.numerator // ratio.denominator + 1)


def _compare(
    width: int,
    similarity: Fraction,
    contents: pa.Array,
    left: np.ndarray,
    right: np.ndarray,
    wanted: np.ndarray,
) -> np.ndarray:
    shingle_sets = []
    for texts in iter_slices(contents):
        shingles, offsets = build_shingle_sets(texts, width)
        shingle_sets += np.split(shingles, offsets[1:-1])
    return find_similar_pairs(shingle_sets, left, right, wanted, similarity)
