"""Test that packing places every token exactly once, without gaps, in a near-minimal number of sequences."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sellthrough.llm import pack_patterns, queries
from sellthrough.llm.frames import read_table
from sellthrough.llm.packing import assemble_sequences, pack_pieces
from sellthrough.llm.tokenizing import CachedWordEncoder, tokenize_into_pieces
from tests.llm.corpora import documents, random_text, with_clashing_columns
from tests.support import assert_same_rows, make_df


def tokenizer_file(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize_into_chunks(
    tokenizer: Tokenizer, text: str | None, capacity: int
) -> list[bytes]:
    ids = np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )
    return [
        ids[start : start + capacity].tobytes()
        for start in range(0, len(ids), capacity)
    ]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file())


@pytest.fixture(scope="module")
def forgetful(tokenizer) -> CachedWordEncoder:
    return CachedWordEncoder(tokenizer.to_str(), remembered_bytes=2000)


EDGE_CASE_STRINGS = st.sampled_from(
    [" ", "\n", "\x0b", "\x01", "\x1c", " ", "́", "'s", "ΟΔΟΣ", "İ", "<|endoftext|>"]
)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(EDGE_CASE_STRINGS | st.text(max_size=4)).map("".join), min_size=1)
)
def test_per_word_tokenization_matches_full_text_tokenization(
    tokenizer, forgetful, texts
):
    ids, offsets = forgetful.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None, max_examples=40)
@given(st.lists(st.sampled_from([0, 0, 1, 3, 40, 10**10]), min_size=1, max_size=20))
def test_packing_plan_matches_length_histogram(counts):
    packed_counts = np.zeros(len(counts) + 1, np.int64)
    for remaining_capacity, runs, repeats in pack_patterns.plan_patterns(
        np.array([0, *counts])
    ):
        assert (
            remaining_capacity
            == len(counts) - sum(length * count for length, count in runs)
            >= 0
            < repeats
        )
        for length, count in runs:
            packed_counts[length] += count * repeats
    assert packed_counts[1:].tolist() == counts


def test_fitted_patterns_find_optimal_packing_missed_by_best_fit():
    histogram = np.bincount([4, 3, 3] * 600, minlength=11)
    assert pack_patterns.plan_patterns(histogram) == [(0, ((4, 1), (3, 2)), 600)]
    assert (
        sum(pattern.repeats for pattern in pack_patterns.best_fit_decreasing(histogram))
        == 700
    )


@pytest.mark.parametrize(
    "name, by_word", [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_document_tokens_round_trip_through_packing(as_on_a_cluster, name, by_word):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    rows = [(n, random_text(rng, rng.randrange(30))) for n in range(200)]
    rows += [
        (200, None),
        (201, ""),
        (202, "a " * 63),
        (203, "a " * 64),
        (None, random_text(rng, 9000)),
        rows[5],
        rows[5],
    ]
    pieces = tokenize_into_pieces(
        with_clashing_columns(documents(rows)), tokenizer_file(name), 64, 0, by_word
    )
    actual = Counter()
    for sequence in assemble_sequences(
        pack_pieces(with_clashing_columns(pieces.drop("start")), 64)
    ).collect():
        assert (
            4 * sum(piece.length for piece in sequence.pieces)
            == len(sequence.ids)
            <= 4 * 64
        )
        for offset, length, doc_id in sequence.pieces:
            actual[doc_id, bytes(sequence.ids[4 * offset : 4 * (offset + length)])] += 1
    assert actual == Counter(
        (doc_id, piece)
        for doc_id, text in rows
        for piece in tokenize_into_chunks(tokenizer, text, 64)
    )


def test_manifest_lists_all_pieces_with_near_minimal_sequence_count(
    spark, medium, tokenizer
):
    manifest = (
        queries.run_packed_pieces(spark, medium)
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    expected = [
        (
            row.doc_id,
            piece_index,
            2048 * piece_index,
            len(piece) // 4,
            zlib.crc32(piece),
        )
        for row in read_table(spark, medium, "documents").collect()
        for piece_index, piece in enumerate(
            tokenize_into_chunks(tokenizer, row.text, 2048)
        )
    ]
    assert_same_rows(
        manifest[["doc_id", "piece", "start", "length", "ids_crc32"]].values.tolist(),
        expected,
    )
    end_offsets = manifest.groupby("sequence_id").length.cumsum()
    assert (
        manifest.offset + manifest.length == end_offsets
    ).all() and end_offsets.max() <= 2048
    assert manifest.sequence_id.nunique() <= manifest.length.sum() // 2048 + 2


def test_empty_input_returns_no_rows():
    assert queries.build_packing_manifest(documents([])).collect() == []


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError):
        pack_pieces(make_df("length bigint", [(3,), (length,)]), 64)
