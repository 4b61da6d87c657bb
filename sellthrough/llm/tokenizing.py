"""Tokenize documents and split the token ids into chunks that fit a model's context window."""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from sellthrough.llm.frames import sanitize_utf8
from sellthrough.llm.words import (
    iter_slices,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)

WORD_CACHE_BYTES = 96 << 20
WORDS_PER_CALL = 1024

_WORD_SEPARATOR = " \x01 "
_TOKEN_ID_DTYPE = np.dtype("<u4")
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    by_word: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per chunk with the document id, zero-based ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded as its token ids followed by ``end_id``, and is split only if it exceeds ``capacity``.
    ``ids`` holds little-endian unsigned 32-bit integers. ``tokenizer_file`` is read only on the driver.
    ``by_word`` is several times faster, but requires a tokenizer that drops whitespace and encodes words independently.

    Null or empty text produces only ``end_id``. Rows with a duplicate or null id are processed like any other.
    Empty input produces empty output, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )
    texts = docs.select(
        col(id_column).cast("long").alias("id"),
        sanitize_utf8(text_column).alias("text"),
    )
    pieces = texts.mapInArrow(
        partial(
            _tokenize_batches,
            shared,
            CachedWordEncoder if by_word else TextEncoder,
            capacity,
            end_id,
        ),
        "id bigint, piece int, start bigint, length bigint, ids binary",
    )
    return pieces.withColumnRenamed("id", id_column)


class TextEncoder:
    """Tokenizes each text as a whole."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        ids = [self._ids(text) for text in texts.fill_null("").to_pylist()]
        return np.concatenate(ids), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            _TOKEN_ID_DTYPE,
        )


class CachedWordEncoder(TextEncoder):
    """Caches token ids per word and clears the cache once it exceeds ``remembered_bytes``."""

    def __init__(
        self, definition: str, remembered_bytes: int = WORD_CACHE_BYTES
    ) -> None:
        super().__init__(definition)
        # Words are already deduplicated, so the model's own cache would only add overhead.
        if hasattr(self.tokenizer.model, "_resize_cache"):
            self.tokenizer.model._resize_cache(0)
        self.divider_ids = self._ids(_WORD_SEPARATOR)
        self.remembered_bytes = remembered_bytes
        self.known = pa.record_batch(
            {"word": pa.array([], pa.string()), "ids": pa.array([], _TOKEN_IDS_TYPE)}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        if self.known.nbytes > self.remembered_bytes:
            self.known = self.known.slice(0, 0)
        vocab_indices = (
            pc.index_in(self.known["word"], words.vocabulary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(vocab_indices >= 0)
        cache_indices = np.full(len(words.vocabulary), -1)
        cache_indices[vocab_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.known) + np.arange(len(misses))
        batches = (
            misses[start : start + WORDS_PER_CALL]
            for start in range(0, len(misses), WORDS_PER_CALL)
        )
        self.known = pa.concat_batches(
            [
                self.known,
                *(self._tokenized(words.vocabulary.take(batch)) for batch in batches),
            ]
        )
        ids = self.known["ids"].take(cache_indices).take(words.codes)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets].astype(
            np.int64
        )

    def _tokenized(self, words: pa.Array) -> pa.RecordBatch:
        """Tokenize separator-joined words in one call, falling back to one call per word if the split is ambiguous."""
        strings = words.to_numpy(zero_copy_only=False)
        ids = self._ids(_WORD_SEPARATOR.join(strings) + _WORD_SEPARATOR)
        separator_indices = np.flatnonzero(np.isin(ids, self.divider_ids))
        if len(self.divider_ids) == 1 and len(separator_indices) == len(words):
            offsets = np.concatenate(
                [[0], separator_indices - np.arange(len(separator_indices))]
            ).astype(np.int32)
            ids_per_word = pa.ListArray.from_arrays(
                offsets, np.delete(ids, separator_indices)
            )
        else:
            ids_per_word = pa.array(
                [self._ids(word) for word in strings], _TOKEN_IDS_TYPE
            )
        return pa.record_batch({"word": words.cast(pa.string()), "ids": ids_per_word})


def _tokenize_batches(
    shared: Broadcast,
    encoder: type[TextEncoder],
    capacity: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Python workers reuse broadcast values across tasks, so storing the encoder there preserves its cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = encoder(shared.value["definition"])
    for batch in batches:
        doc_ids = batch["id"]
        for texts in iter_slices(batch["text"]):
            ids, offsets = shared.value["encoder"].encode(texts)
            ids = np.insert(ids, offsets[1:], end_id).astype(
                _TOKEN_ID_DTYPE, copy=False
            )
            sizes = np.diff(offsets) + 1
            counts = -(-sizes // capacity)
            rows = np.repeat(np.arange(len(texts)), counts)
            pieces = concat_ranges(np.zeros_like(counts), counts)
            lengths = np.minimum(sizes[rows] - pieces * capacity, capacity)
            byte_offsets = (
                lengths_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize
            ).astype(np.int32)
            blobs = pa.Array.from_buffers(
                pa.binary(),
                len(rows),
                [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
            )
            columns = [
                doc_ids.take(rows),
                pieces.astype(np.int32),
                pieces * capacity,
                lengths,
                blobs,
            ]
            yield pa.record_batch(columns, ["id", "piece", "start", "length", "ids"])
            doc_ids = doc_ids.slice(len(texts))
