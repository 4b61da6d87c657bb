"""Vectorized helpers that represent the words of a batch of texts as flat arrays.

Within a task, the text operators compute a result once per distinct word and map it to each occurrence by
array indexing, so no Python code runs per word of the corpus.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_SPACE_PATTERN = r"[^\x20\x09-\x0D]"
WORD_PATTERN = f"{NON_SPACE_PATTERN}+"

SLICE_BYTES = 4 << 20


class Words(NamedTuple):
    """Dictionary-encoded texts. Text ``i`` is the ``vocabulary`` entries at ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def only(self, vocab_mask: np.ndarray) -> "Words":
        """Filter each text to the words whose vocabulary entry is selected by ``vocab_mask``."""
        word_mask = vocab_mask[self.codes]
        dropped_before = np.searchsorted(np.flatnonzero(~word_mask), self.offsets)
        return Words(
            self.vocabulary, self.codes[word_mask], self.offsets - dropped_before
        )


def split_words(texts: pa.Array) -> Words:
    """Split each text into words matching `WORD_PATTERN`. Null text produces no words."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = parts.flatten().dictionary_encode()
    words = Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        parts.offsets.to_numpy().astype(np.int64),
    )
    return words.only(is_non_empty(words.vocabulary))


def is_non_empty(strings: pa.Array) -> np.ndarray:
    """Return a boolean mask of the non-empty strings. The input must not contain nulls."""
    return pc.binary_length(strings).to_numpy() > 0


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of whole texts, each at most ``slice_bytes`` plus one text, to bound a task's memory usage."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(byte_offsets // slice_bytes)) + 1),
        len(texts),
    ]
    for start, end in zip(boundaries, boundaries[1:]):
        yield texts.slice(start, end - start)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to their start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``starts[i], ..., starts[i] + lengths[i] - 1`` for all ``i``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
