"""A linear-chain conditional random field (CRF) for word-level language identification.

A word's score for a language is the sum of hashed feature weights: its character n-grams, its prefixes and
suffixes, the word itself, and which languages' lexicons contain it. Learned transition scores model dependencies
between adjacent labels. Forward-backward is vectorized over all chains in a batch, one array operation per position.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sellthrough.llm.words import (
    Words,
    hash_strings,
    is_non_empty,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    split_words,
)

FEATURE_BITS = 18
NGRAM_LENGTH = 4
CHUNK_WORDS = 256
BOUNDARY_TOLERANCE = 1e-4
LEXICON_MIN_COUNT = 3

TRAINING_STEPS = 120
PASSAGES_PER_STEP = 96
SPLICED_PASSAGES = 3
LEARNING_RATE = 0.15


def extract_normalized_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return words containing a letter, reduced to lowercase letters and marks, and each word's index in its text."""
    words = split_words(texts)
    lowercased = pc.utf8_lower(words.vocabulary)
    needs_cleaning = pc.invert(pc.utf8_is_alpha(lowercased))
    cleaned = pc.replace_substring_regex(
        lowercased.filter(needs_cleaning), r"^\PL+|[^\pL\pM]+", ""
    )
    encoded = pc.replace_with_mask(
        lowercased, needs_cleaning, cleaned
    ).dictionary_encode()
    words = Words(
        encoded.dictionary, encoded.indices.to_numpy()[words.codes], words.offsets
    )
    has_letter = is_non_empty(words.vocabulary)
    positions = concat_ranges(np.zeros(len(texts), np.int64), np.diff(words.offsets))
    return words.only(has_letter), positions[has_letter[words.codes]]


def forward_backward(
    potentials: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-position marginals and the expected count of each transition over all chains.

    Chain ``i`` is ``potentials[offsets[i]:offsets[i + 1]]``. Potentials and transitions are positive factors.
    """
    lengths = np.diff(offsets)
    starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    ones = np.ones((len(transitions), 1), potentials.dtype)
    forward, scaled = [], []
    for step, num_active in enumerate(active_counts):
        emissions = potentials.take(starts[:num_active] + step, axis=0)
        alpha = (
            emissions * (forward[-1][:num_active] @ transitions) if step else emissions
        )
        scale = 1 / (alpha @ ones)
        forward.append(alpha * scale)
        scaled.append(emissions * scale)

    marginals = np.empty_like(potentials)
    expected = np.zeros_like(transitions)
    beta = np.ones((len(lengths), len(transitions)), potentials.dtype)
    for step, num_active in reversed(list(enumerate(active_counts))):
        marginals[starts[:num_active] + step] = forward[step] * beta[:num_active]
        if step:
            message = scaled[step] * beta[:num_active]
            expected += forward[step - 1][:num_active].T @ message
            beta[:num_active] = message @ transitions.T
    return marginals, expected * transitions


def compute_chain_marginals(
    potentials: np.ndarray,
    transitions: np.ndarray,
    offsets: np.ndarray,
    chunk_size: int = CHUNK_WORDS,
) -> np.ndarray:
    """Compute `forward_backward` marginals without an array operation for every position of the longest chain.

    Chains are split into chunks that are processed as one batch. Adjacent chunks then exchange forward and backward
    messages at their boundary and are recomputed until the messages converge, which usually takes one iteration.
    """
    chunk_counts = -(-np.diff(offsets) // chunk_size)
    chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    chunk_offsets = np.append(
        np.repeat(offsets[:-1], chunk_counts) + chunk_size * chunk_indices,
        len(potentials),
    )
    marginals = forward_backward(potentials, transitions, chunk_offsets)[0]

    right_chunks = np.flatnonzero(chunk_indices)
    lengths = np.diff(chunk_offsets)
    boundaries = chunk_offsets[right_chunks]
    forward, backward = messages = np.ones(
        (2, len(boundaries), len(transitions)), potentials.dtype
    )
    for _ in range(chunk_counts.max(initial=0) - 1):
        new_messages = np.stack(
            [
                (marginals[boundaries - 1] / backward) @ transitions,
                (marginals[boundaries] / forward) @ transitions.T,
            ]
        )
        new_messages /= new_messages.max(axis=2, keepdims=True)
        changed = (np.abs(new_messages - messages) > BOUNDARY_TOLERANCE * messages).any(
            axis=(0, 2)
        )
        if not changed.any():
            break
        messages[:, changed] = new_messages[:, changed]
        new_potentials = potentials.copy()
        new_potentials[boundaries] *= forward
        new_potentials[boundaries - 1] *= backward
        stale = np.union1d(right_chunks[changed] - 1, right_chunks[changed])
        positions = concat_ranges(chunk_offsets[stale], lengths[stale])
        marginals[positions] = forward_backward(
            new_potentials.take(positions, axis=0),
            transitions,
            lengths_to_offsets(lengths[stale]),
        )[0]
    return marginals


@dataclass(frozen=True)
class LanguageTagger:
    """A trained CRF. ``lexicon`` holds sorted word hashes, and ``listings`` a hash of each word's language set."""

    languages: tuple[str, ...]
    lexicon: np.ndarray
    listings: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, passages: pa.Array, languages: pa.Array, seed: int = 0
    ) -> "LanguageTagger":
        """Maximize the conditional likelihood of code-switched chains built from random spans of the passages.

        Languages are sampled uniformly, regardless of how many passages each has.
        """
        words, _ = extract_normalized_words(passages)
        lengths = np.diff(words.offsets)
        non_empty = np.flatnonzero(lengths)
        classes, labels = np.unique(
            languages.to_numpy(zero_copy_only=False)[non_empty], return_inverse=True
        )
        weights = np.zeros((1 << FEATURE_BITS, len(classes)), np.float32)
        lexicon = _build_lexicon(
            words, np.repeat(labels, lengths[non_empty]), len(classes)
        )
        tagger = cls(
            tuple(classes),
            *lexicon,
            weights,
            np.zeros((len(classes), len(classes)), np.float32)
        )

        by_language = non_empty[np.argsort(labels, kind="stable")]
        counts = np.bincount(labels)
        accumulators = [
            np.full_like(params, 1e-3)
            for params in (tagger.weights, tagger.transitions)
        ]
        rng = np.random.default_rng(seed)
        for _ in range(TRAINING_STEPS * -(-len(classes) // 8)):
            sampled_labels = rng.integers(len(classes), size=PASSAGES_PER_STEP)
            passage_ids = by_language[
                lengths_to_offsets(counts)[sampled_labels]
                + rng.integers(counts[sampled_labels])
            ]
            span_lengths = rng.integers(lengths[passage_ids]) + 1
            positions = concat_ranges(
                words.offsets[passage_ids]
                + rng.integers(lengths[passage_ids] - span_lengths + 1),
                span_lengths,
            )
            word_ids, codes = np.unique(words.codes[positions], return_inverse=True)
            chains = Words(
                words.vocabulary.take(word_ids),
                codes,
                lengths_to_offsets(span_lengths)[::SPLICED_PASSAGES],
            )
            tagger._learn(
                chains, np.repeat(sampled_labels, span_lengths), *accumulators
            )
        return tagger

    def marginals(self, words: Words) -> np.ndarray:
        """Return the language probabilities of each word. Each text is a single chain, regardless of length."""
        potentials = self._potentials(*self._features(words.vocabulary)).take(
            words.codes, axis=0
        )
        return compute_chain_marginals(
            potentials, np.exp(self.transitions), words.offsets
        )

    def _features(
        self, vocabulary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return hashed n-gram and word feature indices, and each word's character offset. Index 0 means no feature.

        Words are padded with spaces, so the n-grams that contain a space are the prefixes and suffixes.
        """
        padded = (
            " "
            + " ".join(vocabulary.to_numpy(zero_copy_only=False))
            + " " * NGRAM_LENGTH
        )
        code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets(pc.utf8_length(vocabulary).to_numpy() + 1)
        hashes = np.zeros(offsets[-1], np.uint32)
        within_word = np.ones(offsets[-1], bool)
        ngram_features = np.empty((NGRAM_LENGTH, offsets[-1]), np.uint32)
        for i in range(NGRAM_LENGTH):
            next_chars = code_points[i : i + len(hashes)]
            hashes = ((hashes >> np.uint32(13)) ^ hashes ^ next_chars) * np.uint32(
                0x9E3779B1
            )
            ngram_features[i] = (hashes >> np.uint32(32 - FEATURE_BITS)) * within_word
            within_word &= (next_chars != ord(" ")) | (i == 0)

        word_hashes = hash_strings(vocabulary)
        positions = np.searchsorted(self.lexicon, word_hashes)
        language_set_hashes = np.where(
            self.lexicon[positions] == word_hashes,
            self.listings[positions],
            np.uint64(1),
        )
        return (
            ngram_features,
            np.stack([word_hashes, mix64(language_set_hashes)])
            >> np.uint64(64 - FEATURE_BITS),
            offsets,
        )

    def _potentials(
        self, ngram_features: np.ndarray, word_features: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        char_scores = sum(
            self.weights.take(feature_ids, axis=0) for feature_ids in ngram_features
        )
        scores = np.add.reduceat(char_scores, offsets[:-1]) + self.weights[
            word_features
        ].sum(axis=0)
        return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))

    def _learn(
        self,
        chains: Words,
        labels: np.ndarray,
        weight_accumulator: np.ndarray,
        transition_accumulator: np.ndarray,
    ) -> None:
        """Take one AdaGrad step, using observed minus expected feature counts as the gradient."""
        ngram_features, word_features, offsets = features = self._features(
            chains.vocabulary
        )
        potentials = self._potentials(*features)[chains.codes]
        marginals, expected = forward_backward(
            potentials, np.exp(self.transitions), chains.offsets
        )

        observed = np.eye(len(self.languages), dtype=np.float32)[labels]
        next_positions = np.delete(np.arange(len(labels)), chains.offsets[:-1])
        gradient = observed[next_positions - 1].T @ observed[next_positions] - expected
        transition_accumulator += gradient**2
        self.transitions[:] += (
            LEARNING_RATE * gradient / np.sqrt(transition_accumulator)
        )

        word_ids = np.arange(len(chains.vocabulary))
        feature_word_ids = np.concatenate(
            [
                *[np.repeat(word_ids, np.diff(offsets))] * len(ngram_features),
                *[word_ids] * len(word_features),
            ]
        )
        feature_ids, inverse = np.unique(
            np.concatenate([ngram_features.ravel(), word_features.ravel()]),
            return_inverse=True,
        )
        word_errors = (
            np.bincount(chains.codes, errors) for errors in (observed - marginals).T
        )
        gradient = np.stack(
            [np.bincount(inverse, errors[feature_word_ids]) for errors in word_errors],
            axis=1,
        )
        weight_accumulator[feature_ids] += gradient**2
        self.weights[feature_ids] += (
            LEARNING_RATE * gradient / np.sqrt(weight_accumulator[feature_ids])
        )
        self.weights[0] = 0


def _build_lexicon(
    words: Words, labels: np.ndarray, num_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word seen at least `LEXICON_MIN_COUNT` times in some language, and the set of those languages."""
    pairs, counts = np.unique(
        words.codes.astype(np.int64) * num_languages + labels, return_counts=True
    )
    word_ids, language_ids = np.divmod(
        pairs[counts >= LEXICON_MIN_COUNT], max(num_languages, 1)
    )
    word_hashes, inverse = np.unique(
        hash_strings(words.vocabulary)[word_ids], return_inverse=True
    )
    language_set_hashes = np.ones(len(word_hashes) + 1, np.uint64)
    np.add.at(
        language_set_hashes,
        inverse,
        mix64(language_ids.astype(np.uint64) + np.uint64(1)),
    )
    return np.append(word_hashes, np.uint64(2**64 - 1)), language_set_hashes
