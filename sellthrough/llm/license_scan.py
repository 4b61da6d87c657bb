"""Detect license texts and notices in documents by patience alignment against templates.

The scan runs in a single pass without a shuffle. A vectorized prefilter locates a template's word bigrams in
texts that contain enough of its words, and only the windows around those positions are aligned.
"""

import math
import re
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from sellthrough.functions.columns import ColumnLike
from sellthrough.llm.frames import apply_text_udf
from sellthrough.llm.license_templates import TEMPLATES, LicenseTemplate
from sellthrough.llm.patience import align
from sellthrough.llm.words import WORD_PATTERN, is_non_empty, concat_ranges, split_words

SHORT_TEMPLATE_WORDS = 100

_RESULT_SCHEMA = "array<struct<license: string, family: string, start: bigint, end: bigint, coverage: double>>"
_FINDING_TYPE = pa.struct(
    {
        "license": pa.string(),
        "family": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "coverage": pa.float64(),
    }
)


def detect_licenses(
    text: ColumnLike,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> Column:
    """Return all license matches in text order, with ``license``, ``family``, ``start``, ``end`` and ``coverage``.

    Coverage is the fraction of a template's words that align, ignoring case and punctuation. Offsets are zero-based
    code point indices, and the end is exclusive. When matches overlap, the one with the highest score (aligned words
    minus missing and inserted words) is kept, with ties going to the earlier template. Null or empty text has no
    matches. The result depends only on the text, so identical texts get identical results.
    """
    return apply_text_udf(
        _LicenseScanner(templates, min_coverage).scan, _RESULT_SCHEMA, text
    )


class _Match(NamedTuple):
    penalty: int
    template: int
    first: int
    last: int
    aligned: int


class _LicenseScanner:
    """Matches texts against templates encoded as word id sequences, with id 0 for out-of-vocabulary words."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float
    ) -> None:
        self.templates = list(templates)
        tokenized_templates = [
            _split_and_normalize(template.text) for template in templates
        ]
        if (
            not 0 < min_coverage <= 1
            or min(map(len, tokenized_templates), default=0) < 2
        ):
            raise ValueError(
                "The coverage must be a share, and there must be templates of two words or more."
            )
        self.vocabulary = sorted(
            {word for words in tokenized_templates for word in words}
        )
        word_to_id = {word: word_id for word_id, word in enumerate(self.vocabulary, 1)}
        self.wordings = [
            [word_to_id[word] for word in words] for words in tokenized_templates
        ]
        self.required = [
            {word_to_id[word] for word in _split_and_normalize(template.required)}
            for template in templates
        ]
        self.needed = [
            math.ceil(min_coverage * len(words) - 1e-9) for words in tokenized_templates
        ]

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the list of license findings for each text."""
        words = split_words(texts)
        normalized = _normalize_words(words.vocabulary)
        word_ids = (
            pc.index_in(normalized, pa.array(self.vocabulary)).fill_null(-1).to_numpy()
            + 1
        )
        has_alphanumeric = is_non_empty(normalized)
        findings = [[] for _ in range(len(texts))]
        for row, candidates in self._candidates(word_ids[words.codes], words.offsets):
            codes = words.codes[words.offsets[row] : words.offsets[row + 1]]
            positions = np.flatnonzero(has_alphanumeric[codes])
            text_tokens = word_ids[codes[positions]]
            matches = [
                match
                for template_index in candidates
                for match in self._matches(text_tokens, template_index)
            ]
            findings[row] = list(
                self._findings(
                    texts[row].as_py(),
                    positions,
                    _drop_overlapping_matches(matches, len(positions)),
                )
            )
        return pa.array(findings, pa.list_(_FINDING_TYPE))

    def _candidates(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(row, template indices)`` for each text that contains enough of a template's words, in any order."""
        positions = np.flatnonzero(word_ids)
        vocab_size = len(self.vocabulary) + 1
        rows = np.searchsorted(offsets, positions, "right") - 1
        rows, present_ids = np.divmod(
            np.unique(rows * vocab_size + word_ids[positions]), vocab_size
        )
        is_candidate = np.empty((len(offsets) - 1, len(self.templates)), bool)
        for index, (template_tokens, required_ids) in enumerate(
            zip(self.wordings, self.required)
        ):
            covered_counts = np.bincount(
                rows,
                np.bincount(template_tokens, minlength=vocab_size)[present_ids],
                len(is_candidate),
            )
            required_counts = np.bincount(
                rows, np.isin(present_ids, list(required_ids)), len(is_candidate)
            )
            is_candidate[:, index] = (covered_counts >= self.needed[index]) & (
                required_counts == len(required_ids)
            )
        return (
            (row, np.flatnonzero(is_candidate[row]))
            for row in np.flatnonzero(is_candidate.any(axis=1))
        )

    def _matches(
        self, text_tokens: np.ndarray, template_index: int
    ) -> Iterator[_Match]:
        """Align the template at each start position implied by a shared bigram, in descending order of votes.

        A template-length window is tried first, because a wider one has no unique words when a notice is
        repeated. The wider window allows for inserted words. For templates longer than `SHORT_TEMPLATE_WORDS`,
        common bigrams vote for almost every position, so starts close to one already tried are skipped.
        """
        template_tokens = self.wordings[template_index]
        vocab_size = len(self.vocabulary) + 1
        text_bigrams, template_bigrams = (
            np.int64(tokens[:-1]) * vocab_size + tokens[1:]
            for tokens in (text_tokens, template_tokens)
        )
        order = np.argsort(template_bigrams)
        low, high = (
            np.searchsorted(template_bigrams, text_bigrams, side, order)
            for side in ("left", "right")
        )
        candidate_starts = (
            np.repeat(np.arange(len(text_bigrams)), high - low)
            - order[concat_ranges(low, high - low)]
        )
        starts, votes = np.unique(candidate_starts, return_counts=True)

        max_margin = 3 + len(template_tokens) // 4
        template_counts = np.bincount(template_tokens, minlength=vocab_size)
        skip_radius = max(len(template_tokens) - SHORT_TEMPLATE_WORDS, 0) // 8
        is_matched = np.zeros(len(text_tokens), bool)
        visited_starts = set()
        for start in starts[np.argsort(-votes, kind="stable")].tolist():
            if start in visited_starts or 2 * is_matched[
                max(start, 0) : start + len(template_tokens)
            ].sum() > len(template_tokens):
                continue
            visited_starts.update(range(start - skip_radius, start + skip_radius + 1))
            for margin in (0, max_margin):
                first = max(start - margin, 0)
                window = text_tokens[first : start + len(template_tokens) + margin]
                if (
                    np.minimum(
                        np.bincount(window, minlength=vocab_size), template_counts
                    ).sum()
                    < self.needed[template_index]
                ):
                    continue
                pairs = align(window.tolist(), template_tokens)
                if len(pairs) >= self.needed[template_index] and self.required[
                    template_index
                ] <= {template_tokens[j] for _, j in pairs}:
                    first, last = first + pairs[0][0], first + pairs[-1][0]
                    is_matched[first : last + 1] = True
                    yield _Match(
                        len(template_tokens) + last + 1 - first - 3 * len(pairs),
                        template_index,
                        first,
                        last,
                        len(pairs),
                    )
                    if len(pairs) == len(template_tokens):
                        break

    def _findings(
        self, text: str, positions: np.ndarray, matches: list[_Match]
    ) -> Iterator[tuple]:
        words = re.finditer(WORD_PATTERN, text)
        num_consumed = 0
        for match in matches:
            span_words = list(
                islice(
                    words,
                    positions[match.first] - num_consumed,
                    positions[match.last] + 1 - num_consumed,
                )
            )
            num_consumed = positions[match.last] + 1
            license, family, *_ = self.templates[match.template]
            coverage = match.aligned / len(self.wordings[match.template])
            yield license, family, span_words[0].start(), span_words[-1].end(), coverage


def _drop_overlapping_matches(matches: list[_Match], num_words: int) -> list[_Match]:
    is_covered = np.zeros(num_words, bool)
    selected_matches = []
    for match in sorted(matches):
        if not is_covered[match.first : match.last + 1].any():
            is_covered[match.first : match.last + 1] = True
            selected_matches.append(match)
    return sorted(selected_matches, key=lambda match: match.first)


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase each word and remove non-alphanumeric characters."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pN]+", "")


def _split_and_normalize(text: str) -> list[str]:
    return list(
        filter(None, _normalize_words(pa.array(text.split(), pa.string())).to_pylist())
    )
