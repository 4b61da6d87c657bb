"""Word-level language identification with a conditional random field (CRF)."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lit,
    regexp_extract_all,
    size,
    struct,
)

from sellthrough.functions.columns import ColumnLike, hash_to_unit_interval
from sellthrough.llm.crf import LanguageTagger, extract_normalized_words
from sellthrough.llm.frames import apply_text_udf
from sellthrough.llm.words import SLICE_BYTES, iter_slices
from sellthrough.operators.joins import lookup_join
from sellthrough.workspace import materialize

UNDETERMINED = "und"
PASSAGE_CHARS = 240

_RESULT_SCHEMA = "struct<lang: string, score: double, spans: array<struct<lang: string, start: bigint, end: bigint>>>"


def fit_tagger(
    docs: DataFrame, max_passages: int = 8000, text: str = "text", label: str = "lang"
) -> LanguageTagger:
    """Train on a hash-based sample of at most ``max_passages`` passages of up to `PASSAGE_CHARS` characters.

    The sample is balanced across languages and across their documents. Rows with a null label or no letters are
    ignored, and passages are deduplicated. With no training data, the tagger labels every text as undetermined.
    """
    labelled = docs.select(
        col(label).cast("string").alias("lang"), col(text).alias("text")
    )
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    sample_hash = hash_to_unit_interval("text")
    lang_stats = materialize(
        labelled.groupBy("lang").agg(
            count("*").alias("rows"), F.min(sample_hash).alias("first_lot")
        )
    )
    lang_quota = max_passages / max(lang_stats.count(), 1)
    sampled_docs = lookup_join(labelled, lang_stats, ["lang"]).filter(
        sample_hash <= greatest(lang_quota / col("rows"), "first_lot")
    )

    pattern = rf"(?s).{{1,{PASSAGE_CHARS}}}(?=\s|\z)|.{{{PASSAGE_CHARS}}}"
    chunked_docs = sampled_docs.select(
        "lang", regexp_extract_all("text", lit(pattern), 0).alias("passages")
    )
    passages = chunked_docs.select(
        "lang", size("passages").alias("siblings"), explode("passages").alias("passage")
    )
    passages = (
        passages.filter(col("passage").rlike(r"\p{L}"))
        .groupBy("lang", "passage")
        .agg(F.min("siblings"))
    )
    sample = passages.orderBy(
        hash_to_unit_interval("passage") * col("min(siblings)"), "passage", "lang"
    ).limit(max_passages)
    sample = sample.toArrow()
    return LanguageTagger.fit(
        sample["passage"].combine_chunks(), sample["lang"].combine_chunks()
    )


def detect_language(text: ColumnLike, tagger: LanguageTagger) -> Column:
    """Return a struct column with the full text's dominant ``lang``, its ``score`` and the language ``spans``.

    The score is that language's expected fraction of the words; ties go to the first language in code point order.
    A span is a run of words in one language, from ``start`` to ``end`` (exclusive), zero-indexed over all words.
    A text that is null or has no letters is `UNDETERMINED`, with score 0 and no spans. The result depends only on
    the text, so identical texts get identical results.
    """
    return apply_text_udf(partial(_detect_batch, tagger), _RESULT_SCHEMA, text)


def filter_by_language_score(
    docs: DataFrame,
    tagger: LanguageTagger,
    min_score: float = 0.4,
    text: str = "text",
    label: str = "lang",
) -> DataFrame:
    """Keep rows whose dominant language scores at least ``min_score``, writing it to the ``label`` column.

    Undetermined texts, including nulls, are dropped. Duplicate rows and all other columns are preserved.
    """
    scored_docs = docs.select(
        struct("*").alias("row"), detect_language(text, tagger).alias("language")
    )
    filtered_docs = scored_docs.filter(
        (col("language.score") >= min_score) & (col("language.lang") != UNDETERMINED)
    )
    return filtered_docs.select(
        col("row").withField(label, col("language.lang")).alias("row")
    ).select("row.*")


def _detect_batch(tagger: LanguageTagger, texts: pa.Array) -> pa.Array:
    """Detect languages slice by slice. Memory use grows with the number of languages, so slices shrink to match."""
    slice_bytes = SLICE_BYTES * 4 // max(len(tagger.languages), 4)
    return pa.concat_arrays(
        [
            _detect_slice(tagger, text_slice)
            for text_slice in iter_slices(texts, slice_bytes)
        ]
    )


def _detect_slice(tagger: LanguageTagger, texts: pa.Array) -> pa.Array:
    words, word_positions = extract_normalized_words(
        texts if tagger.languages else pa.nulls(len(texts), pa.string())
    )
    languages = pa.array([*tagger.languages, UNDETERMINED], pa.string())
    marginals = tagger.marginals(words) if len(words.codes) else np.empty((0, 1))
    non_empty_rows = np.flatnonzero(np.diff(words.offsets))

    totals = np.add.reduceat(marginals, words.offsets[non_empty_rows], dtype=np.float64)
    dominant_lang = np.full(len(texts), len(tagger.languages))
    score = np.zeros(len(texts))
    dominant_lang[non_empty_rows], score[non_empty_rows] = totals.argmax(
        axis=1
    ), np.round(totals.max(axis=1) / totals.sum(axis=1), 4)

    labels = marginals.argmax(axis=1)
    span_starts = np.union1d(
        words.offsets[non_empty_rows], np.flatnonzero(np.diff(labels)) + 1
    )
    span_ends = np.append(span_starts, len(labels))[1:] - 1
    spans = [
        languages.take(labels[span_starts]),
        word_positions[span_starts],
        word_positions[span_ends] + 1,
    ]
    spans = pa.StructArray.from_arrays(spans, ["lang", "start", "end"])
    spans = pa.ListArray.from_arrays(
        np.searchsorted(span_starts, words.offsets).astype(np.int32), spans
    )
    return pa.StructArray.from_arrays(
        [languages.take(dominant_lang), score, spans], ["lang", "score", "spans"]
    )
