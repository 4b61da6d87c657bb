"""Extract the main text of web pages using wrapper induction over all pages of each host.

Each task learns partial per-host wrappers from its own pages. These are merged in two stages so that no single
task has to process all of a large site, and only the wrappers are shuffled for the merge. Each page is then
aligned with its host's wrapper.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    lower,
    pmod,
    regexp_extract,
    struct,
    trim,
)

from sellthrough.llm.frames import sanitize_utf8
from sellthrough.llm.html_tokens import tokenize
from sellthrough.llm.main_content import Article, prune_rare_terms
from sellthrough.llm.wrappers import Term, build_page_pattern
from sellthrough.operators.joins import broadcast_if_small
from sellthrough.workspace import materialize

SALT_BUCKETS = 32
WRAPPER_TERMS = 1024
WRAPPER_CACHE_SIZE = 256

_WRAPPER_SCHEMA = "host string, wrapper string"


def infer_wrappers(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Return one row per ``host`` with its inferred ``wrapper``, serialized for `Term.from_json`.

    When a wrapper exceeds `WRAPPER_TERMS`, its rarest terms are pruned to aggregate totals, which still locate the
    article. The pruned parts are then classified per page. Terms found on most pages are kept even over the limit.
    """
    wrappers = (
        pages.select(_extract_host(url), sanitize_utf8(html))
        .filter("host != ''")
        .mapInArrow(_learn, _WRAPPER_SCHEMA)
    )
    for keys in (["host", pmod(F.hash("wrapper"), lit(SALT_BUCKETS))], ["host"]):
        wrappers = (
            wrappers.repartition(*keys)
            .sortWithinPartitions("host", "wrapper")
            .mapInArrow(_merge_wrappers, _WRAPPER_SCHEMA)
        )
    return materialize(wrappers)


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Replace the HTML column with the article's ``text``. By default, ``wrappers`` are inferred from ``pages``.

    Blocks are joined with a space in document order, with HTML entities decoded and whitespace collapsed. Null or
    empty HTML yields an empty string. A page without a known host uses its own pattern as the wrapper. All rows are
    preserved, including duplicates, and empty input yields empty output. All other columns pass through, except
    that an existing ``text`` column is overwritten.
    """
    wrappers = infer_wrappers(pages, url, html) if wrappers is None else wrappers
    joined = pages.select(struct("*").alias("row"), _extract_host(url)).join(
        broadcast_if_small(wrappers), "host", "left"
    )
    text = arrow_udf(_extract_batch, "string").asNondeterministic()(
        sanitize_utf8(col("row")[html]), "wrapper"
    )
    return joined.select(
        col("row").dropFields(html).withField("text", text).alias("row")
    ).select("row.*")


def _extract_host(url: str) -> Column:
    host = regexp_extract(
        lower(trim(url)), r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return coalesce(host, lit("")).alias("host")


def _iter_values(column: pa.Array) -> Iterator[str | None]:
    return (value.as_py() for value in column)


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hosts, pages = batch.column(0).to_pylist(), batch.column(1)
        sorted_indices = sorted(range(len(hosts)), key=hosts.__getitem__)
        yield from _generalize_patterns(
            (hosts[i], build_page_pattern(*tokenize(pages[i].as_py() or "")))
            for i in sorted_indices
        )


def _merge_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*map(_iter_values, batch.columns)))
    return _generalize_patterns(
        (host, Term.from_json(wrapper)) for host, wrapper in rows
    )


def _generalize_patterns(
    patterns: Iterable[tuple[str, Term]],
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive patterns with the same host into one wrapper."""
    rows = []
    for host, group in groupby(patterns, key=lambda pair: pair[0]):
        _, wrapper = next(group)
        for num_merged, (_, pattern) in enumerate(group, 1):
            wrapper.absorb(pattern)
            if num_merged % 16 == 0:
                _prune_wrapper(wrapper)
        _prune_wrapper(wrapper)
        rows.append({"host": host, "wrapper": wrapper.to_json()})
        if len(rows) == WRAPPER_CACHE_SIZE:
            yield pa.RecordBatch.from_pylist(rows)
            rows = []
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _prune_wrapper(wrapper: Term) -> None:
    counts = sorted((term.count for term in wrapper.walk()), reverse=True)
    if len(counts) > WRAPPER_TERMS:
        prune_rare_terms(wrapper, min(counts[WRAPPER_TERMS], wrapper.count // 2))


def _extract_batch(pages: pa.Array, wrappers: pa.Array) -> pa.Array:
    @lru_cache(WRAPPER_CACHE_SIZE)
    def get_article(wrapper: str) -> Article:
        return Article(Term.from_json(wrapper))

    def extract_page_text(page: str | None, wrapper: str | None) -> str:
        tokens, blocks = tokenize(page or "")
        pattern = build_page_pattern(tokens, blocks)
        article = get_article(wrapper) if wrapper else Article(pattern)
        return " ".join(
            filter(None, (blocks[index].text() for index in article.blocks(pattern)))
        )

    return pa.array(
        map(extract_page_text, _iter_values(pages), _iter_values(wrappers)),
        pa.string(),
        size=len(pages),
    )
