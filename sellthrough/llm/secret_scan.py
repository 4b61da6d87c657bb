"""Detect credentials and classify them as live or example by how widely they occur across the corpus.

A value that many owners publish in many repositories is assumed to be copied from documentation. A value confined
to one owner is likely live. Only built-in expressions are used, and only hashes of values are stored or shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from sellthrough.llm.frames import join_by_digest, text_digest, with_bloom_match
from sellthrough.operators.joins import broadcast_if_small
from sellthrough.workspace import materialize


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for leftmost, non-overlapping matches whose ``group`` has at least ``min_length`` characters.

    Matches of a ``base`` rule are always reported. Matches of a looser rule are reported only if likely live.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0
    base: bool = True


@dataclass(frozen=True)
class OwnershipConfig:
    """Repository and owner column names, and the thresholds at which a value is classified as an example."""

    repository: str = "doc_id"
    owner: str = "source"
    example_repositories: int = 5
    example_owners: int = 3


_TOKEN_CHAR_PATTERN = "[A-Za-z0-9_+-]"

RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
    # Passwords in URLs, and long tokens with several each of uppercase letters, lowercase letters and digits.
    SecretRule(
        "login", r"://[^\s/:@]++:([^\s/@]++)@", group=1, min_length=8, base=False
    ),
    SecretRule(
        "opaque",
        f"(?<!{_TOKEN_CHAR_PATTERN})(?={_TOKEN_CHAR_PATTERN}{{24}})"
        + "".join(
            f"(?=(?>{_TOKEN_CHAR_PATTERN}*?{char_class}){{3}})"
            for char_class in ("[0-9]", "[A-Z]", "[a-z]")
        )
        + f"{_TOKEN_CHAR_PATTERN}++",
        base=False,
    ),
)
BASE_KINDS = tuple(rule.kind for rule in RULES if rule.base)

# Marks a value as a placeholder regardless of frequency: a known keyword, or one character repeated eight times.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|changeme|your[_-]|(.)\1{7}"
)


def find_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id and ``secrets``, sorted by start offset and then by position in `RULES`.

    Each secret has its ``kind``, the 0-based ``start`` and exclusive ``end`` of the full match in code points, the
    number of ``repositories`` and ``owners`` with its value, and whether it is likely ``live``. Null and empty texts
    have no secrets. Null counts as one owner, or as one repository of its owner, and duplicate rows affect neither
    count. Empty input gives empty output, and other columns are ignored.
    """
    rows = docs.select(
        col(id_column).alias("id"), text_digest(col(text)).alias("digest")
    )
    joined = join_by_digest(rows, _scan_distinct_texts(docs, ownership, text), "id")
    secrets = transform(
        "secrets",
        lambda secret: secret.dropFields("rule", "first_byte", "end_byte", "covered"),
    )
    return joined.select(
        col("id").alias(id_column), coalesce(secrets, array()).alias("secrets")
    )


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    text: str = "text",
    live_marker: str = "[SECRET]",
    example_marker: str = "[EXAMPLE]",
) -> DataFrame:
    """Replace every match that `find_secrets` reports with a marker, preserving all rows and columns.

    Examples are redacted too, since a real key can spread through a copied page. Overlapping matches share the
    first match's marker. Texts without secrets, including nulls, are returned unchanged and mostly skip the shuffle.
    """
    findings = _scan_distinct_texts(docs, ownership, text)
    rows = docs.select(struct("*").alias("row"), text_digest(col(text)).alias("digest"))
    rows = with_bloom_match(rows, findings, "digest")

    def redact(text_bytes: Column) -> Column:
        def render_segment(secret: Column) -> Column:
            gap = substring(
                text_bytes, secret.covered + 1, secret.first_byte - secret.covered
            ).cast("string")
            marker = when(secret.live, live_marker).otherwise(example_marker)
            return when(secret.first_byte >= secret.covered, concat(gap, marker))

        suffix = substr(text_bytes, array_max("secrets.end_byte") + 1).cast("string")
        return concat(array_join(transform("secrets", render_segment), ""), suffix)

    original = col("row")[text]
    redacted = coalesce(_bind_once(original.cast("binary"), redact), original)
    candidates = join_by_digest(rows.filter("possible"), findings, "row")
    redacted_rows = candidates.select(col("row").withField(text, redacted).alias("row"))
    return (
        rows.filter(~col("possible"))
        .select("row.*")
        .union(redacted_rows.select("row.*"))
    )


def _scan_distinct_texts(
    docs: DataFrame, ownership: OwnershipConfig, text: str
) -> DataFrame:
    """Return ``secrets`` and ``copies`` for each distinct text that contains secrets, keyed by ``digest``.

    Group size is bounded by the number of matches in a single text.
    """
    matches = _matches(docs, ownership, text)
    running_window = (
        Window.partitionBy("digest", "rule")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    spans = (
        matches.groupBy(*matches.drop("repository", "owner").columns)
        .agg(count("*").alias("copies"))
        .withColumn("end", F.sum("advance").over(running_window))
        .withColumn("end_byte", F.sum("byte_advance").over(running_window).cast("int"))
        .withColumn("start", col("end") - col("length"))
        .withColumn("kind", lit([rule.kind for rule in RULES])[col("rule")])
    )
    is_example = (col("owners") >= ownership.example_owners) & (
        col("repositories") >= ownership.example_repositories
    )
    # AQE can split a skewed join key only when joining a materialized table, not an aggregation.
    classified = spans.join(
        broadcast_if_small(materialize(_count_repos_and_owners(matches))), "value"
    )
    classified = classified.withColumn("live", ~is_example & ~col("placeholder"))

    preceding_window = (
        Window.partitionBy("digest")
        .orderBy("start", "rule")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    secret = struct(
        *("start", "rule", "end", "kind", "repositories", "owners", "live"),
        (col("end_byte") - col("byte_length")).alias("first_byte"),
        "end_byte",
        coalesce(F.max("end_byte").over(preceding_window), lit(0)).alias("covered"),
    )
    reported = classified.filter(col("live") | col("kind").isin(*BASE_KINDS))
    by_digest = reported.select("digest", "copies", secret.alias("secret")).groupBy(
        "digest", "copies"
    )
    return materialize(
        by_digest.agg(sort_array(collect_list("secret")).alias("secrets"))
    )


def _count_repos_and_owners(matches: DataFrame) -> DataFrame:
    """Count the distinct repositories and owners of each value, in stages that all use map-side aggregation."""
    occurrences = (
        matches.filter(col("value").isNotNull())
        .select("value", "owner", "repository")
        .distinct()
    )
    by_owner = occurrences.groupBy("value", "owner").count()
    return by_owner.groupBy("value").agg(
        F.sum("count").alias("repositories"), count("*").alias("owners")
    )


def _matches(docs: DataFrame, ownership: OwnershipConfig, text: str) -> DataFrame:
    """Return one row per match, with its end offset relative to the end of the same rule's previous match."""
    rows = docs.select(
        col(ownership.repository).alias("repository"),
        col(ownership.owner).alias("owner"),
        col(text).alias("text"),
    )
    matches = concat(
        *(_find_rule_matches(col("text"), index) for index in range(len(RULES)))
    )
    non_empty = F.filter(array(matches), lambda doc_matches: size(doc_matches) > 0)
    with_digest = transform(
        non_empty, lambda doc_matches: struct(text_digest(col("text")), doc_matches)
    )
    rows = rows.select(
        "repository", "owner", inline(with_digest).alias("digest", "matches")
    )
    return materialize(rows.select("repository", "owner", "digest", inline("matches")))


def _find_rule_matches(text: Column, index: int) -> Column:
    """Return one rule's matches. Those below ``min_length`` get a null ``value`` and only contribute to offsets."""
    rule = RULES[index]

    def build_match(match: Column, gap: Column, match_index: Column) -> Column:
        value = regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        return struct(
            lit(index).alias("rule"),
            match_index.alias("number"),
            length(match).alias("length"),
            octet_length(match).alias("byte_length"),
            (length(gap) + length(match)).alias("advance"),
            (octet_length(gap) + octet_length(match)).alias("byte_advance"),
            when(length(value) >= rule.min_length, text_digest(value)).alias("value"),
            value.rlike(_PLACEHOLDER_PATTERN).alias("placeholder"),
        )

    def build_matches(matches: Column) -> Column:
        gaps_expr = when(size(matches) > 0, split(text, rule.pattern))
        return _bind_once(
            gaps_expr,
            lambda gaps: transform(
                matches, lambda match, i: build_match(match, gaps[i], i)
            ),
        )

    return _bind_once(regexp_extract_all(text, lit(rule.pattern), 0), build_matches)


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than per element inside a higher-order function."""
    return transform(array(value), body)[0]
