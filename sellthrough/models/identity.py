"""Entity resolution for sellers: find the spellings within a distributor that refer to the same person.

Spellings that differ only in case, accents or whitespace normalize to the same name. Names that differ by one
edit or a trailing annotation may be one person or two colleagues, so they are compared on two features: whether
the less frequent name served the other's customers, and whether their active periods overlap.

The model is unsupervised and follows Fellegi-Sunter record linkage. Spellings of the same name provide the
m-probabilities (matches), pairs of unrelated names provide the u-probabilities (non-matches), and
expectation maximization estimates the proportion of true matches among the candidate pairs.
"""

from collections import Counter
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    greatest,
    least,
    lit,
    min_by,
    regexp_replace,
    struct,
    xxhash64,
)

from sellthrough.functions.columns import sum_columns
from sellthrough.functions.money import as_double, round_to_cents, decimal_sum
from sellthrough.functions.text import normalize_name, has_name
from sellthrough.operators.components import with_component
from sellthrough.operators.joins import with_group_aggregate
from sellthrough.operators.ordering import with_rank
from sellthrough.operators.similarity import one_edit_pairs
from sellthrough.schemas import SELLER_KEYS
from sellthrough.sources.dataset import Dataset
from sellthrough.workspace import materialize

# Matches a free-text annotation appended to a name, such as " obs: call first".
ANNOTATION_PATTERN = r"(?s) [^ :]++:.*"
ACTIVE_SLACK_DAYS = 30
EM_ITERATIONS = 100

_DISTRIBUTOR_KEY = "distributor_id"
_AGREEMENT_PATTERNS = range(4)


def resolve_sellers(sales: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return each spelling's sale count, revenue and resolved ``person``, identified by their most frequent spelling.

    ``match_probability`` is the confidence of the link to another name, or null if the name has no such link.
    """
    seller_customers = materialize(
        sales.filter(has_name("seller"))
        .groupBy(*SELLER_KEYS, "customer_id")
        .agg(
            count("*").alias("sale_rows"),
            decimal_sum("amount").alias("revenue"),
            *_date_range_aggs("sale_date", "sale_date"),
        )
    )
    spellings = materialize(_build_spelling_profiles(seller_customers))
    comparisons = materialize(
        _with_agreement_pattern(_build_comparison_pairs(spellings), seller_customers)
    )
    candidates = comparisons.filter(col("kind") == "candidate").withColumn(
        "p", _match_probability(comparisons)
    )
    # Link each name only to its best match, so a typo that resembles two different sellers does not merge them.
    links = (
        candidates.filter(col("p") > threshold)
        .groupBy(_DISTRIBUTOR_KEY, col("rarer").alias("main"))
        .agg(
            min_by("other", struct(-col("p"), "other")).alias("other"),
            F.max("p").alias("match_probability"),
        )
    )
    return (
        with_component(spellings, links, [_DISTRIBUTOR_KEY], "main", "person")
        .join(links, [_DISTRIBUTOR_KEY, "main"], "left")
        .select(
            *SELLER_KEYS,
            col("person.seller").alias("person"),
            "match_probability",
            "sale_rows",
            "revenue",
        )
    )


def rank_people(resolved: DataFrame) -> DataFrame:
    """Add each person's spelling count, revenue and network-wide rank to the output of `resolve_sellers`."""
    resolved = materialize(resolved)
    people = resolved.groupBy(_DISTRIBUTOR_KEY, "person").agg(
        count("*").alias("spellings"),
        round_to_cents(F.sum("revenue")).alias("person_revenue"),
    )
    ranked = with_rank(people, [], [desc("person_revenue"), "person", _DISTRIBUTOR_KEY])
    return resolved.join(ranked, [_DISTRIBUTOR_KEY, "person"]).select(
        *SELLER_KEYS,
        "person",
        "match_probability",
        "sale_rows",
        as_double("revenue"),
        "spellings",
        as_double("person_revenue"),
        col("rank").alias("person_rank"),
    )


def run_seller_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller spelling with its resolved person and that person's revenue and rank."""
    return rank_people(resolve_sellers(Dataset(spark, data_dir).sales))


def _date_range_aggs(start_column: str, end_column: str) -> list[Column]:
    return [
        F.min(start_column).alias("first_date"),
        F.max(end_column).alias("last_date"),
    ]


def _build_spelling_profiles(seller_customers: DataFrame) -> DataFrame:
    """Return each spelling's normalized name and ``profile``, with the canonical spelling's profile as ``main``.

    Profiles sort by descending frequency, so the minimum of any set is its most frequent spelling.
    """
    totals = seller_customers.groupBy(*SELLER_KEYS).agg(
        *sum_columns("sale_rows", "revenue"),
        *_date_range_aggs("first_date", "last_date"),
    )
    profile = struct(
        (-col("sale_rows")).alias("rarity"), "seller", "first_date", "last_date"
    )
    profiles = totals.withColumns(
        {"name": normalize_name("seller"), "profile": profile}
    )
    return with_group_aggregate(
        profiles, [_DISTRIBUTOR_KEY, "name"], "seller", F.min, main="profile"
    )


def _build_comparison_pairs(spellings: DataFrame) -> DataFrame:
    """Build profile pairs of three kinds: ``match`` (known), ``chance`` (random) and ``candidate`` (to be scored)."""
    is_canonical = col("profile") == col("main")
    names = spellings.filter(is_canonical & has_name("name")).select(
        _DISTRIBUTOR_KEY, "name", "profile"
    )
    stripped = names.filter(col("name").rlike(ANNOTATION_PATTERN)).withColumn(
        "name", regexp_replace("name", ANNOTATION_PATTERN, "")
    )
    annotation_pairs = stripped.withColumnRenamed("profile", "profile_a").join(
        names.withColumnRenamed("profile", "profile_b"), [_DISTRIBUTOR_KEY, "name"]
    )
    candidates = one_edit_pairs(names, [_DISTRIBUTOR_KEY], "name").unionByName(
        annotation_pairs, allowMissingColumns=True
    )
    sampling_key = struct(xxhash64(_DISTRIBUTOR_KEY, "name"), "main")
    random_pairs = with_group_aggregate(
        spellings, [_DISTRIBUTOR_KEY], "seller", F.min, drawn=sampling_key
    )
    sources_by_kind = {
        "match": (spellings.filter(~is_canonical), col("profile"), col("main")),
        "chance": (
            random_pairs.filter(col("drawn.main") != col("main")),
            col("profile"),
            col("drawn.main"),
        ),
        "candidate": (
            candidates,
            greatest("profile_a", "profile_b"),
            least("profile_a", "profile_b"),
        ),
    }
    pairs = (
        df.select(
            _DISTRIBUTOR_KEY,
            lit(kind).alias("kind"),
            rarer.alias("rarer"),
            other.alias("other"),
        )
        for kind, (df, rarer, other) in sources_by_kind.items()
    )
    return reduce(DataFrame.unionByName, pairs)


def _with_agreement_pattern(pairs: DataFrame, seller_customers: DataFrame) -> DataFrame:
    """Add ``pattern``: 2 if ``rarer`` shares at least half of its customers, plus 1 if the active periods overlap."""
    customers = seller_customers.select(*SELLER_KEYS, "customer_id")
    customer_overlap = (
        pairs.withColumn("seller", col("rarer.seller"))
        .join(customers, SELLER_KEYS)
        .withColumn("seller", col("other.seller"))
        .join(
            customers.withColumn("shared", lit(True)),
            [*SELLER_KEYS, "customer_id"],
            "left",
        )
        .groupBy(*pairs.columns)
        .agg((2 * count("shared") >= count("*")).alias("same_customers"))
    )
    later_start = greatest("rarer.first_date", "other.first_date")
    gap_days = datediff(later_start, least("rarer.last_date", "other.last_date"))
    pattern = 2 * col("same_customers").cast("int") + (
        gap_days <= ACTIVE_SLACK_DAYS
    ).cast("int")
    return customer_overlap.select(*pairs.columns, pattern.alias("pattern"))


def _match_probability(comparisons: DataFrame) -> Column:
    """Estimate a candidate's match probability given its ``pattern``, using only the twelve (kind, pattern) counts."""
    counts = Counter(
        {
            (kind, pattern): n
            for kind, pattern, n in comparisons.groupBy("kind", "pattern")
            .count()
            .collect()
        }
    )
    match_counts, chance_counts, candidate_counts = (
        np.array([counts[kind, pattern] for pattern in _AGREEMENT_PATTERNS])
        for kind in ("match", "chance", "candidate")
    )
    # Smooth with pseudocounts so that agreement favors a match when there are no observed examples.
    pseudocounts = np.array([0.1, 0.3, 1.0, 3.0])
    m_probs, u_probs = (
        smoothed / smoothed.sum()
        for smoothed in (
            match_counts + pseudocounts,
            chance_counts + pseudocounts[::-1],
        )
    )
    match_rate = 0.5
    for _ in range(EM_ITERATIONS):
        posterior = (
            match_rate * m_probs / (match_rate * m_probs + (1 - match_rate) * u_probs)
        )
        match_rate = (candidate_counts @ posterior + 1) / (candidate_counts.sum() + 2)
    return lit(posterior.tolist())[col("pattern")]
