"""Test the generic operators against brute-force results, with inputs split across many blocks and partitions."""

import datetime
import itertools
import math
import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from sellthrough.operators import joins, ordering, pagerank
from sellthrough.operators.cleaning import (
    clean_sales,
    deduplicate,
    drop_null_keys,
    trim_strings,
)
from sellthrough.operators.components import with_component
from sellthrough.operators.pivot import presence_pivot
from sellthrough.operators.similarity import one_edit_pairs
from sellthrough.operators.timeline import get_date_bounds, fill_days, merge_intervals
from sellthrough.schemas import RAW_SALES_SCHEMA
from tests.awkward_data import generate_edge_case_tables
from tests.brute_force import reference_page_rank
from tests.support import assert_same_rows, make_df, get_physical_plan, settings


@pytest.fixture
def skewed(monkeypatch, as_on_a_cluster) -> list[tuple]:
    """Return (key, id, value) rows that include a hot key and a null key, and set the block size to eight rows."""
    monkeypatch.setattr(ordering, "BLOCK_BITS", 3)
    rng = random.Random(3)
    keys = ["hot"] * 300 + [None] * 41 + ["pair"] * 2 + ["single"]
    return [
        (key, row_id, rng.randrange(-20, 60))
        for row_id, key in enumerate(rng.sample(keys, len(keys)))
    ]


def group_by_key(rows: list[tuple]) -> dict[str, list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (-row[2], row[1])):
        groups[row[0]].append(row)
    return groups


def make_keyed_df(rows: list[tuple]):
    return make_df("key string, id int, value int", rows)


def day(offset: int) -> datetime.date:
    return datetime.date(2024, 2, 26) + datetime.timedelta(offset)


def test_trim_removes_only_spaces_and_null_key_filter_keeps_empty_strings():
    df = make_df(
        "name string, code int",
        [(" a b ", 1), ("\ta\u00a0", 2), ("   ", 3), (None, 4), ("x", None)],
    )
    assert_same_rows(
        drop_null_keys(trim_strings(df), ["name", "code"]),
        [("a b", 1), ("\ta\u00a0", 2), ("", 3)],
    )


def test_cleaning_is_idempotent_and_ignores_row_order_and_duplicates():
    rows = generate_edge_case_tables()["raw_sales"]
    cleaned_once = clean_sales(make_df(RAW_SALES_SCHEMA, rows))
    assert_same_rows(
        clean_sales(
            clean_sales(make_df(RAW_SALES_SCHEMA, rows[::-1] * 2).repartition(7))
        ),
        cleaned_once,
    )


def test_deduplication_keeps_one_intact_row_per_key():
    rows = [("k", None, 9), ("k", 1, None), ("k", 2, 0), (None, 5, 5), (None, 5, 5)]
    assert_same_rows(
        deduplicate(make_keyed_df(rows), ["key"]), [("k", None, 9, 3), (None, 5, 5, 2)]
    )


def test_ranks_and_running_totals_continue_across_blocks(skewed):
    expected = [
        (
            *row,
            rank,
            sum(preceding[2] for preceding in group[:rank]),
            sum(member[2] for member in group),
        )
        for group in group_by_key(skewed).values()
        for rank, row in enumerate(group, start=1)
    ]
    assert_same_rows(
        ordering.with_running_total(
            make_keyed_df(skewed), ["key"], [desc("value"), "id"], "value"
        ),
        expected,
    )


def test_rank_is_global_without_partition_keys(skewed):
    assert_same_rows(
        ordering.with_rank(make_keyed_df(skewed), [], ["id"]),
        [(*row, row[1] + 1) for row in skewed],
    )


@pytest.mark.parametrize("n", [3, 50])
def test_top_n_is_correct_below_and_above_window_group_limit_threshold(
    spark, skewed, n
):
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "10"}):
        result = ordering.top_n(
            make_keyed_df(skewed), ["key"], [desc("value"), "id"], n
        )
    expected = [
        (*row, rank)
        for group in group_by_key(skewed).values()
        for rank, row in enumerate(group[:n], start=1)
    ]
    assert_same_rows(result, expected)


def test_quantiles_and_medians_are_exact(skewed):
    values_by_key = {
        key: sorted(row[2] for row in group)
        for key, group in group_by_key(skewed).items()
    }
    df = make_keyed_df([*skewed, ("hot", -1, None), ("only nulls", -2, None)])
    quantiles = {"fifth": Fraction(1, 5), "most": Fraction(19, 20), "all": Fraction(1)}
    assert_same_rows(
        ordering.exact_quantiles(df, ["key"], "value", quantiles),
        [
            (key, *(v[math.ceil(q * len(v)) - 1] for q in quantiles.values()))
            for key, v in values_by_key.items()
        ],
    )
    assert_same_rows(
        ordering.exact_median(df, ["key"], "value", "median"),
        [(key, statistics.median(v)) for key, v in values_by_key.items()],
    )


def test_group_aggregate_is_joined_to_every_row_of_salted_group(skewed):
    rows = [row for row in skewed if row[0]]
    expected = [
        (*row, sum(member[2] for member in group))
        for group in group_by_key(rows).values()
        for row in group
    ]
    result = joins.with_group_aggregate(
        make_keyed_df(rows), ["key"], "id", F.sum, whole="value"
    )
    assert_same_rows(result.select("key", "id", "value", "whole"), expected)


@pytest.mark.parametrize("limit", ["-1", "1k", "10MB"])
def test_anti_and_semi_joins_are_null_safe_at_any_broadcast_threshold(spark, limit):
    stored = make_keyed_df(
        [(None, 1, None), *(("k", row_id, 0) for row_id in range(500))]
    )
    incoming = make_keyed_df(
        [(None, 1, None), (None, 2, None), ("k", 3, 0), ("k", 3, None)]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert_same_rows(
            joins.unseen(incoming, stored, incoming.columns),
            [(None, 2, None), ("k", 3, None)],
        )
        assert_same_rows(
            joins.null_safe_semi_join(stored, incoming, incoming.columns),
            [(None, 1, None), ("k", 3, 0)],
        )


def test_anti_join_ignores_sign_of_zero_and_nan():
    stored = make_df("value double", [(0.0,), (math.nan,)])
    incoming = make_df("value double", [(-0.0,), (-math.nan,), (1.0,)])
    assert_same_rows(joins.unseen(incoming, stored, ["value"]), [(1.0,)])


def test_broadcast_if_small_respects_size_threshold(spark):
    large_df = spark.range(10**9)
    assert "Broadcast" in get_physical_plan(
        large_df.join(joins.broadcast_if_small(spark.range(1000)), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        large_df.join(joins.broadcast_if_small(spark.range(10**8)), "id")
    )


@pytest.mark.parametrize(
    "limit, strategy", [("1m", "BroadcastHashJoin"), ("-1", "SortMergeJoin")]
)
def test_lookup_join_returns_same_rows_whether_broadcast_or_salted(
    spark, skewed, limit, strategy
):
    names = {"hot": ["a", "b"], "single": ["c"]}
    lookup_df = make_df(
        "key string, name string", [(key, name) for key in names for name in names[key]]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined = joins.lookup_join(make_keyed_df(skewed), lookup_df, ["key"], "left")
    assert strategy in get_physical_plan(joined)
    assert_same_rows(
        joined, [(*row, name) for row in skewed for name in names.get(row[0], [None])]
    )


def test_full_outer_join_summaries_matches_null_keys():
    left = make_df("key string, a int", [(None, 1), ("x", 2)])
    right = make_df("key string, b int", [(None, 3), ("y", 4)])
    assert_same_rows(
        joins.full_outer_join_summaries(["key"], left, right),
        [(None, 1, 3), ("x", 2, None), ("y", None, 4)],
    )


def test_pivot_supports_inferred_and_explicit_values(spark):
    df = make_df(
        "key string, label string", [("x", "b"), ("x", "a"), ("x", "a"), (None, "b")]
    )
    pivoted = presence_pivot(df, ["key"], "label")
    assert pivoted.columns == ["key", "a", "b"]
    assert_same_rows(pivoted, [("x", 1, 1), (None, 0, 1)])
    assert_same_rows(
        presence_pivot(df, ["key"], "label", ["c", "a"]), [("x", 0, 1), (None, 0, 0)]
    )
    with settings(spark, {"spark.sql.pivotMaxValues": "1"}), pytest.raises(
        ValueError, match="pivotMaxValues"
    ):
        presence_pivot(df, ["key"], "label")


def test_pivot_columns_can_span_multiple_bitmask_words():
    cells = {
        (key, f"{label:03d}")
        for key in (1, 2, 3)
        for label in range(130)
        if label % key == 0
    }
    result = presence_pivot(make_df("key int, label string", cells), ["key"], "label")
    assert_same_rows(
        result,
        [(key, *(int(label % key == 0) for label in range(130))) for key in (1, 2, 3)],
    )


def test_connected_components_of_long_chain_star_and_isolated_nodes(as_on_a_cluster):
    chain = random.Random(5).sample(range(40), 40)
    edges = [("a", *edge) for edge in itertools.pairwise(chain)] + [
        ("b", 39, leaf) for leaf in range(10, 40)
    ]
    nodes = make_df("scope string, node int", itertools.product("ab", range(41)))
    result = with_component(
        nodes,
        make_df("scope string, node int, other int", edges * 2),
        ["scope"],
        "node",
        "root",
    )
    roots = {("a", node): 0 for node in range(40)} | {
        ("b", node): 10 for node in range(10, 40)
    }
    assert_same_rows(
        result,
        [
            (*node, roots.get(node, node[1]))
            for node in itertools.product("ab", range(41))
        ],
    )


def test_page_rank_with_sharded_hubs_and_dangling_nodes(monkeypatch, as_on_a_cluster):
    monkeypatch.setattr(pagerank, "EDGES_PER_SHARD", 3)
    rng = random.Random(11)
    weights = Counter(
        (rng.choice([0, rng.randrange(15)]), rng.randrange(20)) for _ in range(90)
    )
    edges = make_df(
        "source int, target int, weight int",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    result = pagerank.page_rank(
        make_df("node int", zip(range(23))), edges, iterations=7
    )
    assert_same_rows(
        result.select("node", "score"),
        reference_page_rank(range(23), weights, 7).items(),
    )


def test_one_edit_pairs_match_brute_force(as_on_a_cluster):
    texts = [
        "".join(letters)
        for size in range(1, 5)
        for letters in itertools.product("a\0\U0001f600", repeat=size)
    ]
    texts += ["x" * 3000, "x" * 3001, "x" * 2999 + "y", "y" + "x" * 2998 + "y"]

    def is_edit_distance_one(a: str, b: str) -> bool:
        shorter, longer = sorted((a, b), key=len)
        if len(shorter) == len(longer):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(longer) == len(shorter) + 1 and any(
            longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
        )

    df = make_df("scope int, text string", [(1, text) for text in texts] + [(2, "ab")])
    expected = [
        (1, a, b)
        for a, b in itertools.combinations(sorted(texts), 2)
        if is_edit_distance_one(a, b)
    ]
    assert_same_rows(one_edit_pairs(df, ["scope"], "text"), expected)


def test_date_bounds_support_extreme_years():
    bounds = (datetime.date(224, 1, 5), datetime.date(9999, 12, 31))
    df = make_df("day date", zip([day(0), None, *bounds]))
    assert tuple(df.select(*get_date_bounds(df, "day")).first()) == bounds


def test_missing_days_are_filled_with_zero():
    series = make_df(
        "key int, sale_date date, value int",
        [(1, day(2), 5), (1, day(5), 7), (2, day(0), 1)],
    )
    expected = [
        (1, day(2), 5),
        (1, day(3), 0),
        (1, day(4), 0),
        (1, day(5), 7),
        (2, day(0), 1),
    ]
    assert_same_rows(fill_days(series, ["key"]), expected)


def test_intervals_merge_when_nested_equal_or_within_max_gap():
    spans = [(0, 20), (0, 0), (3, 4), (23, 23), (27, 28), (27, 27)]
    intervals = make_df(
        "key int, start_date date, end_date date, n int",
        [(1, day(start), day(end), 1) for start, end in spans],
    )
    assert_same_rows(
        merge_intervals(intervals, ["key"], 3),
        [(1, day(0), day(23), 4), (1, day(27), day(28), 2)],
    )
