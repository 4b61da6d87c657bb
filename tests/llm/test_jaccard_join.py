"""Tests that the Jaccard similarity join finds exactly the same pairs as a brute-force comparison."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from sellthrough.llm import jaccard_join, queries, signature_tree
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    brute_force_components,
    random_text,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_matches_definition, assert_same_rows


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard_join(
    rows: list[tuple], width: int, threshold: Fraction
) -> list[tuple]:
    ids = [row[0] for row in rows]
    sets = [shingles(row[1], width) for row in rows]
    results = brute_force_components(
        ids,
        lambda a, b: len(sets[a] & sets[b])
        >= threshold * max(len(sets[a] | sets[b]), 1),
    )
    return [
        (doc_id, len(shingle_set), *result)
        for doc_id, shingle_set, result in zip(ids, sets, results)
    ]


def shared_keys(
    left: list[str], right: list[str], frequent_words: list[str], threshold: Fraction
) -> int:
    frequencies = np.zeros(jaccard_join.FREQUENCY_SLOTS, np.uint8)
    frequencies[
        jaccard_join._get_frequency_slots(
            jaccard_join.build_shingle_sets(pa.array([" ".join(frequent_words)]), 1)[0]
        )
    ] = 9
    batch = pa.record_batch(
        {"handle": [0, 1], "content": [" ".join(left), " ".join(right)]}
    )
    (keys,) = jaccard_join._generate_prefix_keys(
        1, threshold, frequencies, iter([batch])
    )
    return keys.to_pandas().drop_duplicates().key.duplicated().sum()


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(2)
    base_text = random_text(rng, 150)
    passage = random_text(rng, 60)
    chain = [random_text(rng, 120)]
    long_text = random_text(rng, 8000)
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = (
        [apply_random_edits(rng, base_text, rng.randrange(5)) for _ in range(90)]
        + chain
        + [long_text, apply_random_edits(rng, long_text, 60)]
    )
    texts += [f"{random_text(rng, rng.randrange(12))} {passage}" for _ in range(40)]
    texts += [random_text(rng, rng.randint(1, 30)) for _ in range(30)]
    texts += [
        None,
        None,
        "",
        " \t",
        "a b",
        "A\x0bB\r\n",
        "a b c",
        "É",
        "é",
        "a b",
        "x " * 50,
        "x " * 70,
    ]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    return [
        *rows,
        rows[0],
        rows[0],
        (rows[1][0], "another text under that id"),
        (None, base_text),
        (None, "alone"),
    ]


@pytest.mark.parametrize(
    "width, threshold, block_nodes", [(4, "0.85", 2048), (5, "0.8", 16)]
)
def test_links_and_components_match_brute_force(
    rows, as_on_a_cluster, width, threshold, block_nodes
):
    docs = with_clashing_columns(documents(rows))
    actual = jaccard_join.jaccard_join(
        docs, width, float(threshold), block_nodes=block_nodes
    )
    assert_same_rows(actual, brute_force_jaccard_join(rows, width, Fraction(threshold)))


@pytest.mark.parametrize("block_nodes", [4, 16])
def test_components_match_brute_force_without_link_counts(rows, block_nodes):
    actual = jaccard_join.jaccard_join(
        documents(rows), 4, 0.85, count_links=False, block_nodes=block_nodes
    )
    assert_same_rows(
        actual, [row[:3] for row in brute_force_jaccard_join(rows, 4, Fraction(17, 20))]
    )


def test_large_near_duplicate_cluster_connects_in_linear_comparisons(
    spark, monkeypatch
):
    num_compared = spark.sparkContext.accumulator(0)
    original_compare = jaccard_join._compare

    def counting_compare(width, similarity, contents, *args):
        num_compared.add(len(contents))
        return original_compare(width, similarity, contents, *args)

    monkeypatch.setattr(jaccard_join, "_compare", counting_compare)
    base_text = random_text(random.Random(4), 100)
    docs = documents([(i or None, f"{base_text} copy{i}") for i in range(3000)])
    actual = jaccard_join.jaccard_join(docs, count_links=False, block_nodes=30)
    assert actual.groupBy("component_id").count().collect() == [(1, 3000)]
    assert 3000 <= num_compared.value <= 4 * 3000


def test_drop_near_duplicates_keeps_one_document_per_component(rows):
    docs = with_clashing_columns(documents(rows))
    deduplicated_df = jaccard_join.drop_near_duplicates(docs)
    labeled_rows = list(zip(rows, brute_force_jaccard_join(rows, 5, Fraction(4, 5))))
    singletons = [row for row, (*_, degree) in labeled_rows if not degree]
    representatives = {
        row
        for row, (doc_id, _, component, degree) in labeled_rows
        if degree and doc_id == component
    }
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [*singletons, *representatives]
    )


def test_similar_documents_report_matches_definition(spark, medium):
    assert_matches_definition(
        queries.run_similar_documents(spark, medium),
        queries.run_similar_documents,
        medium,
    )


def test_handles_empty_input_and_rejects_low_threshold():
    assert jaccard_join.jaccard_join(documents([])).collect() == []
    with pytest.raises(ValueError):
        jaccard_join.jaccard_join(documents([]), threshold=0.5)


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 200),
    st.integers(0, 40),
    st.integers(0, 40),
    st.floats(0, 1),
    st.integers(),
)
def test_sets_at_threshold_share_minimum_prefix_keys(
    overlap, left_only, right_only, boilerplate_ratio, seed
):
    similarity = Fraction(overlap, overlap + left_only + right_only)
    assume(similarity > Fraction(1, 2))
    words = [f"{seed}.{i}" for i in range(left_only + overlap + right_only)]
    frequent_words = random.Random(seed).sample(
        words, int(boilerplate_ratio * len(words))
    )
    min_shared_keys = (
        overlap + min(left_only, right_only)
    ) * jaccard_join._extra_key_ratio(similarity) // 1 + 1
    assert (
        shared_keys(
            words[: left_only + overlap], words[left_only:], frequent_words, similarity
        )
        >= min_shared_keys
    )


def test_boilerplate_yields_no_shared_keys_given_enough_unique_words():
    boilerplate = [f"shared{i}" for i in range(75)]
    left, right = ([*boilerplate, *(f"{side}{i}" for i in range(25))] for side in "ab")
    assert shared_keys(left, right, boilerplate, Fraction(4, 5)) == 0


@pytest.mark.parametrize("bitmap_bits", [1, 1 << 20])
def test_signature_tree_finds_all_pairs_despite_bitmap_collisions(bitmap_bits):
    rng = np.random.default_rng(3)
    token_arrays = [
        np.flatnonzero(rng.random(20) < 0.9) + 12 * rng.integers(30) for _ in range(400)
    ]
    left, right = np.arange(330), np.arange(330, 400)
    candidate_mask = rng.random((len(left), len(right))) < 0.9
    actual = signature_tree.find_similar_pairs(
        token_arrays, left, right, candidate_mask, Fraction(17, 20), bitmap_bits
    )
    sets = [set(tokens) for tokens in token_arrays]
    is_similar = [
        [20 * len(sets[a] & sets[b]) >= 17 * len(sets[a] | sets[b]) for b in right]
        for a in left
    ]
    assert actual.any() and np.array_equal(actual, candidate_mask & is_similar)
