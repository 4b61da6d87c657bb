"""Test that source mixing meets per-source targets exactly, regardless of partitioning."""

import math
import random
from collections import Counter

import pytest

from sellthrough.llm.mixing import MixConfig, mix_sources, plan_mix
from sellthrough.llm.queries import TRAINING_MIX
from sellthrough.operators import ordering
from tests.llm.corpora import documents, random_text, with_clashing_columns, split_words
from tests.support import assert_same_rows

RNG = random.Random(1)
SOURCES = ["hot"] * 8 + ["B", "a", "", "é", "\U0001f600", "～", None]
ROWS = [
    (doc_id, random_text(RNG, RNG.randint(1, 40)), RNG.choice(SOURCES))
    for doc_id in range(300)
]
ROWS += [
    (300, None, "blank"),
    (301, " \t\n", "blank"),
    (None, "no id here", "a"),
    (302, "long " * 5000, "B"),
]


def reference_mixing_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, capped = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}, {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sources if s not in capped
        )
        newly_capped = {
            s: 2.0 * sizes[s]
            for s in sources
            if s not in capped and scale * weights[s] > 2 * sizes[s]
        }
        if not newly_capped:
            return {
                source: capped.get(source, scale * weights[source])
                for source in sources
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def plan():
    return plan_mix(with_clashing_columns(documents(ROWS)), TRAINING_MIX).collect()


def test_each_source_meets_target_word_count(plan):
    rows_by_id = {row[0]: row for row in ROWS}
    sizes = Counter()
    sampled_words = Counter()
    for _, text, source in ROWS:
        sizes[source] += len(split_words(text))
    targets = reference_mixing_targets(sizes)
    assert len(plan) == len(ROWS)
    for row in plan:
        _, text, source = rows_by_id[row.doc_id]
        assert (row.size, row.source_size) == (len(split_words(text)), sizes[source])
        assert (
            row.target == pytest.approx(targets[source])
            and 0 <= row.taken <= 2 * row.size
        )
        sampled_words[source, row.target] += row.taken
    assert all(
        word_count == math.floor(target)
        for (_, target), word_count in sampled_words.items()
    )


def test_output_matches_plan_regardless_of_partitioning(
    plan, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(ordering, "BLOCK_BITS", 3)
    docs = with_clashing_columns(documents(ROWS)).repartition(7)
    mixed_df = mix_sources(docs, TRAINING_MIX)
    texts = {row[0]: row[1] for row in ROWS}
    sampled_words = Counter()
    assert mixed_df.columns == docs.columns
    for row in mixed_df.collect():
        assert (
            texts[row.doc_id].startswith(row.text)
            and row.epoch in (0, 1)
            and row.key == "key"
        )
        sampled_words[row.doc_id] += len(split_words(row.text))
    assert sampled_words == Counter({row.doc_id: row.taken for row in plan})


def test_excludes_unlisted_sources_and_truncates_duplicate_rows_equally():
    rows = [(1, "a b c d e f", "twins")] * 3 + [(2, "g h", "unnamed")]
    mixed_df = mix_sources(
        documents(rows), MixConfig({"twins": 1, "absent": 9}, volume=0.5)
    )
    assert_same_rows(mixed_df.select("doc_id", "text", "epoch"), [(1, "a b c", 0)] * 3)


def test_redistributes_excess_budget_across_sources_with_skewed_sizes():
    sizes = Counter({f"source {i:02}": math.ceil(1.2**i) for i in range(50)})
    rows = [
        (i, "word " * size, source) for i, (source, size) in enumerate(sizes.items())
    ]
    actual = {
        rows[row.doc_id][2]: row.target
        for row in plan_mix(documents(rows), TRAINING_MIX).collect()
    }
    assert actual == pytest.approx(reference_mixing_targets(sizes))


def test_oversized_budget_caps_weighted_sources_at_max_epochs():
    rows = [
        (1, "a b c", "small"),
        (2, "d e f g h i j", "large"),
        (3, "k l", "unwanted"),
    ]
    plan = plan_mix(
        documents(rows),
        MixConfig({"small": 0.7, "large": 0.3}, volume=10, max_epochs=3),
    )
    assert_same_rows(
        plan.select("doc_id", "target", "taken"),
        [(1, 9.0, 9), (2, 21.0, 21), (3, 0.0, 0)],
    )


def test_empty_input_returns_no_rows():
    assert plan_mix(documents([]), TRAINING_MIX).collect() == []


@pytest.mark.parametrize("weights", [(), (1, -1)])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        MixConfig(weights)
