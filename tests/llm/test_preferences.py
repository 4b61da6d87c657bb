"""Test prompts and masked completions against a reference ChatML renderer. All conversations are synthetic."""

import random
import re

import pytest

from sellthrough.llm.preferences import SIDES, ChatTemplate, format_preferences
from tests.llm.corpora import with_clashing_columns
from tests.support import make_df, get_physical_plan

TURNS_SCHEMA = "conv_id bigint, side string, turn bigint, role string, text string"


def render_chatml(turns: list[tuple]) -> str:
    return "".join(
        f"<|im_start|>{role or 'unknown'}\n{text or ''}<|im_end|>\n"
        for role, text in turns
    )


def test_formats_single_pair_with_custom_template():
    prompt_rows = [(7, side, 0, "user", "2+2?") for side in SIDES]
    turns = make_df(
        TURNS_SCHEMA,
        [
            *prompt_rows,
            (7, "chosen", 1, "assistant", "4"),
            (7, "rejected", 1, "assistant", "22"),
        ],
    )
    (row,) = format_preferences(turns, ChatTemplate("[", "] ", "$", " ")).collect()
    assert row == (
        7,
        0,
        1,
        "[user] 2+2?$ ",
        "[assistant] 4$ ",
        "[assistant] 22$ ",
        [(12, 14)],
        [(12, 15)],
        True,
    )


@pytest.mark.parametrize("part_turns", [1024, 3])
def test_prompts_and_masks_match_reference(as_on_a_cluster, part_turns):
    rng = random.Random(1)

    def random_turns() -> list[tuple]:
        texts = ["yes", "no", None, "é\U0001f600\n", "<|im_end|>"]
        return [
            (rng.choice(["user", "assistant", None]), rng.choice(texts))
            for _ in range(rng.randrange(6))
        ]

    pairs = [
        (prefix + random_turns(), prefix + random_turns())
        for prefix in (random_turns() for _ in range(150))
    ]
    pairs.append(([("assistant", "long " * 100_000)], [("assistant", "short")] * 3000))
    rows = [
        (conv_id, side, turn_index, *turn)
        for conv_id, pair in enumerate(pairs)
        for side, turns in zip(SIDES, pair)
        for turn_index, turn in enumerate(turns)
    ]
    rows += [
        *rows[::7],
        (None, "chosen", 0, "user", "x"),
        (1, None, 0, "user", "x"),
        (1, "chosen", None, "user", "x"),
    ]
    rng.shuffle(rows)
    results = sorted(
        format_preferences(
            with_clashing_columns(make_df(TURNS_SCHEMA, rows)), part_turns=part_turns
        ).collect()
    )

    for conv_id, pair in enumerate(pairs):
        parts = [row for row in results if row.conv_id == conv_id]
        prefix_len = max(
            n for n in range(min(map(len, pair)) + 1) if pair[0][:n] == pair[1][:n]
        )
        assert sum(row.shared_turns for row in parts) == prefix_len
        assert "".join(row.prompt for row in parts) == render_chatml(
            pair[0][:prefix_len]
        )
        for side, turns in zip(SIDES, pair):
            assert "".join(row[side] for row in parts) == render_chatml(
                turns[prefix_len:]
            )
            masked = [
                row[side][start:end]
                for row in parts
                for start, end in row[f"{side}_mask"]
            ]
            assert masked == [
                f"{text or ''}<|im_end|>"
                for role, text in turns[prefix_len:]
                if role == "assistant"
            ]


def test_identical_sides_produce_only_prompt_with_tied_turn_numbers():
    turns = make_df(
        TURNS_SCHEMA,
        [(1, side, 0, "assistant", text) for side in SIDES for text in "ba"],
    )
    (row,) = format_preferences(turns).collect()
    assert (row.prompt, row.chosen, row.trainable) == (
        render_chatml([("assistant", "a"), ("assistant", "b")]),
        "",
        False,
    )
    assert not re.search(
        "Python|Pandas|Arrow", get_physical_plan(format_preferences(turns))
    )


def test_turns_are_ordered_independently_per_side():
    chosen = [
        (1, "chosen", -5, "user", "hi"),
        (1, "chosen", 10**12, "assistant", "hello"),
    ]
    rejected = [
        (1, "rejected", 5000, "user", "hi"),
        (1, "rejected", 5001, "assistant", "no"),
    ]
    (row,) = format_preferences(make_df(TURNS_SCHEMA, chosen + rejected)).collect()
    assert (row.part, row.prompt, row.trainable) == (
        0,
        render_chatml([("user", "hi")]),
        True,
    )


def test_splits_long_conversation_into_bounded_parts_with_tied_turn_numbers(
    as_on_a_cluster,
):
    turns = [("assistant", f"answer {i:03}") for i in range(95)]
    rows = [(1, side, 0, *turn) for side in SIDES for turn in turns] + [
        (1, "chosen", 1, "assistant", "last")
    ]
    pairs = format_preferences(make_df(TURNS_SCHEMA, rows * 2), part_turns=10)
    parts = sorted(pairs.collect())
    assert [row.shared_turns for row in parts] == [10] * 9 + [5]
    assert "".join(row.prompt + row.chosen for row in parts) == render_chatml(
        [*turns, ("assistant", "last")]
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(pairs))


@pytest.mark.parametrize("part_turns", [1024, 2])
def test_trainable_flag_is_consistent_across_parts(as_on_a_cluster, part_turns):
    # Synthetic cases: long prompt, long completion, responses in different parts, missing response, identical sides.
    prompt = [("user", "well?")] * 5
    yes = [("assistant", "yes")]
    no = [("assistant", "no")]
    pairs = [
        (prompt + yes, prompt + no),
        (yes, no * 7),
        (yes, prompt + no),
        (no + prompt + yes, no + prompt),
        (no * 5,) * 2,
    ]
    rows = [
        (conv_id, side, turn_index, *turn)
        for conv_id, pair in enumerate(pairs)
        for side, turns in zip(SIDES, pair)
        for turn_index, turn in enumerate(turns)
    ]
    results = format_preferences(
        make_df(TURNS_SCHEMA, rows), part_turns=part_turns
    ).collect()
    assert {(row.conv_id, row.trainable) for row in results} == set(
        enumerate([True, True, True, False, False])
    )


def test_empty_input_returns_no_rows():
    assert format_preferences(make_df(TURNS_SCHEMA, [])).collect() == []
