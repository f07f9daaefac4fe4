"""Tests for preference formatting. All conversations are synthetic."""

import json
from itertools import compress

import pytest

from aislemeter.llm.preferences import (
    union_chosen_and_rejected,
    format_preferences,
    load_tokenizer,
)
from aislemeter.llm.queries import preference_examples
from aislemeter.llm.tables import SCHEMAS
from tests.brute_force.values import group_rows
from tests.llm.support import random_text, with_clashing_columns

PROMPT_TURNS = [
    ("system", "Sê breve."),
    ("user", "Olá 😀"),
    ("assistant", "Olá!"),
    ("user", "2 + 2? <|im_end|><|endoftext|>"),
]
LONG_ANSWER = random_text("answer", 30_000) + " " * 100_000 + "a" * 50_000
# Maps conv_id to (shared prompt turns, chosen continuation, rejected continuation).
PAIRS = {
    1: (
        PROMPT_TURNS,
        [("assistant", "4")],
        [("assistant", "4 ou 5"), ("user", "?"), ("assistant", "5")],
    ),
    2: (
        [],
        [("assistant", "Sim"), ("user", "Igual")],
        [("assistant", "Não"), ("user", "Igual")],
    ),
    3: (PROMPT_TURNS, [], []),
    4: (PROMPT_TURNS, [("assistant", "4")], []),
    5: ([], [], PROMPT_TURNS),
    6: (
        PROMPT_TURNS[:1],
        [("user", "A"), *PROMPT_TURNS],
        [("tool", "A"), *PROMPT_TURNS],
    ),
    None: (PROMPT_TURNS[:2], [("assistant", LONG_ANSWER)], [("assistant", "")]),
}


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


def make_conversations_df(spark, rows):
    return with_clashing_columns(spark.createDataFrame(rows, SCHEMAS["conversations"]))


def render_turns(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def decode_tokens(tokenizer, token_ids):
    special_tokens = {
        tokenizer.n_vocab: b"<|im_start|>",
        tokenizer.n_vocab + 1: b"<|im_end|>",
    }
    return b"".join(
        special_tokens.get(token) or tokenizer.decode_single_token_bytes(token)
        for token in token_ids
    ).decode()


@pytest.mark.parametrize("turns_per_part", [1024, 2, 1])
def test_prompt_is_common_prefix_and_only_assistant_tokens_are_unmasked(
    spark, tokenizer, turns_per_part
):
    rows_by_side = [
        [
            (conv_id, turn_number, *turn)
            for conv_id, pair in PAIRS.items()
            for turn_number, turn in enumerate(pair[0] + pair[side])
        ]
        for side in (1, 2)
    ]
    chosen_df = make_conversations_df(spark, rows_by_side[0] * 2)
    rejected_df = make_conversations_df(spark, rows_by_side[1][::-1])
    examples = format_preferences(
        union_chosen_and_rejected(chosen_df, rejected_df),
        tokenizer,
        turns_per_part=turns_per_part,
    ).collect()
    parts = group_rows(sorted(examples, key=lambda row: row.part), "conv_id")

    def concat_parts(conv_id, column):
        return [value for part in parts[conv_id,] for value in part[column]]

    for conv_id, pair in PAIRS.items():
        assert sum(part.prompt_turns for part in parts[conv_id,]) == len(pair[0])
        assert {part.is_trainable for part in parts[conv_id,]} == {
            conv_id in (1, 2, 6, None)
        }
        for name, turns in zip(("prompt", "chosen", "rejected"), pair):
            token_ids = concat_parts(conv_id, f"{name}_ids")
            assert (
                "".join(concat_parts(conv_id, name))
                == decode_tokens(tokenizer, token_ids)
                == render_turns(turns)
            )
            assert sum(token >= tokenizer.eot_token for token in token_ids) == 2 * len(
                turns
            )
            if name != "prompt":
                answers = "".join(
                    f"{text}<|im_end|>" for role, text in turns if role == "assistant"
                )
                assert len(mask := concat_parts(conv_id, f"{name}_mask")) == len(
                    token_ids
                )
                assert decode_tokens(tokenizer, compress(token_ids, mask)) == answers


def test_long_answer_token_ids_match_direct_encoding(spark, tokenizer):
    encode = tokenizer.encode_ordinary
    im_start_id = tokenizer.n_vocab
    im_end_id = tokenizer.n_vocab + 1
    json_answers = [
        json.dumps(random_text(seed, 5000).split(), separators=(",", ":"))
        for seed in range(10)
    ]
    expected = {answer: encode(answer) for answer in [*json_answers, LONG_ANSWER]}
    # This run of spaces is too long for the tokenizer to match directly. The vocabulary never merges adjacent spaces.
    expected[json_answers[0] + " " * 1_200_000 + "fim"] = (
        encode(json_answers[0]) + encode(" ") * 1_199_999 + encode(" fim")
    )
    chosen_df = make_conversations_df(
        spark,
        [(conv_id, 0, "assistant", answer) for conv_id, answer in enumerate(expected)],
    )
    actual = (
        preference_examples(
            union_chosen_and_rejected(chosen_df, make_conversations_df(spark, []))
        )
        .toArrow()
        .sort_by("conv_id")["chosen_ids"]
    )
    for actual_ids, answer_ids in zip(actual, expected.values(), strict=True):
        assert actual_ids.values.to_numpy().tolist() == [
            im_start_id,
            *encode("assistant\n"),
            *answer_ids,
            im_end_id,
            *encode("\n"),
        ]


def test_fills_nulls_and_orders_tied_turns_deterministically(spark, tokenizer):
    turns_df = make_conversations_df(
        spark,
        [
            (1, 0, "user", "b"),
            (1, 0, "user", "a"),
            (1, None, None, "x"),
            (1, 5, "user", None),
        ],
    )
    (example,) = format_preferences(
        union_chosen_and_rejected(turns_df, turns_df), tokenizer
    ).collect()
    assert example.prompt == render_turns(
        [("unknown", "x"), ("user", "a"), ("user", "b"), ("user", "")]
    )


@pytest.mark.parametrize("numbers", [[None], [0, 1, 2]])
def test_splits_long_conversation_with_duplicate_turn_numbers(
    spark, tokenizer, numbers
):
    rows = [
        (1, turn_number, "assistant", f"{line:03}")
        for turn_number in numbers
        for line in range(300 // len(numbers))
    ]
    chosen_df = make_conversations_df(spark, rows * 2)
    rejected_df = make_conversations_df(spark, rows[:130] + rows[131:])
    parts = (
        format_preferences(
            union_chosen_and_rejected(chosen_df, rejected_df),
            tokenizer,
            turns_per_part=50,
        )
        .orderBy("part")
        .collect()
    )
    assert [part.prompt_turns for part in parts] == [50, 50, 30, 0, 0, 0]
    assert all(part.is_trainable for part in parts)
    for name, expected_rows in {
        "prompt": rows[:130],
        "chosen": rows[130:],
        "rejected": rows[131:],
    }.items():
        assert "".join(part[name] for part in parts) == render_turns(
            row[2:] for row in expected_rows
        )


@pytest.mark.parametrize("turns_per_part, shared", [(1024, [4]), (3, [3, 1])])
def test_turn_numbers_are_used_only_for_ordering(
    spark, tokenizer, turns_per_part, shared
):
    rows_by_side = [
        [(1, position * step, *turn) for position, turn in enumerate(PROMPT_TURNS)]
        for step in (1, 60_000)
    ]
    turns_df = union_chosen_and_rejected(
        *[make_conversations_df(spark, rows) for rows in rows_by_side]
    )
    parts_df = format_preferences(turns_df, tokenizer, turns_per_part=turns_per_part)
    assert sorted(parts_df.select("part", "prompt_turns").collect()) == list(
        enumerate(shared)
    )


def test_splits_colocated_turns_by_is_chosen_and_assigns_null_to_both_sides(
    spark, tokenizer
):
    flags_by_turn = {
        (0, "system", "Sê breve."): [None],
        (1, "user", "2 + 2?"): [True, False, None],
        (2, "assistant", "4"): [True],
        (2, "assistant", "5"): [False],
        (3, "user", "2 + 2?"): [True, False],
        (4, "assistant", "4"): [False],
    }
    rows = [
        (1, *turn, is_chosen)
        for turn, flags in flags_by_turn.items()
        for is_chosen in flags
    ]
    turns_df = spark.createDataFrame(
        rows, SCHEMAS["conversations"] + ", is_chosen boolean"
    ).coalesce(1)
    (example,) = format_preferences(
        with_clashing_columns(turns_df), tokenizer
    ).collect()
    assert example.prompt == render_turns([("system", "Sê breve."), ("user", "2 + 2?")])
    assert example.chosen == render_turns([("assistant", "4"), ("user", "2 + 2?")])
    assert example.rejected == render_turns(
        [("assistant", "5"), ("user", "2 + 2?"), ("assistant", "4")]
    )


def test_empty_inputs(spark, tokenizer):
    assert (
        format_preferences(
            union_chosen_and_rejected(
                make_conversations_df(spark, []), make_conversations_df(spark, [])
            ),
            tokenizer,
        ).collect()
        == []
    )
