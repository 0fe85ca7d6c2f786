"""Tests for building preference pairs. All conversations are synthetic."""

import random

import pytest
from tokenizers import Tokenizer

from ringwright.llm.jobs import BYTE_PAIR_TOKENIZER
from ringwright.llm.preferences import build_preference_pairs
from ringwright.llm.tokens import resolve_tokenizer_path
from tests.llm.made_up import EDGE_CASE_TEXTS, random_text, with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
START, END = 50_257, 50_258


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_PAIR_TOKENIZER)))
    tokenizer.encode_special_tokens = True
    return tokenizer


def examples(spark, chosen, rejected, **options) -> list:
    dfs = (
        with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
        for rows in (chosen, rejected)
    )
    return (
        build_preference_pairs(
            *dfs, resolve_tokenizer_path(BYTE_PAIR_TOKENIZER), **options
        )
        .orderBy("conv_id", "part")
        .collect()
    )


def brute_force(tokenizer, chosen: list[tuple], rejected: list[tuple]) -> dict:
    prefix_len = max(
        count
        for count in range(min(len(chosen), len(rejected)) + 1)
        if chosen[:count] == rejected[:count]
    )
    example = {"n_shared_turns": prefix_len}
    for name, turns in {
        "prompt": chosen[:prefix_len],
        "chosen": chosen[prefix_len:],
        "rejected": rejected[prefix_len:],
    }.items():
        ids, mask = [], []
        for role, text in turns:
            header = [START, *tokenizer.encode(f"{role}\n").ids]
            body = [*tokenizer.encode(text).ids, END]
            ids += [*header, *body, *tokenizer.encode("\n").ids]
            mask += [False] * len(header) + [role == "assistant"] * len(body) + [False]
        example[name] = "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
        )
        example |= {f"{name}_ids": ids} | (
            {} if name == "prompt" else {f"{name}_mask": mask}
        )
    return example


@pytest.mark.parametrize("part_turns", [2_000, 4])
def test_matches_brute_force(spark, as_if_huge, library, part_turns):
    rng = random.Random(16)

    def make_random_turns(upper_bound: int) -> list[tuple]:
        texts = [
            *EDGE_CASE_TEXTS[1:],
            "<|im_end|>",
            *(random_text(rng, 9) for _ in range(9)),
        ]
        return [
            (rng.choice(["user", "assistant", "system"]), rng.choice(texts))
            for _ in range(rng.randrange(upper_bound))
        ]

    prompts = [
        make_random_turns(upper_bound) + make_random_turns(2)
        for upper_bound in [7] * 30 + [300]
    ]
    pairs = [
        [[("user", "Hi"), *prompt, *make_random_turns(7)] for _ in range(2)]
        for prompt in prompts
    ]
    chosen, rejected = (
        [
            (conv_id, step * i, *turn)
            for conv_id, pair in enumerate(pairs)
            for i, turn in enumerate(pair[side])
        ]
        for side, step in [(0, 1), (1, 10)]
    )
    rows = examples(spark, chosen + chosen[::3], rejected[::-1], part_turns=part_turns)
    for conv_id, pair in enumerate(pairs):
        parts = [row for row in rows if row.conv_id == conv_id]
        assert len(parts) == -(-max(map(len, pair)) // part_turns)
        for name, expected in brute_force(library, *pair).items():
            values = [part[name] for part in parts]
            assert (
                "".join(values)
                if isinstance(expected, str)
                else sum(values, type(expected)())
            ) == expected


def test_continuation_parts_record_divergence_point_and_are_not_trainable(spark):
    conversation_specs = [(12, 5), (8, 1), (6, 6), (2, 1)]
    chosen, rejected = (
        [
            (
                conv_id,
                i,
                ["user", "assistant"][i % 2],
                response if i == divergence_turn else f"turn {i}",
            )
            for conv_id, (num_turns, divergence_turn) in enumerate(conversation_specs)
            for i in range(num_turns)
        ]
        for response in ("good", "bad")
    )
    rows = examples(spark, chosen, rejected, part_turns=4)
    assert [(row.conv_id, row.part) for row in rows if row.is_trainable] == [
        (1, 0),
        (3, 0),
    ]
    divergence_points = [(row.fork_part, row.total_shared_turns) for row in rows]
    assert divergence_points == [(1, 5)] * 3 + [(0, 1)] * 2 + [(None, 6)] * 2 + [(0, 1)]


def test_edge_case_rows(spark):
    prompt = (0, "user", "Why?")
    long_reply = (1, "assistant", "Because. " * 50_000)
    null_reply = (1, "assistant", None)
    chosen = [
        (1, *prompt),
        (1, *long_reply),
        (2, *prompt),
        (2, *long_reply),
        (3, *long_reply),
        (None, *prompt),
    ]
    chosen += [(4, None, None, "b"), (4, None, None, "a")]
    rejected = [
        (1, *prompt),
        (1, *null_reply),
        (2, *prompt),
        (2, *long_reply),
        (4, 5, "", "a"),
    ]
    rows = examples(spark, chosen, rejected)
    summary = [(row.conv_id, row.n_shared_turns, row.is_trainable) for row in rows]
    assert summary == [(1, 1, True), (2, 2, False), (3, 0, False), (4, 1, False)]
    assert (
        rows[0].rejected == "<|im_start|>assistant\n<|im_end|>\n"
        and sum(rows[0].rejected_mask) == 1
    )


def test_empty_tables(spark):
    assert examples(spark, [], []) == []
