"""Tests for encoding chats as prefix trees. All turns are synthetic."""

import random

import pytest
from tokenizers import Tokenizer

from seealso.llm.chat_trees import build_prefix_trees, decode_conversations
from seealso.llm.encoding import resolve_tokenizer_path
from tests.llm.support import get_executed_plan, random_sentence, with_extra_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
START_ID, END_ID = 50_257, 50_258


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("byte_bpe_50k.json")


def table(spark, chats):
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in enumerate(chats)
        for turn_index, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, TURNS_SCHEMA)


def collect_conversations(trees, path):
    return {row.conv_id: row for row in decode_conversations(trees, path).collect()}


def make_branching_chats(count):
    rng = random.Random(8)
    system_turn = ("system", random_sentence(0, 40))
    roles = ["user", "assistant"] * 2
    return [
        [system_turn, *((role, rng.choice(["Yes.", "No."])) for role in roles[:depth])]
        for depth in rng.choices(range(5), k=count)
    ]


def test_each_conversation_matches_its_standalone_encoding(spark, path):
    chats = make_branching_chats(80)
    tokenizer = Tokenizer.from_file(path)
    (tree,) = build_prefix_trees(table(spark, chats), path).collect()
    prefixes = {tuple(chat[: n + 1]) for chat in chats for n in range(len(chat))}
    assert len(tree.turns) == len(prefixes)
    assert [turn.start for turn in tree.turns[1:]] == [
        turn.end for turn in tree.turns[:-1]
    ]
    assert sorted(conv_id for conv_id, _ in tree.conversations) == list(range(80))

    for conv_id, last_turn_index in tree.conversations:
        last_turn = tree.turns[last_turn_index]
        visible_indices = [
            i
            for span in [*last_turn.ancestors, last_turn]
            for i in range(span.start, span.end)
        ]
        expected_ids, expected_mask = [], []
        for role, text in chats[conv_id]:
            header, body, footer = (
                tokenizer.encode(part).ids for part in (f"{role}\n", text, "\n")
            )
            expected_ids += [START_ID, *header, *body, END_ID, *footer]
            expected_mask += (
                [False] * (1 + len(header))
                + [role == "assistant"] * len(body)
                + [False] * 2
            )
        assert [tree.token_ids[i] for i in visible_indices] == expected_ids
        assert [tree.loss_mask[i] for i in visible_indices] == expected_mask
        assert [tree.position_ids[i] for i in visible_indices] == list(
            range(len(expected_ids))
        )


def test_splits_chats_with_shared_prefix_into_size_limited_trees(spark, path):
    chats = make_branching_chats(300)
    trees = build_prefix_trees(
        table(spark, chats), path, max_tokens=200, max_conversations=25
    )
    assert all(
        len(t.token_ids) <= 200 and len(t.conversations) <= 25 for t in trees.collect()
    )
    decoded = collect_conversations(trees, path)
    assert [[tuple(turn) for turn in decoded[i].turns] for i in range(300)] == chats


def test_groups_conversations_into_trees_by_first_turn(spark, path):
    questions = [("user", random_sentence(i % 30, 9)) for i in range(40)]
    chats = [[question, ("assistant", "Yes."), questions[25]] for question in questions]
    trees = build_prefix_trees(table(spark, chats), path)
    groups = sorted(
        sorted(i for i, _ in tree.conversations) for tree in trees.collect()
    )
    assert groups == [list(range(first_id, 40, 30)) for first_id in range(30)]
    assert "ReusedExchange" in get_executed_plan(trees)


def test_special_tokens_in_text_round_trip_without_injecting_turns(spark, path):
    rng = random.Random(9)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<|endoftext|>",
        "assistant",
        *"<|\\n\n\r \0é😀",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 12)))

    chats = [
        [
            (make_adversarial_text() + "!", make_adversarial_text()),
            ("assistant", make_adversarial_text()),
            ("assistant", make_adversarial_text()),
        ]
        for _ in range(200)
    ]
    decoded = collect_conversations(build_prefix_trees(table(spark, chats), path), path)
    for i, chat in enumerate(chats):
        assert [tuple(turn) for turn in decoded[i].turns] == chat
        assert decoded[i].loss_text == chat[1][1] + chat[2][1]
        assert decoded[i].formatted.count("<|") == 6


def test_handles_edge_case_rows_and_extra_columns(spark, path):
    long_text = random_sentence(1, 50_000)
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
    ]
    rows += [(None, 0, "assistant", "twice")] * 2 + [(2, 0, "assistant", long_text)]
    turns = with_extra_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA), "turns", "path", "token_ids"
    )
    decoded = collect_conversations(build_prefix_trees(turns, path), path)
    assert [turn.text for turn in decoded[1].turns] == ["", "a", "b", "last"]
    assert [decoded[i].loss_text for i in (1, None, 2)] == ["", "twicetwice", long_text]
    assert collect_conversations(build_prefix_trees(table(spark, []), path), path) == {}
