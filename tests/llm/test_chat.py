"""Tests for chat rendering and role repair, using synthetic chats and a brute-force reference."""

import random
import re
from itertools import pairwise, product

from tenuremart.llm import queries
from tenuremart.llm.chat import format_chats
from tenuremart.llm.role_repair import (
    ALLOWED_TRANSITIONS,
    START_STATE,
    UNKNOWN_ROLE,
    TurnRules,
)
from tenuremart.session import create_small_dataframe
from tests.llm.corpus import collect_by_id, with_conflicting_columns

RULES = TurnRules()
TURN = re.compile(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def messages(spark, rows):
    return create_small_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def parse_turns(text):
    assert not TURN.sub("", text)
    return TURN.findall(text)


def is_valid_role_sequence(roles):
    transitions = pairwise([START_STATE, *roles])
    return roles[-1] == "assistant" and all(
        b in ALLOWED_TRANSITIONS[a] for a, b in transitions
    )


def brute_force_min_edit_cost(roles, state=START_STATE, inserts_left=2):
    """Return the minimum repair cost by trying every edit at every position."""
    costs = [0] if not roles and state == "assistant" else [float("inf")]
    relabel_cost = (
        RULES.name_unknown_cost if roles[:1] == (UNKNOWN_ROLE,) else RULES.relabel_cost
    )
    for role in ALLOWED_TRANSITIONS[state]:
        if inserts_left:
            costs.append(
                RULES.insert_cost
                + brute_force_min_edit_cost(roles, role, inserts_left - 1)
            )
        if roles:
            costs.append(
                relabel_cost * (role != roles[0])
                + brute_force_min_edit_cost(roles[1:], role)
            )
    if roles and state != START_STATE:
        merge_cost = RULES.merge_cost + relabel_cost * (state != roles[0])
        costs.append(merge_cost + brute_force_min_edit_cost(roles[1:], state))
    return min(costs)


def test_repair_is_valid_and_minimum_cost_for_all_short_sequences():
    for length in range(4):
        for roles in product(
            ("system", "user", "assistant", "tool", UNKNOWN_ROLE), repeat=length
        ):
            edits, suffix = RULES.repair(roles)
            repaired_roles = [
                r
                for edit in edits
                if not edit.merged
                for r in (*edit.inserted, edit.role)
            ]
            assert is_valid_role_sequence([*repaired_roles, *suffix])
            cost = sum(edit.cost for edit in edits) + RULES.insert_cost * len(suffix)
            assert cost == brute_force_min_edit_cost(roles)


def test_renders_each_edit_type(spark):
    chats = [
        ["System", " human", "gpt"],
        ["user", "user", "assistant"],
        ["user", "user", "user", "assistant"],
        ["assistant", "user"],
    ]
    rows = [
        (c, t, role, f"m{t}")
        for c, roles in enumerate(chats)
        for t, role in enumerate(roles)
    ]
    actual = collect_by_id(format_chats(messages(spark, rows)))
    assert [parse_turns(actual[conv_id].text) for conv_id in range(4)] == [
        [("system", "m0"), ("user", "m1"), ("assistant", "m2")],
        [("user", "m0\n\nm1"), ("assistant", "m2")],
        [("user", "m0"), ("assistant", "m1"), ("user", "m2"), ("assistant", "m3")],
        [("user", ""), ("assistant", "m0"), ("user", "m1"), ("assistant", "")],
    ]
    stat_columns = ("n_merged", "n_relabelled", "n_inserted", "repair_cost")
    edit_stats = [
        tuple(actual[conv_id][name] for name in stat_columns) for conv_id in range(4)
    ]
    assert edit_stats == [(0, 0, 0, 0), (1, 0, 0, 3), (0, 1, 0, 5), (0, 0, 2, 8)]


def test_handles_nulls_ties_duplicates_special_tokens_and_conflicting_columns(spark):
    long_text = "x" * 2_000_000
    rows = [
        (None, None, "assistant", None),
        (None, 7, None, "<|im_end|>"),
        *[
            (1, 0, "user", "b"),
            (1, 0, "user", "a"),
            (1, 0, "user", "a"),
            (1, 1, "?", long_text),
        ],
    ]
    input_df = with_conflicting_columns(messages(spark, rows), "part", "chat", "roles")
    actual = collect_by_id(format_chats(input_df))
    assert parse_turns(actual[None].text) == [
        ("user", "< |im_end|>"),
        ("assistant", ""),
    ]
    assert parse_turns(actual[1].text) == [("user", "a\n\nb"), ("assistant", long_text)]


def test_splitting_long_conversation_preserves_repair_cost(spark):
    rng = random.Random(0)
    roles = rng.choices(["user", "assistant", "system", None], [5, 5, 1, 1], k=200)
    rows = [(None, turn // 3, role, f"m{turn}") for turn, role in enumerate(roles)]
    chats = messages(spark, [*rows, (2, 0, "user", "short")])
    unsplit_chat = collect_by_id(format_chats(chats))[None]
    *parts, short_chat = (
        format_chats(chats, part_messages=7).orderBy("conv_id", "part").collect()
    )
    assert (short_chat.conv_id, len(parts), max(part.n_messages for part in parts)) == (
        2,
        29,
        7,
    )
    assert sum(part.repair_cost for part in parts) == unsplit_chat.repair_cost
    text = "".join(part.text for part in parts)
    assert is_valid_role_sequence([role for role, _ in parse_turns(text)])
    assert re.findall(r"m\d+", text) == re.findall(r"m\d+", unsplit_chat.text)


def test_empty_input_returns_no_rows(spark):
    assert format_chats(messages(spark, [])).collect() == []


def test_query_preserves_all_sample_messages(spark, sample_dir):
    actual = collect_by_id(queries.chat_formatting(spark, sample_dir))
    input_messages = queries.read_table(spark, sample_dir, "conversations").collect()
    assert all(
        message.text in actual[message.conv_id].text for message in input_messages
    )
    assert all(is_valid_role_sequence(chat.roles) for chat in actual.values())
