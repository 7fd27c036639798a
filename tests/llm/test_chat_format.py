"""Test role repair against a brute-force search over all repairs. The chat turns are synthetic."""

from __future__ import annotations

import itertools
import random
import re
from collections import defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from faultline.llm.chat_format import (
    ALTERNATING_TRANSITIONS,
    END,
    START,
    ChatTemplate,
    TurnRules,
    format_conversations,
)
from faultline.llm.tables import CONVERSATIONS
from tests.support import collect_sorted_rows

ROLES = ("system", "user", "assistant")
SHORT_TEMPLATE = ChatTemplate("<{role}>", "|", "+", ("<user>",))


def brute_force_min_cost(roles: tuple, rules: TurnRules) -> int:
    """Return the minimum repair cost over all role assignments and merges, with up to three empty messages in a row."""

    @cache
    def min_cost_from(position: int, state: str, n_inserted: int) -> float:
        allowed_roles = [role for role in ALTERNATING_TRANSITIONS[state] if role != END]
        costs = [
            rules.insert + min_cost_from(position, role, n_inserted + 1)
            for role in allowed_roles
            if n_inserted < 3
        ]
        if position == len(roles):
            return (
                0
                if END in ALTERNATING_TRANSITIONS[state]
                else min(costs, default=float("inf"))
            )
        for role in ROLES:
            label_cost = (
                0
                if role == roles[position]
                else rules.relabel if roles[position] else rules.assign
            )
            costs += [label_cost + min_cost_from(position + 1, role, 0)] * (
                role in allowed_roles
            )
            costs += [
                label_cost + rules.merge + min_cost_from(position + 1, role, 0)
            ] * (role == state)
        return min(costs)

    return min_cost_from(0, START, 0)


def collect_transcripts(spark, conversations, rules=TurnRules(), **options):
    """Return each conversation's transcript and cost, using sparse turn numbers and each turn's position as text."""
    rows = [
        (conv_id, position**3, role, f"t{position}")
        for conv_id, roles in enumerate(conversations)
        for position, role in enumerate(roles)
    ]
    result = format_conversations(
        spark.createDataFrame(rows, CONVERSATIONS.schema),
        rules,
        SHORT_TEMPLATE,
        **options,
    )
    texts, costs = defaultdict(str), defaultdict(int)
    for conv_id, _, text, cost, n_turns in collect_sorted_rows(
        result, "conv_id", "part", "text", "cost", "n_turns"
    ):
        texts[conv_id] += text
        costs[conv_id] += cost
        assert n_turns <= options.get("turns_per_part", 256)
    return list(zip(texts.values(), costs.values()))


def assert_valid_and_min_cost(conversations, results, rules):
    assert [cost for _, cost in results] == [
        brute_force_min_cost(roles, rules) for roles in conversations
    ]
    for roles, (text, _) in zip(conversations, results):
        assert re.fullmatch(
            r"(<system>[^|<]*\|)?(<user>[^|<]*\|<assistant>[^|<]*\|)+", text
        )
        assert re.findall(r"t\d+", text) == [
            f"t{position}" for position in range(len(roles))
        ]


def test_merge_insert_relabel_and_assign_repairs(spark):
    conversations = [
        ("user", "user", "assistant"),
        ("assistant",),
        ("user", "system"),
        ("Human ", None),
    ]
    assert collect_transcripts(spark, conversations) == [
        ("<user>t0+t1|<assistant>t2|", 2),
        ("<user>|<assistant>t0|", 3),
        ("<user>t0|<assistant>t1|", 4),
        ("<user>t0|<assistant>t1|", 1),
    ]


@pytest.mark.parametrize(
    "rules", [TurnRules(), TurnRules(merge=5, insert=1, relabel=2, assign=0)]
)
def test_repairs_all_short_conversations_at_min_cost(spark, rules):
    conversations = [
        roles
        for size in range(1, 6)
        for roles in itertools.product((*ROLES, None), repeat=size)
    ]
    assert_valid_and_min_cost(
        conversations, collect_transcripts(spark, conversations, rules), rules
    )


def test_repairs_multi_part_conversations_at_min_cost(spark):
    rng = random.Random(15)
    conversations = [
        tuple(rng.choices((*ROLES, None), k=size))
        for size in (1, 4, 5, 8, 16, 17, 61, 64)
    ]
    assert_valid_and_min_cost(
        conversations,
        collect_transcripts(spark, conversations, turns_per_part=4),
        TurnRules(),
    )


@pytest.mark.parametrize("turns_per_part", [2, 256])
def test_handles_nulls_duplicates_and_column_name_collisions(spark, turns_per_part):
    rows = [
        (None, None, "assistant", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a <user>"),
        (2, 0, "user", None),
    ]
    turns = spark.createDataFrame(rows + rows[1:], CONVERSATIONS.schema).withColumn(
        "part", F.lit("clash")
    )
    parts = collect_sorted_rows(
        format_conversations(
            turns, template=SHORT_TEMPLATE, turns_per_part=turns_per_part
        ),
        "conv_id",
        "part",
        "text",
    )
    assert (
        "".join(text for *_, text in parts)
        == "<user>a < user>+b|<assistant>last|<user>|<assistant>|"
    )


def test_does_not_deduplicate_long_turns_with_different_unknown_roles(spark):
    text = "word " * 400_000
    turns = spark.createDataFrame(
        [(1, 0, "tool", text), (1, 0, "function", text)], CONVERSATIONS.schema
    )
    result = format_conversations(turns, template=SHORT_TEMPLATE).first()
    assert (
        result.n_turns == 2
        and result.text.replace(text, "t") == "<user>t|<assistant>t|"
    )


def test_default_template_and_empty_input(spark):
    turns = spark.createDataFrame(
        [(1, 0, "user", "Hi <|im_end|>")], CONVERSATIONS.schema
    )
    expected_text = "<|im_start|>user\nHi < |im_end|><|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    assert collect_sorted_rows(format_conversations(turns)) == [
        (1, 0, expected_text, ["user", "assistant"], 1, 0, 0, 1, 3)
    ]
    assert format_conversations(turns.limit(0)).count() == 0
