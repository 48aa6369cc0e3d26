"""Tests for conversation repair, using synthetic, deliberately malformed conversations."""

import itertools
import random
import re

import pytest

from rostersift.llm.conversation_repair import (
    apply_repairs,
    plan_repairs,
    repair_report,
)
from rostersift.llm.edit_paths import RepairRules
from tests.llm.plain_repair import (
    find_plan_dp,
    group_by_conversation,
    find_plan_brute_force,
    report_of,
)
from tests.llm.support import LONG_TEXT, EDGE_CASE_TEXTS, create_df
from tests.support.frames import UNSCALABLE_PLAN_PATTERN, to_multiset, executions, flaky

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
# An assistant turn may be followed by a user turn or two tool turns. Paths with the same audit
# prefix can then reach different states, so only later edits can break the tie.
TOOL_USE_RULES = RepairRules(
    moves=(
        (0, "u", 1),
        (1, "a", 2),
        (2, "u", 1),
        (2, "t", 3),
        (3, "t", 4),
        (4, "a", 2),
    ),
    final_states=(0, 2),
    assignable=("user", "assistant", "tool"),
    rerole_cost=1,
    delete_cost=1,
    insert_cost=1,
)


def generate_malformed_turns(seed, sizes):
    rng = random.Random(seed)
    for conv_id, size in enumerate(sizes):
        for turn in range(size):
            role = rng.choice(
                [("user", "assistant")[turn % 2]] * 4 + ["user", "system", "tool"]
            )
            text = rng.choice(
                [f"{turn}.", f"{turn}? \n", f"{turn}!", f"{turn}", "Again.", " "]
            )
            yield conv_id, rng.choice([turn] * 12 + [turn + 2, None]), role, text


def build_repair_report(turns_df, **options):
    edits = plan_repairs(turns_df, **options)
    return repair_report(edits, apply_repairs(turns_df, edits))


def expected_report(rows):
    return to_multiset(
        itertools.starmap(report_of, group_by_conversation(rows).items())
    )


def test_reference_dp_matches_brute_force():
    for rows in group_by_conversation(
        generate_malformed_turns(0, [1] * 20 + [2] * 60 + [3] * 8)
    ).values():
        turns = [row[1:] for row in rows]
        assert find_plan_dp(turns) == find_plan_brute_force(turns)


def test_plans_and_applies_repairs(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 2, "assistant", "Hello."),
        (1, 3, "user", "Why"),
        (1, 3, "user", "Why"),
        (1, 4, "user", "Because."),
    ]
    turns_df = create_df(spark, TURN_SCHEMA, rows)
    edits = plan_repairs(turns_df)
    ordered_edits = edits.orderBy("step").select(
        "edit", "cost", "new_role", "turn", "fault", "gap"
    )
    assert [tuple(row) for row in ordered_edits.collect()] == [
        ("K", 0, "system", 0, None, 0),
        ("I", 2, "user", None, None, None),
        ("K", 0, "assistant", 2, None, 1),
        ("K", 1, "user", 3, "truncated", 0),
        ("D", 3, None, 3, "duplicate", 0),
        ("R", 2, "assistant", 4, None, 0),
    ]
    assert [row[1:] for row in sorted(apply_repairs(turns_df, edits).collect())] == [
        (0, "system", "Be brief."),
        (1, "user", ""),
        (2, "assistant", "Hello."),
        (3, "user", "Why"),
        (4, "assistant", "Because."),
    ]


def test_reports_match_reference(spark):
    rows = list(generate_malformed_turns(1, [*range(1, 12)] * 60 + [700]))
    with executions(spark) as sql_executions:
        assert to_multiset(
            build_repair_report(create_df(spark, TURN_SCHEMA, rows))
        ) == expected_report(rows)
    assert not any(
        re.search(UNSCALABLE_PLAN_PATTERN, execution.plan)
        for execution in sql_executions
    )


@pytest.mark.parametrize("part_turns", [1, 7])
def test_skewed_conversation_planned_in_parts_matches_reference(
    spark, small_blocks, part_turns
):
    rows = [
        *generate_malformed_turns(2, [400, *range(1, 30)]),
        *[(0, 5, "user", "Flood.")] * 100,
    ]
    assert to_multiset(
        build_repair_report(create_df(spark, TURN_SCHEMA, rows), part_turns=part_turns)
    ) == expected_report(rows)


@pytest.mark.parametrize("part_turns", [3, 4096])
def test_later_edits_break_ties_between_equal_audit_prefixes(spark, part_turns):
    rows = list(generate_malformed_turns(3, [*range(1, 40)] * 10))
    actual = build_repair_report(
        create_df(spark, TURN_SCHEMA, rows), rules=TOOL_USE_RULES, part_turns=part_turns
    )
    expected = (
        (conv_id, *find_plan_dp([turn[1:] for turn in turns], TOOL_USE_RULES)[:2])
        for conv_id, turns in group_by_conversation(rows).items()
    )
    assert to_multiset(actual, "conv_id", "cost", "audit") == to_multiset(expected)


def test_handles_edge_case_rows(spark):
    roles = itertools.cycle(["user", "assistant", None, "", "🌱"])
    rows = [
        (1, turn, next(roles), text)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, LONG_TEXT])
    ]
    rows += [
        (None, None, None, None),
        (None, None, "user", "b."),
        (None, None, "user", "a."),
    ]
    rows += [(2, 7, "user", "")] * 2
    turns_df = flaky(
        create_df(spark, TURN_SCHEMA, rows, content="clash", part=1, conversation=2)
    )
    assert to_multiset(build_repair_report(turns_df, part_turns=2)) == expected_report(
        rows
    )


def test_empty_conversation_is_reported_only_if_expected(spark):
    turns_df = create_df(spark, TURN_SCHEMA, [])
    expected_ids = create_df(spark, "conv_id long", [(4,), (4,)])
    edits = plan_repairs(turns_df)
    repaired = apply_repairs(turns_df, edits)
    assert repair_report(edits, repaired).collect() == []
    assert to_multiset(repair_report(edits, repaired, expected_ids)) == to_multiset(
        [report_of(4, [])]
    )


@pytest.mark.parametrize("changes", [{"insert_cost": 0}, {"final_states": (1,)}])
def test_rejects_rules_without_optimal_plan(changes):
    with pytest.raises(ValueError):
        RepairRules(**changes)
