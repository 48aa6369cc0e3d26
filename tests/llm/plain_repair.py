"""Reference conversation repair by exhaustive search, comparing audits as whole strings."""

import hashlib
import itertools
import re

from rostersift.llm.edit_paths import RepairRules


def find_turn_faults(turns):
    seen = set()
    for role, text in turns:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        if not last_char:
            yield "blank"
        elif (role, text) in seen:
            yield "duplicate"
        else:
            yield None if last_char in ".!?" else "truncated"
        seen.add((role, text))


def find_plan_brute_force(turns):
    """Return the best (cost, audit, turns) under the default rules by enumerating candidates."""
    roles = ("user", "assistant")
    role_sequences = [(), *zip(roles), roles, roles[::-1]]
    insertions = [
        (2 * len(seq), "I" * len(seq), [(role, "") for role in seq])
        for seq in role_sequences
    ]
    choices = [insertions]
    for (role, text), fault in zip(turns, find_turn_faults(turns)):
        edits, penalty = [(3, "D", [])], fault == "truncated"
        if fault in (None, "truncated"):
            edits += [(penalty, "K", [(role, text)])]
            edits += [(2 + penalty, "R", [(new_role, text)]) for new_role in roles]
        choices += [edits, insertions]
    plans = (zip(*combination) for combination in itertools.product(*choices))
    plans = ((sum(costs), "".join(ops), sum(parts, [])) for costs, ops, parts in plans)
    is_valid = re.compile("(s?(ua)+)?").fullmatch
    return min(
        plan for plan in plans if is_valid("".join(role[0] for role, _ in plan[2]))
    )


def find_plan_dp(turns, rules=RepairRules()):
    """Return the best plan for any rules and length, using DP over each state's best suffix."""
    assignable_moves = [
        (source, role, target)
        for source, initial, target in rules.moves
        for role in rules.assignable
        if role[0] == initial
    ]

    def relax(plans, state, cost, op, added_turns, suffix_plan):
        if suffix_plan:
            plan = (
                cost + suffix_plan[0],
                op + suffix_plan[1],
                added_turns + suffix_plan[2],
            )
            plans[state] = min(plans.get(state, plan), plan)

    def relax_insertions(plans):
        for _, (source, role, target) in itertools.product(
            rules.moves, assignable_moves
        ):
            relax(
                plans, source, rules.insert_cost, "I", [(role, "")], plans.get(target)
            )
        return plans

    suffix_plans = relax_insertions(dict.fromkeys(rules.final_states, (0, "", [])))
    for (role, text), fault in reversed(list(zip(turns, find_turn_faults(turns)))):
        plans, penalty = {}, rules.truncated_cost * (fault == "truncated")
        for state, suffix_plan in suffix_plans.items():
            relax(plans, state, rules.delete_cost, "D", [], suffix_plan)
        if fault in (None, "truncated"):
            for source, initial, target in rules.moves:
                if role[:1] == initial:
                    relax(
                        plans,
                        source,
                        penalty,
                        "K",
                        [(role, text)],
                        suffix_plans.get(target),
                    )
            for source, new_role, target in assignable_moves:
                cost = rules.rerole_cost + penalty
                relax(
                    plans,
                    source,
                    cost,
                    "R",
                    [(new_role, text)],
                    suffix_plans.get(target),
                )
        suffix_plans = relax_insertions(plans)
    return suffix_plans[0]


def group_by_conversation(rows):
    """Map each conversation ID to its sorted (turn, role, text) tuples."""
    grouped = {}
    for conv_id, turn, *values in rows:
        role, text = (" " if value is None else value for value in values)
        grouped.setdefault(conv_id, []).append((turn is not None, turn, role, text))
    return {
        conv_id: [row[1:] for row in sorted(rows)] for conv_id, rows in grouped.items()
    }


def report_of(conv_id, rows):
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    turns = [(role, text) for _, role, text in rows]
    faults = list(find_turn_faults(turns))
    role_pairs = [prev[0][:1] + curr[0][:1] for prev, curr in itertools.pairwise(turns)]
    cost, audit, repaired = find_plan_dp(turns)
    return (
        conv_id,
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(pair not in ("su", "ua", "au") for pair in role_pairs),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )
