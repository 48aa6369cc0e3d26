"""Minimum-cost edit paths that make segments of conversation turns conform to a role grammar.

Each node is a (position between turns, grammar state) pair, and each arc is an edit. Dynamic
programming finds the arcs on minimum-cost paths. Ties go to the path with the lexicographically
smallest audit string, which has one letter per edit. To avoid building and comparing these strings,
nodes are ranked by the first 1, 2, 4, ... letters of their smallest audit string, as in suffix
sorting by prefix doubling (Manber and Myers, 1993). The final ranks select each node's outgoing
arc, and the paths are reconstructed by pointer jumping.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from rostersift.llm import arrays

# Edit operations in tie-breaking order: delete, insert, keep and rerole (reassign the role).
EDITS = "DIKR"
DELETE, INSERT, KEEP, REROLE = range(4)
# Turn conditions: can be kept, can be kept with a penalty, or must be deleted.
SOUND, TRUNCATED, UNUSABLE = CONDITIONS = range(3)
# Sentinel cost for infeasible edits. The sum of three still fits in an int32.
INFINITE_COST = 2**29
# Sentinel exit state that matches any accepting state.
FINAL = -1

# Position kinds that end a segment: a boundary within a conversation, or the conversation's end.
_SEAM, _END = -2, -1


@dataclass(frozen=True)
class RepairRules:
    """The grammar of valid role sequences and the cost of each edit.

    The grammar is a finite automaton over role initials, with start state 0. ``moves`` lists its
    transitions as (source, letter, target). The default accepts ``(s?(ua)+)?``: an optional system
    turn followed by user/assistant pairs. Inserted and reroled turns get an ``assignable`` role.
    """

    moves: tuple[tuple[int, str, int], ...] = (
        (0, "s", 1),
        (0, "u", 2),
        (1, "u", 2),
        (2, "a", 3),
        (3, "u", 2),
    )
    final_states: tuple[int, ...] = (0, 3)
    assignable: tuple[str, ...] = ("user", "assistant")
    rerole_cost: int = 2
    delete_cost: int = 3
    insert_cost: int = 2
    truncated_cost: int = 1

    def __post_init__(self):
        if (
            self.insert_cost < 1
            or min(self.rerole_cost, self.delete_cost, self.truncated_cost) < 0
        ):
            raise ValueError(
                "No cost may be negative, and inserting must cost something."
            )
        if (
            self.insertion_costs[0, list(self.final_states)].min(initial=INFINITE_COST)
            >= INFINITE_COST
        ):
            raise ValueError(
                "Some conversation of assignable roles must be legal, if only none."
            )

    @cached_property
    def n_states(self) -> int:
        """The number of states in the automaton."""
        return 1 + max(max(source, target) for source, _, target in self.moves)

    @cached_property
    def initials(self) -> list[str]:
        """The grammar's alphabet. Letters are numbered from 1; 0 is reserved for unknown ones."""
        return sorted({initial for _, initial, _ in self.moves})

    @cached_property
    def legal_pairs(self) -> list[str]:
        """The valid pairs of consecutive role initials."""
        moves = self.moves
        return sorted(
            {a + b for _, a, via in moves for source, b, _ in moves if source == via}
        )

    @cached_property
    def assigned(self) -> np.ndarray:
        """The index of the first assignable role for each state transition, or -1 if none."""
        role_ids = np.full((self.n_states, self.n_states), -1)
        for role_id, role in reversed(list(enumerate(self.assignable))):
            role_ids[self._moves_by(role[:1])] = role_id
        return role_ids

    @cached_property
    def insertion_costs(self) -> np.ndarray:
        """The minimum cost between each pair of states using only insertions (Floyd-Warshall)."""
        costs = np.where(self.assigned >= 0, self.insert_cost, INFINITE_COST).astype(
            np.int32
        )
        np.fill_diagonal(costs, 0)
        for via in range(self.n_states):
            costs = np.minimum(costs, costs[:, via, None] + costs[via])
        return costs

    @cached_property
    def arc_costs(self) -> np.ndarray:
        """The cost of each arc, indexed by position kind, edit, source state and target state.

        The kind of the position before a turn is ``len(CONDITIONS) * letter + condition``.
        """
        shape = (
            len(self.initials) + 1,
            len(CONDITIONS),
            len(EDITS),
            self.n_states,
            self.n_states,
        )
        turn_costs = np.full(shape, INFINITE_COST, np.int32)
        turn_costs[:, :, DELETE, np.eye(self.n_states, dtype=bool)] = self.delete_cost
        for condition, penalty in ((SOUND, 0), (TRUNCATED, self.truncated_cost)):
            turn_costs[:, condition, REROLE, self.assigned >= 0] = (
                self.rerole_cost + penalty
            )
            for letter, initial in enumerate(self.initials, 1):
                turn_costs[letter, condition, KEEP, self._moves_by(initial)] = penalty
        boundary_costs = np.full((2, *shape[2:]), INFINITE_COST, np.int32)
        costs = np.concatenate([turn_costs.reshape(-1, *shape[2:]), boundary_costs])
        costs[:, INSERT, self.assigned >= 0] = self.insert_cost
        # Insertions at a boundary between segments belong to the next segment.
        costs[_SEAM] = INFINITE_COST
        return costs

    def _moves_by(self, initial: str) -> np.ndarray:
        allowed = np.zeros((self.n_states, self.n_states), bool)
        for source, letter, target in self.moves:
            allowed[source, target] |= letter == initial
        return allowed


class Paths(NamedTuple):
    """The steps of multiple edit paths, stored as flat arrays delimited by ``offsets``.

    ``turn`` is the number of turns in the segment consumed before the step. ``role`` is the index
    of the assignable role that the step assigns, and is undefined for keep and delete steps.
    """

    edit: np.ndarray
    turn: np.ndarray
    role: np.ndarray
    cost: np.ndarray
    offsets: np.ndarray


class EditGraph:
    """Minimum-cost edit paths for a batch of segments, with ties broken by audit string.

    Segment ``i`` has the turns ``kinds[offsets[i]:offsets[i + 1]]`` and must end in state
    ``exits[i]``.
    """

    def __init__(
        self,
        rules: RepairRules,
        kinds: np.ndarray,
        offsets: np.ndarray,
        exits: np.ndarray,
    ):
        self._rules = rules
        self._firsts = offsets[:-1] + np.arange(len(exits))
        ends = self._firsts + np.diff(offsets)
        boundary_kinds = np.where(exits == FINAL, _END, _SEAM)
        arcs = rules.arc_costs[np.insert(kinds, offsets[1:], boundary_kinds)]

        states = np.arange(rules.n_states)
        is_goal = np.zeros((len(arcs), rules.n_states), bool)
        is_final = np.isin(states, rules.final_states)
        is_goal[ends] = np.where(
            exits[:, None] == FINAL, is_final, exits[:, None] == states
        )
        self._to_go = _costs_to_go(rules, arcs, is_goal, self._firsts, ends)

        next_costs = np.roll(self._to_go, -1, axis=0)[:, None, None].repeat(
            len(EDITS), axis=1
        )
        next_costs[:, INSERT, 0] = self._to_go
        is_optimal = arcs + next_costs == self._to_go[:, None, :, None]
        self._stops = is_goal | (self._to_go >= INFINITE_COST)
        self._edits = is_optimal.any(axis=3).argmax(axis=1)

        positions = np.arange(len(arcs))[:, None]
        next_pos = positions + ((self._edits != INSERT) & ~self._stops)
        targets = is_optimal[positions, self._edits, states]
        targets = np.where(
            self._stops[:, :, None], np.eye(rules.n_states, dtype=bool), targets
        )
        ranks = _rank_audits(
            np.where(self._stops, 0, self._edits + 1), next_pos, targets
        )
        next_states = np.where(targets, ranks[next_pos], ranks.size).argmin(axis=2)
        self._next = (next_pos * rules.n_states + next_states).ravel()

    def costs(self) -> np.ndarray:
        """Return each segment's minimum cost per entry state; ``INFINITE_COST`` if infeasible."""
        return self._to_go[self._firsts]

    def paths(self, segments: np.ndarray, entries: np.ndarray) -> Paths:
        """Reconstruct the optimal paths through the given segments from the given entry states."""
        n_states = self._rules.n_states
        is_stop = self._stops.ravel()
        nodes = self._firsts[segments] * n_states + entries
        steps = np.stack([np.arange(len(segments)), np.zeros_like(nodes), nodes])[
            :, ~is_stop[nodes]
        ]
        jump, distance = self._next, 1
        while (active := steps[:, ~is_stop[jump[steps[2]]]]).size:
            new_steps = np.stack([active[0], active[1] + distance, jump[active[2]]])
            steps = np.hstack([steps, new_steps])
            jump = jump[jump]
            distance = 2 * distance

        path_ids, _, nodes = steps[:, np.lexsort((steps[1], steps[0]))]
        (positions, states), next_nodes = np.divmod(nodes, n_states), self._next[nodes]
        return Paths(
            edit=self._edits[positions, states],
            turn=positions - self._firsts[segments[path_ids]],
            role=self._rules.assigned[states, next_nodes % n_states],
            cost=self._to_go.ravel()[nodes] - self._to_go.ravel()[next_nodes],
            offsets=np.searchsorted(path_ids, np.arange(len(segments) + 1)),
        )


def compute_transition_costs(
    rules: RepairRules, kinds: np.ndarray, offsets: np.ndarray, is_last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the minimum cost and audit rank for each (segment, exit state, entry state).

    A conversation's last segment (``is_last``) ends in an accepting state regardless of exit state.
    """
    n_segments = len(is_last)
    n_states = rules.n_states
    states = np.arange(n_states)
    sizes = np.repeat(np.diff(offsets), n_states)
    repeated_kinds = kinds[
        arrays.expand_ranges(np.repeat(offsets[:-1], n_states), sizes)
    ]
    exits = np.where(is_last[:, None], FINAL, states).ravel()
    graph = EditGraph(rules, repeated_kinds, arrays.lengths_to_offsets(sizes), exits)
    paths = graph.paths(
        np.repeat(np.arange(len(exits)), n_states), np.tile(states, len(exits))
    )
    audits = arrays.binary_array(paths.edit.astype(np.uint8), paths.offsets)
    _, ranks = np.unique(audits.to_numpy(zero_copy_only=False), return_inverse=True)
    shape = n_segments, n_states, n_states
    return graph.costs().reshape(shape), ranks.reshape(shape).astype(np.int32)


def entry_states(costs: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the entry state of each segment along a conversation's optimal path.

    Takes the output of ``compute_transition_costs``. Audit strings can be compared segment by
    segment because, except in the last segment, none is a prefix of another.
    """
    n_segments, n_states, _ = costs.shape
    exits = np.zeros((n_segments, n_states), np.int8)
    states = np.arange(n_states)
    suffix_costs = np.zeros(n_states)
    suffix_ranks = np.zeros(n_states, np.int64)
    for i in reversed(range(n_segments)):
        totals = (
            np.where(costs[i] < INFINITE_COST, costs[i], np.inf) + suffix_costs[:, None]
        )
        audits = ranks[i].astype(np.int64) * n_states + suffix_ranks[:, None]
        exits[i] = np.where(
            totals == totals.min(axis=0), audits, audits.max() + 1
        ).argmin(axis=0)
        suffix_costs = totals[exits[i], states]
        _, suffix_ranks = np.unique(audits[exits[i], states], return_inverse=True)

    entries = np.zeros(n_segments, np.int32)
    for i in range(1, n_segments):
        entries[i] = exits[i - 1, entries[i - 1]]
    return entries


def _costs_to_go(
    rules: RepairRules,
    arcs: np.ndarray,
    is_goal: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Compute each node's minimum cost to a goal in a backward pass vectorized across segments."""
    consume_costs = arcs[:, [DELETE, KEEP, REROLE]].min(axis=1)
    can_insert = (arcs[:, INSERT] < INFINITE_COST).any(axis=(1, 2))
    cost_to_go = np.empty(is_goal.shape, np.int32)
    positions = ends
    costs = np.where(is_goal[ends], 0, INFINITE_COST)
    while positions.size:
        insert_costs = (rules.insertion_costs + costs[:, None]).min(
            axis=2, initial=INFINITE_COST
        )
        cost_to_go[positions] = np.where(
            can_insert[positions, None], insert_costs, costs
        )
        has_more = positions > starts
        positions = positions[has_more] - 1
        starts = starts[has_more]
        costs = (consume_costs[positions] + cost_to_go[positions + 1, None]).min(axis=2)
    return cost_to_go


def _rank_audits(
    ranks: np.ndarray, next_pos: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Rank nodes by their lexicographically smallest audit string, using prefix doubling.

    Paths with the same edits reach the same position but may be in different states, so a pointer
    is a position (``next_pos``) plus a bitmask of states. Rank 0 is the empty audit string, whose
    nodes point to themselves.
    """
    bits = 1 << np.arange(ranks.shape[1])
    masks = targets @ bits
    while True:
        next_ranks = np.where(
            masks[:, :, None] & bits, ranks[next_pos], np.iinfo(np.int64).max
        )
        min_ranks = next_ranks.min(axis=2)
        if not min_ranks.any():
            return ranks
        masks = np.bitwise_or.reduce(
            np.where(next_ranks == min_ranks[:, :, None], masks[next_pos], 0), axis=2
        )
        next_pos = next_pos[next_pos, next_ranks.argmin(axis=2)]
        _, new_ranks = np.unique(
            ranks * (min_ranks.max() + 1) + min_ranks, return_inverse=True
        )
        ranks = new_ranks.reshape(ranks.shape)
