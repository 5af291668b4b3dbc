"""Minimum-cost edits that make conversation roles alternate, solved as a shortest path with integer weights.

A conversation is a layered graph with a layer of states before each row and an edge for each way
to edit the row. A path's weight is packed into one big integer. The high digits hold the cost. The
low digits have a fixed width and encode the edits, one octal digit each, numbered in alphabetical
order of their edit codes and right-padded with zeros. The minimum weight is therefore the cheapest
path, with ties resolved lexicographically. It also encodes the full edit sequence, so no separate
tie-breaking or backpointers are needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

# States: the last speaker, plus a terminal state for the end of the conversation.
NOBODY, SYSTEM, USER, ASSISTANT, ENDED = range(5)
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
SOUND, BLANK, DUPLICATE, TRUNCATED = FAULTS = range(4)

DELETE, INSERT, KEEP, REROLE = _DIGITS = "1234"
DIGITS_TO_EDIT_CODES = str.maketrans(_DIGITS, "DIKR")

Edge = tuple[int, int, int, str]
"""Source state, target state, cost and edit digits."""
Step = Sequence[Edge]

_NEXT_ROLE = {NOBODY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_DIGIT_BITS, _MOST_DIGITS_OF_A_STEP = 3, 2


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a row is free, but a truncated row incurs the ``truncated`` penalty unless deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "no cost may be negative, and inserting must cost something"
            )

    def row_step(self, speaker: int, fault: int) -> Step:
        """Return the candidate edges for a row. Insert-then-delete is omitted because the reverse order sorts first."""
        edges = [(state, state, self.delete, DELETE) for state in _NEXT_ROLE]
        if fault in (BLANK, DUPLICATE):
            return edges
        penalty = self.truncated * (fault == TRUNCATED)
        if speaker == SYSTEM:
            edges.append((NOBODY, SYSTEM, penalty, KEEP))
        for state, expected_role in _NEXT_ROLE.items():
            for role, cost, digits in (
                (expected_role, penalty, ""),
                (_NEXT_ROLE[expected_role], penalty + self.insert, INSERT),
            ):
                role_matches = role == speaker
                edges.append(
                    (
                        state,
                        role,
                        cost + self.rerole * (not role_matches),
                        digits + (KEEP if role_matches else REROLE),
                    )
                )
        return edges

    def closing_step(self) -> Step:
        """Return the edges to the terminal state, inserting any turns needed to complete the conversation."""
        missing_turns = {NOBODY: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
        return [
            (state, ENDED, count * self.insert, count * INSERT)
            for state, count in missing_turns.items()
        ]


def shortest_paths(steps: Sequence[Step], goal: int) -> dict[int, tuple[int, str]]:
    """Return the shortest path's cost and edit digits for each state that can reach ``goal`` through all steps."""
    max_digits = _MOST_DIGITS_OF_A_STEP * len(steps)
    edit_bits = _DIGIT_BITS * max_digits
    weights, edit_mask = {goal: 0}, (1 << edit_bits) - 1
    for step in reversed(steps):
        next_weights, weights = weights, {}
        for source, target, cost, digits in step:
            if (suffix_weight := next_weights.get(target)) is not None:
                encoded_edits = (
                    int(digits or "0", 8) << edit_bits | suffix_weight & edit_mask
                ) >> _DIGIT_BITS * len(digits)
                weight = (
                    cost + (suffix_weight >> edit_bits)
                ) << edit_bits | encoded_edits
                weights[source] = min(weight, weights.get(source, weight))
    return {
        state: (weight >> edit_bits, f"{weight & edit_mask:0{max_digits}o}".rstrip("0"))
        for state, weight in weights.items()
    }


def follow(steps: Sequence[Step], start: int, goal: int) -> Iterator[Edge]:
    """Decode the shortest path's edit digits and yield the edge taken at each step."""
    _, digits = shortest_paths(steps, goal)[start]
    state, offset = start, 0
    for step in steps:
        edge = next(
            edge
            for edge in step
            if edge[0] == state and digits.startswith(edge[3], offset)
        )
        state, offset = edge[1], offset + len(edge[3])
        yield edge


def compose_steps(steps: Sequence[Step]) -> Step:
    """Compose steps into one equivalent step whose edges are the shortest paths between each pair of states.

    Encodings of paths through the same rows are prefix-free, so their sort order does not depend on
    later edits. A single rank digit can therefore replace a path's full edit sequence.
    """
    paths_by_goal = {goal: shortest_paths(steps, goal) for goal in _NEXT_ROLE}
    edges = []
    for start in _NEXT_ROLE:
        ranked_paths = sorted(
            (paths[start][1], paths[start][0], goal)
            for goal, paths in paths_by_goal.items()
            if start in paths
        )
        edges += [
            (start, goal, cost, digit)
            for digit, (_, cost, goal) in zip(_DIGITS, ranked_paths)
        ]
    return edges
