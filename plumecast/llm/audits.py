"""Find the minimum-cost edits that make a sequence of conversation turns well formed, using dynamic programming.

An *audit* is an edit script with one letter per operation. The algorithm keeps one audit per state of the role grammar,
stored as a persistent linked list with one node per edit, so audits share prefixes and extending one copies nothing.
Cost ties are broken lexicographically. Rolling hashes and binary lifting find the first difference in logarithmic time.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

DELETE, INSERT, KEEP, REROLE = b"DIKR"
EDIT_COSTS = {KEEP: 0, REROLE: 2, INSERT: 2, DELETE: 3}
TRUNCATION_COST = 1

# Role grammar: an optional system turn followed by user/assistant pairs, or an empty conversation. A state is the first
# letter of the most recent role. Inserted and reassigned turns always get the expected next role for the current state.
START = "^"
ALLOWED_TRANSITIONS = {START: "su", "s": "u", "u": "a", "a": "u"}
EXPECTED_NEXT_ROLE = {START: "user", "s": "user", "u": "assistant", "a": "user"}
FINAL_STATES = START + "a"

# A turn is encoded as the first letter of its role, or as one of these codes. Uppercase marks a truncated turn.
OTHER_ROLE, UNUSABLE = "o", "-"

_HASH_BASE, _HASH_MODULUS = 1_000_003, 2**61 - 1


class Audit:
    """A persistent linked list of integers. ``ancestors[k]`` is the prefix without the last ``2**k`` elements."""

    __slots__ = ("last", "length", "digest", "ancestors")

    def __init__(self, parent: "Audit | None" = None, last: int = 0):
        self.last = last
        self.length = 0
        self.digest = 0
        self.ancestors = []
        if parent is not None:
            self.length = parent.length + 1
            self.digest = (parent.digest * _HASH_BASE + last + 1) % _HASH_MODULUS
            self.ancestors.append(parent)
            for level in range(self.length.bit_length() - 1):
                self.ancestors.append(self.ancestors[level].ancestors[level])

    def __iter__(self) -> Iterator[int]:
        values, node = [], self
        while node.length:
            values.append(node.last)
            node = node.ancestors[0]
        return reversed(values)

    def __lt__(self, other: "Audit") -> bool:
        """Compare two audits lexicographically."""
        left = self.beginning(other.length)
        right = other.beginning(self.length)
        for level in reversed(range(len(left.ancestors))):
            if (
                level < len(left.ancestors)
                and left.ancestors[level].digest != right.ancestors[level].digest
            ):
                left = left.ancestors[level]
                right = right.ancestors[level]
        # Hashes can collide, so verify by walking up to the common ancestor. This usually takes a single step.
        first_difference = self.length, other.length
        while left is not right and left.length:
            if left.last != right.last:
                first_difference = left.last, right.last
            left = left.ancestors[0]
            right = right.ancestors[0]
        return first_difference[0] < first_difference[1]

    def beginning(self, length: int) -> "Audit":
        """Return the prefix of ``length`` elements, or the whole audit if it is shorter."""
        node = self
        while node.length > length:
            node = node.ancestors[(node.length - length).bit_length() - 1]
        return node


class SegmentTransition(NamedTuple):
    """The optimal path through a segment between two states. ``rank`` orders audits with the same entry state."""

    entry: str
    exit: str
    cost: int
    rank: int


class EditResult(NamedTuple):
    """An audit, its cost, and the resulting turns as ``(source index or None, new role or None, edit)`` tuples."""

    cost: int
    audit: str
    turns: list[tuple[int | None, str | None, str]]


# Maps each reachable state to the cost and audit of its optimal path.
type Frontier = dict[str, tuple[int, Audit]]


@lru_cache(maxsize=1024)
def best_edits(
    codes: str, entry: str = START, exit_state: str | None = None
) -> EditResult:
    """Return the minimum-cost edits, breaking ties by audit. Omit ``exit_state`` if the turns end the conversation."""
    frontier = _compute_frontier(codes, entry)
    cost, audit = frontier[exit_state] if exit_state else _best_final_result(frontier)
    turns, state, source_index = [], entry, 0
    for edit in audit:
        if edit != DELETE:
            new_role = None if edit == KEEP else EXPECTED_NEXT_ROLE[state]
            turns.append(
                (None if edit == INSERT else source_index, new_role, chr(edit))
            )
            state = (new_role or codes[source_index].lower())[0]
        source_index += edit != INSERT
    return EditResult(cost, bytes(audit).decode(), turns)


def crossings(codes: str) -> list[SegmentTransition]:
    """Summarize a conversation segment as the optimal transition for each reachable pair of entry and exit states."""
    return [
        SegmentTransition(entry, state, cost, rank)
        for entry in ALLOWED_TRANSITIONS
        for rank, (state, (cost, _)) in enumerate(
            sorted(_compute_frontier(codes, entry).items(), key=lambda kv: kv[1][1])
        )
    ]


def find_best_path(segments: Iterable[list[SegmentTransition]]) -> str:
    """Return the exit state of each segment along the optimal path through a conversation.

    A segment's audits all end with the edit for its last turn, so none is a prefix of another. Comparing full audits is
    therefore equivalent to comparing their rank sequences, and the same dynamic program works with ranks as edits.
    """
    frontier, n_segments = {START: (0, Audit())}, 0
    for n_segments, transitions in enumerate(segments, start=1):
        frontier = _advance_frontier(
            frontier,
            (
                (src, dst, cost, rank << 8 | ord(dst))
                for src, dst, cost, rank in transitions
            ),
        )
    return "".join(chr(packed & 0xFF) for packed in _best_final_result(frontier)[1])[
        :n_segments
    ]


def _compute_frontier(codes: str, entry: str) -> Frontier:
    frontier = {entry: (0, Audit())}
    for code in codes:
        frontier = _advance_frontier(
            _expand_with_insertions(frontier), _get_edit_transitions(code)
        )
    return frontier


def _best_final_result(frontier: Frontier) -> tuple[int, Audit]:
    return min(
        best
        for state, best in _expand_with_insertions(frontier).items()
        if state in FINAL_STATES
    )


def _expand_with_insertions(frontier: Frontier) -> Frontier:
    """Add the states reachable by insertions. Trying a user turn and then an assistant turn covers all of them."""
    for role in "ua":
        transitions = (
            (state, role, EDIT_COSTS[INSERT], INSERT)
            for state in frontier
            if EXPECTED_NEXT_ROLE[state][0] == role
        )
        frontier = _advance_frontier(frontier, transitions, dict(frontier))
    return frontier


@lru_cache
def _get_edit_transitions(code: str) -> list[tuple[str, str, int, int]]:
    """Return the transitions that consume one turn, as ``(source state, target state, cost, edit)`` tuples."""
    transitions = []
    truncation_penalty = TRUNCATION_COST * code.isupper()
    role = code.lower()
    for state, allowed_roles in ALLOWED_TRANSITIONS.items():
        transitions.append((state, state, EDIT_COSTS[DELETE], DELETE))
        if code != UNUSABLE:
            transitions.append(
                (
                    state,
                    EXPECTED_NEXT_ROLE[state][0],
                    EDIT_COSTS[REROLE] + truncation_penalty,
                    REROLE,
                )
            )
        if role in allowed_roles:
            transitions.append(
                (state, role, EDIT_COSTS[KEEP] + truncation_penalty, KEEP)
            )
    return sorted(transitions, key=lambda transition: transition[2])


def _advance_frontier(
    frontier: Frontier,
    transitions: Iterable[tuple[str, str, int, int]],
    best: Frontier | None = None,
) -> Frontier:
    best = best or {}
    for src, dst, step_cost, label in transitions:
        if src in frontier:
            cost, audit = frontier[src]
            if dst not in best or cost + step_cost <= best[dst][0]:
                candidate = cost + step_cost, Audit(audit, label)
                best[dst] = min(best[dst], candidate) if dst in best else candidate
    return best
