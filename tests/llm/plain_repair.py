"""Reference implementation of conversation repair, using backward dynamic programming over full audit strings."""

import hashlib
from collections import Counter, defaultdict
from itertools import pairwise

ALLOWED_NEXT_ROLES = {"": "su", "s": "u", "u": "a", "a": "u"}


def find_turn_errors(turns: list[tuple[str, str]]) -> list[str | None]:
    errors, seen = [], set()
    for role, text in turns:
        if not (stripped := text.strip(" \t\n\v\f\r")):
            errors.append("blank")
        else:
            errors.append(
                "duplicate"
                if (role, text) in seen
                else None if stripped[-1] in ".!?" else "truncated"
            )
        seen.add((role, text))
    return errors


def reference_repair(
    turns: list[tuple[str, str]],
) -> tuple[int, str, list[tuple[str, str]]]:
    """Return the minimum edit cost, the audit string and the repaired turns."""

    def prepend_edit(cost, audit, output_turns, suffix):
        return cost + suffix[0], audit + suffix[1], output_turns + suffix[2]

    def get_next_roles(prev_role):
        return [
            role
            for role in ("user", "assistant")
            if role[0] in ALLOWED_NEXT_ROLES[prev_role]
        ]

    def apply_insertions(best):
        for _ in range(3):
            best = {
                prev_role: min(
                    current,
                    *(
                        prepend_edit(2, "I", [(role, "")], best[role[0]])
                        for role in get_next_roles(prev_role)
                    ),
                )
                for prev_role, current in best.items()
            }
        return best

    best = apply_insertions(
        {
            prev_role: (0 if prev_role in ("", "a") else 10**9, "", [])
            for prev_role in ALLOWED_NEXT_ROLES
        }
    )
    for (role, text), error in reversed(
        list(zip(turns, find_turn_errors(turns), strict=True))
    ):
        candidates = {
            prev_role: [prepend_edit(3, "D", [], best[prev_role])]
            for prev_role in ALLOWED_NEXT_ROLES
        }
        for prev_role in ALLOWED_NEXT_ROLES if error in (None, "truncated") else ():
            candidates[prev_role] += [
                prepend_edit(
                    2 + bool(error), "R", [(new_role, text)], best[new_role[0]]
                )
                for new_role in get_next_roles(prev_role)
            ]
            if role and role[0] in ALLOWED_NEXT_ROLES[prev_role]:
                candidates[prev_role].append(
                    prepend_edit(int(bool(error)), "K", [(role, text)], best[role[0]])
                )
        best = apply_insertions(
            {prev_role: min(repairs) for prev_role, repairs in candidates.items()}
        )
    return best[""]


def group_and_sort_turns(rows: list[tuple]) -> dict[int | None, list[tuple]]:
    conversations = defaultdict(list)
    for conv_id, turn, *message in rows:
        conversations[conv_id].append(
            (turn, *(" " if value is None else value for value in message))
        )
    return {
        key: sorted(turns, key=lambda row: (row[0] is not None, *row))
        for key, turns in conversations.items()
    }


def reference_report(turns: list[tuple]) -> tuple:
    """Build the expected report row, without its ID, from a conversation's sorted ``(turn, role, text)`` tuples."""
    turn_numbers = {row[0] for row in turns} - {None}
    messages = [row[1:] for row in turns]
    n_missing_turns = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    error_counts = Counter(find_turn_errors(messages))
    n_invalid_transitions = sum(
        role[:1] + next_role[:1] not in ("su", "ua", "au")
        for (role, _), (next_role, _) in pairwise(messages)
    )
    cost, audit, repaired = reference_repair(messages)
    digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    counts = (
        error_counts["blank"],
        error_counts["duplicate"],
        error_counts["truncated"],
        n_invalid_transitions,
        cost,
    )
    return n_missing_turns if n_missing_turns < 2**63 else None, *counts, audit, digest
