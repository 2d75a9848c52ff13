"""Deterministic automata that look for several patterns in one pass over bytes.

A pattern is a list of parts (bytes, least, most): so many bytes of the given set in a row, any number more if ``most`` is
None.  All patterns are compiled together by subset construction, minimised, and kept as an array of transitions.
"""

from __future__ import annotations

import numpy as np

Part = tuple[frozenset[int], int, int | None]


def literal(text: str, any_case: bool = False) -> list[Part]:
    return [(frozenset((c.lower() + c.upper() if any_case else c).encode()), 1, 1) for c in text]


def _machine(patterns: list[list[Part]]) -> tuple[list[dict[int, set[int]]], list[set[int]], set[int]]:
    """Moves by byte, moves without a byte, and the final states, of an automaton that starts in state 0."""
    moves, jumps, final = [{}], [set()], set()

    def state() -> int:
        moves.append({})
        jumps.append(set())
        return len(moves) - 1

    for pattern in patterns:
        at = state()
        jumps[0].add(at)
        for allowed, least, most in pattern:
            for i in range(least if most is None else most):
                after = state()
                for b in allowed:
                    moves[at].setdefault(b, set()).add(after)
                if i >= least:
                    jumps[at].add(after)
                at = after
            if most is None:
                for b in allowed:
                    moves[at].setdefault(b, set()).add(at)
        final.add(at)
    return moves, jumps, final


def _minimised(table: np.ndarray, final: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merges states that no input tells apart; state 0 stays the first."""
    groups, count = final.astype(np.int64), 0
    while count != (count := int(groups.max()) + 1):
        finer: dict[tuple[int, ...], int] = {}
        rows = np.column_stack([groups, groups[table]]).tolist()
        groups = np.array([finer.setdefault(tuple(row), len(finer)) for row in rows])
    _, first = np.unique(groups, return_index=True)
    return groups[table[first]], final[first]


def _byte_classes(patterns: list[list[Part]]) -> list[list[int]]:
    """Bytes that are in the same parts of all patterns."""
    sets, classes = {part[0] for pattern in patterns for part in pattern}, {}
    for b in range(256):
        classes.setdefault(tuple(b in s for s in sets), []).append(b)
    return list(classes.values())


def compile_patterns(patterns: list[list[Part]]) -> tuple[np.ndarray, np.ndarray]:
    """(transitions, final): the next state for each state and byte, and which states end a match.

    A match may begin at any byte.  Final states are never left.
    """
    moves, jumps, final = _machine(patterns)

    def closed(states: set[int]) -> frozenset[int]:
        found, open_ = set(states), list(states)
        while open_:
            new = jumps[open_.pop()] - found
            found |= new
            open_ += new
        return frozenset(found)

    classes = _byte_classes(patterns)
    start = closed({0})
    numbers, rows, ends, todo = {start: 0}, [], [], [start]
    for states in todo:
        ends.append(bool(states & final))
        row = [numbers[states]] * len(classes)
        for i, members in enumerate(() if ends[-1] else classes):
            after = closed({0}.union(*(moves[s].get(members[0], ()) for s in states)))
            if after & final:
                after = frozenset(final)
            if after not in numbers:
                numbers[after] = len(numbers)
                todo.append(after)
            row[i] = numbers[after]
        rows.append(row)
    table, ends = _minimised(np.array(rows), np.array(ends))
    transitions = np.empty((len(table), 256), dtype=np.int64)
    for column, members in zip(table.T, classes):
        transitions[:, members] = column[:, None]
    return transitions, ends
