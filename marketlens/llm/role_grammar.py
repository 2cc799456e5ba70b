"""Cheapest repair of role sequences by min-plus transfer matrices.

A conversation must read as an optional system turn and then pairs of a user
and an assistant turn. A turn's matrix holds, for each pair of states before and
after it, the cheapest edits: Keep, Rerole, Delete, and turns to Insert first.
Matrices of neighbours multiply, so turn pairs that recur (found as Re-Pair
does, the most frequent pair first) are multiplied once for all conversations.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

import numpy as np

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
AFTER = {(START, "s"): AFTER_SYSTEM, (START, "u"): AFTER_USER, (AFTER_SYSTEM, "u"): AFTER_USER,
         (AFTER_USER, "a"): AFTER_ASSISTANT, (AFTER_ASSISTANT, "u"): AFTER_USER}
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3  # costs
WORTH = 8  # a pair that recurs less often is not worth a rule

# Turns as symbols: 1 must go; then two per initial, whole and truncated.
INITIALS = ("", "s", "u", "a")
MUST_GO, FIRST = 1, 2

# Edits as a rope: a text, or a pair of ropes.
Rope = str | tuple
# For each state before, the states after it with cost and edits.
Matrix = list[dict[int, tuple[int, Rope]]]


def reads_before(a: Rope, b: Rope) -> bool:
    """Whether the text of a sorts before that of b. Parts they share are skipped."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y:
            continue
        if isinstance(x, tuple) or isinstance(y, tuple):
            left += x[::-1] if isinstance(x, tuple) else (x,)
            right += y[::-1] if isinstance(y, tuple) else (y,)
            continue
        n = min(len(x), len(y))
        if x[:n] != y[:n]:
            return x < y
        left += [x[n:]] * (len(x) > n)
        right += [y[n:]] * (len(y) > n)
    return bool(right)


def text_of(rope: Rope) -> str:
    parts, waiting = [], [rope]
    while waiting:
        part = waiting.pop()
        if isinstance(part, tuple):
            waiting += part[::-1]
        else:
            parts.append(part)
    return "".join(parts)


def better(cost: int, edits: Rope, old: tuple[int, Rope] | None) -> bool:
    return old is None or cost < old[0] or cost == old[0] and reads_before(edits, old[1])


@functools.cache
def matrix_of(symbol: int) -> Matrix:
    """The matrix of a single turn."""
    initial, truncated = INITIALS[max(symbol - FIRST, 0) // 2], max(symbol - FIRST, 0) % 2 * TRUNCATED
    matrix: Matrix = []
    for state in range(4):
        row: dict[int, tuple[int, Rope]] = {}
        for inserts in range(3):
            choices = [("D", DELETE, state)]
            if symbol != MUST_GO:
                choices += [("K", truncated, AFTER.get((state, initial)))]
                choices += [("R", REROLE + truncated, AFTER.get((state, role))) for role in "ua"]
            for letter, cost, after in choices:
                if after is not None and better(inserts * INSERT + cost, "I" * inserts + letter, row.get(after)):
                    row[after] = inserts * INSERT + cost, "I" * inserts + letter
            state = AFTER.get((state, "u"), AFTER_ASSISTANT)  # an inserted turn takes the role that is due
        matrix.append(row)
    return matrix


def product(first: Matrix, second: Matrix) -> Matrix:
    """The cheapest edits for two neighbouring runs of turns."""
    out: Matrix = []
    for row in first:
        best: dict[int, tuple[int, Rope]] = {}
        for middle, (cost, edits) in row.items():
            for after, (more, rest) in second[middle].items():
                if better(cost + more, (edits, rest), best.get(after)):
                    best[after] = cost + more, (edits, rest)
        out.append(best)
    return out


def of_run(matrices: Sequence[Matrix]) -> Matrix:
    """The product of a run of matrices, as a balanced tree."""
    matrices = list(matrices)
    while len(matrices) > 1:
        pairs = [product(a, b) for a, b in zip(matrices[::2], matrices[1::2])]
        matrices = pairs + matrices[2 * len(pairs):]
    return matrices[0]


def recurring_pairs(text: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Replaces the most frequent pair of neighbours by a new symbol for as long
    as one recurs; zeros keep sequences apart. Returns the rest and the pairs."""
    rules: list[tuple[int, int]] = []
    new = FIRST + 2 * len(INITIALS)
    while len(text) > 1:
        pairs = np.where((text[:-1] > 0) & (text[1:] > 0), text[:-1] << 32 | text[1:], 0)
        kinds, counts = np.unique(pairs[pairs > 0], return_counts=True)
        if not len(kinds) or counts.max() < WORTH:
            break
        pair = int(kinds[counts.argmax()])
        at = np.flatnonzero(pairs == pair)
        run = np.flatnonzero(np.diff(at, prepend=-2) > 1)
        at = at[(at - np.repeat(at[run], np.diff(np.append(run, len(at))))) % 2 == 0]  # in aaa, only the first two
        text = text.copy()
        text[at] = new + len(rules)
        text = np.delete(text, at + 1)
        rules.append((pair >> 32, pair & 0xFFFFFFFF))
    return text, rules


def matrices_of(sequences: Sequence[bytes]) -> dict[bytes, Matrix]:
    """The matrix of each distinct non-empty sequence of symbols."""
    distinct = list(dict.fromkeys(sequences))
    text, rules = recurring_pairs(np.frombuffer(b"\0".join(distinct), np.uint8).astype(np.int64))
    known = [matrix_of(s) for s in range(FIRST + 2 * len(INITIALS))]
    for left, right in rules:
        known.append(product(known[left], known[right]))
    cuts = np.flatnonzero(text == 0)
    runs = np.split(text, cuts)
    return {s: of_run([known[k] for k in run.tolist() if k]) for s, run in zip(distinct, runs)}


def cheapest(matrix: Matrix) -> tuple[int, str]:
    """Cost and edits of a whole conversation, with turns added at its end if due."""
    missing = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}
    return min((cost + missing[after] * INSERT, text_of(edits) + "I" * missing[after]) for after, (cost, edits) in matrix[START].items())
