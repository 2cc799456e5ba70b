"""Conversation repair against a search through all edits of short conversations.
The turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from marketlens.llm.conversation_repair import digests, repair_conversations
from marketlens.llm.role_grammar import FIRST, INITIALS, MUST_GO, cheapest, matrices_of, of_run

LEGAL = re.compile("(s?(ua)+)?")
KIND = "conv_id long, turn int, role string, text string, task string"


def all_repairs(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cheapest edits of (initial, must go, truncated) turns, by trying all with
    up to two inserted turns in each place."""
    best = []
    for letters in itertools.product("DKR", repeat=len(turns)):
        for inserts in itertools.product(range(3), repeat=len(turns) + 1):
            cost, roles, audit = 3 * sum(inserts), "?" * inserts[0], "I" * inserts[0]
            for (initial, gone, cut), letter, more in zip(turns, letters, inserts[1:]):
                if gone and letter != "D":
                    break
                cost += {"D": 4, "K": 3 * cut, "R": 3 + 3 * cut}[letter]
                roles += {"D": "", "K": initial or "x", "R": "?"}[letter] + "?" * more
                audit += letter + "I" * more
            else:
                due = roles.startswith("s")
                roles = "".join(("ua"[(k - due) % 2] if c == "?" else c) for k, c in enumerate(roles))
                if LEGAL.fullmatch(roles):
                    best.append((cost, audit))
    return min(best)


def test_cheapest_edits_equal_a_full_search():
    draw = random.Random(4)
    cases = [[draw.choice([(i, False, c) for i in INITIALS for c in (False, True)] + [("", True, False)]) for _ in range(n)]
             for n in (1, 2, 3, 4) for _ in range(25)]
    runs = [bytes(MUST_GO if gone else FIRST + 2 * INITIALS.index(i) + cut for i, gone, cut in case) for case in cases]
    found = matrices_of(runs)
    for case, run in zip(cases, runs):
        assert cheapest(found[run]) == all_repairs(case), case


def test_long_runs_equal_their_parts():
    draw = random.Random(6)
    long = bytes(draw.choices(range(1, FIRST + 2 * len(INITIALS)), k=3000))
    cost, audit = cheapest(matrices_of([long, long, b"\5\6"])[long])
    parts = [long[a:a + 700] for a in range(0, 3000, 700)]
    known = matrices_of(parts)
    assert cheapest(of_run([known[p] for p in parts])) == (cost, audit)
    assert len(audit.replace("I", "")) == 3000


def plainly(rows: list[tuple]) -> tuple:
    """Report and digest of one conversation, a turn after another."""
    seen, faults, turns = set(), [], []
    for _, role, text in rows:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
        turns.append((role[:1] if role[:1] in ("s", "u", "a") else "", faults[-1] in ("blank", "duplicate"), faults[-1] == "truncated"))
    cost, audit = all_repairs(turns)
    lines, last, left = [], "", iter(rows)
    for letter in audit:
        _, role, text = next(left) if letter != "I" else (0, "", "")
        if letter != "D":
            last = role if letter == "K" else "assistant" if last[:1] == "u" else "user"
            lines.append(f"{last}:{text}")
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    wrong = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], wrong, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)


def test_reports_and_repaired_turns(spark):
    draw = random.Random(9)
    talks = {7: [(None, "user", "Hi."), (0, "tool", "Hi."), (5, "assistant", "So?\n ")], 8: [(3, "user", "")]}
    for conv in range(20, 120):
        numbers = sorted(draw.sample(range(7), draw.randint(1, 4)))
        talks[conv] = [(t, draw.choice(["system", "user", "assistant"]), draw.choice(["One.", "Two!", "Three", " \t", "É"])) for t in numbers]
    rows = [(conv, *row, "x") for conv, talk in talks.items() for row in talk]
    draw.shuffle(rows)
    report, repaired = repair_conversations(spark.createDataFrame(rows + [(None, 1, "user", "No conversation.", "x")], KIND).repartition(3))
    got = {r.conv_id: r for r in report.join(digests(repaired), "conv_id", "left").collect()}
    assert got.keys() == talks.keys()
    for conv, talk in talks.items():
        r = got[conv]
        assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, r.sha256) == plainly(talk), talk
    first = [(r.position, r.role, r.text) for r in repaired.filter("conv_id = 7").orderBy("position").collect()]
    assert first == [(0, "user", "Hi."), (1, "assistant", "So?\n ")] and got[7].audit == "KDK"


def test_one_conversation_over_many_tasks(spark):
    """A long conversation is cut up, and put together in order."""
    n = 30_000
    rows = [(1, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}.", "") for t in range(n)] + [(1, 500, "user", "Turn 500.", "")]
    report, repaired = repair_conversations(spark.createDataFrame(rows, KIND).repartition(7))
    r = report.first()
    assert (r.gaps, r.duplicate, r.illegal, r.cost) == (0, 1, 1, 4) and r.audit == "K" * 501 + "D" + "K" * (n - 501)
    text = "\n".join(f"{role}:{text}" for _, _, role, text, _ in rows[:n])
    assert digests(repaired).first().sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_nulls_and_no_rows(spark):
    report, repaired = repair_conversations(spark.createDataFrame([(1, None, None, None, None), (1, None, None, None, None)], KIND))
    r = report.first()
    assert (r.gaps, r.blank, r.duplicate, r.illegal, r.cost, r.audit) == (0, 2, 0, 1, 8, "DD") and repaired.count() == 0
    report, repaired = repair_conversations(spark.createDataFrame([], KIND))
    assert report.count() == repaired.count() == digests(repaired).count() == 0
