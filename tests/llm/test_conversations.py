"""Conversation repair against a plain search.  All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

from ledgerline.llm import conversations as C

FOLLOWING = {"": "u", "s": "u", "u": "a", "a": "u"}


def plain_report(rows: list[tuple]) -> tuple:
    """Faults and cheapest repair of one conversation, by recursion over all edits."""
    rows = sorted(
        ((turn, role or "", text or "") for turn, role, text in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:])
    )
    faults = []
    for at, (_, role, text) in enumerate(rows):
        seen = any((role, text) == other[1:] for other in rows[:at])
        shown = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not shown else "duplicate" if seen else "" if shown[-1] in ".!?" else "truncated")

    @lru_cache(None)
    def best(at: int, last: str, inserted: int) -> tuple[int, str]:
        options = []
        onward = FOLLOWING[last]
        if inserted < 3:
            cost, letters = best(at, onward, inserted + 1)
            options.append((cost + 5, "I" + letters))
        if at == len(rows):
            return min(options + ([(0, "")] if last in ("", "a") else [(10**9, "")]))
        cost, letters = best(at + 1, last, 0)
        options.append((cost + 2, "D" + letters))
        if faults[at] not in ("blank", "duplicate"):
            more = 5 * (faults[at] == "truncated")
            cost, letters = best(at + 1, onward, 0)
            options.append((cost + 1 + more, "R" + letters))
            initial = rows[at][1][:1]
            if initial == onward or (initial == "s" and last == ""):
                cost, letters = best(at + 1, initial, 0)
                options.append((cost + more, "K" + letters))
        return min(options)

    for at in reversed(range(len(rows))):  # keeps the recursion shallow
        for last in FOLLOWING:
            best(at, last, 0)
    cost, audit = best(0, "", 0)
    lines, last, left = [], "", iter(rows)
    for letter in audit:
        _, role, text = ("", "", "") if letter == "I" else next(left)
        if letter != "D":
            last = role[0] if letter == "K" else FOLLOWING[last]
            lines.append(f"{role if letter == 'K' else {'u': 'user', 'a': 'assistant'}[last]}:{text}")
    assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))
    turns = {r[0] for r in rows} - {None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0, faults.count("blank"), faults.count("duplicate"),
        faults.count("truncated"), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def invented(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    roles = ["user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?  ", "It is", " ", "", None, "So. It", "Good.\n"]
    return [
        (draw.choice([None, *range(12)]), draw.choices(roles, [6, 6, 2, 1, 1, 1])[0], draw.choice(texts) if draw.random() < 0.5 else f"Text {i}.")
        for i in range(draw.randint(1, 12))
    ]


def frame(spark, talks: dict):
    rows = [(key, *row, "x") for key, talk in talks.items() for row in talk]
    random.Random(3).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, plan string")


def test_reports_equal_a_plain_search(spark):
    talks = {i: invented(i) for i in range(400)} | {None: invented(1000)}
    found = {r.conv_id: tuple(r)[1:] for r in C.conversation_faults(frame(spark, talks)).collect()}
    assert found == {key: plain_report(talk) for key, talk in talks.items()}


def test_long_conversations_are_repaired_in_blocks(spark):
    draw = random.Random(5)
    talk = [(i, draw.choice(["user", "assistant"]), f"Line {i}" + draw.choice([".", ".", ""])) for i in range(300)]
    (found,) = C.conversation_faults(frame(spark, {1: talk})).collect()
    assert tuple(found)[1:] == plain_report(talk)


def test_repaired_turns_are_those_of_the_report(spark):
    talks = {i: invented(i) for i in range(60)}
    turns = C.repaired_turns(frame(spark, talks)).toPandas().sort_values(["conv_id", "position"])
    lines = {key: "\n".join(g.role + ":" + g.text) for key, g in turns.groupby("conv_id")}
    for key, talk in talks.items():
        assert hashlib.sha256(lines.get(key, "").encode()).hexdigest() == plain_report(talk)[-1]


def test_empty_table(spark):
    assert C.conversation_faults(frame(spark, {1: [(0, "user", "A.")]}).limit(0)).isEmpty()
