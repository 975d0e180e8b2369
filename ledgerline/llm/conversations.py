"""Repair of conversations whose turns are blank, repeated, cut short or out of order.

A sound conversation is empty, or alternates user and assistant after at most one system turn and ends
with the assistant.  Each conversation is a lattice: a node is a place between two turns together with the
role last written, an arc is an edit with a whole-number cost.  The cheapest repair is a shortest path
through it, found by an auction: a path grows from its start towards the end and a node raises its price
whenever every way onward costs more.  Prices never exceed the true cost of what is left, so the arcs of
all cheapest paths are those without slack, and the one with the smallest letters is read off them.

A conversation is never held in memory.  Its rows pass through a task in reverse order, a block at a time,
and get their best edit for every role that may come before them; then they pass in order and the edits
are applied.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK = 64
OUTPUT_ROWS = 1 << 12
#: What an edit costs: delete, insert, keep, change the role; a truncated turn left in costs more.
COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
TRUNCATED = 5

#: The role last written: none, system, user, assistant.  A written or changed turn is the user's, or the
#: assistant's after the user.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
END = "."

VISIBLE, SENTENCE_END = r"[^\x20\x09-\x0D]", r"[.!?][\x20\x09-\x0D]*\z"
TURNS = "conv_id long, position long, edit string, role string, text string"
REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,"
    " repaired_sha256 string"
)


def _edits(turn: str, last: int) -> list[tuple[str, int, int, int]]:
    """Edits possible at a turn after role ``last``, as (letter, cost, turns passed, role then last).

    A turn is ``x`` if it must go, else its role's initial (``o`` for others), a capital if truncated;
    ``END`` stands for the end of the conversation.
    """
    onward = [("I", COSTS["I"], 0, NEXT[last])]
    if turn == END:
        return onward + ([("", 0, 1, START)] if last in (START, ASSISTANT) else [])
    onward.append(("D", COSTS["D"], 1, last))
    if turn != "x":
        more = TRUNCATED if turn.isupper() else 0
        onward.append(("R", COSTS["R"] + more, 1, NEXT[last]))
        role = {"s": SYSTEM if last == START else None, "u": USER, "a": ASSISTANT}.get(turn.lower())
        if role == SYSTEM or role == NEXT[last]:
            onward.append(("K", more, 1, role))
    return sorted(onward)


@lru_cache(maxsize=1 << 14)
def _best_edits(turns: str, after: tuple[int, ...]) -> tuple[list[tuple[tuple[str, int], ...]], tuple[int, ...]]:
    """For each turn of a block and each role before it, its edits and the role then last; and the cost of
    the rest of the conversation for each role before the block, less the smallest of them.

    ``after`` has these costs for each role after the block.
    """
    arcs = {
        (at, last): [(letter, cost, (at + passed, role)) for letter, cost, passed, role in _edits(turn, last)]
        for at, turn in enumerate(turns) for last in range(4)
    }
    prices = dict.fromkeys(arcs, min(after)) | {(len(turns), last): cost for last, cost in enumerate(after)}
    settled = {(len(turns), last) for last in range(4)}

    def settle(node: tuple[int, int]) -> int:
        """Raise prices until a path without slack leads from ``node`` to a settled one."""
        path = [node]
        while path[-1] not in settled:
            here = path[-1]
            cheapest, onward = min((cost + prices[to], to) for _, cost, to in arcs[here])
            if prices[here] < cheapest:
                prices[here] = cheapest
                if len(path) > 1:
                    path.pop()
            else:
                path.append(onward)
        settled.update(path)
        return prices[node]

    plans = []
    for at in reversed(range(len(turns))):
        plan = []
        for last in range(4):
            node, letters = (at, last), ""
            while node[0] == at:
                price = settle(node)
                letter, node = next((l, to) for l, cost, to in arcs[node] if cost + settle(to) == price)
                letters += letter
            plan.append((letters, node[1]))
        plans.append(tuple(plan))
    before = tuple(prices[0, last] for last in range(4))
    return plans[::-1], tuple(price - min(before) for price in before)


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each row its edits for every role before it; rows come with each conversation reversed."""
    current, after = object(), ()
    (ending,), before_end = _best_edits(END, (0, 0, 0, 0))
    for batch in batches:
        ids, turns, plans, at = batch.column("conv_id").to_pylist(), batch.column("turn_kind").to_pylist(), [], 0
        while at < len(ids):
            last_turn = ids[at] != current
            if last_turn:
                current, after = ids[at], before_end
            to = at + 1
            while to < len(ids) and to - at < BLOCK and ids[to] == current:
                to += 1
            block, after = _best_edits("".join(reversed(turns[at:to])), after)
            for plan in reversed(block):
                if last_turn:
                    plan = [(letters + ending[role][0], START) for letters, role in plan]
                    last_turn = False
                plans.append("|".join(f"{role}{letters}" for letters, role in plan))
            at = to
        yield batch.append_column("plan", pa.array(plans, pa.string()))


def _planned(conversations: DataFrame) -> DataFrame:
    """All rows with their faults and edits, each conversation in one partition and in order."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text")
    ).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (
        F.when(~F.col("text").rlike(VISIBLE), "blank")
        .when(F.col("nth") > 1, "duplicate")
        .when(~F.col("text").rlike(SENTENCE_END), "truncated")
    )
    initial = F.substring("role", 1, 1)
    kind = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    kind = (
        F.when(F.col("fault").isin("blank", "duplicate"), "x")
        .when(F.col("fault") == "truncated", F.upper(kind)).otherwise(kind)
    )
    found = rows.withColumn("nth", F.row_number().over(same)).withColumn("fault", fault).withColumn("turn_kind", kind)
    order = ["turn", "role", "text", "nth"]
    reverse = found.sortWithinPartitions("conv_id", *[F.desc(c) for c in order])
    schema = "conv_id long, turn long, role string, text string, nth int, fault string, turn_kind string, plan string"
    return reverse.mapInArrow(_plan, schema).sortWithinPartitions("conv_id", *order)


def _applied(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, list[tuple[str, str | None, str | None]]]]:
    """Each row, as a dict, with its edits: the letter and the role and text written, null for a deletion."""
    current, last = object(), START
    for batch in batches:
        for row in batch.to_pylist():
            if row["conv_id"] != current:
                current, last = row["conv_id"], START
            letters, done = row["plan"].split("|")[last], []
            after, letters = int(letters[0]), letters[1:]
            for letter in letters:
                if letter == "D":
                    done.append((letter, None, None))
                    continue
                last = NEXT[last] if letter != "K" else {"s": SYSTEM, "u": USER, "a": ASSISTANT}[row["role"][0]]
                done.append((
                    letter, row["role"] if letter == "K" else NAMES[last], "" if letter == "I" else row["text"],
                ))
            last = after
            yield row, done


def _batched(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, str))
        if len(held) >= OUTPUT_ROWS or size >= 1 << 20:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The turns that each conversation has after its cheapest repair, numbered by ``position`` from 0.

    ``edit`` tells how a turn came about: K kept, R role changed, I inserted without text.  Deleted turns
    are left out, so a conversation that is best emptied has no rows.  For input see
    ``conversation_faults``.
    """

    def turns(batches):
        def rows():
            current, position = object(), 0
            for row, edits in _applied(batches):
                if row["conv_id"] != current:
                    current, position = row["conv_id"], 0
                for letter, role, text in edits:
                    if letter != "D":
                        yield row["conv_id"], position, letter, role, text
                        position += 1

        yield from _batched(
            rows(), ["conv_id", "position", "edit", "role", "text"],
            [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()],
        )

    return _planned(conversations).mapInArrow(turns, TURNS)


class _Report:
    """What is wrong with one conversation and what its repair does, from its rows in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.digest = conv_id, hashlib.sha256()
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.turn = self.initial = None
        self.distinct = self.illegal = self.cost = self.written = 0
        self.audit: list[str] = []

    def add(self, row: dict, edits: list[tuple[str, str | None, str | None]]) -> None:
        turn, fault, initial = row["turn"], row["fault"], row["role"][:1]
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn, self.distinct = turn, self.distinct + 1
        if fault:
            self.faults[fault] += 1
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        for letter, role, text in edits:
            self.cost += COSTS[letter] + (TRUNCATED if fault == "truncated" and letter in "KR" else 0)
            if letter != "D":
                self.digest.update(f"{chr(10) if self.written else ''}{role}:{text}".encode())
                self.written += 1
        self.audit.append("".join(letter for letter, *_ in edits))

    def values(self) -> tuple:
        gaps = 0 if self.first is None else self.turn - self.first + 1 - self.distinct
        return (
            self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit),
            self.digest.hexdigest(),
        )


def conversation_faults(conversations: DataFrame) -> DataFrame:
    """Per conversation, its faults, the cheapest edits that repair it and a digest of the result.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Rows are
    taken by turn, nulls first, equal turns by role and text; null roles and texts count as empty, and a
    null id is a conversation of its own.  A row is blank, else a duplicate of an earlier row of its
    conversation in role and text, else truncated if its text doesn't end a sentence; ``gaps`` counts
    missing turn numbers and ``illegal`` neighbours whose roles can't follow each other.

    ``audit`` has one letter per edit in order: K keeps a turn, R gives it to the user or the assistant, D
    deletes it, I inserts an empty one.  Among the cheapest repairs the one with the smallest letters is
    taken.  The digest is the SHA-256 of the repaired ``role:text`` lines.  An empty table gives no rows.

    A conversation passes through one task, as its digest is sequential, but row by row: its length is
    bounded by disk, not by memory.
    """

    def reports(batches):
        def rows():
            report = None
            for row, edits in _applied(batches):
                if report is None or report.conv_id != row["conv_id"]:
                    if report:
                        yield report.values()
                    report = _Report(row["conv_id"])
                report.add(row, edits)
            if report:
                yield report.values()

        names = [part.split()[0] for part in REPORT.split(", ")]
        types = [pa.int64()] * 7 + [pa.string()] * 2
        yield from _batched(rows(), names, types)

    return _planned(conversations).mapInArrow(reports, REPORT)
