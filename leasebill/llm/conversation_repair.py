"""Repairs the structure of conversations with the fewest, cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
a user's and an assistant's turn. Turns may be kept, given another role,
deleted or inserted. Which edits are cheapest is an alignment of the turns with
the four states that a sound conversation passes through. It is found by
divide and conquer: forward and backward cost vectors over the states meet in
the middle, the best crossing is fixed, and both halves are solved in turn.
That takes memory for one byte a turn, whatever a conversation's length.

Turns without visible text and repeated turns have to go; a turn that breaks
off may stay at a price. Of equally cheap repairs, the one whose list of edits
comes first in ASCII order is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasebill.llm.staging import staged

KEEP, REROLE, DELETE, INSERT, BROKEN_OFF = 0, 3, 4, 3, 3
# States, by the role that came last: none, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}
NEVER = 1 << 40
# Ways to go on by insertions alone: letters, cost and state, from each state.
INSERTED = {q: [("", 0, q), ("I", INSERT, NEXT[q]), ("II", 2 * INSERT, NEXT[NEXT[q]])] for q in STATES}
CLOSING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
# A turn's code: its role's place in this string, and 4 times its fault.
ROLES = "-sua"
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
VISIBLE = r"[^\x20\x09-\x0D]"
Costs = tuple[int, ...]


@cache
def steps(state: int, code: int) -> list[tuple[str, int, int]]:
    """All ways from ``state`` over one turn: edits, cost and the state after it."""
    fault, role = divmod(code, 4)
    found = []
    for letters, cost, q in INSERTED[state]:
        found.append((letters + "D", cost + DELETE, q))
        if fault in (SOUND, TRUNCATED):
            cost += BROKEN_OFF if fault == TRUNCATED else 0
            if role == NEXT[q] or role == SYSTEM and q == START:
                found.append((letters + "K", cost + KEEP, role))
            found.append((letters + "R", cost + REROLE, NEXT[q]))
    return found


def _level(costs: Costs) -> tuple[int, Costs]:
    """Costs above the least one, of which there are few kinds, so that their steps are worked out once."""
    least = min(costs)
    return least, tuple(NEVER if c >= NEVER else c - least for c in costs)


@cache
def _forward(costs: Costs, order: Costs, code: int) -> tuple[int, Costs, Costs]:
    """Costs after one more turn, and the ASCII order of the edits that lead to each state."""
    best = {}
    for q in STATES:
        if costs[q] < NEVER:
            for letters, cost, after in steps(q, code):
                way = (costs[q] + cost, order[q], letters)
                best[after] = min(best.get(after, way), way)
    ranks = sorted(best, key=lambda q: best[q][1:])
    # From any state, 10 more than the way from another costs at most; a dearer way there is never part of the cheapest.
    most = min(way[0] for way in best.values()) + 10
    best = {q: way for q, way in best.items() if way[0] <= most}
    ranks = [q for q in ranks if q in best]
    least, level = _level(tuple(best[q][0] if q in best else NEVER for q in STATES))
    return least, level, tuple(ranks.index(q) if q in best else 9 for q in STATES)


@cache
def _backward(costs: Costs, code: int) -> tuple[int, Costs]:
    """Costs from each state to the end when one more turn stands before it."""
    return _level(tuple(min(NEVER, *(cost + costs[after] for _, cost, after in steps(q, code))) for q in STATES))


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and edits (K, R, D, I) that make the turns with these codes a sound conversation."""
    edits, total, state = [], 0, START
    # Parts of the conversation still to solve, the next one last, with the costs of ending in each state.
    parts = [(0, len(codes), tuple(INSERT * len(CLOSING[q]) for q in STATES))]
    while parts:
        lo, hi, ends = parts.pop()
        if hi - lo > 1:
            mid = (lo + hi) // 2
            costs, order = tuple(0 if q == state else NEVER for q in STATES), (0,) * 4
            for code in codes[lo:mid]:
                _, costs, order = _forward(costs, order, code)
            rest = ends
            for code in reversed(codes[mid:hi]):
                _, rest = _backward(rest, code)
            crossing = min(STATES, key=lambda q: (costs[q] + rest[q], order[q]))
            parts += [(mid, hi, ends), (lo, mid, tuple(0 if q == crossing else NEVER for q in STATES))]
        elif hi > lo:
            _, letters, cost, state = min((cost + ends[q], letters, cost, q) for letters, cost, q in steps(state, codes[lo]))
            edits.append(letters)
            total += cost
    return total + INSERT * len(CLOSING[state]), "".join(edits) + CLOSING[state]


def _ordered(messages: DataFrame) -> DataFrame:
    """The turns with their place in the whole table, by conversation and turn. Written once, so that places last.
    A long conversation is spread over several partitions."""
    order = ["conv_id", "turn", "role", "text"]
    rows = messages.select(*order).repartitionByRange("conv_id", "turn", "role").sortWithinPartitions(*order)
    return staged(rows.withColumn("place", F.monotonically_increasing_id()), "ordered-turns")


def _code(first: Column) -> Column:
    text, role = F.coalesce("text", F.lit("")), F.substring(F.coalesce("role", F.lit("")), 1, 1)
    fault = (F.when(~text.rlike(VISIBLE), BLANK).when(F.col("place") > first, DUPLICATE)
             .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(SOUND))
    return (4 * fault + F.greatest(F.lit(0), F.instr(F.lit(ROLES[1:]), role) * (role != "").cast("int"))).cast("int")


PLAN = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _by_conversation(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[c].to_pylist() for c in columns))


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The faults of each conversation and its cheapest edits, from rows in order."""
    def told(conv, codes, turns, lowest, highest):
        faults, roles = bytes(c // 4 for c in codes), bytes(c % 4 for c in codes)
        sound = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
        illegal = sum(pair not in sound for pair in zip(roles, roles[1:]))
        gaps = 0 if lowest is None else highest - lowest + 1 - turns
        return (conv, gaps, *(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)), illegal, *cheapest_edits(bytes(codes)))

    out, held, names = [], None, [c.split()[0] for c in PLAN.split(", ")]
    kinds = [*[pa.int64()] * 7, pa.string()]
    pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
    for conv, turn, code in _by_conversation(batches, ["conv_id", "turn", "code"]):
        if held is None or held[0] != conv:
            if held:
                out.append(told(*held))
            held = [conv, bytearray(), 0, None, None]
            if len(out) >= 2000:
                yield pack(out)
                out = []
        held[1].append(code)
        if turn is not None and turn != held[4]:
            held[2:] = [held[2] + 1, turn if held[3] is None else held[3], turn]
    if held:
        out.append(told(*held))
    if out:
        yield pack(out)


class Repair:
    """What is wrong with each conversation of ``messages`` (conv_id, turn, role, text), and its repair.

    Turns are taken by ``turn``, null first, then by role and text. A null or
    empty role, or one that does not begin like system, user or assistant, fits
    nowhere; a null text is blank; rows with a null ``conv_id`` are one
    conversation. Repeated rows are duplicates. Other columns are left out.
    An empty table gives no rows.
    """

    def __init__(self, messages: DataFrame):
        self.turns = _ordered(messages)
        part = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
        said = F.sha2(F.concat_ws(":", part("conv_id"), F.length(part("role")), part("role"), part("text")), 256)
        rows = self.turns.withColumn("said", said)
        first = rows.groupBy("said").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
        # Staged, so that Spark can split what is said very often.
        coded = rows.join(staged(first, "repeated-turns"), "said", "left")
        coded = coded.select("conv_id", "place", "turn", _code(F.coalesce("first", "place")).alias("code"))
        coded = coded.repartition("conv_id").sortWithinPartitions("conv_id", "place")
        #: One row a conversation: gaps in the numbering, faulty turns, wrong successions, cost and list of edits.
        self.plans = staged(coded.select("conv_id", "turn", "code").mapInArrow(_plans, PLAN), "repair-plans")

    def _streamed(self, use: Callable, schema: str) -> DataFrame:
        """``use`` over the repaired turns in order; only a batch of them is held at a time."""
        plans = self.plans.select("conv_id", F.lit(-1).cast("long").alias("place"), F.lit(None).cast("string").alias("role"),
                                  F.col("audit").alias("text"))
        rows = plans.unionByName(self.turns.select("conv_id", "place", "role", "text"))
        return rows.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(lambda b: use(_repaired(b)), schema)

    def repaired(self) -> DataFrame:
        """The turns of all repaired conversations, numbered from 0, with the edit that each comes from."""
        return self._streamed(_numbered, "conv_id long, turn long, role string, text string, edit string")

    def digests(self) -> DataFrame:
        """SHA-256 of each repaired conversation, as lines of ``role:text``."""
        return self._streamed(_hashed, "conv_id long, repaired_sha256 string")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conv_id, edit, role, text) of every turn after repair; None as edit opens a conversation."""
    conv, audit, at, state = None, "", 0, START

    def inserted():
        nonlocal at, state
        while audit[at:at + 1] == "I":
            at, state = at + 1, NEXT[state]
            yield conv, "I", ROLE[state], ""

    for c, place, role, text in _by_conversation(batches, ["conv_id", "place", "role", "text"]):
        if place < 0:
            yield from inserted()
            conv, audit, at, state = c, text, 0, START
            yield conv, None, None, None
            continue
        yield from inserted()
        edit, at = audit[at], at + 1
        if edit != "D":
            state = SYSTEM if edit == "K" and role[0] == "s" else NEXT[state]
            yield conv, edit, role if edit == "K" else ROLE[state], text
    yield from inserted()


def _numbered(turns: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "turn", "role", "text", "edit"]
    kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3]
    pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)
    out, number, size = [], 0, 0
    for conv, edit, role, text in turns:
        if edit is None:
            number = 0
            continue
        out.append((conv, number, role, text, edit))
        number, size = number + 1, size + len(text or "")
        if len(out) >= 2000 or size >= 8 << 20:
            yield pack()
            out, size = [], 0
    if out:
        yield pack()


def _hashed(turns: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    pack = lambda: pa.RecordBatch.from_arrays([pa.array([c for c, _ in out], pa.int64()), pa.array([h for _, h in out], pa.string())],
                                              ["conv_id", "repaired_sha256"])
    out, held = [], None
    for conv, edit, role, text in turns:
        if edit is None:
            if held:
                out.append((held[0], held[1].hexdigest()))
            held, first = (conv, hashlib.sha256()), True
            if len(out) >= 2000:
                yield pack()
                out = []
            continue
        held[1].update(f"{'' if first else chr(10)}{role}:{text or ''}".encode())
        first = False
    if held:
        out.append((held[0], held[1].hexdigest()))
    if out:
        yield pack()
