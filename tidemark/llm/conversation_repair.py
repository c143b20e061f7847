"""Repair of conversations whose turns are missing, empty, repeated, cut off or given to the wrong role.

A repaired conversation is empty or an optional system turn followed by pairs of user and assistant. The
cheapest edits lead there: keep a turn (0), give it to the user or the assistant (2), delete it (3; blank
and duplicate turns must go), insert an empty user or assistant turn (2). A turn that stays although it is
cut off costs 1. Of equally cheap edits those whose initials (D, I, K, R) come first in ASCII order win.

What is left of a conversation matters only through four numbers: the cost of finishing it after no turn,
after a system, a user or an assistant turn. Less their smallest, few such vectors exist, so a table holds
the step that every block of ``BLOCK`` turns makes from every vector (the method of the Four Russians).
Blocks are looked up from the last to the first; then each is expanded backward from the vector behind it,
which tells for every turn the first of the cheapest edits.

Turns are sorted over all tasks, so a conversation of any length spreads over as many as it needs. Tasks
tell what their first and last conversation do to every vector and state, which joins the parts.

Turns without a number come first; turns of the same number are ordered by role and text. A null role or
text is an empty one. Equal rows are duplicates of each other, and so are turns that repeat an earlier one.
An empty table has no conversations. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import groupby, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.llm.joins import settled, sized

BLOCK = 4
# How a conversation continues: the state after a turn of a role, by the state before it. The states are
# nothing yet, after a system, after a user and after an assistant turn.
AFTER = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
DONE = (0, 3)
RE_ROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
NAMES = {2: "user", 3: "assistant"}
# A turn's symbol: its role's place here (others: 3), 4 more if it is cut off; GONE if it must be deleted.
ROLES = "sua"
GONE = 8
FAR = 99
# Bytes of repaired text that a task hands on at once for a conversation which it holds only a part of.
PART_BYTES = 1024 * 1024

SPACE = r"\x20\x09-\x0D"


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in range(2):
        costs = [min([c, *(INSERT + costs[to[s]] for to in (AFTER["u"], AFTER["a"]) if s in to)])
                 for s, c in enumerate(costs)]
    return tuple(costs)


def _choices(symbol: int, state: int, after: tuple[int, ...]) -> Iterator[tuple[str, int, int]]:
    """The edits that use up a turn: initial, cost of finishing from there, next state."""
    yield "D", DELETE + after[state], state
    if symbol != GONE:
        cut_off, role = divmod(symbol, 4)
        own = AFTER[ROLES[role]] if role < len(ROLES) else {}
        if state in own:
            yield "K", cut_off * CUT_OFF + after[own[state]], own[state]
        for to in (AFTER["u"], AFTER["a"]):
            if state in to:
                yield "R", cut_off * CUT_OFF + RE_ROLE + after[to[state]], to[state]


def _edits(symbol: int, state: int, after: tuple[int, ...], costs: tuple[int, ...]) -> tuple[str, int]:
    """The first of the cheapest edits at a turn, with insertions before it; and the next state."""
    edits = ""
    while True:
        found = [(e, s) for e, cost, s in _choices(symbol, state, after) if cost == costs[state]]
        found += [("I", to[state]) for to in (AFTER["u"], AFTER["a"])
                  if state in to and INSERT + costs[to[state]] == costs[state]]
        edit, state = min(found)
        edits += edit
        if edit != "I":
            return edits, state


class Tables:
    """``vectors`` of costs less their smallest, the first one for the end of a conversation; by vector and
    symbol the vector before a turn (``before``) and what it adds (``cost``), the same by block of symbols
    (``block_before``, ``block_cost``); by vector, symbol and state the ``edits`` and the next state."""

    def __init__(self):
        end = _with_inserts([0 if s in DONE else FAR for s in range(4)])
        self.vectors, known, steps, self.edits = [end], {end: 0}, [], []
        for after in self.vectors:
            row, edits = [], []
            for symbol in range(GONE + 1):
                costs = _with_inserts([min(c for _, c, _ in _choices(symbol, s, after)) for s in range(4)])
                least = min(costs)
                vector = tuple(c - least for c in costs)
                if vector not in known:
                    known[vector] = len(self.vectors)
                    self.vectors.append(vector)
                row.append((known[vector], least))
                edits.append([_edits(symbol, s, after, costs) for s in range(4)])
            steps.append(row)
            self.edits.append(edits)
        self.before, self.cost = np.moveaxis(np.array(steps), 2, 0)
        self.next = np.array([[[s for _, s in row] for row in rows] for rows in self.edits])
        blocks = np.array(list(product(range(GONE + 1), repeat=BLOCK)))
        self.block_before = np.repeat(np.arange(len(steps))[:, None], len(blocks), axis=1)
        self.block_cost = np.zeros_like(self.block_before)
        for symbols in blocks.T[::-1]:
            self.block_cost += self.cost[self.block_before, symbols]
            self.block_before = self.before[self.block_before, symbols]


@lru_cache
def tables() -> Tables:
    return Tables()


WEIGHTS = (GONE + 1) ** np.arange(BLOCK)[::-1]


def vectors_behind(symbols: np.ndarray, behind) -> tuple[list, object, object]:
    """The vector behind each block, from the first turns (fewer than a block) on; the vector before all
    turns; and what the turns add to the cost. ``behind`` is one vector or an array of them."""
    t = tables()
    odd = len(symbols) % BLOCK
    found, total = [], 0
    for block in (symbols[odd:].reshape(-1, BLOCK) @ WEIGHTS)[::-1]:
        found.append(behind)
        total = total + t.block_cost[behind, block]
        behind = t.block_before[behind, block]
    found.append(behind)
    for symbol in symbols[:odd][::-1]:
        total = total + t.cost[behind, symbol]
        behind = t.before[behind, symbol]
    return found[::-1], behind, total


def expanded(symbols: np.ndarray, found: list) -> Iterator[tuple[int, object]]:
    """Each turn's symbol with the vector behind the turn."""
    t = tables()
    odd = len(symbols) % BLOCK
    cuts = [0, *range(odd, len(symbols) + 1, BLOCK)]
    for first, last, behind in zip(cuts[:-1], cuts[1:], found, strict=True):
        each = []
        for symbol in symbols[first:last][::-1]:
            each.append((symbol, behind))
            behind = t.before[behind, symbol]
        yield from each[::-1]


def repair_edits(symbols: np.ndarray, state: int = 0, behind: int = 0) -> tuple[list[str], int, int]:
    """The edits at each turn, the state after the last and what the turns add to the cost."""
    t = tables()
    found, _, total = vectors_behind(symbols, behind)
    edits = []
    for symbol, after in expanded(symbols, found):
        edit, state = t.edits[after][symbol][state]
        edits.append(edit)
    return edits, state, int(total)


def closing_edits(state: int) -> str:
    """The insertions that complete a conversation."""
    return {0: "", 1: "II", 2: "I", 3: ""}[state]


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[list]]]:
    """The rows of a task by their first column."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    return groupby(rows, key=lambda row: row[0])


def _effects(schema: pa.Schema):
    """What the first and the last conversation of a task do to each vector and state."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t, ends, out = tables(), [], []
        for conversation, rows in _runs(batches):
            rows = list(rows)
            ends = [*ends[:1], (conversation, rows[0][1], np.array([r[2] for r in rows], np.int64), rows[-1][3])]
        for conversation, part, symbols, initial in ends:
            found, before, _ = vectors_behind(symbols, np.arange(len(t.vectors)))
            states = np.repeat(np.arange(4)[None], len(t.vectors), axis=0)
            for symbol, after in expanded(symbols, found):
                states = t.next[after[:, None], symbol, states]
            out.append((conversation, part, initial, before.tolist(), states.ravel().tolist()))
        yield _batch(out, schema)
    return run


def joints(effects: list) -> dict:
    """By task and conversation, where only a part of it is in the task: the state and the role's initial
    before the part, the vector behind it, and whether it is the last part."""
    told = {}
    effects = sorted(effects, key=lambda e: e.part)
    for conversation, parts in groupby(effects, key=lambda e: e.conversation):
        parts = list(parts)
        if len(parts) == 1:
            continue
        behind = [0]
        for e in parts[:0:-1]:
            behind.append(e.before[behind[-1]])
        state, initial = 0, None
        for e, vector in zip(parts, behind[::-1], strict=True):
            told[e.part, conversation] = (state, initial, vector, e is parts[-1])
            state, initial = e.states[4 * vector + state], e.initial
    return told


def _repaired(told: dict, schema: pa.Schema):
    """Per turn and insertion, in order: the edit and what the repaired conversation has there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, out, size = 0, [], 0
        for conversation, rows in _runs(batches):
            rows = list(rows)
            part = rows[0][1]
            state, last, behind, ends = told.get((part, conversation), (0, None, 0, True))
            edits, final, _ = repair_edits(np.array([r[2] for r in rows], np.int64), state, behind)
            for edit, (_, _, symbol, fault, copies, turn, role, text) in zip(edits, rows, strict=True):
                initial = role[:1]
                broken = int(last is not None and last + initial not in ("su", "ua", "au")) + copies - 1
                for e in edit:
                    if e != "D":
                        state = AFTER[initial if e == "K" else "a" if state == 2 else "u"][state]
                    own = {"K": role, "D": None}.get(e, NAMES.get(state))
                    row = ("", None, None, 0, 0) if e == "I" else (None if e == "D" else text, turn, fault, copies, broken)
                    out.append((conversation, (part << 33) + at, e, own, *row, symbol // 4 if e in "KR" else 0))
                    at += 1
                last, size = initial, size + len(text)
                if size > 8 * PART_BYTES:
                    yield _batch(out, schema)
                    out, size = [], 0
            for e in closing_edits(final) if ends else "":
                state = AFTER["a" if state == 2 else "u"][state]
                out.append((conversation, (part << 33) + at, e, NAMES[state], "", None, None, 0, 0, 0))
                at += 1
        yield _batch(out, schema)
    return run


def _in_order(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns sorted over all tasks, with their fault and symbol; equal rows are one with its ``copies``."""
    said = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    digest = F.md5(F.concat_ws("\0", "role", "text"))
    number = F.struct(F.col("turn").isNotNull(), F.col("turn"))
    first, n = settled(said.select("conversation", number.alias("number"), digest.alias("digest"))
                       .groupBy("conversation", "digest").agg(F.min("number").alias("first"), F.max("number").alias("last"))
                       .filter("first != last").select(F.col("conversation").alias("of"), F.col("digest").alias("again"), "first"))
    rows = said.groupBy("conversation", "turn", "role", "text").agg(F.count("*").alias("copies")).withColumn("digest", digest)
    rows = rows.join(sized(first, n), F.col("conversation").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("again")), "left")
    fault = (F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank").when(number > F.col("first"), "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "truncated"))
    place = F.instr(F.lit(ROLES), F.substring("role", 1, 1)) - 1
    place = F.when((F.length("role") > 0) & (place >= 0), place).otherwise(3)
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", place + 4).otherwise(place)
    keys = [F.col("conversation"), F.col("turn"), F.col("role"), F.col("start"), F.col("digest")]
    return (rows.withColumn("fault", fault).withColumn("symbol", symbol).withColumn("start", F.substring("text", 1, 64))
            .repartitionByRange(*keys).sortWithinPartitions(*keys)
            .select("conversation", "turn", "role", "text", "copies", "fault", "symbol").checkpoint())


def repaired_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """One row per edit: the conversation, ``place`` (ascending in reading order), ``edit`` (K, R, D or I),
    and the ``role`` and ``text`` that the repaired conversation has there (null where a turn is deleted).

    Of the turn itself it tells the number (``turn``), the ``fault`` (blank, duplicate, truncated or null),
    how many equal rows it stands for (``copies``; all but one are duplicates, and deleted), how many role
    changes up to it are ``illegal``, and whether it stays ``cut_off`` (1)."""
    rows = _in_order(turns, conversation, turn, role, text)
    part = F.spark_partition_id().cast("long").alias("part")
    key, numbers = rows.schema["conversation"], T.ArrayType(T.LongType())
    schema = T.StructType([key]).add("part", "long").add("initial", "string").add("before", numbers).add("states", numbers)
    effects = rows.select("conversation", part, "symbol", F.substring("role", 1, 1)).mapInArrow(
        _effects(to_arrow_schema(schema)), schema).collect()
    schema = T.StructType([key]).add("place", "long").add("edit", "string").add("role", "string").add("text", "string")
    schema = schema.add(rows.schema["turn"]).add("fault", "string").add("copies", "long").add("illegal", "long").add("cut_off", "long")
    return rows.select("conversation", part, "symbol", "fault", "copies", "turn", "role", "text").mapInArrow(
        _repaired(joints(effects), to_arrow_schema(schema)), schema).withColumnRenamed("conversation", conversation)


COST = {"K": 0, "R": RE_ROLE, "D": DELETE, "I": INSERT}
COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")


def _summed(schema: pa.Schema):
    """Per conversation, or part of one in a task: its counts, the edits, and its text in pieces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conversation, rows in _runs(batches):
            counts, audit, said, size, first = Counter(), [], [], 0, None
            for _, place, edit, role, text, fault, copies, illegal, cut_off in rows:
                if size > PART_BYTES:
                    yield _batch([(conversation, first, *(counts[c] for c in COUNTS), "".join(audit), "\n".join(said))], schema)
                    counts, audit, said, size, first = Counter(), [], [], 0, None
                first = place if first is None else first
                again = max(copies - 1, 0)
                audit.append(edit + "D" * again)
                counts[fault] += 1
                counts["blank" if fault == "blank" else "duplicate"] += again
                counts["illegal"] += illegal
                counts["cost"] += COST[edit] + cut_off * CUT_OFF + DELETE * again
                if edit != "D":
                    said.append(f"{role}:{text}")
                    size += len(text)
            yield _batch([(conversation, first, *(counts[c] for c in COUNTS), "".join(audit), "\n".join(said) if said else None)], schema)
    return run


def _joined(schema: pa.Schema):
    """The parts of each conversation, which follow each other, as one row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conversation, parts in _runs(batches):
            counts, audit, digest, begun = np.zeros(len(COUNTS), np.int64), [], hashlib.sha256(), False
            for _, _, *numbers, edits, said in parts:
                counts += numbers
                audit.append(edits)
                if said is not None:
                    digest.update((("\n" if begun else "") + said).encode())
                    begun = True
            yield _batch([(conversation, *counts.tolist(), "".join(audit), digest.hexdigest())], schema)
    return run


def repair_report(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """One row per conversation: ``gaps`` (missing turn numbers), how many turns are ``blank``, ``duplicate``
    and ``truncated``, how many role changes are ``illegal``, the ``cost`` of the repair, its edits' initials
    (``audit``) and ``repaired_sha256`` of the repaired ``role:text`` lines."""
    rows = repaired_turns(turns, conversation, turn, role, text).withColumnRenamed(conversation, "conversation")
    counted = lambda schema: reduce(lambda s, c: s.add(c, "long"), COUNTS, schema).add("audit", "string")
    schema = counted(T.StructType([rows.schema["conversation"]]).add("place", "long")).add("said", "string")
    parts = (rows.select("conversation", "place", "edit", "role", "text", "fault", "copies", "illegal", "cut_off")
             .mapInArrow(_summed(to_arrow_schema(schema)), schema))
    schema = counted(T.StructType([rows.schema["conversation"]])).add("repaired_sha256", "string")
    whole = (parts.repartition("conversation").sortWithinPartitions("conversation", "place")
             .mapInArrow(_joined(to_arrow_schema(schema)), schema))
    number = F.col(turn)
    gaps = turns.groupBy(F.col(conversation).alias("of")).agg(
        F.coalesce(F.max(number) - F.min(number) + 1 - F.count_distinct(number), F.lit(0)).alias("gaps"))
    return whole.join(gaps, F.col("conversation").eqNullSafe(F.col("of"))).select(
        F.col("conversation").alias(conversation), "gaps", *COUNTS, "audit", "repaired_sha256")
