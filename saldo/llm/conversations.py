"""Repairing the turn structure of conversations with the cheapest edits.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user's
and an assistant's turn. Turns may be kept, given another role, deleted or inserted. What the
rest of a conversation costs depends only on its remaining turns and on the role expected
next, so costs are worked out from the end backwards. Only every k-th of these cost vectors is
stored, k being the square root of the number of turns. Walking forward, each block's vectors
are worked out again from the next stored one, and the edits that lose nothing are read off.

A conversation is read by one task, turn after turn. Of its turns the task holds one byte
each; texts only pass through, so a very long conversation fits as well.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Positions in a conversation: at its start, after the system turn, a user's, an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
# What an added turn, or one with a new role, is at each position, and what closes it.
NEXT = (USER, USER, ASSISTANT, USER)
CLOSING = (0, 4, 2, 0)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Position after a kept turn by position and initial; other initials fit nowhere.
KEPT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
INITIALS = "sua"

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
FAULTS = ("", "blank", "duplicate", "truncated")
STEPS = "conv_id {id}, step long, edit string, turn {turn}, fault string, old_role string, role string, text string"


def _options(code: int) -> list[list[tuple[str, int, int]]]:
    """For each position, (edit, cost, next position) of what can be done with a turn."""
    initial, fault = INITIALS[code // 4 : code // 4 + 1], FAULTS[code % 4]
    options = []
    for position in range(4):
        own = [("D", DELETE, position)]
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED if fault == "truncated" else 0
            if initial in KEPT[position]:
                own.append(("K", extra, KEPT[position][initial]))
            own.append(("R", REROLE + extra, NEXT[position]))
        options.append(own)
    return options


# A turn's code is four times its initial's place in INITIALS (3: none of them) plus its fault.
OPTIONS = [_options(code) for code in range(16)]


def costs_before(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least costs from each position before a turn, given those after it."""
    own = [min(cost + after[to] for _, cost, to in options) for options in OPTIONS[code]]
    # Turns may be added first; two bring every position back to one met before.
    return tuple(min(own[p], INSERT + own[NEXT[p]], 2 * INSERT + own[NEXT[NEXT[p]]]) for p in range(4))


def tight_edits(codes: bytes) -> Iterator[tuple[str, int]]:
    """(edit, position after it) of the cheapest repair; of equally cheap ones, that whose
    initials come first in ASCII order."""
    size = max(1, math.isqrt(len(codes)))
    after, stored = CLOSING, {len(codes): CLOSING}
    for at in range(len(codes) - 1, -1, -1):
        after = costs_before(codes[at], after)
        if at % size == 0:
            stored[at] = after
    position = START
    for first in range(0, len(codes), size):
        last = min(first + size, len(codes))
        block = [stored[last]]
        for at in range(last - 1, first - 1, -1):
            block.append(costs_before(codes[at], block[-1]))
        for at in range(first, last):
            left, after = block.pop(), block[-1]
            edit = ""
            while edit in ("", "I"):
                tight = [(e, to) for e, cost, to in OPTIONS[codes[at]][position] if cost + after[to] == left[position]]
                if INSERT + left[NEXT[position]] == left[position]:
                    tight.append(("I", NEXT[position]))
                edit, position = min(tight)
                yield edit, position
    while CLOSING[position]:
        position = NEXT[position]
        yield "I", position


def _runs(batch: pa.RecordBatch) -> Iterator[list[dict]]:
    """Rows of a batch in slices that keep few texts as Python strings at a time."""
    for at in range(0, batch.num_rows, 256):
        yield batch.slice(at, 256).to_pylist()


def _repair(batches: Iterable[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Reads each conversation's codes, then its turns again with their texts."""
    codes, edits, step, conv_id, reading = bytearray(), iter(()), 0, None, False

    def rows_of(row: dict | None) -> Iterator[dict]:
        """The edits up to and including that of a turn, or all that are left."""
        nonlocal step
        for edit, position in edits:
            out = {"conv_id": conv_id, "step": step, "edit": edit}
            step += 1
            if edit != "I":
                role = {"K": row["role"], "R": ROLES.get(position), "D": None}[edit]
                yield out | {"turn": row["turn"], "fault": row["fault"], "old_role": row["role"], "role": role, "text": None if edit == "D" else row["text"]}
                return
            yield out | {"role": ROLES[position], "text": ""}

    for batch in batches:
        for rows in _runs(batch):
            done = []
            for row in rows:
                if row["code"] is not None:
                    if reading:
                        done += rows_of(None)
                        codes, reading = bytearray(), False
                    codes.append(row["code"])
                else:
                    if not reading:
                        edits, step, conv_id, reading = tight_edits(bytes(codes)), 0, row["conv_id"], True
                    done += rows_of(row)
            yield pa.RecordBatch.from_pylist(done, schema)
    yield pa.RecordBatch.from_pylist(list(rows_of(None)), schema)


def turn_fault(text: Column, copies_before: Column) -> Column:
    """The first fault of a turn: blank, duplicate or truncated; otherwise empty."""
    seen = F.rtrim(F.translate(text, "\t\n\x0b\f\r", "     "))
    return F.when(seen == "", "blank").when(copies_before > 0, "duplicate").when(~F.right(seen, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that make every conversation in `turns` (conv_id, turn, role, text) well
    formed at the least cost, in order.

    One row per edit: conv_id, step (from 0), edit (K kept, R given another role, D deleted, I
    inserted), the old row's turn, fault and role, and the new role and text. Keeping costs 0,
    a new role or an added turn 2, a deletion 3; a truncated turn that stays adds 1. Blank and
    repeated turns have to go. Rows are ordered by turn, nulls first, then by role and text; a
    null role fits nowhere and a null text is blank. Rows without a conv_id form one
    conversation. An empty table gives an empty one; other columns are ignored.
    """
    rows = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    same, order = Window.partitionBy("conv_id", "role", "text").orderBy("turn"), Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = rows.withColumn("fault", turn_fault(F.coalesce("text", F.lit("")), F.row_number().over(same) - 1)).withColumn("nth", F.row_number().over(order))
    initial = F.coalesce(*(F.when(F.startswith("role", F.lit(letter)), place) for place, letter in enumerate(INITIALS)), F.lit(len(INITIALS)))
    code = 4 * initial + F.array_position(F.array(*map(F.lit, FAULTS)), F.col("fault")) - 1
    # Every turn comes twice: as a code, and after all codes of its conversation as it is.
    nothing = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "role", "text", "fault")]
    twice = F.array(F.struct(code.cast("int").alias("code"), *nothing), F.struct(F.lit(None).cast("int").alias("code"), "turn", "role", "text", "fault"))
    twice = rows.select("conv_id", "nth", F.inline(twice)).sortWithinPartitions("conv_id", F.col("code").isNull(), "nth")
    schema = STEPS.format(id=turns.schema["conv_id"].dataType.simpleString(), turn=turns.schema["turn"].dataType.simpleString())
    return _map_stream(twice.drop("nth"), _repair, schema)


def _map_stream(rows: DataFrame, function, schema: str) -> DataFrame:
    """`function(batches, Arrow schema)` over each partition in its order."""
    out = T._parse_datatype_string(schema)
    arrow = to_arrow_schema(out)
    return rows.mapInArrow(lambda batches: function(batches, arrow), out)


def _summary(batches: Iterable[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Folds each conversation's edits, which come one after another, into one row."""
    state = None
    for batch in batches:
        for rows in _runs(batch):
            done = []
            for row in rows:
                if row["step"] == 0:
                    if state:
                        done.append(state.row())
                    state = _Totals(row["conv_id"])
                state.add(row)
            yield pa.RecordBatch.from_pylist(done, schema)
    if state:
        yield pa.RecordBatch.from_pylist([state.row()], schema)


class _Totals:
    """Running totals of one conversation's edits."""

    def __init__(self, conv_id):
        self.counts = dict.fromkeys(["blank", "duplicate", "truncated", "illegal", "cost"], 0)
        self.conv_id, self.audit, self.digest, self.lines = conv_id, bytearray(), hashlib.sha256(), 0
        self.first = self.turn = self.initial = None
        self.turns = 0

    def add(self, row: dict) -> None:
        edit = row["edit"]
        self.audit += edit.encode()
        self.counts["cost"] += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if edit != "I":
            initial = (row["old_role"] or " ")[:1]
            if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
                self.counts["illegal"] += 1
            self.initial = initial
            if row["fault"]:
                self.counts[row["fault"]] += 1
                self.counts["cost"] += TRUNCATED if row["fault"] == "truncated" and edit != "D" else 0
            if row["turn"] is not None and row["turn"] != self.turn:
                self.first = row["turn"] if self.first is None else self.first
                self.turn, self.turns = row["turn"], self.turns + 1
        if edit != "D":
            self.digest.update(("\n" if self.lines else "").encode() + f"{row['role']}:{row['text']}".encode())
            self.lines += 1

    def row(self) -> dict:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return {"conv_id": self.conv_id, "gaps": gaps, **self.counts, "audit": self.audit.decode(), "repaired_sha256": self.digest.hexdigest()}


def repair_summary(turns: DataFrame) -> DataFrame:
    """One row per conversation in `turns`: missing turn numbers, turns by fault, neighbours
    whose roles may not follow each other, the repair's cost, the initials of its edits, and
    the SHA-256 of the repaired `role:text` lines. Odd rows count as in `repair_conversations`."""
    counts = ", ".join(f"{c} long" for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    conv_id = turns.schema["conv_id"].dataType.simpleString()
    return _map_stream(repair_conversations(turns), _summary, f"conv_id {conv_id}, {counts}, audit string, repaired_sha256 string")
