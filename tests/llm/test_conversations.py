"""Repairs of conversations against a search of all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from saldo.llm.conversations import FAULTS, INITIALS, repair_conversations, repair_summary, tight_edits

SCHEMA = "conv_id long, turn long, role string, text string, step int, code string"


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Least cost and edits of (initial, fault) turns, by a shortest-path search over all edits."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, last = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, audit
        expected = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, audit + "I", at, expected))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, last))
            if fault not in ("blank", "duplicate"):
                cost += fault == "truncated"
                heapq.heappush(heap, (cost + 2, audit + "R", at + 1, expected))
                if initial == expected or (initial == "s" and last == ""):
                    heapq.heappush(heap, (cost, audit + "K", at + 1, initial))


def test_edits_equal_a_search_of_all_edits():
    rng = random.Random(5)
    for size in [*range(12)] * 40 + [200, 1000]:
        turns = [(rng.choice("suaaux"), rng.choice(FAULTS[:1] * 4 + FAULTS[1:])) for _ in range(size)]
        codes = bytes(4 * (INITIALS + "x").index(i) + FAULTS.index(f) for i, f in turns)
        assert "".join(e for e, _ in tight_edits(codes)) == cheapest(turns)[1]


def test_repairs_by_hand(spark):
    rows = [
        (1, 0, "user", "Hello?", 1, "x"), (1, 1, "assistant", "Hello.", 1, "x"),
        (2, 0, "system", "Be kind.", 1, "x"), (2, 1, "user", "One two", 1, "x"), (2, 3, "user", "One two", 1, "x"), (2, 4, "assistant", " \n", 1, "x"),
        (3, None, None, None, None, None), (4, 0, "assistant", "Yes.", 1, None), (4, 0, "user", "Is it?", 1, None), (None, 7, "user", "Nobody.", 1, None),
    ]
    found = {r.conv_id: r for r in repair_summary(spark.createDataFrame(rows, SCHEMA)).collect()}

    def digest(*lines: str) -> str:
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert tuple(found[1])[1:] == (0, 0, 0, 0, 0, 0, "KK", digest("user:Hello?", "assistant:Hello."))
    # Adding the answer before the deletions costs the same but sorts after it.
    assert tuple(found[2])[1:] == (1, 1, 1, 1, 1, 9, "KKDDI", digest("system:Be kind.", "user:One two", "assistant:"))
    assert tuple(found[3])[1:] == (0, 1, 0, 0, 0, 3, "D", digest())
    # Of two rows of one turn the role that sorts first comes first.
    assert tuple(found[4])[1:] == (0, 0, 0, 0, 0, 4, "IKKI", digest("user:", "assistant:Yes.", "user:Is it?", "assistant:"))
    assert tuple(found[None])[1:] == (0, 0, 0, 0, 0, 2, "KI", digest("user:Nobody.", "assistant:"))
    steps = sorted(repair_conversations(spark.createDataFrame(rows, SCHEMA)).where("conv_id = 2").collect(), key=lambda r: r.step)
    assert [(r.edit, r.turn, r.fault, r.role) for r in steps] == [("K", 0, "", "system"), ("K", 1, "truncated", "user"), ("D", 3, "duplicate", None), ("D", 4, "blank", None), ("I", None, None, "assistant")]


@pytest.mark.parametrize("turns", [0, 30_000])
def test_empty_tables_and_very_long_conversations(spark, turns):
    docs = spark.range(turns).selectExpr("1L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Turn ', id, '.') as text")
    found = repair_summary(docs).collect()
    assert [(r.cost, r.audit) for r in found] == [(0, "K" * turns)] * bool(turns)
