"""Conversation repair against a search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from tarmac.llm import turns as tn

SCHEMA = "conv_id long, turn long, role string, text string, chunk string"


def cheapest(turns):
    """Faults, cost, edits and repaired lines of one conversation, by a search in order of (cost, edits)."""
    seen, faults = set(), []
    for role, text in turns:
        shown = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("b" if not shown else "d" if (role, text) in seen else "-" if shown[-1] in ".!?" else "t")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, roles, lines = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch(r"(s?(ua)+)?", roles):
            return "".join(faults), cost, edits, lines
        if (i, roles[-1:]) in done or not re.fullmatch(r"(s?(ua)*u?)?", roles):
            continue
        done.add((i, roles[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 5, edits + "I", i, roles + role[0], (*lines, role + ":")))
        if i < len(turns):
            heapq.heappush(heap, (cost + 2, edits + "D", i + 1, roles, lines))
            if faults[i] not in "bd":
                own, text = turns[i]
                more = 5 if faults[i] == "t" else 0
                heapq.heappush(heap, (cost + more, edits + "K", i + 1, roles + (own[:1] or "-"), (*lines, f"{own}:{text}")))
                for role in ("user", "assistant"):
                    heapq.heappush(heap, (cost + more + 1, edits + "R", i + 1, roles + role[0], (*lines, f"{role}:{text}")))


def invented(seed):
    """Made-up chat turns with all kinds of faults; one conversation has most of them."""
    draw = random.Random(seed)
    rows = []
    for _ in range(260):
        conv = draw.choice([1, 1, 1, 2, 3, 4, None])
        text = draw.choice(["Yes.", "Why?", "So it", "", " \n", None, "Well!", f"Turn {len(rows)}.", f"Turn {len(rows)}.", f"Turn {len(rows)}."])
        rows.append((conv, draw.choice([None, *range(90)]), draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), text, "x"))
    return [*rows, (9, 0, "user", "long " * 50_000, None), (10, 0, "user", None, None)]


@pytest.mark.parametrize("bits", [1, 3, 12])
def test_cheapest_edits(spark, monkeypatch, bits):
    monkeypatch.setattr(tn, "CHUNK_BITS", bits)
    rows = invented(bits)
    repaired, report = tn.repair(spark.createDataFrame(rows, SCHEMA).repartition(3))
    hashes = {r.conv_id: r.sha256 for r in tn.conversation_hashes(repaired).collect()}
    reports = {r.conv_id: r for r in report.collect()}
    assert set(reports) == {r[0] for r in rows}
    for conv, got in reports.items():
        own = sorted(((t is not None, t or 0, role or "", text or "") for c, t, role, text, _ in rows if c == conv))
        faults, cost, edits, lines = cheapest([r[2:] for r in own])
        assert (got.cost, got.audit) == (cost, edits)
        assert (got.blank, got.duplicate, got.truncated) == tuple(map(faults.count, "bdt"))
        numbers = {r[1] for r in own if r[0]}
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        pairs = [a[2][:1] + b[2][:1] for a, b in zip(own, own[1:])]
        assert got.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        assert hashes.get(conv) == (hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)


def test_no_turns(spark):
    repaired, report = tn.repair(spark.createDataFrame([], SCHEMA))
    assert repaired.collect() == report.collect() == tn.conversation_hashes(repaired).collect() == []
