"""Repair of conversations at the least cost.

A sound conversation has an optional system turn and then pairs of a user's turn
and an assistant's.  Each turn can be kept, given another role or deleted, and
empty turns can be inserted.  The cheapest edits are a shortest path, found from
the end backwards (Viterbi): for every place in the conversation, what the rest
costs depending on the turn that was written last.

Conversations of any length are cut into chunks that run in parallel.  Every chunk
starts from the costs at the end of a conversation, which only the last chunk
has.  Then each looks at what its right neighbour arrived at, and runs again if
that differs from what it started with by more than a constant.  After a few turns
of a conversation the start no longer matters, so few chunks run twice.  The edits
are then traced forwards along these costs, in the same manner.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import saved

#: Chunks are runs of 2 to this power neighbouring turns, less where a conversation begins or ends.
CHUNK_BITS = 12
RETYPE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

# What was written last: nothing, a system turn, a user's or an assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = (USER, USER, ASSISTANT, USER)
_FITS = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
_NEVER = 1 << 40
Costs = tuple[int, int, int, int]


def _with_inserts(costs: Costs) -> Costs:
    """The costs if turns may be inserted first; after two, the last role repeats."""
    return tuple(min(costs[q], INSERT + costs[_NEXT[q]], 2 * INSERT + costs[_NEXT[_NEXT[q]]]) for q in range(4))


END = _with_inserts((0, _NEVER, _NEVER, 0))


def _costs(turn: str, fault: str, rest: Costs) -> tuple[dict[str, tuple[int, int]], ...]:
    """For each state the edits of a turn: letter to (cost with all that follows, next state)."""
    more = TRUNCATED if fault == "t" else 0
    edits = []
    for q in range(4):
        found = {"D": (DELETE + rest[q], q)}
        if fault not in "bd":
            if q in _FITS.get(turn, {}):
                to = _FITS[turn][q]
                found["K"] = (more + rest[to], to)
            found["R"] = (more + RETYPE + rest[_NEXT[q]], _NEXT[q])
        edits.append(found)
    return tuple(edits)


@cache
def _step(turn: str, fault: str, rest: Costs) -> tuple[Costs, int, tuple[tuple[str, str, int], ...]]:
    """Costs before a turn (less their first), that first one, and the least edits from each state.

    Edits are (letters, turns to write, next state).  Of equally cheap ones the first
    in the order of letters counts.  A written turn is ``k`` (kept), ``u`` or ``a`` (given
    that role), or ``U`` or ``A`` (inserted).
    """
    edits = _costs(turn, fault, rest)
    costs = _with_inserts(tuple(min(cost for cost, _ in found.values()) for found in edits))
    moves = []
    for q in range(4):
        letters = written = ""
        while edits[q]["D"][0] != costs[q] and costs[q] == INSERT + costs[_NEXT[q]]:
            q = _NEXT[q]
            letters, written = letters + "I", written + "..UA"[q]
        letter = next(x for x in "DKR" if x in edits[q] and edits[q][x][0] == costs[q])
        to = edits[q][letter][1]
        moves.append((letters + letter, written + {"D": "", "K": "k", "R": "..ua"[to]}[letter], to))
    return tuple(c - costs[0] for c in costs), costs[0], tuple(moves)


def _backwards(roles: str, faults: str, rest: Costs) -> tuple[Costs, int, list]:
    """Run over a chunk from its right end: the costs at its left, what was taken off them, the moves of each turn."""
    total, moves = 0, []
    for turn, fault in zip(reversed(roles), reversed(faults)):
        rest, cost, move = _step(turn, fault, rest)
        total += cost
        moves.append(move)
    moves.reverse()
    return rest, total, moves


def _forwards(moves: list, state: int) -> tuple[int, list[str], list[str]]:
    letters, written = [], []
    for move in moves:
        edit, turns, state = move[state]
        letters.append(edit)
        written.append(turns)
    return state, letters, written


def _read(costs: str) -> Costs:
    return tuple(map(int, costs.split()))


def _write(costs: Costs) -> str:
    return " ".join(map(str, costs))


def _costs_before(roles: pd.Series, faults: pd.Series, given: pd.Series) -> pd.DataFrame:
    runs = [_backwards(r, f, _read(g))[:2] for r, f, g in zip(roles, faults, given)]
    return pd.DataFrame([(_write(costs), total) for costs, total in runs], columns=["out", "cost"])


def _state_after(roles: pd.Series, faults: pd.Series, rest: pd.Series, given: pd.Series) -> pd.Series:
    return pd.Series([str(_forwards(_backwards(r, f, _read(c))[2], int(g))[0]) for r, f, c, g in zip(roles, faults, rest, given)], dtype=object)


def _edits(roles: pd.Series, faults: pd.Series, rest: pd.Series, given: pd.Series, last: pd.Series) -> pd.DataFrame:
    rows = []
    for r, f, c, g, end in zip(roles, faults, rest, given, last):
        state, letters, written = _forwards(_backwards(r, f, _read(c))[2], int(g))
        while end and END[state]:
            state = _NEXT[state]
            letters.append("I")
            written[-1] += "..UA"[state]
        rows.append(("".join(letters), written))
    return pd.DataFrame(rows, columns=["audit", "written"])


def _settled(chunks: DataFrame, run: Callable[[DataFrame], DataFrame], edge: str, order: Column) -> DataFrame:
    """Run every chunk as if it had no neighbour, and again while its neighbour hands it something else.

    ``run`` turns chunks with a column ``given`` into (conv, chunk, given, out, ...).
    The neighbour is the chunk before in ``order``; one without has ``edge``.
    """
    handed = F.lag("out", 1, edge).over(Window.partitionBy("conv").orderBy(order))
    done = saved(run(chunks.withColumn("given", F.lit(edge))), "chunks")
    while True:
        now = done.withColumn("handed", handed)
        due = now.where("handed <> given").select("conv", "chunk", F.col("handed").alias("given"))
        if due.isEmpty():
            return done
        done = saved(now.where("handed = given").drop("handed").unionByName(run(chunks.join(due, ["conv", "chunk"]))), "chunks")


def _ordered(turns: DataFrame, conv: str, turn: str) -> DataFrame:
    """The turns in order, numbered in ``at``, with the first letter of their role and their fault."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    end = F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*$", 1)
    rows = turns.select(F.struct(F.col(conv).alias("id")).alias("conv"), F.col(turn).alias("turn"), role.alias("role"), text.alias("text"))
    order = ["conv", "turn", "role"]
    rows = rows.repartitionByRange(*order, F.substring("text", 1, 32)).sortWithinPartitions(*order, "text")
    first = F.substring("role", 1, 1)
    return saved(rows.select("*", F.monotonically_increasing_id().alias("at"), F.when(first.isin("s", "u", "a"), first).otherwise("-").alias("initial"),
                             F.when(end == "", "b").when(end.isin(".", "!", "?"), "-").otherwise("t").alias("fault"),
                             F.sha2(F.concat("role", F.lit("\0"), "text"), 256).alias("content")), "turns")


def _marked(rows: DataFrame) -> DataFrame:
    """The turns without their texts; those that repeat an earlier one have the fault ``d``."""
    narrow = rows.where("fault <> 'b'").groupBy("conv", "content").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    again = narrow.where("n > 1").select("conv", "content", "first")
    repeats = F.when((F.col("fault") != "b") & (F.col("at") > F.col("first")), "d").otherwise(F.col("fault"))
    return rows.select("conv", "turn", "at", "initial", "fault", "content").join(again, ["conv", "content"], "left").select(
        "conv", "turn", "at", "initial", repeats.alias("fault"), F.shiftright("at", CHUNK_BITS).alias("chunk"))


def _chunks(marked: DataFrame) -> DataFrame:
    """One row per chunk: roles and faults as strings, the role before it, and whether it is the last."""
    turns = F.array_sort(F.collect_list(F.struct("at", "initial", "fault")))
    conv = Window.partitionBy("conv").orderBy("chunk")
    ends = F.lag(F.substring("roles", -1, 1), 1, "").over(conv), F.lead("chunk").over(conv).isNull()
    return (marked.groupBy("conv", "chunk").agg(turns.alias("t"))
            .select("conv", "chunk", F.col("t")[0]["at"].alias("from"), F.array_join("t.initial", "").alias("roles"), F.array_join("t.fault", "").alias("faults"))
            .withColumns({"before": ends[0], "last": ends[1]}))


def repair(turns: DataFrame, conv: str = "conv_id", turn: str = "turn") -> tuple[DataFrame, DataFrame]:
    """Repair the conversations in ``turns`` (``conv``, ``turn``, role, text).

    Returns the repaired turns (``conv``, at, place, role, text), in order of ``at`` and
    ``place``, and one report per conversation: (``conv``, gaps, blank, duplicate,
    truncated, illegal, cost, audit).

    Turns are in order of ``turn``, missing ones first, then of role and text.  Each
    has one fault at most: blank, the same role and text as an earlier turn, or no
    end of a sentence.  ``gaps`` counts the numbers missing between the first and the
    last turn, ``illegal`` the neighbours whose roles do not follow each other.
    ``audit`` has a letter per edit: D(elete), I(nsert), K(eep), R (other role).  A
    conversation whose turns are all deleted has a report only.  A null text is a
    blank turn, and rows with a null ``conv`` are one conversation.
    """
    rows = _ordered(turns, conv, turn)
    marked = saved(_marked(rows), "marked")
    chunks = saved(_chunks(marked), "strings")

    def before(c: DataFrame) -> DataFrame:
        return c.withColumn("run", F.pandas_udf(_costs_before, "out string, cost long")("roles", "faults", "given")).select("conv", "chunk", "given", "run.*")

    def after(c: DataFrame) -> DataFrame:
        return c.select("conv", "chunk", "given", F.pandas_udf(_state_after, "string")("roles", "faults", "rest", "given").alias("out"))

    costs = _settled(chunks, before, _write(END), F.col("chunk").desc())
    known = saved(chunks.join(costs.select("conv", "chunk", F.col("given").alias("rest"), "cost"), ["conv", "chunk"]), "costs")
    states = _settled(known, after, str(NOTHING), F.col("chunk").asc())
    traced = saved(known.join(states.select("conv", "chunk", F.col("given").alias("state")), ["conv", "chunk"])
                   .withColumn("edits", F.pandas_udf(_edits, "audit string, written array<string>")("roles", "faults", "rest", "state", "last")), "edits")

    follows = F.concat("before", "roles")
    illegal = F.length(follows) - 1 - F.regexp_count(follows, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    edits = traced.groupBy("conv").agg(F.sum(illegal).cast("long").alias("illegal"), F.sum("cost").alias("cost"),
                                       F.array_join(F.array_sort(F.collect_list(F.struct("chunk", "edits.audit")))["audit"], "").alias("audit"))
    faults = marked.groupBy("conv").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
                                        *(F.count_if(F.col("fault") == f[0]).alias(f) for f in ("blank", "duplicate", "truncated")))
    report = faults.join(edits, "conv").select(F.col("conv.id").alias(conv), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    written = traced.select("from", F.posexplode("edits.written").alias("nth", "written")).select((F.col("from") + F.col("nth")).alias("at"), "written")
    turn_by_turn = rows.join(written.where("written <> ''"), "at").select("conv", "at", "role", "text", F.posexplode(F.split("written", "")).alias("place", "how"))
    role = F.when(F.lower("how") == "u", "user").when(F.lower("how") == "a", "assistant").otherwise(F.col("role"))
    repaired = turn_by_turn.where("how <> ''").select(F.col("conv.id").alias(conv), "at", "place", role.alias("role"),
                                                      F.when(F.col("how").isin("U", "A"), "").otherwise(F.col("text")).alias("text"))
    return repaired, report


def conversation_hashes(repaired: DataFrame, conv: str = "conv_id") -> DataFrame:
    """SHA-256 of each repaired conversation, its turns written as ``role:text`` on lines: (``conv``, sha256).

    Turns stream through the hash in order, so a conversation need not fit in memory.
    """
    lines = repaired.select(F.struct(F.col(conv).alias("id")).alias("conv"), "at", "place", F.concat_ws(":", "role", "text").alias("line"))
    ordered = lines.repartition("conv").sortWithinPartitions("conv", "at", "place").select(F.col("conv.id").alias(conv), "line")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            ids, hashes = [], []
            for id, line in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                if running is None or id != current:
                    if running is not None:
                        ids.append(current)
                        hashes.append(running.hexdigest())
                    current, running = id, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(line.encode())
            yield pa.record_batch([pa.array(ids, batch[0].type), pa.array(hashes, pa.string())], [conv, "sha256"])
            kind = batch[0].type
        if running is not None:
            yield pa.record_batch([pa.array([current], kind), pa.array([running.hexdigest()], pa.string())], [conv, "sha256"])

    return ordered.mapInArrow(hashed, f"`{conv}` {dict(ordered.dtypes)[conv]}, sha256 string")
