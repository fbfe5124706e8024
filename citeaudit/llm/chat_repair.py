"""Repair the turn structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn and then pairs of a user
and an assistant turn.  Blank turns and repeats of earlier ones must go.  What
happens to the others is the cheapest way through a trellis of four states (nothing
yet, after a system, user or assistant turn), found by the Viterbi recurrence from
the end backwards.

A conversation may be too long for one task, so it is cut into chunks that are
computed in parallel.  A chunk doesn't know the costs behind its end: it starts from
speculative ones.  Fix-up passes hand each chunk the costs that its successor has
found and run it again, beside the earlier run, until both differ only by a constant;
from there on the earlier result holds.  Once no chunk gets new costs they are
stitched together, and the edits are read off from the front.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeaudit.runtime import materialize

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
CHUNK_TURNS, CHUNK_CHARS = 4096, 4 << 20
SPACES = " \t\n\x0b\x0c\r"
START, SYSTEM, USER, ASSISTANT = range(4)
ADDED = (USER, USER, ASSISTANT, USER)  # the state after a user or assistant turn that fits behind each state
END = (0, 2 * INSERT, INSERT, 0)  # costs from each state on when no turn is left
LEGAL = ["su", "ua", "au"]


def _kept(state: int, kind: str) -> int | None:
    """The state after keeping a turn of this kind, if it fits."""
    if kind.lower() == "s":
        return SYSTEM if state == START else None
    return ADDED[state] if kind.lower() == "xxua"[ADDED[state]] else None


def _costs(behind: tuple[int, ...], kind: str) -> list[int]:
    """Costs from each state on, before a turn of `kind` with the costs `behind` it."""
    more = TRUNCATED if kind.isupper() else 0
    one = []
    for state in range(4):
        ways = [DELETE + behind[state], REROLE + more + behind[ADDED[state]]]
        if _kept(state, kind) is not None:
            ways.append(more + behind[_kept(state, kind)])
        one.append(min(ways))
    return [min(one[s], INSERT + one[ADDED[s]], 2 * INSERT + one[ADDED[ADDED[s]]]) for s in range(4)]


@lru_cache(maxsize=None)
def before(behind: tuple[int, ...], kind: str) -> tuple[int, ...]:
    """`_costs` less their smallest, so that vectors that differ only by a constant are equal."""
    costs = _costs(behind, kind)
    return tuple(c - min(costs) for c in costs)


def fixed_up(kinds: str, old_end: tuple[int, ...], old_start: tuple[int, ...] | None, end: tuple[int, ...]) -> tuple[int, ...]:
    """Costs at the start of a chunk with the costs `end` behind it, given those of an earlier run from `old_end`."""
    old, new = old_end, end
    for kind in reversed(kinds):
        if old_start is not None and old == new:
            return old_start
        old, new = before(old, kind), before(new, kind)
    return new


def trace(kinds: str, end: tuple[int, ...], state: int, last: bool) -> tuple[list[str], int]:
    """Edits of each turn of a chunk entered in `state`, and the state behind it; of equal costs the first in ASCII order.

    A turn's edits are insertions before it and one of its own.  The `last` chunk has one
    more entry, the insertions at the end.
    """
    vectors = [end]
    for kind in reversed(kinds):
        vectors.append(before(vectors[-1], kind))
    vectors.pop()
    edits = []
    for kind in kinds:
        behind, more, own = vectors.pop(), TRUNCATED if kind.isupper() else 0, ""
        costs = _costs(behind, kind)
        while True:
            if DELETE + behind[state] == costs[state]:
                own += "D"
                break
            if INSERT + costs[ADDED[state]] == costs[state]:
                own, state = own + "I", ADDED[state]
                continue
            kept = _kept(state, kind)
            if kept is not None and more + behind[kept] == costs[state]:
                own, state = own + "K", kept
            else:
                own, state = own + "R", ADDED[state]
            break
        edits.append(own)
    if last:
        edits.append("I" * (END[state] // INSERT))
        state = START if state == START else ASSISTANT
    return edits, state


def _marked(turns: DataFrame) -> DataFrame:
    """Equal turns as one row: their number n, kind (null for blank ones) and whether the first with this role and text is among them."""
    said = turns.select(F.col("conv_id").cast("string").alias("conv_id"), "turn",
                        *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))).withColumn("digest", F.sha2("text", 256))
    # Found without a window, which would gather all repeats of a text in one task.
    first = said.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn")).alias("least")).select(
        "conv_id", "least.turn", "role", F.lit(None).cast("string").alias("text"), "digest", F.lit(0).alias("n"), F.lit(True).alias("first"))
    rows = said.withColumns({"n": F.lit(1), "first": F.lit(False)}).unionByName(first).groupBy("conv_id", "turn", "role", "digest").agg(
        F.max("text").alias("text"), F.sum("n").alias("n"), F.max("first").alias("first"))
    ending = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    initial = F.left("role", F.lit(1))
    kind = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return rows.select("conv_id", "turn", "role", "text", "n", "first", initial.alias("initial"),
                       F.when(ending != "", F.when(ending.isin(".", "!", "?"), kind).otherwise(F.upper(kind))).alias("kind"))


class _Chunk:
    """Turns to decide about, and how many must go before the first and after each."""

    def __init__(self, conv_id: str | None, number: int, opening: str):
        self.conv_id, self.number, self.opening, self.closing = conv_id, number, opening, None
        self.kinds, self.turns, self.gone, self.chars = [], [], [0], 0
        self.blank = self.duplicate = self.truncated = self.illegal = 0

    def add(self, role: str, text: str, n: int, first: bool, initial: str, kind: str | None) -> None:
        self.illegal += (self.closing is not None and self.closing + initial not in LEGAL) + n - 1
        self.closing = initial
        if kind is None:
            self.blank += n
        else:
            self.duplicate += n - first
        if kind is None or not first:
            self.gone[-1] += n
            return
        self.truncated += kind.isupper()
        self.kinds.append(kind)
        self.turns.append({"role": role, "text": text})
        self.gone.append(n - 1)
        self.chars += len(text)

    def row(self) -> tuple:
        return (self.conv_id, self.number, "".join(self.kinds), self.turns, self.gone, self.blank, self.duplicate, self.truncated,
                self.illegal, self.opening, self.closing)


CHUNK = {"conv_id": "string", "chunk": "long", "kinds": "string", "turns": "array<struct<role:string,text:string>>", "gone": "array<long>",
         "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long", "opening": "string", "closing": "string"}


def _chunks(turns: DataFrame, chunk_turns: int) -> DataFrame:
    """The conversations as numbered chunks, their turns in the order of turn (null first), role and text."""
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, chunk, done, chars = TaskContext.get().partitionId() << 40, None, [], 0
        for frame in frames:
            for conv_id, *turn in frame[["conv_id", "role", "text", "n", "first", "initial", "kind"]].itertuples(index=False):
                if chunk is None or chunk.conv_id != conv_id or len(chunk.kinds) >= chunk_turns or chunk.chars >= CHUNK_CHARS:
                    if chunk:
                        done.append(chunk.row())
                        chars += chunk.chars
                    if chars >= CHUNK_CHARS:
                        yield pd.DataFrame(done, columns=list(CHUNK))
                        done, chars = [], 0
                    number, chunk = number + 1, _Chunk(conv_id, number, turn[4])
                chunk.add(*turn)
        yield pd.DataFrame(done + ([chunk.row()] if chunk else []), columns=list(CHUNK))

    start = F.left("text", F.lit(32))  # whole texts would be too long for the sample that finds the ranges
    return _marked(turns).repartitionByRange("conv_id", "turn", "role", start).sortWithinPartitions("conv_id", "turn", "role", "text").mapInPandas(
        cut, ", ".join(f"{c} {t}" for c, t in CHUNK.items()))


def _behind(column: str, default: Column) -> Column:
    """`column` of the next chunk of the conversation."""
    return F.coalesce(F.lead(column).over(Window.partitionBy("conv_id").orderBy("chunk")), default)


def _stitched_costs(chunks: DataFrame) -> DataFrame:
    """conv_id, chunk, kinds, `end`, the costs behind each chunk (up to a constant), and `whole`: whether it is all of its conversation."""
    last = F.array(*map(F.lit, END))

    @F.pandas_udf("array<int>")
    def run(kinds: pd.Series, old_end: pd.Series, old_start: pd.Series, end: pd.Series) -> pd.Series:
        vector = lambda v: None if v is None else tuple(map(int, v))
        return pd.Series([fixed_up(k, vector(a), vector(b), vector(c)) for k, a, b, c in zip(kinds, old_end, old_start, end, strict=True)], dtype=object)

    runs = chunks.select("conv_id", "chunk", "kinds", last.alias("end"), run("kinds", last, F.lit(None).cast("array<int>"), last).alias("start"))
    whole = F.count("*").over(Window.partitionBy("conv_id")) == 1
    while True:
        runs = materialize(runs.withColumns({"found": _behind("start", last), "whole": whole}), "costs")
        if runs.where("found != end").isEmpty():
            return runs.select("conv_id", "chunk", "kinds", "end", "whole")
        again = runs.where("found != end").select("conv_id", "chunk", "kinds", F.col("found").alias("end"), run("kinds", "end", "start", "found").alias("start"))
        runs = runs.where("found = end").select("conv_id", "chunk", "kinds", "end", "start").unionByName(again)


def repair(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """Conversations of `turns` (conv_id, turn, role, text) with a sound structure, in pieces.

    Turns are taken in the order of turn (null first), role and text; null roles and texts count as one
    space, a null conv_id as a conversation of its own.  Other columns are ignored.  A turn is
    kept (K), gets the role user or assistant (R) or is deleted (D); empty turns are inserted (I).

    One row for each piece: conv_id (as string), chunk (ascending), audit (the letters in order), cost, repaired
    (role, text), and the faults found: blank, duplicate (role and text seen earlier), truncated
    (no final punctuation), and illegal (neighbouring roles that don't follow each other).
    """
    chunks = materialize(_chunks(turns, chunk_turns), "chunks")
    costs = _stitched_costs(chunks)

    @F.pandas_udf("array<int>")
    def exits(kinds: pd.Series, end: pd.Series) -> pd.Series:
        return pd.Series([[trace(k, tuple(map(int, e)), state, False)[1] for state in range(4)] for k, e in zip(kinds, end, strict=True)], dtype=object)

    # Only chunks with neighbours are stitched.  For each, of thousands of turns, a few numbers come together here.
    led = costs.where("not whole").groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("chunk", "end", exits("kinds", "end").alias("exits")))).alias("all"))
    entered = F.aggregate("all", F.array(F.lit(START)), lambda states, c: F.concat(states, F.array(F.get(c["exits"], F.element_at(states, -1)))))
    entered = led.select(F.posexplode(F.arrays_zip("all", entered.alias("state"))).alias("at", "c"), F.size("all").alias("n")).where("at < n").select(
        "c.all.chunk", "c.all.end", "c.state", (F.col("at") == F.col("n") - 1).alias("last"))
    seam = F.lag("closing").over(Window.partitionBy("conv_id").orderBy("chunk"))
    seams = chunks.select("chunk", (~F.concat(seam, "opening").isin(LEGAL)).cast("long").alias("seam"))

    @F.pandas_udf("audit string, cost long, repaired array<struct<role:string,text:string>>")
    def edited(kinds: pd.Series, turns: pd.Series, gone: pd.Series, end: pd.Series, state: pd.Series, last: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_edited(k, t, g, tuple(map(int, e)), int(s), bool(z)) for k, t, g, e, s, z in zip(
            kinds, turns, gone, end, state, last, strict=True)], columns=["audit", "cost", "repaired"])

    # Written, as the planner then knows its size: few conversations have several chunks, and a small table spares a shuffle of all turns.
    stitched = materialize(entered.join(seams, "chunk"), "stitched")
    return chunks.join(stitched, "chunk", "left").select(
        "conv_id", "chunk", edited("kinds", "turns", "gone", F.coalesce("end", F.array(*map(F.lit, END))), F.coalesce("state", F.lit(START)), F.coalesce(
            "last", F.lit(True))).alias("e"), "blank", "duplicate", "truncated",
        (F.col("illegal") + F.coalesce("seam", F.lit(0))).alias("illegal")).select("conv_id", "chunk", "e.*", "blank", "duplicate", "truncated", "illegal")


def _edited(kinds: str, turns: list[dict], gone: list[int], end: tuple[int, ...], state: int, last: bool) -> tuple[str, int, list[dict]]:
    """Audit, cost and repaired turns of a chunk."""
    edits, _ = trace(kinds, end, state, last)
    audit, cost, repaired = ["D" * gone[0]], 0, []
    for i, own in enumerate(edits):
        for edit in own:
            if edit == "D":
                continue
            if edit == "K":
                state, turn = _kept(state, kinds[i]), turns[i]
            else:
                state = ADDED[state]
                turn = {"role": "user" if state == USER else "assistant", "text": turns[i]["text"] if edit == "R" else ""}
            cost += {"K": 0, "R": REROLE, "I": INSERT}[edit] + (TRUNCATED if edit != "I" and kinds[i].isupper() else 0)
            repaired.append(turn)
        audit.append(own + "D" * (gone[i + 1] if i < len(kinds) else 0))
    audit = "".join(audit)
    return audit, cost + DELETE * audit.count("D"), repaired


def repair_digests(turns: DataFrame, conversations: DataFrame | None = None, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """One row for each conversation of `turns`: gaps in its numbering, faults, cost, audit and a digest of the repaired turns.

    `conversations` (conv_id) names conversations to report even if they have no turns.
    """
    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv_id, hashed, audit, total = None, None, [], None
        for frame in frames:
            done = []
            for row in frame.itertuples(index=False):
                if total is None or row.conv_id != conv_id:
                    if total is not None:
                        done.append((conv_id, *total, "".join(audit), hashed.hexdigest()))
                    conv_id, hashed, audit, total, joint = row.conv_id, hashlib.sha256(), [], [0] * 5, b""
                for turn in row.repaired:
                    hashed.update(joint + f"{turn['role']}:{turn['text']}".encode("utf-8", "surrogatepass"))
                    joint = b"\n"
                audit.append(row.audit)
                total = [a + int(b) for a, b in zip(total, (row.blank, row.duplicate, row.truncated, row.illegal, row.cost), strict=True)]
            yield pd.DataFrame(done, columns=columns)
        if total is not None:
            yield pd.DataFrame([(conv_id, *total, "".join(audit), hashed.hexdigest())], columns=columns)

    columns = ["key", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    digests = repair(turns, chunk_turns).repartition("conv_id").sortWithinPartitions("conv_id", "chunk").mapInPandas(
        digest, "key string, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    numbered = turns.groupBy("conv_id").agg(gaps)
    if conversations is not None:
        ids = conversations.select("conv_id").distinct()
        numbered = ids.join(numbered.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id")
    out = numbered.join(digests, F.col("conv_id").cast("string").eqNullSafe(F.col("key")), "left")
    return out.select("conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", *columns[1:6])),
                      F.coalesce("audit", F.lit("")).alias("audit"),
                      F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
