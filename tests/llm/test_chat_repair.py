"""Conversation repair against a search over all edits; all turns are made up for the tests."""

import hashlib
import random

import pytest

from citeaudit.llm import chat_repair

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
SPACES = " \t\n\x0b\x0c\r"


def cheapest(rows):
    """(cost, audit, repaired) of the best edits for rows of (fault, role, text), from the end backwards."""
    best = {"": (0, "", ()), "a": (0, "", ())}
    for state in ("u", "s"):
        role = {"u": "user", "a": "assistant"}[NEXT[state]]
        cost, audit, rest = best.get(NEXT[state]) or best["u"]
        best[state] = (cost + 5, "I" + audit, (f"{role}:", *rest))
    for fault, role, text in reversed(rows):
        now = {}
        for state in NEXT:
            cost, audit, rest = best[state]
            ways = [(cost + 2, "D" + audit, rest)]
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                cost, audit, rest = best[NEXT[state]]
                ways.append((cost + 1 + more, "R" + audit, ({"u": "user", "a": "assistant"}[NEXT[state]] + ":" + text, *rest)))
                if role[:1] == NEXT[state] or (role[:1], state) == ("s", ""):
                    cost, audit, rest = best[role[:1]]
                    ways.append((cost + more, "K" + audit, (f"{role}:{text}", *rest)))
            now[state] = min(ways)
        for _ in range(3):
            for state in NEXT:
                cost, audit, rest = now[NEXT[state]]
                added = {"u": "user:", "a": "assistant:"}[NEXT[state]]
                now[state] = min(now[state], (cost + 5, "I" + audit, (added, *rest)))
        best = now
    return best[""]


def plain_repair(turns):
    rows = sorted(((t is not None, t or 0, r if r is not None else " ", x if x is not None else " ") for t, r, x in turns))
    seen, faults = set(), []
    for _, _, role, text in rows:
        bare = text.strip(SPACES)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    cost, audit, repaired = cheapest([(f, r, x) for f, (_, _, r, x) in zip(faults, rows, strict=True)])
    initials = [r[2][:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(repaired).encode()).hexdigest())


@pytest.mark.parametrize("chunk_turns", [1, 3, 4096])
def test_repairs_match_a_full_search(spark, chunk_turns):
    rng = random.Random(6)
    texts = ["Yes.", "No?", "ok", "so ", "Fine! \n", "", " \t", None, " ", "né.", "x" * 50_000 + "."]
    roles = ["user", "assistant", "system", "tool", None, "", "User"]
    talks = {}
    for conv in range(150):
        n = rng.choice([1, 2, 5, 9, 14])
        talks[conv] = [(rng.choice([None, i, i, i, i + 3]), ["user", "assistant"][i % 2] if rng.random() < 0.7 else rng.choice(roles),
                        rng.choice(texts) if rng.random() < 0.5 else f"Turn {i}.") for i in range(n)]
    talks[None] = [(0, "user", "Hi."), (1, "user", "Hello.")]
    talks[900] = [(i, rng.choice(roles[:3]), f"{i}{rng.choice('.!?,')}") for i in range(120)]
    talks[901] = [(i, "user", f"cut off {i}") for i in range(40)] + [(50, "assistant", "Same.")] * 60 + [(60, "user", "Bye."), (61, "assistant", "Bye.")]
    df = spark.createDataFrame([(c, *t, "clash") for c, ts in talks.items() for t in ts], "conv_id long, turn long, role string, text string, chunk string")
    ids = spark.createDataFrame([(c,) for c in [*talks, *talks, 999]], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in chat_repair.repair_digests(df, ids, chunk_turns).collect()}
    assert got.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert len(got) == len(talks)
    for conv, turns in talks.items():
        assert got[conv] == plain_repair(turns), (conv, turns[:9])


def test_fixed_up_stops_where_runs_agree():
    kinds = "uauauauauauauauauauauauauauaua"
    start = chat_repair.fixed_up(kinds, chat_repair.END, None, chat_repair.END)
    assert chat_repair.fixed_up(kinds, chat_repair.END, start, (7, 0, 2, 7)) == chat_repair.fixed_up(kinds, (7, 0, 2, 7), None, (7, 0, 2, 7))


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_repair.repair_digests(empty).count() == 0


def test_whole_conversations_are_not_stitched(spark, monkeypatch):
    written = {}

    def write(df, name, materialize=chat_repair.materialize):
        written[name] = materialize(df, name)
        return written[name]

    monkeypatch.setattr(chat_repair, "materialize", write)
    turns = spark.range(48).selectExpr("least(id div 4, 10) conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text")
    pieces = [r["count"] for r in chat_repair.repair(turns, 5).groupBy("conv_id").count().collect()]
    assert len(pieces) == 11 and 1 in pieces and max(pieces) > 1
    assert written["stitched"].count() == sum(n for n in pieces if n > 1)
