"""Conversation repair against a search over all edits.  All turns are made up for the tests."""

import hashlib
import heapq
import random
from collections import Counter, defaultdict

import pytest

from tripcast.llm.conversation_repair import marked_turns, repair_plans, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, position int, audit string"  # the last two only clash
NAMES = {"u": "user", "a": "assistant"}
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """Cost, edits and turns of the best repair: the first end that a search by cost, then edits, reaches."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, at, state, out = heapq.heappop(heap)
        if at == len(turns) and state in ("", "a"):
            return cost, edits, out
        if (at, state) in done:
            continue
        done.add((at, state))
        answer = [r for r in "ua" if r in NEXT[state]]
        for r in answer:
            heapq.heappush(heap, (cost + 2, edits + "I", at, r, (*out, (NAMES[r], ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, state, out))
            if fault not in ("blank", "duplicate"):
                worse = cost + (fault == "truncated")
                if role[:1] and role[:1] in NEXT[state]:
                    heapq.heappush(heap, (worse, edits + "K", at + 1, role[0], (*out, (role, text))))
                for r in answer:
                    heapq.heappush(heap, (worse + 2, edits + "R", at + 1, r, (*out, (NAMES[r], text))))


def searched(rows):
    conversations, out = defaultdict(list), {}
    for conv, turn, role, text, *_ in rows:
        conversations[conv].append((turn, role or "", text or ""))
    for conv, turns in conversations.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
        seen, marked = set(), []
        for _, role, text in turns:
            shown = text.strip(" \t\n\v\f\r")
            fault = "blank" if not shown else "duplicate" if (role, text) in seen else "" if shown[-1] in ".!?" else "truncated"
            seen.add((role, text))
            marked.append((role, text, fault))
        numbers = {t[0] for t in turns} - {None}
        faults = Counter(m[2] for m in marked)
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
        cost, edits, kept = cheapest(marked)
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
        out[conv] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults["blank"], faults["duplicate"],
                     faults["truncated"], illegal, cost, edits, digest), kept
    return out


def conversations(seed):
    rng = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    said = ["Yes.", "Yes.", "No!", "Where to?\n", "cut off", "cut off ", "", " \t", None, "…", "?"]
    return [(conv if conv else None, rng.choice([None, i, i, i, i + 2]), rng.choice(roles), rng.choice(said + [f"{i}."] * 8), 9, "x")
            for conv in range(80) for i in range(rng.choice([1, 2, 5, 9, 14]))]


@pytest.mark.parametrize("seed", range(3))
def test_repair(spark, seed):
    rows = conversations(seed)
    want = searched(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    lost = spark.createDataFrame([(i,) for i in [*range(1, 80), 500, 500, None]], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in repair_report(turns, lost).collect()}
    empty = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {k: v[0] for k, v in want.items()} | {500: empty}


def test_repaired_turns(spark):
    rows = conversations(7)
    marked = marked_turns(spark.createDataFrame(rows, SCHEMA))
    got = defaultdict(list)
    for r in sorted(repaired_turns(marked, repair_plans(marked)).collect(), key=lambda r: (r.conv_id or 0, r.position)):
        got[r.conv_id].append((r.role, r.text))
    assert got == {k: list(v[1]) for k, v in searched(rows).items() if v[1]}


def test_a_long_conversation(spark):
    rows = [(1, i, "user" if i % 2 else "assistant", f"{i}.", 0, "") for i in range(20_000)]
    report = repair_report(spark.createDataFrame(rows, SCHEMA)).first()
    assert (report.cost, len(report.audit)) == (4, 20_002)


def test_empty_table(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
