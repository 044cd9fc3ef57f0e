"""Conversation repair against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from priceflow.llm import conversations
from priceflow.llm.conversations import repair_conversations

SPACE = " \t\n\x0b\x0c\r"


def cheapest(turns: list[tuple[str, str, str]]) -> tuple[int, str, list[str]]:
    """Cost, edits and repaired lines of the best repair; each turn is role, text and fault."""
    queue, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, lines = heapq.heappop(queue)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, audit, list(lines)
        due = "assistant" if last == "u" else "user"
        heapq.heappush(queue, (cost + 2, audit + "I", i, due[0], (*lines, f"{due}:")))
        if i == len(turns):
            continue
        role, text, fault = turns[i]
        heapq.heappush(queue, (cost + 3, audit + "D", i + 1, last, lines))
        if fault in ("", "truncated"):
            cost += fault == "truncated"
            if role[:1] == due[0] or (not last and role[:1] == "s"):
                heapq.heappush(queue, (cost, audit + "K", i + 1, role[:1], (*lines, f"{role}:{text}")))
            if role[:1] != due[0]:
                heapq.heappush(queue, (cost + 2, audit + "R", i + 1, due[0], (*lines, f"{due}:{text}")))


def expected(rows: list[tuple]) -> tuple:
    rows = sorted(((turn is not None, turn or 0, role or " ", " " if text is None else text) for turn, role, text in rows))
    seen, turns = set(), []
    for _, _, role, text in rows:
        rest = text.strip(SPACE)
        fault = "blank" if not rest else "duplicate" if (role, text) in seen else "" if rest[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {turn for known, turn, *_ in rows if known}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, lines = cheapest(turns)
    faults = [sum(turn[2] == fault for turn in turns) for fault in ("blank", "duplicate", "truncated")]
    return gaps, *faults, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(), lines


@pytest.mark.parametrize("part", [3, 10_000])
def test_repairs_are_the_cheapest_of_all(spark, monkeypatch, part):
    monkeypatch.setattr(conversations, "PART_TURNS", part)
    rng = random.Random(8)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    texts = ["Yes.", "No!", "Cut off", "", " \n", None, "Why?\n ", "é. ", "Ends, not"]
    rows = []
    for n in range(300):
        size, mixed = (400 if n == 0 else rng.randint(1, 20)), rng.random() < 0.5
        for turn in range(size):
            role = rng.choice(roles) if mixed else roles[turn % 2]
            text = rng.choice(texts) if rng.random() < 0.3 else f"Turn {turn} of many."
            rows += [(n, rng.choice([turn, turn, turn + 1, None]), role, text, "clash")] * rng.choice([1, 1, 1, 2])
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string").repartition(4)
    found: dict[int, list] = {}
    for row in repair_conversations(turns).orderBy("id", "part").collect():
        found.setdefault(row["id"], []).append(row)
    assert len(found) == 300
    for n, parts in found.items():
        *report, lines = expected([row[1:4] for row in rows if row[0] == n])
        assert list(parts[-1][3:]) == report
        assert [f"{turn['role']}:{turn['text']}" for p in parts for turn in p["turns"]] == lines
        assert all(p["audit"] is None for p in parts[:-1])


def test_no_turns(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
