"""Repair of conversations whose turns don't alternate as they should.

A sound conversation is an optional system turn and then pairs of a user's and an assistant's turn, or nothing at all. Blank and
repeated turns have to go. The other turns are aligned with each string of roles that the conversation could become, as long as
its length alone doesn't cost more than the best repair so far; that repair also bounds how far an alignment may stray from the
diagonal. Of the cheapest repairs, the one whose edits come first in the alphabet is taken.

Turns are aligned a few at a time. For every role that a few turns may follow and end with, only the best edits matter, so short
alignments, most of them met before, add up to the best repair of a conversation of any length.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, cycle, islice
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Edits in the order in which equally cheap ones are preferred.
DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1

WHITE_SPACE = " \t\n\x0b\x0c\r"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
COUNTS = ["gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"]
REPORT = [*COUNTS, "audit", "repaired_sha256"]
SOUND_PAIRS = {"su", "ua", "au"}
ALIGNED_TURNS = 8  # turns that are aligned at once
PART_TURNS = 10_000  # repaired turns that one row of the result holds at most

UNAVOIDABLE = "x"  # stands for a turn that has to go; other turns are their role's initial, in upper case if truncated


def stray_cost(shift: int) -> int:
    """The least cost of edits after which the target is this many turns longer (or shorter) than the turns."""
    return shift * INSERT_COST if shift > 0 else -shift * DELETE_COST


def align(turns: str, target: str, most: float) -> tuple[float, str]:
    """The cheapest edits from ``turns`` to the roles of ``target``, if they cost at most ``most``; else an infinite cost."""
    n, m, never = len(turns), len(target), float("inf")
    costs = [[never] * (m + 2) for _ in range(n + 2)]  # of the edits from here to the end

    def matched(i: int, j: int) -> float:
        """The cost of letting turn ``i`` take place ``j``."""
        if i == n or j == m or turns[i] == UNAVOIDABLE:
            return never
        role = 0 if turns[i].lower() == target[j] else never if target[j] == "s" else REROLE_COST
        return role + TRUNCATED_COST * turns[i].isupper()

    for i in range(n, -1, -1):
        for j in range(m, -1, -1):
            if stray_cost(j - i) + stray_cost(m - j - n + i) <= most:
                insert = INSERT_COST if target[j : j + 1] != "s" else never
                best = min(costs[i + 1][j] + DELETE_COST, costs[i][j + 1] + insert, costs[i + 1][j + 1] + matched(i, j))
                costs[i][j] = best if i < n or j < m else 0
    if costs[0][0] > most:
        return never, ""
    edits, i, j = "", 0, 0
    while i < n or j < m:
        if costs[i][j] == costs[i + 1][j] + DELETE_COST:
            edits, i = edits + DELETE, i + 1
        elif costs[i][j] == costs[i][j + 1] + INSERT_COST and target[j] != "s":
            edits, j = edits + INSERT, j + 1
        else:
            edits, i, j = edits + (KEEP if turns[i].lower() == target[j] else REROLE), i + 1, j + 1
    return costs[0][0], edits


def possible_roles(last: str, length: int) -> list[str]:
    """The strings of role initials of a length that may follow a turn with initial ``last``, or begin a conversation."""
    alternating = "".join(islice(cycle("au" if last == "u" else "ua"), length))
    return [alternating, "s" + alternating[: length - 1]] if not last and length else [alternating]


@lru_cache(maxsize=100_000)
def best_edits(turns: str, last: str, final: bool) -> dict[str, tuple[float, str]]:
    """By the initial of the last role afterwards, the best edits of some turns that follow a turn with initial ``last``.

    ``final`` turns end the conversation, which has to be sound then.
    """
    best: dict[str, tuple[float, str]] = {}
    kept = len(turns) - turns.count(UNAVOIDABLE)
    unavoidable = (len(turns) - kept) * DELETE_COST
    dearest = len(turns) * DELETE_COST + 2 * INSERT_COST  # to drop all and insert at most a pair
    lengths = range(kept + (dearest - unavoidable) // INSERT_COST + 1)
    for length in sorted(lengths, key=lambda length: stray_cost(length - kept)):
        for target in possible_roles(last, length):
            end = (last + target)[-1:]
            most = best[end][0] if end in best else dearest
            if unavoidable + stray_cost(length - kept) <= most and not (final and end in ("s", "u")):
                cost, edits = align(turns, target, most)
                if cost <= most:
                    best[end] = min(best.get(end, (cost, edits)), (cost, edits))
    return best


class Repair:
    """One conversation, turn by turn. Turns are let go as soon as all repairs that may still be best agree on them."""

    def __init__(self) -> None:
        self.gaps = self.illegal = 0
        self.faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        self.edits: list[str] = []
        self.turns: list[tuple[str, str]] = []  # repaired ones
        self._digest = hashlib.sha256()
        self._repairs: dict[str, tuple[float, str]] = {"": (0, "")}
        self._waiting: deque[tuple[str, str]] = deque()
        self._block = self._written = ""
        self._before: str | None = None
        self._turn: int | None = None

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if turn is not None:
            self.gaps += turn - self._turn - 1 if self._turn is not None and turn > self._turn else 0
            self._turn = turn
        initial = role[:1]
        self.illegal += self._before is not None and self._before + initial not in SOUND_PAIRS
        self._before = initial
        if fault:
            self.faults[fault] += 1
        if len(self._block) == ALIGNED_TURNS:
            self._advance(final=False)
        sign = initial if initial in ("s", "u", "a") else "o"
        self._block += UNAVOIDABLE if fault in (BLANK, DUPLICATE) else sign.upper() if fault else sign
        self._waiting.append((role, text))

    def report(self) -> tuple:
        """The repaired turns that are left, and the values of ``REPORT``, after the last turn."""
        self._advance(final=True)
        ((cost, _),) = self._repairs.values()
        return self.turns, self.gaps, *self.faults.values(), self.illegal, cost, "".join(self.edits), self._digest.hexdigest()

    def _advance(self, final: bool) -> None:
        after: dict[str, tuple[float, str]] = {}
        for last, (cost, edits) in self._repairs.items():
            for end, (more, added) in best_edits(self._block, last, final).items():
                found = cost + more, edits + added
                after[end] = min(after.get(end, found), found)
        if final:
            after = {"": min(after.values())}
        settled = commonprefix([edits for _, edits in after.values()])
        self._repairs = {end: (cost, edits[len(settled) :]) for end, (cost, edits) in after.items()}
        self._block = ""
        self.edits.append(settled)
        for edit in settled:
            role, text = self._waiting.popleft() if edit != INSERT else ("", "")
            if edit in (INSERT, REROLE):
                role = "assistant" if self._written == "u" else "user"
            if edit != DELETE:
                self._digest.update((("\n" if self._written else "") + f"{role}:{text}").encode())
                self._written = role[:1]
                self.turns.append((role, text))


def _repaired(id_type: pa.DataType, rows: list[tuple]) -> pa.RecordBatch:
    """Rows of id, part, repaired turns and, for a conversation's last part, the report."""
    ids, parts, turns, *report = zip(*rows)
    starts = pa.array([0, *accumulate(map(len, turns))], pa.int32())
    roles, texts = ([turn[k] for part in turns for turn in part] for k in (0, 1))
    both = pa.StructArray.from_arrays([pa.array(roles, pa.string()), pa.array(texts, pa.string())], names=["role", "text"])
    columns = [pa.array(ids, id_type), pa.array(parts, pa.int32()), pa.ListArray.from_arrays(starts, both)]
    columns += [pa.array(column, pa.int64() if name in COUNTS else pa.string()) for name, column in zip(REPORT, report)]
    return pa.RecordBatch.from_arrays(columns, names=["id", "part", "turns", *REPORT])


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair conversations from their turns in order. A conversation may reach over many batches."""
    current, repair, part, done, size = None, None, 0, [], 0
    for batch in batches:
        for conversation, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if repair is None or conversation != current:
                if repair is not None:
                    done.append((current, part, *repair.report()))
                current, repair, part = conversation, Repair(), 0
            repair.add(*turn)
            if len(repair.turns) >= PART_TURNS:
                done.append((current, part, repair.turns, *[None] * len(REPORT)))
                repair.turns, part = [], part + 1
            size += len(turn[2])
            if done and size > 1 << 24:
                yield _repaired(batch.schema.field(0).type, done)
                done, size = [], 0
        last_type = batch.schema.field(0).type
    if repair is not None:
        yield _repaired(last_type, [*done, (current, part, *repair.report())])


def repair_conversations(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Make conversations alternate between user and assistant, with the fewest and mildest edits.

    ``turns`` has the columns ``turn``, ``role`` and ``text`` besides the id. Keeping a turn costs nothing, giving it the role of a user
    or an assistant 2, inserting an empty turn 2, deleting one 3; a truncated turn that stays costs 1 more. A turn is at fault if it is
    blank, else if the conversation has had its role and text before, else if it is truncated: it ends without ``.``, ``!`` or ``?``.

    Returns ``id``, ``part``, ``turns`` (the repaired ones, each a role and a text) and a report: ``gaps`` (numbers missing between
    the turns'), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles can't follow each other), ``cost``,
    ``audit`` (the edits in order: Keep, Rerole, Delete, Insert) and ``repaired_sha256`` (of the lines ``role:text``). Conversations of
    more than 10,000 repaired turns come in parts, and only the last part has the report; so no conversation is ever held whole.

    Turns without a number come first; turns with the same number are in the order of role and text. A null role or text counts
    as one space. A null id is a conversation of its own. No turns give no rows.
    """
    rows = turns.select(F.col(id_column).alias("id"), F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    first = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) == 1
    rest = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = F.when(rest == "", BLANK).when(~F.col("first"), DUPLICATE).when(~F.right(rest, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
    order = ["id", F.col("turn").asc_nulls_first(), "role", "text", F.desc("first")]
    judged = rows.withColumn("first", first).repartition("id").sortWithinPartitions(*order).select("id", "turn", "role", "text", fault.alias("fault"))
    turn = T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    schema = T.StructType([rows.schema["id"], T.StructField("part", T.IntegerType()), T.StructField("turns", T.ArrayType(turn))])
    for name in REPORT:
        schema.add(name, T.LongType() if name in COUNTS else T.StringType())
    return judged.mapInArrow(_repair, schema)
