"""Packing tokenized documents into training sequences with a grouping genetic algorithm.

Documents are tokenized, cut only where longer than a sequence, and dealt evenly into
packing problems of bounded size. Each problem is evolved on several islands, which are
separate tasks. A solution is a list of bins; crossover puts whole well-filled bins of one parent
into the other, drops the bins that then repeat a document, and best-fits the documents so
displaced. Between epochs each island passes its best solution to the next. Islands go on until further
children bring nothing better, and epochs until no sequence is saved.
"""

from __future__ import annotations

import random
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import count
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from priceflow.llm.rows import texts, written
from priceflow.llm.tokenizing import WordEncoder, loaded

PIECES = "piece int, start long, length long, ids_crc32 long, turn long"

Bins = list[list[int]]


def pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, id_column: str, text_column: str) -> DataFrame:
    """The pieces of each document: at most ``capacity`` ids each, cut only where the document is longer.

    ``turn`` is a mixed running number, used to deal pieces out evenly whatever their ids are.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    end = np.array([end_id], dtype="<u4").tobytes()
    rows = texts(docs, id_column, text_column)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = loaded(WordEncoder, definition)
        place = random.Random(TaskContext.get().partitionId())
        for batch in batches:
            found = []
            for row, text in enumerate(batch.column("text")):
                ids = encoder.encode(text.as_py()) + end
                for number, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    found.append((row, number, at // 4, len(part) // 4, zlib.crc32(part), place.getrandbits(62)))
            columns = list(zip(*found, strict=True)) if found else [[]] * 6
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
            row, *rest = (pa.array(c, k) for c, k in zip(columns, kinds, strict=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(row), *rest],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "turn"],
            )

    schema = T.StructType([rows.schema["doc_id"], *T._parse_datatype_string(PIECES).fields])
    return rows.mapInArrow(cut, schema)


def best_fit(lengths: list[int], items: list[int], bins: Bins, capacity: int) -> None:
    """Put ``items``, longest first, each into the fullest bin of ``bins`` that has room, or into a new one."""
    free = sorted((capacity - sum(lengths[i] for i in bin_), number) for number, bin_ in enumerate(bins))
    for item in sorted(items, key=lengths.__getitem__, reverse=True):
        at = bisect_left(free, (lengths[item], -1))
        if at == len(free):
            bins.append([])
            room, number = capacity, len(bins) - 1
        else:
            room, number = free.pop(at)
        bins[number].append(item)
        if room > lengths[item]:
            insort(free, (room - lengths[item], number))


def close_fit(lengths: list[int], items: list[int], bins: Bins, capacity: int) -> None:
    """Put ``items`` into new bins, one bin after another: the longest one left, then the one or two that fill the room best."""
    order = np.array(sorted(items, key=lengths.__getitem__), dtype=np.int64)
    left = np.array([lengths[i] for i in order], dtype=np.int64)
    while len(order):
        bin_, room = [int(order[-1])], capacity - left[-1]
        order, left = order[:-1], left[:-1]
        while fitting := int(np.searchsorted(left, room, "right")):
            own = left[:fitting]
            partner = np.minimum(np.searchsorted(own, room - own, "right"), np.arange(fitting)) - 1  # a shorter one, or -1
            longest = fitting - 1 - int(np.argmax((own + np.where(partner >= 0, own[partner], 0))[::-1]))
            taken = [longest, *partner[longest : longest + 1][partner[longest : longest + 1] >= 0]]
            bin_ += order[taken].tolist()
            room -= left[taken].sum()
            order, left = np.delete(order, taken), np.delete(left, taken)
        bins.append(bin_)


def crossover(lengths: list[int], one: Bins, other: Bins, capacity: int, rng: random.Random) -> Bins:
    """``one`` with some well-filled bins of ``other``; documents displaced by them are best-fitted again.

    The least filled bins of ``one`` are opened too, so that the child can need fewer of them.
    """

    def fill(bin_: list[int]) -> int:
        return sum(map(lengths.__getitem__, bin_))

    full = [bin_ for bin_ in other if fill(bin_) >= 0.98 * capacity]
    taken = rng.sample(full, min(len(full), 1 + len(full) // 10))
    inside = {item for bin_ in taken for item in bin_}
    order = sorted(one, key=fill)
    opened = max(2, len(order) // 50)
    kept, loose = [], []
    for rank, bin_ in enumerate(order):
        if rank < opened or not inside.isdisjoint(bin_):
            loose += [item for item in bin_ if item not in inside]
        else:
            kept.append(bin_)
    child = [list(bin_) for bin_ in [*taken, *kept]]
    best_fit(lengths, loose, child, capacity)
    return child


def quality(lengths: list[int], bins: Bins, capacity: int) -> tuple[int, float]:
    """Smaller is better: the number of bins, then how evenly they are filled."""
    return len(bins), -sum((sum(lengths[i] for i in bin_) / capacity) ** 2 for bin_ in bins)


def evolve(lengths: list[int], population: list[Bins], capacity: int, patience: int, seed: int) -> Bins:
    """The best packing once ``patience`` children in a row are no better; ends at once when none can have fewer bins."""
    rng, least = random.Random(seed), -(-sum(lengths) // capacity)
    if not population:
        first: Bins = []
        best_fit(lengths, list(range(len(lengths))), first, capacity)
        population = [first]
        if len(first) > least:  # more founders, which suit pieces of which few fit into a bin
            items = sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True)
            for eighth in range(8):
                cut, more = len(items) * eighth // 8, []
                best_fit(lengths, items[:cut], more, capacity)
                close_fit(lengths, items[cut:], more, capacity)
                population.append(more)

    ranked = sorted(((quality(lengths, bins, capacity), bins) for bins in population), key=itemgetter(0))
    idle = 0
    while idle < patience and len(ranked[0][1]) > least:
        child = crossover(lengths, rng.choice(ranked)[1], rng.choice(ranked)[1], capacity, rng)
        best = ranked[0][0]
        ranked = sorted([*ranked, (quality(lengths, child, capacity), child)], key=itemgetter(0))[:4]
        idle = 0 if ranked[0][0] < best else idle + 1
    return ranked[0][1]


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    problem_size: int = 6000,
    islands: int = 2,
    patience: int = 24,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``
    and ``offset``. A null or empty text is one piece with the end id alone. Rows that repeat, also with the
    same id, are packed each on its own. An empty table gives an empty result.
    """
    table = written(pieces(docs, tokenizer_path, capacity, end_id, id_column, text_column), "pieces")
    problems = max(1, -(-table.count() // problem_size))
    state = table.select(
        (F.col("turn") % problems).alias("problem"),
        F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
        F.lit(0).alias("origin"),
        *table.columns,
        F.lit(-1).alias("bin"),
        F.lit(0).cast("long").alias("offset"),
    )
    fewest = None
    for epoch in count():
        state = written(state.groupBy("problem", "island").applyInPandas(island_epoch(capacity, patience, epoch), state.schema), "islands")
        used = state.groupBy("problem", "island").agg(F.max("bin").alias("bins"))
        best = used.groupBy("problem").agg(F.min_by("island", F.struct("bins", "island")).alias("island"), F.min("bins").alias("bins"))
        sequences = best.agg(F.sum("bins")).first()[0]
        if sequences is None or fewest is not None and sequences >= fewest:
            break
        fewest = sequences
        guests = state.withColumn("island", (F.col("island") + 1) % islands).withColumn("origin", F.lit(1))
        state = state.unionByName(guests)

    return state.join(best, ["problem", "island"]).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        F.shiftleft(F.col("problem"), 20).bitwiseOR(F.col("bin").cast("long")).alias("sequence_id"),
        "offset",
    )


def island_epoch(capacity: int, patience: int, epoch: int):
    """The function that evolves one island's packings: its own (origin 0) and the one passed to it (origin 1)."""

    def step(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["origin", "turn", "piece", "start", "ids_crc32"], kind="stable")
        packings = [part for _, part in group.groupby("origin")]
        lengths = packings[0]["length"].tolist()
        population = [bins_of(part["bin"].tolist()) for part in packings if part["bin"].iloc[0] >= 0]
        bin_of, offset = np.empty(len(lengths), dtype="int32"), np.empty(len(lengths), dtype="int64")
        for number, items in enumerate(evolve(lengths, population, capacity, patience, seed=hash((*map(int, key), epoch)))):
            at = 0
            for item in items:
                bin_of[item], offset[item] = number, at
                at += lengths[item]
        return packings[0].assign(bin=bin_of, offset=offset)

    return step


def bins_of(numbers: list[int]) -> Bins:
    """The items of each bin, from the bin number of each item."""
    bins: dict[int, list[int]] = {}
    for item, number in enumerate(numbers):
        bins.setdefault(number, []).append(item)
    return list(bins.values())
