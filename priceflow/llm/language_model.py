"""Log-probabilities of texts under a hashed maximum-entropy language model.

The next word depends on the two words before it through hashed features: each alone, and the pair. The softmax is factored: first a
class of words, then a word of the class. The most common words form classes of equal size, of words with similar neighbours. Every
other word has a place in a tree: its hash gives the branch at each level, and each branch is chosen by the context too. The tree gets
deeper, and the weight tables longer, as the vocabulary grows. The few words that share a leaf have their shares of its corpus counts.

Tasks make gradient steps over their training texts from shared weights, which are averaged after each round. Each training text is
taken in one round.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from priceflow.llm.hashing import NO_SPACE, hashed_texts
from priceflow.llm.rows import written

START = np.uint64(0)  # stands for what is before a text among word hashes
END = np.uint64(1)  # and this for its end
CLASSES, CLASS_SIZE = 32, 32
FREQUENT = CLASSES * CLASS_SIZE
OTHER = FREQUENT  # the number of every word outside the frequent ones
BRANCH_BITS = 5  # a node of the tree has as many branches as a class has words
CHUNK = 1 << 14


def tokens_of(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of whole texts, some texts at a time, each with the end after it; and the bounds of each text."""
    for words, bounds in hashed_texts(column, NO_SPACE):
        yield np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def word_counts(rows: DataFrame) -> DataFrame:
    """``word, times`` over all texts; tasks count each batch before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [tokens for tokens, _ in tokens_of(batch.column("text"))]
            if found:
                words, times = np.unique(np.concatenate(found), return_counts=True)
                yield pd.DataFrame({"word": words.view(np.int64), "times": times})

    return written(rows.select("text").mapInArrow(batches_of_frames(count), "word long, times long").groupBy("word").agg(F.sum("times").alias("times")), "words")


def batches_of_frames(function):
    """A function over record batches that yields frames, as one that yields record batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in function(batches):
            yield pa.RecordBatch.from_pandas(frame, preserve_index=False)

    return run


def common_words(counts: DataFrame, most: int) -> pd.DataFrame:
    """The most common words: all above the lowest step of counts that leaves at most ``most`` of them."""
    step = F.floor(F.log2("times") * 8)
    steps = counts.groupBy(step.alias("step")).agg(F.count("*").alias("words")).orderBy(F.desc("step")).toPandas()
    fits = steps["step"][steps["words"].cumsum() <= most]
    least = fits.min() if len(fits) else 10**6
    return counts.where(step >= int(least)).toPandas().sort_values(["times", "word"], ascending=[False, True], ignore_index=True)


def mix(size: int, *parts: np.ndarray | int) -> np.ndarray:
    """A weight row, of ``size`` ones, for each combination of the parts."""
    found = np.full(1, 0x9E3779B97F4A7C15, dtype=np.uint64)
    for part in parts:
        found = (found ^ np.asarray(part).astype(np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
        found = found ^ (found >> np.uint64(29))
    return (found & np.uint64(size - 1)).astype(np.int64)


def softmax(table: np.ndarray, rows: list[np.ndarray]) -> np.ndarray:
    """The probability of each outcome, for features that have these weight rows."""
    found = table[rows[0]]
    for row in rows[1:]:
        found += table[row]
    np.exp(np.clip(found, -80, 80, out=found), out=found)
    found /= np.einsum("ij->i", found)[:, None]
    return found


@dataclass
class Tokens:
    """Tokens in a row: the hashes and numbers of each and of the two before it, not reaching over the start of its text."""

    word: np.ndarray
    one: np.ndarray
    two: np.ndarray
    number: np.ndarray
    pair: np.ndarray

    @classmethod
    def of(cls, word: np.ndarray, number: np.ndarray, starts: np.ndarray) -> Tokens:
        one, two = before(word, starts, START)
        near, far = before(number, starts, FREQUENT + 1)
        return cls(word, one, two, number, far * (FREQUENT + 2) + near)

    def chunks(self) -> Iterator[Tokens]:
        columns = self.word, self.one, self.two, self.number, self.pair
        for at in range(0, len(self.word), CHUNK):
            yield Tokens(*(column[at : at + CHUNK] for column in columns))


def before(values: np.ndarray, starts: np.ndarray, outside: int) -> tuple[np.ndarray, np.ndarray]:
    """The values one and two places before each."""
    found = []
    for _ in range(2):
        values = np.concatenate([values[:1], values[:-1]])
        values[starts] = outside
        found.append(values)
    return found[0], found[1]


@dataclass
class Weights:
    """``slot`` gives each frequent word its class and place in it; ``levels`` is the depth of the tree of all others.

    The tables hold the feature weights: of the classes, and of the words in a class or the branches of a node.
    """

    slot: np.ndarray
    levels: int
    classes: np.ndarray
    members: np.ndarray

    def choices(self, tokens: Tokens) -> Iterator[tuple[np.ndarray, np.ndarray | slice, list[np.ndarray], np.ndarray]]:
        """The choices that lead to each token: the table, the tokens that have this choice, its weight rows, and its outcomes."""
        size = len(self.classes)
        group, place = np.divmod(self.slot[tokens.number], CLASS_SIZE)
        bias = np.zeros(len(group), np.int64)
        yield self.classes, slice(None), [bias, mix(size, 1, tokens.one), mix(size, 2, tokens.two), mix(size, 3, tokens.pair)], group
        inner = np.flatnonzero(tokens.number != OTHER)
        if len(inner):
            yield self.members, inner, [mix(size, 4, group[inner]), mix(size, 5, tokens.one[inner], group[inner])], place[inner]
        others = np.flatnonzero(tokens.number == OTHER)
        if len(others):
            word, one = tokens.word[others], tokens.one[others]
            for level in range(self.levels):
                node, branch = np.divmod(word >> np.uint64(64 - BRANCH_BITS * (level + 1)), np.uint64(1 << BRANCH_BITS))
                yield self.members, others, [mix(size, 6 + level, node), mix(size, 6 + level, node, one)], branch.astype(np.int64)

    def log_probability(self, tokens: Tokens) -> np.ndarray:
        """Natural log-probability of each frequent word, or of the leaf of any other."""
        found = np.zeros(len(tokens.word))
        for table, which, rows, outcome in self.choices(tokens):
            found[which] += np.log(np.maximum(softmax(table, rows)[np.arange(len(outcome)), outcome], 1e-30))
        return found


def ascend(table: np.ndarray, squares: np.ndarray, rows: list[np.ndarray], outcome: np.ndarray, rate: float) -> None:
    """One gradient step towards the outcomes, shorter for weight rows with large gradients so far: ``squares`` has their squares."""
    gradient = softmax(table, rows)
    gradient[np.arange(len(outcome)), outcome] -= 1
    used, summed = sums_by_row(gradient, np.concatenate(rows))
    squares[used] += np.einsum("ij,ij->i", summed, summed)
    summed *= (rate / np.sqrt(squares[used] + 1))[:, None]
    table[used] -= summed


def sums_by_row(values: np.ndarray, rows: np.ndarray, few: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """The distinct weight rows, and for each the sum of its values; ``rows`` has a row for each value, several times over."""
    both = np.sort(rows << 32 | np.arange(len(rows)))  # sorting one number for row and place is faster than finding an order
    ordered, order = both >> 32, (both & 0xFFFFFFFF) % len(values)
    starts = np.flatnonzero(np.diff(ordered, prepend=-1))
    times = np.diff(starts, append=len(rows))
    summed = values[order[starts]]
    for place in range(1, few):
        more = np.flatnonzero((times > place) & (times < few))
        summed[more] += values[order[starts[more] + place]]
    for row in np.flatnonzero(times >= few):
        summed[row] = values[order[starts[row] : starts[row] + times[row]]].sum(axis=0)
    return ordered[starts], summed


def numbered(tokens: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The number of each token among the frequent words, or ``OTHER``, which the token's own hash then tells apart."""
    order = np.argsort(frequent)
    words = frequent[order]
    place = np.minimum(np.searchsorted(words, tokens), len(words) - 1)
    return np.where(words[place] == tokens, order[place], OTHER)


def word_classes(rows: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """Slots that put frequent words with similar neighbours into one class.

    The pair counts of frequent words are a table of fixed size. Its main direction orders the words, and the order is cut into
    classes of equal size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        times = np.zeros(FREQUENT * FREQUENT, np.int64)
        for batch in batches:
            for tokens, bounds in tokens_of(batch.column("text")):
                number = numbered(tokens, frequent)
                near = before(number, bounds[:-1], OTHER)[0]
                both = (number != OTHER) & (near != OTHER)
                times += np.bincount(near[both] * FREQUENT + number[both], minlength=len(times))
        seen = np.flatnonzero(times)
        yield pd.DataFrame({"pair": seen, "times": times[seen]})

    counted = rows.select("text").mapInArrow(batches_of_frames(count), "pair long, times long")
    pairs = counted.groupBy("pair").agg(F.sum("times").alias("times")).toPandas()
    table = np.zeros(FREQUENT * FREQUENT)
    table[pairs["pair"].to_numpy(np.int64)] = pairs["times"]
    table = table.reshape(FREQUENT, FREQUENT)
    table = table + table.T
    total = table.sum(axis=1) + 1
    scaled = table / np.sqrt(total[:, None] * total[None, :])
    values, vectors = np.linalg.eigh(scaled)
    place = vectors[:, -4:] / np.sqrt(total)[:, None]
    order = np.lexsort([np.arange(FREQUENT), *(np.sign(place[:, k] - np.median(place[:, k])) for k in (2, 1, 0))])
    slot = np.full(FREQUENT + 1, FREQUENT)
    slot[order] = np.arange(FREQUENT)
    return slot


def untrained(slot: np.ndarray, distinct: int) -> Weights:
    """Weights for a vocabulary of ``distinct`` words: a leaf has some dozens of them, and the tables grow with their square root."""
    levels = max(1, round(np.log2(max(distinct, 1) / 32) / BRANCH_BITS))
    size = 1 << max(12, round(np.log2(32 * np.sqrt(max(distinct, 1)))))
    return Weights(slot, levels, np.zeros((size, CLASSES + 1), np.float32), np.zeros((size, CLASS_SIZE), np.float32))


def learn(weights: Weights, tokens: Tokens, squares: dict[int, np.ndarray], rate: float) -> None:
    """Gradient steps over tokens in a row; ``squares`` has those of each table's gradients so far, by the width of the table."""
    for chunk in tokens.chunks():
        for table, _, rows, outcome in weights.choices(chunk):
            ascend(table, squares[table.shape[1]], rows, outcome, rate)


def train(rows: DataFrame, frequent: np.ndarray, weights: Weights, rounds: int = 3, shards: int = 12, rate: float = 0.5) -> Weights:
    """Weights from all texts: in each round, tasks start from the average of the round before.

    A weight row counts in the average by how much its task learned about it, so that a word that few tasks meet isn't forgotten.
    """
    blocks = 16
    for turn in range(rounds):
        shared = rows.sparkSession.sparkContext.broadcast((weights.slot, weights.levels, weights.classes, weights.members))

        def steps(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pd.DataFrame]:
            slot, levels, *tables = shared.value
            now = Weights(slot, levels, *(table.copy() for table in tables))
            squares = {table.shape[1]: np.zeros(len(table), np.float32) for table in tables}
            for batch in batches:
                for tokens, bounds in tokens_of(batch.column("text")):
                    learn(now, Tokens.of(tokens, numbered(tokens, frequent), bounds[:-1]), squares, rate)
            for name, table in (("classes", now.classes), ("members", now.members)):
                learned = squares[table.shape[1]][:, None]
                if learned.any():
                    for block, part in enumerate(np.array_split(np.hstack([learned, table]), blocks)):
                        yield pd.DataFrame([{"name": name, "block": block, "rows": part.tobytes()}])

        def average(group: pd.DataFrame) -> pd.DataFrame:
            name, block = group["name"].iloc[0], group["block"].iloc[0]
            width = 1 + (CLASSES + 1 if name == "classes" else CLASS_SIZE)
            total = 0
            for part in group["rows"]:
                part = np.frombuffer(part, np.float32).reshape(-1, width)
                share = part[:, :1] + np.float32(1e-6)
                total = total + np.hstack([share, share * part[:, 1:]])
            return pd.DataFrame([{"name": name, "block": block, "rows": (total[:, 1:] / total[:, :1]).astype(np.float32).tobytes()}])

        schema = "name string, block long, rows binary"
        part = rows.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == turn).select("text").coalesce(shards)
        learned = part.mapInArrow(batches_of_frames(steps), schema).groupBy("name", "block").applyInPandas(average, schema)
        found = written(learned, "weights").toPandas().sort_values("block")
        tables = {name: np.frombuffer(b"".join(own["rows"]), np.float32) for name, own in found.groupby("name")}
        weights = Weights(
            weights.slot, weights.levels, *(tables.get(n, old).reshape(old.shape) for n, old in (("classes", weights.classes), ("members", weights.members)))
        )
    return weights


def leaf_totals(counts: DataFrame, levels: int, top: pd.DataFrame) -> np.ndarray:
    """For each leaf of the tree, the counts plus one of its words, without the ``top`` ones, and one more for all unknown words."""
    bits = 64 - BRANCH_BITS * levels
    leaf = F.shiftrightunsigned("word", bits)
    found = counts.groupBy(leaf.alias("leaf")).agg(F.sum(F.col("times") + 1).alias("times")).toPandas()
    totals = np.ones(1 << BRANCH_BITS * levels)
    totals[found["leaf"].to_numpy(np.int64)] += found["times"].to_numpy(float)
    np.subtract.at(totals, (top["word"].to_numpy(np.int64).view(np.uint64) >> np.uint64(bits)).astype(np.int64), top["times"].to_numpy(float) + 1)
    return totals


def text_log_probabilities(
    docs: DataFrame, held_out: Column, known_words: int = 1 << 18, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Score every text under a model of the texts that are not ``held_out``.

    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one unigram model) and ``score`` (this model), both as log10 probabilities of the whole text.
    A null or empty text is the end alone. Without training texts every token is unknown.
    """
    rows = docs.select(
        F.col(id_column).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text")
    )
    training = rows.where(~F.col("held_out"))
    counts = word_counts(training)
    total, distinct = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    common = common_words(counts, known_words)
    frequent = np.zeros(FREQUENT, dtype=np.uint64)
    top = common["word"].to_numpy(np.int64).view(np.uint64)[:FREQUENT]
    frequent[: len(top)] = top
    frequent[len(top) :] = np.arange(2, 2 + FREQUENT - len(top))  # small corpora leave places that no word takes
    weights = train(training, frequent, untrained(word_classes(training, frequent), distinct))

    # Words outside the frequent ones share their leaf by their counts plus one.
    leaves = np.log10(leaf_totals(counts, weights.levels, common[:FREQUENT])).astype(np.float32)
    every = np.log10(float(total + distinct + 1))
    order = np.argsort(common["word"].to_numpy(np.int64).view(np.uint64))
    lookup = (
        np.append(common["word"].to_numpy(np.int64).view(np.uint64)[order], np.uint64(0xFFFFFFFFFFFFFFFF)),
        np.append(np.log10(common["times"].to_numpy(float)[order] + 1), 0.0),
        np.append(np.where(order < FREQUENT, order, OTHER), OTHER),
    )
    shared = docs.sparkSession.sparkContext.broadcast((lookup, leaves, (weights.slot, weights.levels, weights.classes, weights.members)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (words, logs, numbers), leaves, tables = shared.value
        weights = Weights(*tables)
        count, task = 0, TaskContext.get().partitionId() << 40
        for batch in batches:
            found = []
            for tokens, bounds in tokens_of(batch.column("text")):
                place = np.minimum(np.searchsorted(words, tokens), len(words) - 1)
                hit = (words[place] == tokens) & (place < len(words) - 1)
                number = np.where(hit, numbers[place], OTHER)
                log_counts = logs[place] * hit
                model = np.concatenate([weights.log_probability(chunk) for chunk in Tokens.of(tokens, number, bounds[:-1]).chunks()]) / np.log(10)
                leaf = (tokens >> np.uint64(64 - BRANCH_BITS * weights.levels)).astype(np.int64)
                model += np.where(number == OTHER, log_counts - leaves[leaf], 0.0)
                sums = [np.add.reduceat(column, bounds[:-1], dtype=float) for column in (hit, log_counts, model)]
                for start, end, known, log_count, total_model in zip(bounds[:-1], bounds[1:], *sums, strict=True):
                    rare, times = np.unique(tokens[start:end][~hit[start:end]], return_counts=True)
                    pairs = [{"word": w, "times": n} for w, n in zip(rare.view(np.int64).tolist(), times.tolist(), strict=True)]
                    found.append((task + count, end - start, int(known), log_count, total_model, pairs))
                    count += 1
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.struct([("word", pa.int64()), ("times", pa.int64())]))]
            columns = zip(*found, strict=True) if found else [[]] * 6
            arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
            names = ["doc_id", "held_out", "row", "n_tokens", "known", "log_counts", "model", "rare"]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *arrays], names=names)

    fields = "row long, n_tokens long, known long, log_counts double, model double, rare array<struct<word: long, times: long>>"
    scored = written(rows.mapInArrow(score, T.StructType([*rows.schema.fields[:2], *T._parse_datatype_string(fields).fields])), "scored")
    rare = (
        scored.select("row", F.inline("rare"))
        .join(counts.withColumnRenamed("times", "trained"), "word")
        .groupBy("row")
        .agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("trained") + 1)).alias("more_logs"))
    )
    more, logs = F.coalesce("more", F.lit(0)), F.coalesce("more_logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + more).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("log_counts") + logs - F.col("n_tokens") * float(every)).alias("base_score"),
        (F.col("model") + logs).alias("score"),
    )
