"""Benchmark passages in training documents, found by winnowing.

Every text is a row of words. The smallest k-gram hash in each window is the window's fingerprint, so two texts that
share a window share its fingerprint. Fingerprints are cheap to hold against those of a benchmark; each hit is then extended to its whole
window, which must agree word for word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from priceflow.llm.hashing import LETTERS_AND_DIGITS, chosen_bits, gram_hashes, hashed_texts
from priceflow.llm.rows import bitmap_of, texts, written

_GRAM = 5


def fingerprints(words: np.ndarray, window: int) -> np.ndarray:
    """The smallest k-gram hash in each window of ``window`` words."""
    grams = gram_hashes(words, _GRAM)
    count = max(0, len(words) - window + 1)
    return np.minimum.reduce([grams[place : place + count] for place in range(window - _GRAM + 1)])


def windows_of(words: np.ndarray, bounds: np.ndarray, window: int, short_sizes: Iterable[int], wanted: np.ndarray | None) -> tuple[np.ndarray, ...]:
    """Text, start, size, fingerprint and hash of the windows inside the texts of a group.

    With ``wanted``, a bitmap of fingerprints, only windows that may have one of them are returned. Windows of a short
    item's size are their own fingerprint, as no run of k-grams fits into them.
    """
    found = []
    for size in (window, *short_sizes):
        prints = fingerprints(words, window) if size == window else gram_hashes(words, size)
        starts = np.arange(len(prints)) if wanted is None else np.flatnonzero(chosen_bits(prints, wanted))
        text = np.searchsorted(bounds, starts, side="right") - 1
        inside = starts + size <= bounds[np.minimum(text + 1, len(bounds) - 1)]
        text, starts = text[inside], starts[inside]
        found.append((text, starts - bounds[text], np.full(len(starts), size), prints[starts], gram_hashes(words, size, starts)))
    return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))


def benchmark_windows(benchmark: DataFrame, window: int, id_column: str, text_column: str) -> DataFrame:
    """``item_id, print, window_hash, size`` of each benchmark item; shorter items are one window."""
    rows = benchmark.select(F.col(id_column).alias("item_id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for words, bounds in hashed_texts(batch.column("text"), LETTERS_AND_DIGITS):
                counts = np.diff(bounds)
                short = sorted({*counts[(counts > 0) & (counts < window)].tolist()})
                text, _, sizes, prints, hashes = windows_of(words, bounds, window, short, None)
                own = (sizes == window) | (sizes == counts[text])
                ids = batch.column("item_id").take(pa.array(done + text[own]))
                columns = [ids, pa.array(prints[own].view(np.int64)), pa.array(hashes[own].view(np.int64)), pa.array(sizes[own], pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, names=["item_id", "print", "window_hash", "size"])
                done += len(counts)

    schema = T.StructType([rows.schema["item_id"], *T._parse_datatype_string("print long, window_hash long, size int").fields])
    return rows.mapInArrow(windows, schema).distinct()


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    log2_filter_bits: int = 23,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Words of each document that lie in a passage of a benchmark item.

    Returns one row per document: ``doc_id``, ``text_hash``, ``n_words``, ``hits`` (start and end of the hit
    stretches, in words), ``n_hit``, ``items`` (sorted ids, as text, of the items with a window in the document).
    A null or empty text has no words and no hits; so has an empty benchmark. Repeated rows stay repeated, and
    rows with one id but different texts are judged each on its own.
    """
    items = written(benchmark_windows(benchmark, window, item_id_column, item_text_column), "windows")
    short = tuple(sorted(row["size"] for row in items.where(F.col("size") < window).select("size").distinct().collect()))
    bitmap = docs.sparkSession.sparkContext.broadcast(bitmap_of(items, "print", log2_filter_bits))
    rows = texts(docs, id_column, text_column).select("doc_id", F.xxhash64("text").alias("text_hash"), "text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(bitmap.value, dtype=np.uint64)
        kind = pa.list_(pa.struct([("print", pa.int64()), ("window_hash", pa.int64()), ("size", pa.int32()), ("start", pa.int32())]))
        for batch in batches:
            counts, found = [], []
            for words, bounds in hashed_texts(batch.column("text"), LETTERS_AND_DIGITS):
                likely: list[list[dict]] = [[] for _ in bounds[1:]]
                text, starts, sizes, prints, hashes = windows_of(words, bounds, window, short, bits)
                columns = (text, prints.view(np.int64), hashes.view(np.int64), sizes, starts)
                for row, own_print, own_hash, size, start in zip(*(column.tolist() for column in columns), strict=True):
                    likely[row].append({"print": own_print, "window_hash": own_hash, "size": size, "start": start})
                counts += np.diff(bounds).tolist()
                found += likely
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(counts, pa.int64()), pa.array(found, kind)],
                names=["doc_id", "text_hash", "n_words", "candidates"],
            )

    schema = T.StructType(
        [
            rows.schema["doc_id"],
            T.StructField("text_hash", T.LongType()),
            T.StructField("n_words", T.LongType()),
            *T._parse_datatype_string("candidates array<struct<print: long, window_hash: long, size: int, start: int>>").fields,
        ]
    )
    scanned = written(rows.mapInArrow(scan, schema), "scanned")
    matched = (
        scanned.where(F.size("candidates") > 0)
        .dropDuplicates(["doc_id", "text_hash"])
        .select("doc_id", "text_hash", F.inline("candidates"))
        .join(items, ["print", "window_hash", "size"])
        .groupBy("doc_id", "text_hash")
        .agg(
            F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("size")).alias("end")))).alias("hits"),
            F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
        )
    )
    return (
        scanned.alias("s")
        .join(matched.alias("m"), F.expr("s.doc_id <=> m.doc_id and s.text_hash = m.text_hash"), "left")
        .select("s.doc_id", "s.text_hash", "n_words", merged("hits").alias("hits"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
        .withColumn("n_hit", F.expr("aggregate(hits, 0L, (total, hit) -> total + hit.end - hit.start)"))
    )


def merged(column: str):
    """Sorted stretches with those that overlap or touch made one."""
    return F.expr(
        f"""aggregate(coalesce({column}, array()), cast(array() as array<struct<start: int, end: int>>), (done, hit) ->
            if(size(done) > 0 and done[size(done) - 1].end >= hit.start,
               concat(slice(done, 1, size(done) - 1),
                      array(named_struct('start', done[size(done) - 1].start, 'end', greatest(done[size(done) - 1].end, hit.end)))),
               concat(done, array(named_struct('start', hit.start, 'end', hit.end)))))"""
    )


def without_passages(docs: DataFrame, hits: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage."""
    hit = hits.where("n_hit > 0").select(F.col("doc_id").alias("_hit_id"), F.col("text_hash").alias("_hit_text")).distinct()
    own_text = F.xxhash64(F.coalesce(F.col(text_column).cast("string"), F.lit("")))
    return docs.join(hit, F.col(id_column).eqNullSafe(F.col("_hit_id")) & (own_text == F.col("_hit_text")), "left_anti")
