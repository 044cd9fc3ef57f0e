"""Near-duplicate texts: an exact Jaccard join on word shingles by prefix filtering.

Every text is its set of shingles, put in one global order, rare ones first. Two sets of the wanted
similarity share a shingle among the first few of each (the prefix), so only prefixes are joined. Length and
position rule out many pairs, and small sketches of the sets nearly all others that aren't similar, while the prefixes are joined. So
few pairs become rows, and each is verified once with the whole sets.

Groups of thousands of copies would give millions of pairs that say the same. So the texts that share a
prefix shingle are first compared along a star and a chain, which unites nearly all true groups. Large families, as of many
edits of one text that may be a little too different from each other, are compared as matrices, block against block. Then every pair
that is still apart is compared. No link between components is lost, and no group is expanded into its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from priceflow.llm.components import components, ordered
from priceflow.llm.hashing import NO_SPACE, chosen_bits, gram_hashes, hashed_texts, mixed
from priceflow.llm.rows import bitmap_of, texts, written
from priceflow.llm.vector_neighbours import group_starts

# Counters for how common shingles are. More counters tell rare shingles apart better; any order gives the right result.
LOG2_COUNTERS = 18
# Rows of one shingle that are compared in one group; more common shingles are dealt over several groups.
GROUP_ROWS = 1000
# Texts from which a family is compared in blocks, and the texts and shingles that a block holds about.
FAMILY_TEXTS = 24
BLOCK_TEXTS = 1024
BLOCK_SHINGLES = 2_000_000


def shingles(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, by hash and sorted; a text of fewer words is one shingle."""
    for words, bounds in hashed_texts(column, NO_SPACE):
        grams = gram_hashes(words, size)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            own = grams[start : end - size + 1] if end - start >= size else gram_hashes(words[start:end], end - start)[: end - start]
            own = np.sort(own)
            yield own[np.diff(own, prepend=~own[:1]) != 0]


def sketch_of(own: np.ndarray) -> np.ndarray:
    """For each of some groups of hashes, whether the set has an odd number of them, as 64-bit words.

    Two sets differ in at least as many shingles as their sketches differ in bits. There are at least as many groups as shingles, and
    a sketch of half the length is the one half combined with the other.
    """
    bits = max(512, 1 << (len(own) - 1).bit_length())
    odd = np.bincount((own & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def node_of(own: np.ndarray) -> int:
    """A 64-bit id of a set of shingles: equal sets are one node."""
    return int(mixed(np.array([mixed(own).sum() ^ np.uint64(len(own))], dtype=np.uint64)).view(np.int64)[0])


def counter_of(own: np.ndarray) -> np.ndarray:
    return (own >> np.uint64(64 - LOG2_COUNTERS)).astype(np.int64)


def shingle_counts(rows: DataFrame, size: int) -> np.ndarray:
    """How many shingles of all texts fall on each counter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << LOG2_COUNTERS, dtype=np.int64)
        for batch in batches:
            for own in shingles(batch.column("text"), size):
                np.add.at(counts, counter_of(own), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used])], names=["counter", "texts"])

    found = rows.select("text").mapInArrow(count, "counter int, texts long").groupBy("counter").agg(F.sum("texts").alias("texts")).toPandas()
    counts = np.zeros(1 << LOG2_COUNTERS, dtype=np.int64)
    counts[found["counter"]] = found["texts"]
    return counts


def prefix_rows(rows: DataFrame, size: int, percent: int, counts: np.ndarray) -> DataFrame:
    """``shingle, node, size, place, part`` of the prefix of each text's set; common shingles have several parts."""
    shared = rows.sparkSession.sparkContext.broadcast(counts)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        usual = counts.mean()
        for batch in batches:
            found = []
            for own in shingles(batch.column("text"), size):
                if not len(own):
                    continue
                common = counts[counter_of(own)]
                first = np.lexsort((own, common))[: len(own) - -(-percent * len(own) // 100) + 1]
                node = node_of(own)
                # Counters differ by chance, so only clearly common shingles are dealt.
                parts = 1 + np.where(common > 2 * usual + 8, common, 0)[first] // GROUP_ROWS
                part = np.where(parts > 1, 1 + (node & 0x7FFFFFFF) % parts, 0)
                found.append((own[first], np.full(len(first), node), np.full(len(first), len(own)), np.arange(len(first)), part))
            columns = [np.concatenate(parts) for parts in zip(*found, strict=True)] if found else [np.zeros(0, np.uint64)] + [np.zeros(0, np.int64)] * 4
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
            arrays = [pa.array(column.view(np.int64)).cast(kind) for column, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=["shingle", "node", "size", "place", "part"])

    return rows.select("text").mapInArrow(emit, "shingle long, node long, size int, place int, part int")


def possible(percent: int) -> str:
    """Whether rows x and y of one shingle can be of texts that are similar enough, by length and position."""
    most_shared = "least(x.place, y.place) + 1 + least(x.size - x.place, y.size - y.place) - 1"
    return f"""100L * least(x.size, y.size) >= {percent}L * greatest(x.size, y.size)
        and {100 + percent}L * ({most_shared}) >= {percent}L * (x.size + y.size)"""


def close(percent: int) -> str:
    """Whether the sketches of x and y let their sets be similar enough."""
    short = " + ".join(f"bit_count(x.sketch[{k}] ^ y.sketch[{k}])" for k in range(8))
    words = "least(size(x.sketch), size(y.sketch))"

    def halved(side: str) -> str:
        halves = f"slice({side}.sketch, 1, {words}), slice({side}.sketch, {words} + 1, {words})"
        return f"if(size({side}.sketch) > {words}, zip_with({halves}, (p, q) -> p ^ q), {side}.sketch)"

    long = f"aggregate(zip_with({halved('x')}, {halved('y')}, (p, q) -> bit_count(p ^ q)), 0, (sum, bits) -> sum + bits)"
    # Similar sets differ in at most this share of their sizes, so their lengths are equal or one is twice the other.
    differing = f"if(size(x.sketch) = 8 and size(y.sketch) = 8, {short}, {long})"
    return f"{100 + percent}L * ({differing}) <= {100 - percent}L * (x.size + y.size)"


def shared_rows(prefixes: DataFrame) -> DataFrame:
    """The prefix rows whose shingle several sets have, each with the row ``before`` it and the first one, the ``hub``."""
    row = F.struct("node", "size", "place")
    group = Window.partitionBy("shingle", "part").orderBy("size", "node")
    seen = prefixes.select(
        "*", F.lag(row).over(group).alias("before"), F.lead("node").over(group).alias("after"), F.first(row).over(group).alias("hub")
    )
    # Of equal sets one row stays: the last one, which the next set follows.
    several = (F.col("before.node") != F.col("node")) | (F.col("after") != F.col("node")) | (F.col("part") > 0)
    return written(seen.where(several).drop("after"), "shared")


def first_pairs(shared: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """A star and a chain of pairs ``a, b`` among the rows of each shingle, but none from the sets of large families.

    Those are compared with each other in blocks, where a pair doesn't become a row.
    """
    row = F.struct("node", "size", "place")
    hubs = shared.where("part > 0 and before is null").select("shingle", row.alias("x"))
    across = hubs.select("x", F.lag("x").over(Window.partitionBy("shingle").orderBy("x.size", "x.node")).alias("y"))
    single = shared.join(families, "node", "left_anti")
    within = single.select(row.alias("x"), F.explode(F.array("before", "hub")).alias("y"))
    pairs = within.unionByName(across).where("x.node <> y.node").where(possible(percent))
    return pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def large_families(shared: DataFrame) -> DataFrame:
    """``node, family, blocks`` of the sets in large families, which share an eighth of a prefix or more with common hubs.

    Families only say what is compared in blocks; sets outside them, or in different ones, are compared pair by pair.
    """
    votes = shared.groupBy("node", "size", F.col("hub.node").alias("hub")).agg(F.count("*").alias("votes"))
    near = components(votes.where("node <> hub and votes > 1 and votes * 32 >= size").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    # The complement keeps families and components apart, which are both named by a node.
    members = near.join(shared.select("node", "size").distinct(), "node").select("node", "size", F.bitwise_not("component").alias("family"))
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_SHINGLES)).alias("blocks")
    large = members.groupBy("family").agg(F.count("*").alias("texts"), blocks).where(F.col("texts") >= FAMILY_TEXTS)
    return written(members.join(large, "family").select("node", "family", "blocks"), "families")


def shared_counts(left: pd.Series, right: pd.Series) -> np.ndarray:
    """How many shingles each set on the left shares with each on the right."""
    sides = [[np.frombuffer(own, np.uint64) for own in side] for side in (left, right)]
    rows = [np.repeat(np.arange(len(side)), [len(own) for own in side]) for side in sides]
    values = [np.concatenate(side) for side in sides]
    both = np.intersect1d(*map(np.unique, values), assume_unique=True)
    places = [np.searchsorted(both, own) for own in values]
    found = [both[np.minimum(place, len(both) - 1)] == own if len(both) else np.zeros(len(own), bool) for place, own in zip(places, values, strict=True)]
    counts = np.zeros((len(left), len(right)), dtype=np.float32)
    for start in range(0, len(both), 4096):
        parts = []
        for side, row, place, known in zip(sides, rows, places, found, strict=True):
            here = known & (place >= start) & (place < start + 4096)
            part = np.zeros((len(side), min(4096, len(both) - start)), dtype=np.float32)
            part[row[here], place[here] - start] = 1
            parts.append(part)
        counts += parts[0] @ parts[1].T
    return counts


def family_links(rows: DataFrame, families: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a, b`` that connect what is similar within each large family; all its pairs are compared, none becomes a row."""
    sets = shingle_sets(rows, size, bitmap_of(families, "node", 23)).where("own is not null").select("node", "n_shingles", "own")
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    members = written(sets.join(families, "node").dropDuplicates(["node"]).withColumn("block", block), "members")
    dealt = members.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)"))).select(
        "family", "node", "n_shingles", "own", "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two")
    )

    def linked(pair: pd.DataFrame) -> pd.DataFrame:
        left, right = (pair[pair["block"] == pair[end].iloc[0]] for end in ("one", "two"))
        if left.empty or right.empty:
            return pd.DataFrame({"a": [], "b": []}, dtype=np.int64)
        sizes = np.add.outer(left["n_shingles"].to_numpy(), right["n_shingles"].to_numpy())
        near = (100 + percent) * shared_counts(left["own"], right["own"]).astype(np.int64) >= percent * sizes
        nodes = left["node"].to_numpy()
        ends = zip((nodes, right["node"].to_numpy()), group_starts(near), strict=True)
        return pd.concat([pd.DataFrame({"a": own[starts >= 0], "b": nodes[starts[starts >= 0]]}) for own, starts in ends])

    return written(ordered(dealt.groupBy("family", "one", "two").applyInPandas(linked, "a long, b long")), "links")


def remaining_pairs(shared: DataFrame, members: DataFrame, families: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """All pairs with a common prefix shingle that may be similar and lie in different components and families.

    Of each shingle, the rows outside its largest family or component are held against all its rows.
    """
    placed = written(
        shared.select("shingle", "node", "size", "place")
        .join(members, "node", "left")
        .join(families.select("node", "family"), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
        .withColumn("family", F.coalesce("family", "component"))
        .dropDuplicates(["shingle", "node"]),
        "placed",
    )
    sizes = placed.groupBy("shingle", "family").agg(F.count("*").alias("rows"))
    largest = written(
        sizes.groupBy("shingle")
        .agg(F.max_by("family", F.struct("rows", "family")).alias("largest"), F.count("*").alias("families"))
        .where("families > 1")
        .select("shingle", "largest"),
        "largest",
    )
    apart = written(placed.join(largest, "shingle").join(sketches.select("node", "sketch"), "node"), "apart")
    outside = apart.where("family <> largest").alias("x")
    different = "x.shingle = y.shingle and x.component <> y.component and x.family <> y.family"
    pairs = outside.join(apart.alias("y"), F.expr(f"{different} and {possible(percent)} and {close(percent)}"))
    return pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def common(one: np.ndarray, other: np.ndarray) -> int:
    """How many values two sorted arrays of distinct values share."""
    merged = np.concatenate([one, other])
    merged.sort(kind="stable")
    return int((merged[1:] == merged[:-1]).sum())


def similar(one: np.ndarray, other: np.ndarray, sizes: tuple[int, int], percent: int) -> bool:
    """Whether two whole sets reach the similarity."""
    return (100 + percent) * common(one, other) >= percent * sum(sizes)


def close_pairs(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The distinct pairs ``a, b`` whose sketches let them be similar enough."""
    x, y = (sketches.select(F.col("node").alias(end), F.struct("size", "sketch").alias(side)) for end, side in (("a", "x"), ("b", "y")))
    found = ordered(pairs).join(x, "a").alias("pair").join(y.alias("other"), F.expr(f"pair.b = other.b and {close(percent)}"))
    return found.select("a", "pair.b")


def verified(pairs: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose whole sets reach the similarity; each pair is looked at once. The sets are made again from the texts."""
    pairs = written(ordered(pairs), "pairs")
    if pairs.isEmpty():
        return pairs
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b"))
    sets = shingle_sets(rows, size, bitmap_of(nodes, "node", 23)).where("own is not null").dropDuplicates(["node"])
    one, other = (sets.select(F.col("node").alias(end), F.struct("n_shingles", "own").alias(side)) for end, side in (("a", "one"), ("b", "other")))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passed = []
            for sides in zip(batch.column("one").to_pylist(), batch.column("other").to_pylist(), strict=True):
                passed.append(similar(*(np.frombuffer(side["own"], np.uint64) for side in sides), tuple(side["n_shingles"] for side in sides), percent))
            yield batch.select(["a", "b"]).filter(pa.array(passed, pa.bool_()))

    return written(pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other").mapInArrow(keep, "a long, b long"), "compared")


def shingle_sets(rows: DataFrame, size: int, wanted: bytes, whole: bool = True) -> DataFrame:
    """``doc_id, text_hash, n_shingles, node`` of every text.

    Where the bitmap may name the node, ``own`` is its ``whole`` sorted set, or else the sketch of it.
    """
    shared = rows.sparkSession.sparkContext.broadcast(wanted)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.frombuffer(shared.value, dtype=np.uint64)
        for batch in batches:
            sizes, nodes, sets = [], [], []
            for own in shingles(batch.column("text"), size):
                node = node_of(own)
                sizes.append(len(own))
                nodes.append(node if len(own) else None)
                asked = len(own) and chosen_bits(np.array([node]).view(np.uint64), bitmap)[0]
                sets.append((own.tobytes() if whole else sketch_of(own)) if asked else None)
            arrays = [*batch.columns[:2], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(sets, pa.binary() if whole else pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "text_hash", "n_shingles", "node", "own"])

    kind = "binary" if whole else "array<long>"
    schema = T.StructType([*rows.schema.fields[:2], *T._parse_datatype_string(f"n_shingles long, node long, own {kind}").fields])
    return rows.mapInArrow(emit, schema)


def similar_texts(
    docs: DataFrame, percent: int = 75, shingle_words: int = 5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group texts whose sets of ``shingle_words``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that can be reached
    by links, its own included), ``text_hash`` and ``group``, one number for each component. Words are runs without white space, A-Z in lower case. A null or empty text, or one of white space
    alone, has no shingles and is linked with nothing. Rows with equal sets are linked; repeated rows stay repeated.
    """
    rows = texts(docs, id_column, text_column).select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    shared = shared_rows(prefix_rows(rows, shingle_words, percent, shingle_counts(rows, shingle_words)))
    families = large_families(shared)
    sets = written(shingle_sets(rows, shingle_words, bitmap_of(shared, "node", 23), whole=False), "sets")
    sketches = sets.where("own is not null").select("node", F.col("n_shingles").alias("size"), F.col("own").alias("sketch")).dropDuplicates(["node"])
    links = verified(close_pairs(first_pairs(shared, families, percent), sketches, percent), rows, shingle_words, percent)
    links = links.unionByName(family_links(rows, families, shingle_words, percent))
    members = components(links)
    more = verified(remaining_pairs(shared, members, families, sketches, percent), rows, shingle_words, percent)
    if not more.isEmpty():
        members = components(links.unionByName(more))
    known = sets.select("doc_id", "text_hash", "n_shingles", "node").join(members, "node", "left").withColumn("component", F.coalesce("component", "node"))
    known = written(known, "grouped")
    firsts = written(known.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("first_id")), "firsts")
    return known.join(firsts, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id"), "text_hash", F.col("component").alias("group")
    )


def one_of_each_group(docs: DataFrame, percent: int = 75, shingle_words: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group of similar texts, the one with the smallest id.

    Texts without words are similar to nothing and all stay.
    """
    found = similar_texts(docs, percent, shingle_words, id_column, text_column)
    first = F.col("first")
    kept = written(
        found.where("group is not null").groupBy("group").agg(F.min(F.struct("doc_id", "text_hash")).alias("first")).select(first["doc_id"].alias("_kept_id"), first["text_hash"].alias("_kept_text")),
        "kept",
    )
    marked = docs.withColumn("_own_text", F.xxhash64(F.coalesce(F.col(text_column).cast("string"), F.lit(""))))
    worded = F.coalesce(F.col(text_column).cast("string").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    same = F.col(id_column).eqNullSafe(F.col("_kept_id")) & (F.col("_own_text") == F.col("_kept_text"))
    firsts = marked.where(worded).join(kept, same, "left_semi").dropDuplicates([id_column, "_own_text"])
    return firsts.unionByName(marked.where(~worded)).drop("_own_text")
