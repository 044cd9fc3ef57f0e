"""A Merkle manifest of a dataset: one hash that vouches for every row, and a short proof for each.

Rows are the leaves of one tree per group. Up to ``ARITY`` neighbouring nodes are hashed together into their parent, until one
node is left; the groups' last nodes are in turn the leaves of a tree over all groups. A row's proof holds the siblings on its
way up. Whoever has the root can check a copy of the row against it without reading any other row.

Proofs are made for a block of leaves at a time. A block's leaves need mostly the same nodes, and most of those follow from the
leaves themselves. What is missing is worked out from coordinates alone, fetched once for the whole block, and shared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from priceflow.llm.rows import written

ARITY = 8
BLOCK_LEVELS = 4
BLOCK = ARITY**BLOCK_LEVELS  # leaves that one group of a task holds

TOP = "top"  # the tree over all groups; other trees are named by group_name

NODE = "tree string, level int, place long, width long, digest string"  # width: how many nodes the tree has on this level


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row: each value's length in bytes, a colon and the value as text, or a hyphen for a null."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts)), 256)


def group_name(group: Column) -> Column:
    """A group's tree: names sort as the groups do, the null group first."""
    return F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))


def hash_together(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def missing_nodes(leaves: set[int], width: int) -> list[tuple[int, int]]:
    """The fewest nodes (level, place) from which, with these leaves, every node above them follows in a tree of ``width`` leaves."""
    known, level, missing = leaves, 0, []
    while width > 1:
        parents = {place // ARITY for place in known}
        siblings = (place for parent in sorted(parents) for place in range(parent * ARITY, min(parent * ARITY + ARITY, width)))
        missing += [(level, place) for place in siblings if place not in known]
        known, level, width = parents, level + 1, -(-width // ARITY)
    return missing


def placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree`` by ``order``, from 0, and the tree's ``width``.

    Rows are dealt by range, so that a tree with most of the rows spreads over many tasks. A row's place is its place in its task
    and the number of rows that earlier tasks hold of its tree.
    """
    number = F.monotonically_increasing_id()
    rows = rows.withColumn("_tie", number)  # spreads rows that are equal
    dealt = rows.repartitionByRange("tree", *order, "_tie").sortWithinPartitions("tree", *order, "_tie").drop("_tie")
    numbered = written(dealt.withColumn("_number", number), "ordered-leaves").withColumn("_task", F.shiftright("_number", 33))
    runs = numbered.groupBy("_task", "tree").agg(F.min("_number").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy("tree")
    before = F.coalesce(F.sum("_rows").over(whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("_task", "tree", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(whole).alias("width"))
    return numbered.join(runs, ["_task", "tree"]).withColumn("place", F.col("_number") + F.col("_shift")).drop("_task", "_number", "_shift")


def _grow(nodes: pd.DataFrame) -> pd.DataFrame:
    """The levels above a block of neighbouring nodes, up to the one node that stands for the block."""
    nodes = nodes.sort_values("place")
    tree, level, place, width = nodes[["tree", "level", "place", "width"]].iloc[0]
    digests, above = nodes["digest"].tolist(), []
    for _ in range(BLOCK_LEVELS):
        if width == 1:
            break
        digests = [hash_together(digests[k : k + ARITY]) for k in range(0, len(digests), ARITY)]
        level, place, width = level + 1, place // ARITY, -(-width // ARITY)
        above += [(tree, level, place + k, width, digest) for k, digest in enumerate(digests)]
    return pd.DataFrame(above, columns=["tree", "level", "place", "width", "digest"])


def grown(leaves: DataFrame) -> DataFrame:
    """All nodes of the trees over ``leaves``, which are ``NODE`` rows of level 0, themselves included."""
    nodes = below = leaves
    width, level = leaves.agg(F.max("width")).first()[0] or 0, 0
    while width > 1:
        blocks = below.where("width > 1").groupBy("tree", F.floor(F.col("place") / BLOCK))
        above = written(blocks.applyInPandas(_grow, NODE), "tree-nodes")
        width, level = -(-width // BLOCK), level + BLOCK_LEVELS
        nodes, below = nodes.unionByName(above), above.where(F.col("level") == level)
    return nodes


class KnownNodes:
    """The part of a tree that proofs for some of its leaves need."""

    def __init__(self, width: int, leaves: dict[int, str], fetched: dict[tuple[int, int], str]):
        self._nodes = fetched | {(0, place): digest for place, digest in leaves.items()}
        self._widths, self._proofs = [width], {}
        known = set(leaves)
        while self._widths[-1] > 1:
            level = len(self._widths)
            known = {place // ARITY for place in known}
            self._widths.append(-(-self._widths[-1] // ARITY))
            for place in known:
                self._nodes[level, place] = hash_together(self._run(level - 1, place * ARITY))
        self.root = self._nodes[len(self._widths) - 1, 0]

    def _run(self, level: int, place: int) -> list[str]:
        """The nodes that are hashed together with this one, itself included."""
        first = place - place % ARITY
        return [self._nodes[level, k] for k in range(first, min(first + ARITY, self._widths[level]))]

    def proof(self, place: int, level: int = 0) -> str:
        """The digests of the siblings on the way to the root, one after the other."""
        if self._widths[level] == 1:
            return ""
        parent = level + 1, place // ARITY
        if parent not in self._proofs:
            self._proofs[parent] = self.proof(parent[1], parent[0])
        run = self._run(level, place)
        del run[place % ARITY]
        return "".join(run) + self._proofs[parent]

    def folded(self, place: int, digest: str) -> str:
        """The root that follows if the leaf at ``place`` has this digest."""
        for level in range(len(self._widths) - 1):
            run = self._run(level, place)
            run[place % ARITY] = digest
            place, digest = place // ARITY, hash_together(run)
            if digest == self._nodes[level + 1, place]:
                return self.root  # From a node that is as it was, all above is as it was.
        return digest


_BLOCK = "tree string, block long, group_place long, groups long, missing array<struct<tree:string,level:int,place:long>>"


def _missing(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes that each block of leaves lacks for its proofs, in its own tree and in the tree over all groups."""
    for batch in blocks:
        needed = []
        for tree, block, width, group_place, groups in batch[["tree", "block", "width", "group_place", "groups"]].itertuples(index=False):
            own = missing_nodes(set(range(block * BLOCK, min(block * BLOCK + BLOCK, width))), width)
            over = missing_nodes({group_place}, groups)
            needed.append([*((tree, *node) for node in own), *((TOP, *node) for node in over)])
        yield batch.drop(columns="width").assign(missing=needed)


def _prove(leaves: pd.DataFrame, fetched: pd.DataFrame) -> pd.DataFrame:
    """Proofs for a block of leaves, given the one row with what it lacks."""
    group_place, groups, nodes = fetched[["group_place", "groups", "nodes"]].iloc[0]
    own, over = {}, {}
    for node in nodes:
        (over if node["tree"] == TOP else own)[node["level"], node["place"]] = node["digest"]
    tree = KnownNodes(int(leaves["width"].iloc[0]), dict(zip(leaves["place"], leaves["digest"])), own)
    top = KnownNodes(int(groups), {int(group_place): tree.root}, over)
    above = top.proof(group_place)
    roots = (tree.folded(place, copy) for place, copy in zip(leaves["place"], leaves["copy_digest"]))
    return pd.DataFrame({
        "id": leaves["id"], "leaf": leaves["digest"], "subroot": tree.root, "root": top.root,
        "proof": [tree.proof(place) + above for place in leaves["place"]],
        "folded_root": [top.root if root == tree.root else top.folded(group_place, root) for root in roots],
    })


def prove_rows(rows: DataFrame, columns: list[str], id_column: str, group_column: str, copies: dict[str, str] | None = None) -> DataFrame:
    """Build the manifest of ``rows``, and check a copy of each row against it.

    A leaf is the digest of a row's ``columns``; within a group, leaves are in the order of ``id_column``. ``copies`` names, for
    columns that a copy of the dataset may have changed, the column with the copy's value.

    Returns one row per input row: ``id``, ``leaf``, ``subroot`` (of its group), ``root`` (of the dataset), ``proof`` (its siblings'
    digests up to the root, in hexadecimal, one after the other), ``folded_root`` (what the copy and the proof give) and ``verified``.

    Null ids come first, and a null group is a group of its own. Rows with the same id are in the order of their digests (the copies' last); repeated
    rows are leaves of their own. No rows give no rows.
    """
    copy = [(copies or {}).get(column, column) for column in columns]
    digests = rows.select(
        group_name(F.col(group_column)).alias("tree"), F.col(id_column).alias("id"),
        row_digest([F.col(c) for c in columns]).alias("digest"), row_digest([F.col(c) for c in copy]).alias("copy_digest"),
    )
    leaves = placed(written(digests, "leaf-digests"), ["id", "digest", "copy_digest"])
    nodes = grown(leaves.select("tree", F.lit(0).alias("level"), "place", "width", "digest"))

    subroots = written(nodes.where("width = 1").select(F.lit(TOP).alias("tree"), F.col("tree").alias("group"), "digest"), "subroots")
    groups = placed(subroots, ["group"])
    nodes = nodes.where(F.col("level") > 0).unionByName(grown(groups.select("tree", F.lit(0).alias("level"), "place", "width", "digest")))

    block = F.floor(F.col("place") / BLOCK).alias("block")
    of_group = groups.select(F.col("group").alias("tree"), F.col("place").alias("group_place"), F.col("width").alias("groups"))
    blocks = leaves.groupBy("tree", block).agg(F.first("width").alias("width")).join(of_group, "tree").mapInPandas(_missing, _BLOCK)
    wanted = blocks.select("tree", "block", "group_place", "groups", F.explode_outer("missing").alias("node"))
    found = nodes.select(F.struct("tree", "level", "place").alias("node"), "digest")
    fetched = wanted.join(found, "node", "left").groupBy("tree", "block", "group_place", "groups").agg(
        F.collect_list(F.when(F.col("digest").isNotNull(), F.struct("node.*", "digest"))).alias("nodes")
    )
    schema = T.StructType([leaves.schema["id"], *(T.StructField(c, T.StringType()) for c in ("leaf", "subroot", "root", "proof", "folded_root"))])
    proved = leaves.groupBy("tree", block).cogroup(fetched.groupBy("tree", "block")).applyInPandas(_prove, schema)
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))
