"""Near-duplicate embeddings by comparing all vectors of a label, block against block.

No order or projection tells all close vectors of many dimensions from the others, so every pair is compared. The time grows
with the square of a label's distinct vectors; a task holds two blocks, whatever the size of the label.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.llm.components import components
from priceflow.llm.rows import written


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """The vectors, all of one length, as rows of norm 1 in double precision."""
    found = np.stack(vectors.to_numpy()).astype(np.float64)
    found /= np.abs(found).max(axis=1, keepdims=True)  # keeps the squares of tiny or huge values finite
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def group_starts(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and each column of a link matrix, the first row that it is connected with, or -1 without links."""
    rows, columns = np.full(near.shape[0], -1), np.full(near.shape[1], -1)
    for start in np.flatnonzero(near.any(axis=1)):
        reached = np.array([start]) if rows[start] < 0 else np.array([], dtype=np.int64)
        while len(reached):  # each row and column is followed once
            rows[reached] = start
            across = np.flatnonzero(near[reached].any(axis=0) & (columns < 0))
            columns[across] = start
            reached = np.flatnonzero(near[:, across].any(axis=1) & (rows < 0))
    return rows, columns


def compared(vectors: DataFrame, similarity: float, block_size: int) -> DataFrame:
    """``node, near, start``: every vector against all others of its label and length.

    Vectors are cut into blocks of about ``block_size``, and each pair of blocks is one matrix product. For each pair, a vector
    has one row if it has links there: the copies that it is linked with, and one vector that these links connect it with. No
    pair of vectors becomes a row.
    """
    sizes = written(vectors.groupBy("label", "dims").agg(F.ceil(F.count("*") / block_size).alias("blocks")), "sizes")
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    dealt = (
        vectors.join(sizes, ["label", "dims"])
        .select("label", "dims", "node", "copies", "vector", block.alias("block"), F.explode(F.expr("sequence(0L, blocks - 1)")).alias("other"))
        .withColumns({"one": F.least("block", "other"), "two": F.greatest("block", "other")})
    )

    def linked(pair: pd.DataFrame) -> pd.DataFrame:
        same = pair["one"].iloc[0] == pair["two"].iloc[0]
        left = pair[pair["block"] == pair["one"]]
        right = left if same else pair[pair["block"] == pair["two"]]
        if left.empty or right.empty:
            return pd.DataFrame({"node": [], "near": [], "start": []}, dtype=np.int64)
        units = unit_rows(left["vector"])
        near = units @ (units if same else unit_rows(right["vector"])).T >= similarity
        nodes, copies = left["node"].to_numpy(), left["copies"].to_numpy()
        if same:
            np.fill_diagonal(near, True)  # a vector's row and its column belong together
        rows, columns = group_starts(near)
        found = [pd.DataFrame({"node": nodes, "near": near @ right["copies"].to_numpy() - same * copies, "start": nodes[rows]})]
        if not same:
            found.append(pd.DataFrame({"node": right["node"].to_numpy(), "near": copies @ near, "start": nodes[columns]}))
        return pd.concat(found).query("near > 0")

    return dealt.groupBy("label", "dims", "one", "two").applyInPandas(linked, "node long, near long, start long")


def near_vectors(
    embeddings: DataFrame,
    similarity: float = 0.98,
    block_size: int = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``similarity``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (the
    smallest id reachable by links) and ``kept`` (whether that is its own id). Rows with a null label, and vectors
    that are null, empty, zero or hold a null or non-finite value, are linked with nothing. Identical vectors are
    linked with each other and compared as one.
    """
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col(label_column).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = embeddings.select(
        F.col(id_column).alias("vec_id"),
        F.when(usable, F.col(label_column).cast("string")).alias("label"),
        F.when(usable, vector).alias("vector"),
    )
    distinct = written(
        rows.where("vector is not null")
        .groupBy("label", "vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .select(F.monotonically_increasing_id().alias("node"), F.size("vector").alias("dims"), "*"),
        "vectors",
    )
    links = written(compared(distinct, similarity, block_size), "links")
    joined = components(links.select(F.col("node").alias("a"), F.col("start").alias("b")))
    members = written(distinct.select("node", "first_id").join(joined, "node"), "members")
    firsts = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    counts = links.groupBy("node").agg(F.sum("near").alias("near"))
    linked = members.join(counts, "node").join(firsts, "component").select("node", "near", "component_id")
    known = written(
        distinct.join(linked, "node", "left").select(
            "label",
            "vector",
            (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "first_id").alias("component_id"),
        ),
        "linked",
    )
    found = rows.join(known, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
