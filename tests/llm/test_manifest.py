"""The Merkle manifest against a plain tree in memory. All rows are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest

from priceflow.llm import manifest
from priceflow.llm.manifest import missing_nodes, prove_rows


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(digests: list[str]) -> list[list[str]]:
    found = [digests]
    while len(found[-1]) > 1:
        found.append([sha(*found[-1][k : k + 8]) for k in range(0, len(found[-1]), 8)])
    return found


def climb(tree: list[list[str]], place: int, digest: str) -> tuple[list[str], str]:
    """The siblings on the way up, and the root if the leaf had this digest."""
    siblings = []
    for level in tree[:-1]:
        first, own = place - place % 8, place % 8
        run = level[first : first + 8]
        siblings += run[:own] + run[own + 1 :]
        digest, place = sha(*run[:own], digest, *run[own + 1 :]), place // 8
    return siblings, digest


# Groups that fill no run, one run, a run and one more, and one of most rows; repeated rows, null ids, texts and groups.
ROWS = [(n, "xx", f"Text é {n}", f"text é {n}" if n % 3 else f"Text é {n}") for n in range(700)]
ROWS += [(n, g, f"T{n}", f"T{n}") for g, size in (("a", 1), ("b", 8), ("c", 9), ("é", 65), (None, 3)) for n in range(size)]
ROWS += [(5, "c", "T5", "t5")] * 3 + [(None, "b", None, None), (None, None, "", "x")]


@pytest.mark.parametrize("block_levels", [1, 4])
def test_roots_and_proofs_are_those_of_a_plain_tree(spark, monkeypatch, block_levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", block_levels)
    monkeypatch.setattr(manifest, "BLOCK", 8**block_levels)
    rows = spark.createDataFrame(ROWS, "tree long, level string, text string, copy string").repartition(5)
    found = prove_rows(rows, ["tree", "level", "text"], id_column="tree", group_column="level", copies={"text": "copy"})

    groups = {}
    for id_, group, text, copy in ROWS:
        groups.setdefault(group, []).append((id_ is not None, id_ or 0, leaf(id_, group, text), leaf(id_, group, copy), id_))
    names = sorted(groups, key=lambda g: b"" if g is None else b"=" + g.encode())
    trees = {g: levels([row[2] for row in sorted(groups[g])]) for g in names}
    top = levels([trees[g][-1][0] for g in names])
    wanted = []
    for n, group in enumerate(names):
        for place, row in enumerate(sorted(groups[group])):
            own, subroot = climb(trees[group], place, row[3])
            over, root = climb(top, n, subroot)
            wanted.append((row[4], row[2], trees[group][-1][0], top[-1][0], "".join(own + over), root, root == top[-1][0]))
    assert sorted(map(str, (tuple(r) for r in found.collect()))) == sorted(map(str, wanted))


def test_no_rows_and_a_single_row(spark):
    rows = spark.createDataFrame([(1, "g", None)], "id long, g string, text string")
    (only,) = prove_rows(rows, ["id", "text"], "id", "g").collect()
    assert only["leaf"] == only["root"] == leaf(1, None) and only["proof"] == "" and only["verified"]
    assert prove_rows(rows.limit(0), ["id", "text"], "id", "g").count() == 0


def test_missing_nodes_are_the_fewest():
    assert missing_nodes({0}, 1) == []
    assert missing_nodes(set(range(8)), 9) == [(1, 1)]
    assert missing_nodes({0, 8}, 10) == [(0, k) for k in range(1, 8)] + [(0, 9)]
