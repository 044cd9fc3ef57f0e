"""Many edits of one text that are about as similar to each other as the limit says. All texts are made up for the test."""

from __future__ import annotations

import random
from itertools import combinations

from priceflow.llm import similar_texts as module


def test_a_large_family_is_compared_without_a_row_for_each_pair(spark, monkeypatch):
    rng = random.Random(3)
    base = [f"w{rng.randrange(10_000)}" for _ in range(300)]
    texts = [[word if rng.random() > 0.02 else f"e{rng.randrange(10_000)}" for word in base] for _ in range(90)]
    sets = [{tuple(words[k : k + 5]) for k in range(len(words) - 4)} for words in texts]
    group = list(range(len(texts)))
    for a, b in combinations(group[:], 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    assert 2 < len(set(group)) < len(texts)

    counts = []
    whole = module.remaining_pairs

    def counted(*args):
        pairs = whole(*args)
        counts.append(pairs.distinct().count())
        return pairs

    monkeypatch.setattr(module, "remaining_pairs", counted)
    monkeypatch.setattr(module, "BLOCK_TEXTS", 30, raising=False)
    docs = spark.createDataFrame([(n, " ".join(words)) for n, words in enumerate(texts)], "doc_id long, text string")
    found = {row["doc_id"]: row["component_id"] for row in module.similar_texts(docs).collect()}
    assert found == dict(enumerate(group))
    assert counts[0] < len(texts)


def test_texts_of_common_passages_give_no_pairs_unless_they_are_similar(spark, monkeypatch):
    rng = random.Random(5)
    passages = [" ".join(f"p{n}w{rng.randrange(10_000)}" for _ in range(30)) for n in range(8)]
    texts = [" ".join(passages[k] for k in chosen) for chosen in rng.sample(list(combinations(range(8), 3)), 20)]
    texts.append(texts[0].rsplit(" ", 5)[0])

    counts = []
    whole = module.verified

    def counted(pairs, *args):
        counts.append(pairs.distinct().count())
        return whole(pairs, *args)

    monkeypatch.setattr(module, "verified", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: row["component_id"] for row in module.similar_texts(docs).collect()}
    assert found == {n: n % 20 for n in range(21)}
    assert sum(counts) <= 2


def test_sketches_of_different_lengths_lose_no_similar_texts(spark):
    rng = random.Random(7)
    base = [f"w{rng.randrange(100_000)}" for _ in range(2500)]
    lengths = [400, 505, 530, 660, 860, 1010, 1040, 1400, 1780, 2040, 2060, 2500]
    docs = spark.createDataFrame([(n, " ".join(base[:length])) for n, length in enumerate(lengths)], "doc_id long, text string")
    sizes = [length - 4 for length in lengths]
    group = [0]
    for n in range(1, len(sizes)):
        group.append(group[-1] if 100 * sizes[n - 1] >= 75 * sizes[n] else n)
    assert 1 < len(set(group)) < len(group)
    assert {row["doc_id"]: row["component_id"] for row in module.similar_texts(docs).collect()} == dict(enumerate(group))
