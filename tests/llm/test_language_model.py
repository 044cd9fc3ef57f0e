"""The language model tells words apart outside the most common ones too."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from priceflow.llm.language_model import CLASS_SIZE, FREQUENT, OTHER, Tokens, text_log_probabilities, untrained


def test_uncommon_words_depend_on_the_words_before_them(spark):
    rng = random.Random(7)
    common = [f"common{n}" for n in range(FREQUENT) for _ in range(16)]
    pairs = [f"left{n} right{n}" for n in range(1500)] * 8
    rng.shuffle(common)
    rng.shuffle(pairs)
    texts = [" ".join(common[n::100] + pairs[n::100]) for n in range(100)]
    kept = " ".join(f"left{n} right{n}" for n in range(0, 1500, 5))
    swapped = " ".join(f"left{n} right{(n + 5) % 1500}" for n in range(0, 1500, 5))
    docs = spark.createDataFrame(list(enumerate([kept, swapped, *texts])), "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: r for r in text_log_probabilities(docs, held_out=F.col("doc_id") < 2).collect()}
    assert abs(found[0]["base_score"] - found[1]["base_score"]) < 1e-6
    assert found[0]["score"] > found[1]["score"] + 50


def test_probabilities_of_all_words_and_leaves_add_up_to_one():
    weights = untrained(np.arange(FREQUENT + 1), 32 * CLASS_SIZE**2)
    rng = np.random.default_rng(1)
    for table in (weights.classes, weights.members):
        table[:] = rng.standard_normal(table.shape)
    leaves = np.arange(CLASS_SIZE**weights.levels, dtype=np.uint64) << np.uint64(64 - 5 * weights.levels)
    word = np.concatenate([np.zeros(FREQUENT, np.uint64), leaves])
    number = np.concatenate([np.arange(FREQUENT), np.full(len(leaves), OTHER)])
    same = np.ones(len(word), np.uint64)
    tokens = Tokens(word, same * np.uint64(5), same * np.uint64(9), number, same.astype(np.int64))
    assert weights.levels == 2 and abs(np.exp(weights.log_probability(tokens)).sum() - 1) < 1e-4
