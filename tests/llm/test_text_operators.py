"""The text operators against plain, brute-force versions on small tables. All texts are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from priceflow.llm.decontamination import benchmark_hits, without_passages
from priceflow.llm.html_text import extract_main_text
from priceflow.llm.language_model import text_log_probabilities
from priceflow.llm.packing import evolve, pack
from priceflow.llm.personal_data import find_personal_data, mask_personal_data
from priceflow.llm.quality import quality_scores
from priceflow.llm.similar_texts import one_of_each_group, similar_texts
from priceflow.llm.token_counts import token_counts
from priceflow.llm.vector_neighbours import near_vectors
from priceflow.llm.warc import archive_pages, read_bundles, read_record

rng = random.Random(5)
WORDS = ["".join(rng.choices("abcdefgéß", k=rng.randint(1, 12))) for _ in range(300)]


def prose(words: int) -> str:
    return " ".join(rng.choices(WORDS, k=words))


LONG = prose(200)
COPIES = [" ".join(w if rng.random() > 0.02 else "other" for w in LONG.split()) for _ in range(12)]
TEXTS = [None, "", "  \n", "one", "Two words", LONG, LONG, LONG.upper(), *COPIES, prose(3000), "x" * 20_000, "  a▁ b \n\n c ", *(prose(60) for _ in range(10))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, text, "clash", 1) for n, text in enumerate(TEXTS)] + [(5, LONG, "clash", 1), (None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, node string, n_hit int").repartition(3)


def tokenizer(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_token_counts_are_those_of_the_library(docs):
    path = tokenizer("piece_bpe_32k.model")
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=path)
    found = {r["doc_id"]: r["n_tokens"] for r in token_counts(docs, path).collect()}
    assert all(found[n] == len(library.encode(text or "")) for n, text in enumerate(TEXTS))


def test_packing_places_every_token_once(docs):
    rows = pack(docs, tokenizer("word_bpe_49k.json"), capacity=512).collect()
    filled: dict[int, list] = {}
    for row in rows:
        filled.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in filled.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 512
    assert len(filled) <= 1 + max(math.ceil(sum(r["length"] for r in rows) / 512), sum(r["length"] > 256 for r in rows))
    assert {r["doc_id"] for r in rows} == {*range(len(TEXTS)), None}


def test_long_pieces_are_packed_closely():
    numbers, lengths = random.Random(1), []
    for _ in range(200):  # three pieces that fill one sequence
        one = numbers.randint(520, 800)
        other = numbers.randint(520, min(1000, 2048 - one - 520))
        lengths += [one, other, 2048 - one - other]
    bins = evolve(lengths, [], 2048, patience=24, seed=1)
    assert sorted(item for bin_ in bins for item in bin_) == list(range(600))
    assert max(sum(lengths[item] for item in bin_) for bin_ in bins) <= 2048
    assert len(bins) <= 210  # best-fit decreasing alone needs 224


def test_similar_texts_match_all_pairs(docs):
    sets = {}
    for n, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[n] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {n: n for n in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = sorted((group[a], group[b]), reverse=True)
            group = {n: new if g == old else g for n, g in group.items()}
    rows = [r for r in similar_texts(docs).collect() if r["doc_id"] is not None]
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in rows} == {(n, len(sets[n]), group[n]) for n in sets}
    kept = [r["doc_id"] for r in one_of_each_group(docs).collect()]
    assert sorted(k for k in kept if k is not None) == sorted({group[n] for n in sets})


def test_benchmark_passages(spark, docs):
    passage = " ".join(LONG.split()[50:70])
    items = spark.createDataFrame([(1, passage), (2, "two WORDS"), (3, None), (4, prose(15) + " unseen")], "item_id long, text string")
    found = {r["doc_id"]: r for r in benchmark_hits(docs, items).collect()}
    assert (found[5]["n_hit"], found[5]["items"]) == (20, ["1"])
    assert (found[4]["n_hit"], found[4]["items"]) == (2, ["2"])
    assert found[0]["n_words"] == found[1]["n_hit"] == 0
    left = {r["doc_id"] for r in without_passages(docs, benchmark_hits(docs, items)).collect()}
    assert not left & {4, 5, 6} and {0, 1, 3} <= left


def test_personal_data(spark):
    text = "é mail a.b@example.com_x@y.org, card 4111 1111 1111 1111, not 4111 1111 1111 1112, +47 22 33 44 55, 10.0.0.255 and 10.0.0.256, IBAN GB82 WEST 1234 5698 7654 32"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "1" * 50_000 + "@")], "doc_id long, text string")
    found = {r["doc_id"]: [(s["kind"], text[s["start"] : s["end"]]) for s in r["spans"]] for r in find_personal_data(rows).collect()}
    assert found[1] == [
        ("email", "a.b@example.com"), ("email", "_x@y.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
        ("phone", "+47 22 33 44 55"), ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    assert found[2] == found[3] == []
    masked = {r["doc_id"]: r["text"] for r in mask_personal_data(rows).collect()}
    assert masked[2] is None and "card <card>, not 4111" in masked[1] and "example" not in masked[1]


def test_quality_learns_from_the_text(spark):
    rows = [(n, prose(40) if n % 2 else "BUY NOW!!! $$$ " * rng.randint(5, 40)) for n in range(400)]
    docs = spark.createDataFrame([*rows, (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(n, n % 2) for n in range(0, 300)], "doc_id long, label int")
    scores = {r["doc_id"]: r["score"] for r in quality_scores(docs, labels).collect()}
    assert all((scores[n] >= 0.5) == bool(n % 2) for n in range(300, 400)) and 0 <= scores[900] <= 1


def test_log_probabilities(docs):
    rows = text_log_probabilities(docs, held_out=F.col("doc_id") % 4 == 0).collect()
    words = {n: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None] for n, text in enumerate(TEXTS)}
    counts = Counter(w for n, own in words.items() if n % 4 for w in own) + Counter(words[5]) + Counter(["no", "id", None])
    total, distinct = sum(counts.values()), len(counts)
    for row in (r for r in rows if r["doc_id"] is not None):
        own = words[row["doc_id"]]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(row["base_score"], base) and row["score"] < 0


def test_main_text(spark):
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><a>Menu</a></nav><div class="ad">Buy</div>
        <article><h1>Head &amp; line</h1><p><b>First<br>part <p>Second</p><form>Name</form><p>End.</p><div class="comments"><p>Nice</p></div></article>
        <footer>Us</footer></body></html>"""
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "<div><p>Only text here.</p></div>")], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in extract_main_text(rows).collect()}
    assert found == {1: "Head & line\n\nFirst part\n\nSecond\n\nEnd.", 2: "", 3: "Only text here."}


def test_archive_round_trip(spark):
    body = "<p>æ" * 60
    rows = spark.createDataFrame([(3, "u v", body), (2, None, body), (1, "w", "short"), (4, "w", "short"), (5, "x", None)], "page_id long, url string, html string")
    bundles = archive_pages(rows)
    found = {r["record_id"]: r for r in read_bundles(bundles).collect()}
    assert bytes(found["page:2"]["payload"]).decode() == body and found["page:3"]["refers_to"] == "page:2"
    assert [found[f"page:{n}"]["record_type"] for n in range(1, 6)] == ["response", "response", "revisit", "response", "response"]
    bundle = bundles.first()
    entry = bundle["records"][0]
    assert read_record(bytes(bundle["data"]), entry["frame"], entry["place"], entry["length"])["record_id"] == entry["record_id"]


def test_near_vectors_match_all_pairs(spark):
    numbers = np.random.default_rng(3)
    centres = numbers.standard_normal((20, 16))
    vectors = [(centres[n % 20] + numbers.standard_normal(16) * 0.08).tolist() for n in range(200)]
    rows = [(n, vector, n % 2) for n, vector in enumerate(vectors)]
    rows += [(200, vectors[0], 0), (201, vectors[1], None), (202, [0.0] * 16, 0), (203, None, 0), (204, [float("nan")] * 16, 0), (205, [None] * 16, 1), (206, [], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    usable = {n: np.array(v) / np.linalg.norm(v) for n, v, label in rows[:201]}
    links = {n: sum(m != n and rows[m][2] == rows[n][2] and usable[n] @ usable[m] >= 0.98 for m in usable) for n in usable}
    found = {r["vec_id"]: r for r in near_vectors(table).collect()}
    assert {n: r["n_links"] for n, r in found.items()} == links | dict.fromkeys(range(201, 207), 0)
    assert found[200]["component_id"] == found[0]["component_id"] and found[203]["kept"]


def test_every_near_copy_of_a_centre_is_linked(spark):
    numbers = np.random.default_rng(4)
    away = numbers.standard_normal((3000, 256))
    away[:, 0] = 0
    away *= math.sqrt(1 - 0.985**2) / np.linalg.norm(away, axis=1, keepdims=True)
    away[:, 0] = 0.985  # the cosine to the centre; two copies have about 0.97
    centre = [1.0] + [0.0] * 255
    table = spark.createDataFrame([(0, centre, 1), *((n, v, 1) for n, v in enumerate(away.tolist(), 1))], "vec_id long, embedding array<double>, label int")
    near = away @ away.T >= 0.98
    found = {r["vec_id"]: r for r in near_vectors(table).collect()}
    assert found[0]["n_links"] == 3000 and {r["component_id"] for r in found.values()} == {0}
    assert [found[n]["n_links"] for n in range(1, 3001)] == near.sum(axis=1).tolist()  # itself stands for the centre


@pytest.mark.parametrize("operator", [similar_texts, find_personal_data, lambda d: text_log_probabilities(d, F.lit(False))])
def test_empty_table_gives_an_empty_result(docs, operator):
    assert operator(docs.limit(0)).count() == 0
