"""The operators of this package over a folder of Parquet tables, each a function of ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from priceflow.llm.byte_bpe import decode_tokens, encode_texts
from priceflow.llm.decontamination import benchmark_hits
from priceflow.llm.html_text import extract_main_text
from priceflow.llm.language_model import text_log_probabilities
from priceflow.llm.packing import pack
from priceflow.llm.personal_data import find_personal_data
from priceflow.llm.quality import quality_scores
from priceflow.llm.similar_texts import similar_texts
from priceflow.llm.token_counts import token_counts
from priceflow.llm.vector_neighbours import near_vectors
from priceflow.llm.warc import archive_pages, read_bundles

BASE_KINDS = ("email", "ip", "card", "phone")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(key: Column, folds: int) -> Column:
    """The fold of a row by its id."""
    return F.crc32(key.cast("string")) % folds


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 4096 tokens."""
    return token_counts(table(spark, folder, "documents"), tokenizer("piece_bpe_32k.model"), limit=4096)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in 10-word passages of benchmark items, and in which items."""
    hits = benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark"), window=10)
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number_of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(number_of, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labels of two of three folds."""
    labels = table(spark, folder, "labels").where(fold(F.col("doc_id"), 3) != 1).select("doc_id", F.col("quality").alias("label"))
    scores = quality_scores(table(spark, folder, "documents"), labels)
    held_out = F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False)).alias("held_out")
    return scores.select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(table(spark, folder, "pages"))


def document_log_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of six of seven folds."""
    return text_log_probabilities(table(spark, folder, "documents"), held_out=fold(F.col("doc_id"), 7) == 2)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 5-word shingles have a Jaccard similarity of 0.75 or more."""
    return similar_texts(table(spark, folder, "documents"), percent=75, shingle_words=5).select("doc_id", "n_shingles", "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return pack(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), capacity=2048, end_id=0)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every web page, then list the records that the archive holds."""
    pages = table(spark, folder, "pages")
    kind = pages.schema["page_id"].dataType

    def page(record: str) -> Column:
        return F.nullif(F.regexp_replace(record, "^page:", ""), F.lit("")).cast(kind)

    return read_bundles(archive_pages(pages)).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of equal label with a cosine of 0.98 or more."""
    return near_vectors(table(spark, folder, "embeddings"), similarity=0.98)


def document_byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level tokens and of the text that they decode to."""
    ranks = tokenizer("byte_bpe_50k.tiktoken")
    decoded = decode_tokens(encode_texts(table(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
