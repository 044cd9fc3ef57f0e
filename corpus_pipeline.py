"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, written as Parquet and read again, and all but the last
return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceflow.llm.decontamination import benchmark_hits, without_passages
from priceflow.llm.packing import pack
from priceflow.llm.personal_data import mask_personal_data
from priceflow.llm.quality import quality_scores
from priceflow.llm.queries import table, tokenizer
from priceflow.llm.rows import written
from priceflow.llm.similar_texts import one_of_each_group


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    rejected = quality_scores(docs, labels).where("score < 0.5").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_text"))
    own_text = F.xxhash64(F.coalesce("text", F.lit("")))
    return docs.join(written(rejected.distinct(), "rejected"), docs["doc_id"].eqNullSafe(F.col("_id")) & (own_text == F.col("_text")), "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    return without_passages(docs, benchmark_hits(docs, table(spark, sf_dir, "benchmark")))


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return pack(docs, tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", mask_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
