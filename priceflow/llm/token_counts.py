"""Tokens per document, counted without materialising ids."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from priceflow.llm.rows import texts
from priceflow.llm.tokenizing import PieceCounter, loaded


def token_counts(
    docs: DataFrame, model_path: str, limit: int = 4096, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Bytes and tokens of each document under the SentencePiece model in ``model_path``.

    A worker keeps one table of pre-tokens and their piece counts; a document's count is the sum over
    its own pre-token frequencies. There is no shuffle, and the table's size is bounded.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit`` (more than
    ``limit`` tokens). A null or empty text has 0 bytes and 0 tokens; repeated rows stay repeated.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    rows = texts(docs, id_column, text_column).select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = loaded(PieceCounter, model)
        for batch in batches:
            tokens = [counter.count(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    schema = T.StructType([rows.schema["doc_id"], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return rows.mapInArrow(count, schema).withColumn("over_limit", F.col("n_tokens") > limit)
