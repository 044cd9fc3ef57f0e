"""What the text operators share: reading id and text columns, and writing intermediate tables."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.session import new_work_dir, write_once


def texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The id and the whole text of each row, a null text as an empty one.

    Only these two columns are read, so further columns of ``docs`` may have any name.
    """
    return docs.select(
        F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text")
    )


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the session's shared folder and read back.

    Later jobs, and tasks repeated after a lost executor, start from the written table.
    """
    path = f"{new_work_dir(df.sparkSession, name)}-{uuid.uuid4().hex[:8]}"
    write_once(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bitmap_of(hashes: DataFrame, column: str, log2_bits: int) -> bytes:
    """A bitmap with the bit of each 64-bit hash set. Its size is fixed, however many hashes there are."""
    words = (
        hashes.select(
            F.shiftrightunsigned(F.col(column), 6).bitwiseAND((1 << (log2_bits - 6)) - 1).alias("word"),
            F.expr(f"shiftleft(1L, cast({column} & 63 as int))").alias("bit"),
        )
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
        .toPandas()
    )
    bitmap = np.zeros(1 << (log2_bits - 6), dtype=np.int64)
    bitmap[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64)
    return bitmap.tobytes()
