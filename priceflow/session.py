"""Session settings and shared folders.

Jobs that publish tables write under a folder the cluster shares: the
session's checkpoint directory (``spark.checkpoint.dir``), which also holds
reliable checkpoints. The library never picks a machine-local folder itself.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: instants shown in UTC, adaptive execution with skew splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Whether Spark drops the shuffle files of a query when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure(spark: SparkSession) -> None:
    """Apply the recommended session settings."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session that names none runs on one machine, whose own disk is
    then the shared folder: a fresh temporary folder is set as its checkpoint
    directory. On a cluster a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder the cluster shares"
            )
        root = tempfile.mkdtemp(prefix="priceflow-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point Spark's reliable checkpoints at the shared folder when they have no directory yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/checkpoints")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    ensure_checkpoint_dir(spark)
    return f"{shared_root(spark)}/priceflow/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def dropping_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Let writes inside drop their shuffle files as soon as they are done.

    Spark otherwise keeps them until the driver collects garbage, which may be long after a job of many steps has filled the disks.
    """
    kept = spark.conf.get(SHUFFLE_CLEANUP, "false") != "true"
    if kept:
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if kept:
            spark.conf.set(SHUFFLE_CLEANUP, "false")


def write_once(df: DataFrame, path: str, compression: str = "snappy") -> None:
    """Write ``df`` as Parquet to the new folder ``path`` and drop its shuffle files as soon as it is written."""
    with dropping_shuffle_files(df.sparkSession):
        df.write.mode("errorifexists").parquet(path, compression=compression)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a small, reused frame by writing it to the shared checkpoint folder.

    The frame is computed once, written as Parquet and read back, so later
    jobs (and retries after a lost executor) start from the written table.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    base = spark.sparkContext.getCheckpointDir()
    path = f"{base.rstrip('/')}/tables/{uuid.uuid4().hex}"
    write_once(df, path)
    return spark.read.schema(df.schema).parquet(path)
