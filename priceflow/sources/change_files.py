"""Read landed CSV change files with a fixed seven-column text schema.

Fields are bound by position and kept as text, so nothing is coerced or lost
on read: quoted commas, quotes and line breaks, padding and non-ASCII survive;
an empty unquoted field is null and a quoted empty field is empty text. The
files are read without header handling, and each file's first record is split
off as its header, so that one read yields both the rows and the header of
every file for the header check.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType

from priceflow.schemas import CHANGE_COLUMNS, CHANGE_FILE_TEXT
from priceflow.sources.snapshots import restore_empty

CSV_OPTIONS = {
    "header": "false",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "\u0000",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_malformed",
}

READ_SCHEMA = StructType(CHANGE_FILE_TEXT.fields + [StructField("_malformed", StringType(), True)])


@dataclass
class LandedFiles:
    """The rows and the manifest of a folder of change files."""

    rows: DataFrame
    """``file_name`` plus the seven text fields, header lines removed."""
    manifest: DataFrame
    """One row per file: ``file_name``, ``landed_at`` (modification time), ``header`` (null when empty)."""
    missing: list[str] = field(default_factory=list)
    """Listed file names that do not exist; they are skipped."""


def _qualified(spark: SparkSession, folder: str) -> str:
    """The folder with its file system's scheme and host."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString().rstrip("/")


def _folder_path(spark: SparkSession, folder: str) -> str:
    """The folder's absolute path component, as it appears in decoded file URIs."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toUri().getPath().rstrip("/")


def relative_name(file_uri: Column, folder_path: str) -> Column:
    """Path of a file relative to the folder, from a percent-encoded file URI."""
    decoded = F.url_decode(F.replace(file_uri, F.lit("+"), F.lit("%2B")))
    start = F.locate(folder_path + "/", decoded) + F.lit(len(folder_path) + 1)
    return decoded.substr(start, F.length(decoded))


def _reader(spark: SparkSession, multi_line: bool):
    return (
        spark.read.schema(READ_SCHEMA)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true" if multi_line else "false")
        .option("recursiveFileLookup", "true")
    )


def split_headers(records: DataFrame, folder_path: str) -> tuple[DataFrame, DataFrame]:
    """Split each file's first record off as its header line.

    ``records`` are CSV records of one read with ``_metadata`` available. A
    record's position comes from ``monotonically_increasing_id``, which grows
    with the row order inside a partition; the first block of every file starts
    its partition's run of that file, so the smallest id among records of block
    0 is the header. Only one small row per file is aggregated.

    A line with too many fields cannot be bound to the columns, so each of its fields is the whole line: its timestamps
    are malformed, which fails the file, and reports show the line. The last fields that a short line lacks are null.
    """
    staged = records.select(
        relative_name(F.col("_metadata.file_path"), folder_path).alias("file_name"),
        *CHANGE_COLUMNS,
        "_malformed",
        F.col("_metadata.file_modification_time").alias("_landed_at"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    first = (
        staged.filter(F.col("_block") == 0)
        .groupBy("file_name")
        .agg(F.min("_pos").alias("_header_pos"))
    )
    header_text = F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in CHANGE_COLUMNS])
    headers = (
        staged.join(F.broadcast(first), "file_name")
        .filter(F.col("_pos") == F.col("_header_pos"))
        .select(
            "file_name",
            F.col("_landed_at").alias("landed_at"),
            F.coalesce(F.col("_malformed"), header_text).alias("header"),
        )
    )
    rows = (
        staged.join(F.broadcast(first), "file_name")
        .filter(F.col("_pos") != F.col("_header_pos"))
        .select("file_name", *bound_fields(F.col("_malformed")))
    )
    return restore_empty(rows), headers


def field_count(line: Column) -> Column:
    """How many fields a CSV line has: its commas outside double quotes, and one."""
    outside = F.regexp_replace(line, '"[^"]*"', "")
    return F.length(outside) - F.length(F.replace(outside, F.lit(","), F.lit(""))) + 1


def bound_fields(malformed: Column) -> list[Column]:
    """The seven fields of a parsed line, each the whole line if it has too many."""
    too_long = F.when(field_count(malformed) > len(CHANGE_COLUMNS), malformed)
    return [F.coalesce(too_long, F.col(c)).alias(c) for c in CHANGE_COLUMNS]


def data_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines of files after their header (``file_name``, ``line_id``, ``line``), and each file's header.

    Blank lines are ignored. The first other line of a file is its header, null if there is none.
    """
    filled = F.col("line").rlike(r"\S")
    manifest = lines.groupBy("file_name").agg(
        F.min_by("line", F.when(filled, F.col("line_id"))).alias("header"), F.min(F.when(filled, F.col("line_id"))).alias("_header_id")
    )
    rows = lines.filter(filled).join(manifest.select("file_name", "_header_id"), "file_name").filter("line_id > _header_id")
    return rows.drop("_header_id"), manifest.drop("_header_id")


def parse_change_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Change rows and a manifest from files kept as lines: ``file_name``, ``line_id`` (their order) and ``line``.

    Rows have ``file_name``, ``fields`` (how many the line has) and the seven text fields, bound as :func:`split_headers` binds them.
    """
    rows, manifest = data_lines(lines)
    schema = ", ".join(f"{name} string" for name in READ_SCHEMA.names)
    parsed = rows.select("file_name", "line", F.from_csv("line", schema, CSV_OPTIONS).alias("_row"))
    fields = parsed.select("file_name", field_count(F.col("line")).alias("fields"), "_row.*")
    return restore_empty(fields.select("file_name", "fields", *bound_fields(F.col("_malformed")))), manifest


def malformed_lines(lines: DataFrame) -> DataFrame:
    """The lines that don't have seven fields, as they landed: ``file_name``, ``line_id``, ``fields`` and ``line``."""
    fields = field_count(F.col("line")).cast("int").alias("fields")
    return data_lines(lines)[0].select("file_name", "line_id", fields, "line").filter(F.col("fields") != len(CHANGE_COLUMNS))


def list_files(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Every file under ``folder`` (recursively), empty ones included: ``file_name``, ``landed_at``.

    Listing is file-system metadata that Spark's own file sources also gather
    on the driver; file contents are not read. Names starting with ``_`` or
    ``.`` (commit markers, checksums) are left out.
    """
    base = base or _folder_path(spark, folder)
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    found = []
    it = fs.listFiles(path, True)
    while it.hasNext():
        status = it.next()
        p = status.getPath()
        if p.getName().startswith(("_", ".")):
            continue
        full = p.toUri().getPath()
        found.append((full[len(base) + 1:], status.getModificationTime()))
    return spark.createDataFrame(found, "file_name string, mtime long").select(
        "file_name", F.timestamp_millis("mtime").alias("landed_at")
    )


def read_change_folder(
    spark: SparkSession,
    folder: str,
    files: list[str] | None = None,
    multi_line: bool = True,
) -> LandedFiles:
    """Read change files under ``folder`` as change rows plus a manifest.

    Without ``files`` every file under the folder is read (recursively). With
    an explicit list only those files are read; names with no file are
    reported in ``missing`` and skipped. ``multi_line`` allows quoted line
    breaks inside fields; it makes each file one task, so turn it off for very
    large files known to have none.
    """
    base = _folder_path(spark, folder)
    listing = list_files(spark, folder, base)
    missing: list[str] = []
    if files:
        wanted = spark.createDataFrame([(n,) for n in files], "file_name string")
        missing = [r["file_name"] for r in wanted.join(listing, "file_name", "left_anti").collect()]
        listing = listing.join(F.broadcast(wanted.distinct()), "file_name")
        paths = [f"{_qualified(spark, folder)}/{n}" for n in dict.fromkeys(files) if n not in set(missing)]
        if not paths:
            empty = spark.createDataFrame([], "file_name string, " + ", ".join(f"{c} string" for c in CHANGE_COLUMNS))
            return LandedFiles(rows=empty, manifest=listing.withColumn("header", F.lit(None).cast("string")), missing=missing)
        records = _reader(spark, multi_line).csv(paths)
    else:
        records = _reader(spark, multi_line).csv(folder)
    rows, headers = split_headers(records, base)
    manifest = listing.join(headers.select("file_name", "header"), "file_name", "left").select(
        "file_name", "landed_at", "header"
    )
    return LandedFiles(rows=rows, manifest=manifest, missing=missing)
