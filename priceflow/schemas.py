"""Table schemas, keys and fixed values shared by every job.

All timestamps are instants (``TimestampType``); prices are exact decimals.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The seven columns of a change file, in file order.
CHANGE_COLUMNS = ["id", "item", "price", "currency", "created_at", "updated_at", "system_timestamp"]

# The header line a change file must carry, exactly.
CHANGE_HEADER = ",".join(CHANGE_COLUMNS)

# Name under which the item ingest writes its checkpoints.
INGEST_PIPELINE = "item_prices_ingestion"

# Checkpoint seeded into an absent log: 1900-01-01T01:01:00+01:00.
SEED_CHECKPOINT_SQL = "TIMESTAMP'1900-01-01 00:01:00+00:00'"

PRICE_TYPE = DecimalType(10, 2)
RATE_TYPE = DecimalType(27, 21)
CONVERTED_TYPE = DecimalType(18, 2)

# Raw change rows: the file they came from plus seven text fields.
RAW_CHANGES = StructType(
    [StructField("file_name", StringType(), False)]
    + [StructField(c, StringType(), True) for c in CHANGE_COLUMNS]
)

# Seven text fields as read from a change file, bound by position.
CHANGE_FILE_TEXT = StructType([StructField(c, StringType(), True) for c in CHANGE_COLUMNS])

ITEM_PRICES = StructType(
    [
        StructField("id", StringType(), False),
        StructField("item", StringType(), False),
        StructField("price", PRICE_TYPE, False),
        StructField("currency", StringType(), False),
        StructField("created_at", TimestampType(), False),
        StructField("updated_at", TimestampType(), False),
        StructField("system_timestamp", TimestampType(), False),
    ]
)
ITEM_COLUMNS = [f.name for f in ITEM_PRICES.fields]

MANIFEST = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("landed_at", TimestampType(), True),
        StructField("header", StringType(), True),
    ]
)

CHECKPOINT_LOG = StructType(
    [
        StructField("id", LongType(), False),
        StructField("pipeline_name", StringType(), False),
        StructField("last_system_timestamp", TimestampType(), False),
        StructField("updated_at", TimestampType(), False),
    ]
)
CHECKPOINT_COLUMNS = [f.name for f in CHECKPOINT_LOG.fields]

# The log as kept by the table store: which snapshot a row publishes and which file it applied.
STORE_LOG = StructType(
    CHECKPOINT_LOG.fields
    + [
        StructField("snapshot_path", StringType(), True),
        StructField("file_name", StringType(), True),
    ]
)

CURRENCIES = StructType(
    [
        StructField("code", StringType(), False),
        StructField("name", StringType(), False),
        StructField("symbol", StringType(), True),
    ]
)

RATES = StructType(
    [
        StructField("base_currency", StringType(), False),
        StructField("target_currency", StringType(), False),
        StructField("exchange_rate", RATE_TYPE, False),
    ]
)

CURRENCY_RESPONSES = StructType(
    [
        StructField("refresh_id", LongType(), False),
        StructField("fetched_at", TimestampType(), False),
        StructField("status", IntegerType(), False),
        StructField("body", StringType(), True),
    ]
)

RATE_RESPONSES = StructType(
    [
        StructField("refresh_id", LongType(), False),
        StructField("base_currency", StringType(), False),
        StructField("fetched_at", TimestampType(), False),
        StructField("status", IntegerType(), False),
        StructField("body", StringType(), True),
    ]
)
