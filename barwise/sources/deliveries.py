"""Vendor deliveries: raw text schemas, readers and typed bars.

A delivery arrives as text exactly as the vendor wrote it. Readers declare an
all-text schema (never inferred), typing happens in one projection, and a
record delivered twice (same ``record_id`` or ``update_id``) counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.functions.parsing import parse_date, parse_long, parse_price

_TEXT = T.StringType()

BAR_TEXT_FIELDS = ["date", "open", "high", "low", "close", "volume", "ticker", "exchange"]

RAW_HISTORY_SCHEMA = T.StructType(
    [T.StructField("record_id", T.LongType())]
    + [T.StructField(name, _TEXT) for name in BAR_TEXT_FIELDS]
    + [T.StructField("source_file", _TEXT)]
)

RAW_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
    + [T.StructField(name, _TEXT) for name in BAR_TEXT_FIELDS]
)

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("ticker", _TEXT),
        T.StructField("company_name", _TEXT),
        T.StructField("Company_description", _TEXT),
        T.StructField("sector", _TEXT),
        T.StructField("exchange", _TEXT),
        T.StructField("listed_on", T.DateType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

TYPED_BAR_COLUMNS = ["date", "open", "high", "low", "close", "volume", "ticker"]


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> DataFrame:
    if fmt != "csv":
        return spark.read.schema(schema).format(fmt).load(path)
    # Columns are taken by the names in the header, all as text, whatever their order;
    # with enforceSchema off, a file with another header than the first one's fails.
    header = spark.read.option("header", True).csv(path).columns
    missing = [name for name in schema.names if name not in header]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    text = T.StructType([T.StructField(name, _TEXT) for name in header])
    rows = spark.read.schema(text).options(header=True, enforceSchema=False).csv(path)
    return rows.select([F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_price_history(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the bulk bar delivery with its declared all-text schema."""
    return _read(spark, path, RAW_HISTORY_SCHEMA, fmt)


def read_price_updates(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read later bar deliveries with their declared schema."""
    return _read(spark, path, RAW_UPDATES_SCHEMA, fmt)


def read_company_profiles(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the ticker dictionary."""
    return _read(spark, path, PROFILE_SCHEMA, fmt)


def typed_fields(columns=None) -> list:
    """The typed bar columns (all, or those named) as expressions over the raw
    text columns."""
    parsers = {"date": parse_date, "open": parse_price, "high": parse_price, "low": parse_price,
               "close": parse_price, "volume": parse_long, "ticker": F.col}
    names = [c for c in TYPED_BAR_COLUMNS if columns is None or c in columns]
    return [parsers[c](c).alias(c) for c in names]


def distinct_records(raw: DataFrame, key: str, columns: list[str] | None = None) -> DataFrame:
    """Keep one copy of each record, projected to ``columns`` (key included).

    A record delivered twice repeats with every column equal, so the distinct
    rows of any projection that contains the key are exactly one row per key.
    ``distinct`` is a hash aggregate on the row itself, with no aggregate
    buffers, and it has a map-side partial step. Copies collapse inside each
    input split before the shuffle, so even a record copied a great many times
    sends at most one row per split to its reducer.
    """
    cols = list(columns) if columns else list(raw.columns)
    if key not in cols:
        cols = [key, *cols]
    return raw.select(*cols).distinct()


def typed_bars(raw_history: DataFrame, keep: tuple[str, ...] = (),
               columns: tuple[str, ...] | None = None) -> DataFrame:
    """One typed bar per distinct ``record_id``.

    Malformed text becomes NULL and no row is dropped for a NULL. Restated
    records stay, so ``(ticker, date)`` may repeat. ``keep`` names raw columns
    to carry along unchanged (e.g. ``exchange``, ``source_file``). ``columns``
    limits the typed columns to those a report needs. The projection sits
    below the de-duplication, so the scan reads only those columns.
    """
    names = [c for c in TYPED_BAR_COLUMNS if columns is None or c in columns]
    raw = distinct_records(raw_history, "record_id", ["record_id", *names, *keep])
    return raw.select("record_id", *typed_fields(names), *keep)


def typed_updates(raw_updates: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed bar line per distinct ``update_id``, with its delivery stamps."""
    stamps = ["update_id", "batch_id", "received_at"]
    raw = distinct_records(raw_updates, "update_id", [*stamps, *TYPED_BAR_COLUMNS, *keep])
    return raw.select(*stamps, *typed_fields(), *keep)
