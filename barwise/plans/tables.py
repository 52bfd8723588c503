"""Loading the delivery tables of a data folder.

A data folder holds ``price_history``, ``price_updates`` and
``company_profiles`` as Parquet. The functions here take the folder as an
argument and give the typed views every report starts from.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from barwise.operators.returns import with_daily_return
from barwise.sources.deliveries import (
    read_company_profiles,
    read_price_history,
    read_price_updates,
    typed_bars,
    typed_fields,
    typed_updates,
)


# Typed columns a report reads besides open and close (projected at the scan).
DATE_ONLY = ("date",)
TICKER_ONLY = ("ticker",)
DATE_TICKER = ("date", "ticker")
DATE_VOLUME = ("date", "volume")
DATE_VOLUME_TICKER = ("date", "volume", "ticker")


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_price_history(spark, table_path(data_dir, "price_history"))


def raw_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_price_updates(spark, table_path(data_dir, "price_updates"))


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_company_profiles(spark, table_path(data_dir, "company_profiles"))


def bars(spark: SparkSession, data_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Typed bars, one per distinct record (all typed columns, or ``columns``)."""
    return typed_bars(raw_history(spark, data_dir), columns=columns)


def bar_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bars of all records, repeated ones included, for steps that keep one version of each bar anyway."""
    return raw_history(spark, data_dir).select("record_id", *typed_fields())


def updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed update lines, one per distinct update_id."""
    return typed_updates(raw_updates(spark, data_dir))


def returns(spark: SparkSession, data_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Typed bars with their intraday return (``columns`` limits the typed
    columns; open and close are always read)."""
    if columns is not None:
        columns = tuple(dict.fromkeys(("open", "close", *columns)))
    return with_daily_return(bars(spark, data_dir, columns))
