"""The clean bar history of a data folder and what follows from it directly.

Each query takes ``(spark, data_dir)``. The SQL beside a query states its result
in DuckDB's dialect over the folder's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.operators import calendar, curation
from barwise.plans import tables
from barwise.session import scratch_path


def _price(name: str) -> str:
    grouped = f"regexp_full_match({name}, '[+-]?[0-9]{{1,3}}(,[0-9]{{3}})+([.][0-9]*)?')"
    text = f"CASE WHEN {grouped} THEN replace({name}, ',', '') ELSE {name} END"
    return f"CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST({text} AS DOUBLE) END AS {name}"


# Repaired and accepted records of both deliveries, and the clean bars made from them.
CLEAN_BARS_CTE = f"""
delivered AS (
  SELECT 'history' AS source, record_id AS source_id, CAST(NULL AS TIMESTAMP) AS received_at,
    date, open, high, low, close, volume, ticker FROM (SELECT DISTINCT * FROM price_history)
  UNION ALL
  SELECT 'update', update_id, CAST(received_at AS TIMESTAMP),
    date, open, high, low, close, volume, ticker FROM (SELECT DISTINCT * FROM price_updates)
),
repaired AS (
  SELECT source, source_id, received_at,
    CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(try_strptime(date, '%m/%d/%Y') AS DATE) END AS date,
    {_price("open")}, {_price("high")}, {_price("low")}, {_price("close")},
    CASE WHEN regexp_full_match(volume, '[+-]?[0-9]+') THEN TRY_CAST(volume AS BIGINT) END AS volume,
    regexp_extract(translate(trim(ticker, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '^[A-Z]{{5}}([.]B)?$') AS ticker
  FROM delivered
),
accepted AS (
  SELECT * FROM repaired WHERE ticker <> '' AND date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL
    AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
),
clean AS (
  SELECT ticker, date, open, high, low, close, volume, source, source_id FROM accepted
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY source = 'update' DESC, received_at DESC, source_id DESC) = 1
)
"""

CLEAN_BAR_HISTORY_SQL = "WITH " + CLEAN_BARS_CTE + "SELECT * FROM clean"


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.delivered_records(tables.raw_history(spark, data_dir), tables.raw_updates(spark, data_dir))


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean bars of both deliveries, as a plan that stores nothing."""
    return curation.clean_bars(_records(spark, data_dir))


def clean_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closes of the clean bars, laid out by ticker."""
    return curation.clean_closes(_records(spark, data_dir))


def clean_bar_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One clean bar per ticker and day from the history and all updates.

    Stores the bars under ``out_dir``/bars and the rejected records, with their raw
    text and the reason, under ``out_dir``/quarantine (a new scratch folder if no ``out_dir`` is given).
    """
    root = out_dir or scratch_path(spark, "clean-bars")
    records = _records(spark, data_dir)
    curation.rejected_records(records).write.mode("overwrite").parquet(f"{root}/quarantine")
    bars = curation.clean_bars(records)
    bars.write.mode("overwrite").parquet(f"{root}/bars")
    return spark.read.schema(bars.schema).parquet(f"{root}/bars")


MONTHLY_BARS_SQL = "WITH " + CLEAN_BARS_CTE + """
SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month, arg_min(open, date) AS open, max(high) AS high, min(low) AS low,
  arg_max(close, date) AS close, TRY_CAST(sum(CAST(volume AS HUGEINT)) AS BIGINT) AS volume, count(*) AS n_bars
FROM clean GROUP BY ALL"""


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One open-high-low-close-volume bar per ticker and calendar month, from the clean bars."""
    return calendar.monthly_bars(clean_bars(spark, data_dir))


MISSING_BAR_RUNS_SQL = "WITH " + CLEAN_BARS_CTE + """,
days AS (SELECT date, row_number() OVER (ORDER BY date) AS number FROM (SELECT DISTINCT date FROM clean)),
spans AS (SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM clean GROUP BY ticker),
lacking AS (
  SELECT ticker, d.date, number, number - row_number() OVER (PARTITION BY ticker ORDER BY number) AS run
  FROM spans JOIN days d ON d.date BETWEEN first_date AND last_date
  WHERE NOT EXISTS (FROM clean c WHERE c.ticker = spans.ticker AND c.date = d.date)
)
SELECT ticker, min(date) AS first_missing, max(date) AS last_missing, count(*) AS n_missing FROM lacking GROUP BY ticker, run"""


def missing_bar_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of trading days that a ticker's clean history lacks, to be requested from the vendor again."""
    return calendar.missing_runs(clean_bars(spark, data_dir))


BARS_AS_KNOWN_SQL = "WITH " + CLEAN_BARS_CTE + """,
versions AS (
  SELECT * FROM accepted QUALIFY row_number() OVER (PARTITION BY ticker, date, received_at ORDER BY source_id DESC) = 1
)
SELECT ticker, date, received_at AS known_from,
  lead(received_at) OVER (PARTITION BY ticker, date ORDER BY received_at NULLS FIRST) AS known_until,
  open, high, low, close, volume, source, source_id
FROM versions"""


def bars_as_known(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each clean bar with the time in which it counted.

    Stores the versions under ``out_dir`` (a new scratch folder if none is given).
    ``operators.curation.as_known_at`` reads the clean bars of any moment from them.
    """
    path = out_dir or scratch_path(spark, "bar-versions")
    versions = curation.known_versions(_records(spark, data_dir))
    versions.write.mode("overwrite").parquet(path)
    return spark.read.schema(versions.schema).parquet(path)
