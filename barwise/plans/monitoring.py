"""Watching the clean bars of a data folder: stored return quantiles and implausible bars.

Clean bars have one row per ticker and day, so windows over one ticker are small. The SQL beside a query
states its result in DuckDB's dialect over the folder's tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.functions.numeric import intraday_return_pct
from barwise.plans.history import CLEAN_BARS_CTE, clean_bars
from barwise.session import scratch_path

#: Values that a sketch keeps before it rounds ranks; a year of daily returns stays exact.
SKETCH_SIZE = 1000
QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75}


def monthly_return_summaries(bars: DataFrame) -> DataFrame:
    """One row per ticker and month: the number of returns, and a quantile sketch of them that can be merged."""
    returns = bars.select("ticker", F.trunc("date", "month").alias("month"), intraday_return_pct("open", "close").alias("daily_return"))
    return returns.groupBy("ticker", "month").agg(F.count("daily_return").alias("n"), F.kll_sketch_agg_double("daily_return", SKETCH_SIZE).alias("sketch"))


def trailing_quantiles(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Quantiles of each ticker's returns over ``months`` calendar months up to each month, from the summaries alone."""
    number = F.year("month") * 12 + F.month("month")
    trailing = Window.partitionBy("ticker").orderBy(number).rangeBetween(1 - months, 0)
    merged = summaries.select("ticker", "month", F.sum("n").over(trailing).alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).over(trailing).alias("sketch"))
    return merged.select("ticker", "month", "n", *[
        F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(rank))).alias(name) for name, rank in QUANTILES.items()])


RETURN_QUANTILE_STORE_SQL = "WITH " + CLEAN_BARS_CTE + """,
returns AS (SELECT ticker, date_trunc('month', date) AS month, (close - open) / NULLIF(open, 0) * 100 AS r FROM clean),
past_year AS (
  SELECT m.ticker, CAST(m.month AS DATE) AS month, count(r) AS n, list_sort(list(r) FILTER (r IS NOT NULL)) AS sorted
  FROM (SELECT DISTINCT ticker, month FROM returns) m
  JOIN returns x ON x.ticker = m.ticker AND x.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month
  GROUP BY ALL
)
SELECT ticker, month, n, sorted[CAST(ceil(n / 20) AS INT)] AS p05, sorted[CAST(ceil(n / 4) AS INT)] AS p25,
  sorted[CAST(ceil(n / 2) AS INT)] AS p50, sorted[CAST(ceil(n * 3 / 4) AS INT)] AS p75
FROM past_year"""


def return_quantile_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Return quantiles of every ticker over the year up to each month.

    Stores a summary per ticker and month under ``out_dir`` (a new scratch folder if none is given). The quantiles
    are read from the summaries; ``trailing_quantiles`` gives those of other ranges without the bars.
    """
    path = out_dir or scratch_path(spark, "return-summaries")
    summaries = monthly_return_summaries(clean_bars(spark, data_dir))
    summaries.write.mode("overwrite").parquet(path)
    return trailing_quantiles(spark.read.schema(summaries.schema).parquet(path))


def _neighbours(column: str) -> tuple[Column, Column]:
    """The values above 0 of the ticker's nearest earlier and later bars; a missing one is replaced by the other."""
    usable = F.when(F.col(column) > 0, F.col(column))

    def nearest(order: Column) -> Column:
        return F.last(usable, ignorenulls=True).over(Window.partitionBy("ticker").orderBy(order).rowsBetween(Window.unboundedPreceding, -1))

    earlier, later = nearest(F.col("date").asc()), nearest(F.col("date").desc())
    return F.coalesce(earlier, later), F.coalesce(later, earlier)


def implausible_bars(bars: DataFrame) -> DataFrame:
    """Bars whose prices contradict each other, or whose close or volume stands out from both neighbours."""
    (close_before, close_after), (volume_before, volume_after) = _neighbours("close"), _neighbours("volume")
    near = bars.select("*", close_before.alias("close_before"), close_after.alias("close_after"),
                       volume_before.alias("volume_before"), volume_after.alias("volume_after"))
    outside = [(F.col(price) < F.col("low")) | (F.col(price) > F.col("high")) for price in ("open", "close")]
    bad_range = (F.col("low") > F.col("high")) | outside[0] | outside[1]
    price_spike = (F.col("close") > 2 * F.greatest("close_before", "close_after")) | (2 * F.col("close") < F.least("close_before", "close_after"))
    volume_spike = F.col("volume") > 100 * F.greatest("volume_before", "volume_after").cast("decimal(19,0)")
    checks = {"bad_range": bad_range, "price_spike": price_spike, "volume_spike": volume_spike}
    flagged = near.select("ticker", "date", *[F.coalesce(check, F.lit(False)).alias(name) for name, check in checks.items()], "source", "source_id")
    return flagged.where("bad_range or price_spike or volume_spike")


SUSPECT_BARS_SQL = "WITH " + CLEAN_BARS_CTE + """,
positive AS (SELECT *, CASE WHEN close > 0 THEN close END AS c, CASE WHEN volume > 0 THEN CAST(volume AS HUGEINT) END AS v FROM clean),
near AS (
  SELECT *, last_value(c IGNORE NULLS) OVER earlier AS c1, first_value(c IGNORE NULLS) OVER later AS c2,
    last_value(v IGNORE NULLS) OVER earlier AS v1, first_value(v IGNORE NULLS) OVER later AS v2
  FROM positive
  WINDOW earlier AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    later AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
),
checked AS (
  SELECT ticker, date, low > high OR open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high AS bad_range,
    coalesce(close > 2 * greatest(c1, c2) OR close < least(c1, c2) / 2, false) AS price_spike,
    coalesce(volume > 100 * greatest(v1, v2), false) AS volume_spike, source, source_id
  FROM near
)
SELECT * FROM checked WHERE bad_range OR price_spike OR volume_spike"""


def suspect_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed but implausible clean bars, such as ones with a misplaced decimal point, to be checked with the vendor."""
    return implausible_bars(clean_bars(spark, data_dir))
