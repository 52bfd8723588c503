"""Risk, forecasts and momentum from clean bars.

Clean bars have one row per ticker and day, so windows over one ticker hold a few thousand
rows at most. Windows over all tickers of a month have no such bound; ranks within a month come from
``running_aggregates``, which spreads a month over many tasks.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.numeric import intraday_return_pct
from barwise.operators.running import RunningAgg, running_aggregates
from barwise.session import stored

FORECAST_FEATURES = ["daily_return", "mean_return_5", "mean_return_20", "volume"]


def close_returns(bars: DataFrame) -> DataFrame:
    """Each bar's ``close_return``, the percent change from the ticker's previous close above 0, and its ``fall`` from the highest
    close so far, in percent. Both are NULL where the close is 0, and the first bar has no return."""
    by_day = Window.partitionBy("ticker").orderBy("date")
    priced = bars.select("ticker", "date", F.when(F.col("close") > 0, F.col("close")).alias("close"))
    previous = F.last("close", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    peak = F.max("close").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return priced.select("ticker", "date", ((F.col("close") - previous) / previous * 100).alias("close_return"),
                         ((peak - F.col("close")) / peak * 100).alias("fall"))


def ticker_risk(bars: DataFrame) -> DataFrame:
    """Volatility, beta and worst fall of every ticker, from its closes above 0.

    The market return of a day is the plain mean of all returns on it. ``max_drawdown`` is the largest fall from a close to a
    later one, in percent.
    """
    steps = stored(close_returns(bars), "close-returns")

    # One row for each day.
    market = steps.groupBy("date").agg(F.avg("close_return").alias("market"))
    both = steps.join(F.broadcast(market), "date").withColumn("market", F.when(F.col("close_return").isNotNull(), F.col("market")))
    moments = both.groupBy("ticker").agg(
        F.count("close_return").alias("n_returns"), F.stddev_samp("close_return").alias("volatility"),
        F.covar_samp("close_return", "market").alias("covariance"), F.var_samp("market").alias("variance"),
        (F.max("market") > F.min("market")).alias("varies"), F.max("fall").alias("max_drawdown"))
    return moments.select("ticker", "n_returns", F.when(F.col("n_returns") > 1, F.col("volatility")).alias("volatility"),
                          F.when(F.col("varies"), F.col("covariance") / F.col("variance")).alias("beta"), "max_drawdown")


def forecast_rows(bars: DataFrame, cutoff: datetime.date) -> DataFrame:
    """One row per bar with a return: what is known on its day, and the return of the ticker's next such bar.

    ``split`` is 'next' where there is no next bar yet, 'train' where it is before ``cutoff``, else 'test'.
    """
    by_day = Window.partitionBy("ticker").orderBy("date")
    rows = bars.withColumn("daily_return", intraday_return_pct("open", "close")).where(F.col("daily_return").isNotNull())
    target = F.lead("date").over(by_day)
    split = F.when(F.col("target_date").isNull(), "next").when(F.col("target_date") < F.lit(cutoff), "train").otherwise("test")
    return rows.select(
        "ticker", "date", target.alias("target_date"), F.lead("daily_return").over(by_day).alias("label"), "daily_return",
        F.avg("daily_return").over(by_day.rowsBetween(-4, 0)).alias("mean_return_5"),
        F.avg("daily_return").over(by_day.rowsBetween(-19, 0)).alias("mean_return_20"),
        F.col("volume").cast("double").alias("volume")).withColumn("split", split)


def momentum_buckets(months: DataFrame, lookback: int = 6, buckets: int = 10) -> DataFrame:
    """What stocks earned in a month, by how they had done in the months before it.

    ``months`` holds monthly bars. For each month, tickers are ranked by last month's close over the one ``lookback``
    months earlier (ties by ticker) and cut into ``buckets`` groups, 1 being the weakest. ``avg_return`` is
    the mean percent change of the close in the month itself, ``growth`` what 1 invested in the group from the start has become.
    """
    present = months.select("month").distinct()
    closes = months.where(F.col("close") > 0).select("ticker", "month", "close", (F.year("month") * 12 + F.month("month")).alias("number"))
    by_month = Window.partitionBy("ticker").orderBy("number")
    earlier = F.max("close").over(by_month.rangeBetween(-lookback, -lookback))
    following = F.max("close").over(by_month.rangeBetween(1, 1))
    signals = closes.select("ticker", F.add_months("month", 1).alias("month"), (F.col("close") / earlier).alias("strength"),
                            ((following - F.col("close")) / F.col("close") * 100).alias("change"))
    # One row for each month.
    signals = signals.where(F.col("strength").isNotNull()).join(F.broadcast(present), "month")
    ranked = running_aggregates(signals, "month", [F.col("strength").asc(), F.col("ticker").asc()], [RunningAgg("rank", "count", "ticker")])
    ranked = stored(ranked, "momentum-ranks")
    sizes = ranked.groupBy("month").agg(F.count(F.lit(1)).alias("size"))
    bucket = (F.floor(buckets * (F.col("rank") - 1) / F.col("size")) + 1).cast("int")
    groups = ranked.join(F.broadcast(sizes), "month").groupBy("month", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_tickers"), F.avg("change").alias("avg_return"))
    so_far = Window.partitionBy("bucket").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    growth = F.product(1 + F.col("avg_return") / 100).over(so_far)
    return groups.select("month", "bucket", "n_tickers", "avg_return", F.coalesce(growth, F.lit(1.0)).alias("growth"))


def portfolio_losses(returns: DataFrame, sectors: DataFrame, scenarios: int = 200_000, days: int = 20, share: float = 0.05) -> DataFrame:
    """What an equally weighted portfolio of each sector could lose in ``days`` trading days.

    ``returns`` holds ticker, date and close_return, ``sectors`` the sector of each ticker once. Tickers without a sector are
    one portfolio, with the sector NULL. Each scenario draws days of the portfolio's past at random and compounds their returns.
    ``value_at_risk`` is the percent loss that the worst ``share`` of scenarios reach, ``expected_shortfall`` their mean loss. The draws
    are hashes of the scenario's number, so results repeat.
    """
    listed = returns.where(F.col("close_return").isNotNull()).join(sectors.select("ticker", "sector"), "ticker", "left")
    daily = listed.groupBy("sector", "date").agg(F.avg("close_return").alias("change"))
    # One value for each day of the calendar.
    history = daily.groupBy("sector").agg(F.transform(F.array_sort(F.collect_list(F.struct("date", "change"))), lambda day: 1 + day.change / 100).alias("growth"))
    tasks = 32
    spread = history.withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1)))).repartition("sector", "task")
    drawn = spread.withColumn("scenario", F.explode(F.sequence(F.col("task"), F.lit(scenarios - 1), F.lit(tasks))))

    def draw(value: Column, day: Column) -> Column:
        return value * F.get("growth", F.pmod(F.xxhash64("scenario", day), F.size("growth")).cast("int"))

    value = F.aggregate(F.sequence(F.lit(1), F.lit(days)), F.lit(1.0), draw)
    losses = drawn.select("sector", F.size("growth").cast("long").alias("n_days"), (100 - 100 * value).alias("loss"))
    # One number for each scenario, whatever the size of the tables.
    worst = losses.groupBy("sector", "n_days").agg(F.slice(F.sort_array(F.collect_list("loss"), asc=False), 1, int(share * scenarios)).alias("losses"))
    mean = F.aggregate("losses", F.lit(0.0), lambda total, loss: total + loss) / F.size("losses")
    return worst.select("sector", "n_days", F.element_at("losses", -1).alias("value_at_risk"), mean.alias("expected_shortfall"))
