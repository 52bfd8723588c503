"""barwise: daily stock-bar analytics on Spark.

From raw vendor deliveries of daily open/high/low/close/volume bars, barwise
builds typed bars, intraday returns, per-ticker running statistics, calendar
reports, volume and trading-activity rankings, company lookups, exports in
CSV/JSON/Parquet, incremental and streaming upkeep of the reports, and
elastic-net regressions of returns and opening prices.

Every operator is a function from DataFrame to DataFrame built on Spark SQL
expressions, windows, aggregates and MLlib, so it chains with
``DataFrame.transform`` and runs unchanged from a laptop to a cluster.
"""

__version__ = "0.1.0"
