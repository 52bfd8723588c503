"""A stored table of merged bars that deliveries update in place.

The table is partitioned by the month (or year) of the bar's date. A delivery holds the bars of a day, a few late ones and
some corrections, so a merge reads and rewrites a few periods and leaves the others alone.

A merge first writes the new content of its periods to a staging folder and notes
that in a log. It then replaces the periods by that copy and notes the end. A merge that stopped in between is
finished from its staged copy by the next one, so no bar is lost. Applying a delivery twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators.merge import MERGED_COLUMNS, latest_versions
from barwise.session import stored
from barwise.sources.files import read_parquet_if_present

_BARS = ("ticker string, date date, open double, high double, low double, close double, volume long, source string, "
         "source_id long, received_at timestamp, period string")
_LOG = "merge long, phase string, periods array<string>"


class BarTable:
    """Merged bars (``operators.merge.MERGED_COLUMNS``) under the folder ``root``, one per ticker and day.

    ``period`` is the date pattern that names a partition: ``yyyy-MM``, or ``yyyy`` for fewer and larger files.
    It must stay the same for one table.
    """

    def __init__(self, spark: SparkSession, root: str, period: str = "yyyy-MM"):
        self.spark = spark
        self.period = F.date_format("date", period).alias("period")
        self.root = root.rstrip("/")

    def _logged(self) -> dict[int, set[str]]:
        log = read_parquet_if_present(self.spark, f"{self.root}/log", _LOG)
        phases: dict[int, set[str]] = {}
        # Two short rows for each merge.
        for row in [] if log is None else log.select("merge", "phase").collect():
            phases.setdefault(row.merge, set()).add(row.phase)
        return phases

    def _log(self, merge: int, phase: str, periods: list[str]) -> None:
        self.spark.createDataFrame([(merge, phase, periods)], _LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def _write(self, bars: DataFrame, folder: str) -> None:
        bars.write.mode("overwrite").partitionBy("period").option("partitionOverwriteMode", "dynamic").parquet(f"{self.root}/{folder}")

    def _periods(self, bars: DataFrame) -> list[str]:
        # One row for each period of the calendar.
        return sorted(row.period for row in bars.select("period").distinct().collect())

    def _replace(self, merge: int) -> None:
        self._write(self.spark.read.schema(_BARS).parquet(f"{self.root}/staged/{merge}"), "bars")
        self._log(merge, "done", [])

    def merge(self, versions: DataFrame) -> list[str]:
        """Merge bar versions into the table and return the periods that were rewritten.

        A version replaces the stored one of its ticker and day if it ranks higher; new keys are added.
        """
        phases = self._logged()
        for merge in sorted(merge for merge, seen in phases.items() if "done" not in seen):
            self._replace(merge)
        number = max(phases, default=-1) + 1
        merged = versions.select(MERGED_COLUMNS)
        if self.read() is not None:
            merged = stored(merged, "delivered-bars")
            merged = merged.unionByName(self.read(self._periods(merged.select(self.period))))
        # Each period is written by few tasks, and a large one by several.
        balanced = latest_versions(merged).select(*MERGED_COLUMNS, self.period).hint("rebalance", F.col("period"))
        self._write(balanced, f"staged/{number}")
        staged = read_parquet_if_present(self.spark, f"{self.root}/staged/{number}", _BARS)
        periods = [] if staged is None else self._periods(staged)
        if not periods:
            return []
        self._log(number, "staged", periods)
        self._replace(number)
        return periods

    def read(self, periods: list[str] | None = None) -> DataFrame | None:
        """The stored bars (of ``periods``, if given), or None if there is no table yet."""
        bars = read_parquet_if_present(self.spark, f"{self.root}/bars", _BARS)
        if bars is None:
            return None
        return (bars if periods is None else bars.where(F.col("period").isin(periods))).select(MERGED_COLUMNS)
