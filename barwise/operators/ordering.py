"""Report orderings and leading rows.

Sorted deliveries are global sorts (range-partitioned, then sorted per
partition). Leading rows are ``orderBy(...).limit(k)``, which Spark plans
as a per-partition top-k and a merge, never a full sort. NULLs go last in
descending orders and first in ascending ones.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_desc(df: DataFrame, key: str, *then: Column) -> DataFrame:
    """Global sort on one measure, largest first, NULLs last."""
    return df.orderBy(F.col(key).desc_nulls_last(), *then)


def sort_period_then_measure(df: DataFrame, period: str, measure: str) -> DataFrame:
    """Period ascending (NULL first), then the measure descending (NULLs last):
    the stocks of each period ranked by the measure."""
    return df.orderBy(F.col(period).asc_nulls_first(), F.col(measure).desc_nulls_last())


def report_head(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of a report in ``order``."""
    return df.orderBy(*order).limit(k)
