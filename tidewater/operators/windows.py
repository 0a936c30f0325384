"""Per-series window metrics over daily tables.

All windows here partition by the series key and order by date. Applied to a
table that is unique per (series, date), a series holds at most one row per
calendar day, so one window partition is bounded by the number of days in the
series, however large the table grows. Windows that share the same partitioning
and ordering run in one exchange and one sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def moving_average(df: DataFrame, value: str, series: str = "location_name", order: str = "date",
                   rows: int = 7, name: str = "moving_avg_7d") -> DataFrame:
    """Mean of ``value`` over the current row and up to ``rows - 1`` rows before it.

    The frame counts rows, not days, so a gap in the dates does not shrink it.
    NULLs are skipped; a frame of only NULLs gives NULL.
    """
    w = Window.partitionBy(series).orderBy(order).rowsBetween(-(rows - 1), Window.currentRow)
    return df.withColumn(name, F.avg(value).over(w))


def cumulative_sum(df: DataFrame, value: str, series: str = "location_name", order: str = "date",
                   name: str = "cumulative_rainfall") -> DataFrame:
    """Running total of ``value`` over the rows whose order value is <= this row's.

    This is the SQL default frame (RANGE UNBOUNDED PRECEDING), so rows tied on the
    order column share one total. NULLs are skipped; NULL until a value appears.
    """
    w = Window.partitionBy(series).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(value).over(w))


def weather_metrics_of(daily: DataFrame) -> DataFrame:
    """7-row moving average of temp_mean and running rainfall per location and day."""
    out = moving_average(daily.select("location_name", "date", "temp_mean", "precipitation"), "temp_mean")
    out = cumulative_sum(out, "precipitation")
    return out.select("location_name", "date", "temp_mean", "moving_avg_7d", "cumulative_rainfall")


def day_gaps(df: DataFrame, series: str, day: str, name: str = "missing_date") -> DataFrame:
    """Every calendar day between a series' first and last day that has no row.

    Each row looks at the next present day of its series; only the days strictly
    between the two are generated, so the output is proportional to the gaps and
    no anti-join against a full calendar is needed. Repeated days are harmless.
    """
    days = df.select(series, day).where(F.col(day).isNotNull())
    w = Window.partitionBy(series).orderBy(day)
    nxt = days.withColumn("_next", F.lead(day).over(w))
    gaps = nxt.where(F.datediff("_next", day) > 1)
    return gaps.select(
        series,
        F.explode(F.sequence(F.date_add(day, 1), F.date_sub("_next", 1))).alias(name),
    )
