"""Replay forecasts from every past day, with bounds that follow from the errors known on that day.

A forecast made on one day uses the points of the days before it, within a sliding window: a straight
line whose slope is damped by how well the points support it, since a slope that noise alone could
explain only harms. Its bounds are quantiles of the errors that earlier forecasts of the same horizon,
in any series, had turned out to have by then. So bounds are lopsided where errors are, and need no
assumption on their distribution.

Windows partition by series and hold at most one point a day. Errors are counted in small steps for
each day, so what the quantiles are taken from grows with the calendar, not with the number of series.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW_DAYS = 60
ERROR_STEP = 0.05  # errors are counted in steps of this size; bounds are rounded outwards to it


def _damped_line(sums: Column) -> tuple[Column, Column]:
    """(level at day 0, slope) of a damped line, from sums over points (n, x, y, xx, xy, yy)."""
    n, mean_x, mean_y = sums["n"], sums["x"] / sums["n"], sums["y"] / sums["n"]
    sxx, sxy, syy = sums["xx"] - sums["x"] * mean_x, sums["xy"] - sums["x"] * mean_y, sums["yy"] - sums["y"] * mean_y
    slope = sxy / sxx
    noise = F.greatest(syy - slope * sxy, F.lit(0.0)) / (n - 2)
    # the slope's square against what chance adds to it
    damped = F.when((n > 2) & (slope != 0), slope * slope * slope / (slope * slope + noise / sxx)).otherwise(0.0)
    return mean_y - damped * mean_x, damped


def replay(points: DataFrame, series: str, time: str, target: str, horizon: int = 7, window_days: int = WINDOW_DAYS) -> DataFrame:
    """(series, day, horizon, last_value, forecast, actual) of every forecast whose day has a point.

    ``points`` holds one point at most for each series and date, without nulls. ``day`` is the number of
    the day on which the forecast is made, from the points of the ``window_days`` days that end with it.
    """
    numbered = points.select(series, F.unix_date(time).alias("day"), F.col(target).cast("double").alias("y"))
    by_day = Window.partitionBy(series).orderBy("day")
    x, y = F.col("day") - F.min("day").over(Window.partitionBy(series)), F.col("y")
    terms = {"n": F.lit(1.0), "x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    # running sums, less those of the days before the window, so that a day costs the same whatever the window's length
    running = numbered.withColumn("x", x).withColumns({f"s_{k}": v.cast("double") for k, v in terms.items()}).withColumn(
        "sums", F.struct(*(F.sum(f"s_{k}").over(by_day).alias(k) for k in terms)))
    held = running.withColumns({
        "before": F.last("sums").over(by_day.rangeBetween(Window.unboundedPreceding, -window_days)),
        "ahead": F.collect_list(F.struct("day", "y")).over(by_day.rangeBetween(1, horizon))})  # at most one for each day
    level, slope = _damped_line(F.struct(*((F.col(f"sums.{k}") - F.coalesce(F.col(f"before.{k}"), F.lit(0.0))).alias(k) for k in terms)))
    fitted = held.select(series, "day", "y", (level + slope * F.col("x")).alias("level"), slope.alias("slope"), "ahead")
    steps = F.col("next.day") - F.col("day")
    return fitted.withColumn("next", F.explode("ahead")).select(series, "day", steps.alias("horizon"), F.col("y").alias("last_value"),
                         (F.col("level") + F.col("slope") * steps).alias("forecast"), F.col("next.y").alias("actual"))


def _error_quantiles(level: float, least: int):
    def quantiles(counts: pd.DataFrame) -> pd.DataFrame:
        """Bounds of the errors known by each day, from (horizon, day, step, n)."""
        steps, at = np.unique(counts["step"], return_inverse=True)
        days, first = np.unique(counts["day"], return_index=True)
        known, rows, n = np.zeros(len(steps), np.int64), [], counts["n"].to_numpy()
        for a, b in zip(first, np.append(first[1:], len(counts))):
            np.add.at(known, at[a:b], n[a:b])
            below = np.cumsum(known)
            if below[-1] < least:
                rows.append((None, None))
                continue
            tail = (1 - level) / 2 * below[-1]
            low, high = np.searchsorted(below, tail, "right"), np.searchsorted(below, below[-1] - tail)
            rows.append(((steps[low] - 0.5) * ERROR_STEP, (steps[high] + 0.5) * ERROR_STEP))
        low, high = zip(*rows)
        return pd.DataFrame({"horizon": counts["horizon"].iloc[0], "day": days, "low": pd.Series(low, dtype=float), "high": pd.Series(high, dtype=float)})

    return lambda counts: quantiles(counts.sort_values("day", ignore_index=True))


def with_bounds(forecasts: DataFrame, level: float = 0.95, least: int = 100) -> DataFrame:
    """Add ``lower_bound`` and ``upper_bound`` to replayed forecasts.

    They hold ``level`` of the errors of this horizon known on the day of the forecast, and are null while
    fewer than ``least`` are known.
    """
    step = F.round((F.col("actual") - F.col("forecast")) / ERROR_STEP).cast("long")
    turned_out = forecasts.groupBy("horizon", (F.col("day") + F.col("horizon")).alias("day"), step.alias("step")).agg(F.count("*").alias("n"))
    made = forecasts.select("horizon", "day").distinct().select("horizon", "day", F.lit(0).cast("long").alias("step"), F.lit(0).cast("long").alias("n"))
    known = turned_out.union(made).groupBy("horizon").applyInPandas(_error_quantiles(level, least), "horizon int, day int, low double, high double")
    # one row for each calendar day and horizon
    return forecasts.join(F.broadcast(known), ["horizon", "day"]).withColumns({
        "lower_bound": F.col("forecast") + F.col("low"), "upper_bound": F.col("forecast") + F.col("high")}).drop("low", "high")


def score(forecasts: DataFrame, series: str) -> DataFrame:
    """Errors of forecasts and of the last value, and the share of actual values within bounds, by series and horizon."""
    inside = F.col("actual").between(F.col("lower_bound"), F.col("upper_bound"))
    return forecasts.groupBy(series, "horizon").agg(
        F.count("*").alias("n_forecasts"),
        F.avg(F.abs(F.col("actual") - F.col("last_value"))).alias("mae_last_value"),
        F.avg(F.abs(F.col("actual") - F.col("forecast"))).alias("mae_model"),
        F.count("lower_bound").alias("n_bounded"),
        F.avg(inside.cast("double")).alias("coverage"))
