"""Yearly curves of many series: a trend and a season by least squares, and what lies off them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

YEAR = 365.25


def _terms(day: np.ndarray) -> np.ndarray:
    """1, days, and the sine and cosine of the yearly angle."""
    angle = 2 * np.pi * day / YEAR
    return np.column_stack((np.ones(len(day)), day, np.sin(angle), np.cos(angle)))


def _off_curve(points: pd.DataFrame) -> pd.DataFrame:
    day, y = points["day"].to_numpy(float), points["y"].to_numpy()
    terms = _terms(day)
    terms[:, 1] = (day - day.mean()) / YEAR  # the same curves, but well scaled
    level = y.mean()
    weights, _, rank, _ = np.linalg.lstsq(terms, y - level, rcond=1e-12)
    if rank < terms.shape[1]:
        return points.iloc[:0].assign(expected=0.0, anomaly=0.0, typical_anomaly=0.0)
    anomaly = y - level - terms @ weights
    return points.assign(expected=y - anomaly, anomaly=anomaly, typical_anomaly=np.sqrt(np.mean(anomaly**2)))


def anomalies(points: DataFrame, series: str, time: str, target: str, least_days: int = 365) -> DataFrame:
    """(series, time, target, expected, anomaly, typical_anomaly) for every point of series that tell a season.

    ``points`` holds one point at most for each series and date, without nulls, so a series is no larger than
    its calendar. Series that span fewer than ``least_days`` days, or whose points leave the curve
    undetermined, give no rows.
    """
    numbered = points.select(F.col(series).alias("series"), F.unix_date(time).alias("day"), F.col(target).cast("double").alias("y"))
    long = numbered.groupBy("series").agg((F.max("day") - F.min("day")).alias("span")).where(F.col("span") >= least_days)
    fields = ", ".join([f"series {dict(points.dtypes)[series]}", "day int", *(f"{c} double" for c in ("y", "expected", "anomaly", "typical_anomaly"))])
    found = numbered.join(long.select("series"), "series", "left_semi").groupBy("series").applyInPandas(_off_curve, fields)
    return found.select(F.col("series").alias(series), F.date_from_unix_date("day").alias(time), F.col("y").alias(target), "expected", "anomaly", "typical_anomaly")
