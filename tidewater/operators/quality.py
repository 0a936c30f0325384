"""Declarative data tests: not-null, unique, unique combination, and the gate.

A test counts its failures; it passes when there are none. Every test of a table
is one aggregation (the not-null tests of all columns share a single pass), and
results are stacked into one report of ``(test_name, column_list, failures,
passed)`` rows. Only that report, a handful of rows, ever reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["test_name", "column_list", "failures", "passed"]


class QualityGateFailed(RuntimeError):
    def __init__(self, report: list[tuple]):
        self.report = report
        failed = [r for r in report if not r[-1]]
        super().__init__(f"{len(failed)} data test(s) failed: {failed}")


def _report(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col("test_name").cast("string"),
        F.col("column_list").cast("string"),
        F.col("failures").cast("long"),
        (F.col("failures") == 0).alias("passed"),
    )


def not_null_tests(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """One row per column: failures = rows where the column is NULL (one pass)."""
    columns = list(columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit("not_null").alias("test_name"), F.lit(c).alias("column_list"),
                 F.col(f"_n{i}").alias("failures"))
        for i, c in enumerate(columns)
    ])).alias("t")).select("t.*")
    return _report(stacked)


def duplicate_groups(df: DataFrame, columns: Iterable[str], ignore_nulls: bool = False) -> DataFrame:
    """Groups of ``columns`` held by more than one row, with their row count.

    NULLs group together unless ``ignore_nulls`` drops rows with a NULL in any
    of the columns first (single-column uniqueness ignores NULL).
    """
    columns = list(columns)
    data = df.select(*columns)
    if ignore_nulls:
        data = data.dropna(subset=columns)
    return data.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def unique_test(df: DataFrame, column: str) -> DataFrame:
    """failures = values held by more than one row; NULL is ignored."""
    dup = duplicate_groups(df, [column], ignore_nulls=True)
    return _report(dup.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("unique").alias("test_name"), F.lit(column).alias("column_list"), "failures"))


def unique_combination_test(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """failures = combinations held by more than one row; NULLs group together."""
    columns = list(columns)
    dup = duplicate_groups(df, columns)
    return _report(dup.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("unique_combination").alias("test_name"), F.lit(",".join(columns)).alias("column_list"),
        "failures"))


def stack(reports: Iterable[DataFrame]) -> DataFrame:
    out = None
    for r in reports:
        out = r if out is None else out.unionByName(r)
    return out


def enforce(report: DataFrame) -> list[tuple]:
    """Collect a (small) report and raise after reporting if any test failed."""
    rows = [tuple(r) for r in report.collect()]
    if any(not r[-1] for r in rows):
        raise QualityGateFailed(rows)
    return rows


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count of every column and the row count, in one aggregation pass."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("long").alias("null_count"),
                 F.col("_rows").cast("long").alias("row_count"))
        for i, c in enumerate(cols)
    ])).alias("p")).select("p.*")
