"""Scalar column expressions used across the jobs. All are built-in Spark
expressions, evaluated inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fill_null_text(col: Column) -> Column:
    """Missing text becomes '' and everything else is kept verbatim as a string."""
    return F.coalesce(col.cast("string"), F.lit(""))


def concat_title(title: Column, subtitle: Column) -> Column:
    """title, one space, subtitle, with missing parts as ''; never trimmed."""
    return F.concat(fill_null_text(title), F.lit(" "), fill_null_text(subtitle))


def composite_key(name: Column, day: Column) -> Column:
    """'<name>-<yyyy-MM-dd>'; NULL if either part is NULL (unlike concat_ws)."""
    return F.concat(name, F.lit("-"), F.date_format(day, "yyyy-MM-dd"))


def slug_name(city: Column) -> Column:
    """Every space becomes '_'; other characters are kept."""
    return F.translate(city, " ", "_")


def extract_file_name(city: Column, day: Column) -> Column:
    """Landing name of one city's extract for one day: '<slug>_<yyyy-MM-dd>.csv'."""
    return F.concat(slug_name(city), F.lit("_"), F.date_format(day, "yyyy-MM-dd"), F.lit(".csv"))


def file_basename(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def text_preview(text: Column, length: int = 50) -> Column:
    """The first ``length`` characters, always followed by '...'."""
    return F.concat(F.substring(text, 1, length), F.lit("..."))


def next_day_text(day: Column) -> Column:
    """The following calendar day as ISO text."""
    return F.date_format(F.date_add(day, 1), "yyyy-MM-dd")


def date_offset(as_of, days: int) -> Column:
    """``as_of`` shifted by ``days``; ``as_of`` may be a date string, a date or a Column."""
    base = as_of if isinstance(as_of, Column) else F.lit(str(as_of)).cast("date")
    return F.date_add(base, days)
