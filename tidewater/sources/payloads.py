"""Landed daily-weather API payloads: validation and flattening.

A payload holds scalars plus a ``daily`` struct of parallel arrays: ``time`` and one
array per measure, where element i of every array belongs to ``time[i]``. The mean
temperature is only present when it was requested, so a NULL mean array is valid.

Flattening is a per-row ``posexplode`` with positional lookups: it runs inside the
scan stage with no shuffle. Copies of a landed payload share its ``payload_id``, so
deduplication keys on that id alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.current import latest_by

# Arrays of the `daily` object that a usable payload must carry, as the API names them.
REQUIRED_ARRAYS = ["time", "temperature_2m_max", "temperature_2m_min", "precipitation_sum", "weather_code"]
OPTIONAL_ARRAYS = ["temperature_2m_mean"]

# API array name -> column name in the daily table.
MEASURE_NAMES = {
    "temperature_2m_max": "temp_max",
    "temperature_2m_min": "temp_min",
    "temperature_2m_mean": "temp_mean",
    "precipitation_sum": "precipitation",
    "weather_code": "weather_code",
}

FLAT_COLUMNS = [
    "payload_id", "fetched_at", "location_name", "latitude", "longitude", "date",
    "temp_max", "temp_min", "temp_mean", "precipitation", "weather_code",
]


def invalid_reason(daily: Column | None = None) -> Column:
    """'null_daily', 'null_array', 'ragged' or NULL for a flattenable payload."""
    daily = F.col("daily") if daily is None else daily
    n = F.size(daily["time"])
    any_null = None
    for name in REQUIRED_ARRAYS:
        cond = daily[name].isNull()
        any_null = cond if any_null is None else (any_null | cond)
    ragged = None
    for name in REQUIRED_ARRAYS[1:] + OPTIONAL_ARRAYS:
        cond = daily[name].isNotNull() & (F.size(daily[name]) != n)
        ragged = cond if ragged is None else (ragged | cond)
    return (
        F.when(daily.isNull(), F.lit("null_daily"))
        .when(any_null, F.lit("null_array"))
        .when(ragged, F.lit("ragged"))
    )


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """Collapse re-landed copies: rows with one payload_id are copies of each other."""
    return payloads.dropDuplicates(["payload_id"])


def invalid_payloads(payloads: DataFrame) -> DataFrame:
    """One row per distinct payload that cannot be flattened, with the reason."""
    checked = payloads.select("payload_id", "location_name", invalid_reason().alias("reason"))
    return checked.where(F.col("reason").isNotNull()).dropDuplicates(["payload_id"])


def valid_payloads(payloads: DataFrame) -> DataFrame:
    return payloads.where(invalid_reason().isNull())


def flatten(payloads: DataFrame) -> DataFrame:
    """One row per payload and array position; callers pass valid payloads only.

    NULL elements stay NULL (never NaN); a NULL mean array gives NULL temp_mean;
    empty arrays give no rows; ``time`` is parsed as an ISO date.
    """
    arrays = [F.coalesce(F.col(f"daily.{api}"), F.array()) for api in MEASURE_NAMES]
    days = payloads.select(
        "payload_id", "fetched_at", "location_name", "latitude", "longitude",
        F.inline(F.arrays_zip("daily.time", *arrays)).alias("_time", *MEASURE_NAMES.values()),
    )
    return days.withColumn("date", F.to_date("_time", "yyyy-MM-dd")).select(*FLAT_COLUMNS)


def flatten_valid(payloads: DataFrame) -> DataFrame:
    """Deduplicate, drop invalid payloads and flatten the rest."""
    return flatten(valid_payloads(distinct_payloads(payloads)))


def newest_payload_per_location(payloads: DataFrame) -> DataFrame:
    """The valid payload with the latest fetched_at per location (ties: higher id)."""
    heads = valid_payloads(payloads).select("location_name", "fetched_at", "payload_id")
    winners = latest_by(heads, ["location_name"], ["fetched_at", "payload_id"], ["payload_id"])
    return distinct_payloads(payloads.join(winners.select("payload_id"), "payload_id", "left_semi"))


def refreshed_daily(payloads: DataFrame) -> DataFrame:
    """The daily table rebuilt from each location's newest valid payload."""
    flat = flatten(newest_payload_per_location(payloads))
    return flat.select("location_name", "latitude", "longitude", "date",
                       "temp_max", "temp_min", "temp_mean", "precipitation", "weather_code")


def latest_payload_days(payloads: DataFrame) -> DataFrame:
    """Per (location, day), the values of the most recent valid payload covering it."""
    return latest_days(flatten(valid_payloads(payloads)))  # repeated payloads don't change a maximum


def latest_days(flat: DataFrame) -> DataFrame:
    """Of flattened payloads, the values with the latest fetch per location and day."""
    values = ["latitude", "longitude", "temp_max", "temp_min", "temp_mean", "precipitation",
              "weather_code", "fetched_at", "payload_id"]
    best = latest_by(flat, ["location_name", "date"], ["fetched_at", "payload_id"], values)
    return best.select("location_name", "latitude", "longitude", "date", "temp_max", "temp_min",
                       "temp_mean", "precipitation", "weather_code", "fetched_at", "payload_id")


def payload_corrections(payloads: DataFrame) -> DataFrame:
    """Location-days whose measures were revised between fetches.

    Two aggregations, both with map-side partial aggregation: first per
    (location, day, value tuple), then per (location, day).
    """
    flat = flatten_valid(payloads)
    tup = F.struct(*[F.col(c) for c in ["temp_max", "temp_min", "temp_mean", "precipitation", "weather_code"]])
    order = F.struct("fetched_at", "payload_id", "temp_max")
    per_version = flat.groupBy("location_name", "date", tup.alias("_tuple")).agg(
        F.count(F.lit(1)).alias("_n"), F.min(order).alias("_first"), F.max(order).alias("_last"))
    per_day = per_version.groupBy("location_name", "date").agg(
        F.sum("_n").alias("n_fetches"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
    )
    return per_day.where((F.col("n_fetches") >= 2) & (F.col("n_versions") >= 2)).select(
        "location_name", "date", F.col("n_fetches").cast("long"), F.col("n_versions").cast("long"),
        F.col("_first.temp_max").alias("first_temp_max"), F.col("_last.temp_max").alias("last_temp_max"))
