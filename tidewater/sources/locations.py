"""The configured location set and the API requests built from it.

The configuration maps a location name to ``[latitude, longitude]``. It arrives
either as a JSON map (``from_json`` + ``explode``) or already exploded to one row
per name; both end up as (location_name, latitude, longitude).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import date_offset

# Daily measures requested from the weather API, in request order.
DAILY_MEASURES = ["temperature_2m_max", "temperature_2m_min", "temperature_2m_mean", "precipitation_sum",
                  "weather_code"]
# Time zone in which the API reports calendar days.
REQUEST_TIMEZONE = "America/Los_Angeles"
TRAILING_DAYS = 60


def _well_formed(coords: Column) -> Column:
    return (F.size(coords) == 2) & F.get(coords, 0).isNotNull() & F.get(coords, 1).isNotNull()


def from_json_map(config: DataFrame, column: str = "value") -> DataFrame:
    """Explode a JSON map ``{name: [lat, lon]}`` held in a string column into rows."""
    parsed = config.select(F.explode(F.from_json(F.col(column), "map<string,array<double>>"))
                           .alias("location_name", "coords"))
    return parsed


def expand(locations: DataFrame) -> DataFrame:
    """(location_name, latitude, longitude) for rows with exactly two non-NULL coordinates."""
    ok = locations.where(F.coalesce(_well_formed(F.col("coords")), F.lit(False)))
    return ok.select("location_name", F.get("coords", 0).alias("latitude"), F.get("coords", 1).alias("longitude"))


def malformed(locations: DataFrame) -> DataFrame:
    """Rows left out of ``expand``, with the reason."""
    reason = (F.when(F.col("coords").isNull(), F.lit("null_coords"))
              .when(F.size("coords") != 2, F.lit("wrong_length"))
              .otherwise(F.lit("null_coordinate")))
    bad = locations.where(~F.coalesce(_well_formed(F.col("coords")), F.lit(False)))
    return bad.select("location_name", "coords", reason.alias("reason"))


def request_plan(expanded: DataFrame, as_of, days: int = TRAILING_DAYS) -> DataFrame:
    """One request per location: the ``days`` days before ``as_of``, every measure."""
    return expanded.select(
        "location_name", "latitude", "longitude",
        date_offset(as_of, -days).alias("start_date"),
        date_offset(as_of, -1).alias("end_date"),
        F.array(*[F.lit(m) for m in DAILY_MEASURES]).alias("measures"),
        F.lit(REQUEST_TIMEZONE).alias("timezone"),
    )
