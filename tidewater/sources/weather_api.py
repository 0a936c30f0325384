"""The daily weather API as a Spark data source, for tables and for streams of days.

    spark.dataSource.register(WeatherApi)
    spark.read.format("weather_api").options(url=..., requests=...).load()
    spark.readStream.format("weather_api").options(url=..., locations=..., start="2025-12-24").load()

Options:

* ``url``: address of the daily endpoint;
* ``requests``: JSON list of [location_name, latitude, longitude, start_date, end_date], for tables;
* ``locations``: JSON map of name to [latitude, longitude], and ``start``, the first day, for streams;
* ``until``: streams stop before this day; by default before today (UTC);
* ``requestsPerTask`` (50), ``attempts`` (3), ``timeout`` (30 seconds), ``pause`` before the second attempt,
  doubled before each later one (1 second).

A stream's offsets are days: a batch holds the requests of whole days, each for a day and the next one,
and a stream that was stopped goes on with the first day that it hasn't finished.

Every request gives one row. Errors of the server and of the connection are tried again; what remains is
returned with its status, which is null if nothing was answered. ``land_answers`` keeps answers in a table,
so that work that is done again asks only for what is missing.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from tidewater.sinks.warehouse import Warehouse
from tidewater.sources.fetch import TIMEOUT_SECONDS, Transport, request_params, urllib_transport
from tidewater.sources.locations import DAILY_MEASURES, REQUEST_TIMEZONE

ANSWER_SCHEMA = "location_name string, start_date date, end_date date, status int, body string, attempts int"
ANSWERS_TABLE = "landed_answers"


class _Requests(InputPartition):
    def __init__(self, rows: list):
        super().__init__(None)
        self.rows = rows


class _Caller:
    """Deals requests into tasks and sends them."""

    def __init__(self, options: dict, transport: Transport):
        self.options, self.transport = dict(options), transport

    def deal(self, rows: list) -> list[InputPartition]:
        size = int(self.options.get("requestspertask", 50))
        return [_Requests(rows[i:i + size]) for i in range(0, len(rows), size)] or [_Requests([])]

    def read(self, partition: _Requests) -> Iterator[tuple]:
        for name, latitude, longitude, start, end in partition.rows:
            request = {"latitude": latitude, "longitude": longitude, "start_date": start, "end_date": end,
                       "measures": DAILY_MEASURES, "timezone": REQUEST_TIMEZONE}
            yield name, dt.date.fromisoformat(start), dt.date.fromisoformat(end), *self._ask(request_params(request))

    def _ask(self, params: dict) -> tuple[int | None, str, int]:
        most, pause = int(self.options.get("attempts", 3)), float(self.options.get("pause", 1))
        for attempt in range(1, most + 1):
            try:
                status, body = self.transport(self.options["url"], params, float(self.options.get("timeout", TIMEOUT_SECONDS)))
            except OSError as error:  # no connection, or no answer in time
                status, body = getattr(error, "code", None), str(error)
            if status is not None and status < 500 and status != 429:
                break
            if attempt < most:
                time.sleep(pause * 2 ** (attempt - 1))
        return status, body, attempt


class _TableReader(_Caller, DataSourceReader):
    def partitions(self) -> list[InputPartition]:
        return self.deal(json.loads(self.options["requests"]))


class _DayReader(_Caller, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {"day": self.options["start"]}

    def latestOffset(self) -> dict:
        today = dt.datetime.now(dt.timezone.utc).date().isoformat()
        return {"day": max(self.options["start"], self.options.get("until", today))}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        day, last = (dt.date.fromisoformat(o["day"]) for o in (start, end))
        days = [day + dt.timedelta(i) for i in range((last - day).days)]
        places = json.loads(self.options["locations"])
        return self.deal([[name, *at, str(d), str(d + dt.timedelta(1))] for d in days for name, at in places.items()])

    def commit(self, end: dict) -> None:
        """Nothing to clean up: days can be asked for again."""


class WeatherApi(DataSource):
    """See the module; a subclass may send its requests another way."""

    transport: Transport = staticmethod(urllib_transport)

    @classmethod
    def name(cls) -> str:
        return "weather_api"

    def schema(self) -> str:
        return ANSWER_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _TableReader(self.options, self.transport)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _DayReader(self.options, self.transport)


def land_answers(wh: Warehouse, requests: DataFrame, url: str, source: type[WeatherApi] = WeatherApi, **options) -> DataFrame:
    """Ask for every request (see ``locations.request_plan``) that has no landed answer yet, and land the answers.

    Answers with a status below 400 are never asked for again; others are, by the next call. Returns all landed
    answers. The list of missing requests passes through the driver: it is as long as the set of locations.
    """
    spark, key = requests.sparkSession, ["location_name", "start_date", "end_date"]
    missing = requests
    if wh.exists(ANSWERS_TABLE):
        missing = requests.join(wh.read(ANSWERS_TABLE).where("status < 400"), key, "left_anti")
    rows = missing.select("location_name", "latitude", "longitude", F.col("start_date").cast("string"), F.col("end_date").cast("string")).collect()
    spark.dataSource.register(source)
    reader = spark.read.format(source.name()).options(url=url, requests=json.dumps([list(r) for r in rows]), **options)
    landed = wh.read_staged(wh.stage("asked", reader.load()))
    wh.ensure(ANSWERS_TABLE, landed.schema)
    wh.append(ANSWERS_TABLE, landed)
    return wh.read(ANSWERS_TABLE)
