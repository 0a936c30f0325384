"""The weather API as a data source, with made-up transports that fail once, always or slowly."""

import json
import os
import tempfile
import uuid

import pytest

from oracle import diff
from tidewater.sinks.warehouse import Warehouse
from tidewater.sources.locations import expand, request_plan
from tidewater.sources.weather_api import WeatherApi, land_answers
from tidewater.streaming.loads import load_api_days

PLACES = {"North Bay": [1.5, 2.5], "Fails once": [3.0, 4.0], "Fails always": [5.0, 6.0], "Too slow": [7.0, 8.0], "Unknown": [9.0, 10.0]}


def api_that_counts(folder):
    """A source whose answers are made up for the test and which leaves a file for every call."""
    def send(url, params, timeout):
        place = next(n for n, at in PLACES.items() if at[0] == params["latitude"])
        calls = os.path.join(folder, f"{place}-{params['start_date']}-")
        n = sum(f.startswith(os.path.basename(calls)) for f in os.listdir(folder))
        open(calls + uuid.uuid4().hex, "w").close()
        if place == "Too slow":
            raise TimeoutError("no answer in time")
        if place == "Unknown":
            return 404, "{}"
        if place == "Fails always" or (place == "Fails once" and n == 0):
            return 503, "busy"
        days = [params["start_date"], params["end_date"]]
        return 200, json.dumps({"daily": {"time": days} | {m: [params["latitude"], None] for m in params["daily"].split(",")}})

    class Counted(WeatherApi):
        transport = staticmethod(send)

    return Counted


@pytest.fixture
def calls():
    return tempfile.mkdtemp(prefix="api-calls-")


def test_only_missing_answers_are_asked_for_again(spark, warehouse, calls):
    places = spark.createDataFrame(list(PLACES.items()), "location_name string, coords array<double>")
    requests, source = request_plan(expand(places), "2025-12-31"), api_that_counts(calls)
    found = land_answers(warehouse, requests, "https://example.invalid", source, pause=0, requestsPerTask=2)
    assert {r.location_name: (r.status, r.attempts) for r in found.collect()} == {
        "North Bay": (200, 1), "Fails once": (200, 2), "Fails always": (503, 3), "Too slow": (None, 3), "Unknown": (404, 1)}
    before = len(os.listdir(calls))
    again = land_answers(warehouse, requests, "https://example.invalid", source, pause=0, attempts=1)
    assert again.count() == 5 + 3 and len(os.listdir(calls)) == before + 3


def stream_of_days(spark, source, until):
    spark.dataSource.register(source)
    return spark.readStream.format("weather_api").options(
        url="https://example.invalid", locations=json.dumps(PLACES), start="2025-12-24", until=until, pause=0).load()


def test_a_stopped_stream_goes_on_with_the_next_day(spark, calls):
    stopped, whole = Warehouse.fresh(spark, "tests"), Warehouse.fresh(spark, "tests")
    source = api_that_counts(calls)
    load_api_days(stopped, stream_of_days(spark, source, "2025-12-26"))
    first = len(os.listdir(calls))
    for _ in range(2):  # the second time there is nothing new
        found = load_api_days(stopped, stream_of_days(spark, source, "2025-12-29"))
    later = os.listdir(calls)
    assert first == 2 * 10 and len(later) == 5 * 10
    at_once = load_api_days(whole, stream_of_days(spark, api_that_counts(tempfile.mkdtemp(prefix="api-calls-")), "2025-12-29"))
    assert diff(found.collect(), at_once.collect()) is None and found.count() == 2 * 5
    failed = [w.read("failed_runs").drop("batch_id").collect() for w in (stopped, whole)]
    assert diff(*failed) is None and len(failed[0]) == 3 * 5
