"""Load whatever daily measures the weather API sends, declared or not.

Answers are read without a schema, as variants: every array beside ``time`` in an answer's ``daily``
object is a measure under its own name. A measure that nobody has seen before becomes rows like any
other, and is reported if the daily weather table has no column for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.current import latest_by
from tidewater.sinks.warehouse import Warehouse
from tidewater.sources.payloads import MEASURE_NAMES
from tidewater.sources.tables import API_ANSWERS, read_table

MEASURES_TABLE = "daily_measures"
REQUEST = ["location_name", "start_date", "end_date"]


def parse_answers(answers: DataFrame) -> DataFrame:
    """Each answer's request, ``daily`` (arrays of variants by name), ``units`` and ``problem``, null if it counts.

    problem: 'http_error' from status 400 on; 'bad_json'; 'no_daily_arrays' unless ``daily`` is an object of
    arrays only, with ``time`` among them; 'uneven_arrays'; 'bad_dates' unless ``time`` holds distinct days
    written yyyy-MM-dd.
    """
    # the brackets make text behind the object an error, which the parser would otherwise pass over
    whole = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]")))
    parsed = answers.select(*REQUEST, "status", whole.alias("body")).select(
        *REQUEST, "status", F.try_variant_get("body", "$[1]", "variant").isNull() & F.try_variant_get("body", "$[0]", "variant").isNotNull(),
        F.try_variant_get("body", "$[0].daily", "map<string, variant>"), F.try_variant_get("body", "$[0].daily_units", "map<string, variant>")
    ).toDF(*REQUEST, "status", "is_json", "daily", "units")
    arrays = parsed.withColumn("daily", F.transform_values("daily", lambda _, v: F.try_variant_get(v, "$", "array<variant>"))) \
        .withColumn("days", F.transform(F.try_element_at("daily", F.lit("time")), lambda d: F.when(
            F.schema_of_variant(d) == "STRING", F.try_variant_get(d, "$", "string"))))
    sizes = F.transform(F.map_values("daily"), lambda a: F.size(a))
    dated = F.forall("days", lambda d: F.coalesce(d.rlike(r"^\d{4}-\d{2}-\d{2}\z") & F.try_to_date(d).isNotNull(), F.lit(False)))
    problem = (F.when(F.col("status") >= 400, "http_error").when(~F.coalesce("is_json", F.lit(False)), "bad_json")
               .when(F.col("days").isNull() | F.exists(F.map_values("daily"), lambda a: a.isNull()), "no_daily_arrays")
               .when(F.array_min(sizes) != F.array_max(sizes), "uneven_arrays")
               .when(~dated | (F.size(F.array_distinct("days")) != F.size("days")), "bad_dates"))
    return arrays.select(*REQUEST, "status", "daily", "units", "days", problem.alias("problem"))


def measure_rows(parsed: DataFrame) -> DataFrame:
    """One row per location, date and measure of the answers that count; the latest ``end_date``, then ``start_date``, decides."""
    named = parsed.where("problem IS NULL").select(*REQUEST, "days", "units", F.explode("daily").alias("measure", "values")).where("measure <> 'time'")
    unit = F.try_element_at("units", F.col("measure"))
    each = named.withColumn("unit", F.when(F.schema_of_variant(unit) == "STRING", F.try_variant_get(unit, "$", "string"))).select(
        *REQUEST, "measure", "unit", F.explode(F.arrays_zip("days", "values")).alias("each"))
    kind = F.schema_of_variant("each.values")
    typed = each.select(
        *REQUEST, F.to_date("each.days").alias("date"), "measure", "unit",
        F.when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.try_variant_get("each.values", "$", "double")).alias("value"),
        F.when(kind == "STRING", F.try_variant_get("each.values", "$", "string")).alias("value_text"))
    found = latest_by(typed, ["location_name", "date", "measure"], ["end_date", "start_date"], ["value", "value_text", "unit"])
    return found.select("location_name", "date", "measure", "value", "value_text", "unit")


def load_every_measure(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load all measures of all answers, one row per location, day and measure.

    ``rejected_answers`` lists the answers that don't count, with the reason, and ``undeclared_measures``
    the measures that the daily weather table has no column for, with their rows and first day.
    """
    wh = warehouse or Warehouse.fresh(spark, "load_every_measure")
    parsed = parse_answers(read_table(spark, data_dir, API_ANSWERS))
    wh.replace("rejected_answers", parsed.where("problem IS NOT NULL").select(*REQUEST, "status", "problem"), skip_empty=False)
    wh.replace(MEASURES_TABLE, measure_rows(parsed), skip_empty=False)
    loaded = wh.read(MEASURES_TABLE)
    undeclared = loaded.where(~F.col("measure").isin(*MEASURE_NAMES))
    wh.replace("undeclared_measures", undeclared.groupBy("measure").agg(F.count("*").alias("n_rows"), F.min("date").alias("first_date")), skip_empty=False)
    return loaded
