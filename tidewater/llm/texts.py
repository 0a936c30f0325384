"""Run a function over the bytes of every text of a table, without moving rows between tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tidewater.llm import words as W

Measure = Callable[[np.ndarray, np.ndarray], dict]


def measure_texts(docs: DataFrame, text: str, columns: list[str], measure: Measure, fields: str) -> DataFrame:
    """``row``, a struct of the given columns of each document, and the measured ``fields``.

    ``measure(data, bounds)`` gets a block of whole texts (see ``words``) and returns a value for
    each text under each name of ``fields``, a DDL string. The columns travel in a struct so that
    none of their names can clash with a measure.
    """
    new = T._parse_datatype_string(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in W.blocks(batch.column(1)):
                found = measure(data, bounds)
                arrays = [pa.array(found[f.name], to_arrow_type(f.dataType)) for f in new.fields]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), *arrays], ["row", *new.names])

    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"), F.col(f"`{text}`").cast("string").alias("text"))
    return rows.mapInArrow(run, T.StructType([T.StructField("row", rows.schema["row"].dataType), *new.fields]))
