"""Caller-supplied text encoders applied to Arrow batches on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def batch_encoder(factory: Callable[[], Callable[[list[str]], list]], dimension: int):
    """An iterator pandas UDF: builds the encoder once per task, then encodes batch by batch.

    Each output vector must have ``dimension`` values; anything else fails the task
    rather than writing a malformed vector.
    """
    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = factory()
        for texts in batches:
            vectors = np.asarray(model(texts.fillna("").tolist()), dtype=np.float32)
            if vectors.ndim != 2 or vectors.shape[1] != dimension:
                raise ValueError(f"encoder returned shape {vectors.shape}, expected (n, {dimension})")
            yield pd.Series(list(vectors))

    return encode
