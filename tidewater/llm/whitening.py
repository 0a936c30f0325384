"""Whiten embeddings along their leading principal components, for any number of vectors.

The components are found by subspace iteration. A block of directions is passed over the vectors
again and again: each pass sums, over the cluster, what the centred vectors give for the block. A
Chebyshev polynomial of the covariance, built by its recurrence from several passes, shrinks the
unwanted end of the spectrum and stretches the wanted one. The block is then made orthogonal and
turned to the best directions in it (Rayleigh and Ritz), until the remaining error certifies all
components. Only blocks of dimensions x directions ever reach the driver, however many vectors
there are.

Entries are rounded down to a grid, on which equal vectors are counted once and sums are exact, so
they don't depend on the order of rows. Vectors are centred before they are multiplied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import new_run_folder

DEGREE = 12  # most passes for one polynomial
STRETCH = 1e7  # a polynomial stretches no direction more than this over the others, or rounding errors take over
KRYLOV_BLOCKS = 4


class Whitening(NamedTuple):
    """What whitening needs to know: built by ``fit_whitening``."""

    n: int  # distinct vectors
    sums: np.ndarray  # of their grid values, for each dimension
    components: np.ndarray  # dimensions x components
    variances: np.ndarray  # along the components, falling
    total_variance: float
    identity_error: float  # largest entry of the whitened vectors' covariance minus the identity


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column without nulls as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def on_grid(vectors: DataFrame, vector: str, columns: list[str], scale: int, offset: int) -> DataFrame:
    """``row`` (the given columns) and ``x``, floor(scale * entry) + offset, of usable vectors.

    Usable vectors are not null or empty, hold only finite entries that fit the grid, and have as many
    entries as most of the others (of equally frequent lengths, the larger).
    """
    entries = F.col(f"`{vector}`").cast("array<double>")
    limit = 2.0**52 / scale
    usable = vectors.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"), entries.alias("v")).where(F.size("v") > 0).where(
        F.forall("v", lambda c: F.coalesce(F.abs(c) < limit, F.lit(False))))  # NaN is larger than any number
    lengths = usable.groupBy(F.size("v").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    return usable.where(F.size("v") == (lengths.dims if lengths else 0)).select(
        "row", F.transform("v", lambda c: F.floor(c * scale) + offset).alias("x"))


def _multiplier(fit: DataFrame, n: int, sums: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """The covariance of the vectors ``x`` times a block of directions, by one pass over them."""
    def multiply(block: np.ndarray) -> np.ndarray:
        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(block.shape)
            for batch in batches:
                centred = (_matrix(batch.column(0)) * n - sums) / n
                total += centred.T @ (centred @ block)
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["cell", "value"])

        cells = fit.mapInArrow(part, "cell int, value double").groupBy("cell").agg(F.sum("value")).toArrow()  # as many as the block has
        total = np.empty(block.size)
        total[cells.column(0).to_numpy()] = cells.column(1).to_numpy()
        return total.reshape(block.shape) / n
    return multiply


def _start(multiply, dims: int, width: int) -> tuple[np.ndarray, np.ndarray, float]:
    """(directions, their Ritz values, lower end of the spectrum) from a few blocks of a Krylov space."""
    step = -(-width // KRYLOV_BLOCKS)
    block, basis, products = np.random.default_rng(0).standard_normal((dims, step)), np.zeros((dims, 0)), np.zeros((dims, 0))
    while basis.shape[1] < width:
        for _ in range(2):
            block = np.linalg.qr(block - basis @ (basis.T @ block))[0]
        block = block[:, : width - basis.shape[1]]
        products = np.hstack((products, multiply(block)))
        basis, block = np.hstack((basis, block)), products[:, -block.shape[1]:]
    values, turn = np.linalg.eigh(basis.T @ products)
    miss = np.linalg.norm(products @ turn[:, 0] - values[0] * (basis @ turn[:, 0]))
    return basis @ turn[:, ::-1], values[::-1], max(0.0, values[0] - miss)


def leading_components(multiply: Callable[[np.ndarray], np.ndarray], dims: int, wanted: int, tolerance: float = 1e-13,
                       max_rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """(components, variances) of a covariance given by its product with a block; variances fall.

    A component is certified once the covariance leaves it in place but for ``tolerance`` of the
    largest variance. Certified leading components are set aside, and later blocks are kept at right
    angles to them. Raises if ``max_rounds`` polynomials don't certify all.
    """
    wanted = min(wanted, dims)
    block, values, low = _start(multiply, dims, min(dims, 2 * wanted + 8))
    done, variances, top = np.zeros((dims, 0)), np.zeros(0), max(values[0], 0.0)
    for _ in range(max_rounds):
        def apart(y: np.ndarray) -> np.ndarray:
            return y - done @ (done.T @ y)

        # Rayleigh-Ritz
        for _ in range(2):
            block = np.linalg.qr(apart(block))[0]
        product = apart(multiply(block))
        values, turn = np.linalg.eigh((block.T @ product + product.T @ block) / 2)
        block, product, values = block @ turn[:, ::-1], product @ turn[:, ::-1], values[::-1]
        top = max(top, values[0])
        missed = np.linalg.norm(product - block * values, axis=0) > tolerance * top
        sure = min(int(np.argmax(missed)) if missed.any() else len(values), wanted - len(variances))
        done, variances = np.hstack((done, block[:, :sure])), np.append(variances, values[:sure])
        if len(variances) == wanted:
            return done, variances
        block, product, values = block[:, sure:], product[:, sure:], values[sure:]
        # Chebyshev polynomial that stays within -1 and 1 on the unwanted part, low to high
        high = max(values[-1], low + 1e-12 * top)
        middle, half = (high + low) / 2, (high - low) / 2
        growth = np.arccosh(max((values[0] - middle) / half, 1 + 1e-12))
        degree = int(min(DEGREE, max(1, np.log(2 * STRETCH) // growth)))
        before, now = block, (product - middle * block) / half
        for _ in range(degree - 1):
            before, now = now, 2 * (apart(multiply(now)) - middle * now) / half - before
        block = now / np.linalg.norm(now, axis=0)
    raise ArithmeticError(f"{wanted - len(variances)} of {wanted} components not certified")


def fit_whitening(grid: DataFrame, components: int) -> Whitening | None:
    """Mean and leading components of the distinct vectors in ``x``; None if there are no vectors.

    Components without variance are left out.
    """
    folder = new_run_folder(grid.sparkSession, "whitening")
    grid.select("x").distinct().write.parquet(folder)
    fit = grid.sparkSession.read.parquet(folder)
    sums = fit.select(F.posexplode("x")).groupBy("pos").agg(F.count("*").alias("n"), F.sum("col").alias("sum")).orderBy("pos").collect()
    if not sums:
        return None
    n, sums = sums[0].n, np.array([r.sum for r in sums])
    multiply = _multiplier(fit, n, sums)
    squares = fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.pow(F.col("col") - F.element_at(F.lit(sums.tolist()), F.col("pos") + 1) / n, 2)).alias("s"))
    total = (squares.agg(F.sum("s")).first()[0] or 0.0) / n
    found, variances = leading_components(multiply, len(sums), components) if total else (np.zeros((len(sums), 0)), np.zeros(0))
    kept = variances > 1e-12 * total
    found, variances = found[:, kept], variances[kept]
    scaled = found / np.sqrt(variances)
    error = float(np.abs(scaled.T @ multiply(scaled) - np.eye(len(variances))).max()) if len(variances) else 0.0
    return Whitening(n, sums, found, variances, total, error)


def whiten(grid: DataFrame, model: Whitening) -> DataFrame:
    """``row``, ``deviation`` and ``whitened`` of vectors on the model's grid.

    ``whitened`` holds a value for each component. ``deviation`` is the squared distance from the mean
    times n squared, exact, or null where it doesn't fit 64 bits.
    """
    n, sums, scaled = model.n, model.sums, model.components / np.sqrt(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            away = _matrix(batch.column(1)) * n - sums
            fits = (away.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
            values = (away / n) @ scaled
            ends = pa.array(np.arange(len(away) + 1) * values.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array((away * away).sum(1), mask=~fits), pa.ListArray.from_arrays(ends, pa.array(values.ravel()))],
                ["row", "deviation", "whitened"])

    schema = grid.select("row", F.lit(0).cast("long").alias("deviation"), F.array(F.lit(0.0)).alias("whitened")).schema
    return grid.select("row", "x").mapInArrow(run, schema)


def whiten_embeddings(vectors: DataFrame, columns: list[str], vector: str = "embedding", components: int = 16,
                      scale: int = 64, offset: int = 0) -> DataFrame:
    """``row`` (the given columns), ``deviation``, ``whitened``, ``explained``, ``n`` and ``identity_error`` of every usable vector.

    See ``on_grid`` for usable vectors and ``whiten`` for the values; ``explained`` holds each
    component's share of the variance. Repeated vectors count once in the fit and are all returned. If
    all usable vectors are equal, the lists are empty. Without usable vectors there are no rows.
    """
    grid = on_grid(vectors, vector, columns, scale, offset)
    model = fit_whitening(grid, components)
    if model is None:
        model = Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
        grid = grid.limit(0)
    shares = F.lit((model.variances / model.total_variance).tolist()) if len(model.variances) else F.array().cast("array<double>")
    return whiten(grid, model).select("*", shares.alias("explained"), F.lit(model.n).cast("long").alias("n"),
                                      F.lit(model.identity_error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each usable embedding and each of the 16 leading components."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    found = whiten_embeddings(vectors, ["vec_id"], offset=1_000_000)
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c")
    return found.select("row.vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error")
