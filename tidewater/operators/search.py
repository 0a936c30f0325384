"""Top-k dot-product search of many query vectors over a vector index.

Search never makes (query, vector) pairs as rows, and neither side is broadcast. Queries are dealt
into blocks and index vectors into slices, each of a size that a task can hold or stream. Every
(block, slice) cell is one unit of work: it loads the queries of its block, then streams the vectors
of its slice past them in Arrow batches and keeps a running best k per query. Only those k ids and
scores leave the cell. More queries mean more blocks and a larger index more vectors per cell, so
one path serves every size; the index is computed once.

Scores are sums in double precision in position order, and ties go to the lower numeric id.

Approximate search scores 8-bit codes stored with the index instead of its vectors, keeps more
candidates than asked for, and ranks those by their true scores. Its only error is a true top-k
vector that is missing from these candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.vectors import dot_product

QUERIES_PER_BLOCK = 2048
SCORES_AT_ONCE = 4_000_000
PAIRS_AT_ONCE = 10_000
CODE_SCALE = 127


def _matrix(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


class _Best:
    """The best k vectors seen so far for each query of a block."""

    def __init__(self, queries: pa.Table):
        self.ids = queries.column("id").to_numpy()
        self.k = queries.column("k").to_numpy()
        self.vectors = _matrix(queries.column("values"))
        self.floor = np.full(len(self.ids), -np.inf)  # the k-th score so far
        self.query, self.found, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        step = max(1, SCORES_AT_ONCE // len(self.ids))
        for first in range(0, len(ids), step):
            self._add(ids[first:first + step], vectors[first:first + step])

    def _add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        rough = vectors @ self.vectors.T
        most, floor = int(self.k.max()), self.floor
        if 0 < most < len(ids):
            floor = np.maximum(floor, np.partition(rough, len(ids) - most, axis=0)[len(ids) - most])
        # the margin keeps ties that the matrix product rounds apart
        margin = np.where(np.isfinite(floor), 1e-9 * np.maximum(1, np.abs(floor)), 0)
        at, query = np.nonzero(rough >= floor - margin)
        score = np.empty(len(at))
        for i in range(0, len(at), PAIRS_AT_ONCE):
            part = slice(i, i + PAIRS_AT_ONCE)
            score[part] = np.cumsum(vectors[at[part]] * self.vectors[query[part]], axis=1)[:, -1]
        self._keep(np.concatenate((self.query, query)), np.concatenate((self.found, ids[at])), np.concatenate((self.score, score)))

    def _keep(self, query: np.ndarray, found: np.ndarray, score: np.ndarray) -> None:
        order = np.lexsort((found, -score, query))
        query, found, score = query[order], found[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.k[query] - 1
        self.floor[query[last]] = score[last]
        kept = rank < self.k[query]
        self.query, self.found, self.score = query[kept], found[kept], score[kept]

    def rows(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(self.ids[self.query]), pa.array(self.found), pa.array(self.score)],
                                          ["query_id", "id_num", "score"])


def _search_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by cell, each cell's queries before its index vectors."""
    cell, queries, best = None, [], None
    for batch in batches:
        cells = batch.column("cell").to_numpy()
        indexed = batch.column("indexed").to_numpy(zero_copy_only=False)
        edges = np.flatnonzero((cells[1:] != cells[:-1]) | (indexed[1:] != indexed[:-1])) + 1
        for first, last in zip([0, *edges], [*edges, len(cells)]):
            if first == last:
                continue
            if cells[first] != cell:
                if best:
                    yield best.rows()
                cell, queries, best = cells[first], [], None
            part = batch.slice(first, last - first)
            if not indexed[first]:
                queries.append(part)
                continue
            if queries:
                best, queries = _Best(pa.Table.from_batches(queries)), []
            if best:
                best.add(part.column("id").to_numpy(), _matrix(part.column("values")))
    if best:
        yield best.rows()


def _candidates(index: DataFrame, values: str, queries: DataFrame, query_values: Column, k: Column, per_block: int) -> DataFrame:
    """query_id, id_num and score of every slice's best k vectors for each query."""
    slices = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = queries.count() // per_block + 1
    asked = queries.where(F.col("top_k") > 0).select(
        F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"),
        F.pmod(F.xxhash64("query_id"), F.lit(blocks)).alias("block"),
        F.lit(False).alias("indexed"), F.col("query_id").cast("long").alias("id"), k.cast("long").alias("k"), query_values.alias("values"))
    held = index.select(
        F.pmod(F.xxhash64("id_num"), F.lit(slices)).cast("int").alias("slice"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        F.lit(True).alias("indexed"), F.col("id_num").cast("long").alias("id"), F.lit(0).cast("long").alias("k"), F.col(values).alias("values"))
    cells = asked.unionByName(held).select((F.col("block") * slices + F.col("slice")).alias("cell"), "indexed", "id", "k", "values")
    dealt = cells.repartitionById(slices * blocks, F.col("cell").cast("int")).sortWithinPartitions("cell", "indexed")
    return dealt.mapInArrow(_search_cells, "query_id long, id_num long, score double")


def _rank(scored: DataFrame, queries: DataFrame) -> DataFrame:
    """Each query's top_k candidates: query_id, rank, id, score, id_num."""
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("id_num").asc())
    ranked = scored.join(queries.select("query_id", "top_k"), "query_id").withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= F.col("top_k")).select(
        "query_id", "rank", F.col("id_num").cast("string").alias("id"), "score", "id_num")


def exact_top_k(index: DataFrame, queries: DataFrame, queries_per_block: int = QUERIES_PER_BLOCK) -> DataFrame:
    """Per query, its ``top_k`` index rows by dot product: query_id, rank, id, score, id_num.

    ``index`` has a unique ``id_num`` and ``values``, vectors of equal length; ``queries`` has a
    unique ``query_id``, ``query_vector`` and ``top_k``. ``id`` is ``id_num`` as text. A query that
    asks for more rows than the index holds gets them all.
    """
    found = _candidates(index, "values", queries, F.col("query_vector"), F.col("top_k"), queries_per_block)
    return _rank(found, queries)


def codes(values: Column) -> Column:
    """8-bit codes of a vector whose values lie between -1 and 1; others are clipped."""
    return F.transform(values, lambda v: F.greatest(F.lit(-CODE_SCALE), F.least(F.lit(CODE_SCALE), F.round(v * CODE_SCALE))).cast("tinyint"))


def approx_top_k(index: DataFrame, queries: DataFrame, oversample: int = 4,
                 queries_per_block: int = QUERIES_PER_BLOCK) -> DataFrame:
    """Like ``exact_top_k``, but finds candidates by the column ``codes`` of the index.

    The ``oversample * top_k`` best by codes are ranked by their true scores. Store
    the index with its ``codes`` before searching it: the search then reads a quarter of the bytes,
    and vectors only to rank candidates.
    """
    found = _candidates(index, "codes", queries, codes(F.col("query_vector")), F.col("top_k") * oversample, queries_per_block)
    best = _rank(found, queries.withColumn("top_k", F.col("top_k") * oversample))
    pairs = best.select("query_id", "id_num").join(index.select("id_num", "values"), "id_num")
    scored = pairs.join(queries.select("query_id", "query_vector"), "query_id").select(
        "query_id", "id_num", dot_product(F.col("query_vector"), F.col("values")).alias("score"))
    return _rank(scored, queries)
