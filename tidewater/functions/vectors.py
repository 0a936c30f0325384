"""Vector expressions: dot product and a hashed bag-of-words text encoder.

Both are built from Spark built-in functions and aggregations, so they run
inside the JVM and never cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSION = 384
HASHED_ENCODER_NAME = "hashed-bow-384"


def dot_product(a: Column, b: Column) -> Column:
    """Sum over positions of a[i] * b[i] in double precision, in position order."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v)


def tokens(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.filter(parts, lambda t: t != "")


def _token_hash(t: Column) -> Column:
    """The first 8 hex digits of the token's MD5 as a number in [0, 2^32)."""
    return F.conv(F.substring(F.md5(t), 1, 8), 16, 10).cast("long")


def hashed_embeddings(df: DataFrame, key: str, text: str, dimension: int = DIMENSION,
                      name: str = "values") -> DataFrame:
    """Signed feature hashing of each row's tokens into ``dimension`` buckets, L2-normalized.

    Bucket = hash mod dimension; sign from the next bit of the hash. Lexical, not
    semantic: texts sharing words score high. Text without tokens gives the zero
    vector. Tokens are exploded and summed per (key, bucket) with partial
    aggregation; a row then gathers at most ``dimension`` bucket values, a fixed
    bound, to build its dense vector. ``key`` must be unique.
    """
    toks = df.select(key, F.explode(tokens(F.col(text))).alias("_t"))
    h = _token_hash(F.col("_t"))
    signed = toks.select(key, (h % dimension).cast("int").alias("_bucket"),
                         F.when(F.floor(h / dimension) % 2 == 0, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("_s"))
    per_bucket = signed.groupBy(key, "_bucket").agg(F.sum("_s").alias("_v"))
    sparse = per_bucket.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("_bucket", "_v"))).alias("_m"),
        F.sqrt(F.sum(F.col("_v") * F.col("_v"))).alias("_norm"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(dimension - 1)),
                        lambda i: F.coalesce(F.element_at(F.col("_m"), i), F.lit(0.0)))
    unit = F.transform(dense, lambda x: F.when(F.col("_norm") > 0, x / F.col("_norm")).otherwise(F.lit(0.0)))
    vectors = sparse.select(key, unit.cast("array<float>").alias(name))
    zero = F.array_repeat(F.lit(0.0), dimension).cast("array<float>")
    return df.join(vectors, key, "left").withColumn(name, F.coalesce(F.col(name), zero))
