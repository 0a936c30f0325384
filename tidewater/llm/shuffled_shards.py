"""Shuffle a table that fits no memory into shards, in two passes.

The first pass scatters rows over buckets that fit the memory of a task, by a seeded hash. The
second shuffles each bucket with Fisher and Yates' method and writes it. One bucket after the other
gives a random order of the whole table, which is cut into shards whose row counts differ by one at most.

Copies of a row are scattered like different rows: the hash covers a row's content and its place
among the sorted rows of its task. Both follow from the rows that a task reads, in whatever order
they arrive, so a task that runs again after an executor is lost deals them to the same buckets.
"""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import new_run_folder

BUCKET_BYTES = 16_000_000
BROADCAST_BUCKETS = 1_000_000  # 16 MB of first places; beyond that they are joined by a shuffle


def _shuffler(seed: int):
    def shuffle(table: pa.Table) -> pa.Table:
        """Rows in random order, numbered from 0."""
        table = table.sort_by("at")  # rows arrive in any order
        draw = random.Random(f"{seed} {table.column('bucket')[0]}")
        order = list(range(len(table)))
        for i in range(len(order) - 1, 0, -1):
            j = draw.randrange(i + 1)
            order[i], order[j] = order[j], order[i]
        table = table.take(pa.array(order, pa.int64()))
        return table.set_column(table.schema.get_field_index("at"), "at", pa.array(range(len(order)), pa.int64()))
    return shuffle


def shuffle_into_shards(docs: DataFrame, shards: int = 8, text: str = "text", seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``row`` (a struct of all columns), ``size``, ``shard`` from 0 and ``slot``, gapless from 0 in each shard.

    ``size`` is the UTF-8 length of the text plus 1; a null text is empty. Null and repeated ids and
    repeated rows are shuffled like any others. An empty table gives an empty table. The order is the
    same whenever a table is read in the same splits.
    """
    folder = new_run_folder(docs.sparkSession, "buckets")
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    buckets = (docs.agg(F.sum(size)).first()[0] or 0) // bucket_bytes + 1
    hashed = [F.col(f"`{name}`") for name, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    keyed = docs.select(F.struct("*").alias("row"), size.alias("size"), F.xxhash64(F.lit(seed), *hashed).alias("at")).sortWithinPartitions("at")
    keyed = keyed.withColumn("at", F.xxhash64("at", F.monotonically_increasing_id()))
    keyed = keyed.withColumn("bucket", F.pmod(F.xxhash64("at"), F.lit(buckets)))
    keyed.groupBy("bucket").applyInArrow(_shuffler(seed), keyed.schema).write.parquet(folder)
    dealt = docs.sparkSession.read.parquet(folder)
    counts = dealt.groupBy("bucket").count()
    first = counts.select("bucket", (F.sum("count").over(Window.orderBy("bucket")) - F.col("count")).alias("first"))
    first = F.broadcast(first) if buckets <= BROADCAST_BUCKETS else first
    return _cut(dealt.join(first, "bucket").withColumn("place", F.col("first") + F.col("at")), shards, dealt.count())


def _cut(placed: DataFrame, shards: int, rows: int) -> DataFrame:
    """Cut places 0 to rows - 1 into shards; the first ``rows % shards`` of them are one row longer."""
    short, longer = divmod(rows, shards)
    border = longer * (short + 1)
    place = F.col("place")
    shard = F.when(place < border, F.expr(f"place div {short + 1}")).otherwise(F.expr(f"{longer} + (place - {border}) div {max(short, 1)}"))
    slot = F.when(place < border, place % (short + 1)).otherwise((place - border) % max(short, 1))
    return placed.select("row", "size", shard.cast("int").alias("shard"), slot.cast("long").alias("slot"))


def write_shards(table: DataFrame, path: str) -> None:
    """Write a table with ``shard`` and ``slot`` as one folder of Parquet files per shard, in slot order within and across files."""
    table.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document among 8 shards with as many rows each."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    none = F.lit(None).cast("int")
    return shuffle_into_shards(docs).select(
        "row.doc_id", "size", F.coalesce(F.crc32(F.col("row.text").cast("binary")), F.lit(0)).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", none.alias("grown_shard"))
