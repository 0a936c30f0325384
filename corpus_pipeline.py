"""From raw documents to shuffled training shards, one stage after another.

Each stage is a function of (spark, docs, data_dir): it gets what the stage before it kept, as
a table with the columns of ``documents``, and returns what it keeps. ``run`` writes each
result to the shared folder and reads it back, so a lost executor never costs more than the
stage at work. The last result has one folder for each shard, its rows in training order.

Null texts and texts without words fail the quality rules. Rows that repeat an id or a text leave
one document. Further columns are carried along, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import balanced_mix, contamination, near_duplicates, quality_rules, shuffled_shards
from tidewater.session import new_run_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    judged = quality_rules.judge_quality(docs, _table(spark, data_dir, "labels"), docs.columns)
    return judged.where("kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return contamination.without_passages(docs, _table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents so that every source comes to its share of words; some are taken several times."""
    return balanced_mix.take_mix(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shuffle the documents into shards: all columns, with shard and slot, which replace columns of these names."""
    kept = [f"row.`{c}`" for c in docs.columns if c.lower() not in ("shard", "slot")]
    return shuffled_shards.shuffle_into_shards(docs).select(*kept, "shard", "slot")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_leaks),
    ("mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the shuffled shards."""
    folder = new_run_folder(spark, "corpus")
    docs = _table(spark, data_dir, "documents")
    for name, stage in STAGES:
        made = stage(spark, docs, data_dir)
        if stage is shard:
            shuffled_shards.write_shards(made, f"{folder}/{name}")
        else:
            made.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(made.schema).parquet(f"{folder}/{name}")
    return docs.select(made.columns)
