"""Article search by meaning: an encoder learned from the articles, their index, and questions as text.

The encoder is a table of its own beside the index, and both carry the version of the encoder that
made them. They are published together. A search encodes its questions with the stored encoder and
refuses an index of another version, whose vectors can't be compared.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.vectors import DIMENSION
from tidewater.operators.text_encoder import encode, learn_encoder
from tidewater.plans.articles import answer_queries, dimension_check, prepare
from tidewater.sinks.warehouse import Warehouse
from tidewater.sources.tables import ARTICLES, SEARCH_QUERIES, read_table

ENCODER_TABLE = "text_encoder"
SEMANTIC_INDEX_TABLE = "semantic_index"


class EncoderMismatch(ValueError):
    """An index was built with another version of the encoder than the stored one."""


def build_semantic_index(wh: Warehouse, articles: DataFrame) -> None:
    """Learn an encoder from the articles' titles and subtitles, index them, and publish both.

    Articles without any word are not indexed. Both tables are written and checked before either is
    published, so a failure keeps the old pair.
    """
    version = F.lit(uuid.uuid4().hex).alias("encoder_version")
    prepared = prepare(articles).select("id_num", "id", "metadata", F.col("metadata.title").alias("text"))
    encoder = wh.stage(ENCODER_TABLE, learn_encoder(prepared, "id_num", "text").select("word", "vector", version))
    vectors = encode(prepared, "id_num", "text", wh.read_staged(encoder).select("word", "vector"))
    index = wh.stage(SEMANTIC_INDEX_TABLE, prepared.join(vectors, "id_num").select("id_num", "id", "values", "metadata", version))
    wh.audit(index, [dimension_check(DIMENSION)])
    wh.publish_all([encoder, index])


def search_by_text(wh: Warehouse, questions: DataFrame) -> DataFrame:
    """The top articles for each question (query_id, query_text, top_k), with scores and previews.

    Questions without any word of the articles get no answer.
    """
    encoder, index = wh.read(ENCODER_TABLE), wh.read(SEMANTIC_INDEX_TABLE)
    stored, used = (t.select("encoder_version").first() for t in (encoder, index))
    if stored != used:
        raise EncoderMismatch(f"the index was built with encoder {used and used[0]}, stored is {stored and stored[0]}")
    vectors = encode(questions, "query_id", "query_text", encoder.select("word", "vector"), "query_vector")
    return answer_queries(index, questions.select("query_id", "query_text", "top_k").join(vectors, "query_id"))


def semantic_article_search(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Learn an encoder from the articles, index them, and answer every search question from its text."""
    wh = warehouse or Warehouse.fresh(spark, "semantic_article_search")
    build_semantic_index(wh, read_table(spark, data_dir, ARTICLES))
    return search_by_text(wh, read_table(spark, data_dir, SEARCH_QUERIES).select("query_id", "query_text", "top_k"))
