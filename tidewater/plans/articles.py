"""Article search: preparing articles, the title-vector index, and top-k search.

Articles are numbered gap-free in file order (``line_no``); that position, as
text, is the article id used by the vector index. Title vectors come from an
encoder (the delivered ``article_vectors``, one learned from the titles, or
``hashed_title_embeddings`` as a lexical stand-in); a query is only compared with vectors of its own
encoder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.encoders import batch_encoder
from tidewater.functions.text import concat_title, fill_null_text, text_preview
from tidewater.functions.vectors import DIMENSION, HASHED_ENCODER_NAME, hashed_embeddings
from tidewater.operators.current import latest_by
from tidewater.operators.search import approx_top_k, codes, exact_top_k
from tidewater.operators.sequence import sequential_ids
from tidewater.operators.text_encoder import encode, learn_encoder
from tidewater.session import new_run_folder
from tidewater.sinks.warehouse import Warehouse
from tidewater.sources.tables import ARTICLE_VECTORS, ARTICLES, METADATA_TYPE, SEARCH_QUERIES, read_table

DEFAULT_ENCODER = "text-encoder-a"
LEARNED_ENCODER_NAME = "learned-contexts-384"
BATCH_SIZE = 100
INDEX_TABLE = "article_index"
ARTICLE_COLUMNS = ["line_no", "title", "subtitle", "url", "author", "published_on", "claps", "reading_time"]
PREPARED_COLUMNS = ["id", *ARTICLE_COLUMNS, "metadata"]


# ----------------------------------------------------------------------------- preparation
def prepare(articles: DataFrame) -> DataFrame:
    """Fill missing text, build the title metadata and number articles in line order.

    Adds ``id_num`` (the position as a long) next to the text ``id``.
    """
    numbered = sequential_ids(articles, "line_no", "id_num")
    filled = numbered.withColumn("title", fill_null_text(F.col("title"))) \
        .withColumn("subtitle", fill_null_text(F.col("subtitle")))
    return filled.select(
        F.col("id_num").cast("string").alias("id"),
        *ARTICLE_COLUMNS,
        F.struct(concat_title(F.col("title"), F.col("subtitle")).alias("title")).alias("metadata"),
        "id_num",
    )


def prepare_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared articles: sequential id, filled text and title metadata."""
    return prepare(read_table(spark, data_dir, ARTICLES)).select(*PREPARED_COLUMNS)


PREPARE_ARTICLES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY line_no) - 1 AS VARCHAR) AS id, line_no,
       coalesce(title, '') AS title, coalesce(subtitle, '') AS subtitle, url, author, published_on,
       claps, reading_time, struct_pack(title := coalesce(title, '') || ' ' || coalesce(subtitle, '')) AS metadata
FROM articles
"""


def article_sequence_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free zero-based position of every article in line order, as text."""
    ids = sequential_ids(read_table(spark, data_dir, ARTICLES).select("line_no"), "line_no", "_n")
    return ids.select("line_no", F.col("_n").cast("string").alias("id"))


ARTICLE_SEQUENCE_IDS_SQL = """
SELECT line_no, CAST(row_number() OVER (ORDER BY line_no) - 1 AS VARCHAR) AS id FROM articles
"""


def article_batches(spark: SparkSession, data_dir: str, size: int = BATCH_SIZE) -> DataFrame:
    """Consecutive upload batches of ``size`` prepared articles."""
    ids = sequential_ids(read_table(spark, data_dir, ARTICLES).select("line_no"), "line_no", "_n")
    batched = ids.withColumn("batch", (F.floor(F.col("_n") / size) + 1).cast("long"))
    return batched.groupBy("batch").agg(
        F.min("_n").alias("first_id"), F.max("_n").alias("last_id"), F.count(F.lit(1)).alias("n_rows"))


ARTICLE_BATCHES_SQL = """
SELECT CAST(floor(n / 100) + 1 AS BIGINT) AS batch, min(n) AS first_id, max(n) AS last_id, count(*) AS n_rows
FROM (SELECT row_number() OVER (ORDER BY line_no) - 1 AS n FROM articles) GROUP BY 1
"""


def round_trip_prepared_articles(spark: SparkSession, data_dir: str,
                                 warehouse: Warehouse | None = None) -> DataFrame:
    """Write prepared articles as CSV (metadata as JSON text) and read them back unchanged."""
    from tidewater.plans.extracts import CSV_OPTIONS

    wh = warehouse or Warehouse.fresh(spark, "round_trip_prepared_articles")
    prepared = prepare_articles(spark, data_dir)
    path = f"{wh.root}/prepared_articles_csv"
    as_text = prepared.withColumn("metadata", F.to_json("metadata"))
    as_text.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    back = spark.read.schema(as_text.schema).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(path)
    return back.withColumn("metadata", F.from_json("metadata", METADATA_TYPE)).select(*PREPARED_COLUMNS)


# ----------------------------------------------------------------------------- vectors and index
def usable_vectors(vectors: DataFrame, articles: DataFrame, encoder: str = DEFAULT_ENCODER,
                   dimension: int = DIMENSION) -> DataFrame:
    """Per article, its latest vector of ``encoder`` with exactly ``dimension`` values."""
    ok = vectors.where((F.col("encoder") == F.lit(encoder)) & F.col("embedding").isNotNull()
                       & (F.size("embedding") == dimension))
    known = ok.join(articles.select("line_no"), "line_no", "left_semi")
    return latest_by(known, ["line_no"], ["embedded_at"], ["embedding", "embedded_at"])


def rejected_vectors(vectors: DataFrame, articles: DataFrame, encoder: str = DEFAULT_ENCODER,
                     dimension: int = DIMENSION) -> DataFrame:
    """Vectors of ``encoder`` that cannot enter the index, with the reason."""
    mine = vectors.where(F.col("encoder") == F.lit(encoder))
    tagged = mine.join(articles.select("line_no", F.lit(True).alias("_known")), "line_no", "left")
    reason = (F.when(F.col("embedding").isNull(), F.lit("null_vector"))
              .when(F.size("embedding") != dimension, F.lit("wrong_dimension"))
              .when(F.col("_known").isNull(), F.lit("unknown_article")))
    return tagged.select("line_no", "embedded_at", reason.alias("reason")).where(F.col("reason").isNotNull())


def index_rows(prepared: DataFrame, vectors: DataFrame) -> DataFrame:
    """(id, values, metadata, id_num) for prepared articles with a usable vector."""
    return prepared.join(vectors, "line_no").select(
        "id", F.col("embedding").alias("values"), "metadata", "id_num")


def article_index(spark: SparkSession, data_dir: str, encoder: str = DEFAULT_ENCODER) -> DataFrame:
    articles = read_table(spark, data_dir, ARTICLES)
    vectors = usable_vectors(read_table(spark, data_dir, ARTICLE_VECTORS), articles, encoder)
    return index_rows(prepare(articles), vectors)


def build_article_index(spark: SparkSession, data_dir: str, encoder: str = DEFAULT_ENCODER,
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild the vector index: every usable title vector by article id.

    Vectors of the wrong dimension and of unknown articles are reported in
    ``vector_rejects``; the index is published only after all of it was written.
    """
    wh = warehouse or Warehouse.fresh(spark, "build_article_index")
    articles = read_table(spark, data_dir, ARTICLES)
    raw = read_table(spark, data_dir, ARTICLE_VECTORS)
    wh.replace("vector_rejects", rejected_vectors(raw, articles, encoder), skip_empty=False)
    publish_index(wh, index_rows(prepare(articles), usable_vectors(raw, articles, encoder)), encoder)
    return wh.read(INDEX_TABLE)


def publish_index(wh: Warehouse, rows: DataFrame, encoder: str) -> None:
    """Replace the vector index and record its settings; a failure keeps the old index."""
    wh.replace(INDEX_TABLE, rows.select("id", "values", "metadata"), checks=[dimension_check(DIMENSION)],
               skip_empty=False, new_columns=True)
    wh.describe(INDEX_TABLE, dimension=DIMENSION, metric="dotproduct", encoder=encoder)


def dimension_check(dimension: int) -> Callable[[DataFrame], DataFrame]:
    """An audit failing when any vector does not have ``dimension`` values."""
    def check(df: DataFrame) -> DataFrame:
        bad = df.agg(F.count_if(F.coalesce(F.size("values"), F.lit(-1)) != dimension).alias("failures"))
        return bad.select(F.lit("dimension").alias("test_name"), F.lit("values").alias("column_list"),
                          F.col("failures").cast("long"), (F.col("failures") == 0).alias("passed"))
    return check


def upsert(index: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of the index whose id is not in the batch, plus every batch row."""
    return index.join(batch.select("id"), "id", "left_anti").unionByName(batch)


def upsert_article_vectors(spark: SparkSession, data_dir: str, t: str = "2025-11-20 00:00:00",
                           encoder: str = DEFAULT_ENCODER, warehouse: Warehouse | None = None) -> DataFrame:
    """Build the index from vectors embedded before ``t``, then upsert those embedded at or after it.

    The batch is checked for its dimension before anything is written, and the
    upserted index is published only after it was written, so a failed upsert
    keeps the old index.
    """
    wh = warehouse or Warehouse.fresh(spark, "upsert_article_vectors")
    articles = read_table(spark, data_dir, ARTICLES)
    raw = read_table(spark, data_dir, ARTICLE_VECTORS)
    cut = F.lit(t).cast("timestamp_ntz")
    prepared = prepare(articles)
    old = index_rows(prepared, usable_vectors(raw.where(F.col("embedded_at") < cut), articles, encoder))
    new = index_rows(prepared, usable_vectors(raw.where(F.col("embedded_at") >= cut), articles, encoder))
    publish_index(wh, old, encoder)
    batch = new.select("id", "values", "metadata")
    if batch.where(F.coalesce(F.size("values"), F.lit(-1)) != DIMENSION).limit(1).count():
        raise ValueError(f"upsert batch holds vectors without {DIMENSION} values")
    wh.replace(INDEX_TABLE, upsert(wh.read(INDEX_TABLE), batch), checks=[dimension_check(DIMENSION)],
               skip_empty=False)
    return wh.read(INDEX_TABLE)


# ----------------------------------------------------------------------------- search
def search_queries_of(spark: SparkSession, data_dir: str, encoder: str) -> DataFrame:
    """Queries embedded with ``encoder``; queries of other encoders are refused (left out)."""
    q = read_table(spark, data_dir, SEARCH_QUERIES)
    return q.where(F.col("encoder") == F.lit(encoder))


def stored_index(spark: SparkSession, data_dir: str, encoder: str) -> DataFrame:
    """The index with its 8-bit codes, written once so that a search can read it several times."""
    path = f"{new_run_folder(spark, 'article_index')}/index"
    article_index(spark, data_dir, encoder).withColumn("codes", codes(F.col("values"))).write.parquet(path)
    return spark.read.parquet(path)


def vector_top_k(spark: SparkSession, data_dir: str, encoder: str = DEFAULT_ENCODER) -> DataFrame:
    """Each query's top_k index vectors by dot product: query_id, rank, id, score."""
    hits = exact_top_k(article_index(spark, data_dir, encoder), search_queries_of(spark, data_dir, encoder))
    return hits.select("query_id", F.col("rank").cast("int"), "id", "score")


def search_articles(spark: SparkSession, data_dir: str, encoder: str = DEFAULT_ENCODER) -> DataFrame:
    """Each query's top articles with scores and 50-character title previews."""
    return answer_queries(stored_index(spark, data_dir, encoder), search_queries_of(spark, data_dir, encoder))


def answer_queries(index: DataFrame, queries: DataFrame) -> DataFrame:
    """Top articles of a stored index for each query, with scores and previews."""
    hits = exact_top_k(index, queries)
    titles = index.select("id", F.col("metadata.title").alias("_title"))
    return hits.join(titles, "id").join(queries.select("query_id", "query_text"), "query_id").select(
        "query_id", "query_text", F.col("rank").cast("int"), "id", "score",
        text_preview(F.col("_title")).alias("preview"))


def approx_vector_top_k(spark: SparkSession, data_dir: str, encoder: str = DEFAULT_ENCODER) -> DataFrame:
    """Approximate top_k per query: candidates by 8-bit codes, ranked by true scores."""
    hits = approx_top_k(stored_index(spark, data_dir, encoder), search_queries_of(spark, data_dir, encoder))
    return hits.select("query_id", F.col("rank").cast("int"), "id", "score")


VECTOR_INDEX_SQL = """
WITH ids AS (SELECT line_no, row_number() OVER (ORDER BY line_no) - 1 AS id_num,
                    coalesce(title, '') || ' ' || coalesce(subtitle, '') AS title FROM articles),
v AS (
  SELECT line_no, embedding FROM article_vectors
  WHERE encoder = 'text-encoder-a' AND embedding IS NOT NULL AND len(embedding) = 384
    AND line_no IN (SELECT line_no FROM articles)
  QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY embedded_at DESC) = 1
)
SELECT ids.id_num, CAST(ids.id_num AS VARCHAR) AS id, ids.title, v.embedding FROM ids JOIN v USING (line_no)
"""

VECTOR_TOP_K_SQL = f"""
WITH idx AS ({VECTOR_INDEX_SQL}),
q AS (SELECT * FROM search_queries WHERE encoder = 'text-encoder-a'),
s AS (
  SELECT q.query_id, q.top_k, idx.id_num, idx.id, idx.title,
         list_dot_product(CAST(q.query_vector AS DOUBLE[]), CAST(idx.embedding AS DOUBLE[])) AS score
  FROM q, idx
),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id_num) AS rank FROM s)
SELECT query_id, CAST(rank AS INTEGER) AS rank, id, score FROM r WHERE rank <= top_k
"""

SEARCH_ARTICLES_SQL = f"""
WITH idx AS ({VECTOR_INDEX_SQL}),
q AS (SELECT * FROM search_queries WHERE encoder = 'text-encoder-a'),
s AS (
  SELECT q.query_id, q.query_text, q.top_k, idx.id_num, idx.id, idx.title,
         list_dot_product(CAST(q.query_vector AS DOUBLE[]), CAST(idx.embedding AS DOUBLE[])) AS score
  FROM q, idx
),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id_num) AS rank FROM s)
SELECT query_id, query_text, CAST(rank AS INTEGER) AS rank, id, score, substr(title, 1, 50) || '...' AS preview
FROM r WHERE rank <= top_k
"""

BUILD_ARTICLE_INDEX_SQL = f"""
SELECT i.id, i.embedding AS "values", struct_pack(title := i.title) AS metadata FROM ({VECTOR_INDEX_SQL}) i
"""


# ----------------------------------------------------------------------------- encoders
def hashed_title_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offline lexical encoder: every prepared title hashed into a unit 384-value vector."""
    prepared = prepare(read_table(spark, data_dir, ARTICLES)).select(
        "id", "metadata", F.col("metadata.title").alias("_text"))
    embedded = hashed_embeddings(prepared, "id", "_text")
    return embedded.select("id", "values", "metadata", F.lit(HASHED_ENCODER_NAME).alias("encoder"))


def embed_article_titles(spark: SparkSession, data_dir: str, encoder_factory=None,
                         encoder_name: str | None = None) -> DataFrame:
    """Encode every prepared title into a 384-value vector.

    ``encoder_factory`` is a zero-argument callable returning a function that maps
    a list of texts to a list of vectors (for example a sentence-embedding model);
    it is called once per task and applied to Arrow batches. Without one, an encoder
    is learned from the titles themselves; titles without any word then get zeros.
    """
    prepared = prepare(read_table(spark, data_dir, ARTICLES))
    if encoder_factory is None:
        titles = prepared.select("id", "metadata", F.col("metadata.title").alias("_text"))
        vectors = encode(titles, "id", "_text", learn_encoder(titles, "id", "_text"))
        zeros = F.array_repeat(F.lit(0.0), DIMENSION).cast("array<float>")
        return titles.join(vectors, "id", "left").select(
            "id", F.coalesce("values", zeros).alias("values"), "metadata", F.lit(encoder_name or LEARNED_ENCODER_NAME).alias("encoder"))
    encode_batch = batch_encoder(encoder_factory, DIMENSION)
    return prepared.select("id", encode_batch(F.col("metadata.title")).alias("values"), "metadata",
                           F.lit(encoder_name or "custom").alias("encoder"))
