"""The learned encoder on made-up articles, and searches against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.operators import text_encoder
from tidewater.plans import semantic_search
from tidewater.plans.articles import embed_article_titles, hashed_title_embeddings

ARTICLE = "line_no long, title string, subtitle string, url string, author string, published_on date, claps long, reading_time double"


def planted(seed=0):
    """Texts about topics with words of their own; 'sofa' and 'couch' go with one topic but never together."""
    draw = random.Random(seed)
    topics = [[f"t{t}w{i}" for i in range(12)] for t in range(30)]
    common = [f"common{i}" for i in range(8)]
    some = lambda t: draw.sample(topics[t], 4) + draw.sample(common, 3)
    rows = [" ".join(some(draw.randrange(30))) for _ in range(600)]
    return rows + [" ".join(["sofa", *some(3)]) for _ in range(6)] + [" ".join(["Couch,", *some(3)]) for _ in range(6)]


@pytest.fixture(scope="module")
def articles(spark):
    texts = planted() + [None, "", "?! --", "été ÉTÉ", "alone"]
    return spark.createDataFrame([(2 * i, t, None if i % 2 else "", None, None, None, None, None) for i, t in enumerate(texts)], ARTICLE)


def test_synonyms_score_above_articles_without_them(spark, articles, warehouse):
    semantic_search.build_semantic_index(warehouse, articles)
    texts = planted()
    asked = spark.createDataFrame([(1, "SOFA!", 700), (2, "unheard-of", 5), (3, "?", 5), (4, texts[0].upper(), 2), (5, "alone", 1), (6, "sofa", 0)],
                                  "query_id long, query_text string, top_k int")
    found = semantic_search.search_by_text(warehouse, asked).collect()
    assert {r.query_id for r in found} == {1, 4, 5}
    score = {int(r.id): r.score for r in found if r.query_id == 1}
    assert len(score) == len(texts) + 2  # articles without a word are not indexed
    without = sorted(score[i] for i in range(600))
    assert min(score[i] for i in range(606, 612)) > without[int(0.9 * len(without))]
    same = next(r for r in found if r.query_id == 4 and r["rank"] == 1)
    assert abs(same.score - 1) < 1e-5 and same.preview == f"{texts[0]} "[:50] + "..."


def test_answers_equal_brute_force_with_the_stored_encoder(spark, articles, warehouse):
    semantic_search.build_semantic_index(warehouse, articles)
    words = {r.word: np.array(r.vector) for r in warehouse.read(semantic_search.ENCODER_TABLE).collect()}

    def vector(text):
        known = [words[w] for w in "".join(c if c.isalnum() else " " for c in text.lower()).split() if w in words]
        return sum(known) / np.linalg.norm(sum(known)) if known else None

    texts = [t or "" for t in planted() + [None, "", "?! --", "été ÉTÉ", "alone"]]
    index = {i: v for i, t in enumerate(texts) if (v := vector(t)) is not None}
    questions = [(i, q, 7) for i, q in enumerate(["couch common1", "t5w1 t5w2 t6w3", "Été", "t7w7 unheard"])]
    found = semantic_search.search_by_text(warehouse, spark.createDataFrame(questions, "query_id long, query_text string, top_k int")).collect()
    for i, question, k in questions:
        best = sorted(index, key=lambda a: (-round(float(index[a] @ vector(question)), 5), a))[:k]
        ours = sorted((r["rank"], int(r.id), r.score) for r in found if r.query_id == i)
        assert [r[0] for r in ours] == list(range(1, k + 1))
        assert np.allclose([r[2] for r in ours], [index[a] @ vector(question) for a in best], atol=1e-5)


def test_an_index_of_another_encoder_is_refused(spark, articles, warehouse):
    semantic_search.build_semantic_index(warehouse, articles)
    other = warehouse.read(semantic_search.ENCODER_TABLE).withColumn("encoder_version", F.lit("older"))
    warehouse.replace(semantic_search.ENCODER_TABLE, other)
    with pytest.raises(semantic_search.EncoderMismatch):
        semantic_search.search_by_text(warehouse, spark.createDataFrame([(1, "sofa", 1)], "query_id long, query_text string, top_k int"))


def test_no_articles_no_answers(spark, articles, warehouse):
    semantic_search.build_semantic_index(warehouse, articles.limit(0))
    assert semantic_search.search_by_text(warehouse, spark.createDataFrame([(1, "sofa", 1)], "query_id long, query_text string, top_k int")).count() == 0


def test_vectors_are_summed_by_key_across_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = spark.range(1000).select((F.col("id") % 3).alias("k"), F.array("id", F.lit(1).cast("long")).alias("v"))
        found = {r.k: list(r.v) for r in text_encoder.sum_vectors(rows, "k", "v").collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == {k: [sum(range(k, 1000, 3)), len(range(k, 1000, 3))] for k in range(3)}


def test_title_embeddings_are_learned(spark, odd):
    learned, hashed = embed_article_titles(spark, odd), hashed_title_embeddings(spark, odd)
    assert learned.columns == hashed.columns and learned.count() == hashed.count()
    ours = {r.id: r["values"] for r in learned.collect()}
    assert {len(v) for v in ours.values()} == {384} and ours != {r.id: r["values"] for r in hashed.collect()}
