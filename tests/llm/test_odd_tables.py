"""Every corpus operator on made-up tables with nulls, repeats, very long texts and clashing column names, and on empty ones."""

import pytest
from pyspark.sql import functions as F

from tidewater.llm import (balanced_mix, contamination, language_models, license_scan, near_duplicates, page_text, personal_data,
                           quality_rules, shuffled_shards, toxicity)

LONG = "plain words again and again, " * 30_000


@pytest.fixture(scope="module")
def odd(spark):
    """Columns are named like the operators' own."""
    texts = [None, "", " \t\n", "tie", "tie", "é   ß 漢字 \U0001f600", "x" * 200_000, LONG, "a\r\nb\n\nb\n"]
    rows = [(i if i != 4 else None, text, None if i % 2 else "en", None if i % 3 else "web", i, "row", 0.5) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[3:5] + [(None,) * 7], "doc_id long, text string, lang string, source string, id long, row string, score double").repartition(3)


def languages(docs):
    return language_models.predict_languages(docs, language_models.train_models(docs.select(F.col("doc_id").alias("id"), "text", "lang")), docs.columns)


def toxic(docs):
    model = toxicity.train_toxicity(docs.select("id", "text"), docs.select("id", (F.col("id") % 2).alias("toxic")))
    return toxicity.score_toxicity(docs, model, docs.columns)


def quality(docs):
    return quality_rules.judge_quality(docs, docs.select("doc_id", (F.col("id") % 2).alias("quality")), docs.columns)


WHOLE = {  # operators that return every row
    "languages": languages,
    "toxicity": toxic,
    "quality": quality,
    "surrogates": lambda docs: personal_data.replace_personal_data(docs, docs.columns, "key"),
    "shards": lambda docs: shuffled_shards.shuffle_into_shards(docs, shards=3),
    "pages": lambda docs: page_text.extract_pages(docs, docs.columns, "source", "text"),
}


@pytest.mark.parametrize("name", WHOLE)
def test_rows_come_back_whole(odd, name):
    assert sorted(str(r.row) for r in WHOLE[name](odd).select("row").collect()) == sorted(map(str, odd.collect()))
    assert WHOLE[name](odd.limit(0)).count() == 0


def test_operators_that_choose_rows(spark, odd):
    templates = spark.createDataFrame(license_scan.TEMPLATES, "label string, text string")
    benchmark = odd.select(F.col("id").alias("item_id"), "text")
    for docs in (odd, odd.limit(0)):
        assert license_scan.scan_licenses(docs, templates).count() == 0
        assert near_duplicates.without_duplicates(docs).columns == docs.columns
        assert balanced_mix.take_mix(docs).columns == docs.columns
        assert contamination.without_passages(docs, benchmark.limit(0)).count() == docs.count()
    assert near_duplicates.without_duplicates(odd).where("text = 'tie' AND doc_id IS NOT NULL").count() == 1


def test_very_deep_and_very_wide_pages(spark):
    deep = "<div>" * 20_000 + "deep text" + "</div>" * 20_000
    wide = "<nav>Menu</nav><main>" + "".join(f"<p>part {i}</p>" for i in range(20_000)) + "</main>"
    pages = spark.createDataFrame([(i, f"http://h.example/{i}", html) for i, html in enumerate([deep, wide, wide + " ", wide.replace("part", "piece")])], "page_id long, url string, html string")
    found = {r.row.page_id: r.text for r in page_text.extract_pages(pages, ["page_id"]).collect()}
    assert found[0] == "deep text" and found[1] == found[2] == "\n".join(f"part {i}" for i in range(20_000))
