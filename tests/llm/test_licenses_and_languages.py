"""License labels against brute force, and language models on tables with next to nothing in them."""

import re

import pytest

from tidewater.llm import language_models, license_scan


@pytest.fixture(scope="module")
def templates(spark):
    return spark.createDataFrame(license_scan.TEMPLATES, "label string, text string")


def test_every_template_finds_itself_and_no_other(spark, templates):
    texts = [(i, f"Some words before. {text}, and some after it.") for i, (_, text) in enumerate(license_scan.TEMPLATES)]
    found = license_scan.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string"), templates).collect()
    assert sorted((r.id, r.label) for r in found) == [(i, label) for i, (label, _) in enumerate(license_scan.TEMPLATES)]


def test_notices_one_after_the_other_and_changed_ones(spark, templates):
    by, sa = (next(t for label, t in license_scan.TEMPLATES if label == x) for x in ("cc-by", "cc-by-sa"))
    texts = [(1, f"{by} {sa} {by}"), (2, sa.replace("4.0", "3.0")), (3, "Creative Commons"), (4, None), (5, "")]
    found = license_scan.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string"), templates).collect()
    assert sorted((r.id, r.first_word, r.label) for r in found) == [(1, 0, "cc-by"), (1, 10, "cc-by-sa"), (1, 21, "cc-by"), (2, 0, "cc-by-sa")]


def test_phrases_equal_brute_force(spark, tmp_path):
    texts = ["CC BY, cc-by and ccby; cc by", "General   Public\nLicense", "general public licenses", "All rights reserved. all rights reserved", "cc", "by cc", "écc by cc by", None, "", "ALL RIGHTS RESERVED CC BY"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in license_scan.document_licenses(spark, str(tmp_path)).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id] or ""))
        at = [(i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        assert (r.n_words, r.n_base) == (len(words), len(at))
        assert (r.first_word, r.last_word) == ((min(at)[0], max(at)[0]) if at else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in at})) and set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))


@pytest.mark.parametrize("rows", [
    [("hello", "en"), ("bonjour", "fr")], [("hello hello", "en"), ("bonjour", "fr")], [("hello", "en")], [("", "en"), ("", "fr")], [(None, "en")], [("hello", None)], [("x", "en"), ("", "fr")]])
def test_languages_of_tiny_tables(spark, rows):
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id long, text string, lang string")
    models = language_models.train_models(docs)
    learned = {lang for text, lang in rows if text and lang}
    assert (set(models.langs) if models else set()) == learned
    for r in language_models.predict_languages(docs, models, ["text", "lang"]).collect():
        expected = (r.row.lang or "und") if r.row.text and learned else "und"
        assert r.lang_pred == expected and 0 <= r.score <= 1
