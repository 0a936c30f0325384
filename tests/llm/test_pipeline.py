"""The whole corpus pipeline on small made-up tables with nulls, repeats and clashing names, and on empty ones."""

import random

import corpus_pipeline

WORDS = "river stone cloud garden winter letter window market forest candle bridge summer kitchen travel music paper".split()


def text(seed, n=80):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "s", "ed", "ing", "er"]) + str(draw.randrange(9)) for _ in range(n))


def write(spark, folder, docs, benchmark):
    schema = "doc_id long, text string, lang string, source string, n_chars long, slot string"
    spark.createDataFrame(docs, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_pipeline_keeps_good_documents_once(spark, tmp_path):
    good = [(i, text(i), "en", ["a", "b", None][i % 3], None, "x") for i in range(90)]
    copies = [(100 + i, text(i), None, "a", 1, None) for i in range(5)] + good[:3]
    leaked = [(200, text(200) + " " + text(999, 30) + " " + text(201), "en", "b", 1, "x")]
    bad = [(300, None, None, None, None, None), (301, "", "en", "a", 0, ""), (302, "too short", "en", "a", 9, "")]
    out = corpus_pipeline.run(spark, write(spark, tmp_path, good + copies + leaked + bad, [(1, text(999, 30)), (2, None)])).collect()
    assert {r.doc_id for r in out} <= set(range(90)) and len({r.doc_id for r in out}) > 60
    assert all(r.text == text(r.doc_id) for r in out)
    assert list(out[0].asDict()) == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
    for shard in range(8):
        slots = sorted(r.slot for r in out if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) in (len(out) // 8, len(out) // 8 + 1)


def test_pipeline_on_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, [], [])).count() == 0
