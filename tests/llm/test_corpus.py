"""Corpus operators against brute force, on small made-up tables with nulls, repeats and odd texts."""

import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidewater.llm import (balanced_mix, contamination, language_models, license_scan, near_duplicates, page_text, personal_data,
                           quality_rules, shuffled_shards, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def prose(seed, n, words="lorem ipsum dolor sit amet consetetur sadipscing elitr sed diam nonumy eirmod tempor invidunt ut labore".split()):
    draw = random.Random(seed)
    return " ".join(draw.choice(words) + str(draw.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents; n_words clashes with the name of a measure."""
    base = prose(0, 200).split()
    texts = [None, "", " \n\t", "one", "two words", "two words", prose(1, 30_000), "é " * 80 + "Ünïcode"]
    draw = random.Random(3)
    for _ in range(40):  # a chain of near copies
        base = [w if draw.random() > 0.004 else w + "x" for w in base]
        texts.append(" ".join(base))
    texts += [prose(i, 120) for i in range(2, 30)] + [prose(5, 120)] * 3
    rows = [(i, t, ["en", None][i % 2], ["b", "a", None][i % 3], "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(None, prose(5, 120), None, None, None), rows[20]], SCHEMA).repartition(3).cache()


def test_near_duplicates_equal_brute_force(docs):
    rows = [(r.doc_id, re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect() if r.doc_id is not None]
    sets = {i: {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set() for i, w in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    found = near_duplicates.near_duplicates(docs, shingle_words=3, percent=85).where("id IS NOT NULL").collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    kept = near_duplicates.without_duplicates(docs, shingle_words=3, percent=85)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect()) == sorted(i for i in group if group[i] == i)


def test_quality_measures_and_bound(spark, docs):
    labels = spark.createDataFrame([(3, 1), (4, None), (None, 0)], "doc_id long, quality int")
    found = {r.row.doc_id: r for r in quality_rules.judge_quality(docs, labels, docs.columns).collect()}
    for r in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        assert (found[r.doc_id].n_words, found[r.doc_id].word_chars) == (len(words), sum(map(len, words)))
        assert found[r.doc_id].row.n_words == r.n_words
    assert quality_rules.surely_below(0, 300, 0.01, 0.05) and not quality_rules.surely_below(0, 297, 0.01, 0.05)


def test_passages_are_found_with_edits_and_clean_texts_left(spark, docs):
    item = prose(99, 30)
    edited = item.replace("lorem", "lorum", 2).upper()
    more = spark.createDataFrame([(900, prose(7, 300) + " " + item + "\n" + prose(8, 50), None, None, None), (901, edited, None, None, None)], SCHEMA)
    benchmark = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in contamination.find_passages(docs.union(more), benchmark).collect()}
    assert set(found) == {(900, 1), (901, 1)} and found[900, 1] == 0 < found[901, 1]
    assert contamination.without_passages(docs.union(more), benchmark).count() == docs.count()


def test_passages_with_as_many_edits_as_allowed_are_found(spark):
    """Letters put in all along a passage spread what it shares with the item over many diagonals."""
    draw = random.Random(5)
    letters = lambda n: "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    items = [(i, letters(100 + 10 * i)) for i in range(60)]
    most = {i: int(len(t) * contamination.EDITS) for i, t in items}
    step = {i: len(t) // (most[i] + 1) + 1 for i, t in items}
    texts = [(i, letters(draw.randrange(500)) + "0".join(t[k:k + step[i]] for k in range(0, len(t), step[i])) + letters(50)) for i, t in items]
    found = contamination.find_passages(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i, _ in items]


def test_short_items_are_found_as_whole_words(spark):
    benchmark = spark.createDataFrame([(1, "What is the capital of France?"), (2, "Paris"), (3, "?!"), (4, "paris")], "item_id long, text string")
    texts = ["Q: what is the capital of france", "What is the capital of Frances", "é Comparison, Paris!", "comparison", "What is a capital of France? P. Aris"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.item_id): (r.edits, r.start, r.n_chars) for r in contamination.find_passages(docs, benchmark).collect()}
    assert found == {(0, 1): (0, 3, 29), (2, 2): (0, 14, 5), (2, 4): (0, 14, 5), (4, 2): (0, 29, 7), (4, 4): (0, 29, 7)}
    assert {r.doc_id for r in contamination.without_passages(docs, benchmark).collect()} == {1, 2, 3, 4}


def test_mix_meets_targets_and_repeats(spark):
    draw = random.Random(1)
    rows = [(i, ["a", "b", "c", None][i % 4 if i % 3 else 0], draw.randrange(400)) for i in range(3000)]
    sizes = spark.createDataFrame(rows, "id long, source string, size long")
    once, again = (balanced_mix.mix_sources(sizes).collect() for _ in range(2))
    assert sorted(map(str, once)) == sorted(map(str, again)) and len(once) == 3000
    assert sum({r.source: r.target for r in once}.values()) == pytest.approx(sum(r[2] for r in rows))
    for source in ("a", "b", "c", None):
        own = [r for r in once if r.source == source]
        assert max(r.copies for r in own) <= 3 and sum(r.copies * r.size for r in own) == pytest.approx(own[0].target, rel=0.01)
    assert balanced_mix.mix_sources(sizes.limit(0)).count() == 0


def test_shards_hold_every_row_once(docs):
    out = shuffled_shards.shuffle_into_shards(docs, shards=5, bucket_bytes=20_000).collect()
    assert sorted(str(r.row) for r in out) == sorted(str(r) for r in docs.collect())
    slots = {s: sorted(r.slot for r in out if r.shard == s) for s in range(5)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert shuffled_shards.shuffle_into_shards(docs.limit(0)).count() == 0


def test_copies_of_a_row_are_scattered(spark, tmp_path):
    rows = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    placed = shuffled_shards.shuffle_into_shards(rows.union(rows).union(rows), shards=6, bucket_bytes=1000).select("row.*", "shard", "slot").cache()
    at = F.col("shard") * 1000 + F.col("slot")
    apart = placed.groupBy("doc_id").agg((F.max(at) - F.min(at)).alias("d")).agg(F.avg("d")).first()[0]
    assert apart == pytest.approx(3000, rel=0.05)  # half of the table, as for three places drawn at random

    same = shuffled_shards.shuffle_into_shards(rows.select(F.lit(1).alias("doc_id"), "text"), bucket_bytes=1000)
    assert same.select("shard", "slot").distinct().count() == 2000

    shuffled_shards.write_shards(placed, f"{tmp_path}/shards")
    for shard in range(6):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [s for f in files for s in pq.read_table(f, partitioning=None).column("slot").to_pylist()] == list(range(1000))


def test_languages_are_told_apart_on_held_out_texts(spark):
    langs = {"xx": "katu miro sena polu".split(), "yy": "strng wrld thrgh blck".split()}
    rows = [(i, prose(i, 40, words), lang) for lang, words in langs.items() for i in range(60)]
    docs = spark.createDataFrame(rows, "id long, text string, lang string")
    models = language_models.train_models(docs.where("id < 40"))
    test = docs.where("id >= 40").union(spark.createDataFrame([(1, None, "und"), (2, "12 !", "und")], docs.schema))
    assert all(r.row.lang == r.lang_pred and 0 <= r.score <= 1 for r in language_models.predict_languages(test, models, ["lang"]).collect())


def test_network_gradients_match_differences():
    rng = np.random.default_rng(0)
    net = toxicity.WindowReader()
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    x, y = rng.normal(size=(4, 6, 2)), np.array([0.0, 1, 1, 0])
    loss = lambda: -sum(np.log(np.where(y > 0, p := net._forward(x)[0], 1 - p)))
    for name, g in net.gradients(x, y, np.ones(4)).items():
        at = tuple(0 for _ in g.shape)
        net.p[name][at] += 1e-3
        up = loss()
        net.p[name][at] -= 2e-3
        assert (up - loss()) / 2e-3 == pytest.approx(g[at], abs=2e-3)
        net.p[name][at] += 1e-3


def test_licenses_with_a_changed_word(spark, docs):
    text = "x " * 9 + "Redistribution and use in source or binary forms, with or without any modification, are permitted provided that the following conditions are met"
    more = spark.createDataFrame([(900, text, None, None, None)], SCHEMA)
    templates = spark.createDataFrame(license_scan.TEMPLATES, "label string, text string")
    found = license_scan.scan_licenses(docs.union(more), templates).collect()
    assert [(r.id, r.label) for r in found] == [(900, "bsd")]


def test_surrogates_keep_kind_and_identity(spark):
    # Made-up people and numbers.
    texts = ["Mail ann.lee@mail.example.com or +1 (202) 555-0143.", "ann.lee@mail.example.com, card 4000123412341234; Mrs Anna Smith, 10.1.2.3", None, "nothing here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.row.doc_id: r.text for r in personal_data.replace_personal_data(docs, ["doc_id"], "key").collect()}
    mail = re.search(r"\S+@\S+?\.com", out[0])[0]
    assert mail in out[1] and mail != "ann.lee@mail.example.com" and out[2] is None and out[3] == texts[3]
    assert re.search(r"card \d{16}; Mrs (\w+) [A-Z][a-z]+, (\d+\.){3}\d+$", out[1])[1] in personal_data.GIVEN_NAMES["female latin"]
    assert not any(x in out[0] + out[1] for x in ("555-0143", "4000123412341234", "Smith", "10.1.2.3"))


def is_family_name(name, kind="latin"):
    begin, end = (x.replace(" ", "|") for x in personal_data.FAMILY_NAMES[kind])
    return bool(re.fullmatch(f"(({begin})({end})-?)+", name))


def surrogates(spark, *texts, key="key"):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in sorted(personal_data.replace_personal_data(docs, ["doc_id"], key).collect(), key=lambda r: r.row.doc_id)]


def test_secrets_behind_names_in_any_case(spark):
    # Made-up secrets.
    out = surrogates(spark, 'TOKEN = "9233A8EC77"', "Password: hunter22x", "API_KEY=Zx81Zx81")
    assert re.fullmatch(r'TOKEN = "\d{4}[A-Z]\d[A-Z]{2}\d\d"', out[0]) and out[1].startswith("Password: ") and out[2].startswith("API_KEY=")
    assert not any(x in " ".join(out) for x in ("9233A8EC77", "hunter22x", "Zx81Zx81"))


def test_surrogates_in_every_script_and_for_values_without_letters(spark):
    # Made-up people and secrets; the single digits leave no free surrogate of their length.
    texts = ["Herr Müüß", "Mrs Παπαδοπούλου", "password: ********", "token: ŐŰ漢字한국अआ", *(f"secret: {i}*****" for i in range(10))]
    out = surrogates(spark, *texts)
    assert len(set(out)) == len(texts) and not set(out) & set(texts)
    assert is_family_name(re.fullmatch("Herr (.+)", out[0])[1]) and re.fullmatch(r"Mrs [Ͱ-Ͽ]{12}", out[1])
    assert re.fullmatch(r"password: \w{12}", out[2]) and not set("ŐŰ漢字한국अआ") & set(out[3])


def test_bare_names_of_titled_people_get_the_same_surrogate(spark):
    # Made-up people.
    out = surrogates(spark, "Mrs Anna Smith came. Smith said: Anna Smith is Anna, not Smithson. Herr Groß? Groß!", "Smith without a title")
    given, family, other = re.match(r"Mrs (\w+) (\w+) came.*Herr (\w+)", out[0]).groups()
    assert out[0] == f"Mrs {given} {family} came. {family} said: {given} {family} is {given}, not Smithson. Herr {other}? {other}!"
    assert "Smith" != family and other != "Groß" and out[1] == "Smith without a title"


def test_family_names_are_names_and_stay_apart(spark):
    # Made-up people: 1,200 families, more than there are simple surrogates, and 60 members of one of them.
    letters = "abcdefghijklmnopqrst"
    families = ["N" + letters[i // 400] + letters[i // 20 % 20] + letters[i % 20] for i in range(1200)]
    members = ["T" + letters[i // 20] + letters[i % 20] for i in range(60)]
    texts = [f"Mr {f}" for f in families] + [f"Mr {m} {families[0]}" for m in members] + ["Госпожа Анна Смирнова", "Господин Смирнов"]
    out = surrogates(spark, *texts, key="it's a \\ key")
    assert len(set(out)) == len(texts) and not set(out) & set(texts)
    assert all(is_family_name(x.split()[-1]) for x in out[:1260])
    assert {x.split()[-1] for x in out[1200:1260]} == {out[0].split()[-1]}
    assert is_family_name(out[-2].split()[-1], "cyrillic female") and is_family_name(out[-1].split()[-1], "cyrillic")
    assert surrogates(spark, texts[0], key="another")[0] != surrogates(spark, texts[0])[0]


def test_page_text_leaves_out_boilerplate(spark):
    page = "<html><body><nav>Menu</nav><div class=sidebar>Side</div><main><p>First {0} &amp; text\n here<p>Second {0}</main><div id=comments>Bad</div></body></html>"
    pages = spark.createDataFrame([(i, f"http://h.example/{i}", page.format(i)) for i in range(6)] + [(9, None, None), (10, "x", "")], "page_id long, url string, html string")
    found = {r.row.page_id: r.text for r in page_text.extract_pages(pages, ["page_id"]).collect()}
    assert found == {**{i: f"First {i} & text here\nSecond {i}" for i in range(6)}, 9: "", 10: ""}


@pytest.mark.parametrize("around", ["<div class='content has-sidebar'><article>{}</article>", "<div class='comments-open'>{}", "<div id=no-sidebar><div>{}</div>"])
def test_content_in_elements_named_like_asides(around):
    page = "<body><div class=menu>Menu</div>" + around.format("<p>Article {0} has its own long text number {0}</p>") + "<div class=sidebar>Side {0}</div></div></body>"
    pages = [page.format(i) for i in range(5)]
    wrapper = page_text.learn_wrapper(pages)
    assert [page_text.extract(p, wrapper) for p in pages] == [f"Article {i} has its own long text number {i}" for i in range(5)]
    long = "<main><p>Short {0}</p></main><div id=comments>" + "<article>A comment on {0}</article>" * 9 + "</div>"
    assert page_text.extract(long.format(1), page_text.learn_wrapper([long.format(i) for i in range(5)])) == "Short 1"


def test_template_text_of_large_pages_and_mixed_layouts():
    many = lambda i, n: "".join(f"<p>Part {k} of {i}</p>" for k in range(n))
    page = lambda i, n: f"<body><div><p>Our shop</p>{many(i, n)}<p>All rights reserved</p></div></body>"
    pages = [page(i, 3000 + i) for i in range(6)] + ["<body><table><tr><td>Moved</table></body>", "<body><div><p>Our shop</p><p>Gone for good</p></div></body>"]
    wrapper = page_text.learn_wrapper(pages)
    for i in range(6):
        assert page_text.extract(pages[i], wrapper) == "\n".join(f"Part {k} of {i}" for k in range(3000 + i))
