"""Replace personal data and secrets with surrogates of the same kind.

Everything found is replaced by a value derived from it with a secret key: digits by digits, small
letters by small ones, letters of a script by letters of that script, so length and punctuation stay.
Addresses on the internet stay valid. People keep their title and get a given name of the gender that
it tells and a family name of their script. One value gets the same surrogate in all documents, and a
family name the same in all names that hold it, so who is who can still be told. Surrogates that fall on each other or on a
value of the corpus are drawn again until all are distinct. Where a text names somebody with a title,
the bare full, family and given name in the same text are replaced by those of the surrogate. All of it runs as DataFrame expressions.
"""

from __future__ import annotations

import secrets
import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import shared_folder

FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа"
MALE_TITLES = "Mr|Herr|Monsieur|Señor|Sr|Господин"
GIVEN_NAMES = {  # by gender and script
    "female latin": "Anna Clara Elena Emma Eva Ida Julia Laura Lena Lucia Maria Marta Nina Olivia Paula Rosa Sara Sofia Teresa Vera",
    "male latin": "Adam Anton Bruno Carl Daniel David Emil Felix Hugo Jonas Leo Lucas Marco Martin Oscar Paul Peter Simon Thomas Victor",
    "female cyrillic": "Анна Вера Елена Ирина Лариса Мария Нина Ольга Софья Юлия",
    "male cyrillic": "Антон Борис Виктор Иван Игорь Лев Максим Олег Павел Пётр",
}
FAMILY_NAMES = {  # beginnings and endings by script
    "latin": ("Ash Beck Birk Black Brad Brook Cald Dal East Elm Fair Green Hart Haw Hazel Hol Kirk Lang Lind Marsh North Oak "
              "Pres Red Rock Shel South Stan Thorn Wake West White Win Wood",
              "berg brook burn bury by den dale field ford gate ham hurst land ley man mark mere more stone ton wall ward well wick worth"),
    "cyrillic": ("Берёз Ветр Волк Гром Дуб Зим Клён Луг Мороз Озер Орл Песк Сад Сокол Степн Холм", "ин ов овский овцев"),
    "cyrillic female": ("Берёз Ветр Волк Гром Дуб Зим Клён Луг Мороз Озер Орл Песк Сад Сокол Степн Холм", "ина ова овская овцева"),
}
PATTERN = r"(?<!\w)(?:" + "|".join([
    r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",  # mail addresses
    r"(?<!\.)(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.(?:25[0-5]|2[0-4]\d|1?\d?\d)){3}(?![\w]|\.\d)",  # internet addresses
    r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\w)",  # telephone numbers
    r"\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\w)",
    r"\d{3}-\d{2}-\d{4}(?!\w)",  # social security numbers
    r"(?:\d{4}[ -]?){3}\d{1,7}(?!\w)",  # payment cards
    r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",  # bank accounts
    r"AKIA[A-Z0-9]{16}(?!\w)",  # access keys
    r"(?<=(?i:password|passwd|secret|token|api_key|apikey) ?[=:] ?[\"']?)[^\s\"']{6,}",  # other secrets; what names them stays
    rf"(?:{FEMALE_TITLES}|{MALE_TITLES})\.? \p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?",  # people
]) + ")"
_LETTERS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
            "абвгдежзиклмнопрстуфхцчшщэюя", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЩЭЮЯ", "ёйъыь", "ЁЙЪЫЬ"]
_LARGE_SCRIPTS = {"Han": "".join(map(chr, range(0x4E00, 0x5000))), "Hangul": "".join(map(chr, range(0xAC00, 0xAE00)))}


_TITLED = rf"^({FEMALE_TITLES}|{MALE_TITLES})\.? \p{{Lu}}"


def _alphabets() -> str:
    """Letters and numbers of further scripts, those of one kind together, with a space between kinds."""
    kinds: dict[tuple, str] = {}
    for c in map(chr, range(0xAA, 0x3100)):
        if unicodedata.category(c)[0] in "LN" and c not in "".join(_LETTERS):
            # by ranges too, which keeps everyday letters apart from rare ones
            kind = unicodedata.name(c, "").split(" ")[0], unicodedata.category(c), ord(c) // 0x180
            kinds[kind] = kinds.get(kind, "") + c
    return " ".join(k for k in kinds.values() if len(k) > 1)


def _redrawn(value: str) -> str:
    """SQL for a value with each letter and digit replaced by one of its kind, drawn by ``seed``.

    Letters of scripts without an alphabet here become Latin ones. A value without letters and digits
    becomes a word, and one that was drawn in vain many times grows, so there is always a free surrogate.
    """
    draw = "abs(xxhash64(seed, i))"
    one_of = lambda kind: f"substr('{kind}', CAST({draw} % {len(kind)} AS int) + 1, 1)"
    cases = " ".join(f"WHEN contains('{kind}', c) THEN {one_of(kind)}" for kind in _LETTERS)
    cases += r" WHEN NOT c RLIKE r'[\p{L}\p{N}]' THEN c"
    cases += "".join(rf" WHEN c RLIKE r'\p{{Is{script}}}' THEN {one_of(kind)}" for script, kind in _LARGE_SCRIPTS.items())
    other = f"get(transform(filter(split('{_alphabets()}', ' '), k -> contains(k, c)), k -> substr(k, CAST({draw} % length(k) AS int) + 1, 1)), 0)"
    base = rf"concat(CASE WHEN {value} RLIKE r'[\p{{L}}\p{{N}}]' THEN {value} ELSE '{'x' * 12}' END, repeat('x', attempt - 20))"
    return f"array_join(transform(split({base}, ''), (c, i) -> CASE {cases} ELSE coalesce({other}, {one_of(_LETTERS[1])}) END), '')"


def _one_of(words: str, *draw: str) -> str:
    """SQL for one of some words, drawn by ``seed`` and the given values."""
    return f"element_at(split('{words}', ' '), CAST(pmod(xxhash64({', '.join(('seed', *draw))}), {len(words.split())}) AS int) + 1)"


def _family_name() -> Column:
    """A family name for ``value``, a family name; after vain attempts a double one, then longer ones, so there is always a free one."""
    made = {kind: f"array_join(transform(sequence(0, attempt div 3), i -> concat({_one_of(begin, 'i', '1')}, {_one_of(end, 'i', '2')})), '-')"
            for kind, (begin, end) in FAMILY_NAMES.items()}
    return F.expr(rf"""CASE WHEN value RLIKE r'^\p{{IsCyrillic}}+[ая]$' THEN {made['cyrillic female']} WHEN value RLIKE r'^\p{{IsCyrillic}}+$' THEN {made['cyrillic']}
        WHEN value RLIKE r'^\p{{IsLatin}}+$' THEN {made['latin']} ELSE {_redrawn('value')} END""")


def _person() -> Column:
    """Title, given names and the new ``family`` name for ``value``; more given names after vain attempts."""
    lists = " ".join(
        f"WHEN value RLIKE r'^({FEMALE_TITLES if kind.startswith('female') else MALE_TITLES})\\.? ' AND "
        f"{'' if kind.endswith('cyrillic') else 'NOT '}value RLIKE r'\\p{{IsCyrillic}}' THEN {_one_of(names, 'i')}"
        for kind, names in GIVEN_NAMES.items())
    given = f"array_join(transform(sequence(0, attempt div 10), i -> CASE {lists} END), ' ')"
    return F.expr(f"concat_ws(' ', split(value, ' ')[0], CASE WHEN size(split(value, ' ')) > 2 THEN {given} END, family)")


def _thing() -> Column:
    """A surrogate for ``value``, an address, number or secret."""
    octets = "array_join(transform(sequence(1, 4), i -> CAST(abs(xxhash64(seed, i)) % 254 + 1 AS string)), '.')"
    mail = f"concat({_redrawn("substring_index(value, '.', size(split(value, r'[.]')) - 1)")}, '.', substring_index(value, '.', -1))"
    return F.expr(rf"CASE WHEN value RLIKE r'^(\d+\.){{3}}\d+$' THEN {octets} WHEN contains(value, '@') THEN {mail} ELSE {_redrawn('value')} END")


def _drawn_apart(values: DataFrame, key: str, surrogate: Column) -> DataFrame:
    """(value, new) for distinct values: no two surrogates are equal, and none is a value itself.

    ``surrogate`` may use ``attempt``, ``seed`` (a digest of key, value and attempt) and all columns of ``values``.
    """
    drawn = values.withColumn("attempt", F.lit(0)).checkpoint()
    while True:
        made = drawn.withColumn("seed", F.sha2(F.concat_ws("|", F.lit(key), "value", "attempt"), 256)).withColumn("new", surrogate).drop("seed").checkpoint()
        taken = (
            made.select("new", "value").union(drawn.select(F.col("value").alias("new"), F.lit(None).cast("string").alias("value")))
            .groupBy("new").agg(F.min("value").alias("first"), F.count("*").alias("n"), F.count_if(F.col("value").isNull()).alias("real"))
            .where("n > 1 AND first IS NOT NULL")
        )
        if taken.isEmpty():
            return made.select("value", "new")
        again = F.coalesce((F.col("real") > 0) | (F.col("value") != F.col("first")), F.lit(False))
        drawn = made.join(taken, "new", "left").withColumn("attempt", F.col("attempt") + again.cast("int")).select(drawn.columns).checkpoint()


def distinct_surrogates(values: DataFrame, key: str) -> DataFrame:
    """(value, new) for distinct values: no two surrogates are equal, and none is a value itself."""
    titled = F.col("value").rlike(_TITLED)
    people = values.where(titled).select("value", F.element_at(F.split("value", " "), -1).alias("own"))
    families = _drawn_apart(people.select(F.col("own").alias("value")).distinct(), key, _family_name())
    named = people.join(families.select(F.col("value").alias("own"), F.col("new").alias("family")), "own").select("value", "family")
    return _drawn_apart(named, key, _person()).union(_drawn_apart(values.where(~titled), key, _thing()))


def _with_bare_names(some: DataFrame) -> DataFrame:
    """``found`` as (value, owner) with the bare names of a text's titled people, and the ``pattern`` that finds it all.

    The owner of a bare name is the titled person, that of any other value the value itself.
    """
    names = f"""array_sort(flatten(transform(array_distinct(filter(found, v -> v RLIKE r'{_TITLED}')), p -> transform(
        array_distinct(array(substr(p, instr(p, ' ') + 1), element_at(split(p, ' '), -1), split(p, ' ')[1])), n -> struct(n AS name, p AS owner)))),
        (a, b) -> length(b.name) - length(a.name))"""
    bare = F.concat(F.lit(r"|(?<![\p{L}\p{N}_])(?:"), F.expr("array_join(array_distinct(names.name), '|')"), F.lit(r")(?![\p{L}\p{N}_])"))
    some = some.withColumn("names", F.expr(names))
    some = some.withColumn("pattern", F.concat(F.lit(f"({PATTERN}"), F.when(F.size("names") > 0, bare).otherwise(""), F.lit(")")))
    found = F.when(F.size("names") > 0, F.regexp_extract_all("text", "pattern", F.lit(0))).otherwise(F.col("found"))
    owned = F.expr("transform(found, v -> struct(v AS value, coalesce(get(filter(names, n -> n.name = v), 0).owner, v) AS owner))")
    return some.withColumn("found", found).withColumn("found", owned).drop("names")


def replace_personal_data(docs: DataFrame, columns: list[str], key: str, text: str = "text") -> DataFrame:
    """``row`` (the given columns), ``text`` with surrogates and ``n_replaced``, one row per document.

    ``key`` decides all surrogates; keep it secret. Null stays null, and texts without personal data
    are unchanged. Equal texts get equal results.
    """
    shared_folder(docs.sparkSession)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"), F.col(text).alias("text"))
    found = rows.withColumn("found", F.coalesce(F.regexp_extract_all("text", F.lit(f"({PATTERN})"), F.lit(0)), F.array().cast("array<string>")))
    some = _with_bare_names(found.where("size(found) > 0").withColumn("print", F.sha2("text", 256)).checkpoint())
    places = some.select("print", F.posexplode("found").alias("at", "found")).select("print", "at", F.col("found.value").alias("part"), F.col("found.owner").alias("value")).distinct()
    new = distinct_surrogates(places.select("value").distinct(), key)
    part = F.expr("""CASE WHEN part = value THEN new WHEN part = element_at(split(value, ' '), -1) THEN element_at(split(new, ' '), -1)
        WHEN contains(part, ' ') THEN substr(new, instr(new, ' ') + 1) ELSE split(new, ' ')[1] END""")
    news = places.join(new, "value").withColumn("new", part).groupBy("print").agg(F.sort_array(F.collect_list(F.struct("at", "new"))).alias("news"))
    pieces = F.split("text", F.col("pattern"), -1)
    joined = F.expr("array_join(flatten(zip_with(pieces, news.new, (piece, new) -> array(piece, coalesce(new, '')))), '')")
    changed = some.join(news, "print").withColumn("pieces", pieces).select("row", joined.alias("text"), F.size("found").cast("long").alias("n_replaced"))
    return changed.union(found.where("size(found) = 0").select("row", "text", F.lit(0).cast("long")))


def documents_without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with surrogates for personal data.

    The key comes from ``spark.tidewater.surrogateKey``. Without it a new one is drawn, so surrogates differ from run to run.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    key = spark.conf.get("spark.tidewater.surrogateKey", None) or secrets.token_hex(32)
    return replace_personal_data(docs, ["doc_id"], key).select("row.doc_id", "text", "n_replaced")
