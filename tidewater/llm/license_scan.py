"""Find license notices: k-grams of words vote for the diagonal on which a template lies.

Every rolling k-gram of a text's words is joined by hash to the places it has in the templates.
Hits of one notice share a diagonal (place in the text minus place in the template). A missing or
added word moves the rest of the notice to a neighbouring diagonal, so close diagonals are merged
before a span is verified: it must hold most of the template's k-grams and be no longer than the
template allows. Licences share much of their wording, so of overlapping notices only the one that
is most complete counts. All of it runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

K = 3
COVERAGE = 0.6  # of a template's k-grams
SMALL = 200_000  # template k-grams that may be sent to all executors
DRIFT = 3  # words by which neighbouring diagonals may differ
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # what stands between words

# Phrases that settle a label by themselves.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Usual wording of notices, by label.
TEMPLATES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("agpl", "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-nc-nd", "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
    ("cc-by-nc-sa", "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    ("cc-by-nd", "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]


def words(text: str | Column) -> Column:
    """Lower-case words; a null text has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), GAP), "")


def _grams(tokens: str) -> Column:
    """Hashes of all k consecutive words, in order."""
    parts = ", ".join(f"{tokens}[i + {j}]" if j else "word" for j in range(K))
    return F.expr(f"transform(slice({tokens}, 1, greatest(size({tokens}) - {K - 1}, 0)), (word, i) -> xxhash64({parts}))")


def _phrase_starts(tokens: str) -> Column:
    """(place, label) of every phrase; texts without the phrases' first words aren't searched."""
    found = []
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        here = " AND ".join(f"get({tokens}, i + {j}) = '{w}'" for j, w in enumerate(parts))
        found.append(f"""CASE WHEN array_contains({tokens}, '{parts[-1]}') THEN
            transform(filter(sequence(0, size({tokens}) - 1), i -> {here}), i -> struct(CAST(i AS long) AS at, '{label}' AS label))
            ELSE array() END""")
    return F.expr(f"concat({', '.join(found)})")


def scan_licenses(docs: DataFrame, templates: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, print, label, first_word, last_word, coverage``: every verified notice.

    ``templates`` has the columns label and text; it holds wordings, thousands at most. ``print`` is a
    hash of the text, which tells rows apart that repeat an id. Null and empty texts hold no notice.
    """
    places = (
        templates.select("label", F.xxhash64("label", "text").alias("template"), words("text").alias("w"))
        .select("label", "template", F.size("w").alias("length"), F.posexplode(_grams("w")).alias("place", "gram")).distinct()
    )
    places = places.withColumn("grams", F.count("*").over(Window.partitionBy("template")))
    if places.count() <= SMALL:  # else the k-grams of all texts are shuffled to the templates'
        places = F.broadcast(places)
    hits = (
        docs.select(F.col(id).alias("id"), F.xxhash64(text).alias("print"), words(text).alias("w"))
        .select("id", "print", F.posexplode(_grams("w")).alias("at", "gram"))
        .join(places, "gram")
    )
    notice = ["id", "print", "label", "template", "length", "grams"]
    diagonals = hits.groupBy(*notice, (F.col("at") - F.col("place")).alias("diagonal")).agg(F.collect_set("place").alias("places"), F.min("at").alias("first"), F.max("at").alias("last"))
    near = Window.partitionBy(*notice).orderBy("diagonal")
    new = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(near) > DRIFT, F.lit(True))
    merged = (
        diagonals.withColumn("new", new.cast("int")).withColumn("span", F.sum("new").over(near))
        .groupBy(*notice, "span")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("held"), F.min("first").alias("first_word"), (F.max("last") + K - 1).alias("last_word"))
    )
    verified = merged.withColumn("coverage", F.col("held") / F.col("grams")).where(
        (F.col("coverage") >= COVERAGE) & (F.col("last_word") - F.col("first_word") < F.col("length") + 2 * DRIFT))
    return _best_of_overlapping(verified.select("id", "print", "label", "first_word", "last_word", "coverage", "held"))


def _best_of_overlapping(notices: DataFrame) -> DataFrame:
    """Notices that no overlapping one beats in coverage, or in k-grams held at equal coverage."""
    in_text = Window.partitionBy("id", "print").orderBy("first_word", "last_word")
    reached = F.max("last_word").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    chains = notices.withColumn("apart", F.coalesce(F.col("first_word") > reached, F.lit(True)).cast("int")).withColumn("chain", F.sum("apart").over(in_text))
    beaten = """exists(all, o -> o.first_word <= n.last_word AND o.last_word >= n.first_word
                AND struct(o.coverage, o.held) > struct(n.coverage, n.held))"""
    listed = chains.groupBy("id", "print", "chain").agg(F.collect_list(F.struct("label", "first_word", "last_word", "coverage", "held")).alias("all"))
    return listed.select("id", "print", F.expr(f"inline(filter(all, n -> NOT {beaten}))")).drop("held")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document, from phrases and from notices."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    notices = scan_licenses(docs, spark.createDataFrame(TEMPLATES, "label string, text string"))
    notices = notices.groupBy("id", "print").agg(F.collect_set("label").alias("more"), F.max("coverage").alias("coverage"))
    base = (
        docs.select("doc_id", F.xxhash64("text").alias("print"), words("text").alias("w"))
        .select("doc_id", "print", F.size("w").cast("long").alias("n_words"), _phrase_starts("w").alias("found"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (base["print"] == notices["print"])
    own = F.array_sort(F.array_distinct(F.col("found.label")))
    return base.join(notices, same, "left").select(
        "doc_id", "n_words", F.size("found").cast("long").alias("n_base"),
        F.array_min("found.at").alias("first_word"), F.array_max("found.at").alias("last_word"),
        F.array_join(own, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(own, F.coalesce("more", F.array().cast("array<string>")))), ",").alias("labels"),
        F.greatest(F.coalesce("coverage", F.lit(0.0)), F.when(F.size("found") > 0, 1.0).otherwise(0.0)).alias("score"))
