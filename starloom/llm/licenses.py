"""Licence scans: phrases, and an exact set-similarity join with licence notices.

Notices and blocks of text are sets of words.  Words are ordered by how many blocks
hold them, the rarest first.  A block can only hold enough of a notice if the two
share a word among the first few of either set, so only such pairs are compared.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.stored import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a licence wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Customary wording of licence notices.
NOTICES = {
    "mit": ["released under the MIT License", "permission is hereby granted, free of charge, to any person "
            "obtaining a copy of this software and associated documentation files"],
    "apache": ["licensed under the Apache License, Version 2.0"],
    "gpl": ["licensed under the GNU General Public License, version 3", "this program is free software: you can "
            "redistribute it and/or modify it under the terms of the GNU General Public License"],
    "bsd": ["redistribution and use in source and binary forms, with or without modification, are permitted"],
    "mpl": ["subject to the terms of the Mozilla Public License"],
    "cc-by-nc": ["licensed under CC BY-NC 4.0"],
    "cc-by-sa": ["licensed under CC BY-SA 4.0"],
}
#: Words too common to tell a notice by.
FUNCTION_WORDS = frozenset("the this is and or of to in it you can a any with without are under".split())
#: Share of a notice's words that a block must hold.
CONTAINMENT = 0.85
#: Blocks start at every STEP-th word and are twice as long, so a notice of up to STEP words lies whole in one.
STEP = 24


def notice_sets() -> list[tuple[str, list[str]]]:
    """Each notice's label and set of telling words."""
    return [(label, sorted(set(re.findall(r"[a-z0-9]+", text.lower())) - FUNCTION_WORDS))
            for label, texts in NOTICES.items() for text in texts]


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find licences in whole texts.

    Returns per row the id, ``n_words``, ``n_base`` (places of the phrases), ``first_word`` and ``last_word``
    (their smallest and largest word number, from 0), ``base_labels``, ``labels`` (also those of
    notices found) and ``score``: the largest share of a notice that a block holds, or 1 with a
    phrase.  Null and empty texts have no words and score 0.  Rows that repeat an id
    share the labels of all their texts.
    """
    spark, sets = docs.sparkSession, notice_sets()
    telling = sorted({w for _, words in sets for w in words} | {w for p in PHRASES for w in p.split()})
    words = F.filter(F.split(F.translate(F.coalesce(text_col, F.lit("")), _UPPER, _LOWER), SEPARATORS), lambda w: w != "")
    hits = F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(telling), F.struct(
        i.cast("long").alias("at"), w.alias("word")))))
    scanned = stored(docs.select(F.col(id_col).alias("id"), words.alias("words"))
                     .select("id", F.size("words").cast("long").alias("n_words"), hits.alias("hits")), "hits")
    best = _notices_found(spark, scanned.select("id", F.explode("hits").alias("hit")), sets)

    def places(phrase: str):
        parts = phrase.split()
        follows = lambda h, i: [F.get("hits", i + k)["word"].eqNullSafe(F.lit(w)) & F.get("hits", i + k)["at"].eqNullSafe(h.at + k)
                                for k, w in enumerate(parts)]
        both = lambda conditions: conditions[0] if len(conditions) == 1 else conditions[0] & both(conditions[1:])
        return F.transform(F.filter("hits", lambda h, i: both(follows(h, i))), lambda h: h.at)

    found = {phrase: places(phrase) for phrase in PHRASES}
    rows = scanned.select("id", "n_words", F.concat(*found.values()).alias("at"), F.array_compact(F.array(
        *[F.when(F.size(found[p]) > 0, label) for p, label in PHRASES.items()])).alias("base"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    none = F.array().cast("array<string>")
    return rows.join(best, "id", "left").select(
        F.col("id").alias(id_col), "n_words", F.size("at").cast("long").alias("n_base"),
        F.array_min("at").alias("first_word"), F.array_max("at").alias("last_word"), joined(F.col("base")).alias("base_labels"),
        joined(F.concat("base", F.coalesce("found", none))).alias("labels"),
        F.when(F.size("at") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def _notices_found(spark, hits: DataFrame, sets: list[tuple[str, list[str]]]) -> DataFrame:
    """Labels of the notices that a block of each text holds, and the largest share."""
    start = F.floor(F.col("hit.at") / STEP)
    blocks = stored(hits.select("id", F.col("hit.word").alias("word"), F.explode(F.array(start - 1, start)).alias("block"))
                    .groupBy("id", "block").agg(F.collect_set("word").alias("words")), "blocks")
    # At most one row per telling word reaches the driver.
    counts = {r["word"]: r["count"] for r in blocks.select(F.explode("words").alias("word")).groupBy("word").count().collect()}
    rank = lambda w: (counts.get(w, 0), w)
    needed = lambda ws: math.ceil(CONTAINMENT * len(ws))
    notices = [(n, label, len(ws), needed(ws), w, k) for n, (label, ws) in enumerate(sets)
               for k, w in enumerate(sorted(ws, key=rank)[:len(ws) - needed(ws) + 1])]
    heads = spark.createDataFrame(notices, "notice int, label string, size int, needed int, word string, place int")
    whole = spark.createDataFrame([(n, ws) for n, (_, ws) in enumerate(sets)], "notice int, notice_words array<string>")
    order = spark.createDataFrame([([w for w in sorted(counts, key=rank)],)], "ranked array<string>").first()["ranked"] if counts else []
    ranked = F.array(*[F.lit(w) for w in order]).cast("array<string>")
    # Words of a block from the rarest on; a shared word must leave enough words behind it in both sets.
    entries = blocks.select("id", "block", "words", F.size("words").alias("held"), F.posexplode(
        F.array_intersect(ranked, "words")).alias("at", "word"))
    pairs = entries.join(F.broadcast(heads), "word") \
        .where((F.col("held") >= F.col("needed")) & (F.col("held") - F.col("at") >= F.col("needed"))
               & (F.col("size") - F.col("place") >= F.col("needed"))) \
        .select("id", "block", "words", "notice", "label", "size", "needed").distinct()
    common = F.size(F.array_intersect("words", "notice_words"))
    return pairs.join(F.broadcast(whole), "notice").where(common >= F.col("needed")) \
        .groupBy("id").agg(F.collect_set("label").alias("found"), F.max(common / F.col("size")).alias("share"))
