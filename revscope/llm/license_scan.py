"""Find licence texts through a positional index of their rare words.

Each document keeps the positions of words that occur in licence templates. A
template is a candidate where the document holds the template's rarest word
(highest inverse document frequency over all documents). For candidates, every
word's position minus its place in the template names a start; words that agree
on a start belong to one occurrence. It counts when the words of the mandatory
key phrase are all there and the matched words carry enough of the template's
weight. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.llm.words import checkpointed

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LEAST_WEIGHT = 0.6
RARE_WORD_LETTERS = 4

# Phrases that are reported wherever their words stand consecutively.
BASE = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Label, characteristic wording, and the phrase in it that must be present.
TEMPLATES = [
    ("agpl", "gnu affero general public license", "affero general public license"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    ("cc0", "cc0 1 0 universal public domain dedication", "cc0 1 0"),
    ("gpl-2", "licensed under the gnu general public license version 2", "general public license version 2"),
    ("gpl-3", "licensed under the gnu general public license version 3", "general public license version 3"),
    ("lgpl", "gnu lesser general public license", "lesser general public license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted"),
    ("mpl-2.0", "subject to the terms of the mozilla public license", "mozilla public license"),
]


def _template_words() -> list[tuple[int, str, bool, int, str, bool]]:
    """(template, label, base, place, word, mandatory); short words count only inside the key phrase."""
    rows = []
    for number, (label, wording, phrase, base) in enumerate([(v, k, k, True) for k, v in BASE.items()] + [(*t, False) for t in TEMPLATES]):
        words, key = wording.split(), phrase.split()
        begin = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        for place, word in enumerate(words):
            mandatory = begin <= place < begin + len(key)
            if mandatory or len(word) >= RARE_WORD_LETTERS:
                rows.append((number, label, base, place, word, mandatory))
    return rows


def find_licenses(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence labels of every document.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_base`` (places of
    base phrases), ``first_word`` and ``last_word`` (their smallest and largest
    start, counted from 0, else null), ``base_labels``, ``labels`` (both distinct,
    sorted, comma-joined) and ``score`` (the best template's matched share of
    weight, else 0). A null text has no words.
    """
    spark = documents.sparkSession
    index = _template_words()
    vocabulary = sorted({w for *_, w, _ in index})
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text_column), F.lit(""))), SEPARATORS), "")
    scanned = checkpointed(
        documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("doc_id"), words.alias("words"))
        .select("row", "doc_id", F.size("words").cast("long").alias("n_words"),
                F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(vocabulary), F.struct(i.alias("position"), w.alias("word"))))).alias("postings")))
    seen = scanned.where(F.size("postings") > 0)
    frequency = {r.word: r["count"] for r in seen.select(F.explode(F.array_distinct("postings.word")).alias("word")).groupBy("word").count().collect()}
    total = max(scanned.count(), 1)
    weight = {w: math.log((total + 1) / (frequency.get(w, 0) + 1)) + 1e-3 for w in vocabulary}
    rows = []
    for number in sorted({r[0] for r in index}):
        own = [r for r in index if r[0] == number]
        rarest = max((r[4] for r in own if r[5]), key=lambda w: (weight[w], w))
        whole = sum(weight[r[4]] for r in own)
        rows += [(*r, weight[r[4]] / whole, rarest, sum(x[5] for x in own)) for r in own]
    templates = spark.createDataFrame(rows, "template int, label string, base boolean, place int, word string, mandatory boolean, "
                                            "share double, rarest string, needed int")
    rare = sorted({r[7] for r in rows})
    hits = (seen.withColumn("held", F.array_intersect(F.array_distinct("postings.word"), F.array(*map(F.lit, rare))))
            .where(F.size("held") > 0).select("row", "held", F.explode("postings").alias("p"))
            .select("row", "held", "p.position", "p.word").join(F.broadcast(templates), "word").where(F.array_contains("held", F.col("rarest"))))
    places = (hits.groupBy("row", "template", "label", "base", "needed", (F.col("position") - F.col("place")).alias("start"))
              .agg(F.sum("share").alias("share"), F.sum(F.col("mandatory").cast("int")).alias("matched"))
              .where((F.col("matched") == F.col("needed")) & (F.col("share") >= LEAST_WEIGHT)))
    base_start = F.when(F.col("base"), F.col("start")).cast("long")
    joined = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    found = places.groupBy("row").agg(
        F.count(base_start).alias("n_base"), F.min(base_start).alias("first_word"), F.max(base_start).alias("last_word"),
        joined(F.when(F.col("base"), F.col("label"))).alias("base_labels"), joined("label").alias("labels"),
        F.least(F.max("share"), F.lit(1.0)).alias("score"))
    return scanned.drop("postings").join(found, "row", "left").drop("row").fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
