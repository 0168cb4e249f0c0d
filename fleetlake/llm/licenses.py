"""Licence notices by a positional index of rare words.

Templates are short, well-known notices.  The index lists where each of a
template's rarest words stands in it; rarity is measured over all documents.
Where a document has such words, each match proposes an alignment: the word's
place in the document less its place in the template.  Matches that agree on
it add up to a score, and a template counts only if the document also has one
of its mandatory phrases.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.documents import lower_ascii, whole_text
from fleetlake.sources.staging import stage

#: Everything but digits, lower-case letters and characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that always count, and their labels.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))


class Template(NamedTuple):
    label: str
    words: str
    phrases: tuple[str, ...]


#: Notices as their licences word them, without punctuation.
TEMPLATES = (
    Template("mit", "released under the mit license", ("mit license",)),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", ("permission is hereby granted",)),
    Template("apache-2.0", "licensed under the apache license version 2 0", ("apache license",)),
    Template("gpl", "this work is licensed under the gnu general public license version 3", ("gnu general public license",)),
    Template("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", ("gnu general public license",)),
    Template("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation", ("lesser general public license",)),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", ("redistribution and use in source and binary forms",)),
    Template("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    Template("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    Template("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work", ("waived all copyright",)),
)


def spaced_words(text: Column) -> Column:
    """The words in lower case, each with one space before it and one at the end."""
    return F.concat(F.lit(" "), F.ltrim(F.regexp_replace(F.concat(lower_ascii(text), F.lit(" ")), BETWEEN_WORDS, " ")))


def phrase_starts(spaced: Column, phrase: str) -> Column:
    """Number of the first word of each place where a phrase stands, from 0."""
    gaps = F.split(spaced, f" {phrase}(?= )", -1)
    length = phrase.count(" ") + 1
    begin = F.struct(F.lit(-length).alias("at"), F.array().cast("array<int>").alias("starts"))

    def step(done: Column, gap: Column) -> Column:
        at = done["at"] + length + F.length(gap) - F.length(F.translate(gap, " ", ""))
        return F.struct(at.alias("at"), F.concat(done["starts"], F.array(at)).alias("starts"))

    found = F.aggregate(F.slice(gaps, F.lit(1), F.size(gaps) - 1), begin, step)["starts"]
    return F.when(spaced.contains(f" {phrase} "), found).otherwise(F.array().cast("array<int>"))


def rare_postings(frequency: dict[str, int], documents: int, per_template: int) -> list[tuple[str, int, int, float]]:
    """Word, template, place and rarity of each template's rarest words."""
    rarity = lambda w: math.log((documents + 1) / (frequency.get(w, 0) + 1)) + 1e-3
    found = []
    for t, template in enumerate(TEMPLATES):
        words = template.words.split()
        rare = sorted(set(words), key=lambda w: (-rarity(w), w))[:per_template]
        found += [(w, t, i, rarity(w)) for i, w in enumerate(words) if w in rare]
    return found


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rare_words: int = 4,
                  least_share: float = 0.7) -> DataFrame:
    """One row per document with the licence notices found in it.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the fixed phrases),
    ``first_word`` and ``last_word`` (smallest and largest place, NULL without
    any), ``base_labels``, ``labels`` (those and the templates') and ``score``:
    the share of a template's rare words, weighed by rarity, that stand as in
    the template, or 0.5 for a fixed phrase alone.  ``rare_words`` is the number
    of words indexed per template, ``least_share`` the share that makes a label.
    A NULL text counts as empty, repeated rows each get the same answer, and an
    empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
    known = sorted({w for t in TEMPLATES for w in t.words.split()})
    spaced = texts.select("doc_id", F.xxhash64("text").alias("text_key"), spaced_words(F.col("text")).alias("spaced"))
    counted = (spaced.select(F.explode(F.array_intersect(F.split("spaced", " "), F.array(*map(F.lit, known)))).alias("word"))
               .groupBy("word").count())
    postings = rare_postings({r["word"]: r["count"] for r in counted.collect()}, texts.count(), rare_words)
    rare = F.array(*[F.lit(w) for w in sorted({p[0] for p in postings})])

    words = F.split(F.ltrim("spaced"), " ")
    spots = F.filter(F.transform(words, lambda w, i: F.when(F.array_contains(rare, w), F.struct(w.alias("word"), i.alias("place")))),
                     lambda s: s.isNotNull())
    has = lambda phrase: F.col("spaced").contains(f" {phrase} ")
    verified = [F.when(F.greatest(*[has(p) for p in t.phrases], F.lit(False)), F.lit(i)) for i, t in enumerate(TEMPLATES)]
    marked = spaced.select(
        "doc_id", "text_key", (F.length("spaced") - F.length(F.translate("spaced", " ", "")) - 1).cast("long").alias("n_words"),
        *[phrase_starts(F.col("spaced"), p).alias(f"starts{i}") for i, (p, _) in enumerate(PHRASES)],
        F.array_compact(F.array(*verified)).alias("verified"),
        F.when(F.size(F.array_compact(F.array(*verified))) > 0, spots).alias("spots"))
    marked = stage(marked, "licence-words")

    spark = docs.sparkSession
    index = spark.createDataFrame(postings, "word string, template int, at int, rarity double")
    whole = index.groupBy("template").agg(F.sum("rarity").alias("whole"))
    aligned = (marked.select("doc_id", "text_key", "verified", F.inline("spots")).distinct()
               .join(F.broadcast(index), "word").where(F.array_contains("verified", F.col("template")))
               .groupBy("doc_id", "text_key", "template", (F.col("place") - F.col("at")).alias("shift")).agg(F.sum("rarity").alias("met"))
               .join(F.broadcast(whole), "template").withColumn("share", F.least(F.lit(1.0), F.col("met") / F.col("whole")))
               .where(F.col("share") >= least_share))
    names = F.array(*[F.lit(t.label) for t in TEMPLATES])
    matched = aligned.groupBy("doc_id", "text_key").agg(
        F.collect_set(F.element_at(names, F.col("template") + 1)).alias("found"), F.max("share").alias("share")) \
        .withColumnsRenamed({"doc_id": "found_id", "text_key": "found_key"})

    starts = F.concat(*[F.col(f"starts{i}") for i in range(len(PHRASES))])
    base = F.array_compact(F.array(*[F.when(F.size(f"starts{i}") > 0, F.lit(label)) for i, (_, label) in enumerate(PHRASES)]))
    every = F.array_union(base, F.coalesce("found", F.array().cast("array<string>")))
    return (marked.join(matched, marked["doc_id"].eqNullSafe(matched["found_id"]) & (marked["text_key"] == matched["found_key"]), "left")
            .select("doc_id", "n_words", F.size(starts).cast("long").alias("n_base"), F.array_min(starts).cast("long").alias("first_word"),
                    F.array_max(starts).cast("long").alias("last_word"), F.array_join(F.array_sort(base), ",").alias("base_labels"),
                    F.array_join(F.array_sort(every), ",").alias("labels"),
                    F.greatest(F.coalesce("share", F.lit(0.0)), F.when(F.size(base) > 0, 0.5).otherwise(0.0)).alias("score")))
