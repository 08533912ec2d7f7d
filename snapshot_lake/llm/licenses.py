"""License statements in texts, by an exact set-similarity join with templates.

A block of text matches a template when it holds at least `THRESHOLD` of the
template's different words.  Every document is first cut down to those of its
words that templates have, in the order of their frequency in all documents,
rarest first.  Sets that share enough words also share one among their rarest, so
blocks and templates meet only on those words (prefix filter).  Too short blocks
are left out before (length filter), and pairs whose common word stands too far
back in one of the two sets right after (positional filter).  What remains is
verified by counting the common words.

Blocks are overlapping runs of words, made for each size of template so that any
stretch of a template's length lies within one.  Besides the templates, phrases
that name a license are found where their words follow each other.

Words are runs of digits, letters and all characters beyond ASCII; A-Z count as
a-z.  A null text counts as empty.  Rows that share id and text are alike and get
the same result.  Everything runs as DataFrame functions.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapshot_lake.lake import ensure_checkpoint_dir
from snapshot_lake.llm.exact_dedup import normalised

THRESHOLD = 0.8

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a license, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices with which the licenses ask to be applied, and short forms in common use.
TEMPLATES = [
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("gpl-3.0", "Licensed under the GNU General Public License, version 3"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
]


def split_words(text: str) -> list[str]:
    return [w for w in re.split(BETWEEN_WORDS, text.lower()) if w]


def words(text: Column) -> Column:
    return F.array_remove(F.split(normalised(text), BETWEEN_WORDS), "")


def needed(template: set[str] | list[str], threshold: float) -> int:
    """How many words of a template a block must hold."""
    return max(1, math.ceil(round(threshold * len(template), 9)))


def _list(items: list) -> Column:
    return F.array(*map(F.lit, items))


def _by_frequency(docs: DataFrame, templates: list[tuple[str, str]]) -> list[str]:
    """All words of the templates, those that fewest documents hold first."""
    vocabulary = sorted({w for _, text in templates for w in split_words(text)})
    held = docs.select(F.explode(F.array_intersect(_list(vocabulary), words(F.col("text")))).alias("word"))
    holding = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}  # one row for each word of the templates
    return sorted(vocabulary, key=lambda w: (holding.get(w, 0), w))


def _places(found: Column, phrase: str, label: str) -> Column:
    """The label and start of each place where the words of a phrase follow each other, counted in words from 0."""
    parts = phrase.split()
    here = F.filter(
        F.sequence(F.lit(0), F.size(found) - len(parts)), lambda i: reduce(and_, (F.get(found, i + k) == w for k, w in enumerate(parts)))
    )
    all_there = reduce(and_, (F.array_contains(found, w) for w in parts)) & (F.size(found) >= len(parts))
    none = F.array().cast("array<struct<label:string,start:int>>")
    return F.when(all_there, F.transform(here, lambda i: F.struct(F.lit(label).alias("label"), i.alias("start")))).otherwise(none)


def _blocks(rows: DataFrame, size: int, vocabulary: list[str]) -> DataFrame:
    """(id, digest, start, held): runs of 2 x `size` words, one from every `size`th, as sets of template words, rarest first."""
    starts = rows.select("id", "digest", "words", F.explode(F.sequence(F.lit(0), F.size("words") - 1, F.lit(size))).alias("start"))
    return starts.select("id", "digest", "start", F.array_intersect(_list(vocabulary), F.slice("words", F.col("start") + 1, F.lit(2 * size))).alias("held"))


def _matches(rows: DataFrame, templates: list[tuple[str, str]], vocabulary: list[str], threshold: float) -> DataFrame:
    """(id, digest, label, start, containment) of every block of `rows(id, digest, words)` that holds enough of a template."""
    rank, spark = {w: i for i, w in enumerate(vocabulary)}, rows.sparkSession
    by_size: dict[int, list[tuple[str, list[str]]]] = {}
    for label, text in templates:
        found = split_words(text)
        by_size.setdefault(1 << (len(found) - 1).bit_length(), []).append((label, sorted(set(found), key=rank.get)))
    joined = []
    for size, some in by_size.items():
        entries = [
            (word, at, label, least, of)
            for label, of in some
            for least in [needed(of, threshold)]
            for at, word in enumerate(of[: len(of) - least + 1])
        ]
        index = spark.createDataFrame(entries, "word string, place int, label string, least int, template array<string>")
        long_enough = F.size("held") >= min(e[3] for e in entries)
        blocks = _blocks(rows, size, sorted({w for _, of in some for w in of}, key=rank.get)).where(long_enough)
        met = blocks.select("*", F.posexplode("held").alias("at", "word")).join(F.broadcast(index), "word")
        length, prefix = F.size("held") >= F.col("least"), F.col("at") <= F.size("held") - F.col("least")
        left = F.least(F.size("held") - F.col("at"), F.size("template") - F.col("place"))
        positional = F.least("at", "place") + left >= F.col("least")
        common = met.where(length & prefix & positional).withColumn("common", F.size(F.array_intersect("template", "held")))
        joined.append(
            common.where("common >= least").select("id", "digest", "label", "start", (F.col("common") / F.size("template")).alias("containment"))
        )
    return reduce(DataFrame.unionByName, joined).distinct()


def find_licenses(
    docs: DataFrame, id: str = "doc_id", text: str = "text", templates: list[tuple[str, str]] = TEMPLATES, threshold: float = THRESHOLD
) -> DataFrame:
    """One row per document: id, n_words, phrases (label and start of each) and matches.

    matches has the label of every template that a block of the text holds, the
    first word of the first such block and the greatest containment.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    vocabulary = _by_frequency(docs, templates)
    rank = {w: i for i, w in enumerate(vocabulary)}
    rarest = set()
    for _, template in templates:
        of = sorted(set(split_words(template)), key=rank.get)
        rarest |= set(of[: len(of) - needed(of, threshold) + 1])
    found = F.col("words")
    phrases = F.concat(*(_places(found, phrase, label) for phrase, label in PHRASES.items()))
    rows = docs.select("id", F.xxhash64("text").alias("digest"), words(F.col("text")).alias("words")).select(
        "id",
        "digest",
        F.size(found).cast("long").alias("n_words"),
        phrases.alias("phrases"),
        F.when(F.arrays_overlap(found, _list(sorted(rarest))), found).alias("words"),
    ).checkpoint()
    matches = _matches(rows.where("words IS NOT NULL").select("id", "digest", "words").distinct(), templates, vocabulary, threshold)
    best = matches.groupBy("id", "digest", "label").agg(F.min("start").alias("start"), F.max("containment").alias("containment"))
    best = best.groupBy(F.col("id").alias("_id"), F.col("digest").alias("_digest")).agg(
        F.array_sort(F.collect_list(F.struct("label", "start", "containment"))).alias("matches")
    )
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest"))
    none = F.array().cast(best.schema["matches"].dataType)
    return rows.join(best, same, "left").select(F.col("id").alias(id), "n_words", "phrases", F.coalesce("matches", none).alias("matches"))
