"""Find licences and licence phrases in texts with a positional index of rare words.

Each template is a stretch of licence text with a mandatory key phrase.  Only its
rarest words, by how many documents have them, are indexed, with their places.  A
document's occurrence of such a word says where the template would have to start;
the template is found where the key phrase stands word for word at its place and
enough of the indexed words agree on the start.  Everything is a Spark expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from healthspark.sources.tables import read_table

#: Separators of words in lower-cased text.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Indexed words of each template, and the share that must agree on its start.
INDEXED_WORDS = 4
AGREEING_SHARE = 0.5

#: Phrases that make a base label wherever they stand: phrase, label.
BASE_PHRASES = (
    ("cc by", "cc-by"),
    ("general public license", "gpl"),
    ("all rights reserved", "reserved"),
)
#: Opening words of well-known licences and notices: text, mandatory key phrase, label.
TEMPLATES = (
    ("released under the mit license", "mit license", "mit"),
    (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files",
        "free of charge to any person obtaining a copy",
        "mit",
    ),
    ("licensed under the apache license version 2 0", "apache license", "apache-2.0"),
    (
        "redistribution and use in source and binary forms with or without modification are permitted provided that",
        "source and binary forms",
        "bsd",
    ),
    (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
        "granted",
        "distribute this software for any purpose",
        "isc",
    ),
    ("subject to the terms of the mozilla public license", "mozilla public license", "mpl"),
    ("gnu lesser general public license", "lesser general public license", "lgpl"),
    ("gnu affero general public license", "affero general public license", "agpl"),
    ("licensed under cc by nc", "cc by nc", "cc-by-nc"),
    ("licensed under cc by sa", "cc by sa", "cc-by-sa"),
    ("licensed under cc by nd", "cc by nd", "cc-by-nd"),
    ("this is free and unencumbered software released into the public domain", "free and unencumbered software", "unlicense"),
    ("to the extent possible under law the author has waived all copyright and related rights", "waived all copyright", "cc0"),
)


def _templates() -> list[tuple[list[str], list[str], str, bool]]:
    """Every template's words, key phrase, label, and whether it is a base phrase."""
    base = [(phrase.split(), phrase.split(), label, True) for phrase, label in BASE_PHRASES]
    return base + [(text.split(), key.split(), label, False) for text, key, label in TEMPLATES]


def text_words(text: Column) -> Column:
    """Lower-case words of a text, in order; none for null."""
    return F.filter(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), BETWEEN_WORDS, -1), lambda w: w != "")


def word_rarity(documents: DataFrame) -> dict[str, float]:
    """Inverse document frequency of every template word, over all documents."""
    vocabulary = sorted({word for words, *_ in _templates() for word in words})
    found = documents.select(F.array_intersect(F.lit(vocabulary), text_words(F.col("text"))).alias("words"))
    counts = dict(found.select(F.explode(F.array_append("words", F.lit(""))).alias("word")).groupBy("word").count().collect())
    total = counts.get("", 0)  # every document has one empty word here
    return {word: math.log((total + 1) / (counts.get(word, 0) + 0.5)) for word in vocabulary}


def posting_entries(rarity: dict[str, float]) -> list[tuple]:
    """Index entries ``(word, position, template, needed, key position, key phrase)``."""
    entries = []
    for number, (words, key, _, base) in enumerate(_templates()):
        # A base phrase needs one entry: its words all stand in the key phrase.
        rarest = sorted(range(len(words)), key=lambda i: (-rarity[words[i]], i))[: 1 if base else INDEXED_WORDS]
        at = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        needed = math.ceil(AGREEING_SHARE * len(rarest))
        entries += [(words[i], i, number, needed, at, key) for i in rarest]
    return entries


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Add the licences found in the whole ``text`` to every row.

    New columns: ``n_words``; ``base_places``, the word positions (from 0) at which a
    base phrase starts, sorted; ``base_labels`` and ``license_labels``, distinct and
    sorted, the second with those of the templates too; ``license_score``, the
    largest share of indexed words that had to agree for a found template, or 0.  A null or empty
    text has no words and no labels.  Other columns are kept, but for earlier ones
    with these names.
    """
    templates = _templates()
    entries = posting_entries(word_rarity(documents))
    sizes = [sum(e[2] == number for e in entries) for number in range(len(templates))]
    table = F.array(
        *(
            F.struct(
                F.lit(word).alias("word"), F.lit(position).alias("position"), F.lit(number).alias("template"),
                F.lit(needed).alias("needed"), F.lit(at).alias("key_at"), F.lit(key).alias("key"),
            )
            for word, position, number, needed, at, key in entries
        )
    )
    indexed = F.lit(sorted({entry[0] for entry in entries}))

    def starts(at: Column) -> Column:
        """Template starts that the word at a position points to and the key phrase confirms."""

        def stands(entry: Column) -> Column:
            first = at - entry["position"] + entry["key_at"]
            phrase = F.slice("_words", F.greatest(first, F.lit(0)) + 1, F.size(entry["key"]))
            return (entry["word"] == F.get("_words", at)) & (first >= 0) & (phrase == entry["key"])

        return F.transform(
            F.filter(table, stands),
            lambda e: F.struct(e["template"].alias("template"), (at - e["position"]).alias("start"), e["needed"].alias("needed")),
        )

    places = F.filter(F.sequence(F.lit(0), F.size("_words") - 1), lambda i: F.array_contains(indexed, F.get("_words", i)))
    hits = F.flatten(F.transform(places, starts))
    none = F.array().cast("array<struct<template:int,start:int,needed:int>>")
    # Sorted hits of one template and start are neighbours: the n-th before must be equal.
    agreed = F.filter(
        "_hits", lambda h, i: (h["needed"] <= 1) | ((i >= h["needed"] - 1) & (F.get("_hits", i - h["needed"] + 1) == h))
    )
    labels, shares = F.lit([t[2] for t in templates]), F.lit([1.0 / size for size in sizes])
    is_base = lambda h: h["template"] < len(BASE_PHRASES)
    named = lambda found: F.array_sort(F.array_distinct(F.transform(found, lambda h: labels[h["template"]])))
    return (
        documents.withColumn("_words", text_words(F.col("text")))
        .withColumn("_hits", F.when(F.arrays_overlap("_words", indexed), F.array_sort(hits)).otherwise(none))
        .withColumn("_found", agreed)
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("base_places", F.array_sort(F.transform(F.filter("_found", is_base), lambda h: h["start"].cast("long"))))
        .withColumn("base_labels", named(F.filter("_found", is_base)))
        .withColumn("license_labels", named(F.col("_found")))
        .withColumn(
            "license_score",
            F.coalesce(F.array_max(F.transform("_found", lambda h: h["needed"] * shares[h["template"]])), F.lit(0.0)),
        )
        .drop("_words", "_hits", "_found")
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and licences in every row of ``documents``."""
    found = scan_licenses(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", "n_words", F.size("base_places").cast("long").alias("n_base"),
        F.array_min("base_places").alias("first_word"), F.array_max("base_places").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("license_labels", ",").alias("labels"),
        F.col("license_score").alias("score"),
    )
