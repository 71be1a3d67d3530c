"""Licence notices in texts, found through an index of their rarest words.

The index says in which notices a word stands, and where in each. Of a text's words, those are looked
up that are the rarest of some notice's key phrase, judged by how many texts of the corpus hold them.
Each hit says where the notice would start in the text. The notice's other words are then sought
around their own places, so that changed, missing and added words cost a part of the score only,
and the key phrase must stand there complete.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# All ASCII characters but letters and digits, listed singly: the regex engine looks them up in a table,
# where ranges would be tried one after another.
SPLIT = "[" + "".join(rf"\x{n:02X}" for n in range(128) if not chr(n).isalnum()) + "]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Phrases that name a licence by themselves, with the label each one stands for.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Usual wordings of licence notices: label, notice, and the phrase that must be complete.
NOTICES = [
    ("mit-notice", "released under the mit license", "mit license"),
    ("mit-notice",
     "permission is hereby granted free of charge to any person obtaining a copy of this software "
     "and associated documentation files the software to deal in the software without restriction "
     "including without limitation the rights to use copy modify merge publish distribute "
     "sublicense and or sell copies of the software",
     "permission is hereby granted free of charge"),
    ("mit-notice", "permission is hereby granted free of charge to any person obtaining a copy",
     "permission is hereby granted free of charge"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("apache-2.0",
     "licensed under the apache license version 2 0 the license you may not use this file except in "
     "compliance with the license you may obtain a copy of the license at",
     "you may not use this file except in compliance"),
    ("gpl-3.0", "licensed under the gnu general public license version 3",
     "general public license version 3"),
    ("gpl-2.0", "licensed under the gnu general public license version 2",
     "general public license version 2"),
    ("gpl",
     "this program is free software you can redistribute it and or modify it under the terms of the "
     "gnu general public license as published by the free software foundation",
     "terms of the gnu general public license"),
    ("lgpl", "licensed under the gnu lesser general public license",
     "lesser general public license"),
    ("agpl", "licensed under the gnu affero general public license",
     "affero general public license"),
    ("mpl-2.0", "subject to the terms of the mozilla public license version 2 0",
     "mozilla public license"),
    ("bsd",
     "redistribution and use in source and binary forms with or without modification are permitted "
     "provided that the following conditions are met",
     "redistribution and use in source and binary forms"),
    ("bsd", "redistribution and use in source and binary forms with or without modification",
     "redistribution and use in source and binary forms"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license",
     "creative commons attribution"),
]
# How many words may be missing or added before a word that still counts as in its place.
SLACK = 3
HITS = "array<struct<notice:int,start:int>>"


def _lowered(text: Column) -> Column:
    """``text`` with ASCII letters in lower case and all others as they are.

    ``lower`` is cheaper than ``translate`` and does the same where every character is ASCII.
    """
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def word_weights(texts: DataFrame, text_column: str, words: list[str]) -> dict[str, float]:
    """Inverse document frequency of each of ``words`` over all rows of ``texts``.

    Null text is a row without words.
    """
    split = F.split(_lowered(F.coalesce(F.col(text_column), F.lit(""))), SPLIT)
    held = F.array_intersect(split, F.array(*map(F.lit, words)))
    every_row = F.array(F.lit(None).cast("string"))
    found = texts.select(F.explode(F.concat(every_row, held)).alias("word"))
    counts = {row["word"]: row["count"] for row in found.groupBy("word").count().collect()}
    total = counts.get(None, 0)
    return {word: 1 + math.log((1 + total) / (1 + counts.get(word, 0))) for word in words}


def _words(phrase: str) -> Column:
    return F.array(*map(F.lit, phrase.split()))


def _index(notices: Sequence[tuple[str, str, str]], rarest: set[str]) -> Column:
    """Of each of the ``rarest`` words: the notices that hold it, and where."""
    entries = []
    for word in sorted(rarest):
        places = [
            F.struct(F.lit(n).alias("notice"), F.lit(at).alias("at"))
            for n, (_, text, _) in enumerate(notices)
            for at, other in enumerate(text.split())
            if other == word
        ]
        entries += [F.lit(word), F.array(*places)]
    return F.create_map(*entries)


def _part(words: Column, start: Column, stop: Column) -> Column:
    """The words from ``start`` up to ``stop``, as far as the text has them."""
    first = F.greatest(start, F.lit(0))
    return F.slice(words, first + 1, F.greatest(stop - first, F.lit(0)))


def _score(words: Column, start: Column, text: str, key: str, weights: dict[str, float]) -> Column:
    """The weighted share of a notice's words that stand near their places; 0 without its key."""
    notice = text.split()
    total = sum(weights[word] for word in notice)
    shares = F.array(*[
        F.struct(F.lit(word).alias("word"), F.lit(weights[word] / total).alias("share"), F.lit(i).alias("at"))
        for i, word in enumerate(notice)
    ])

    def add(score: Column, entry: Column) -> Column:
        place = start + entry["at"]
        near = F.array_contains(_part(words, place - SLACK, place + SLACK + 1), entry["word"])
        return score + F.when(near, entry["share"]).otherwise(0.0)

    around = F.array_join(_part(words, start - SLACK, start + len(notice) + SLACK), " ")
    complete = F.concat(F.lit(" "), around, F.lit(" ")).contains(f" {key} ")
    return F.when(complete, F.least(F.aggregate(shares, F.lit(0.0), add), F.lit(1.0))).otherwise(0.0)


def scan_licenses(
    docs: DataFrame,
    text_column: str = "text",
    threshold: float = 0.8,
    notices: Sequence[tuple[str, str, str]] = NOTICES,
) -> DataFrame:
    """All rows and columns of ``docs`` with a struct ``licenses``.

    ``n_words`` counts the text's words. ``places`` lists where a phrase of ``PHRASES`` stands:
    ``label`` and ``at``, the number of its first word from 0. ``notices`` lists the notices found:
    ``label``, ``at``, and ``score``, the share of the notice's words, weighted by rarity, that stand
    near their places; only those with their key phrase and at least ``threshold`` are listed.

    ``notices`` are triples of a label, a text and its key phrase, all in lower case and without
    punctuation; whole licence texts will do. Null text has no words. A column of ``docs`` that is
    named ``licenses`` is replaced.
    """
    phrases = [(label, phrase, phrase) for phrase, label in PHRASES.items()]
    wanted = [*phrases, *notices]
    weights = word_weights(docs, text_column, sorted({w for _, text, _ in wanted for w in text.split()}))
    rarest = {max(key.split(), key=lambda w: (weights[w], w)) for _, _, key in wanted}

    text = F.coalesce(F.col(text_column), F.lit(""))
    scanned = docs.select(
        *[c for c in docs.columns if c != "licenses"],
        F.array_remove(F.split(_lowered(text), SPLIT), "").alias("licenses"),
    )
    words, looked_up = F.col("licenses"), F.array(*map(F.lit, sorted(rarest)))
    scanned = scanned.withColumn(
        "licenses",
        F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.when(F.arrays_overlap(words, looked_up), words).alias("words"),
        ),
    )
    words, index = F.col("licenses.words"), _index(wanted, rarest)

    def starts(word: Column, at: Column) -> Column:
        return F.transform(
            F.try_element_at(index, word),
            lambda p: F.struct(p["notice"].alias("notice"), (at - p["at"]).alias("start")),
        )

    found = F.flatten(F.filter(F.transform(words, starts), lambda hits: hits.isNotNull()))
    scanned = scanned.withColumn(
        "licenses",
        F.col("licenses").withField(
            "hits", F.array_distinct(F.coalesce(found, F.array().cast(HITS)))
        ),
    )

    def of(number: int) -> Column:
        return F.filter("licenses.hits", lambda hit: hit["notice"] == number)

    def place(label: str):
        return lambda hit: F.struct(F.lit(label).alias("label"), hit["start"].cast("bigint").alias("at"))

    def rated(label: str, text: str, key: str):
        return lambda hit: F.struct(
            F.lit(label).alias("label"), hit["start"].cast("bigint").alias("at"),
            _score(words, hit["start"], text, key, weights).alias("score"),
        )

    def stands(phrase: str):
        size = len(phrase.split())
        return lambda hit: (hit["start"] >= 0) & (
            _part(words, hit["start"], hit["start"] + size) == _words(phrase)
        )

    places = [
        F.transform(F.filter(of(n), stands(phrase)), place(label))
        for n, (label, phrase, _) in enumerate(phrases)
    ]
    scores = [F.transform(of(n + len(phrases)), rated(*notice)) for n, notice in enumerate(notices)]
    return scanned.withColumn(
        "licenses",
        F.struct(
            F.col("licenses.n_words").alias("n_words"),
            F.concat(*places).alias("places"),
            F.filter(F.concat(*scores), lambda n: (n["score"] > 0) & (n["score"] >= threshold)).alias(
                "notices"
            ),
        ),
    )
