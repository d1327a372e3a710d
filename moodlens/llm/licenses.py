"""License scans by a positional index of each licence's rarest words.

Every licence template is a short run of words from its notice.  The index maps
a word to its places in the templates, and holds only those of a template's
words that are rarest in the scanned corpus, with the words of its key phrases.
A document looks up its own index words; each match says where the template would start, and
matches that name the same start support each other.  A template is found where
its rare words stand in their relative positions and every key phrase is
complete.  A phrase of its own is a template that is all key phrase.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.session import written

# Words are letters, digits and everything beyond ASCII; this stands between them.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Words of a template that enter the index, the rarest first.
RARE_WORDS = 8
# Share of a template's rare words, by weight, that must stand in place.
IN_PLACE = 0.8


class Template(NamedTuple):
    """Words of a licence's notice, at most 62, and the phrases in it that must be complete."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


def phrase(label: str, text: str) -> Template:
    """A template that counts only as a whole."""
    return Template(label, text, (text,))


PHRASES = (phrase("mit", "mit license"), phrase("apache", "apache license"), phrase("gpl", "general public license"))

# Wording of common public licence notices, in lower case and without punctuation.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", ("hereby granted", "free of charge")),
    Template("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at", ("in compliance with the license",)),
    Template("apache", "licensed to the apache software foundation asf under one or more contributor license agreements", ("apache software foundation",)),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", ("gnu general public license",)),
    Template("lgpl", "under the terms of the gnu lesser general public license", ("lesser general public license",)),
    Template("agpl", "under the terms of the gnu affero general public license", ("affero general public license",)),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", ("source and binary forms", "with or without modification")),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", ("with or without fee",)),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license", ("mozilla public license",)),
    Template("unlicense", "this is free and unencumbered software released into the public domain", ("unencumbered software",)),
    Template("cc-by", "licensed under cc by 4 0", ("cc by 4",)),
    Template("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    Template("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    Template("cc-by-nd", "licensed under cc by nd 4 0", ("cc by nd",)),
)


def word_weights(texts: DataFrame, vocabulary: Sequence[str]) -> dict[str, int]:
    """Inverse document frequency of each word of ``vocabulary`` in thousandths, from the ``spots`` of all texts."""
    total = texts.count()
    seen = texts.select(F.explode(F.array_distinct("spots.word")).alias("word")).groupBy("word").count().collect()  # at most the vocabulary
    found = {r["word"]: r["count"] for r in seen}
    return {w: round(1000 * math.log((total + 1) / (found.get(w, 0) + 0.5))) + 1 for w in vocabulary}


def _places(text: str, part: str) -> list[int]:
    """Word numbers in ``text`` that the first occurrence of ``part`` covers."""
    words, own = text.split(), part.split()
    for start in range(len(words) - len(own) + 1):
        if words[start : start + len(own)] == own:
            return list(range(start, start + len(own)))
    raise ValueError(f"the key phrase {part!r} is not in its template")


def postings(templates: Sequence[Template], weights: dict[str, int]) -> tuple[list[tuple], list[tuple]]:
    """The index as rows of word, template, place, weight, and each template's total weight and key places."""
    index, needs = [], []
    for number, template in enumerate(templates):
        words = template.text.split()
        if len(words) > 62:
            raise ValueError("a template has at most 62 words")
        keys = {at for part in template.key_phrases for at in _places(template.text, part)}
        rare = sorted(range(len(words)), key=lambda at: (-weights[words[at]], at))[:RARE_WORDS]
        rows = [(words[at], number, at, weights[words[at]] if at in rare else 0) for at in sorted(keys.union(rare))]
        index += rows
        needs.append((number, template.label, len(words), sum(r[3] for r in rows), sum(1 << at for at in keys)))
    return index, needs


def scan_licenses(documents: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES) -> DataFrame:
    """One row per document with its words and the licences found in it.

    ``licenses`` lists ``template`` (its number), ``label``, ``start`` (the
    template's first word, words counted from 0), ``length`` in words and
    ``share`` of the rare words in place, ordered by start; it is empty where
    nothing is found.  A start below 0 belongs to a notice cut off at its
    beginning.  Only ``doc_id`` and ``text`` are read.  A null text counts as
    empty, repeated rows are scanned each by itself, and an empty table gives no rows.
    """
    spark = documents.sparkSession
    # Extracting all matches of a pattern copies the whole text for each; splitting does not.
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), BETWEEN_WORDS), "")
    vocabulary = sorted({w for t in templates for w in t.text.split()})
    # Only an all-ASCII word can match: lower() also turns a few other letters into ASCII ones.
    matches = lambda spot: spot["word"].isin(vocabulary) & spot["ascii"]
    spots = F.filter(F.transform("words", lambda w, i: F.struct(F.lower(w).alias("word"), i.alias("at"), (F.octet_length(w) == F.length(w)).alias("ascii"))), matches)
    stored = documents.select("doc_id", words.alias("words")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.size("words").cast("long").alias("n_words"),
        F.transform(spots, lambda s: F.struct(s["word"].alias("word"), s["at"].alias("at"))).alias("spots"),
    )
    # Texts are cut into words once: the weights and the index both come from what is stored.
    stored = written(spark, stored, "license-words")
    index, needs = postings(templates, word_weights(stored, vocabulary))
    places = spark.createDataFrame(index, "word string, template int, place int, weight long")
    wanted = spark.createDataFrame(needs, "template int, label string, length int, total long, keys long")
    aligned = (
        stored.select("row", F.inline("spots"))
        .join(F.broadcast(places), "word")  # as many rows as the templates have words
        .groupBy("row", "template", (F.col("at") - F.col("place")).alias("start"))
        .agg(F.sum("weight").alias("weight"), F.expr("bit_or(shiftleft(1L, place))").alias("present"))
    )
    share = F.col("weight") / F.col("total")
    found = aligned.join(F.broadcast(wanted), "template").where((F.col("present").bitwiseAND(F.col("keys")) == F.col("keys")) & (share >= IN_PLACE))
    entry = F.struct(F.col("start").cast("long").alias("start"), "template", "label", "length", share.alias("share"))
    licenses = found.groupBy("row").agg(F.sort_array(F.collect_list(entry)).alias("licenses"))
    return stored.select("row", "doc_id", "n_words").join(licenses, "row", "left").select(
        "doc_id", "n_words", F.coalesce("licenses", F.array().cast(licenses.schema["licenses"].dataType)).alias("licenses")
    )
