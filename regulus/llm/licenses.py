"""Finding license notices in documents, reworded and rewrapped ones included.

Two ways find a notice. Exact phrases are looked up word by word, with their
places. Beyond those, a document's blocks (paragraphs) are joined with templates
of common notices: a block matches if it holds at least 95 % of the different
words of a template, in any order. For templates of under 20 words that is all.

The join is exact without comparing every block with every template. Words are
ordered from rare to common over the whole corpus. A block that holds enough of
a template must hold one of the template's rarest words, so few blocks are
looked at. Of those, length and position rule out most: too few template words
in the block, or too few left after the first shared one.

Everything here is built-in Spark functions. No text is shuffled, only matches.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regulus.llm.decontamination import BREAK, let, n_words, pieces_of
from regulus.llm.tables import ascii_lower, table

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Notices as projects print them, or the sentence that tells a license text from others.
TEMPLATES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("gpl-3", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license"),
    ("lgpl-3", "licensed under the gnu lesser general public license version 3"),
    ("agpl-3", "licensed under the gnu affero general public license version 3"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]

CONTAINED = 0.95

# Blank lines part a text into blocks.
PARAGRAPH = r"\n[\x20\t\r]*\n"


def _words(phrase: str) -> list[str]:
    return phrase.split(" ")


def _texts(words: list[str]) -> Column:
    return F.array(*[F.lit(word) for word in words])


def _places(pieces: Column, phrase: str, label: str) -> Column:
    """Where a phrase stands among the words of a text, as an array of (first word from 0, label)."""
    first, *rest = _words(phrase)
    skipped = (F.get(pieces, F.lit(0)) == "").cast("int")  # the piece before a break that starts the text

    def place(piece: Column, i: Column) -> Column:
        stands = piece == first
        for k, word in enumerate(rest, 1):
            stands = stands & (F.get(pieces, i + k) == word)
        return F.when(stands, F.struct((i - skipped).cast("bigint").alias("word"), F.lit(label).alias("label")))

    return F.filter(F.transform(pieces, place), lambda place: place.isNotNull())


def phrase_places(documents: DataFrame, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Every document with ``n_words`` and the ``places`` where a phrase stands."""

    def found(pieces: Column) -> Column:
        every = [_places(pieces, phrase, label) for phrase, label in phrases.items()]
        return F.struct(n_words(pieces).cast("bigint").alias("n_words"), F.concat(*every).alias("places"))

    return documents.select("doc_id", let(pieces_of(ascii_lower(F.col("text"))), found).alias("found")).select("doc_id", "found.*")


def blocks(documents: DataFrame, vocabulary: list[str]) -> DataFrame:
    """The blocks of every text: ``doc_id``, the ``block``'s number and the vocabulary's ``words`` in it, each once, in its order."""
    every = documents.select("doc_id", F.posexplode(F.split(ascii_lower(F.col("text")), PARAGRAPH)).alias("block", "text"))
    return every.select("doc_id", "block", F.array_intersect(_texts(vocabulary), F.split("text", BREAK)).alias("words"))


def _needed(words: set[str], share: float) -> int:
    return ceil(share * len(words) - 1e-9)


def contained_templates(documents: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, share: float = CONTAINED) -> DataFrame:
    """Documents with a block that holds enough of a template: ``doc_id``, ``labels`` and the largest share found as ``score``.

    Where a block holds two templates and one of them has all the words of the
    other and more, only the longer one counts (a notice of the lesser GPL isn't
    one of the GPL).
    """
    sets = [set(_words(text)) for _, text in templates]
    vocabulary = sorted(set().union(*sets))
    # one count per template word comes back
    counted = blocks(documents, vocabulary).select(F.explode("words").alias("word")).groupBy("word").count()
    counts = {row["word"]: row["count"] for row in counted.collect()}
    vocabulary.sort(key=lambda word: (counts.get(word, 0), word))

    entries, rare = [], set()
    for number, ((label, _), words) in enumerate(zip(templates, sets)):
        ordered, needed = [word for word in vocabulary if word in words], _needed(words, share)
        longer = [other for other, theirs in enumerate(sets) if theirs > words]
        # a block that lacks all of these rarest words lacks too many
        for place, word in enumerate(ordered[: len(ordered) - needed + 1]):
            rare.add(word)
            fields = {"word": word, "place": place, "number": number, "label": label, "needed": needed}
            entries.append(
                F.struct(
                    *[F.lit(value).alias(name) for name, value in fields.items()],
                    _texts(ordered).alias("template"),
                    F.array(*map(F.lit, longer)).cast("array<int>").alias("longer"),
                )
            )
    # the templates came as an argument, so what is derived from them is small
    index = F.broadcast(documents.sparkSession.range(1).select(F.inline(F.array(*entries))))
    rare = _texts([word for word in vocabulary if word in rare])

    after_in_block = F.size("words") - F.array_position("words", F.col("word"))
    after_in_template = F.size("template") - F.col("place") - 1
    shared = F.size(F.array_intersect("template", "words"))
    matches = (
        blocks(documents, vocabulary)
        .select("*", F.explode(F.array_intersect(rare, F.col("words"))).alias("word"))
        .join(index, "word")
        .filter(F.size("words") >= F.col("needed"))
        .filter(F.least(after_in_block, after_in_template) + 1 >= F.col("needed"))
        .filter(shared >= F.col("needed"))
        .select("doc_id", "block", F.struct("number", "label", "longer", (shared / F.size("template")).alias("score")).alias("match"))
    )
    outdone = lambda one: F.exists("matches", lambda other: F.array_contains(one["longer"], other["number"]))
    return (
        matches.groupBy("doc_id", "block")
        .agg(F.collect_set("match").alias("matches"))
        .select("doc_id", F.inline(F.filter("matches", lambda one: ~outdone(one))))
        .groupBy("doc_id")
        .agg(F.collect_set("label").alias("labels"), F.max("score").alias("score"))
    )


def licenses(documents: DataFrame) -> DataFrame:
    """Every document with the places of exact phrases, the labels of both ways and a ``score``.

    The score is 1 where a phrase stands, else the largest share of a template
    found, else 0. A null text has no words. Documents need unique ids.
    """
    documents = documents.select("doc_id", "text")
    found = phrase_places(documents).join(contained_templates(documents), "doc_id", "left")
    labels = F.array_distinct(F.transform("places", lambda place: place["label"]))
    none = F.array().cast("array<string>")
    return found.select(
        "doc_id",
        "n_words",
        "places",
        F.sort_array(labels).alias("phrase_labels"),
        F.sort_array(F.array_union(labels, F.coalesce("labels", none))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Every document with its license labels, and how many exact phrases it holds from where to where."""
    first_words = F.transform("places", lambda place: place["word"])
    return licenses(table(spark, source, "documents")).select(
        "doc_id",
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min(first_words).alias("first_word"),
        F.array_max(first_words).alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )
