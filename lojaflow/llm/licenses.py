"""License notices in documents, found by votes of shared word k-grams for the diagonal on which a notice lies."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Phrases that name a license outright: (label, phrase).
NAMING_PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
#: Standard notices of common licenses: (label, words). They are also found when some words differ.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache-2", "you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("gpl", "licensed under the gnu general public license"),
    ("gpl", "under the terms of the gnu general public license as published by the free software foundation"),
    ("lgpl", "under the terms of the gnu lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license"),
    ("mpl-2", "subject to the terms of the mozilla public license"),
    ("cc", "licensed under a creative commons attribution"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]
#: Words in a k-gram.
K = 3
#: Everything between words: ASCII characters that are neither digits nor small letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text):
    """A text's words, with A-Z made small; a null text has none."""
    small = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.filter(F.split(small, _BETWEEN), lambda w: w != "")


def _gram(words, at):
    return F.xxhash64(*(F.get(words, at + j) for j in range(K)))


def _starts(words):
    """The positions of k-grams in an array of words."""
    return F.when(F.size(words) >= K, F.sequence(F.lit(0), F.size(words) - K)).otherwise(F.array().cast("array<int>"))


def _common_words(a, b):
    """The length of the longest common subsequence of two arrays of words."""

    def next_row(row, word):
        longer = lambda new, j: F.greatest(F.get(row, j), F.element_at(new, -1), F.get(row, j - 1) + (F.get(a, j - 1) == word).cast("int"))
        return F.aggregate(F.sequence(F.lit(1), F.size(a)), F.array(F.lit(0)), lambda new, j: F.concat(new, F.array(longer(new, j))))

    return F.element_at(F.aggregate(b, F.array_repeat(F.lit(0), F.size(a) + 1), next_row), -1)


def scan_licenses(
    docs: DataFrame,
    phrases: list[tuple[str, str]] = NAMING_PHRASES,
    notices: list[tuple[str, str]] = NOTICES,
    least_share: float = 0.6,
    drift: int = 2,
) -> DataFrame:
    """One row per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels and score.

    The k-gram hashes of the texts are joined to those of the phrases and notices. Hits with the same offset between
    text and notice lie on one diagonal. A phrase is found where its diagonal has all of its k-grams; n_base counts these
    places, first_word and last_word are their smallest and largest start. Neighbouring diagonals of a notice, up to
    ``drift`` words apart, are merged, and the span counts if it has ``least_share`` of the notice's k-grams and, compared
    word by word, as large a share of its words in their order. labels also has the licenses found so; score is the largest share found. Repeated rows give repeated results. Phrases and notices
    need K words at least. A null or empty text has no words, no labels and score 0.
    """
    spark = docs.sparkSession
    templates = spark.createDataFrame(
        [(i, label, phrase, i < len(phrases)) for i, (label, phrase) in enumerate(phrases + notices)],
        "template int, label string, phrase string, exact boolean",
    ).withColumn("words", _words(F.col("phrase")))
    grams = templates.select(
        "template", "label", "exact", F.col("words").alias("notice"), (F.size("words") - K + 1).alias("grams"), F.posexplode(F.transform(_starts(F.col("words")), lambda i: _gram(F.col("words"), i))).alias("at", "gram")
    )
    stated = grams.select("gram", "grams").distinct().collect()  # as many as the templates have
    known, reach = list({row.gram for row in stated}), max((row.grams for row in stated), default=0) + K + drift
    words = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), _words(F.col("text")).alias("words"))
    hits = words.select(
        "row", "doc_id", F.size("words").cast("long").alias("n_words"),
        F.explode_outer(F.transform(F.filter(_starts(F.col("words")), lambda i: _gram(F.col("words"), i).isin(known)), lambda i: F.struct(i.alias("start"), _gram(F.col("words"), i).alias("gram"), F.slice("words", F.greatest(i - reach, F.lit(0)) + 1, 3 * reach).alias("around")))).alias("hit"),
    ).select("row", "doc_id", "n_words", "hit.*")
    document = ["row", "doc_id", "n_words"]
    diagonals = (
        hits.repartition("row")
        .join(F.broadcast(grams), "gram", "left")
        .groupBy(*document, "template", "label", "exact", "grams", (F.col("start") - F.col("at")).alias("diagonal"))
        .agg(F.count("start").alias("votes"), F.min("start").alias("first"), F.max("start").alias("last"), F.min_by("around", "start").alias("around"), F.first("notice").alias("notice"))
    )
    along = Window.partitionBy("row", "template").orderBy("diagonal", "first")
    apart = (F.col("diagonal") - F.lag("diagonal").over(along) > drift) | (F.col("first") - F.lag("last").over(along) > K + drift)
    spans = (
        diagonals.withColumn("apart", F.coalesce(apart | F.col("exact"), F.lit(True)).cast("int"))
        .withColumn("span", F.sum("apart").over(along))
        .groupBy(*document, "template", "label", "exact", "grams", "span")
        .agg(
            F.sum("votes").alias("votes"), F.min("diagonal").cast("long").alias("place"), F.max("diagonal").alias("end"),
            F.min("first").alias("first"), F.min_by("around", "first").alias("around"), F.first("notice").alias("notice"),
        )
        .withColumn("share", F.least(F.coalesce(F.col("votes") / F.col("grams"), F.lit(0.0)), F.lit(1.0)))
    )
    begin = F.greatest(F.col("place") - F.greatest(F.col("first") - reach, F.lit(0)), F.lit(0)).cast("int")
    span = F.slice("around", begin + 1, (F.col("end") - F.col("place")).cast("int") + F.size("notice"))
    in_order = F.least("share", _common_words(F.col("notice"), span) / F.size("notice"))
    spans = spans.withColumn("share", F.when(~F.col("exact") & (F.col("share") >= least_share), in_order).otherwise(F.col("share")))
    base = F.col("exact") & (F.col("votes") == F.col("grams"))
    found = base | (~F.col("exact") & (F.col("share") >= least_share))
    joined = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return (
        spans.groupBy(*document)
        .agg(
            F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("place"))).alias("first_word"), F.max(F.when(base, F.col("place"))).alias("last_word"),
            joined(base).alias("base_labels"), joined(found).alias("labels"), F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
        )
        .drop("row")
    )
