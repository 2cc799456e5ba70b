"""Licence notices found through a positional index of their rarest words.

Every notice is a word sequence with a mandatory key phrase. A document is
looked at only if it holds the rarest word of some key phrase. Its words then
meet the index postings, and hits that agree on where the notice would begin
are counted together. A notice is present where its whole key phrase stands.
All steps are DataFrame operations.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Notice:
    label: str
    text: str  # words in lower case
    key: str  # mandatory phrase; a part of `text`


# Phrases whose every place is counted.
COUNTED = (
    Notice("mit", "under the mit license", "under the mit license"),
    Notice("apache-2", "apache license version 2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc", "cc by nc"),
)
# Further notices, which only add their label.
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "hereby granted free of charge"),
    Notice("apache-2", "you may not use this file except in compliance with the license", "except in compliance with the license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Notice("gpl", "licensed under the gnu general public license version", "gnu general public license"),
    Notice("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Notice("cc0", "licensed under cc0 1 0 universal", "cc0 1 0"),
    Notice("all-rights-reserved", "all rights reserved", "all rights reserved"),
)


def notice_index(counted: tuple[Notice, ...], others: tuple[Notice, ...]) -> tuple[list[dict], list[str]]:
    """One posting per notice and word, and the rarest word of each key phrase."""
    notices = [*counted, *others]
    seen = Counter(w for n in notices for w in set(n.text.split()))
    weight = {w: math.log(1 + len(notices) / c) for w, c in seen.items()}
    postings = []
    for number, notice in enumerate(notices):
        words, key = notice.text.split(), notice.key.split()
        start = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        whole = sum(weight[w] for w in words)
        postings += [
            {"word": w, "notice": number, "at": i, "in_key": start <= i < start + len(key), "key_words": len(key),
             "share": weight[w] / whole, "label": notice.label, "counted": number < len(counted)}
            for i, w in enumerate(words)]
    return postings, sorted({max(n.key.split(), key=lambda w: (weight[w], w)) for n in notices})


def scan_licenses(docs: DataFrame, counted: tuple[Notice, ...] = COUNTED, others: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Notices in every whole text: doc_id, n_words, n_base (places of `counted`
    phrases), first_word and last_word (their smallest and largest start),
    base_labels, labels (those of all notices) and score (the best matched share
    of a notice, 0 without one).

    A null or empty text has no words and empty labels. Null ids stay null,
    repeated rows each get the same result, other columns are ignored. Only
    index hits of documents with a rare licence word are shuffled; they are
    grouped by document and place, so one frequent notice does not gather in one task.
    """
    postings, rare = notice_index(counted, others)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    key = F.xxhash64("text").alias("text_key")
    has_rare_word = F.col("text").rlike(f"(?i)(?<!{WORD})(?:{'|'.join(rare)})(?!{WORD})")
    words = F.array_remove(F.split(F.translate("text", UPPER, LOWER), f"(?:(?!{WORD})[\\s\\S])+"), "")
    hits = (
        texts.filter(has_rare_word).select("doc_id", key, F.posexplode(words).alias("pos", "word"))
        .join(F.broadcast(_table(docs.sparkSession, postings)), "word")  # a fixed index of some hundred words
        .groupBy("doc_id", "text_key", "notice", "label", "counted", "key_words", (F.col("pos") - F.col("at")).alias("place"))
        .agg(F.collect_set(F.struct("at", "in_key", "share")).alias("found"))
        .filter(F.size(F.filter("found", lambda x: x.in_key)) == F.col("key_words"))
    )
    counted_place = F.when(F.col("counted"), F.col("place"))
    per_doc = hits.groupBy(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key")).agg(
        F.count(counted_place).alias("n_base"),
        F.min(counted_place).cast("long").alias("first_word"),
        F.max(counted_place).cast("long").alias("last_word"),
        _joined(F.when(F.col("counted"), F.col("label"))).alias("base_labels"),
        _joined(F.col("label")).alias("labels"),
        F.max(F.aggregate("found", F.lit(0.0), lambda total, x: total + x.share)).alias("score"),
    )
    return (
        texts.select("doc_id", key, F.regexp_count("text", F.lit(WORD + "+")).cast("long").alias("n_words"))
        .join(per_doc, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left")
        .select(
            "doc_id", "n_words", F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"), "first_word", "last_word",
            F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
            F.least(F.coalesce("score", F.lit(0.0)), F.lit(1.0)).alias("score"))
    )


def _joined(label: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(label)), ",")


def _table(spark: SparkSession, postings: list[dict]) -> DataFrame:
    kind = "array<struct<word string, notice int, at int, in_key boolean, key_words int, share double, label string, counted boolean>>"
    return spark.range(1, numPartitions=1).select(F.inline(F.from_json(F.lit(json.dumps(postings)), kind)))
