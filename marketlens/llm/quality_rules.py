"""Text quality rules and a likelihood-ratio test against trusted documents.

Words and word pairs are hashed into a fixed number of buckets. Their
frequencies in trusted documents and in the whole corpus give each bucket a log
ratio; a document's score is its mean. Documents below a fixed low percentile
of the trusted scores fail. All steps are DataFrame operations.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import materialize

BLANKS = r"[\x20\x09-\x0D]+"


def _words(docs: DataFrame, *more: str) -> DataFrame:
    """Adds words and their hashes to text, which becomes empty where null."""
    text = F.coalesce("text", F.lit(""))
    return (
        docs.select("doc_id", *more, text.alias("text"), F.array_remove(F.split(text, BLANKS), "").alias("words"))
        .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    )


def repeated_words(hashes: Column, width: int = 5) -> Column:
    """Words covered by `width`-word windows that stand twice or more in a text."""
    windows = F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - (width - 1), F.lit(0))),
        lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, width))))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), _covered(windows, width)).otherwise(F.lit(0)).cast("long")


def _covered(windows: Column, width: int) -> Column:
    in_order = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # Wrapped in a one-element array, so that each sorted list is made once.
    starts = F.flatten(F.transform(F.array(in_order), lambda s: F.array_sort(F.transform(
        F.filter(s, lambda x, i: (F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False)))
                 | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))),
        lambda x: x["i"]))))
    start = "struct<last: int, total: int>"
    return F.aggregate(
        starts, F.struct(F.lit(-width).alias("last"), F.lit(0).alias("total")).cast(start),
        lambda seen, x: F.struct(x.alias("last"), (seen["total"] + F.least(F.lit(width), x - seen["last"])).alias("total")).cast(start),
        lambda seen: seen["total"])


def _buckets(hashes: Column, buckets: int) -> Column:
    """1-based buckets of all words and pairs of neighbours."""
    return F.concat(
        F.transform(hashes, lambda h: F.pmod(h, F.lit(buckets)).cast("int") + 1),
        F.transform(F.slice(hashes, 2, F.greatest(F.size(hashes) - 1, F.lit(0))),
                    lambda h, i: F.pmod(F.xxhash64(F.get(hashes, i), h), F.lit(buckets)).cast("int") + 1))


def trusted_sample(labels: DataFrame, most: int = 2000) -> DataFrame:
    """Ids of at most `most` documents labelled good, chosen by hash from one half
    of them. Documents score higher under ratios that were fitted to themselves,
    so the other half shows how low a good document can score."""
    good = labels.filter("quality = 1 and doc_id is not null").select("doc_id").distinct().filter(F.xxhash64("doc_id", F.lit(1)) % 2 == 0)
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def fit_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = 4096) -> list[float]:
    """Log ratio of each bucket's frequency in trusted documents to that in all."""
    flagged = docs.select("doc_id", "text").join(
        F.broadcast(trusted.select("doc_id", F.lit(1).alias("good"))), "doc_id", "left")  # a bounded sample
    counts = (
        _words(flagged, "good").select("good", F.explode(_buckets(F.col("hashes"), buckets)).alias("bucket"))
        .groupBy("bucket").agg(F.count("*").alias("n"), F.count("good").alias("n_good"))
    )
    rows = {r.bucket: r for r in counts.collect()}  # at most one row per bucket
    every, good = sum(r.n for r in rows.values()), sum(r.n_good for r in rows.values())
    ratios = []
    for bucket in range(1, buckets + 1):
        n, n_good = (rows[bucket].n, rows[bucket].n_good) if bucket in rows else (0, 0)
        ratios.append(math.log((n_good + 1) / (good + buckets) * (every + buckets) / (n + 1)))
    return ratios


def judge_quality(docs: DataFrame, labels: DataFrame, buckets: int = 4096, trusted: int = 2000, reject: float = 0.002,
                  carry: list[str] | None = None) -> DataFrame:
    """The rules' figures for every whole text, base_failed, score and kept.

    A text fails the base rules with fewer than 10 words, or with over 20 % of
    its words in repeated 5-word windows. Of the others, those are kept whose
    score reaches the `reject` quantile of all documents labelled good that pass the
    base rules; without such documents, all. Only the ratios behind the scores rest
    on a sample, of at most `trusted` documents labelled good. A null text counts as empty. Null ids
    stay null, repeated rows are judged alike. Other columns are ignored, or
    returned in the struct `carried` if `carry` names them. All figures
    are stored once, before the quantile is taken.
    """
    sample = trusted_sample(labels, trusted).collect()
    ids = docs.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.from_json(F.lit(json.dumps([r.doc_id for r in sample])), "array<long>")).alias("doc_id"))
    ratios = fit_ratios(docs, ids, buckets)
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")

    def scored(rows: DataFrame) -> DataFrame:
        found = _buckets(F.col("hashes"), buckets)
        total = F.aggregate(found, F.lit(0.0), lambda s, b: s + F.get(table, b - 1))
        return rows.withColumn("score", F.coalesce(total / F.nullif(2 * F.size("hashes") - 1, F.lit(-1)), F.lit(0.0)))

    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    carried = ["carried"] if carry else []
    if carry:
        docs = docs.select("doc_id", "text", F.struct(*carry).alias("carried"))
    rows = scored(_words(docs, *carried)).withColumn("lines", lines)
    measured = rows.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("hashes")).alias("n_repeat_words"), "score", *carried)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = materialize(measured.withColumn("base_failed", failed))
    good = labels.filter("quality = 1").select("doc_id")
    least = judged.filter("not base_failed").select("doc_id", "score").join(good, "doc_id", "left_semi").agg(
        F.percentile_approx("score", F.lit(reject), F.lit(100_000))).first()[0]  # the rank is right to 1 in 100,000
    enough = F.lit(True) if least is None else F.col("score") >= F.lit(least)
    return judged.withColumn("kept", ~F.col("base_failed") & enough)
