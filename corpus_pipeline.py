"""From raw documents to subword ids: quality rules, near-duplicate removal,
repeated passages, source mixing, encoding.

Every stage gets what the one before kept, as a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.near_duplicates import near_duplicates
from marketlens.llm.quality_rules import judge_quality
from marketlens.llm.queries import SUBWORDS, table, tokenizer_file
from marketlens.llm.source_mixing import mix_sources, tempered_weights
from marketlens.llm.subword_dropout import encode_subwords
from marketlens.llm.suffix_levels import remove_repeated_bytes
from marketlens.session import new_run_folder


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out the documents that the quality rules reject."""
    judged = judge_quality(docs, table(spark, data_dir, "labels"), carry=docs.columns)
    # A filter on `kept` would be pushed below the projections that compute it,
    # and their word lists built anew for every word.
    return judged.select(F.inline(F.when(F.col("kept"), F.array("carried"))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    copies = near_duplicates(docs).filter("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages of 50 bytes or more that an earlier document holds. A
    character that is cut in half is replaced by U+FFFD."""
    others = [c for c in docs.columns if c != "text"]
    found = remove_repeated_bytes(docs, carry=others)
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    kept = found.select("carried.*", text.alias("text"))
    if "n_chars" in others:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds each document's place in the source mix: slot, and turn within it."""
    return mix_sources(docs, tempered_weights(docs)).drop("block")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Subword ids of each document, written in the order of the mix: doc_id,
    n_tokens, ids, restored, slot, turn. Stored files are not read in the order
    they were written, so readers that need the mix sort by slot and turn."""
    return encode_subwords(docs.orderBy("slot", "turn"), tokenizer_file(SUBWORDS), carry=["slot", "turn"])


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_by_source),
    ("subword encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored table `documents`. Each result is written to
    the session's shared work folder and read again."""
    folder = new_run_folder(spark, "corpus_pipeline")
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
