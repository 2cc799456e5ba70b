"""Jobs over the stored tables `documents`, `embeddings`, `labels` and `pages`: one
function of (spark, data_dir) per operator of this package. Tokenizer files are
read from the folder that the environment variable TOKENIZER_DIR names."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.fm_index import remove_repeated_words
from marketlens.llm.license_scan import scan_licenses
from marketlens.llm.near_duplicates import near_duplicates
from marketlens.llm.near_vectors import near_vectors
from marketlens.llm.quality_rules import judge_quality
from marketlens.llm.source_mixing import mix_sources, tempered_weights
from marketlens.llm.subword_dropout import encode_subwords
from marketlens.llm.suffix_levels import remove_repeated_bytes
from marketlens.llm.token_counts import count_tokens
from marketlens.llm.token_files import read_token_files, write_token_files
from marketlens.llm.url_filter import judge_urls
from marketlens.llm.whitening import whiten
from marketlens.session import new_run_folder

BYTE_BPE, SUBWORDS = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Sites that are left out as a whole or for one language, and exceptions.
SITE_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 3-word shingles overlap by 85 % or more."""
    return near_duplicates(table(spark, data_dir, "documents"), width=3, percent=85)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of equal label with cosine 0.98 or more, and their groups."""
    return near_vectors(table(spark, data_dir, "embeddings"), threshold=0.98)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per document, and whether they exceed a 512-token context."""
    return count_tokens(table(spark, data_dir, "documents"), tokenizer_file(BYTE_BPE).decode())


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in a mix where large sources weigh less than their size."""
    docs = table(spark, data_dir, "documents")
    sizes = docs.select("doc_id", "source", F.octet_length(F.coalesce("text", F.lit(""))).alias("n_bytes"))
    return mix_sources(sizes, tempered_weights(docs), size="n_bytes")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices per document."""
    return scan_licenses(table(spark, data_dir, "documents"))


def documents_without_repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of each document after passages of 50 words seen before are removed."""
    found = remove_repeated_words(table(spark, data_dir, "documents"), window=50)
    return found.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures and verdict per document."""
    return judge_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of each document after passages of 50 bytes seen before are removed."""
    found = remove_repeated_bytes(table(spark, data_dir, "documents"), window=50)
    return found.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token-id files and reads their index back."""
    path = new_run_folder(spark, "token_files")
    write_token_files(table(spark, data_dir, "documents"), tokenizer_file(BYTE_BPE).decode(), path)
    return read_token_files(spark, path, with_ids=False)


def document_subwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subword ids of each document with a tenth of the merges skipped."""
    return encode_subwords(table(spark, data_dir, "documents"), tokenizer_file(SUBWORDS))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings on their 32 leading components, scaled to unit variance."""
    return whiten(table(spark, data_dir, "embeddings"), components=32)


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used, by their address."""
    return judge_urls(table(spark, data_dir, "pages"), SITE_RULES)
