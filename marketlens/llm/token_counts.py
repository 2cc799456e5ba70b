"""Exact token counts per document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlens.llm.arrays import flat_bytes, pieces
from marketlens.llm.bpe import encoder


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every whole text, and whether it exceeds `limit` tokens.

    Vocabulary strings that the tokenizer provably encodes as one token are
    counted directly; every other distinct piece of text is merged once per
    worker. `tokenizer_json` is the content of a byte-level BPE tokenizer
    file. A null or empty text has 0 tokens, a null id stays null, repeated
    rows are counted each, and columns besides doc_id and text are ignored.
    No shuffle: a lost task is simply run again.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # one vocabulary file, a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = encoder(shared.value)
        for batch in pieces(batches):
            _, offsets = flat_bytes(batch.column(1))
            counts = table.counts(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(offsets)), pa.array(counts), pa.array(counts > limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
