"""Token-id files: frequency-ranked ids in byte-aligned variable-length code.

A file set is a Parquet table of blocks in ascending doc_id order, plus the
table `ranks` that maps ranks back to ids. Each id is replaced by its rank in
the corpus, most frequent first, so common ids take one byte. The byte length
of every id (1 to 4) is kept apart, two bits each, in control bytes. That lets
a reader find all lengths by table lookup and all ids by array operations.

Block columns: part and block (order of the blocks), before (ids of the same
part before the block), n_ids, and as packed arrays doc_ids (int64, with the
flags no_id for null ids), lengths (int64 ids per document), control, data.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.arrays import pieces
from marketlens.llm.bpe import encoder
from marketlens.session import new_run_folder

# Byte lengths of the four ids that a control byte describes.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of 32-bit unsigned values."""
    values = values.astype("<u4")
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[:len(values)] = extra
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    used = np.arange(4, dtype=np.uint8) <= extra[:, None]
    return control.tobytes(), values.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The `n` values that `pack` was given."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    used = np.arange(4, dtype=np.uint8) < lengths[:, None]
    values = np.zeros((n, 4), np.uint8)
    values[used] = np.frombuffer(data, np.uint8)
    return values.view("<u4").reshape(-1)


def encode_blocks(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Blocks of encoded texts in ascending doc_id order; `data` holds plain ids."""
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, before = encoder(tokenizer.value), TaskContext.get().partitionId(), 0
        for number, batch in enumerate(pieces(batches, size=1 << 20)):
            found, bounds = table.ids(batch.column(1).to_pylist())
            docs_here, n_ids = batch.column(0), len(found) + batch.num_rows
            row = {
                "part": part, "block": number, "before": before, "n_ids": n_ids,
                "doc_ids": docs_here.fill_null(0).to_numpy(zero_copy_only=False).astype("<i8").tobytes(),
                "no_id": docs_here.is_null().to_numpy(zero_copy_only=False).tobytes(),
                "lengths": (np.diff(bounds) + 1).astype("<i8").tobytes(), "data": found.astype("<u4").tobytes(),
            }
            before += n_ids
            yield pa.RecordBatch.from_pylist([row], PLAIN_BLOCK)

    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(run, "part int, block int, before long, n_ids long, doc_ids binary, no_id binary, lengths binary, data binary"))


def rank_ids(blocks: DataFrame) -> np.ndarray:
    """All ids that occur in `blocks`, most frequent first: at most one per
    vocabulary entry, whatever the size of the corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for data in batch.column(0):
                seen = np.bincount(np.frombuffer(data.as_buffer(), "<u4"))
                if len(seen) > len(total):
                    seen, total = total, seen
                total[:len(seen)] += seen
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    counts = blocks.select("data").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    found = sorted(counts.collect(), key=lambda r: (-r.n, r.id))
    return np.array([r.id for r in found], np.int64)


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str, end_id: int = 0) -> None:
    """Writes the ids of every whole text, each followed by `end_id`, to `path`.

    Texts are encoded once, into a table of plain ids in the session's work
    folder; ranks are counted there, and the files are packed from it.

    Documents are ordered by doc_id, null ids first; rows that share an id stay
    separate documents. A null or empty text holds just the end id. An empty
    table gives a file set without blocks. Other columns are ignored. Spark
    commits the files as a whole, so a lost executor leaves no partial block.
    """
    spark = docs.sparkSession
    plain = new_run_folder(spark, "plain_ids")
    encode_blocks(docs, tokenizer_json).write.parquet(plain)
    blocks = spark.read.parquet(plain)
    ids = rank_ids(blocks)
    ids = np.append(ids[ids != end_id], end_id) if len(ids) < 256 else np.concatenate([[end_id], ids[ids != end_id]])
    spark.createDataFrame(
        pa.table({"rank": np.arange(len(ids)), "id": ids})).coalesce(1).write.parquet(f"{path}/ranks")
    ranks = np.zeros(ids.max() + 1, np.uint32)
    ranks[ids] = np.arange(len(ids))
    ranks = spark.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                ends = np.cumsum(np.frombuffer(row["lengths"], "<i8") - 1)
                found = np.frombuffer(row["data"], "<u4")
                control, data = pack(np.insert(ranks.value[found], ends, ranks.value[end_id]))
                yield pa.RecordBatch.from_pylist([row | {"control": control, "data": data}], BLOCK)

    blocks.mapInArrow(
        run, "part int, block int, before long, n_ids long, doc_ids binary, no_id binary,"
             " lengths binary, control binary, data binary").write.parquet(f"{path}/blocks")


BLOCK = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()),
    *((name, pa.binary()) for name in ("doc_ids", "no_id", "lengths", "control", "data")),
])
PLAIN_BLOCK = BLOCK.remove(BLOCK.get_field_index("control"))


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document of a file set: doc_id, start (ids of all documents
    before it), n_tokens, ids_crc32 (of the ids as little-endian 32-bit
    integers) and, if asked for, the ids themselves."""
    ids = np.array([r.id for r in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()], "<u4")
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per written part; the driver only adds up their sizes.
    sizes = {r.part: r.n for r in blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).collect()}
    first, total = {}, 0
    for part in sorted(sizes):
        first[part], total = total, total + sizes[part]
    shared = spark.sparkContext.broadcast((ids, first))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, first = shared.value
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                values = ids[unpack(row["control"], row["data"], row["n_ids"])]
                lengths = np.frombuffer(row["lengths"], "<i8")
                ends = np.cumsum(lengths)
                raw = memoryview(values.tobytes())
                sums = [zlib.crc32(raw[4 * (b - n):4 * b]) for b, n in zip(ends.tolist(), lengths.tolist())]
                out = [
                    pa.array(np.frombuffer(row["doc_ids"], "<i8"), mask=np.frombuffer(row["no_id"], bool)),
                    pa.array(first[row["part"]] + row["before"] + ends - lengths), pa.array(lengths),
                    pa.array(sums, pa.int64())]
                if with_ids:
                    out.append(pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), values.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(out, names=names)

    names = ["doc_id", "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids
    return blocks.select("part", "before", "n_ids", "doc_ids", "no_id", "lengths", "control", "data").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids)
