"""Repair of damaged conversations: blank, repeated and cut-off turns, and turns
out of order. See `role_grammar` for how the cheapest edits are found.

A conversation is sorted and cut up over as many tasks as its length asks for;
only the matrices of its parts come together. Texts are read as a stream.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.arrays import pieces
from marketlens.llm.role_grammar import FIRST, INITIALS, MUST_GO, Matrix, cheapest, matrices_of, of_run, text_of
from marketlens.session import new_run_folder

BLANKS = " \t\n\x0b\x0c\r"
ORDER = ["conv_id", "turn", "role", "text_key", "copy"]
FAULTS = ["blank", "duplicate", "truncated"]


def find_faults(turns: DataFrame) -> DataFrame:
    """Turns with the first fault of each: blank, duplicate (its role and text
    came earlier), truncated (does not end in a full stop, exclamation or
    question mark), or an empty text for none. A null role or text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    rows = turns.filter("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
        F.xxhash64(text).alias("text_key"), F.right(F.rtrim(text, F.lit(BLANKS)), F.lit(1)).alias("last"))
    # Within one conversation only; a text that many conversations share is no hot key.
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    fault = (F.when(F.col("last") == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated").otherwise(""))
    return rows.withColumn("copy", copy).withColumn("fault", fault).drop("last")


def cheapest_edits(turns: DataFrame) -> DataFrame:
    """(conv_id, illegal, cost, audit) from turns with their faults: neighbours
    whose roles may not follow one another, and the cheapest repair."""
    initial = F.array_position(F.array(*map(F.lit, INITIALS)), F.left("role", F.lit(1))) - 1
    narrow = turns.select(*ORDER, "fault", F.greatest(initial, F.lit(0)).cast("int").alias("initial"))
    legal = [(INITIALS.index(a), INITIALS.index(b)) for a, b in ("su", "ua", "au")]

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The matrix of each run of turns that a batch holds of a conversation."""
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(b for b in batches if b.num_rows):
            conv, initial = batch["conv_id"].to_numpy(), batch["initial"].to_numpy()
            fault = batch["fault"].to_numpy(zero_copy_only=False)
            symbols = np.where((fault == "blank") | (fault == "duplicate"), MUST_GO, FIRST + 2 * initial + (fault == "truncated"))
            cut = np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))
            ends = np.append(cut[1:], len(conv))
            wrong = np.append(~np.isin(initial[:-1] * 8 + initial[1:], [a * 8 + b for a, b in legal]), False)
            wrong[ends - 1] = False
            text = symbols.astype(np.uint8).tobytes()
            runs = [text[a:b] for a, b in zip(cut.tolist(), ends.tolist())]
            known = {run: packed(matrix) for run, matrix in matrices_of(runs).items()}
            yield pa.RecordBatch.from_arrays(
                [pa.array(conv[cut]), pa.array(np.full(len(cut), task, np.int32)), pa.array(np.full(len(cut), number, np.int32)),
                 pa.array(initial[cut]), pa.array(initial[ends - 1]), pa.array(np.add.reduceat(wrong.astype(np.int64), cut)),
                 pa.array([known[run] for run in runs], PATHS)],
                names=["conv_id", "task", "number", "first", "last", "wrong", "paths"])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conv, found in zip(batch["conv_id"].to_pylist(), batch["parts"].to_pylist()):
                cost, audit = cheapest(of_run([unpacked(part["paths"]) for part in found]))
                borders = sum((a["last"], b["first"]) not in legal for a, b in zip(found, found[1:]))
                out.append({"conv_id": conv, "illegal": sum(p["wrong"] for p in found) + borders, "cost": cost, "audit": audit})
            yield pa.RecordBatch.from_pylist(out, pa.schema(
                [("conv_id", batch["conv_id"].type), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())]))

    conv = f"conv_id {dict(turns.dtypes)['conv_id']}"
    found = narrow.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).mapInArrow(
        parts, f"{conv}, task int, number int, first int, last int, wrong long, "
               "paths array<struct<before: int, after: int, cost: long, edits: string>>")
    together = F.sort_array(F.collect_list(F.struct("task", "number", "first", "last", "wrong", "paths")))
    return found.groupBy("conv_id").agg(together.alias("parts")).mapInArrow(whole, f"{conv}, illegal long, cost long, audit string")


PATHS = pa.list_(pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))


def packed(matrix: Matrix) -> list[dict]:
    return [{"before": before, "after": after, "cost": cost, "edits": text_of(edits)}
            for before, row in enumerate(matrix) for after, (cost, edits) in row.items()]


def unpacked(paths: list[dict]) -> Matrix:
    matrix: Matrix = [{} for _ in range(4)]
    for p in paths:
        matrix[p["before"]][p["after"]] = p["cost"], p["edits"]
    return matrix


def apply_edits(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, position (from 0), role and text. Rows come
    with their conversation together and in order, as `digests` needs them."""
    rows = turns.withColumn("audit", F.lit(None).cast("string")).unionByName(edits.select("conv_id", "audit"), allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, position, role = None, "", 0, 0, ""
        for batch in pieces(batches):
            out: list[tuple] = []

            def put(own_role: str | None, text: str) -> None:
                nonlocal position, role
                role = own_role or ("assistant" if role.startswith("u") else "user")
                out.append((conv, position, role, text))
                position += 1

            for new, own_role, text, edits in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text", "audit"))):
                if edits is not None:  # comes before the turns of its conversation
                    conv, audit, at, position, role = new, edits, 0, 0, ""
                else:
                    if audit[at] != "D":
                        put(own_role if audit[at] == "K" else None, text)
                    at += 1
                while audit[at:at + 1] == "I":
                    put(None, "")
                    at += 1
            columns = list(zip(*out)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (batch["conv_id"].type, pa.int64(), pa.string(), pa.string()))],
                names=["conv_id", "position", "role", "text"])

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER[1:]).select(
        "conv_id", "role", "text", "audit").mapInArrow(
        run, f"conv_id {dict(turns.dtypes)['conv_id']}, position long, role string, text string")


def digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's `role:text` lines, joined by line
    breaks, read as a stream from what `apply_edits` returns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state = None, None
        for batch in batches:
            done = []
            for new, position, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if position == 0:
                    done += [(conv, state.hexdigest())] if state else []
                    conv, state = new, hashlib.sha256()
                state.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield rows(done, batch.schema.field("conv_id").type)
        if state:
            yield rows([(conv, state.hexdigest())], batch.schema.field("conv_id").type)

    def rows(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kind), pa.array([d for _, d in done], pa.string())],
                                          names=["conv_id", "sha256"])

    return repaired.mapInArrow(run, f"conv_id {dict(repaired.dtypes)['conv_id']}, sha256 string")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report per conversation, and the repaired turns.

    `turns` has conv_id, turn, role and text. Turns are taken in order of turn
    (null first), then role, then a hash of the text. Report: conv_id, gaps (turn numbers missing
    between the first and the last), blank, duplicate and truncated (turns by
    their first fault), illegal (neighbours whose roles may not follow one
    another), cost and audit (the edits' initials). Keeping a turn is free,
    giving it another role costs 3, deleting it 4, inserting an empty one 3, and
    a truncated turn that stays 3 more; blank and duplicate turns must go. Of
    equally cheap repairs the one whose audit sorts first is taken.

    Null roles and texts count as empty, null turns leave no gap, rows without
    conv_id are left out, repeated rows are duplicates, and other columns are
    ignored. No rows give no report. Judged turns are stored once in the
    session's work folder. An audit is one value, so it must fit into a row.
    """
    spark, path = turns.sparkSession, new_run_folder(turns.sparkSession, "conversation_faults")
    find_faults(turns).write.parquet(path)
    judged = spark.read.parquet(path)
    edits_path = f"{path}_edits"
    cheapest_edits(judged).write.parquet(edits_path)
    edits = spark.read.parquet(edits_path)
    counts = judged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS])
    return counts.join(edits, "conv_id"), apply_edits(judged, edits)
