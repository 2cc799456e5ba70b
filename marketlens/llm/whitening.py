"""Whitening of embeddings from exactly summed covariances.

Vector entries are rounded down to whole steps, so their sums and products are
integers and add up without error, in any order and over any number of rows.
Components come from the exact characteristic polynomial (see `exact_eigen`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.exact_eigen import leading_components

ROWS = 1 << 13  # rows held as matrices at a time
LARGEST = 1 << 62  # steps beyond this count as this many


def exact_products(x: np.ndarray) -> np.ndarray:
    """x.T @ x as Python ints, for whole numbers in up to ROWS rows."""
    digits = []
    while x.any():
        low = (x + (1 << 15) & 0xFFFF) - (1 << 15)
        digits.append(low.astype(float))  # products of digits add up exactly in doubles
        x = x - low >> 16
    total = np.zeros((x.shape[1], x.shape[1]), object)
    for a, left in enumerate(digits):
        for b, right in enumerate(digits):
            total += (left.T @ right).astype(np.int64).astype(object) * (1 << 16 * (a + b))
    return total


def as_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """One row per vector, filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    out = np.zeros((len(vectors), width or lengths.max(initial=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def summed_products(rows: DataFrame, as_numbers: Callable[[pa.RecordBatch], np.ndarray]) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows, sums and products of all columns, as Python ints.

    `as_numbers` gives whole numbers for each batch of `rows`. Every task adds
    up its own; what reaches the driver is one row per pair of columns.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1, 1), object)
        for batch in (b.slice(k, ROWS) for b in batches for k in range(0, b.num_rows, ROWS)):
            x = as_numbers(batch)
            part = exact_products(np.hstack([np.ones((len(x), 1), np.int64), x]))
            if len(part) > len(total):
                part, total = total, part
            total[:len(part), :len(part)] += part
        i, j = np.triu_indices(len(total))
        values = total[i, j]
        yield pa.RecordBatch.from_arrays(
            [pa.array(i), pa.array(j), *(pa.array(v.astype(np.int64)) for v in (values & WORD, values >> 40 & WORD, values >> 80))],
            names=["i", "j", "low", "middle", "high"])

    cells = rows.mapInArrow(run, "i long, j long, low long, middle long, high long").groupBy("i", "j").agg(
        *[F.sum(c).alias(c) for c in ("low", "middle", "high")]).collect()
    size = max((c.i for c in cells), default=0) + 1
    total = np.zeros((size, size), object)
    for c in cells:
        total[c.i, c.j] = total[c.j, c.i] = c.low + (c.middle << 40) + (c.high << 80)
    return total[0, 0], total[0, 1:], total[1:, 1:]


WORD = (1 << 40) - 1


def whiten(vectors: DataFrame, components: int = 32, steps: int = 64, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Coordinates of every vector on the leading components, scaled to unit variance.

    Entries count in whole steps of 1/`steps`, rounded down. Returns, for each
    vector and component (numbered from 1 by falling variance): the key,
    component, n (vectors that the fit rests on: all of them), deviation (n
    squared times the squared distance from the mean, exact; null beyond 63
    bits), whitened, explained (the component's share of all variance) and
    identity_error (the largest entry of the results' covariance matrix minus
    the identity, measured over all rows).

    Vectors that are null or hold a null or non-finite entry are left out.
    Shorter vectors count as filled up with zeros. Repeated rows count and are
    returned as often as they occur. Components without variance have no rows,
    so equal vectors, a single one, or none give an empty result. Other columns
    are ignored. The table is read three times and never shuffled; the driver
    gets one row per pair of vector entries.
    """
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    rows = vectors.filter(F.col(vector).isNotNull() & finite).select(key, vector)

    def in_steps(batch: pa.RecordBatch, width: int | None = None) -> np.ndarray:
        with np.errstate(over="ignore"):
            return np.clip(np.floor(as_matrix(batch.column(1), width) * steps), -LARGEST, LARGEST).astype(np.int64)

    n, sums, products = summed_products(rows, in_steps)
    scatter = n * products - np.outer(sums, sums)  # n * n times the covariance
    values, directions = leading_components(scatter, components)
    width, spread = len(sums), sum(scatter.diagonal())
    explained = np.array([float(v / spread) for v in values])
    scaled = directions / np.array([float(v) ** 0.5 for v in values])
    reach = n * max((int(abs(s)) for s in sums), default=0)

    def deviations(batch: pa.RecordBatch) -> np.ndarray:
        """n times each entry's distance from the mean, exact."""
        x = in_steps(batch, width)
        small = n * int(np.abs(x).max(initial=0)) + reach < 1 << 53
        return n * x - sums.astype(np.int64) if small else n * x.astype(object) - sums

    def whitened(batch: pa.RecordBatch) -> np.ndarray:
        return deviations(batch).astype(float) @ scaled

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(values) + 1, len(values) + 1))
        for batch in (b.slice(k, ROWS) for b in batches for k in range(0, b.num_rows, ROWS)):
            w = np.hstack([np.ones((batch.num_rows, 1)), whitened(batch)])
            total += w.T @ w
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (i, j, total)], names=["i", "j", "v"])

    measured = np.zeros((len(values) + 1, len(values) + 1))
    if values:
        for c in rows.mapInArrow(moments, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).collect():
            measured[c.i, c.j] = c.v / n
    covariance = measured[1:, 1:] - np.outer(measured[0, 1:], measured[0, 1:])
    error = float(np.abs(covariance - np.eye(len(values))).max(initial=0.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, ROWS) for b in batches for k in range(0, b.num_rows, ROWS)):
            exact = deviations(batch)
            if exact.dtype != object and width * int(np.abs(exact).max(initial=0)) ** 2 >= 1 << 63:
                exact = exact.astype(object)
            squares = (exact * exact).sum(1)
            if squares.dtype == object:
                squares = [int(s) if s < 1 << 63 else None for s in squares]
            rows, number = np.divmod(np.arange(batch.num_rows * len(values)), max(len(values), 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(number + 1, pa.int32()), pa.array(np.full(len(rows), n, np.int64)),
                 pa.array(squares, pa.int64()).take(pa.array(rows)), pa.array(whitened(batch).ravel()),
                 pa.array(explained[number]), pa.array(np.full(len(rows), error))], names=names)

    kind = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    names = [key, *(part.split()[0] for part in kind.split(", "))]
    return rows.mapInArrow(run, f"`{key}` {dict(rows.dtypes)[key]}, {kind}")
