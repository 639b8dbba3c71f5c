"""Whiten embeddings: project them on their leading principal components, scaled to unit variance.

The covariance matrix is never built. Its products with a few vectors at a
time are sums over the centred embeddings, taken where those lie; the solver
on Spark's driver sees a few columns of numbers only, however many embeddings
there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.llm.eigenpairs import leading_eigenpairs
from plantpulse.llm.text_arrays import saved

#: Entries are kept as whole multiples of 1 / STEPS, so that sums are exact.
STEPS = 256
BLOCK_VECTORS = 4096
#: Sums of single tasks are merged by so many tasks before they go to the driver.
MERGING_TASKS = 8
LARGEST = float(2**63)


def whole_vectors(embeddings: DataFrame, column: str) -> DataFrame:
    """`embeddings` with a column x of whole numbers, without rows whose vector is null or holds an entry that is null or not finite."""
    finite = lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False))
    x = F.transform(column, lambda c: F.floor(STEPS * c.cast("double")))
    return embeddings.where(F.col(column).isNotNull() & F.forall(column, finite)).select("vec_id", x.alias("x"))


def matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """A row for each list; missing last entries are 0."""
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(column), dimensions), np.int64)
    out[np.arange(dimensions) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _pack(dimensions: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_VECTORS):
                yield pa.record_batch([[matrix(batch.column("x").slice(first, BLOCK_VECTORS), dimensions).tobytes()]], names=["block"])

    return run


def _add(batches: Iterable[pa.RecordBatch], measure: Callable[[pa.Scalar], np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for value in batch.column(0):
            total = measure(value) if total is None else total + measure(value)
    if total is not None:
        yield pa.record_batch([pa.array([total])], names=["total"])


def totals(blocks: DataFrame, dimensions: int, measure: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of the flat arrays `measure(vectors)` over all blocks: within tasks first, then within a few merging tasks."""
    of_block = lambda value: measure(np.frombuffer(value.as_buffer(), np.int64).reshape(-1, dimensions)).ravel()
    schema = f"total array<{kind}>"
    parts = blocks.mapInArrow(lambda batches: _add(batches, of_block), schema)
    merged = parts.repartition(MERGING_TASKS).mapInArrow(lambda batches: _add(batches, lambda value: value.values.to_numpy()), schema)
    return np.sum([r.total for r in merged.collect()], axis=0)


def _project(n: int, sums: np.ndarray, projection: np.ndarray, explained: np.ndarray, error: float):
    names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    components = len(explained)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, rows = matrix(batch.column("x"), len(sums)), batch.num_rows
            near = np.sum((n * x.astype(float) - sums) ** 2, axis=1)
            exact = np.sum((n * x - sums) ** 2, axis=1)  # right modulo 2**64, thus right if it fits
            each = lambda values: pa.array(np.repeat(values, components))
            yield pa.record_batch(
                [
                    batch.column("vec_id").take(each(np.arange(rows))), pa.array(np.tile(np.arange(1, components + 1, dtype=np.int32), rows)), each(np.full(rows, n)),
                    pa.array(np.repeat(exact, components), mask=np.repeat(near >= LARGEST, components)), pa.array(((x - sums / n) @ projection).ravel()),
                    pa.array(np.tile(explained, rows)), each(np.full(rows, error)),
                ],
                names=names,
            )

    return run


def whiten(embeddings: DataFrame, components: int = 4, column: str = "embedding") -> DataFrame:
    """(vec_id, `column`, ...) -> (vec_id, component, n, deviation, whitened, explained, identity_error), a row for each embedding and component.

    Rows whose vector is null or holds an entry that is null, infinite or not a
    number are left out. Entries are rounded down to multiples of 1/256 and
    counted in these. Components are fitted on the n distinct vectors, each
    once, and numbered from 1 by falling variance. deviation is n * n times the
    squared distance from the mean, null if it does not fit a long; explained is
    the component's share of the variance, identity_error the largest
    difference between the covariance of the whitened vectors and the identity.

    Vectors shorter than the longest count as filled up with zeros. There are
    no more components than entries. A direction without any variance whitens
    to 0. An empty table gives no rows.
    """
    rows = saved(whole_vectors(embeddings, column), "whole-vectors")
    dimensions = rows.agg(F.max(F.size("x"))).first()[0] or 0
    kind = dict(embeddings.dtypes)["vec_id"]
    schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not dimensions:
        return embeddings.sparkSession.createDataFrame([], schema)
    # vectors that differ only in zeros at their end are the same
    filled = F.concat("x", F.array_repeat(F.lit(0).cast("long"), dimensions - F.size("x")))
    blocks = saved(rows.select(filled.alias("x")).distinct().mapInArrow(_pack(dimensions), "block binary"), "vector-blocks")

    *sums, n = totals(blocks, dimensions, lambda x: np.append(x.sum(axis=0), len(x)), "long").tolist()
    sums = np.array(sums, np.int64)
    mean = sums / n
    variance = totals(blocks, dimensions, lambda x: np.sum((x - mean) ** 2, keepdims=True))[0] / n

    def product(columns: np.ndarray) -> np.ndarray:
        part = lambda x: (x - mean).T @ ((x - mean) @ columns)
        return totals(blocks, dimensions, part).reshape(columns.shape) / n

    values, vectors = leading_eigenpairs(product, dimensions, components)
    varies = values > dimensions * np.finfo(float).eps * variance
    projection = np.where(varies, vectors / np.sqrt(np.where(varies, values, 1.0)), 0.0)

    def squares(x: np.ndarray) -> np.ndarray:
        whitened = (x - mean) @ projection
        return whitened.T @ whitened

    covariance = totals(blocks, dimensions, squares).reshape(len(values), -1) / n
    error = float(abs(covariance - np.eye(len(values))).max())
    explained = values / variance if variance else np.zeros(len(values))
    return rows.mapInArrow(_project(n, sums, projection, explained, error), schema)
