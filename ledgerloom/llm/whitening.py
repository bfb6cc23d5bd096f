"""Whitening of embeddings with distributed block matrices.

Whole-numbered vectors are summed exactly, centred, and indexed into the rows
of a block matrix.  Its transpose times itself is the scatter matrix, which has
one row and column per dimension; its eigenvectors are found on the driver.
The block matrix times the whitening matrix projects all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored
from ledgerloom.operators.dimensions import dense_keys

BLOCK_ROWS = 4096
#: Whole numbers made from components: steps of 1/64, shifted to be positive.
SCALE, SHIFT = 64, 1_000_000


def whole_numbers(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id, x``: vectors in whole steps, without those that are NULL, empty or hold NULL or non-finite entries."""
    entries = F.col(vector_col).cast("array<double>")
    finite = F.forall("entries", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (vectors.select(F.col(id_col).alias("vec_id"), entries.alias("entries")).filter((F.size("entries") > 0) & finite)
            .select("vec_id", F.transform("entries", lambda c: F.floor(c * SCALE) + SHIFT).alias("x")))


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of vectors and sum of every dimension, per length."""
    for batch in batches:
        sizes = pc.list_value_length(batch.column(0)).to_numpy()
        for size in np.unique(sizes).tolist():
            x = pc.list_flatten(batch.column(0).filter(pa.array(sizes == size))).to_numpy().reshape(-1, size)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(size, size)), pa.array(np.arange(size)), pa.array(np.full(size, len(x))), pa.array(x.sum(0))], names=["size", "dimension", "n", "total"])


def _deviations(n: int, sums: np.ndarray):
    """Exact distance from the mean, n times as large and squared, and the centred vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pc.list_flatten(batch.column(1)).to_numpy().reshape(-1, len(sums))
            off = n * x - sums
            largest = int(np.abs(off).max(initial=0))
            exact = off if largest * largest * len(sums) < 1 << 63 else off.astype(object)
            bounds = pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(sums))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array((exact * exact).sum(1).tolist(), pa.int64()), pa.ListArray.from_arrays(bounds, pa.array((off / n).reshape(-1)))],
                names=["vec_id", "deviation", "centred"])
    return run


def _block_matrix(rows: DataFrame, index: str, values: str) -> BlockMatrix:
    """The rows of a table as a distributed matrix."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select(F.col(index).alias("index"), array_to_vector(F.col(values)).alias("vector")), "vector")
    return IndexedRowMatrix(vectors).toBlockMatrix(BLOCK_ROWS, BLOCK_ROWS)


def _covariance(matrix: BlockMatrix, n: int, tasks: int) -> np.ndarray:
    """Transpose times matrix, divided by ``n``.

    The product has one block, so its summands are spread over ``tasks``
    tasks; otherwise a single one would receive all rows.
    """
    flipped = matrix.transpose()
    product = flipped._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, tasks)
    whole = BlockMatrix(product, BLOCK_ROWS, BLOCK_ROWS).toLocalMatrix().toArray() / n
    return (whole + whole.T) / 2


@dataclass
class Whitened:
    """``rows`` (``vec_id, deviation, whitened``), and what holds for all of them."""

    rows: DataFrame
    n: int
    explained: np.ndarray
    identity_error: float


def whiten(vectors: DataFrame, components: int = 32, id_col: str = "vec_id", vector_col: str = "embedding") -> Whitened | None:
    """Project vectors on their leading principal components, scaled to unit variance.

    Components ``c`` become whole numbers ``floor(64 * c) + 1000000`` first.
    ``deviation`` is the exact squared distance of a vector from the mean,
    times the squared number of vectors; one that passes 64 bits is an
    error.  ``whitened`` has up to ``components`` entries by falling variance,
    ``explained`` their shares of the total variance.  ``identity_error`` is
    the largest entry by which the covariance of the result differs from the identity.

    Vectors that are NULL, empty or hold NULL or non-finite entries are left
    out, also those of another length than most.  Directions in which the
    vectors don't vary have no component.  Repeated rows count again.
    The result is None if no vectors are left.
    """
    spark = vectors.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    whole = whole_numbers(vectors, id_col, vector_col)
    sums = (whole.select("x").mapInArrow(_sums, "size long, dimension long, n long, total long")
            .groupBy("size", "dimension").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect())
    if not sums:
        return None
    n, size = max((row["n"], row["size"]) for row in sums)
    totals = np.array([row["total"] for row in sorted(sums, key=lambda r: r["dimension"]) if row["size"] == size], np.int64)

    centred = whole.filter(F.size("x") == size).mapInArrow(_deviations(n, totals), "vec_id long, deviation long, centred array<double>")
    centred = dense_keys(centred, ["vec_id", "deviation"], "index", start=0)
    matrix = _block_matrix(centred, "index", "centred")
    values, directions = np.linalg.eigh(_covariance(matrix, n, tasks))
    values, directions = values[::-1], directions[:, ::-1]
    kept = min(components, int((values > max(values[0], 0) * size * np.finfo(float).eps).sum()))
    if not kept:
        return Whitened(centred.select("vec_id", "deviation", F.array().cast("array<double>").alias("whitened")), n, np.zeros(0), 0.0)
    scaled = directions[:, :kept] / np.sqrt(values[:kept])
    projection = BlockMatrix(spark.sparkContext.parallelize([((0, 0), DenseMatrix(size, kept, scaled.reshape(-1, order="F")))], 1), BLOCK_ROWS, BLOCK_ROWS, size, kept)
    projected = callMLlibFunc("getIndexedRows", matrix.multiply(projection).toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    projected = projected.select("index", vector_to_array("vector").alias("whitened"))
    rows = stored(centred.select("index", "vec_id", "deviation").join(projected, "index"), "whitened")
    error = np.abs(_covariance(_block_matrix(rows, "index", "whitened"), n, tasks) - np.eye(kept)).max()
    return Whitened(rows.drop("index"), n, values[:kept] / values.sum(), float(error))


def whitened_components(vectors: DataFrame, components: int = 32, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """:func:`whiten` with one row per vector and component, numbered from 1.

    Adds ``n``, ``explained`` and ``identity_error`` to every row.
    """
    result = whiten(vectors, components, id_col, vector_col)
    if result is None:
        return vectors.sparkSession.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    shares = F.array(*[F.lit(float(x)) for x in result.explained]).cast("array<double>")
    return (result.rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(result.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("place")).alias("explained"), F.lit(result.identity_error).alias("identity_error")))
