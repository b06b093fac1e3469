"""Whiten embeddings: uncorrelated components of unit variance, strongest first.

The directions come from the centred rows themselves, never from their squared
covariance: every task reduces its rows, block by block, to the triangular factor
of a QR decomposition. Such factors are rows again, a few per task, so they are
reduced the same way in ever fewer tasks until one small matrix is left. Its
singular values and vectors give the components.

Entries are scaled to whole numbers first, so that sums and deviations are exact
whatever the order in which tasks end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.common import table
from payrisk.llm.singular import right_singular
from payrisk.plans.materialize import materialize

#: An entry c becomes the whole number floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 1024, 100_000

#: Rows that a task decomposes at a time, and factors that are reduced together.
BLOCK_ROWS, FAN_IN = 4096, 64


def _matrix(column: pa.Array) -> np.ndarray:
    """Arrays of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _whole(column: pa.Array) -> np.ndarray:
    return np.floor(SCALE * _matrix(column).astype(float)).astype(np.int64) + SHIFT


def _sum_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of vectors and the exact sums of their whole entries."""
    n, sums = 0, 0
    for batch in batches:
        if len(batch):
            n, sums = n + len(batch), sums + _whole(batch.column(0)).sum(axis=0)
    if n:
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([sums])], ["n", "sums"])


def _triangular(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Rows to the rows of their triangular factor R: R'R is the same sum of products."""
    factor = None
    for block in blocks:
        for start in range(0, len(block), BLOCK_ROWS):
            part = block[start:start + BLOCK_ROWS]
            factor = np.linalg.qr(part if factor is None else np.vstack([factor, part]), mode="r")
    if factor is not None:
        yield pa.RecordBatch.from_arrays([pa.array(list(factor), pa.list_(pa.float64()))], ["row"])


def _centred(column: pa.Array, n: int, sums: np.ndarray) -> np.ndarray:
    """n times each entry's distance from the mean, exact."""
    return n * _whole(column) - sums


def _factor_of(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The triangular factor of all centred vectors."""
    def reduce_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _triangular(_centred(batch.column(0), n, sums) / n for batch in batches)

    def reduce_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _triangular(_matrix(batch.column(0)) for batch in batches)

    factors, tasks = vectors.mapInArrow(reduce_vectors, "row array<double>"), vectors.rdd.getNumPartitions()
    while tasks > 1:
        tasks = -(-tasks // FAN_IN)
        factors = factors.repartition(tasks).mapInArrow(reduce_factors, "row array<double>")
    factor = np.array([row.row for row in factors.collect()])  # one row a dimension at most
    square = np.zeros((len(sums), len(sums)))
    square[:len(factor)] = factor
    return square


def _finite(vector: str) -> Column:
    """Whether a vector has entries and all of them are finite and fit the whole numbers."""
    return ((F.size(vector) > 0)
            & F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float(1 << 40), F.lit(False))))


def whiten(embeddings: DataFrame, components: int = 8) -> DataFrame:
    """For each vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    ``embeddings`` has vec_id and embedding. Vectors that are null or empty, or hold
    null or non-finite entries (or such beyond 2**40), are left out; so are those
    whose length is not the most frequent one (ties: the shorter). All others count,
    repeated rows and rows without a vec_id too. Components are numbered by falling
    variance; if the vectors span fewer, there are fewer, and none if all are equal.
    ``deviation`` is null where it exceeds a long. An empty table gives no rows.
    Other columns are ignored.
    """
    sound = embeddings.select("vec_id", "embedding").where(_finite("embedding"))
    lengths = sound.groupBy(F.size("embedding").alias("length")).count()
    most = lengths.orderBy(F.desc("count"), "length").first()
    vectors = sound.where(F.size("embedding") == (most.length if most else 0))
    schema = "vec_id long, deviation long, whitened array<double>"
    n, sums, values, directions = 0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0))
    if most:
        parts = vectors.select("embedding").mapInArrow(_sum_rows, "n long, sums array<long>")
        totals = (parts.select("n", F.posexplode("sums")).groupBy("pos")
                       .agg(F.sum("n").alias("n"), F.sum("col").alias("sum")).orderBy("pos").collect())
        n, sums = totals[0].n, np.array([row["sum"] for row in totals])
        factor = _factor_of(vectors.select("embedding"), n, sums)
        trace = float((factor ** 2).sum()) / n
        values, directions = right_singular(factor, components)
        values = values / n
    if not len(values):
        return embeddings.sparkSession.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, "
                "explained double, identity_error double")
    project = directions / np.sqrt(values)

    def project_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                away = _centred(batch.column(1), n, sums)
                # Whole numbers wrap around, so their sum is exact wherever it fits.
                fits = (away.astype(float) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).cast(pa.int64()), pa.array((away * away).sum(axis=1), mask=~fits),
                     pa.array(list(away / n @ project), pa.list_(pa.float64()))],
                    ["vec_id", "deviation", "whitened"])

    white = materialize(vectors.select("vec_id", "embedding").mapInArrow(project_rows, schema), "whitened")
    k = len(values)
    pairs = [(i, j) for i in range(k) for j in range(i + 1)]
    off = [F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - float(i == j)) for i, j in pairs]
    error = white.agg(F.array_max(F.array(*off)).alias("e")).first().e
    explained = F.array(*[F.lit(float(value / trace)) for value in values])
    return (white.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
                 .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
                         "deviation", "whitened", explained[F.col("at")].alias("explained"),
                         F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whiten all embeddings to their eight strongest components."""
    return whiten(table(spark, sf_dir, "embeddings"))
