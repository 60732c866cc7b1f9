"""Whitens embeddings: uncorrelated coordinates of equal variance, along the directions that vary most.

The directions are the leading eigenvectors of the covariance, found by
Chebyshev-filtered subspace iteration. Each step multiplies the covariance by a
narrow block of vectors in one distributed pass, so no task and no driver ever
holds more than that block besides the rows at hand, and the covariance itself
is never built.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpair.llm.components import brief_shuffles, stored

COMPONENTS = 16
SEED = 20_240_229

#: Passes that estimate where the spectrum begins and ends.
BOUND_PASSES = 10

#: Highest degree of the filter, and how far it may raise the largest direction over the smallest wanted one at once.
MAX_DEGREE, MAX_SPREAD = 14, 1e9

#: Iterations end when residuals are this small relative to the largest eigenvalue, or no longer shrink.
RESIDUAL, MAX_ITERATIONS = 1e-14, 60

#: Tasks that add up what the others have found.
ADDING_TASKS = 4


def on_grid(vectors: DataFrame, column: str, steps: int = 64) -> DataFrame:
    """Rows with `column` as whole numbers of 1/steps, rounded down; sums of these are exact in any order.

    Rows whose vector is null or has null, NaN or infinite entries are left out.
    """
    value = F.col(column).cast("array<double>")
    whole = vectors.where(value.isNotNull() & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    return whole.withColumn(column, F.transform(value, lambda x: F.floor(x * steps)))


class Fit(NamedTuple):
    """What whitening needs: exact count and sums, and the components with their eigenvalues."""

    n: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float


def add_up(parts: DataFrame, kind: type) -> np.ndarray:
    """The sum of the arrays in column `sums`, one from each task, added by a few tasks and then by the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for part in batch.column("sums"):
                values = np.frombuffer(part.as_buffer(), kind)
                total = values.copy() if total is None else total + values
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    rows = parts.repartition(ADDING_TASKS).mapInArrow(run, "sums binary").collect()
    return np.sum([np.frombuffer(r.sums, kind) for r in rows], axis=0, dtype=kind)


def task_sums(blocks: DataFrame, dimensions: int, of, kind: type) -> np.ndarray:
    """Sum of(x) over all blocks x of vectors (whole numbers, a row each)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for block in batch.column("vectors"):
                total = total + of(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, dimensions))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([np.ascontiguousarray(total, kind).tobytes()])], ["sums"])

    return add_up(blocks.mapInArrow(run, "sums binary"), kind)


def as_matrix(column: pa.ListArray) -> np.ndarray:
    """The vectors of an Arrow column, a row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """x less the mean sums / n. The whole part is taken off exactly, so large offsets cost no precision."""
    near = sums // n
    return (x - near) - (sums - near * n) / n


def chebyshev(multiply, block: np.ndarray, low: float, high: float, top: float, degree: int) -> np.ndarray:
    """Apply a polynomial of the covariance that damps directions with eigenvalues from low to high.

    Scaled so that a direction with eigenvalue `top` keeps its length.
    """
    half, middle = (high - low) / 2, (high + low) / 2
    first = scale = half / (top - middle)
    before, now = block, (multiply(block) - middle * block) * (scale / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (multiply(now) - middle * now) * (2 * following / half) - before * (scale * following)
        scale = following
    return now


def lower_bound(multiply, dimensions: int, draw: np.random.Generator) -> float:
    """A value that no eigenvalue is much below, by a few Lanczos steps."""
    vectors, diagonal, beside = [draw.standard_normal(dimensions)], [], []
    vectors[0] /= np.linalg.norm(vectors[0])
    for _ in range(min(BOUND_PASSES, dimensions)):
        following = multiply(vectors[-1][:, None])[:, 0]
        diagonal.append(following @ vectors[-1])
        for _ in range(2):
            following = following - np.array(vectors).T @ (np.array(vectors) @ following)
        beside.append(np.linalg.norm(following))
        if beside[-1] <= 1e-12 * abs(diagonal[0]):
            break
        vectors.append(following / beside[-1])
    e, v = np.linalg.eigh(np.diag(diagonal) + np.diag(beside[: len(diagonal) - 1], 1) + np.diag(beside[: len(diagonal) - 1], -1))
    return max(0.0, e[0] - beside[-1] * abs(v[-1, 0]))


def leading_components(multiply, dimensions: int, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Leading eigenvalues, eigenvectors (columns) and the covariance times these, each by passes of multiply().

    A block of twice as many vectors as asked for is filtered, made orthogonal
    (QR) and turned to the best directions within it (Rayleigh-Ritz), until the
    residuals certify the ones asked for.
    """
    draw = np.random.default_rng(SEED)
    width = min(dimensions, 2 * count)
    low = lower_bound(multiply, dimensions, draw) if width < dimensions else 0.0
    block, best = np.linalg.qr(draw.standard_normal((dimensions, width)))[0], np.inf
    for _ in range(MAX_ITERATIONS):
        product = multiply(block)
        inner = block.T @ product
        e, turn = np.linalg.eigh((inner + inner.T) / 2)
        e, turn = e[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        wanted = min(count, width)
        residual = np.linalg.norm(product[:, :wanted] - block[:, :wanted] * e[:wanted], axis=0).max() / max(e[0], 1e-300)
        if width == dimensions or residual <= RESIDUAL or residual < 1e-11 and residual > best / 2:
            break
        best = min(best, residual)
        high = max(e[-1], 1e-13 * e[0])
        start = min(low, high / 2) if high <= low * (1 + 1e-9) else low
        growth = lambda x: np.arccosh(max(1.0, 2 * (x - start) / (high - start) - 1))
        degree = int(np.clip(np.log(MAX_SPREAD) / max(growth(e[0]) - growth(e[wanted - 1]), 1e-9), 2, MAX_DEGREE))
        block = np.linalg.qr(chebyshev(multiply, block, start, high, max(e[0], high * (1 + 1e-9)), degree))[0]
    return e[:wanted], block[:, :wanted], product[:, :wanted]


def fit(vectors: DataFrame, column: str, components: int = COMPONENTS) -> Fit | None:
    """Fit a whitening to the distinct vectors of a column of whole numbers; None if there are none.

    Each vector counts once, however many rows have it, so copies don't turn
    the components. Directions in which nothing varies are left out.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array([as_matrix(batch.column(0)).tobytes()]), pa.array([batch.num_rows])], ["vectors", "n"])

    with brief_shuffles(vectors.sparkSession):
        blocks = stored(vectors.select(column).distinct().mapInArrow(pack, "vectors binary, n long"), "vectors")
        first = vectors.select(F.size(column).alias("d")).first()
        if first is None:
            return None
        d, n = first.d, blocks.agg(F.sum("n").alias("n")).first().n
        sums = task_sums(blocks, d, lambda x: x.sum(0), np.int64)
        spread = lambda x: np.square(centred(x, n, sums)).sum(0)
        trace = float(task_sums(blocks, d, spread, np.float64).sum()) / n
        if not trace:
            return Fit(n, sums, np.zeros(0), np.zeros((d, 0)), np.zeros(0), 0.0)

        def multiply(block: np.ndarray) -> np.ndarray:
            def of(x: np.ndarray) -> np.ndarray:
                own = centred(x, n, sums)
                return own.T @ (own @ block)

            return task_sums(blocks, d, of, np.float64).reshape(block.shape) / n

        e, u, product = leading_components(multiply, d, components)
    varies = e > 1e-12 * e[0]
    e, u, product = e[varies], u[:, varies], product[:, varies]
    whitened = (u.T @ product) / np.sqrt(np.outer(e, e))
    return Fit(n, sums, e, u, e / trace, float(np.abs(whitened - np.eye(len(e))).max()))


def whiten(vectors: DataFrame, id_column: str, column: str, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of each row's vector: a row for each input row and component.

    `column` holds vectors of whole numbers (see on_grid), whose sums are exact.
    Returns the id, component (from 1, by falling variance), n (distinct
    vectors), deviation (the squared distance of n times the vector from the sum
    of all, exact; null beyond a long), whitened, explained (the component's
    share of all variance) and identity_error (how far the covariance of the
    whitened vectors is from the identity). Rows whose vector is null, empty or
    has null entries are left out, as are vectors of another length than most;
    there are fewer components where vectors vary in fewer directions. Other
    columns are ignored; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    schema = f"`{id_column}` {vectors.schema[id_column].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = vectors.select(id_column, F.col(column).cast("array<long>").alias("vector")).where(F.forall("vector", lambda x: x.isNotNull()))
    length = rows.where("size(vector) > 0").groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    rows = rows.where(F.size("vector") == (length.d if length else -1))
    fitted = fit(rows, "vector", components) if length else None
    if fitted is None:
        return spark.createDataFrame([], schema)
    n, sums, e, u, explained, error = fitted
    count = len(e)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 4096):
                batch = whole.slice(at, 4096)
                x = as_matrix(batch.column(1))
                far = np.square(centred(x, n, sums) * n).sum(1) >= 2.0**62
                deviation = np.square(np.where(far[:, None], 0, n * x - sums)).sum(1)
                values = [
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(x) * count, n)),
                    pa.array(np.repeat(deviation, count), mask=np.repeat(far, count)),
                    pa.array((centred(x, n, sums) @ (u / np.sqrt(e))).ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(x) * count, error)),
                ]
                ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), count)))
                yield pa.RecordBatch.from_arrays([ids, *values], [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, schema)
