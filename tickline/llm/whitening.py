"""Whitening of embeddings by the principal components that a Jacobi-Davidson search finds.

The covariance is never formed. Spark multiplies it with a few vectors at a
time, in one pass over the centred rows; the search itself only holds some
vectors of the embeddings' width. Each round solves the projected correction
equation of every pair that isn't exact yet with a few MINRES steps, widens
the search space by the results and takes the best pairs in it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.llm.common import renamed, restored, staged
from tickline.llm.vectors import usable

# A component counts in steps of 1 / SCALE and is moved by OFFSET, which centring takes off again.
SCALE, OFFSET = 64, 1_000_000
# Codes beyond this are taken as this, so that sums of many rows still fit a bigint.
LARGEST = 1 << 40
MINRES_STEPS = 4
# The search space is cut back to its best pairs when it holds this many vectors for each one wanted.
WIDEST = 4
PRECISION = float(np.finfo(float).eps)


@dataclass(frozen=True)
class Fit:
    """What whitening needs: the rows' number, each dimension's sum of codes, and the components as columns with their variances."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, codes: np.ndarray) -> np.ndarray:
        return centred(codes, self.sums, self.rows)

    def whitened(self, codes: np.ndarray) -> np.ndarray:
        return self.centred(codes) @ (self.components / np.sqrt(self.variances))


def centred(codes: np.ndarray, sums: np.ndarray, rows: int) -> np.ndarray:
    """Codes less their mean. Whole parts are subtracted as integers, so a mean far from zero costs no digits."""
    return (codes - sums // rows) - (sums % rows) / rows


def coded(table: DataFrame, vector_col: str) -> DataFrame:
    """``table``'s columns renamed, and ``codes`` (array<bigint>) of the rows with a usable vector."""
    code = lambda x: F.greatest(F.least(F.floor(SCALE * x), F.lit(LARGEST)), F.lit(-LARGEST))
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    return renamed(table, vector=vector).where(usable(F.col("vector"))).withColumn("codes", F.transform("vector", code)).drop("vector")


def rows_of(column: pa.Array, width: int) -> np.ndarray:
    """An Arrow column of integer lists as a matrix; short lists end in zeros."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    if len(values) == len(column) * width:
        return values.reshape(-1, width)
    out, lengths = np.zeros((len(column), width), np.int64), np.diff(column.offsets.to_numpy())
    out[np.repeat(np.arange(len(column)), lengths), np.concatenate([np.arange(n) for n in lengths])] = values
    return out


def summed(codes: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum of ``part(rows)`` over all blocks of rows; each task sends one array and Spark adds them place by place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if batch.num_rows:
                total = total + part(rows_of(batch.column(0), width))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    parts = codes.select("codes").mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    out = np.zeros(int(np.prod(shape)))
    for row in parts.collect():
        out[row["place"]] = row["value"]
    return out.reshape(shape)


def _orthonormal(new: np.ndarray, *against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the orthonormal columns ``against``."""
    held = np.hstack(against) if against else np.empty((len(new), 0))
    kept = []
    for column in new.T:
        length = np.linalg.norm(column)
        for _ in range(3):
            column = column - held @ (held.T @ column)
        left = np.linalg.norm(column)
        if length and left > 1e-10 * length:
            kept.append(column / left)
            held = np.column_stack((held, kept[-1]))
    return np.column_stack(kept) if kept else np.empty((len(new), 0))


def _minres(product: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of one symmetric system for each column, all advanced by the same products."""
    x, old, scale = np.zeros_like(right), np.zeros_like(right), np.linalg.norm(right, axis=0)
    scale[scale == 0] = 1
    v, beta, eta = right / scale, np.zeros(len(scale)), scale.copy()
    cosine, cosine_old = np.ones(len(scale)), np.ones(len(scale))
    sine, sine_old = np.zeros(len(scale)), np.zeros(len(scale))
    way, way_old = np.zeros_like(right), np.zeros_like(right)
    for _ in range(steps):
        w = product(v)
        alpha = np.sum(v * w, axis=0)
        w = w - alpha * v - beta * old
        beta_next = np.linalg.norm(w, axis=0)
        diagonal = cosine * alpha - cosine_old * sine * beta
        pivot = np.hypot(diagonal, beta_next)
        pivot[pivot == 0] = np.inf
        upper, top = sine * alpha + cosine_old * cosine * beta, sine_old * beta
        cosine_old, sine_old, cosine, sine = cosine, sine, diagonal / pivot, beta_next / pivot
        way, way_old = (v - top * way_old - upper * way) / pivot, way
        x, eta = x + cosine * eta * way, -sine * eta
        old, v, beta = v, w / np.where(beta_next == 0, 1, beta_next), beta_next
    return x


def largest_pairs(product: Callable[[np.ndarray], np.ndarray], width: int, wanted: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric positive matrix, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the matrix with several columns at once. A pair is
    locked when its residual is down to rounding errors; the search ends when
    all are, or when it spans the whole space, where nothing can be added.
    """
    wanted = min(wanted, width)
    space = _orthonormal(np.random.default_rng(seed).normal(size=(width, min(width, wanted + 2))))
    image = product(space)
    locked, values = np.empty((width, 0)), np.empty(0)
    while True:
        inner = space.T @ image
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        left = wanted - len(values)
        residual = image[:, :left] - space[:, :left] * ritz[:left]
        residual = residual - locked @ (locked.T @ residual)
        exact = np.linalg.norm(residual, axis=0) <= width * PRECISION * max(abs(ritz[0]), *values[:1], 0)
        if locked.shape[1] + space.shape[1] >= width:
            exact[:] = True
        done = left if exact.all() else int(np.argmin(exact))
        if done:
            locked, values = np.column_stack((locked, space[:, :done])), np.append(values, ritz[:done])
            space, image, ritz, residual = space[:, done:], image[:, done:], ritz[done:], residual[:, done:]
            left -= done
        if not left:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        if space.shape[1] > WIDEST * wanted:
            space, image, ritz = space[:, : left + 2], image[:, : left + 2], ritz[: left + 2]

        aim = ritz[:left]
        fixed = np.column_stack((locked, space[:, :left]))
        outside = lambda t, fixed=fixed: t - fixed @ (fixed.T @ t)
        correction = _minres(lambda t, outside=outside, aim=aim: outside(product(t) - t * aim), -outside(residual), MINRES_STEPS)
        new = _orthonormal(np.column_stack((correction, residual)), locked, space)
        if not new.shape[1]:
            new = _orthonormal(np.random.default_rng(len(values)).normal(size=(width, 1)), locked, space)
        space, image = np.column_stack((space, new)), np.column_stack((image, product(new)))


def fit(codes: DataFrame, wanted: int) -> Fit | None:
    """Components of all rows of ``codes``, at most ``wanted``; those without variance are left out. None if nothing varies."""
    size = codes.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("codes")).alias("width")).first()
    rows, width = size["rows"], size["width"] or 0
    if not width:
        return None
    sums = np.zeros(width, np.int64)
    for row in codes.select(F.posexplode("codes").alias("place", "code")).groupBy("place").agg(F.sum("code").alias("total")).collect():
        sums[row["place"]] = row["total"]

    def covariance(vectors: np.ndarray) -> np.ndarray:
        def part(some: np.ndarray) -> np.ndarray:
            moved = centred(some, sums, rows)
            return moved.T @ (moved @ vectors)

        return summed(codes, width, part, vectors.shape) / rows

    total = float(summed(codes, width, lambda some: np.square(centred(some, sums, rows)).sum(keepdims=True)[0], (1,))[0]) / rows
    if not total:
        return None
    variances, components = largest_pairs(covariance, width, wanted)
    real = variances > width * PRECISION * variances[0]
    return Fit(rows, sums, components[:, real], variances[real], total)


def identity_error(codes: DataFrame, fitted: Fit) -> float:
    """The largest entry by which the whitened rows' covariance departs from the identity, from one more pass over them."""
    k = len(fitted.variances)

    def part(some: np.ndarray) -> np.ndarray:
        rows = np.column_stack((fitted.whitened(some), np.ones(len(some))))
        return rows.T @ rows

    moments = summed(codes, len(fitted.sums), part, (k + 1, k + 1)) / fitted.rows
    return float(np.abs(moments[:k, :k] - np.outer(moments[k, :k], moments[k, :k]) - np.eye(k)).max())


def whiten(table: DataFrame, wanted: int = 32, vector_col: str = "embedding") -> DataFrame:
    """The rows of ``table`` with a usable vector, and what whitening makes of it.

    ``whitened`` holds one number per component, by falling variance: the
    centred vector's projection over the standard deviation. ``explained`` holds
    each component's share of all variance. ``deviation`` is the sum over
    dimensions of (``n`` x code - sum of codes) squared, exact, or null beyond a bigint.
    ``identity_error`` says how far the whitened rows are from unit covariance.

    A vector that is null or holds null, NaN or infinite entries takes no part.
    Shorter vectors end in zeros. A table in which nothing varies, or an empty
    one, gives no rows. Input columns that have the name of a result are replaced.
    """
    codes = staged(coded(table, vector_col), "whitening")
    fitted = fit(codes, wanted)
    given = "whitened array<double>, deviation long"
    inputs = codes.drop("codes")
    if fitted is None:
        error, found = None, codes.select(*inputs.columns, F.array().cast("array<double>").alias("whitened"), F.lit(None).cast("long").alias("deviation")).limit(0)
    else:
        error = identity_error(codes, fitted)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = rows_of(batch.column(batch.num_columns - 1), len(fitted.sums))
                apart = fitted.rows * rows - fitted.sums
                if np.square(apart.astype(float)).sum(axis=1).max(initial=0) < 2.0**62:
                    deviation = pa.array(np.square(apart).sum(axis=1))
                else:
                    exact = [sum((fitted.rows * int(x) - int(s)) ** 2 for x, s in zip(row, fitted.sums, strict=True)) for row in rows]
                    deviation = pa.array([d if d < 1 << 63 else None for d in exact], pa.int64())
                white = fitted.whitened(rows)
                lists = pa.ListArray.from_arrays(np.arange(0, white.size + 1, white.shape[1], dtype=np.int32), white.ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists, deviation], [*batch.schema.names[:-1], "whitened", "deviation"])

        kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in inputs.schema)
        found = codes.select(*inputs.columns, "codes").mapInArrow(run, f"{kept}, {given}")
    explained = [] if fitted is None else (fitted.variances / fitted.total).tolist()
    return restored(
        found,
        table.columns,
        n=F.lit(0 if fitted is None else fitted.rows).cast("long"),
        whitened=F.col("whitened"),
        deviation=F.col("deviation"),
        explained=F.array(*map(F.lit, explained)).cast("array<double>"),
        identity_error=F.lit(error).cast("double"),
    )
