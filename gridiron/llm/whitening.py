"""Whitening of vectors: projections on the covariance's strongest eigenvectors, each with unit variance.

The eigenvectors come from a block Jacobi-Davidson method that never forms the
covariance matrix V.  It only asks for products of V with a few vectors, and each
product is one distributed pass over the centred rows.  All wanted eigenpairs
go forward together:

1. Rayleigh-Ritz: the best approximations within the subspace so far.
2. Those whose residual has reached double precision are locked: they get no
   further corrections.
3. For each other one, a few steps of MINRES solve the correction equation,
   projected away from all approximations.  The corrections extend the subspace.

Rows are whole numbers, so they are centred without error before they are
multiplied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.llm.text import tidy

#: Components at most.
COMPONENTS = 32
#: MINRES steps for each correction, and the most vectors of the subspace for each wanted one.
INNER, SUBSPACE = 4, 4
#: A residual is small enough at this share of the largest eigenvalue for each dimension; rounds without progress before rounding is taken to be its floor.
PRECISION, IDLE = 4 * np.finfo(float).eps, 20
#: Rows that are multiplied together.
ROWS = 4096

Product = Callable[[np.ndarray], np.ndarray]


def _orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """What ``new`` adds to an orthonormal ``basis``, as orthonormal columns; none where it adds nothing."""
    new = new / np.maximum(np.sqrt((new**2).sum(axis=0)), 1e-300)
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
        left, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, sizes > 1e-10]
    return new


def corrections(product: Product, values: np.ndarray, vectors: np.ndarray, residuals: np.ndarray, away: np.ndarray, steps: int = INNER) -> np.ndarray:
    """Solve (I - QQ')(V - value)(I - QQ') t = -residual for each column by MINRES; Q is ``away``.

    Every column has its own shift and recurrence; their products are made together.
    """
    free = lambda x: x - away @ (away.T @ x)
    size = lambda x: np.sqrt((x**2).sum(axis=0))
    safe = lambda x: np.where(x > 0, x, 1)
    old, now = np.zeros_like(vectors), free(-residuals)
    beta = size(now)
    now, left = now / safe(beta), beta.copy()
    found, before, before_that = (np.zeros_like(vectors) for _ in range(3))
    cosine, sine, last_cosine, last_sine = np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta)
    beta = np.zeros_like(beta)
    for _ in range(steps):
        # One more vector of the Lanczos basis ...
        after = free(product(now) - values * now) - beta * old
        alpha = (now * after).sum(axis=0)
        after = free(after - alpha * now)
        next_beta = size(after)
        # ... and one more rotation of the tridiagonal system.
        far, across = last_sine * beta, last_cosine * beta
        upper, middle = cosine * across + sine * alpha, cosine * alpha - sine * across
        total = np.hypot(middle, next_beta)
        step = (now - upper * before - far * before_that) / safe(total)
        before_that, before = before, step
        last_cosine, last_sine, cosine, sine = cosine, sine, middle / safe(total), next_beta / safe(total)
        found += cosine * left * step
        left = -sine * left
        old, now, beta = now, after / safe(next_beta), next_beta
    return found


def strongest_eigenpairs(product: Product, width: int, count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors of the symmetric matrix behind ``product``."""
    basis = _orthonormal(np.random.default_rng(seed).standard_normal((width, count)), np.zeros((width, 0)))
    images = product(basis)
    least, idle = np.inf, 0
    while True:
        small = basis.T @ images
        values, turns = np.linalg.eigh((small + small.T) / 2)
        values, turns = values[::-1][:count], turns[:, ::-1][:, :count]
        vectors, products = basis @ turns, images @ turns
        residuals = products - values * vectors
        sizes = np.sqrt((residuals**2).sum(axis=0))
        open_ = sizes > PRECISION * width * max(values[0], 0)
        least, idle = (sizes.max(), 0) if sizes.max() < least else (least, idle + 1)
        # In the whole space Rayleigh-Ritz is exact but for rounding, which is also all that is left after many idle rounds.
        if not open_.any() or basis.shape[1] == width or idle == IDLE:
            return values, vectors
        if basis.shape[1] + open_.sum() > SUBSPACE * count:
            basis, images = vectors, products
        new = _orthonormal(corrections(product, values[open_], vectors[:, open_], residuals[:, open_], vectors), basis)
        basis, images = np.append(basis, new, axis=1), np.append(images, product(new), axis=1)


def whiten(vectors: DataFrame, folder: str, components: int = COMPONENTS) -> DataFrame:
    """Whitened projections of the rows of ``vectors(vec_id, numbers)``; ``numbers`` are whole.

    Returns one row for each row and component (numbered from 1 by falling
    eigenvalue, at most ``components``): ``vec_id``, ``component``, ``n`` (rows),
    ``deviation`` (sum of the squares of n times a number less its sum, over
    dimensions), ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error`` (how far the whitened columns' covariance is
    from the identity, at most).

    * Rows with null ``numbers`` take no part.  A row shorter than the longest goes on with zeros.
    * Repeated rows count each time.  Rows without vec_id are like others.
    * Components without variance are left out, so equal rows give an empty result.
    * ``deviation`` must fit 64 bits, else an error tells so.
    * ``folder`` must be new and on storage that all executors share.
    """
    spark = vectors.sparkSession
    rows = vectors.where("numbers IS NOT NULL").select("vec_id", F.col("numbers").cast("array<long>").alias("numbers"))
    width = rows.agg(F.max(F.size("numbers"))).first()[0] or 0
    longer = F.concat("numbers", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("numbers")))
    rows.select("vec_id", longer.alias("numbers")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width + 1, np.int64)  # the rows, and then each dimension's sum
        for batch in batches:
            total += np.append(batch.num_rows, batch.column("numbers").flatten().to_numpy().reshape(-1, width).sum(axis=0))
        yield pa.record_batch({"place": pa.array(np.arange(width + 1)), "part": pa.array(total)})

    parts = rows.select("numbers").mapInArrow(tidy(add_up), "place long, part long").groupBy("place").agg(F.sum("part").alias("total"))
    count, *sums = [r.total for r in parts.orderBy("place").collect()] if width else [0]
    sums = np.array(sums, np.int64)

    def centred(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Rows, and ``count`` times their difference from the mean."""
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                some = batch.slice(at, ROWS)
                numbers = some.column("numbers").flatten().to_numpy().reshape(-1, width)
                if float(np.abs(numbers).max(initial=0)) * count >= 2**62:
                    raise OverflowError("numbers are too large for so many rows")
                yield some, numbers * count - sums

    def pass_over_rows(columns: np.ndarray) -> tuple[np.ndarray, float]:
        """The covariance times some columns, and its trace: sums over all rows, added up by place in the result."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, squares = np.zeros(columns.shape), 0.0
            for _, part in centred(batches):
                part = part / count
                total += part.T @ (part @ columns)
                squares += (part**2).sum()
            yield pa.record_batch({"place": pa.array(np.arange(total.size + 1)), "part": pa.array(np.append(total, squares))})

        parts = rows.select("numbers").mapInArrow(tidy(run), "place long, part double").groupBy("place").agg(F.sum("part").alias("total"))
        totals = parts.orderBy("place").toArrow().column("total").to_numpy() / count
        return totals[:-1].reshape(columns.shape), float(totals[-1])

    axes, shares, error = np.zeros((width, 0)), np.zeros(0), 0.0
    if count:
        values, axes = strongest_eigenpairs(lambda columns: pass_over_rows(columns)[0], width, min(components, width))
        real = values > PRECISION * width * max(values[0], 0)
        axes = axes[:, real] / np.sqrt(values[real])
        images, trace = pass_over_rows(axes)
        shares, error = values[real] / (trace or 1), float(np.abs(axes.T @ images - np.eye(axes.shape[1])).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        several = axes.shape[1]
        for some, part in centred(batches):
            if float(np.abs(part).max(initial=0)) ** 2 * width >= 2**63:
                raise OverflowError("deviation does not fit 64 bits")
            repeated = np.repeat(np.arange(len(part)), several)
            yield pa.record_batch(
                {
                    "vec_id": some.column("vec_id").take(pa.array(repeated)),
                    "component": pa.array(np.tile(np.arange(1, several + 1, dtype=np.int32), len(part))),
                    "n": pa.array(np.full(len(repeated), count)),
                    "deviation": pa.array((part**2).sum(axis=1)[repeated]),
                    "whitened": pa.array((part / count @ axes).ravel()),
                    "explained": pa.array(np.tile(shares, len(part))),
                    "identity_error": pa.array(np.full(len(repeated), error)),
                }
            )

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(tidy(project), f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
