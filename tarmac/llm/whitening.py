"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a tall matrix X. Each step multiplies it
once from the right and once from the left: P = XV, then XᵀU for the
orthonormalised P. That builds two orthonormal bases in which X is a small upper
bidiagonal matrix, whose singular vectors give the components and whose singular
values their deviations. New basis vectors are orthogonalised against all
earlier ones. A step takes several vectors at once, so the matrix is bidiagonal
in small blocks and all rows are read a few times only.

A left basis vector has one entry per row of X, so it is never stored. It always
equals X times a short vector, and tasks work its entries out again from that.
A lost task therefore repeats only its own rows. The driver holds some vectors of
the embeddings' length per step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.shared import saved, table

#: Entries become whole numbers in steps of 1/1024, so that sums over all rows are exact.
STEPS, OFFSET = 1024, 100_000

#: A direction in which the vectors spread less than this share of their whole spread counts as
#: flat. Spreads come from sums of squares, whose rounding errors hide what is much smaller.
FLAT = 1e-6

#: The same for what lies outside of a basis, which is measured without squares.
NOTHING_OUTSIDE = 1e-9


class Whitening(NamedTuple):
    """What the fit learned: ``components`` has one unit column for each of ``variances``."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def whole_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vec_id, x``: usable vectors in whole numbers.

    A vector that is null, empty or holds null or non-finite entries is dropped,
    and so is one whose length isn't the most common one (of equally common
    lengths, the greatest).
    """
    sound = vectors.where(F.size(column) > 0).where(
        ~F.exists(column, lambda e: e.isNull() | F.isnan(e) | (F.abs(e) == float("inf")))
    )
    length = sound.groupBy(F.size(column).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    whole = F.transform(column, lambda e: F.floor(e.cast("double") * STEPS) + OFFSET)
    return sound.where(F.size(column) == (length["n"] if length else 0)).select("vec_id", whole.alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow column as rows; the column's values are used in place."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0), np.int64)


def packed(x: DataFrame) -> DataFrame:
    """``rows, block``: many vectors in one binary value, which is quick to read again."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                block = np.ascontiguousarray(_matrix(batch.column(0)), np.int64).tobytes()
                yield pa.record_batch([pa.array([batch.num_rows], pa.int64()), pa.array([block], pa.binary())], ["rows", "block"])

    return saved(x.select("x").mapInArrow(pack, "rows long, block binary"))


def _summed(blocks: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all blocks of the list of numbers that ``of`` makes of a block's rows."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for rows, block in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = of(np.frombuffer(block.as_buffer(), np.int64).reshape(rows, -1))
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["i", "value"])

    parts = blocks.mapInArrow(work, f"i long, value {kind}")
    # As many rows as the list has numbers, whatever the size of the table.
    sums = dict(parts.groupBy("i").agg(F.sum("value")).collect())
    return np.array([sums[i] for i in range(len(sums))])


def _next_directions(wanted: np.ndarray, basis: np.ndarray, least: float, rng: np.random.Generator) -> np.ndarray:
    """An orthonormal block for the part of ``wanted`` outside of ``basis``.

    Random directions fill the block up where that part is below ``least``, as happens when
    the bases are closed under X. They find equal deviations that were missed.
    """
    outside = wanted - basis @ (basis.T @ wanted)
    directions, spread, _ = np.linalg.svd(outside, full_matrices=False)
    directions = directions[:, spread > least]
    width = min(wanted.shape[1], len(basis) - basis.shape[1])
    block = np.column_stack([directions, rng.standard_normal((len(basis), width))])[:, :width]
    for _ in range(2):  # the second time removes rounding errors
        block = np.linalg.qr(block - basis @ (basis.T @ block))[0]
    return block


def fit_whitening(
    blocks: DataFrame, components: int = 8, width: int = 8, tolerance: float = 1e-13, seed: int = 1
) -> Whitening | None:
    """The leading principal components of :func:`packed` vectors; None without rows.

    Every step reads the rows once and adds ``width`` vectors to both bases, until
    the leading components have settled to ``tolerance`` or the bases span all
    directions in which the vectors differ. Flat directions give no component, so
    there can be fewer than asked for.
    """
    found = blocks.agg(F.sum("rows").alias("n"), F.first(F.length("block") / F.col("rows") / 8).alias("size")).first()
    n = found["n"]
    if not n:
        return None
    size, width = int(found["size"]), max(width, components)
    sums = _summed(blocks, lambda rows: rows.sum(axis=0), "long")
    mean = sums / n

    rng = np.random.default_rng(seed)
    right = np.zeros((size, 0))  # the right basis
    left = np.zeros((size, 0))  # X times these short vectors is the left basis
    images = np.zeros((size, 0))  # Xᵀ times the left basis
    new = np.linalg.qr(rng.standard_normal((size, min(width, size))))[0]
    while new.shape[1]:
        short = new - left @ (images.T @ new)

        def products(rows: np.ndarray, short=short, left=left) -> np.ndarray:
            centred = rows - mean
            p = centred @ short
            return np.concatenate([((centred @ left).T @ p).ravel(), (centred.T @ p).ravel(), (p.T @ p).ravel(), [(centred**2).sum()]])

        sent, k, b = _summed(blocks, products), left.shape[1], new.shape[1]
        along, image, inner = (part.reshape(-1, b) for part in np.split(sent[:-1], [k * b, (k + size) * b]))
        total = float(sent[-1])
        flat = FLAT * np.sqrt(total)
        # Rounding left a trace of earlier basis vectors in P; it goes out of all that was made of P.
        squares, turned = np.linalg.eigh(inner - along.T @ along)
        steep = squares > flat**2
        scaled = turned[:, steep] / np.sqrt(squares[steep])
        right = np.column_stack([right, new])
        left = np.column_stack([left, (short - left @ along) @ scaled])
        images = np.column_stack([images, (image - images @ along) @ scaled])
        if not left.shape[1] or not steep.any():
            break  # even random directions are flat, so all that are left are
        # The left basis once more, by its own inner products.
        again = np.linalg.inv(np.linalg.cholesky((left.T @ images + images.T @ left) / 2)).T
        left, images = left @ again, images @ again

        bidiagonal = images.T @ right
        turn, deviations, across = np.linalg.svd(bidiagonal, full_matrices=False)
        missing = (images - right @ bidiagonal.T) @ turn[:, :components]
        if left.shape[1] >= components and np.linalg.norm(missing, axis=0).max() <= tolerance * deviations[0]:
            break
        new = _next_directions(images[:, k:], right, NOTHING_OUTSIDE * np.sqrt(total), rng)
    if not left.shape[1]:
        return Whitening(n, sums, np.zeros((size, 0)), np.zeros(0), total / n)
    _, deviations, across = np.linalg.svd(images.T @ right, full_matrices=False)
    kept = np.flatnonzero(deviations > flat)[:components]
    return Whitening(n, sums, right @ across[kept].T, deviations[kept] ** 2 / n, total / n)


def identity_error(blocks: DataFrame, fit: Whitening) -> float:
    """The largest entry by which the covariance of the whitened vectors differs from the identity."""
    width = fit.components.shape[1]

    def moments(rows: np.ndarray) -> np.ndarray:
        white = _white(rows, fit)
        return (white.T @ white).ravel()

    covariance = _summed(blocks, moments) / fit.rows
    return float(np.abs(covariance.reshape(width, width) - np.eye(width)).max())


def _white(rows: np.ndarray, fit: Whitening) -> np.ndarray:
    return (rows - fit.sums / fit.rows) @ (fit.components / np.sqrt(fit.variances))


def _deviations(rows: np.ndarray, fit: Whitening) -> pa.Array:
    """The exact sum of (n * x - S)² for each row, as a decimal number of up to 38 digits."""
    apart = rows * fit.rows - fit.sums
    if apart.size and float(np.abs(apart).max()) ** 2 * rows.shape[1] < 2.0**62:
        return pa.array((apart**2).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array((apart.astype(object) ** 2).sum(axis=1).tolist(), pa.decimal128(38, 0))


def whiten(x: DataFrame, fit: Whitening) -> DataFrame:
    """``vec_id, deviation, whitened``: each vector in units of the components' deviations."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column(1))
                white = _white(rows, fit)
                starts = np.arange(0, white.size + 1, white.shape[1], dtype=np.int32)
                yield pa.record_batch(
                    [batch.column(0), _deviations(rows, fit), pa.ListArray.from_arrays(pa.array(starts), pa.array(white.ravel()))],
                    ["vec_id", "deviation", "whitened"],
                )

    kind = x.schema["vec_id"].dataType.simpleString()
    return x.select("vec_id", "x").mapInArrow(work, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")


def whitened_components(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Each usable vector in whitened coordinates, one row per component.

    Returns ``vec_id, component`` (from 1, by falling variance), ``n`` (vectors
    used), ``deviation`` (exact sum of (n * x - S)² over the entries),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error``. See :func:`whole_vectors` for the vectors left out.
    Repeated rows count each time. Without two different vectors there is
    nothing to scale by, and the result is empty.
    """
    x = whole_vectors(vectors)
    blocks = packed(x)
    fit = fit_whitening(blocks, components)
    if fit is None or not len(fit.variances):
        return x.selectExpr(
            "vec_id", "0 AS component", "0L AS n", "CAST(0 AS decimal(38,0)) AS deviation", "0D AS whitened",
            "0D AS explained", "0D AS identity_error",
        ).limit(0)
    shares = F.array(*(F.lit(float(e / fit.total_variance)) for e in fit.variances))
    error = identity_error(blocks, fit)
    return whiten(x, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened")).select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(fit.rows).cast("long").alias("n"), "deviation", "whitened",
        shares[F.col("i")].alias("explained"), F.lit(error).alias("identity_error"),
    )


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``embeddings`` table in its eight leading whitened components."""
    return whitened_components(table(spark, tables_dir, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
