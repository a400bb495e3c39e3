"""Whiten embeddings: centre them and scale their strongest directions to unit variance.

The rows are reduced to one small triangle by QR steps in blocks; its singular
values and vectors come from a bidiagonal form, so squares of the data, which
would cost half of the digits, are never formed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cragweave.llm.common import read, staged

STEPS, OFFSET = 64, 1_000_000
COMPONENTS = 16
FAN_IN = 64
LEAST = 1e-11
EPS = np.finfo(float).eps
TINY = np.finfo(float).tiny


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right-hand rotation of the square ``r``, by
    Householder reflections: ``r`` equals an orthogonal matrix times the bidiagonal one times the rotation's transpose."""
    a, n = r.astype(float).copy(), len(r)
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray | None:
        size = np.linalg.norm(x)
        if size == 0:
            return None
        v = x / size
        v[0] += 1 if v[0] >= 0 else -1
        return v / np.linalg.norm(v)

    for k in range(n):
        if (v := reflector(a[k:, k])) is not None:
            a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 2 and (v := reflector(a[k, k + 1:])) is not None:
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def singular_squares(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix in falling order, each to nearly full
    relative precision, by the shifted quotient-difference transform (dqds)."""
    q, e = (diagonal ** 2).tolist(), (above ** 2).tolist()
    found, moved, guess = [], 0.0, 0.0
    while q:
        if len(q) == 1 or e[-1] <= EPS ** 2 * (moved + q[-1]) or e[-1] < TINY:
            found.append(moved + q.pop())
            e = e[:-1]
            guess = 0.0
            continue
        shift = guess
        while True:
            new_q, new_e, d, least = [], [], q[0] - shift, q[0] - shift
            for i in range(len(e)):
                top = d + e[i]
                part = q[i + 1] / top if top > 0 else 0.0
                new_q.append(top)
                new_e.append(e[i] * part)
                d = d * part - shift if top > 0 else q[i + 1] - shift
                least = min(least, d)
            new_q.append(d)
            if least >= 0 or shift == 0:
                break
            # Past the smallest value: step back, in the end to no shift, which never fails.
            shift = shift / 4 if shift > EPS * guess else 0.0
        q, e, moved = new_q, new_e, moved + shift
        # The last 2 by 2 block foretells the smallest value from above.
        a, b, c = q[-2] + (e[-3] if len(e) > 2 else 0.0), e[-1], q[-1]
        half = (a + b + c) / 2
        low = a * c / (half + np.sqrt(max(half * half - a * c, 0.0))) if half > 0 else 0.0
        guess = min(low, max(least, 0.0)) * (1 - 1e-3 * min(1.0, b / (c + TINY)) - 4 * EPS)
    return np.sort(found)[::-1]


def twisted_vector(diagonal: np.ndarray, above: np.ndarray, square: float) -> np.ndarray:
    """The right singular vector for a squared singular value: the matrix is
    factorised from both ends, and they meet where the remainder is smallest."""
    n = len(diagonal)
    pivot, ratio = diagonal ** 2, above / diagonal[:-1]
    down, up = np.zeros(max(n - 1, 0)), np.zeros(max(n - 1, 0))
    s, p = np.full(n, -square), np.full(n, pivot[-1] - square)
    safe = lambda x: x if abs(x) > TINY * 1e20 else TINY * 1e20
    for i in range(n - 1):
        down[i] = pivot[i] * ratio[i] / safe(s[i] + pivot[i])
        s[i + 1] = down[i] * ratio[i] * s[i] - square
    for i in range(n - 2, -1, -1):
        part = pivot[i] / safe(pivot[i] * ratio[i] ** 2 + p[i + 1])
        up[i] = ratio[i] * part
        p[i] = p[i + 1] * part - square
    k = int(np.argmin(np.abs(s + p + square)))
    z = np.zeros(n)
    z[k] = 1.0
    for i in range(k - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(k, n - 1):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def directions(r: np.ndarray, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values of ``r`` and their right singular vectors, as columns.

    Values that are nothing but rounding are left out.  Where a superdiagonal
    entry vanishes the matrix falls apart, and equal values of different parts
    have vectors that share no entry.  Vectors of very close values within a part are
    made orthogonal to each other.
    """
    diagonal, above, right = bidiagonal(r)
    scale = np.sqrt((diagonal ** 2).sum() + (above ** 2).sum())
    if scale == 0:
        return np.zeros(0), np.zeros((len(r), 0))
    above[np.abs(above) <= EPS * scale / 8] = 0
    diagonal = np.where(np.abs(diagonal) < EPS ** 2 * scale, EPS ** 2 * scale, diagonal)
    cuts = [0, *(np.flatnonzero(above == 0) + 1).tolist(), len(diagonal)]
    found = [(square, a, b) for a, b in zip(cuts, cuts[1:]) for square in singular_squares(diagonal[a:b], above[a:b - 1])]
    found = sorted(found, reverse=True)[:most]
    found = [f for f in found if f[0] > LEAST ** 2 * found[0][0]]
    vectors = np.zeros((len(r), len(found)))
    for k, (square, a, b) in enumerate(found):
        near = [j for j in range(k) if found[j][1] == a and found[j][0] - square < 1e-3 * square]
        other = vectors[a:b, near]
        for attempt in range(9):
            z = twisted_vector(diagonal[a:b], above[a:b - 1], square * (1 - attempt * 2 * EPS))
            length = 1.0
            for _ in range(2):
                z = z - other @ (other.T @ z)
                length *= np.linalg.norm(z)
                z /= np.linalg.norm(z)
            if length > 1e-3:
                break
        vectors[a:b, k] = z
    return np.array([f[0] for f in found]), right @ vectors


class Whitening(NamedTuple):
    """Sums and number of the fitted vectors, the variance along each component, all variance, and the components."""

    sums: np.ndarray
    n: int
    variances: np.ndarray
    total: float
    components: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        whole, rest = np.divmod(self.sums, self.n)
        return (x - whole) - rest / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.variances)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """``of(x)``, a flat array per block of rows, summed up over all rows of ``vectors (x)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(_matrix(b.column(0))) for b in batches if b.num_rows)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], names=["at", "v"])

    rows = vectors.select("x").mapInArrow(run, f"at int, v {kind}").groupBy("at").agg(F.sum("v").alias("v")).toArrow()
    out = np.zeros(rows.num_rows, rows["v"].type.to_pandas_dtype())
    out[rows["at"].to_numpy()] = rows["v"].to_numpy()
    return out


def _triangle(vectors: DataFrame, model: Whitening) -> np.ndarray:
    """The triangular factor of all centred rows; triangles of blocks are stacked and reduced in groups."""
    names = ["part", "r"]

    def reduced(blocks: Iterator[np.ndarray], width: int) -> list[float]:
        r = np.zeros((0, width))
        for block in blocks:
            r = np.linalg.qr(np.vstack([r, block]), mode="r")
        return np.vstack([r, np.zeros((width - len(r), width))]).ravel().tolist()

    width = len(model.sums)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = []

        def blocks() -> Iterator[np.ndarray]:
            for b in batches:
                if b.num_rows:
                    part[:] = [b.column(0)[0].as_py()]
                    yield model.centred(_matrix(b.column(1)))

        r = reduced(blocks(), width)
        if part:
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array([r])], names=names)

    def merge(table: pa.Table) -> pa.Table:
        r = reduced((np.array(x.as_py()).reshape(width, width) for x in table["r"]), width)
        return pa.table({"part": pa.array([table["part"][0].as_py() // FAN_IN], pa.int32()), "r": [r]})

    parts = staged(vectors.select(F.spark_partition_id().alias("part"), "x").mapInArrow(first, "part int, r array<double>"), "triangles")
    while parts.count() > FAN_IN:
        parts = staged(parts.groupBy(F.floor(F.col("part") / FAN_IN)).applyInArrow(merge, "part int, r array<double>"), "triangles")
    rows = parts.orderBy("part").toArrow()["r"]
    return np.array(reduced((np.array(x.as_py()).reshape(width, width) for x in rows), width)).reshape(width, width)


def on_grid(embeddings: DataFrame, steps: int = STEPS, offset: int = OFFSET) -> DataFrame:
    """``(vec_id, x)``: the vectors in whole steps of 1 / ``steps``, moved up by ``offset``.

    Vectors that are null, empty, or hold null or non-finite entries are left out.
    """
    sound = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * steps) + F.lit(offset).cast("long"))
    return embeddings.filter(sound & (F.size("embedding") > 0)).select("vec_id", x.alias("x"))


def fit(vectors: DataFrame, most: int = COMPONENTS) -> Whitening | None:
    """The whitening of ``vectors (x)``, no row twice and all of one length; None without rows."""
    sums = _sums(vectors, lambda x: np.append(x.sum(0), len(x)), "long")
    if not len(sums):
        return None
    model = Whitening(sums[:-1], int(sums[-1]), np.zeros(0), 0.0, np.zeros((len(sums) - 1, 0)))
    r = _triangle(vectors, model)
    squares, components = directions(r, most)
    return model._replace(variances=squares / model.n, total=float((r ** 2).sum() / model.n), components=components)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened ``vectors`` is from the identity, in its worst entry."""
    k = len(model.variances)
    if not k:
        return 0.0

    def products(x: np.ndarray) -> np.ndarray:
        w = model.whitened(x)
        return np.append(w.T @ w, w.sum(0))

    sums = _sums(vectors, products, "double") / model.n
    mean = sums[k * k:]
    return float(np.abs(sums[:k * k].reshape(k, k) - np.outer(mean, mean) - np.eye(k)).max())


def _deviations(x: np.ndarray, model: Whitening) -> pa.Array:
    """Per row the sum of (n * x - sums) ** 2, exact; null beyond the range of a long."""
    apart = model.n * x - model.sums
    if np.abs(apart.astype(float)).max(initial=0) ** 2 * x.shape[1] < 2 ** 62:
        return pa.array((apart ** 2).sum(1))
    exact = (apart.astype(object) ** 2).sum(1)
    return pa.array([v if v < 2 ** 63 else None for v in exact], pa.int64())


def whiten(embeddings: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)``
    per row of ``embeddings (vec_id, embedding)`` and component, at most ``most``.

    Each distinct vector counts once in the fit, so copies do not bend the
    components; repeated rows are returned each.  Components are numbered from
    1 by falling variance; directions in which the vectors do not differ are no
    components.  Rows that ``on_grid`` leaves out are not returned, nor are
    vectors of another length than most have.
    """
    rows = on_grid(embeddings)
    distinct = staged(rows.select("x").distinct(), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    alike = F.size("x") == (lengths["size"] if lengths else 0)
    model = fit(distinct.filter(alike), most)
    schema = "vec_id long, deviation long, w array<double>"
    if model is None:
        model = Whitening(np.zeros(1, np.int64), 1, np.zeros(0), 0.0, np.zeros((1, 0)))
    error = identity_error(distinct.filter(alike), model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                x = _matrix(b.column(1))
                yield pa.RecordBatch.from_arrays([b.column(0), _deviations(x, model), pa.array(list(model.whitened(x)))],
                                                 names=["vec_id", "deviation", "w"])

    explained = F.array(*[F.lit(float(v / model.total)) for v in model.variances]) if len(model.variances) else F.array().cast("array<double>")
    return (rows.filter(alike).select(F.col("vec_id").cast("long"), "x").mapInArrow(run, schema)
            .select("vec_id", "deviation", F.posexplode("w").alias("k", "whitened"))
            .select("vec_id", (F.col("k") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("k")).alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored embedding along the strongest components."""
    return whiten(read(spark, base_dir, "embeddings"))
