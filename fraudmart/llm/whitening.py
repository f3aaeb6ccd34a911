"""Whitened embeddings: uncorrelated components of variance one.

Each task keeps the eigenvalues and eigenvectors of the scatter of its vectors up to date, vector by vector: a
centred vector adds a matrix of rank one, and the new eigenvalues are the roots of a secular equation. The tasks'
spectra are combined in the same way, one eigenvector at a time, a few spectra per task until one is left. A last
pass projects all vectors on the basis found and solves the small eigenproblem that is left (Rayleigh-Ritz).
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from fraudmart.llm.tables import stored
from fraudmart.session import ship_by_value

STEPS = 64
SHIFT = 1_000_000
LARGEST_ENTRY = float(1 << 31)
SPECTRA_PER_TASK = 8
NEGLIGIBLE = 1e-15


def secular_roots(poles: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of diag(poles) + z·zᵀ, for rising distinct poles and no zero in z.

    Root i lies between pole i and the next. It is sought as its distance from the nearer of the two, so that
    differences between roots and poles keep all their digits.
    """
    n, weight = len(poles), z * z
    end = poles[-1] + weight.sum()
    width = np.append(poles[1:], end) - poles
    middle = 1 + (weight / (poles - (poles + width / 2)[:, None])).sum(1)
    origin = np.arange(n) + ((middle < 0) & (np.arange(n) < n - 1))
    apart = poles - poles[origin][:, None]  # row i: all poles, seen from the origin of root i
    at_left = origin == np.arange(n)
    low, high = np.where(at_left, 0, -width / 2), np.where(at_left, np.where(middle < 0, width, width / 2), 0)
    weight_before = np.tril(np.broadcast_to(weight, (n, n)))
    own = np.diagonal(apart)
    following = np.append(np.diagonal(apart, 1), np.inf)
    root = (low + high) / 2
    for _ in range(100):
        inverse = 1 / (apart - root[:, None])
        value = 1 + inverse @ weight
        low, high = np.where(value < 0, root, low), np.where(value < 0, high, root)
        inverse *= inverse
        before = np.einsum("ij,ij->i", inverse, weight_before)
        after = inverse @ weight - before
        # The two poles around a root are kept exactly and the others taken as constant: a quadratic equation.
        a, b = own - root, following - root
        a[-1], b[-1] = own[-1] - root[-1], 1.0
        constant = value - a * before - b * after
        p, q = (a + b) * value - a * b * (before + after), a * b * value
        r = np.sqrt(np.maximum(p * p - 4 * q * constant, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(p > 0, 2 * q / (p + r), (p - r) / (2 * constant))
            step[-1] = a[-1] + a[-1] * a[-1] * before[-1] / (value[-1] - a[-1] * before[-1])
        new = root + step
        new = np.where((new >= low) & (new <= high) & (new != 0), new, (low + high) / 2)  # 0 is the pole itself
        done = np.abs(new - root) <= 1e-14 * np.abs(new)
        root = new
        if done.all():
            break
    gap = apart - root[:, None]
    # The z that has exactly these roots makes the eigenvectors orthogonal to the last digit.
    ratio = -gap / np.where(np.eye(n, dtype=bool), -1, poles - poles[:, None])
    exact = np.sqrt(np.abs(np.prod(ratio, axis=0))) * np.sign(z)
    vectors = (exact / gap).T
    return poles[origin] + root, vectors / np.linalg.norm(vectors, axis=0)


def add_direction(values: np.ndarray, basis: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising eigenvalues and eigenvectors (columns) after v·vᵀ is added to the matrix they describe."""
    z = v @ basis
    size = float(z @ z)
    if not size:
        return values, basis
    small = NEGLIGIBLE * max(size, float(values[-1]))
    basis = basis.copy()
    # Of equal eigenvalues one eigenvector is turned towards v; the others stay out of it.
    starts = np.flatnonzero(np.diff(values, prepend=-np.inf) > small)
    for a, b in zip(starts, np.append(starts[1:], len(values))):
        if b - a > 1 and (length := np.linalg.norm(z[a:b])):
            mirror = z[a:b].copy()
            mirror[0] += np.copysign(length, mirror[0])
            basis[:, a:b] -= np.outer(basis[:, a:b] @ mirror, mirror) * (2 / (mirror @ mirror))
            z[a:b] = 0
            z[a] = -np.copysign(length, mirror[0])
    active = np.flatnonzero(z * z > small * NEGLIGIBLE)
    if not len(active):
        return values, basis
    values = values.copy()
    values[active], turn = secular_roots(values[active], z[active])
    basis[:, active] = basis[:, active] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], basis[:, order]


class Spectrum:
    """Number, exact sums and scatter (as eigenvalues and eigenvectors) of vectors of whole numbers."""

    def __init__(self, n: int, sums: np.ndarray, values: np.ndarray, basis: np.ndarray) -> None:
        self.n, self.sums, self.values, self.basis = n, sums, values, basis

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def add(self, x: np.ndarray) -> None:
        if self.n:
            self._add(np.sqrt(self.n / (self.n + 1)) * (x - self.sums / self.n))
        self.n += 1
        self.sums = self.sums + x

    def merge(self, other: Spectrum) -> None:
        if self.n and other.n:
            for value, direction in zip(other.values, other.basis.T):
                if value > 0:
                    self._add(np.sqrt(value) * direction)
            self._add(np.sqrt(self.n * other.n / (self.n + other.n)) * (self.sums / self.n - other.sums / other.n))
        elif other.n:
            self.values, self.basis = other.values, other.basis
        self.n += other.n
        self.sums = self.sums + other.sums

    def _add(self, v: np.ndarray) -> None:
        self.values, self.basis = add_direction(self.values, self.basis, v)

    def to_bytes(self) -> bytes:
        return np.int64(self.n).tobytes() + self.sums.tobytes() + self.values.tobytes() + self.basis.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes, size: int) -> Spectrum:
        numbers = np.frombuffer(data, np.float64)[1 + size:]
        return cls(int(np.frombuffer(data, np.int64, 1)[0]), np.frombuffer(data, np.int64, size, 8), numbers[:size], numbers[size:].reshape(size, size))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def gathered(rows: DataFrame, summary: Callable[[Iterator[pa.RecordBatch]], bytes], join: Callable[[list[bytes]], bytes]) -> bytes | None:
    """One summary of all rows: one per task, then joined a few at a time, so that no task meets many."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([summary(batches)], pa.binary())],
                                         ["part", "state"])

    def join_some(group: pa.Table) -> pa.Table:
        rows = sorted(zip(group.column("next").to_pylist(), group.column("part").to_pylist(), group.column("state").to_pylist()))
        return pa.table({"part": pa.array([rows[0][0]], pa.int64()), "state": pa.array([join([r[2] for r in rows])], pa.binary())})

    parts = stored(rows.mapInArrow(summarise, "part long, state binary"), "summaries")
    last = parts.agg(F.max("part")).first()[0]
    while last:
        last //= SPECTRA_PER_TASK
        parts = parts.withColumn("next", F.floor(F.col("part") / SPECTRA_PER_TASK)).groupBy("next").applyInArrow(join_some, "part long, state binary")
    row = parts.first()
    return row and bytes(row["state"])


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", most_components: int = 32,
           steps: int = STEPS, shift: int = SHIFT) -> DataFrame:
    """Each vector's id with n, deviation, whitened, explained and identity_error.

    Entries are first rounded down to 1/`steps` and kept as whole numbers above `shift`, so that sums are exact
    whatever the order. `whitened` has the coordinates along the components, largest variance first, each with
    variance one; `explained` has the components' shares of the whole variance. `deviation` is the exact sum over
    entries of (n·x - sum)², null beyond the range of a long, and `identity_error` the largest entry by which the
    covariance of all whitened vectors differs from the identity.

    Vectors that are null or empty, hold null or non-finite entries or entries beyond 2**31, or have another length
    than most (of equally frequent lengths the smaller counts) are left out. Components without variance are too,
    so equal vectors have none. Repeated rows count each time; other columns play no part.
    """
    schema = "n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    vector = vectors[f"`{vector_column}`"].cast("array<double>")
    usable = F.size(vector) > 0
    usable &= F.forall(vector, lambda c: F.coalesce(F.abs(c) <= LARGEST_ENTRY, F.lit(False)))
    rows = stored(vectors.select(vectors[f"`{id_column}`"].alias("id"), F.when(usable, F.transform(
        vector, lambda c: F.floor(c * steps).cast("long") + shift)).alias("x")).where("x is not null"), "vectors")
    sizes = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    id_type = rows.schema["id"].dataType.simpleString()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], f"`{id_column}` {id_type}, {schema}")
    size = sizes["size"]
    rows = rows.where(F.size("x") == size)

    def spectrum(batches: Iterator[pa.RecordBatch]) -> bytes:
        found = Spectrum.empty(size)
        for batch in batches:
            for x in matrix(batch.column(0), size):
                found.add(x)
        return found.to_bytes()

    def merged(states: list[bytes]) -> bytes:
        first, *others = (Spectrum.from_bytes(s, size) for s in states)
        for other in others:
            first.merge(other)
        return first.to_bytes()

    only = rows.select("x")
    found = Spectrum.from_bytes(gathered(only, spectrum, merged), size)
    n, sums = found.n, found.sums

    def covariance(basis: np.ndarray) -> np.ndarray:
        """Covariance of the vectors' coordinates in a basis, centred before anything is multiplied."""
        width = basis.shape[1]

        def products(batches: Iterator[pa.RecordBatch]) -> bytes:
            total = np.zeros((width, width))
            for batch in batches:
                y = (matrix(batch.column(0), size) - sums / n) @ basis
                total += y.T @ y
            return total.tobytes()

        total = gathered(only, products, lambda states: sum(np.frombuffer(s) for s in states).tobytes())
        return np.frombuffer(total).reshape(width, width) / n

    basis = np.linalg.qr(found.basis)[0]
    inside = covariance(basis)
    values, turn = np.linalg.eigh(inside)
    some = np.flatnonzero(values > values[-1] * size * 1e-13)[::-1][:most_components]
    components = basis @ turn[:, some] / np.sqrt(values[some])
    explained = values[some] / max(np.trace(inside), np.finfo(float).tiny)
    error = float(np.abs(covariance(components) - np.eye(len(some))).max()) if len(some) else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), size)
            count = len(x)
            whitened = (x - sums / n) @ components
            apart = x.astype(object) * n - sums.astype(object)
            deviation = [d if d < 1 << 63 else None for d in (apart * apart).sum(1)]

            def lists(values: np.ndarray) -> pa.Array:
                return pa.ListArray.from_arrays(pa.array(np.arange(count + 1, dtype=np.int32) * len(some)), pa.array(values.ravel()))

            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(count, n)), pa.array(deviation, pa.int64()), lists(whitened),
                 lists(np.tile(explained, count)), pa.array(np.full(count, error))],
                ["id", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, f"id {id_type}, {schema}").withColumnRenamed("id", id_column)


ship_by_value(sys.modules[__name__])
