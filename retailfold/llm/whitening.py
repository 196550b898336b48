"""Whiten embeddings along their leading principal axes, found without forming the covariance matrix.

The axes are eigenvectors of the covariance of all vectors. They come from a Jacobi-Davidson iteration
that only needs the covariance's product with a few trial vectors: one distributed pass over the
centred vectors. The search space lives on Spark's driver and takes a few dozen vectors of the
embeddings' width, whatever the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailfold.llm.words import text_bytes
from retailfold.sources.tables import materialize

#: Entries are measured in steps of one ``SCALE``-th and moved by ``SHIFT``, so that they are whole and positive.
SCALE, SHIFT = 1024, 100_000
#: Entries beyond this size have no exact whole number; vectors with one are left out.
LARGEST = 2.0**40
#: Most steps of the inner solver for one correction.
INNER_STEPS = 4
#: Search directions kept when the search space is full, and its most directions, for each axis wanted.
KEPT, MOST = 2, 9
#: Bytes of vectors in one task.
TASK_BYTES = 64 << 20

Product = Callable[[np.ndarray], np.ndarray]


def total(rows: DataFrame, tasks: int, size: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over the vectors of all tasks, at most ``tasks`` of them: an array of ``size`` doubles."""

    def add_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros(size)
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                out += part(matrix(batch.slice(at, 4096).column("x")))
        yield pa.RecordBatch.from_arrays([pa.array([out.tobytes()], pa.binary())], names=["sum"])

    def add_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros(size)
        for batch in batches:
            out += np.frombuffer(text_bytes(batch.column("sum"))[0]).reshape(-1, size).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array([out.tobytes()], pa.binary())], names=["sum"])

    sums = rows.select("x").mapInArrow(add_vectors, "sum binary")
    if tasks > 256:  # add in groups first: the driver gets a bounded number of sums
        sums = sums.repartition(math.isqrt(min(tasks, 1 << 16))).mapInArrow(add_sums, "sum binary")
    return np.sum([np.frombuffer(r["sum"]) for r in sums.collect()], axis=0)


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a binary column, one row each."""
    data, offsets = text_bytes(column)
    return np.frombuffer(data.tobytes(), np.int64).reshape(len(column), -1) if offsets[-1] else np.zeros((len(column), 0), np.int64)


def minres(apply: Product, b: np.ndarray, steps: int, tolerance: float) -> np.ndarray:
    """Solve ``apply(x) = b`` for every column of ``b`` by MINRES; each step applies the operator once to all columns."""
    x, v_old, w, w_old = (np.zeros_like(b) for _ in range(4))
    beta = np.linalg.norm(b, axis=0)
    v = b / np.where(beta > 0, beta, 1)
    rest, goal = beta.copy(), tolerance * beta
    c, s, c_old, s_old = (np.full(b.shape[1], float(i % 2 == 0)) for i in range(4))
    off = np.zeros(b.shape[1])
    for _ in range(steps):
        if (np.abs(rest) <= goal).all():
            break
        u = apply(v) - off * v_old
        alpha = (v * u).sum(0)
        u -= alpha * v
        new_off = np.linalg.norm(u, axis=0)
        # rotate the new column of the tridiagonal matrix
        r3, r2_raw = s_old * off, c_old * off
        r2, r1_raw = c * r2_raw + s * alpha, c * alpha - s * r2_raw
        r1 = np.hypot(r1_raw, new_off)
        live = (r1 > 0) & (np.abs(rest) > goal)
        safe = np.where(live, r1, 1)
        new_c, new_s = np.where(live, r1_raw / safe, 1), np.where(live, new_off / safe, 0)
        w, w_old = np.where(live, (v - r3 * w_old - r2 * w) / safe, 0), w
        x += np.where(live, new_c * rest, 0) * w
        rest = np.where(live, -new_s * rest, 0)
        v_old, v = v, u / np.where(new_off > 0, new_off, 1)
        c_old, s_old, c, s, off = c, s, new_c, new_s, new_off
    return x


def orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Unit vectors that span what ``new`` adds to the orthonormal columns of ``basis``."""
    out = basis
    for column in new.T:
        size = np.linalg.norm(column)
        for _ in range(3):
            column = column - out @ (out.T @ column)
        if size > 0 and np.linalg.norm(column) > 1e-10 * size:
            column = column / np.linalg.norm(column)
            column = column - out @ (out.T @ column)
            out = np.column_stack([out, column / np.linalg.norm(column)])
    return out[:, basis.shape[1] :]


def leading_axes(apply: Product, width: int, k: int, trace: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric positive operator and their unit eigenvectors, by Jacobi-Davidson.

    Each round solves the projected problem on the search space, locks the leading pairs whose residual
    has reached double precision, and widens the space by corrections for the others, all of them found
    together by MINRES. Stops early when the locked pairs hold the whole ``trace``.
    """
    k = min(k, width)
    rng = np.random.default_rng(width)
    locked, values = np.zeros((width, 0)), np.zeros(0)
    space = orthonormal(rng.normal(size=(width, min(width, k + 4))), locked)
    images = apply(space)
    best_residual, stalled = math.inf, 0
    while locked.shape[1] < k and space.shape[1]:
        small = space.T @ images
        theta, turn = np.linalg.eigh((small + small.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        space, images = space @ turn, images @ turn
        wanted = min(k - locked.shape[1], space.shape[1])
        residual = images[:, :wanted] - space[:, :wanted] * theta[:wanted]
        residual -= locked @ (locked.T @ residual)
        size = np.linalg.norm(residual, axis=0)
        scale = max(values.max(initial=0), theta[0], np.finfo(float).tiny)
        # rounding sets a floor of a few units in the last place; a residual that no longer falls has reached it
        reached = size <= 8 * np.finfo(float).eps * scale * math.sqrt(width)
        full = locked.shape[1] + space.shape[1] == width  # the projected problem is the whole one
        stalled = stalled + 1 if size.max() > best_residual / 2 else 0
        best_residual = min(best_residual, size.max())
        if full or (stalled >= 3 and size.max() <= 1e-12 * scale):
            reached[:] = True
        n = int(np.argmin(np.append(reached, False)))  # lock from the largest on
        if n:
            locked, values = np.column_stack([locked, space[:, :n]]), np.append(values, theta[:n])
            space, images, residual, size = space[:, n:], images[:, n:], residual[:, n:], size[n:]
            theta, best_residual, stalled = theta[n:], math.inf, 0
            if locked.shape[1] >= k or trace - values.sum() <= 1e-13 * trace:
                break
            if not residual.shape[1]:
                continue
        if space.shape[1] > MOST * k:
            space, images, theta = space[:, : KEPT * k], images[:, : KEPT * k], theta[: KEPT * k]
        todo = size > 8 * np.finfo(float).eps * scale * math.sqrt(width)
        shifts, around = theta[: len(size)][todo], np.column_stack([locked, space[:, : len(size)]])

        def corrected(v: np.ndarray, shifts: np.ndarray = shifts, around: np.ndarray = around) -> np.ndarray:
            v = v - around @ (around.T @ v)
            v = apply(v) - shifts * v
            return v - around @ (around.T @ v)

        start = -residual[:, todo]
        start -= around @ (around.T @ start)
        new = orthonormal(minres(corrected, start, INNER_STEPS, 1e-3), np.column_stack([locked, space]))
        if not new.shape[1]:
            new = orthonormal(rng.normal(size=(width, 1)), np.column_stack([locked, space]))
        space, images = np.column_stack([space, new]), np.column_stack([images, apply(new)])
    order = np.argsort(-values, kind="stable")
    return values[order], locked[:, order]


def whiten(vectors: DataFrame, components: int = 8, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """One row per usable vector and component: its coordinate on that principal axis, in standard deviations.

    Returns (vec_id, component, n, deviation, whitened, explained, identity_error): ``n`` counts the usable
    vectors, ``deviation`` is the exact squared distance to the mean times n * n (null if it does not fit
    in a long), ``explained`` the component's share of all variance, and ``identity_error`` how far the
    covariance of the whitened vectors is from the identity.

    Null vectors and those with null, non-finite or huge entries (``LARGEST``) are left out, as are vectors
    whose width is not the most common one. Rows that repeat an id count as one vector each. Axes without
    variance have no component, so equal vectors, a single one or an empty table give no rows.
    """
    id_type = vectors.schema[vec_id].dataType.simpleString()
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("v"))
    rows = rows.where(F.coalesce(F.size("v") > 0, F.lit(False)) & F.coalesce(F.forall("v", lambda e: e.isNotNull() & (F.abs(e) < LARGEST)), F.lit(False)))

    def to_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("v")
            offsets = lists.offsets.to_numpy().astype(np.int64)
            x = np.floor(SCALE * lists.flatten().to_numpy()).astype(np.int64) + SHIFT
            offsets = pa.array(((offsets - offsets[0]) * 8).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.BinaryArray.from_buffers(pa.binary(), len(lists), [None, offsets.buffers()[1], pa.py_buffer(x)])], names=["vec_id", "x"])

    rows = materialize(rows.mapInArrow(to_whole, f"vec_id {id_type}, x binary"))
    widths = rows.groupBy(F.octet_length("x").alias("bytes")).count().orderBy(F.desc("count"), "bytes").first()
    names = f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if widths is None:
        return vectors.sparkSession.createDataFrame([], names)
    n, width = widths["count"], widths["bytes"] // 8
    tasks = max(math.ceil(n * widths["bytes"] / TASK_BYTES), vectors.sparkSession.sparkContext.defaultParallelism)
    rows = rows.where(F.octet_length("x") == widths["bytes"]).coalesce(tasks)

    # sums of the high and low halves stay exact in doubles for up to 2**31 vectors in a task's batch
    halves = total(rows, tasks, 2 * width, lambda x: np.concatenate([(x >> 20).sum(0), (x & 0xFFFFF).sum(0)]).astype(float))
    sums = [(int(a) << 20) + int(b) for a, b in zip(halves[:width], halves[width:], strict=True)]
    whole, left = np.array([divmod(s, n) for s in sums], np.int64).T

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - left / n

    def covariance_times(v: np.ndarray) -> np.ndarray:
        return total(rows, tasks, v.size, lambda x: ((c := centred(x)).T @ (c @ v)).ravel()).reshape(v.shape) / n

    trace = total(rows, tasks, 1, lambda x: np.array([np.square(centred(x)).sum()]))[0] / n
    values, axes = leading_axes(covariance_times, width, components, trace) if trace else (np.zeros(0), np.zeros((width, 0)))
    live = values > 1e-12 * trace
    values, axes = values[live], axes[:, live]
    k = len(values)
    if not k:
        return vectors.sparkSession.createDataFrame([], names)

    def project(x: np.ndarray) -> np.ndarray:
        return centred(x) @ axes / np.sqrt(values)

    moments = total(rows, tasks, k * k + k, lambda x: np.concatenate([((p := project(x)).T @ p).ravel(), p.sum(0)])) / n
    error = float(np.abs(moments[: k * k].reshape(k, k) - np.outer(moments[k * k :], moments[k * k :]) - np.eye(k)).max())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                x = matrix(part.column("x"))
                squares = deviations(x, whole, left, n)
                every = np.repeat(np.arange(len(x)), k)
                columns = [part.column("vec_id").take(pa.array(every)), np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)), np.full(len(every), n), squares.take(pa.array(every)), project(x).ravel(), np.tile(values / trace, len(x)), np.full(len(every), error)]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(score, names)


def deviations(x: np.ndarray, whole: np.ndarray, left: np.ndarray, n: int) -> pa.Array:
    """Exact sum over the entries of (n * x - sum)**2 for every vector; null beyond a long."""
    rough = np.square((x - whole).astype(float) * n - left).sum(1)
    if rough.max(initial=0) < 2.0**62:
        return pa.array(np.square((x - whole) * n - left).sum(1))
    exact = [sum((int(a) * n - int(b)) ** 2 for a, b in zip(row, left, strict=True)) for row in x - whole]
    return pa.array([v if v < 2**63 else None for v in exact], pa.int64())


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their eight leading principal axes, whitened."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
