"""Whitening of embeddings by their principal components, found with contour integrals.

Spark gathers the covariance; what is left is one matrix of the vectors' width.
Its leading eigenvectors are found interval by interval: a contour around an
interval is integrated by quadrature, each node being a solve with the
covariance shifted by a complex number, which keeps only what belongs to
eigenvalues inside. A Rayleigh-Ritz step takes the components from that space,
and the inertia of shifted covariances tells how many there must be.

Vectors are read on a grid, so sums over them are exact whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arenalytics.llm import documents
from arenalytics.session import work_path

#: Steps of the grid in one unit, and the number that zero becomes.
STEPS, ZERO = 64, 1_000_000

#: Entries from this size on don't fit the grid and count as not finite.
LARGEST = 2.0 ** 56

#: Components that are kept, and eigenvalues looked for in one interval at most.
COMPONENTS, IN_INTERVAL = 16, 32

#: How much larger the upper bound of an interval is than the lower one at most.
SPAN = 8

#: Quadrature nodes on half a contour, and passes until an interval must have settled.
NODES, PASSES = 8, 40


def complete(vector: str) -> Column:
    """Whether a vector is there and all its entries are finite."""
    c = F.col(vector)
    return c.isNotNull() & F.coalesce(F.forall(c, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < LARGEST), F.lit(False))), F.lit(False))


def on_grid(column: pa.Array) -> np.ndarray:
    """The entries of complete vectors, one vector after the other, as grid numbers."""
    return np.floor(STEPS * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).astype(np.int64) + ZERO


def grid_rows(column: pa.Array) -> np.ndarray:
    """Vectors of grid numbers, all of one length, as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


@dataclass(frozen=True)
class Grid:
    """How many distinct vectors there are, and the exact sum of each dimension over them."""

    n: int
    sums: np.ndarray

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """The rows less the mean; whole numbers go first, so that nothing is rounded but the rest."""
        return (rows - self.sums // self.n) - (self.sums % self.n) / self.n

    def deviations(self, rows: np.ndarray) -> list[int | None]:
        """The sum over dimensions of ``(n * x - sum) ** 2``, exact; None where it doesn't fit 64 bits."""
        n, most = self.n, 2 ** 63 - 1
        if n * int(np.abs(rows).max(initial=0)) + int(np.abs(self.sums).max(initial=0)) > most:
            rows = rows.astype(object)
        away = rows * n - self.sums
        if int(np.abs(away).max(initial=0)) ** 2 * max(1, rows.shape[1]) > most:
            away = away.astype(object)
        return [int(total) if total <= most else None for total in (away * away).sum(1)]


def distinct_rows(vectors: DataFrame, vector: str) -> DataFrame:
    """Each distinct vector of grid numbers once, as ``x``, stored in the work folder."""

    def place(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            lists = part.column("v")
            ends = np.cumsum(np.append(0, lists.value_lengths().to_numpy(zero_copy_only=False)))
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(on_grid(lists)))], ["x"])

    path = work_path(vectors.sparkSession, "grid")
    vectors.where(complete(vector)).select(F.col(vector).alias("v")).mapInArrow(place, "x array<long>").distinct().write.parquet(path)
    return vectors.sparkSession.read.schema("x array<long>").parquet(path)


def totals(rows: DataFrame) -> Grid | None:
    """Number and sums of the vectors, of those with the commonest length; None without any."""

    def add(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for part in parts:
            lengths = part.column("x").value_lengths().to_numpy()
            for length in np.unique(lengths):
                own = grid_rows(part.column("x").filter(pa.array(lengths == length)))
                found[length] = found.get(length, 0) + np.append(len(own), own.sum(0))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int32()), pa.array(list(found.values()), pa.list_(pa.int64()))], ["length", "sums"])

    summed = rows.mapInArrow(add, "length int, sums array<long>").select("length", F.posexplode("sums").alias("i", "s")).groupBy(
        "length", "i").agg(F.sum("s").alias("s"))
    by_length = summed.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("i", "s"))).alias("s")).orderBy(
        F.desc(F.get("s", F.lit(0)).s), F.desc("length")).select("s.s").first()
    return Grid(by_length[0][0], np.array(by_length[0][1:], np.int64)) if by_length and len(by_length[0]) > 1 else None


def covariance(rows: DataFrame, grid: Grid, onto: np.ndarray | None = None) -> np.ndarray:
    """The covariance of the vectors, or of their projections ``onto`` the columns of a matrix; rows are centred first."""
    shared = rows.sparkSession.sparkContext.broadcast((grid, onto))

    def multiply(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grid, onto = shared.value
        total = 0
        for part in parts:
            away = grid.centred(grid_rows(part.column("x")))
            away = away if onto is None else away @ onto
            total = total + away.T @ away
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["i", "products"])

    def add(table: pa.Table) -> pa.Table:
        total = table["products"].combine_chunks().flatten().to_numpy().reshape(len(table), -1).sum(0)
        return pa.table({"i": table["i"][:1], "products": pa.array([total], pa.list_(pa.float64()))})

    schema = "i int, products array<double>"
    same_length = rows.where(F.size("x") == len(grid.sums))
    found = same_length.mapInArrow(multiply, schema).groupBy("i").applyInArrow(add, schema).orderBy("i").collect()
    return np.array([row.products for row in found]) / grid.n


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are greater than ``shift``: the positive pivots of the shifted matrix.

    Pivots are single entries or blocks of two, whichever is the larger; such a
    block has one positive and one negative eigenvalue.
    """
    left = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(left):
        size = np.abs(left)
        i = int(size.diagonal().argmax())
        single = size[i, i]
        np.fill_diagonal(size, 0)
        j, k = np.unravel_index(int(size.argmax()), size.shape)
        if single == 0 and size[j, k] == 0:
            break
        pivots = [i] if single >= 0.64 * size[j, k] else [j, k]
        above += int(left[i, i] > 0) if len(pivots) == 1 else 1
        rest = np.delete(np.arange(len(left)), pivots)
        side = left[np.ix_(rest, pivots)]
        left = left[np.ix_(rest, rest)] - side @ np.linalg.solve(left[np.ix_(pivots, pivots)], side.T)
        left = (left + left.T) / 2
    return above


def intervals(matrix: np.ndarray, wanted: int, most: int = IN_INTERVAL) -> Iterator[tuple[float, float, int]]:
    """Intervals from the top that hold the ``wanted`` largest eigenvalues, each with its bounds and their number.

    One holds at most ``most``, unless more are too close to be told apart, and
    spans a factor of ``SPAN`` at most, so that what lies below it is well apart
    from it. Eigenvalues that rounding can't tell from zero are left out.
    """
    high = float(np.abs(matrix).sum(1).max()) * 1.01
    least = high * len(matrix) * np.finfo(float).eps * 4
    wanted, found = min(wanted, count_above(matrix, least)) if high else 0, 0
    while found < wanted:
        need = min(wanted - found, max(1, most // 2))
        low, out = max(least, high / SPAN), high
        held = count_above(matrix, low) - found
        while held > most and out - low > 1e-13 * high:
            middle = (low + out) / 2
            count = count_above(matrix, middle) - found
            if count >= need:
                low, held = middle, count
            else:
                out = middle
        if held:
            yield low, high, held
        found, high = found + held, low


def eigenpairs(matrix: np.ndarray, low: float, high: float, held: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The ``held`` eigenvalues between two bounds, and their eigenvectors as columns, by integration around them."""
    width = len(matrix)
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    angles = np.pi / 2 * (nodes + 1)
    middle, radius = (low + high) / 2, (high - low) / 2
    inverses = [np.linalg.inv((middle + radius * np.exp(1j * angle)) * np.eye(width) - matrix) for angle in angles]
    through = sum(weight * radius / 2 * (np.exp(1j * angle) * inverse).real for weight, angle, inverse in zip(weights, angles, inverses))
    space = np.random.default_rng(seed).standard_normal((width, min(width, held + held // 2 + 8)))
    scale, best = float(np.abs(matrix).max()), None
    for _ in range(PASSES):
        space = np.linalg.qr(through @ space)[0]
        values, turned = np.linalg.eigh(space.T @ matrix @ space)
        space = space @ turned
        inside = (values > low) & (values <= high)
        if inside.sum() == held:
            pairs = values[inside], space[:, inside]
            off = float(np.abs(matrix @ pairs[1] - pairs[1] * pairs[0]).max()) / scale
            if best is not None and off >= best[0] / 2 and best[0] < 1e-10:
                return best[1]  # rounding is all that is left
            if best is None or off < best[0]:
                best = off, pairs
    if best is None or best[0] > 1e-10:
        raise ArithmeticError(f"{held} eigenvalues lie between {low} and {high}, but their vectors were not found")
    return best[1]


def leading_components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    The largest entry of a vector is positive. There are fewer than ``wanted``
    if the vectors vary in fewer directions.
    """
    found = [eigenpairs(matrix, *interval) for interval in intervals(matrix, wanted)]
    if not found:
        return np.zeros(0), np.zeros((len(matrix), 0))
    values, vectors = np.concatenate([v for v, _ in found]), np.hstack([v for _, v in found])
    order = np.argsort(-values, kind="stable")[:wanted]
    vectors = vectors[:, order]
    return values[order], vectors * np.sign(vectors[np.abs(vectors).argmax(0), np.arange(len(order))])


@dataclass(frozen=True)
class Whitening:
    """Centre and scaled components of a set of vectors, what share of the variance each explains, and how far the
    whitened vectors' covariance is from the identity at most."""

    grid: Grid
    scaled: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit(vectors: DataFrame, *, vector: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening of the distinct vectors of a table; None if it has no complete vector.

    Null vectors and those with a null or non-finite entry take no part, nor do
    vectors of another length than most. Repeated vectors count once.
    """
    rows = distinct_rows(vectors, vector)
    grid = totals(rows)
    if grid is None:
        return None
    matrix = covariance(rows, grid)
    values, directions = leading_components(matrix, components)
    scaled = directions / np.sqrt(values)
    error = float(np.abs(covariance(rows, grid, scaled) - np.eye(len(values))).max()) if len(values) else 0.0
    return Whitening(grid, scaled, values / (np.trace(matrix) or 1), error)


def whiten(vectors: DataFrame, model: Whitening, *, vector: str = "embedding") -> DataFrame:
    """Add ``whitened array<double>`` and ``deviation`` to every row with a complete vector; others are left out.

    ``deviation`` is the sum over dimensions of the squares of ``n * x - sum`` on
    the grid, null if it doesn't fit 64 bits. Columns of these names are
    replaced; repeated rows stay.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(model)
    added = {"whitened": pa.list_(pa.float64()), "deviation": pa.int64()}

    def apply(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in parts:
            rows = on_grid(part.column(vector)).reshape(part.num_rows, -1)
            found = [list(model.grid.centred(rows) @ model.scaled), model.grid.deviations(rows)]
            keep = [i for i, name in enumerate(part.schema.names) if name not in added]
            yield pa.RecordBatch.from_arrays([*(part.column(i) for i in keep), *(pa.array(c, t) for c, t in zip(found, added.values()))],
                                             [*(part.schema.names[i] for i in keep), *added])

    kept = vectors.drop(*(name for name in added if name != vector))
    schema = StructType([field for field in kept.schema.fields if field.name not in added]
                        + StructType.fromDDL("whitened array<double>, deviation long").fields)
    return kept.where(complete(vector) & (F.size(vector) == len(model.grid.sums))).mapInArrow(apply, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each embedding and component, with the whitened coordinate and how well the whitening fits.

    An embedding has no row if no component has any variance.
    """
    vectors = documents.read(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = fit(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*map(F.lit, model.explained.tolist()))
    return whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened")).select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(model.grid.n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("i")].alias("explained"), F.lit(model.identity_error).alias("identity_error"))
