"""Approximate nearest neighbours by few stable projections and a kd-tree.

Vectors are projected to a few dimensions by random normal directions.  The
projected length of a difference, divided by its true length, then follows a
chi-square distribution, whatever the data.  A kd-tree over the projections
yields a query's neighbours in growing projected distance; they are verified on
the original vectors, until the distribution says that a better one is hardly
left among those further away.

The top of the tree is fitted on a bounded sample and cuts all vectors into
cells.  A query first searches its own cell.  With the neighbours found there,
the same test tells which other cells may hold better ones, and only those are
searched.  Large cells, and cells with many queries, are split into tasks of
bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netscope.operators.util import reliable_checkpoint

DIMENSIONS = 16  # even, so that the distribution has a closed form
LEAF = 128
CELL_VECTORS = 1 << 15
TASK_QUERIES = 1 << 12
SAMPLE_VECTORS = 1 << 16
MOST_LEVELS = 12
NO_BOUND = float("-inf")


def chi_square(x: float, dimensions: int = DIMENSIONS) -> float:
    """The chi-square distribution function for an even number of dimensions."""
    return 1 - np.exp(-x / 2) * sum((x / 2) ** i / factorial(i) for i in range(dimensions // 2))


def chi_square_quantile(certainty: float, dimensions: int = DIMENSIONS) -> float:
    """Where the distribution function reaches ``certainty``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle, dimensions) < certainty else (low, middle)
    return high


@dataclass(frozen=True)
class Projection:
    """Random directions for vectors of up to the length ``longest``, which counts as 1.

    With one more component all vectors are equally long, and the nearest one
    has the largest inner product with a query.  ``reach`` is the quantile up to
    which projected neighbours are verified.
    """

    directions: np.ndarray
    longest: float
    reach: float

    def of_vectors(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        rest = np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0))
        return np.column_stack([scaled, rest]) @ self.directions

    def of_query(self, query: np.ndarray) -> np.ndarray:
        return query / np.sqrt(query @ query) @ self.directions[:-1]

    def scale(self, query: np.ndarray) -> float:
        """What an inner product of 1 between scaled vectors means for the original ones."""
        return self.longest * float(np.sqrt(query @ query))

    def limit(self, least: float) -> float:
        """The squared projected distance that vectors with a scaled inner product of ``least`` hardly exceed."""
        return self.reach * max(2 - 2 * least, 0) + 1e-9  # rounding must not part equal vectors


def box_distances(low: np.ndarray, high: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The squared distance of a point to each box."""
    return (np.maximum(np.maximum(low - at, at - high), 0) ** 2).sum(axis=1)


def kd_leaves(points: np.ndarray, size: int = LEAF) -> tuple[np.ndarray, np.ndarray]:
    """The points' numbers in the order of a kd-tree's leaves, and where each leaf starts and ends."""
    leaves, open_parts = [], [np.arange(len(points))]
    while open_parts:
        part = open_parts.pop()
        if len(part) <= size:
            leaves.append(part)
            continue
        own = points[part]
        axis = int(np.argmax(own.max(axis=0) - own.min(axis=0)))
        order = np.argpartition(own[:, axis], len(part) // 2)
        open_parts += [part[order[len(part) // 2:]], part[order[:len(part) // 2]]]
    return np.concatenate(leaves), np.concatenate([[0], np.cumsum([len(x) for x in leaves])])


class ProjectedIndex:
    """Vectors that can be searched for the largest inner products with a query.

    Searches compare in single precision, and once more in double precision what
    may be among the best.  ``verified`` counts the vectors compared so far.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projection: Projection) -> None:
        self.projection, self.verified = projection, 0
        projected = projection.of_vectors(vectors)
        order, self.ends = kd_leaves(projected)
        self.ids, self.vectors = ids[order], vectors[order]
        self.projected, self.scaled = projected[order].astype(np.float32), (self.vectors / projection.longest).astype(np.float32)
        self.low = np.minimum.reduceat(self.projected, self.ends[:-1])
        self.high = np.maximum.reduceat(self.projected, self.ends[:-1])
        self.slack = 2 * vectors.shape[1] * float(np.finfo(np.float32).eps)

    def search(self, query: np.ndarray, k: int, but: int | None = None, least: float = NO_BOUND) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of about the ``k`` best vectors, best first.

        The id ``but`` is left out, and so is what lies well below ``least``.
        """
        at = self.projection.of_query(query).astype(np.float32)
        scaled = (query / np.sqrt(query @ query)).astype(np.float32)
        least = least / self.projection.scale(query) - self.slack
        away, limit = box_distances(self.low, self.high, at), self.projection.limit(least)
        order, done, step = np.argsort(away), 0, 2
        best, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.float32)
        while done < len(order) and away[order[done]] <= limit:
            rows = np.concatenate([np.arange(self.ends[i], self.ends[i + 1]) for i in np.sort(order[done:done + step])])
            apart = self.projected.take(rows, axis=0) - at
            rows = rows[np.einsum("ij,ij->i", apart, apart) <= limit]
            rows = rows if but is None else rows[self.ids[rows] != but]
            self.verified += len(rows)
            best, scores = np.concatenate([best, rows]), np.concatenate([scores, self.scaled.take(rows, axis=0) @ scaled])
            if len(best) >= k:
                least = max(least, float(np.partition(scores, -k)[-k]) - self.slack)
                limit = self.projection.limit(least)
            best, scores = best[scores >= least], scores[scores >= least]
            done, step = done + step, step * 2
        exact = (self.vectors[best] * query).sum(axis=1)  # the same sum for equal vectors, wherever they lie
        first = np.lexsort([self.ids[best], -exact])[:k]
        return self.ids[best[first]], exact[first]


class Cells:
    """The top of a kd-tree over projected vectors: it names the cell of each."""

    def __init__(self, sample: np.ndarray, levels: int) -> None:
        self.levels = levels
        self.axes, self.cuts = np.zeros(2 ** levels, dtype=np.int64), np.zeros(2 ** levels)
        at = np.zeros(len(sample), dtype=np.int64)
        for level in range(levels):
            for node in range(2 ** level - 1, 2 ** (level + 1) - 1):
                own = sample[at == node]
                if len(own):
                    self.axes[node] = np.argmax(own.var(axis=0))
                    self.cuts[node] = np.median(own[:, self.axes[node]])
            at = self._below(at, sample)

    def _below(self, at: np.ndarray, points: np.ndarray) -> np.ndarray:
        return 2 * at + 1 + (points[np.arange(len(points)), self.axes[at]] > self.cuts[at])

    def of(self, points: np.ndarray) -> np.ndarray:
        at = np.zeros(len(points), dtype=np.int64)
        for _ in range(self.levels):
            at = self._below(at, points)
        return at


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.reshape(-1)))


def _in_batches(change: Callable[[pa.RecordBatch], dict[str, pa.Array]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    return lambda batches: (pa.RecordBatch.from_pydict(change(batch)) for batch in batches if batch.num_rows)


def _searcher(k: int, projection: Projection) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if vectors.num_rows and queries.num_rows:
            index = ProjectedIndex(vectors["vec_id"].to_numpy(), _matrix(vectors["vector"]), projection)
            found = [(q, *index.search(v, k, q, least)) for q, v, least in zip(
                queries["vec_id"].to_numpy(), _matrix(queries["vector"]), queries["least"].to_numpy())]
        column = lambda parts, kind: pa.array(np.concatenate([np.zeros(0, dtype=kind), *parts]).astype(kind))
        return pa.table({"query_id": column([np.full(len(ids), q) for q, ids, _ in found], np.int64),
                         "vec_id": column([ids for _, ids, _ in found], np.int64),
                         "score": column([scores for _, _, scores in found], np.float64)})

    return search


def _best(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, certainty: float = 0.9) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products found for each query.

    Both tables have ``vec_id`` and an array ``embedding``.  A query's own id is
    no candidate, and ties go to the smaller id.  ``certainty`` is the least
    probability with which a better vector is not overlooked; it is higher for
    vectors that are better by far.  Rows take no part when their vector is null,
    zero, of another length than most, or holds null, infinite or undefined
    components; neither do rows without an id.  Of rows that repeat an id, one is
    used.  The tree's top is fitted on ``SAMPLE_VECTORS`` projected vectors.
    """
    spark = vectors.sparkSession
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x))

    def usable(table: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        return (table.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
                .select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector")).where(length > 0).dropDuplicates(["vec_id"]))

    own = reliable_checkpoint(usable(vectors))
    shape = own.groupBy(F.size("vector").alias("width")).agg(
        F.count(F.lit(1)).alias("n"), F.max(length).alias("longest")).orderBy(F.desc("n"), "width").first()
    if shape is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    own = own.where(F.size("vector") == shape.width)
    asked = reliable_checkpoint(usable(queries).where(F.size("vector") == shape.width))
    directions = np.random.default_rng(11).normal(size=(shape.width + 1, DIMENSIONS))
    projection = Projection(directions, shape.longest, chi_square_quantile(certainty))

    levels = min(MOST_LEVELS, int(np.ceil(np.log2(max(1, shape.n / CELL_VECTORS)))))
    points = own.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS if levels else 1).mapInArrow(
        _in_batches(lambda b: {"point": _lists(projection.of_vectors(_matrix(b["vector"])))}), "point array<double>")
    cells = Cells(_matrix(points.toArrow()["point"]), levels)

    def boxes(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        at = projection.of_vectors(_matrix(batch["vector"]))
        cell = cells.of(at)
        order = np.argsort(cell, kind="stable")
        names, starts, sizes = np.unique(cell[order], return_index=True, return_counts=True)
        return {"cell": pa.array(names), "n": pa.array(sizes), "low": _lists(np.minimum.reduceat(at[order], starts)),
                "high": _lists(np.maximum.reduceat(at[order], starts))}

    edge = lambda side, pick: F.array(*[pick(F.col(side)[i]) for i in range(DIMENSIONS)]).alias(side)
    known = own.mapInArrow(_in_batches(boxes), "cell long, n long, low array<double>, high array<double>").groupBy("cell").agg(
        F.sum("n").alias("n"), edge("low", F.min), edge("high", F.max)).orderBy("cell").toArrow()
    names, low, high = known["cell"].to_numpy(), _matrix(known["low"]), _matrix(known["high"])
    sizes = dict(zip(names.tolist(), known["n"].to_pylist()))

    def routes(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        """The cells that each query has to search: the nearest one at first, then the others that may hold better vectors."""
        rows, targets = [], []
        for i, (query, least, first) in enumerate(zip(_matrix(batch["vector"]), batch["least"].to_numpy(), batch["first"].to_pylist())):
            away = box_distances(low, high, projection.of_query(query))
            home = int(np.argmin(away))
            limit = projection.limit(least / projection.scale(query))
            chosen = np.array([home]) if first else np.setdiff1d(np.flatnonzero(away <= limit), [home])
            rows.append(np.full(len(chosen), i))
            targets.append(names[chosen])
        rows = pa.array(np.concatenate(rows))
        return {"vec_id": batch["vec_id"].take(rows), "vector": batch["vector"].take(rows), "least": batch["least"].take(rows),
                "cell": pa.array(np.concatenate(targets))}

    placed = own.mapInArrow(_in_batches(lambda b: {
        "vec_id": b["vec_id"], "vector": b["vector"], "cell": pa.array(cells.of(projection.of_vectors(_matrix(b["vector"]))))}),
        f"vec_id long, vector {own.schema['vector'].dataType.simpleString()}, cell long")

    def searched(open_queries: DataFrame) -> DataFrame:
        kind = asked.schema["vector"].dataType.simpleString()
        sent = reliable_checkpoint(open_queries.mapInArrow(_in_batches(routes), f"vec_id long, vector {kind}, least double, cell long"))
        tasks = [(r.cell, -(-sizes[r.cell] // CELL_VECTORS), -(-r["n"] // TASK_QUERIES))
                 for r in sent.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).collect()]
        split = F.broadcast(spark.createDataFrame(tasks, "cell long, parts int, blocks int"))  # one row a cell, 4,096 at most
        every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        one_of = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
        left = placed.join(split, "cell").select("vec_id", "vector", "cell", one_of("parts").alias("part"), every("blocks").alias("block"))
        right = sent.join(split, "cell").select("vec_id", "vector", "least", "cell", every("parts").alias("part"), one_of("blocks").alias("block"))
        by = ["cell", "part", "block"]
        return left.groupBy(*by).cogroup(right.groupBy(*by)).applyInArrow(
            _searcher(k, projection), "query_id long, vec_id long, score double")

    near = reliable_checkpoint(_best(searched(asked.select("*", F.lit(NO_BOUND).alias("least"), F.lit(True).alias("first"))), k))
    if len(names) == 1:
        return near
    bound = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    others = searched(asked.join(bound, "vec_id", "left").select(
        "vec_id", "vector", F.coalesce("least", F.lit(NO_BOUND)).alias("least"), F.lit(False).alias("first")))
    return _best(near.select("query_id", "vec_id", "score").unionByName(others), k)
