"""Exact search for the vectors with the highest inner product, pruned by a table of pivot distances."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Reference vectors; more of them give tighter bounds and a wider table.
N_PIVOTS = 32
#: Rows of a block of candidates and of one of queries; one task holds one of each.
CANDIDATES, QUERIES = 1 << 13, 1 << 12
#: Candidates with a common bound, evaluated together for all queries that reach them.
GROUP = 512
#: Products of rows up to this size are exact in double precision.
EXACT = 2.0**52
_LONG = 2**63 - 1


def _distances(a: np.ndarray, a_extra: np.ndarray, b: np.ndarray, b_extra: np.ndarray) -> np.ndarray:
    """Euclidean distances between all rows of ``a`` and ``b``, each with one more coordinate."""
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * a @ b.T + (a_extra[:, None] - b_extra[None]) ** 2
    return np.sqrt(np.maximum(squares, 0))


def _highest(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row, ties to smaller ids."""
    order = np.lexsort((ids, -scores, rows))
    rows = rows[order]
    kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[kept], ids[order][kept], scores[order][kept]


class PivotTable:
    """Candidates with their distances to all pivots, searched for inner products.

    One more coordinate gives all candidates the same length and is 0 for
    queries.  A higher inner product then is a smaller distance, so the
    triangle inequality over any pivot bounds the product from above.
    Candidates near the same pivot form groups, whose smallest and largest
    distance to each pivot give one bound for the whole group.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray):
        norms, pivot_norms = (vectors**2).sum(1), (pivots**2).sum(1)
        self.reach = max(norms.max(initial=0), pivot_norms.max(initial=0))
        self.pivots, self.pivot_extra = pivots, np.sqrt(self.reach - pivot_norms)
        table = _distances(vectors, np.sqrt(self.reach - norms), pivots, self.pivot_extra)
        nearest = table.argmin(1)
        order = np.lexsort((table[np.arange(len(table)), nearest], nearest))
        self.ids, self.vectors = ids[order], vectors[order]
        self.starts = np.arange(0, len(ids), GROUP)
        self.low, self.high = np.minimum.reduceat(table[order], self.starts), np.maximum.reduceat(table[order], self.starts)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest product that each query may have with a candidate of each group."""
        to_pivots = _distances(queries, np.zeros(len(queries)), self.pivots, self.pivot_extra)
        gaps = np.zeros((len(queries), len(self.starts)))
        for d, low, high in zip(to_pivots.T[:, :, None], self.low.T, self.high.T):
            np.maximum(gaps, np.maximum(low - d, d - high), out=gaps)
        size = (queries**2).sum(1)[:, None] + self.reach
        return (size - gaps**2) / 2 + 1e-9 * size

    def top(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query ids, candidate ids and exact products of each query's ``k`` best candidates but itself.

        Every query visits the groups in the order of its bounds and stops at
        the first one that can't reach its ``k``-th best score.
        """
        bounds = self.bounds(queries)
        visits = np.argsort(-bounds, axis=1)
        best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        least = np.full(len(queries), -np.inf)
        for turn in visits.T:
            going = np.flatnonzero(bounds[np.arange(len(queries)), turn] >= least)
            if not len(going):
                break
            found = [best]
            for group in np.unique(turn[going]):
                rows = going[turn[going] == group]
                members = slice(self.starts[group], self.starts[group] + GROUP)
                scores = queries[rows] @ self.vectors[members].T
                scores[query_ids[rows][:, None] == self.ids[members][None]] = -np.inf
                floor = np.maximum(least[rows], np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else -np.inf)
                row, member = np.nonzero((scores >= floor[:, None]) & np.isfinite(scores))
                found.append((rows[row], self.ids[members][member], scores[row, member]))
            best = _highest(*map(np.concatenate, zip(*found)), k)
            full, counts = np.unique(best[0], return_counts=True)
            least[full[counts == k]] = best[2][np.cumsum(counts) - 1][counts == k]
        return query_ids[best[0]], best[1], best[2].astype(np.int64)

    def top_of_large(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int, int]]:
        """The same for a query whose products double precision can't hold: what may be among the best is multiplied as integers."""
        others = np.flatnonzero(self.ids != query_id)
        scores = self.vectors[others] @ query
        slack = np.sqrt((self.vectors[others] ** 2).sum(1)) * np.sqrt(query @ query) * len(query) * 2.0**-50
        held = lambda x: np.clip(np.nan_to_num(x, nan=-np.inf), -_LONG, _LONG)
        floor = np.partition(held(scores - slack), -k)[-k] if len(others) > k else -np.inf
        whole = [int(x) for x in query]
        near = others[np.isnan(scores + slack) | (held(scores + slack) >= floor)]
        exact = [(-max(-_LONG, min(_LONG, sum(int(x) * y for x, y in zip(self.vectors[i], whole)))), int(self.ids[i])) for i in near]
        return [(query_id, i, -score) for score, i in sorted(exact)[:k]]


def _matrix(vectors: pa.ChunkedArray, scale: float) -> np.ndarray:
    rows = vectors.combine_chunks()
    return np.floor(rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1) * scale)


def top_by_inner_product(vectors: DataFrame, is_query: Column, k: int, scale: float = 64.0) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best other vectors.

    Components are made integers by ``floor(scale * x)``, and scores are exact;
    one beyond 64 bits is given as the largest or smallest such number.  Ties
    go to the smaller ``vec_id``.  Rows whose id or vector is null, empty
    or holds a null, NaN or infinite component take no part, and vectors meet
    only those of their own length.  A query's own id is never its result; a
    repeated query is answered once.  A query with fewer than ``k`` candidates
    gets all of them.

    Every block of queries meets every block of candidates in a task of its
    own, so memory is bounded and no vector is dropped.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.coalesce(usable, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.size("embedding").alias("width"),
        F.col("embedding").cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    )
    n, n_queries = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    across, down = max(1, -(-n // CANDIDATES)), max(1, -(-n_queries // QUERIES))
    pivots = rows.select("width", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(N_PIVOTS).collect()

    dealt = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    candidates = rows.select("vec_id", "width", "vector", dealt(across).alias("column"), every(down).alias("line"))
    queries = rows.where("asks").dropDuplicates(["vec_id"]).select("vec_id", "width", "vector", dealt(down).alias("line"), every(across).alias("column"))

    def search(held: pa.Table, asked: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        if len(held) and len(asked):
            with np.errstate(over="ignore", invalid="ignore"):
                width = held["width"][0].as_py()
                known = np.floor(np.array([p.vector for p in pivots if p.width == width] or [[0.0] * width]) * scale)
                table = PivotTable(held["vec_id"].to_numpy(), _matrix(held["vector"], scale), known)
                ids, queries = asked["vec_id"].to_numpy(), _matrix(asked["vector"], scale)
                large = ~(np.sqrt((queries**2).sum(1)) * np.sqrt(table.reach) <= EXACT)
                if not large.all():
                    found.append(table.top(ids[~large], queries[~large], k))
                for i in np.flatnonzero(large):
                    found.append(tuple(np.array(table.top_of_large(int(ids[i]), queries[i], k), np.int64).reshape(-1, 3).T))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    place = ["width", "line", "column"]
    best = candidates.groupBy(*place).cogroup(queries.groupBy(*place)).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
