"""Exact top-k search by inner product with a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance to it, which puts
it into one of a fixed number of rings (annuli) around the pivots.  For a
query, the triangle inequality bounds its distance to any vector of a ring
from below, and so their inner product from above.  Rings are searched from
the most promising one outwards, more at a time in each round.  After a round,
the k-th best score so far rules out every ring with a lower bound, and within
a ring all vectors too near to the pivot or too far from it.  The result is
exact for any pivots; how much is ruled out depends on how far the vectors
cluster, and is counted in ``compared``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.workspace import ensure_checkpoint_dir

PIVOTS = 16
RINGS = 8
#: Pivots are fitted on at most this many vectors; every vector is indexed.
SAMPLE = 2000
#: Vectors and queries that meet in one task, on average.
VECTORS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 32768
QUERIES_AT_ONCE = 64
#: The first round searches one ring; each further one this many times as many as the one before.
GROWTH = 8
SCORES = "query_id long, vec_id long, score long, compared long"


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and ``v``, each component x turned into floor(scale * x).

    Null vectors and vectors with null or non-finite components are left out.
    Shorter vectors are filled up with zeros.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.where(F.col("embedding").isNotNull() & finite)
    width = good.agg(F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()[0]
    v = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return good.select("vec_id", F.concat(v, F.array_repeat(F.lit(0.0), F.lit(width) - F.size("embedding"))).alias("v"))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.stack([np.linalg.norm(vectors - p, axis=1) for p in pivots], axis=1)


def fit_pivots(vectors: DataFrame, pivots: int = PIVOTS) -> np.ndarray:
    """Centres of a bounded sample, by a few rounds of k-means."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    points = _matrix(sample["v"]) if sample.num_rows else np.zeros((1, 1))
    centres = points[:pivots].copy()
    for _ in range(8):
        nearest = _distances(points, centres).argmin(axis=1)
        for k in np.unique(nearest):
            centres[k] = points[nearest == k].mean(axis=0)
    return centres


@dataclass(frozen=True)
class Rings:
    """One entry per ring; there are at most PIVOTS * RINGS of them."""

    ids: np.ndarray
    pivot: np.ndarray
    near: np.ndarray
    far: np.ndarray
    norm: np.ndarray
    blocks: np.ndarray

    def bounds(self, queries: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """The highest inner product each query can have with a vector of each ring."""
        away = _distances(queries, pivots)[:, self.pivot]
        gap = np.maximum(0, np.maximum(away - self.far, self.near - away))
        length = np.linalg.norm(queries, axis=1)[:, None]
        by_distance = (length**2 + self.norm**2 - gap**2) / 2
        by_angle = (queries @ pivots.T)[:, self.pivot] + length * self.far
        return np.minimum(by_distance, by_angle) * (1 + 1e-9) + 1 + 1e-9 * length * self.norm


def _index(vectors: DataFrame, pivots: np.ndarray) -> tuple[DataFrame, Rings]:
    """The vectors with their ring and block, and the extent of every ring."""

    @F.arrow_udf("pivot int, distance double, norm double")
    def keyed(v: pa.Array) -> pa.Array:
        points = _matrix(v)
        distances = _distances(points, pivots) if len(points) else np.zeros((0, len(pivots)))
        nearest = distances.argmin(axis=1)
        columns = [nearest.astype(np.int32), distances[np.arange(len(points)), nearest], np.linalg.norm(points, axis=1)]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["pivot", "distance", "norm"])

    located = vectors.select("vec_id", "v", keyed("v").alias("k")).select("vec_id", "v", "k.*").checkpoint()
    steps = [k / RINGS for k in range(1, RINGS)]
    edges = located.groupBy("pivot").agg(F.percentile_approx("distance", steps).alias("edges"))
    ring = F.col("pivot") * RINGS + F.size(F.filter("edges", lambda e: e < F.col("distance")))
    ringed = located.join(F.broadcast(edges), "pivot").withColumn("ring", ring)
    extent = (
        ringed.groupBy("ring", "pivot")
        .agg(F.min("distance"), F.max("distance"), F.max("norm"), F.ceil(F.count("*") / VECTORS_PER_BLOCK))
        .collect()
    )
    ids, pivot, near, far, norm, blocks = (np.array(c) for c in zip(*extent)) if extent else (np.zeros(0, int),) * 6
    of_ring = F.create_map(*[F.lit(int(x)) for pair in zip(ids, blocks) for x in pair]) if extent else F.lit(None)
    block = F.pmod(F.xxhash64("vec_id"), F.element_at(of_ring, F.col("ring"))) if extent else F.lit(0)
    return ringed.select("vec_id", "v", "ring", "distance", block.cast("int").alias("block")), Rings(ids, pivot, near, far, norm, blocks)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores; ties go to the smaller id."""
    if len(scores) > k:
        kth = np.partition(scores, len(scores) - k)[len(scores) - k]
        found = np.flatnonzero(scores >= kth)
    else:
        found = np.arange(len(scores))
    return found[np.lexsort((ids[found], -scores[found]))[:k]]


def _reach(queries: np.ndarray, longest: float, floor: np.ndarray) -> np.ndarray:
    """How far from each query a vector of at most the length ``longest`` can lie and still score ``floor``."""
    squares = (queries**2).sum(axis=1) + longest**2
    return np.sqrt(np.maximum(0, squares * (1 + 1e-9) - 2 * floor) + 1)


def _search(wanted: DataFrame, indexed: DataFrame, pivots: np.ndarray, k: int) -> DataFrame:
    """The k best vectors of each block for each query that wants the block, among those in its reach.

    ``wanted`` has query_id, q, part, ring, block and floor, the score to reach
    or null.  ``compared`` is the number of vectors looked at, on one row of
    each query and block.
    """

    def compare(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        rows: list[np.ndarray] = []
        if queries.num_rows and vectors.num_rows:
            vectors = vectors.sort_by("distance")
            ids, points, distance = vectors["vec_id"].to_numpy(), _matrix(vectors["v"]), vectors["distance"].to_numpy()
            q_ids, asked = queries["query_id"].to_numpy(), _matrix(queries["q"])
            floor = queries["floor"].cast(pa.float64()).fill_null(-np.inf).to_numpy()
            away = np.linalg.norm(asked - pivots[queries["ring"][0].as_py() // RINGS], axis=1)
            reach = _reach(asked, np.linalg.norm(points, axis=1).max(), floor)
            start = np.searchsorted(distance, away - reach)
            stop = np.searchsorted(distance, away + reach, "right")
            order = np.lexsort((stop, start))
            for at in range(0, len(order), QUERIES_AT_ONCE):
                some = order[at : at + QUERIES_AT_ONCE]
                near = slice(start[some].min(), max(stop[some].max(), start[some].min()))
                for q_id, scores in zip(q_ids[some], asked[some] @ points[near].T):
                    scores[ids[near] == q_id] = -np.inf
                    best = _best(scores, ids[near], k)
                    best = best[scores[best] > -np.inf]
                    compared = np.zeros(len(best), dtype=np.int64)
                    compared[:1] = np.count_nonzero(scores > -np.inf)
                    rows.append(np.stack([np.full(len(best), q_id), ids[near][best], scores[best].astype(np.int64), compared]))
        found = np.concatenate(rows, axis=1) if rows else np.zeros((4, 0), dtype=np.int64)
        return pa.table({name: column for name, column in zip(("query_id", "vec_id", "score", "compared"), found)})

    places = ["ring", "block", "part"]
    asking = wanted.select(*[F.col(c).alias(c) for c in places]).distinct()
    met = indexed.join(asking, ["ring", "block"])
    return wanted.groupBy(*places).cogroup(met.groupBy(*places)).applyInArrow(compare, SCORES)


def top_products(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id, score and compared: the k highest inner products of each query.

    Queries are the vectors whose vec_id is divisible by ``every``; all other
    vectors are candidates, ties go to the smaller vec_id, and components are
    integers as ``whole_vectors`` makes them.  ``compared`` is the number of
    candidates that the query was multiplied with.  An empty table gives no rows.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    whole = whole_vectors(vectors)
    pivots = fit_pivots(whole)
    indexed, rings = _index(whole, pivots)
    indexed = indexed.checkpoint()
    asked = indexed.where(F.col("vec_id") % every == 0)
    parts = -(-asked.count() // QUERIES_PER_BLOCK) or 1
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part")
    queries = asked.select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"), part)

    def next_rings(start: int, stop: int):
        """The rings from place ``start`` to ``stop`` in a query's order that can hold the score ``floor``."""

        @F.arrow_udf("array<struct<ring: int, block: int>>")
        def chosen(q: pa.Array, floor: pa.Array) -> pa.Array:
            bounds = rings.bounds(_matrix(q), pivots) if len(q) else np.zeros((0, len(rings.ids)))
            least = floor.cast(pa.float64()).fill_null(-np.inf).to_numpy(zero_copy_only=False)
            places = [
                [
                    {"ring": int(rings.ids[r]), "block": b}
                    for r in np.argsort(-bound, kind="stable")[start:stop]
                    if bound[r] >= score
                    for b in range(int(rings.blocks[r]))
                ]
                for bound, score in zip(bounds, least)
            ]
            return pa.array(places, pa.list_(pa.struct([("ring", pa.int32()), ("block", pa.int32())])))

        return chosen("q", "floor")

    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    floors = queries.withColumn("floor", F.lit(None).cast("long"))
    found, start, stop = None, 0, 1
    while found is None or start < len(rings.ids):
        wanted = floors.select("query_id", "q", "part", "floor", F.inline(next_rings(start, stop)))
        scores = _search(wanted, indexed, pivots, k).checkpoint()
        found = scores if found is None else found.unionByName(scores)
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        kth = ranked.where(F.col("rank") == k).select("query_id", F.col("score").alias("floor"))
        floors = queries.join(kth, "query_id", "left")
        start, stop = stop, stop + (stop - start) * GROWTH
    compared = found.groupBy("query_id").agg(F.sum("compared").alias("compared"))
    return ranked.drop("compared").join(compared, "query_id").select("query_id", "rank", "vec_id", "score", "compared")
