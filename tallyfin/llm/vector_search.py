"""Nearest neighbours with learned partitions.

A graph of nearest neighbours over a sample is cut into balanced parts with few links between
them. A small classifier learns the parts, assigns every vector to one of them and routes each
query to its most probable parts, where all vectors are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfin.llm.common import map_batches
from tallyfin.session import cut_lineage

# Vectors, about, that the parts and the classifier are learned from.
SAMPLE_VECTORS = 10_000
PARTS = 16
GRAPH_LINKS = 10
# Share of the sample's nearest neighbours that the routing must reach.
AIM = 0.96
# Vectors and queries that one task compares.
BLOCK_ROWS = 50_000


def neighbour_graph(vectors: np.ndarray, links: int) -> np.ndarray:
    """The nearest ``links`` other rows of each unit vector, nearest first."""
    out = np.empty((len(vectors), links), np.int64)
    for first in range(0, len(vectors), 1000):
        near = vectors[first : first + 1000] @ vectors.T
        near[np.arange(len(near)), np.arange(first, first + len(near))] = -2
        best = np.argpartition(-near, links - 1, axis=1)[:, :links]
        order = np.argsort(-np.take_along_axis(near, best, 1), axis=1)
        out[first : first + 1000] = np.take_along_axis(best, order, 1)
    return out


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int) -> np.ndarray:
    """Cut the graph into parts of nearly equal size.

    It starts from halves along the widest direction, then moves vectors to the part that most
    of their neighbours are in, best gains first, while that part has room.
    """
    part = np.zeros(len(vectors), np.int64)
    todo = [(np.arange(len(vectors)), 0, parts)]
    while todo:
        rows, low, high = todo.pop()
        if high - low == 1 or not len(rows):
            part[rows] = low
            continue
        centred = vectors[rows] - vectors[rows].mean(0)
        order = rows[np.argsort(centred @ np.linalg.svd(centred.T @ centred)[0][:, 0], kind="stable")]
        middle = (low + high) // 2
        cut = len(rows) * (middle - low) // (high - low)
        todo += [(order[:cut], low, middle), (order[cut:], middle, high)]
    room = int(np.ceil(1.1 * len(vectors) / parts))
    every = np.arange(len(vectors))
    source = np.repeat(every, graph.shape[1])
    for _ in range(15):
        votes = np.zeros((len(vectors), parts), np.int64)
        np.add.at(votes, (source, part[graph].ravel()), 1)
        np.add.at(votes, (graph.ravel(), part[source]), 1)
        size, best = np.bincount(part, minlength=parts), votes.argmax(1)
        gain = votes[every, best] - votes[every, part]
        moved = 0
        for at in np.argsort(-gain, kind="stable")[: np.count_nonzero(gain > 0)]:
            if size[best[at]] < room:
                size[part[at]] -= 1
                size[best[at]] += 1
                part[at] = best[at]
                moved += 1
        if not moved:
            break
    return part


class Router:
    """A network of one hidden layer from a unit vector to the probability of each part."""

    def __init__(self, vectors: np.ndarray, part: np.ndarray, parts: int, hidden: int = 128) -> None:
        rng = np.random.default_rng(7)
        self.weights = [rng.normal(0, 0.3, (vectors.shape[1], hidden)), np.zeros(hidden),
                        rng.normal(0, 0.1, (hidden, parts)), np.zeros(parts)]
        mean, square, step = [0.0] * 4, [0.0] * 4, 0
        for _ in range(25):
            order = rng.permutation(len(vectors))
            for first in range(0, len(vectors), 256):
                rows = order[first : first + 256]
                inner, chance = self._layers(vectors[rows])
                chance[np.arange(len(rows)), part[rows]] -= 1
                chance /= len(rows)
                back = (chance @ self.weights[2].T) * (inner > 0)
                slopes = [vectors[rows].T @ back, back.sum(0), inner.T @ chance, chance.sum(0)]
                step += 1
                for k, slope in enumerate(slopes):
                    mean[k] = 0.9 * mean[k] + 0.1 * slope
                    square[k] = 0.999 * square[k] + 0.001 * slope**2
                    rate = 3e-3 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                    self.weights[k] -= rate * mean[k] / (np.sqrt(square[k]) + 1e-8)

    def _layers(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inner = np.maximum(vectors @ self.weights[0] + self.weights[1], 0)
        out = inner @ self.weights[2] + self.weights[3]
        out = np.exp(out - out.max(1, keepdims=True))
        return inner, out / out.sum(1, keepdims=True)

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """Parts of each vector, most probable first."""
        return np.argsort(-self._layers(vectors)[1], axis=1, kind="stable")


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def fit(sample: np.ndarray, parts: int = PARTS, aim: float = AIM, near: int = 5) -> tuple[Router, int]:
    """A router learned from ``sample``, and how many parts a query must visit to reach ``aim``."""
    sample = unit(sample)
    parts = max(1, min(parts, len(sample) // 50))
    if parts == 1:
        return Router(sample, np.zeros(len(sample), np.int64), 1), 1
    graph = neighbour_graph(sample, min(GRAPH_LINKS, len(sample) - 1))
    router = Router(sample, balanced_parts(sample, graph, parts), parts)
    order = router.order(sample)
    rank = np.argsort(order, axis=1)
    reached = rank[np.arange(len(sample))[:, None], order[graph[:, :near], 0]]
    share = np.cumsum(np.bincount(reached.ravel(), minlength=parts)) / reached.size
    return router, int(np.searchsorted(share, aim) + 1)


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(queries: DataFrame, vectors: DataFrame, count: int = 5) -> DataFrame:
    """Return (query_id, rank, vec_id, score): the ``count`` nearest ``vectors`` of each query.

    Both tables have vec_id and embedding. Nearness is the cosine, ties go to the smaller
    vec_id, and a vector with the query's own vec_id is no candidate. Null, zero and non-finite
    vectors take no part, nor do vectors of another length than most, or without an id. Rows
    that repeat a vec_id and vector count once. A query gets fewer rows only if there are fewer
    candidates, or if vectors that share a vec_id leave too few in the parts it visits. About SAMPLE_VECTORS vectors, chosen by a hash
    of vec_id, are used for learning; every vector is indexed.
    """
    good = usable(F.col("embedding")) & F.col("vec_id").isNotNull()
    kept = F.col("embedding").cast("array<double>").alias("embedding")
    vectors = vectors.filter(good).select(F.col("vec_id").cast("long").alias("vec_id"), kept)
    queries = queries.filter(good).select(F.col("vec_id").cast("long").alias("vec_id"), kept)
    widths = vectors.groupBy(F.size("embedding").alias("width")).agg(F.count("*").alias("n"))
    most = widths.orderBy(F.desc("n"), "width").first()
    schema = "query_id long, vec_id long, score double"
    if most is None:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors, queries = (x.filter(F.size("embedding") == most.width) for x in (vectors, queries))
    draw = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40)) / float(1 << 40)
    sample = vectors.filter(draw < SAMPLE_VECTORS / most.n).orderBy("vec_id", "embedding").limit(2 * SAMPLE_VECTORS)
    rows = [x.embedding for x in sample.select("embedding").collect()]
    router, visits = fit(np.array(rows) if rows else np.array([vectors.first().embedding]), near=count)
    shared = queries.sparkSession.sparkContext.broadcast(router)

    def routed(visits: int, held: np.ndarray):
        """Maps vectors to their most probable parts: ``visits`` of them, more until they hold enough vectors."""

        def route(batch: pa.RecordBatch) -> dict[str, list]:
            flat = batch.column("embedding").flatten().to_numpy()
            order = shared.value.order(unit(flat.reshape(len(batch), -1))) if len(batch) else np.empty((0, 1), int)
            # One more than asked for, as a query's own vector is no candidate.
            short = (np.cumsum(held[order], axis=1) <= count).sum(axis=1) + 1
            parts = [row[: max(visits, least)] for row, least in zip(order.tolist(), short.tolist(), strict=True)]
            return {"vec_id": batch.column("vec_id"), "embedding": batch.column("embedding"), "parts": parts}

        return route

    columns = "vec_id long, embedding array<double>, parts array<int>"
    plenty = np.full(PARTS, count + 1)
    index = cut_lineage(map_batches(vectors, routed(1, plenty), columns).select("vec_id", "embedding", F.col("parts")[0].alias("part")))
    held = np.zeros(PARTS, np.int64)
    for row in index.groupBy("part").agg(F.count_distinct("vec_id").alias("n")).collect():
        held[row["part"]] = row["n"]
    asked = cut_lineage(map_batches(queries, routed(visits, held), columns))
    # Large parts are compared in blocks of vectors and blocks of queries.
    sizes = index.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    turns = max(1, -(-asked.count() // BLOCK_ROWS))
    own = F.pmod(F.xxhash64("vec_id"), F.lit(turns))
    index = index.join(F.broadcast(sizes), "part").select(
        "vec_id", "embedding", "part", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(turns - 1).cast("long"))).alias("turn"),
    )
    asked = asked.select("vec_id", "embedding", F.explode("parts").alias("part"), own.alias("turn")).join(
        F.broadcast(sizes), "part"
    ).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks")

    def compare(held: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int, float]] = []
        if len(held) and len(asking):
            ids, there = _distinct(held)
            of, wanted = _distinct(asking)
            there, wanted = unit(there), unit(wanted)
            for first in range(0, len(of), 200):
                near = wanted[first : first + 200] @ there.T
                near[of[first : first + 200, None] == ids] = -np.inf
                few = min(count, len(ids))
                least = np.partition(near, len(ids) - few, axis=1)[:, len(ids) - few]
                for at, row in enumerate(near):
                    close = np.flatnonzero((row >= least[at] - 1e-9) & np.isfinite(row))
                    # Summed row by row, so that equal vectors have equal scores.
                    score = (there[close] * wanted[first + at]).sum(1)
                    for k in np.lexsort((ids[close], -score))[:count]:
                        found.append((int(of[first + at]), int(ids[close[k]]), float(score[k])))
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    pairs = index.groupBy("part", "block", "turn").cogroup(asked.groupBy("part", "block", "turn")).applyInPandas(compare, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score"
    )


def _distinct(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors in order of id, without repeated rows."""
    frame = frame.assign(_bytes=[np.asarray(x).tobytes() for x in frame["embedding"]])
    frame = frame.drop_duplicates(["vec_id", "_bytes"]).sort_values(["vec_id", "_bytes"])
    return frame["vec_id"].to_numpy(np.int64), np.stack(frame["embedding"].to_list())
