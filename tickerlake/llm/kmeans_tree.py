"""Approximate nearest neighbours by a hierarchical k-means tree.

A tree of cluster centres is fitted to a sample; every vector is filed in the leaf
it descends to. A query visits leaves best bin first: a priority queue holds the
branches not yet taken, nearest centre on top. How many leaves it visits is found
by calibration, widening until enough true neighbours are reached.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.arrow_groups import by_group, whole_groups
from tickerlake.llm.storage import Workspace
from tickerlake.llm.vectors import matrix, usable, width

#: Vectors that the tree is fitted to, branches of a node, and fitted vectors from which a node is split.
FITTED, BRANCHES, SPLIT_FROM = 16_384, 8, 512
CALIBRATED, RECALL = 256, 0.95
#: Vectors of a leaf that one task compares at a time.
LEAF_BLOCK = 8192


@dataclass
class Tree:
    """Centres of all nodes, the children of each, and the number of every leaf (-1 inside)."""

    centres: np.ndarray
    children: list[np.ndarray]
    leaf: np.ndarray
    longest: float

    def file(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each vector: always on to the nearest centre."""
        raised, at = _raised(rows, self.longest), np.zeros(len(rows), np.int64)
        while (inside := self.leaf[at] < 0).any():
            for node in np.unique(at[inside]):
                here = at == node
                at[here] = self.children[node][np.argmin(_distances(raised[here], self.centres[self.children[node]]), 1)]
        return self.leaf[at]

    def visits(self, query: np.ndarray, leaves: int, sizes: np.ndarray, rows: int) -> list[int]:
        """The first leaves that a query visits: at least so many, and until they hold so many rows."""
        distances = ((self.centres - np.append(query, 0.0)) ** 2).sum(1)
        waiting, found, held = [(0.0, 0)], [], 0
        while waiting and (len(found) < leaves or held < rows):
            node = heapq.heappop(waiting)[1]
            if self.leaf[node] >= 0:
                found.append(int(self.leaf[node]))
                held += sizes[self.leaf[node]]
            for child in self.children[node]:
                heapq.heappush(waiting, (distances[child], int(child)))
        return found


def _raised(rows: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that makes all equally long: the nearest then has the largest product."""
    return np.column_stack([rows, np.sqrt(np.maximum(0.0, longest ** 2 - (rows ** 2).sum(1)))])


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres ** 2).sum(1) - 2 * rows @ centres.T


def fit_tree(sample: np.ndarray, longest: float, seed: int = 5) -> Tree:
    """Split the sample by k-means, again and again, until nodes are small."""
    rng, raised = np.random.default_rng(seed), _raised(sample, longest)
    centres, children, leaf, open_nodes, leaves = [raised.mean(0)], [np.empty(0, np.int64)], [-1], [(0, np.arange(len(raised)))], 0
    while open_nodes:
        node, rows = open_nodes.pop()
        parts = _k_means(raised[rows], rng) if len(rows) >= SPLIT_FROM else []
        if len(parts) < 2:
            leaf[node], leaves = leaves, leaves + 1
            continue
        children[node] = np.arange(len(centres), len(centres) + len(parts))
        for k, part in zip(children[node], parts):
            centres.append(raised[rows[part]].mean(0))
            children.append(np.empty(0, np.int64))
            leaf.append(-1)
            open_nodes.append((int(k), rows[part]))
    return Tree(np.array(centres), children, np.array(leaf), longest)


def _k_means(rows: np.ndarray, rng: np.random.Generator, rounds: int = 10) -> list[np.ndarray]:
    centres = rows[rng.choice(len(rows), BRANCHES, replace=False)]
    for _ in range(rounds):
        near = np.argmin(_distances(rows, centres), 1)
        centres = np.array([rows[near == k].mean(0) if (near == k).any() else centres[k] for k in range(BRANCHES)])
    near = np.argmin(_distances(rows, centres), 1)
    return [part for k in range(BRANCHES) if len(part := np.flatnonzero(near == k))]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = 20, recall: float = RECALL,
                       column: str = "embedding") -> DataFrame:
    """The vectors with the largest inner product for each query.

    ``queries`` and ``vectors`` have vec_id and a vector. Returns query_id, rank from 1,
    vec_id and score, nearest first, ties by the smaller vec_id. A query doesn't find
    rows with its own vec_id. Vectors that are null, zero or hold null or non-finite
    components take no part; neither do null ids. Shorter vectors end in zeros, and
    repeated rows are found repeatedly. About ``recall`` of the true neighbours are found.
    """
    spark, work = vectors.sparkSession, Workspace(vectors.sparkSession, "nearest-neighbours")
    clean = lambda df: df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(f"`{column}`").cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & usable(F.col("vector")))
    rows, asked = clean(vectors), clean(queries)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    columns, longest = rows.agg(F.max(F.size("vector")), F.max(norm)).first()
    columns = max(columns or 0, width(asked, "vector"))

    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FITTED).toArrow()
    sample_ids, sample = drawn["vec_id"].to_numpy(), matrix(drawn["vector"], columns) if len(drawn) else np.empty((0, columns))
    tree = fit_tree(sample, longest or 0.0) if len(sample) else Tree(np.zeros((1, columns + 1)), [np.empty(0, int)], np.zeros(1, int), 0.0)
    shared = spark.sparkContext.broadcast(tree)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = shared.value.file(matrix(batch.column(1), columns))
            yield pa.RecordBatch.from_arrays([pa.array(leaf), *batch.columns], ["leaf", "vec_id", "vector"])

    filed = work.keep(rows.mapInArrow(file, "leaf long, vec_id long, vector array<double>"), "filed")
    sizes = np.zeros(int(tree.leaf.max()) + 1, np.int64)
    for r in filed.groupBy("leaf").count().collect():
        sizes[r.leaf] = r["count"]
    leaves = _calibrated(filed, tree, sizes, sample_ids[:CALIBRATED], sample[:CALIBRATED], neighbours, recall, columns)
    known = spark.sparkContext.broadcast((sample_ids, sample, tree.file(sample)))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sample, leaf_of = known.value
        for batch in batches:
            own, rows = batch.column(0).to_numpy(), matrix(batch.column(1), columns)
            visits = [shared.value.visits(q, leaves, sizes, neighbours + 1) for q in rows]
            visited = np.zeros((len(own), len(sizes)), bool)
            for k, v in enumerate(visits):
                visited[k, v] = True
            # Fitted vectors in the visited leaves will be found: what is worse than enough of them can be left out early.
            scores = np.where(visited[:, leaf_of] & (own[:, None] != ids), rows @ sample.T, -np.inf)
            enough = np.partition(scores, -neighbours, 1)[:, -neighbours] if len(ids) >= neighbours else np.full(len(own), -np.inf)
            take = np.repeat(np.arange(len(own)), [len(v) for v in visits])
            leaf = np.array([x for v in visits for x in v], np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(leaf), pa.array(own[take]), batch.column(1).take(pa.array(take)), pa.array(enough[take])],
                                             ["leaf", "vec_id", "vector", "enough"])

    routed = asked.mapInArrow(route, "leaf long, vec_id long, vector array<double>, enough double")
    blocks = F.element_at(F.array(*[F.lit(int(-(-s // LEAF_BLOCK) or 1)) for s in sizes]), F.col("leaf").cast("int") + 1)
    met = (routed.withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
           .unionByName(filed.withColumns({"block": F.pmod(F.xxhash64("vec_id"), blocks).cast("int"), "enough": F.lit(None).cast("double")})))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["leaf", "block"]):
            asks = table.column("enough").is_valid().to_numpy()
            ids, rows = table.column("vec_id").to_numpy(), matrix(table.column("vector"), columns)
            enough = table.column("enough").to_numpy()
            for at, end in zip(starts[:-1], starts[1:]):
                ask, held = np.flatnonzero(asks[at:end]) + at, np.flatnonzero(~asks[at:end]) + at
                for k in range(0, len(ask), 1024):
                    part = ask[k:k + 1024]
                    yield _best(ids[part], rows[part], enough[part], ids[held], rows[held], neighbours)

    found = by_group(met.select("leaf", "block", "vec_id", "vector", "enough"), "leaf", "block").mapInArrow(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def _best(asking: np.ndarray, queries: np.ndarray, enough: np.ndarray, ids: np.ndarray, rows: np.ndarray, neighbours: int) -> pa.RecordBatch:
    """Each query's best rows here, ties at the end included, that can be among its best of all."""
    scores = queries @ rows.T
    scores[asking[:, None] == ids] = -np.inf
    least = np.maximum(enough, -np.finfo(float).max)
    if len(ids) > neighbours:
        least = np.maximum(least, np.partition(scores, -neighbours, 1)[:, -neighbours])
    # A hair less, since products of the same vectors can differ in their last bits.
    q, r = np.nonzero(scores >= (least - 1e-12 * np.abs(least))[:, None])
    return pa.RecordBatch.from_arrays([pa.array(asking[q]), pa.array(ids[r]), pa.array(scores[q, r])], ["query_id", "vec_id", "score"])


def _calibrated(filed: DataFrame, tree: Tree, sizes: np.ndarray, ids: np.ndarray, queries: np.ndarray, neighbours: int, recall: float,
                columns: int) -> int:
    """How many leaves to visit, so that the given queries reach the wanted recall of their true neighbours."""
    shared = filed.sparkSession.sparkContext.broadcast((ids, queries))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = shared.value
        for batch in batches:
            best = _best(ids, queries, np.full(len(ids), -np.inf), batch.column(1).to_numpy(), matrix(batch.column(2), columns), neighbours)
            leaf = dict(zip(batch.column(1).to_pylist(), batch.column(0).to_pylist()))
            yield best.append_column("leaf", pa.array([leaf[v] for v in best.column(1).to_pylist()], pa.int64()))

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    true = (filed.mapInArrow(run, "query_id long, vec_id long, score double, leaf long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).select("query_id", "leaf").collect())
    turn = {int(i): {leaf: k for k, leaf in enumerate(tree.visits(q, len(sizes), sizes, 0), 1)} for i, q in zip(ids, queries)}
    needed = np.sort([turn[r.query_id][r.leaf] for r in true])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) if len(needed) else 1
