"""Near-duplicate vectors by NN-descent.

Every vector keeps a short list of its nearest neighbours so far. The lists begin
with vectors that random projections put side by side; then, round by round, the
neighbours of each vector are introduced to each other. Links are neighbours above
the threshold; whatever links a comparison finds are kept before the lists are cut.
A vector's own component can't fill its list: neighbours in other components have
places of their own, so the list always reaches below the threshold. An audit
compares some vectors with all others, and as long as it finds a link between two
components, the search goes on with new projections. Inside components links are
counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.arrow_groups import by_group, in_blocks, whole_groups
from tickerlake.llm.components import connected_components
from tickerlake.llm.odd_sketches import forest
from tickerlake.llm.storage import Workspace
from tickerlake.llm.vectors import directions, usable, width

THRESHOLD = 0.9
#: Length of the neighbour lists, and the cosine from which a neighbour is worth keeping.
NEIGHBOURS, WORTH_KEEPING = 8, 0.6
#: Random orders per search, bits of each, and how many vectors that follow each other are compared.
ORDERS, ORDER_BITS, SIDE_BY_SIDE = 24, 30, 128
DESCENTS, SEARCHES = 2, 6
AUDITED = 512
BLOCK = 2048

_PAIRS = "a long, b long, cosine double"


def near_vectors(vectors: DataFrame, threshold: float = THRESHOLD, column: str = "embedding") -> DataFrame:
    """Links and components of vectors with a cosine of at least ``threshold``.

    Returns one row per row of ``vectors``: vec_id, n_links (other vectors linked to
    it directly), component_id (the smallest vec_id that links reach, itself included)
    and kept (whether that is its own).

    Vectors that are null, zero or hold null or non-finite components link with
    nothing. Equal vectors are compared once. Rows that share vec_id and vector count
    as one; shorter vectors end in zeros; a null vec_id links with nothing.
    """
    spark, work = vectors.sparkSession, Workspace(vectors.sparkSession, "near-vectors")
    rows = vectors.select("vec_id", F.col(f"`{column}`").cast("array<double>").alias("vector"))
    rows = rows.withColumn("key", F.when(usable(F.col("vector")) & F.col("vec_id").isNotNull(), F.xxhash64("vector")))
    known = rows.where(F.col("key").isNotNull())
    classes = work.keep(known.groupBy("key").agg(F.count_distinct("vec_id").alias("copies"), F.min_by("vector", "vec_id").alias("vector"),
                                                 F.min("vec_id").alias("least")), "classes")
    columns = width(classes, "vector")

    lists, links, groups = None, None, None
    for search in range(SEARCHES):
        for descent in range(DESCENTS + 1):
            met = _introduced(lists, classes, columns, threshold) if descent else _side_by_side(classes, columns, search, threshold)
            met = work.keep(met, "met")
            found = met.where(F.col("cosine") >= threshold).select("a", "b")
            links = found if links is None else links.union(found)
            groups = work.keep(connected_components(links, work), "components")
            lists = work.keep(_nearest(met if lists is None else lists.union(met), groups), "lists")
        missed = work.keep(_audit(classes, groups, columns, threshold, search), "audit")
        if missed.isEmpty():
            break
        links = links.union(missed)
        groups = work.keep(connected_components(links, work), "components")

    members = classes.join(groups.withColumnRenamed("node", "key"), "key")
    counted = _count_links(members, columns, threshold)
    least = members.groupBy("component").agg(F.min("least").alias("component_id"))
    result = classes.select("key", "copies", "least").join(
        members.select("key", "component").join(counted, "key", "left").join(least, "component"), "key", "left").select(
        "key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component_id", "least").alias("component_id"))
    return rows.select("vec_id", "key").join(result, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))


def _side_by_side(classes: DataFrame, columns: int, search: int, threshold: float) -> DataFrame:
    """Pairs that follow closely in one of several random orders.

    A vector's place in an order is given by the signs of random projections. Ranges
    of an order are cut anywhere, so that a dense region fills no task alone.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = np.random.default_rng(search).standard_normal((columns, ORDERS * ORDER_BITS))
        bits = 1 << np.arange(ORDER_BITS - 1, -1, -1, dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                signs = (directions(part.column(1), columns) @ planes > 0).reshape(part.num_rows, ORDERS, ORDER_BITS)
                places = signs @ bits + (np.arange(ORDERS, dtype=np.int64) << ORDER_BITS)
                take = np.repeat(np.arange(part.num_rows), ORDERS)
                yield pa.RecordBatch.from_arrays([pa.array(places.ravel()), part.column(0).take(pa.array(take)),
                                                  part.column(1).take(pa.array(take))], ["place", "key", "vector"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for at in range(0, batch.num_rows, SIDE_BY_SIDE):
                part = batch.slice(at, SIDE_BY_SIDE)
                now = part.column(1).to_numpy(), directions(part.column(2), columns)
                ids, rows = now if last is None else (np.append(last[0], now[0]), np.concatenate([last[1], now[1]]))
                yield _top_pairs(ids, rows, threshold)
                last = now

    placed = classes.select("key", "vector").mapInArrow(place, "place long, key long, vector array<double>")
    ordered = placed.repartitionByRange("place", "key").sortWithinPartitions("place", "key")
    return ordered.mapInArrow(compare, _PAIRS)


def _top_pairs(ids: np.ndarray, rows: np.ndarray, threshold: float) -> pa.RecordBatch:
    """Each vector's nearest others among these, if they are worth keeping, and links that join all that are linked."""
    cosines = rows @ rows.T
    cosines[ids[:, None] == ids] = -1
    joined = forest(len(ids), lambda i, rest: cosines[i, rest] >= threshold)
    near = cosines >= WORTH_KEEPING
    if len(ids) > NEIGHBOURS:
        near &= cosines >= np.partition(cosines, -NEIGHBOURS, axis=1)[:, -NEIGHBOURS, None]
    near[joined[0], joined[1]] = True
    a, b = np.nonzero(near)
    return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b]), pa.array(cosines[a, b])], ["a", "b", "cosine"])


def _nearest(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The nearest neighbours of every vector in its component, and as many outside, seen from both sides."""
    both = pairs.union(pairs.select("b", "a", "cosine")).groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    both = (both.join(groups.select(F.col("node").alias("a"), F.col("component").alias("own")), "a", "left")
            .join(groups.select(F.col("node").alias("b"), F.col("component").alias("other")), "b", "left"))
    inside = F.coalesce(F.col("own") == F.col("other"), F.lit(False))
    order = Window.partitionBy("a", "inside").orderBy(F.desc("cosine"), "b")
    return (both.withColumn("inside", inside).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= NEIGHBOURS).select("a", "b", "cosine"))


def _introduced(lists: DataFrame, classes: DataFrame, columns: int, threshold: float) -> DataFrame:
    """Pairs among the neighbours of each vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["a"]):
            ids, rows = table.column("b").to_numpy(), directions(table.column("vector"), columns)
            for at, end in zip(starts[:-1], starts[1:]):
                yield _top_pairs(ids[at:end], rows[at:end], threshold)

    told = lists.select("a", "b").join(classes.select(F.col("key").alias("b"), "vector"), "b").select("a", "b", "vector")
    return by_group(told, "a").mapInArrow(run, _PAIRS)


def _audit(classes: DataFrame, groups: DataFrame, columns: int, threshold: float, search: int) -> DataFrame:
    """Links between components that a comparison of some vectors with all others finds.

    The number of audited vectors is fixed; new ones are drawn for every search.
    """
    grouped = classes.select("key", "vector").join(groups.withColumnRenamed("node", "key"), "key", "left").select(
        "key", "vector", F.coalesce("component", "key").alias("group"))
    drawn = grouped.orderBy(F.xxhash64("key", F.lit(search)), "key").limit(AUDITED).toArrow()
    sample = classes.sparkSession.sparkContext.broadcast(
        (drawn["key"].to_numpy(), drawn["group"].to_numpy(), directions(drawn["vector"], columns) if len(drawn) else np.empty((0, columns))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, own, rows = sample.value
        for batch in batches:
            group = batch.column(2).to_numpy()
            near = (directions(batch.column(1), columns) @ rows.T >= threshold) & (group[:, None] != own)
            a, b = np.nonzero(near)
            yield pa.RecordBatch.from_arrays([pa.array(batch.column(0).to_numpy()[a]), pa.array(ids[b])], ["a", "b"])

    return grouped.mapInArrow(run, "a long, b long")


def _count_links(members: DataFrame, columns: int, threshold: float) -> DataFrame:
    """The number of vectors linked to each, by comparing components in blocks: key and links."""
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    tasks = in_blocks(members.join(sizes, "component"), "key", F.col("blocks"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["component", "block"]):
            ids, own, copies = (table.column(c).to_numpy() for c in ("key", "own", "copies"))
            rows, links = directions(table.column("vector"), columns), np.zeros(len(ids), np.int64)
            for at, end in zip(starts[:-1], starts[1:]):
                part = slice(at, end)
                near = rows[part] @ rows[part].T >= threshold
                np.fill_diagonal(near, False)
                if (own[part] != own[at]).any():  # two blocks meet; each meets itself in another task
                    near &= own[part][:, None] != own[part]
                links[part] = near @ copies[part]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links)], ["key", "links"])

    grouped = by_group(tasks.select("component", "block", "own", "key", "copies", "vector"), "component", "block")
    return grouped.mapInArrow(run, "key long, links long").groupBy("key").agg(F.sum("links").alias("links"))
