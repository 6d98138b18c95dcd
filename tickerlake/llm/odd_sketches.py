"""Near-duplicate documents: MinHash samples folded into odd sketches.

Every document's MinHash samples are cut into bands; documents that agree on a
band are candidates. The same samples are folded into a bitmap of parities, the
odd sketch: the bits in which two bitmaps differ estimate how many samples
differ, most precisely for similar documents. Within a band's bucket only
documents whose sketches are close are joined, which gives clusters that hold
every link. Inside each cluster the links are then confirmed on whole shingle
sets. Both steps return a spanning forest of the links instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.arrow_groups import by_group, fixed_rows, in_blocks, whole_groups
from tickerlake.llm.components import connected_components
from tickerlake.llm.shingles import SHINGLE_WORDS, mix, shingle_set, text_bytes
from tickerlake.llm.storage import Workspace

BANDS, BAND_ROWS = 24, 5
SKETCH_BITS = 256
#: How seldom the sketches of two linked documents may differ in too many bits.
MISSED_SKETCHES = 1e-7
#: Documents of one bucket, and bytes of shingles of one cluster, that a single task compares.
BUCKET_BLOCK = 8192
CLUSTER_BLOCK_BYTES = 32 << 20

_SAMPLES = BANDS * BAND_ROWS
_SALTS = mix(np.arange(1, _SAMPLES + 1, dtype=np.uint64))
#: Odd factors reorder the upper halves of the hashes, each in its own way.
_FACTORS = (_SALTS >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)


def near_duplicates(docs: DataFrame, percent: int = 85, words: int = SHINGLE_WORDS, *,
                    bucket_block: int = BUCKET_BLOCK, cluster_block_bytes: int = CLUSTER_BLOCK_BYTES) -> DataFrame:
    """Groups of documents that share at least ``percent`` of their word shingles.

    Two documents are linked when 100 * |A & B| >= percent * |A | B|, for A and B
    their sets of distinct shingles of ``words`` words, with A-Z in lower case.
    Returns one row per row of ``docs``: doc_id, n_shingles, component_id (the
    smallest doc_id that links reach, itself included) and kept (whether that is
    the document itself).

    A text that is null, empty or without words has no shingles and links with
    nothing; one with fewer words has one shingle. Rows that share a doc_id are
    one document and get the same component. A null doc_id links with nothing
    and is kept, with a null component. Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    sketched = work.keep(docs.select("doc_id", "text").mapInArrow(
        _sketcher(words), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary"),
        "sketches")

    same = ["n_shingles", "set_a", "set_b"]
    known = sketched.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    classes = work.keep(known.groupBy(*same).agg(F.min(F.struct("doc_id", "bands", "sketch")).alias("first"))
                        .select(*same, "first.*"), "classes")
    copies = known.select("doc_id", *same).join(
        classes.select(*same, F.col("doc_id").alias("first_id")), same).select("doc_id", "first_id")

    clusters = work.keep(connected_components(_close_sketches(classes, bucket_block, most_differing_bits(percent)), work), "clusters")
    links = _confirmed(docs, classes, clusters, percent, words, cluster_block_bytes)
    found = connected_components(work.keep(links.union(copies), "confirmed"), work)

    result = sketched.select("doc_id", "n_shingles").join(found, F.col("doc_id") == F.col("node"), "left")
    return result.select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"))


def most_differing_bits(percent: int) -> int:
    """The bits in which sketches of documents that share ``percent`` of their shingles differ at most, but for rare cases."""
    # Every sample that differs flips two bits, one for each document; odd[k] is the probability that k bits differ.
    odd, total = np.zeros(SKETCH_BITS + 1), np.zeros(SKETCH_BITS + 1)
    odd[0], flipped, share = 1, np.arange(SKETCH_BITS + 1) / SKETCH_BITS, percent / 100
    for differing in range(_SAMPLES + 1):
        total += comb(_SAMPLES, differing) * (1 - share) ** differing * share ** (_SAMPLES - differing) * odd
        for _ in range(2):
            odd = np.append(0, (odd * (1 - flipped))[:-1]) + np.append((odd * flipped)[1:], 0)
    return int(np.flatnonzero(np.cumsum(total[::-1])[::-1] > MISSED_SKETCHES)[-1])


def _sketcher(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in batches:
            rows = [_sketch(shingle_set(data, words)) for data in text_bytes(batch.column(1))]
            n, a, b, bands, sketch = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(n, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(sketch, pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"])
    return run


def _sketch(shingles: np.ndarray) -> tuple[int, int, int, np.ndarray, bytes]:
    """Size and two checksums of a shingle set, its band keys and its odd sketch."""
    if not len(shingles):
        return 0, 0, 0, np.empty(0, np.int64), b""
    halves = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(_SAMPLES, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(halves), 1024):
        np.minimum(least, (halves[at:at + 1024] * _FACTORS).min(1), out=least)
    sample = mix(least + _SALTS)
    bands = np.zeros(BANDS, np.uint64)
    for part in sample.reshape(BANDS, BAND_ROWS).T:
        bands = mix(bands * _SALTS[0] + part)
    parity = np.bincount((sample % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return (len(shingles), int(np.add.reduce(mix(shingles)).astype(np.int64)),
            int(np.bitwise_xor.reduce(mix(shingles + _SALTS[1])).astype(np.int64)),
            bands.astype(np.int64), np.packbits(parity.astype(np.uint8)).tobytes())


def _close_sketches(classes: DataFrame, block: int, most: int) -> DataFrame:
    """A forest that joins documents of one bucket whose sketches are close."""
    from pyspark.sql import Window

    # Every band counts by itself, so its number is part of the bucket.
    rows = classes.select("doc_id", F.posexplode("bands").alias("band", "value"))
    rows = rows.select("doc_id", F.xxhash64("band", "value").alias("bucket"))
    shared = (rows.withColumn("size", F.count("*").over(Window.partitionBy("bucket"))).where(F.col("size") > 1)
              .join(classes.select("doc_id", "sketch"), "doc_id"))
    tasks = in_blocks(shared, "doc_id", F.ceil(F.col("size") / block))
    return by_group(tasks.select("bucket", "block", "doc_id", "sketch"), "bucket", "block").mapInArrow(
        lambda batches: _join_close(batches, most), "a long, b long")


def _join_close(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    for table, starts in whole_groups(batches, ["bucket", "block"]):
        ids = table.column("doc_id").to_numpy()
        bits = fixed_rows(table.column("sketch"), "u8")
        first = np.repeat(starts[:-1], np.diff(starts))
        near = np.bitwise_count(bits ^ bits[first]).sum(1) <= most
        near[starts[:-1]] = False
        found = [np.stack([ids[near], ids[first[near]]])]
        apart = np.add.reduceat(~near, starts[:-1])
        for g in np.flatnonzero(apart > 1):
            at, end = starts[g], starts[g + 1]
            own = bits[at:end]
            links = forest(end - at, lambda i, rest, own=own: np.bitwise_count(
                own[rest] ^ own[i]).sum(1) <= most)
            found.append(ids[at + links])
        yield _links(found)


def forest(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """A spanning forest of n items, as two rows of positions.

    ``linked(i, rest)`` tells which of the items ``rest`` are linked to item i.
    Items already reached are compared no more: a group of copies costs one pass.
    """
    rest, links = np.arange(n), []
    while len(rest):
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            i = waiting.pop()
            near = linked(i, rest)
            reached, rest = rest[near], rest[~near]
            links.append(np.stack([reached, np.full(len(reached), i)]))
            waiting.extend(reached)
    return np.concatenate(links, 1) if links else np.empty((2, 0), np.int64)


def _links(found: list[np.ndarray]) -> pa.RecordBatch:
    a, b = np.concatenate(found, 1)
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _confirmed(docs: DataFrame, classes: DataFrame, clusters: DataFrame, percent: int, words: int,
               block_bytes: int) -> DataFrame:
    """A forest of the links that whole shingle sets confirm, cluster by cluster."""
    sizes = (clusters.join(classes.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
             .groupBy("component").agg(F.ceil(F.sum("n_shingles") * 8 / block_bytes).alias("blocks")))
    members = clusters.join(sizes, "component")
    texts = docs.select("doc_id", "text").join(members.withColumnRenamed("node", "doc_id"), "doc_id")

    def sets(batches):
        for batch in batches:
            found = [shingle_set(data, words).tobytes() for data in text_bytes(batch.column(3))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.binary())],
                                             ["cluster", "blocks", "doc_id", "shingles"])

    def confirm(batches):
        for table, starts in whole_groups(batches, ["cluster", "block"]):
            ids = table.column("doc_id").to_numpy()
            shingles = table.column("shingles")
            found = [np.empty((2, 0), np.int64)]
            for at, end in zip(starts[:-1], starts[1:]):
                own = [np.frombuffer(x, np.uint64) for x in shingles.slice(at, end - at).to_pylist()]
                found.append(ids[at + shared_forest(own, percent)])
            yield _links(found)

    whole = texts.select("component", F.col("blocks").cast("long").alias("blocks"), "doc_id", "text").mapInArrow(
        sets, "cluster long, blocks long, doc_id long, shingles binary")
    tasks = in_blocks(whole, "doc_id", F.col("blocks")).select("cluster", "block", "doc_id", "shingles")
    return by_group(tasks, "cluster", "block").mapInArrow(confirm, "a long, b long")


def shared_forest(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A spanning forest of the sets that share at least percent of their union."""
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        near = len(sets[0]) and 100 * both >= percent * (len(sets[0]) + len(sets[1]) - both)
        return np.array([[1], [0]]) if near else np.empty((2, 0), np.int64)
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
    starts = np.append(0, np.cumsum(sizes))
    marked = np.zeros(codes.max(initial=-1) + 1, bool)
    held = {"ids": np.arange(len(sets)), "codes": codes, "starts": starts[:-1]}

    def linked(i: int, rest: np.ndarray) -> np.ndarray:
        if 2 * len(rest) < len(held["ids"]):  # compare with what is left only
            parts = [codes[starts[k]:starts[k + 1]] for k in rest]
            held.update(ids=rest, codes=np.concatenate(parts), starts=np.append(0, np.cumsum(sizes[rest]))[:-1])
        own = codes[starts[i]:starts[i + 1]]
        marked[own] = True
        both = np.zeros(len(sets), np.int64)
        both[held["ids"]] = np.add.reduceat(marked[held["codes"]], held["starts"], dtype=np.int64)
        marked[own] = False
        return 100 * both[rest] >= percent * (sizes[i] + sizes[rest] - both[rest])

    return forest(len(sets), linked)
