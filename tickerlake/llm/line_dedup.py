"""Fuzzy line deduplication: MinHash over character shingles.

Spark splits, deals and joins the lines; signatures and shingle sets are counted in
numpy over Arrow batches, since forty-odd minima for every character cost DataFrame
functions several times as much.

Lines are compared by the shingles of characters that begin at each of their
characters. Banded MinHash signatures put similar lines into common buckets, and a
bit of many hashes goes along to tell chance meetings. Bands are wide, so that the lines
which meet by chance stay few however many there are, and only some bands are
shuffled at a time. In each bucket the lines are
first compared with one of them, the leader, so that a large group of near copies
costs one comparison a line; only pairs that are still apart are compared in
full. Confirmed pairs are joined by a distributed union-find, and of every
component only the first line in the corpus stays.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.arrow_groups import small_slices, text_bytes, widened
from tickerlake.llm.components import connected_components
from tickerlake.llm.shingles import character_shingles, mix
from tickerlake.llm.storage import Workspace

SHINGLE_CHARACTERS = 5
#: Of pairs with a similarity of 0.8, 99.8 % agree on a band; of those with 0.1, 2 in 100,000.
BANDS, BAND_ROWS = 20, 6
#: So many bands are shuffled at once.
BANDS_AT_ONCE = 5
BUCKETS = [f"bucket_{band}" for band in range(BANDS)]
SIMILARITY = 0.8
#: A bit of so many hashes goes along with a line's buckets.
SKETCH_BITS = 64
#: White space that doesn't count at a line's ends; what newlines of other systems leave there too.
BLANKS = " \t\r\f\v"
#: Pairs that are still apart are compared in full once there are so few for each line of a bucket.
PAIRS_PER_LINE = 16
#: Bytes of lines whose hashes are worked on at once, so that they stay in a processor's cache.
SLICE_BYTES = 1 << 17
#: A table is broadcast if it holds at most so many numbers; beyond it both sides are shuffled.
MOST_BROADCAST_NUMBERS = 4_000_000


def drop_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY, text: str = "text") -> DataFrame:
    """Remove every line that repeats an earlier one, word for word or nearly.

    Lines are what newlines separate; case and white space at their ends don't
    count. Two lines are linked if their shingle sets have a Jaccard similarity of
    ``similarity`` or more. Of all lines that links connect, the one in the document
    with the smallest doc_id stays, there the first.

    Returns all rows and columns of ``docs`` with the new text, and ``lines_removed``.
    Blank lines stay. Null texts stay null, and a text can become empty. Rows with the
    same doc_id and text count as one document and stay alike; a null doc_id comes
    before all others. A column ``lines_removed`` is replaced.
    """
    work = Workspace(docs.sparkSession, "line-dedup")
    rows = docs.select(F.col("doc_id").alias("doc"), F.xxhash64("doc_id", text).alias("row"), F.col(f"`{text}`").alias("text"))
    lines = (rows.select("doc", "row", F.posexplode(F.split("text", "\n")).alias("at", "line"))
             .withColumn("line", F.lower(F.trim("line", F.lit(BLANKS)))).where("line != ''").withColumn("key", F.xxhash64("line")))

    signed = work.keep(lines.select("doc", "row", "at", "key", "line").mapInArrow(
        _signatures, widened(lines.select("doc", "row", "at", "key").schema, f"bits long, {', '.join(f'{b} long' for b in BUCKETS)}")), "signatures")
    parts = [work.keep(_shared_buckets(signed, BUCKETS[k:k + BANDS_AT_ONCE]), "buckets") for k in range(0, BANDS, BANDS_AT_ONCE)]
    buckets = reduce(DataFrame.union, parts)
    shared = _bounded(buckets.select("key").distinct(), F.lit(1))
    texts = work.keep(lines.select("key", "line").join(shared, "key", "left_semi").distinct(), "lines")
    alike = _similar_lines(texts, buckets, similarity, work)
    for table in (texts, *parts):
        work.drop(table)

    # Copies share their key; near copies share a component.
    places = signed.join(alike.select(F.col("node").alias("key"), "component"), "key", "left").select(
        "row", F.struct("doc", "row", "at").alias("place"), F.coalesce("component", "key").alias("group"))
    places = work.keep(places, "places")
    work.drop(signed)
    first = places.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    repeated = places.join(first, "group").where(F.col("place") != F.col("first"))
    gone = work.keep(repeated.groupBy("row").agg(F.collect_set("place.at").alias("gone")), "repeated")
    work.drop(places)

    columns = [c for c in docs.columns if c.lower() != "lines_removed"]
    joined = docs.withColumn("_row", F.xxhash64("doc_id", text)).join(
        _bounded(gone.select(F.col("row").alias("_row"), F.col("gone").alias("_gone")), F.size("_gone") + 1), "_row", "left")
    left = F.when(F.col("_gone").isNull(), F.col(f"`{text}`")).otherwise(_without(F.split(text, "\n"), F.col("_gone")))
    return joined.select(*[(left if c == text else F.col(f"`{c}`")).alias(c) for c in columns],
                         F.coalesce(F.size("_gone"), F.lit(0)).alias("lines_removed"))


def _without(lines: Column, gone: Column) -> Column:
    """The lines at all other places, joined again."""
    stay = lambda x: F.transform(F.array_except(F.sequence(F.lit(0), F.size(x) - 1), gone), lambda k: F.get(x, k))
    return F.array_join(F.transform(F.array(lines), stay)[0], "\n")


def _bounded(table: DataFrame, numbers: Column) -> DataFrame:
    """Broadcast a table if its rows hold few enough numbers in all; else Spark shuffles."""
    held = table.agg(F.sum(numbers)).first()[0] or 0
    return F.broadcast(table) if held <= MOST_BROADCAST_NUMBERS else table


def _shared_buckets(signed: DataFrame, bands: list[str]) -> DataFrame:
    """(bucket, key, bits) of the lines that agree with another line on one of these bands."""
    rows = signed.where("bits IS NOT NULL").select("key", "bits", F.explode(F.array(*bands)).alias("bucket"))
    met = Window.partitionBy("bucket")
    rows = rows.withColumn("least", F.min("key").over(met)).withColumn("most", F.max("key").over(met))
    return rows.where("least < most").select("bucket", "key", "bits").distinct()


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line's place and key with its sketch and buckets; copies of a line within a batch have these only once."""
    draw = random.Random(BANDS * BAND_ROWS)
    # An odd factor puts the lower halves of the products into another order each time.
    factors = [np.uint32(draw.randrange(1, 1 << 32, 2)) for _ in range(BANDS * BAND_ROWS)]
    for batch in batches:
        if not batch.num_rows:
            continue
        _, once = np.unique(batch.column("key").to_numpy(), return_index=True)
        copies = np.ones(batch.num_rows, bool)
        copies[once] = False
        found = np.zeros((1 + BANDS, batch.num_rows), np.uint64)
        parts = small_slices(batch.select(["line"]).take(pa.array(once)), 0, SLICE_BYTES)
        found[:, once] = np.concatenate([_signature(part.column(0), factors) for part in parts], axis=1)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], *(pa.array(column.view(np.int64), mask=copies) for column in found)],
            names=[*batch.schema.names[:-1], "bits", *BUCKETS])


def _signature(lines: pa.Array, factors: list[np.uint32]) -> np.ndarray:
    """A row with the sketches of all lines, and one for each band with their buckets."""
    hashes, starts = character_shingles(*text_bytes(lines), SHINGLE_CHARACTERS)
    hashes = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.stack([np.minimum.reduceat(hashes * factor, starts) for factor in factors]).astype(np.uint64)
    bits = np.zeros(len(lines), np.uint64)
    for k in range(SKETCH_BITS):
        bits |= (least[k] >> np.uint64(8) & np.uint64(1)) << np.uint64(k)
    buckets = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(lines), 1)
    for row in range(BAND_ROWS):
        buckets = mix((buckets << np.uint64(1)) + least[row::BAND_ROWS] + np.uint64(1))
    return np.concatenate([bits[None], buckets])


def _most_differing(similarity: float) -> int:
    """How many bits may differ between similar lines; four standard deviations are allowed.

    A hash that two lines don't share gives them different bits half of the time.
    """
    apart = (1 - similarity) / 2
    return math.ceil(SKETCH_BITS * apart + 4 * math.sqrt(SKETCH_BITS * apart * (1 - apart)))


def _close(bits: Column, other: Column, similarity: float) -> Column:
    return F.bit_count(bits.bitwiseXOR(other)) <= _most_differing(similarity)


def _similar_lines(texts: DataFrame, buckets: DataFrame, similarity: float, work: Workspace) -> DataFrame:
    """Components of similar lines: (node, component) by key, for lines that aren't alone.

    Tables of earlier turns are deleted as soon as nothing reads them.
    """
    size = buckets.count()
    now, links, groups, apart = buckets.withColumn("group", F.col("key")), None, None, None
    for turn in range(1 << 30):
        counts = now.groupBy("bucket", "group").count().groupBy("bucket").agg(
            ((F.sum("count") * F.sum("count") - F.sum(F.col("count") * F.col("count"))) / 2).alias("pairs"))
        before, apart = apart, counts.agg(F.sum("pairs")).first()[0] or 0
        last = before is not None and (apart <= PAIRS_PER_LINE * size or 2 * apart > before)
        pairs = work.keep(_pairs_apart(now, similarity) if last else _with_leader(now, turn, similarity), "pairs")
        found = _confirmed(pairs, texts, similarity)
        used = [pairs, *(table for table in (links, groups) if table is not None), *([now] if turn else [])]
        links = work.keep(found if links is None else links.union(found), "links")
        groups = connected_components(links, work)
        if not last:
            groups = work.keep(groups, "components")
            now = work.keep(buckets.join(groups.select(F.col("node").alias("key"), "component"), "key", "left").select(
                "bucket", "key", "bits", F.coalesce("component", "key").alias("group")), "grouped")
        for table in used:
            work.drop(table)
        if last:
            return groups


def _with_leader(now: DataFrame, turn: int, similarity: float) -> DataFrame:
    """Each line with one line of its bucket, another one every turn.

    Near copies share most buckets and have the same leader in them, so that few pairs are made of each.
    """
    leaders = now.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("key", F.lit(turn)), "key", "bits", "group")).alias("lead"))
    return (now.join(leaders, "bucket").where((F.col("group") != F.col("lead.group")) & _close(F.col("bits"), F.col("lead.bits"), similarity))
            .select(F.least("key", "lead.key").alias("a"), F.greatest("key", "lead.key").alias("b")).distinct())


def _pairs_apart(now: DataFrame, similarity: float) -> DataFrame:
    """All pairs of a bucket that no chain of links connects yet."""
    other = now.select("bucket", F.col("key").alias("b"), F.col("bits").alias("other_bits"), F.col("group").alias("other"))
    return (now.join(other, "bucket").where((F.col("key") < F.col("b")) & (F.col("group") != F.col("other"))
                                             & _close(F.col("bits"), F.col("other_bits"), similarity))
            .select(F.col("key").alias("a"), "b").distinct())


def _confirmed(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough."""
    both = (pairs.join(texts.select(F.col("key").alias("a"), F.col("line").alias("line_a")), "a")
            .join(texts.select(F.col("key").alias("b"), F.col("line").alias("line_b")), "b"))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_slices(batch.select(["a", "b", "line_a", "line_b"]), 2, SLICE_BYTES):
                common, held = _shared_shingles(part.column(2), part.column(3))
                yield part.select(["a", "b"]).filter(pa.array(common >= similarity * held))

    return both.mapInArrow(similar, "a long, b long")


def _shared_shingles(one: pa.Array, other: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """How many distinct shingles the two lines of each pair share, and how many they have in all.

    A number holds a shingle's pair, its hash and, in the last bit, its side. Once
    sorted, a shingle that both lines have stands beside itself.
    """
    pair_bits = np.uint64(max(len(one) - 1, 1).bit_length())
    sides = []
    for side, lines in enumerate((one, other)):
        hashes, starts = character_shingles(*text_bytes(lines), SHINGLE_CHARACTERS)
        pairs = np.repeat(np.arange(len(one), dtype=np.uint64), np.diff(np.append(starts, len(hashes))))
        sides.append(pairs << (np.uint64(64) - pair_bits) | hashes >> (pair_bits + np.uint64(1)) << np.uint64(1) | np.uint64(side))
    found = np.sort(np.concatenate(sides))
    found = found[np.append(True, found[1:] != found[:-1])]
    twice = np.append(False, found[1:] >> np.uint64(1) == found[:-1] >> np.uint64(1))
    pairs = (found >> (np.uint64(64) - pair_bits)).astype(np.int64)
    common = np.bincount(pairs[twice], minlength=len(one))
    return common, np.bincount(pairs, minlength=len(one)) - common
