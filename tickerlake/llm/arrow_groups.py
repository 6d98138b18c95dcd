"""Whole groups out of sorted Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def by_group(df: DataFrame, *keys: str) -> DataFrame:
    """Bring the rows of each key together, one group after the other."""
    return df.repartition(*keys).sortWithinPartitions(*keys)


def widened(schema: StructType, added: str) -> StructType:
    """The schema with the added columns, given as DDL, at its end."""
    return StructType([*schema.fields, *StructType.fromDDL(added).fields])


def small_slices(batch: pa.RecordBatch, column: int, size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in parts with about ``size`` bytes of text each; a longer text is a part of its own."""
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    parts = np.cumsum(lengths) // size
    edges = [0, *(np.flatnonzero(parts[1:] != parts[:-1]) + 1), batch.num_rows]
    for at, end in zip(edges[:-1], edges[1:]):
        if end > at:
            yield batch.slice(at, end - at)


def text_bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins; the last entry is the end of all."""
    edges = np.frombuffer(text.buffers()[1], np.int32)[text.offset:text.offset + len(text) + 1].astype(np.int64)
    held = text.buffers()[2]
    data = np.frombuffer(held, np.uint8)[edges[0]:edges[-1]] if held is not None else np.zeros(0, np.uint8)
    return data, edges - edges[0]


def in_blocks(rows: DataFrame, item: str, blocks: Column) -> DataFrame:
    """Deal the rows of a group into blocks, and repeat each block for every block it meets.

    A group of one block stays as it is. Of more blocks, each two meet in a task of
    their own, so that every two rows of the group meet and no task holds it all.
    Adds own (the row's block), other (the one it meets) and block (their pair).
    """
    blocks = F.greatest(F.lit(1), blocks).cast("int")
    own = F.pmod(F.xxhash64(item, F.lit(17)), blocks).cast("int")
    meets = F.when(blocks == 1, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), blocks - 1))
    return (rows.withColumn("own", own).withColumn("other", F.explode(meets))
            .withColumn("block", F.least("own", "other") * F.lit(1 << 31).cast("long") + F.greatest("own", "other")))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold only whole groups, each with the row at which every group starts.

    The batches must come from ``by_group``. The last entry of the starts is the
    table's length. Only the last, unfinished group waits for the next batch.
    """
    waiting: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        starts = _starts(table, keys)
        if waiting and not _same(waiting[-1], table, keys):
            yield _closed(waiting, keys)
            waiting = []
        if len(starts) > 1:
            yield _closed([*waiting, table.slice(0, starts[-1])], keys)
            waiting = []
        waiting.append(table.slice(starts[-1]))
    if waiting:
        yield _closed(waiting, keys)


def _closed(parts: list[pa.Table], keys: list[str]) -> tuple[pa.Table, np.ndarray]:
    table = pa.concat_tables(parts).combine_chunks()
    return table, np.append(_starts(table, keys), table.num_rows)


def _starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for key in keys:
        values = table.column(key).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _same(before: pa.Table, after: pa.Table, keys: list[str]) -> bool:
    return all(before.column(k)[-1].as_py() == after.column(k)[0].as_py() for k in keys)


def fixed_rows(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    """A column of equally long binary values as a matrix with a row for each."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(array, pa.ChunkedArray):
        array = array.chunk(0)
    offsets = np.frombuffer(array.buffers()[1], np.int32)[array.offset:array.offset + len(array) + 1]
    data = np.frombuffer(array.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data.view(dtype).reshape(len(array), -1)
