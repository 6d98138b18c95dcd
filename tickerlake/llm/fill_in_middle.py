"""Fill-in-the-middle: texts cut in three, the middle moved to the end.

A model learns to fill a gap when it sees what stands before and after it first.
Cuts fall between units: a word with the white space before it, or white space
that ends a text. A Fenwick tree over fixed blocks of the text's bytes holds how many
units end and how many characters begin in each, so that a cut is found by a descent to
its block and a look into that block alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.arrow_groups import small_slices, text_bytes

#: What opens the prefix, the suffix and the middle in a rearranged text.
MARKERS = ("<P>", "<S>", "<M>")
#: Bytes of text that one leaf of the tree counts.
BLOCK = 256

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 42, percent: int = 50,
                   suffix_first_percent: int = 80) -> DataFrame:
    """Rearrange ``percent`` of the texts; the key and the seed alone decide which, and where they are cut.

    Returns one row per row of ``docs``: the key, n (units), form, prefix_chars,
    middle_chars and output. Of the rearranged texts, ``suffix_first_percent`` have the
    form spm (suffix, prefix, middle) and the others psm. Texts that are null, empty or hold a
    marker stay as they are (a null one as an empty one), as do those not chosen: form plain,
    without the two lengths. Either part can be empty. Rows with the same key, or with
    none, are cut at the same shares of their units. Other columns aren't kept.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{key}`").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]
    form = (F.when(draws[2] % 100 >= percent, "plain").when(draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm"))
    source = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"),
                         form.alias("form"), draws[0].alias("one"), draws[1].alias("other"))
    added = "n long, form string, prefix_chars long, middle_chars long, output string"
    cut = source.mapInArrow(_rearrange, f"key {source.schema['key'].dataType.simpleString()}, {added}")
    return cut.withColumnRenamed("key", key)


def restored_text(output: Column, form: Column) -> Column:
    """The text that a rearranged one was made from."""
    def part(marker: str) -> Column:
        found = F.split_part(output, F.lit(marker), F.lit(2))
        for other in MARKERS:
            if other != marker:
                found = F.split_part(found, F.lit(other), F.lit(1))
        return found

    prefix, suffix, middle = map(part, MARKERS)
    return F.when(form == "plain", output).otherwise(F.concat(prefix, middle, suffix))


class BlockCounts:
    """Fenwick tree of the unit ends and character starts in each block of some bytes.

    ``ends`` and ``begins`` mark the bytes that end a unit and that begin a character.
    All methods take arrays, with one search or position in each entry.
    """

    def __init__(self, ends: np.ndarray, begins: np.ndarray):
        self.blocks = -(-len(ends) // BLOCK) + 1  # one more, so that a position after the last byte has a block
        self.marks = np.zeros((2, self.blocks * BLOCK), bool)
        self.marks[0, :len(ends)], self.marks[1, :len(begins)] = ends, begins
        self.marks = self.marks.reshape(2, self.blocks, BLOCK)
        self.tree = np.zeros((2, self.blocks + 1), np.int64)
        self.tree[:, 1:] = np.count_nonzero(self.marks, axis=2)
        step = 1
        while step < self.blocks:  # a node adds up those below it, from the leaves on
            upper = self.tree[:, 2 * step::2 * step]
            upper += self.tree[:, step::2 * step][:, :upper.shape[1]]
            step *= 2

    def before(self, at: np.ndarray) -> np.ndarray:
        """How many units end, and how many characters begin, before each position: an array of two rows."""
        block, rest = np.divmod(at, BLOCK)
        found = np.count_nonzero(self.marks[:, block] & (np.arange(BLOCK) < rest[:, None]), axis=2)
        node = block.copy()
        while node.any():
            found = found + self.tree[:, node]  # node 0 counts nothing
            node &= node - 1
        return found

    def end_of(self, number: np.ndarray) -> np.ndarray:
        """The position after the unit with each number, counted from 1."""
        node, left = np.zeros(len(number), np.int64), number.copy()
        step = 1 << self.blocks.bit_length()
        while step:
            ahead = np.minimum(node + step, self.blocks)
            go = (node + step <= self.blocks) & (self.tree[0, ahead] < left)
            left -= np.where(go, self.tree[0, ahead], 0)
            node += np.where(go, step, 0)
            step //= 2
        passed = np.cumsum(self.marks[0, node], axis=1, dtype=np.int16) >= left[:, None]
        return node * BLOCK + passed.argmax(axis=1) + 1


def _rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in small_slices(whole, 1)):
        key, text, form, one, other = batch.columns
        marked = pc.or_(pc.equal(pc.binary_length(text), 0), pc.match_substring(text, MARKERS[0]))
        for marker in MARKERS[1:]:
            marked = pc.or_(marked, pc.match_substring(text, marker))
        form = pc.if_else(marked, "plain", form)
        plain = pc.equal(form, "plain").to_numpy(zero_copy_only=False)

        data, edges = text_bytes(text)
        counts = BlockCounts(unit_ends(data, edges), (data & 0xC0) != 0x80)
        (units, chars) = counts.before(edges)
        n = np.diff(units)
        draws = np.sort(np.stack([one.to_numpy(), other.to_numpy()]) % (n + 1), axis=0)
        chosen = np.flatnonzero(~plain)
        places = [edges[chosen]]
        for draw in draws[:, chosen]:
            found = places[0].copy()
            found[draw > 0] = counts.end_of((units[chosen] + draw)[draw > 0])
            places.append(found)
        reached = np.stack([chars[chosen], *(counts.before(p)[1] for p in places[1:])])
        lengths = np.zeros((2, len(n)), np.int64)
        lengths[:, chosen] = np.diff(reached, axis=0)

        raw, output, forms = data.tobytes(), text.view(pa.binary()).to_pylist(), form.to_pylist()
        for row, start, first, second in zip(chosen.tolist(), *(p.tolist() for p in places)):
            parts = raw[start:first], raw[second:edges[row + 1]], raw[first:second]
            prefix, suffix, middle = (m.encode() + p for m, p in zip(MARKERS, parts))
            output[row] = (suffix + prefix if forms[row] == "spm" else prefix + suffix) + middle
        yield pa.RecordBatch.from_arrays(
            [key, pa.array(n), form, *(pa.array(x, mask=plain) for x in lengths), pa.array(output, pa.binary()).view(pa.string())],
            ["key", "n", "form", "prefix_chars", "middle_chars", "output"])


def unit_ends(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Marks the last byte of every unit: before white space that follows a word, and at a text's end."""
    space = _SPACE[data]
    ends = np.zeros(len(data), bool)
    ends[:-1] = ~space[:-1] & space[1:]
    ends[edges[1:][np.diff(edges) > 0] - 1] = True
    return ends
