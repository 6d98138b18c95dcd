"""How much the sources of a language differ in their choice of terms.

Counting terms is most of the work. Each task packs the terms of a few megabytes of text
into fixed widths: up to 8 bytes in one 64-bit word, up to 16 in two, which a radix sort
orders by their 16-bit digits; longer terms go to buckets by length that are sorted as bytes.
Equal terms then stand together, and their runs are counted. Only such counts leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.arrow_groups import small_slices, text_bytes
from tickerlake.llm.storage import Workspace

#: Shares are whole billionths, so that all arithmetic is exact.
SCALE = 10**9
#: Text that a task packs at once, in bytes. A longer text is counted in parts.
PACKED_BYTES = 4 << 20
#: Shares that one task compares at once: sources times terms.
COMPARED_SHARES = 1_000_000

#: Bytes of terms: letters, and all of characters beyond ASCII. Capitals count as small letters.
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[0x41:0x5B] += 32


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """Compare each source of a language with the others, and with the language as a whole.

    ``docs`` has text, lang and source; a null counts as an empty string. A language's terms
    are those in at least ``least_docs`` of its documents. A source's share of a term is
    1 + floor(SCALE * (count + 1) / (all counts + number of terms)), so that terms it
    lacks count too. Two shares p and q differ by floor((p - q)^2 / q).

    Returns lang, source, part, item, value and rank, which counts from 1 in each source and part,
    largest value first. In part ``pair`` the item is another source of the language and the value
    the sum over all terms, with q the other source's shares. In part ``term`` items are the ``top`` terms of
    the source that it uses more than its language does. Repeated documents count each time.
    A source without terms has pairs but no terms; one alone in its language has no pairs.
    """
    work = Workspace(docs.sparkSession, "divergence")
    named = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = work.keep(count_terms(named), "terms")
    usual = (counted.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
             .where(F.col("docs") >= least_docs).drop("docs"))
    used = work.keep(counted.join(usual, ["lang", "term"]), "kept-terms")

    languages = named.groupBy("lang").agg(F.count_distinct("source").alias("sources"))
    vocabulary = used.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = work.keep(
        named.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang")
        .join(vocabulary, "lang", "left").na.fill(0)
        .withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1), "sources")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value",
                                            F.row_number().over(order).alias("rank"))
    shares = used.join(sources, ["lang", "source"]).withColumn("p", share("n", "total", "terms"))
    above = (shares.withColumn("q", share("lang_n", "lang_total", "terms")).where("p > q")
             .select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value")))
    return ranked(_compare_sources(shares, sources), "pair").union(ranked(above, "term").where(F.col("rank") <= top))


def share(count: str, total: str, terms: str) -> Column:
    """The share of a term with that count, in whole billionths and never 0."""
    return F.expr(f"1 + {SCALE}BD * cast({count} + 1 as decimal(20, 0)) div cast({total} + {terms} as decimal(20, 0))")


def count_terms(docs: DataFrame) -> DataFrame:
    """For each lang, source and term: n (occurrences) and docs (documents that hold it)."""
    parts = docs.select("lang", "source", "text").mapInArrow(_count_batches, "lang string, source string, term string, n long, docs long")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _compare_sources(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """For every two sources of a language the sum of differences, over blocks of terms.

    A block holds every source's shares of some of the terms, so that a language of any size is
    dealt among many tasks, and a task returns one sum for each pair instead of one for each term.
    """
    blocks = F.ceil(F.greatest(F.lit(1), F.col("terms") * F.col("sources") / COMPARED_SHARES)).cast("int")
    block = F.pmod(F.xxhash64("term"), blocks).cast("int")
    lacking = sources.select("lang", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), "number", F.lit(None).cast("string").alias("term"),
                             F.when(F.col("terms") > 0, F.expr(f"1 + {SCALE} div greatest(total + terms, 1)")).otherwise(1).alias("p"))
    rows = shares.select("lang", block.alias("block"), "number", "term", "p").union(lacking)
    sums = (rows.groupBy("lang", "block").applyInArrow(_compare_block, "lang string, one int, other int, value long")
            .groupBy("lang", "one", "other").agg(F.sum("value").alias("value")))
    name = lambda number, column: sources.select("lang", F.col("number").alias(number), F.col("source").alias(column))
    return sums.join(name("one", "source"), ["lang", "one"]).join(name("other", "item"), ["lang", "other"])


def _compare_block(rows: pa.Table) -> pa.Table:
    number, p = (rows.column(c).to_numpy() for c in ("number", "p"))
    terms = rows.column("term").combine_chunks().dictionary_encode()
    lacks = terms.is_null().to_numpy(zero_copy_only=False)
    table = np.empty((lacks.sum(), len(terms.dictionary)), np.int64)
    table[number[lacks]] = p[lacks, None]  # what a source without a term has of it
    table[number[~lacks], terms.indices.drop_null().to_numpy()] = p[~lacks]
    one, other = np.nonzero(~np.eye(len(table), dtype=bool))
    value = np.array([((own - table) ** 2 // table).sum(axis=1) for own in table])
    return pa.table({"lang": pa.repeat(rows.column("lang")[0], len(one)), "one": pa.array(one, pa.int32()),
                     "other": pa.array(other, pa.int32()), "value": value[one, other]})


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in small_slices(whole, 2, PACKED_BYTES)):
        data, edges = text_bytes(batch.column(2))
        group, names = _groups(batch)
        long = np.diff(edges) > PACKED_BYTES
        # All ordinary texts at once; a very long one by itself, in parts that hold whole terms.
        if not long.all():
            inside = np.repeat(~long, np.diff(edges))
            yield from _named(_count_texts(data[inside], np.append(0, np.cumsum(np.diff(edges)[~long])), group[~long]), names)
        for row in np.flatnonzero(long):
            text, zero = data[edges[row]:edges[row + 1]], np.zeros(1, np.int64)
            found = pa.concat_tables(_count_texts(part, np.array([0, len(part)]), zero) for part in _whole_term_parts(text))
            found = found.group_by("term").aggregate([("group", "min"), ("n", "sum"), ("docs", "max")])
            yield from _named(found.rename_columns({"group_min": "group", "n_sum": "n", "docs_max": "docs"}), names.slice(group[row], 1))


def _groups(batch: pa.RecordBatch) -> tuple[np.ndarray, pa.Table]:
    """The number of each row's lang and source, and the table of those."""
    rows = pa.Table.from_batches([batch.select([0, 1])]).append_column("row", pa.array(np.arange(batch.num_rows)))
    names = rows.group_by(["lang", "source"]).aggregate([("row", "list")])
    lists = names.column("row_list").combine_chunks()
    group = np.empty(batch.num_rows, np.int64)
    group[lists.flatten().to_numpy()] = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    return group, names.select(["lang", "source"])


def _named(found: pa.Table, names: pa.Table) -> list[pa.RecordBatch]:
    """Counted terms with the lang and source of their group instead of its number."""
    named = names.take(found.column("group"))
    for column in ("term", "n", "docs"):
        named = named.append_column(column, found.column(column))
    return named.combine_chunks().to_batches()


def _whole_term_parts(text: np.ndarray) -> Iterator[np.ndarray]:
    at = 0
    while at < len(text):
        end = at + PACKED_BYTES
        while end < len(text) and _LETTER[text[end]]:  # never inside a term
            end += 1
        yield text[at:end]
        at = end


def _count_texts(data: np.ndarray, edges: np.ndarray, group: np.ndarray) -> pa.Table:
    """Runs of equal terms in the same group: group, term, n and docs. Texts follow each other in ``data``."""
    letter = _LETTER[data]
    first, last = letter.copy(), letter.copy()
    first[1:] &= ~letter[:-1]
    last[:-1] &= ~letter[1:]
    inner = edges[1:-1][(edges[1:-1] > 0) & (edges[1:-1] < len(data))]
    first[inner], last[inner - 1] = letter[inner], letter[inner - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    doc = np.searchsorted(edges, start, "right") - 1
    by_group = radix_order([group[doc].astype(np.uint64)])
    start, size, doc = start[by_group], (end - start)[by_group], doc[by_group]

    data = np.append(_SMALL[data], np.zeros(16, np.uint8))
    words = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))  # the 8 bytes from every position on
    found = []
    width, least = 8, 0
    while least < size.max(initial=0):
        rows = np.flatnonzero((size > least) & (size <= width))
        if len(rows):
            if width <= 16:
                keys = [_cut(words[start[rows] + at], size[rows] - at) for at in range(0, width, 8)]
                order = radix_order(keys)
            else:
                keys = [_padded(data, start[rows], size[rows], width)]
                order = np.argsort(keys[0], kind="stable")
            found.append(_runs([k[order] for k in keys], rows[order], start, size, doc, group, data))
        least, width = width, width * 2
    return pa.concat_tables(found) if found else pa.table({"group": pa.array([], pa.int64()), "term": pa.array([], pa.string()),
                                                           "n": pa.array([], pa.int64()), "docs": pa.array([], pa.int64())})


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """The stable order of keys that consist of 64-bit words, most significant first.

    Passes over their 16-bit digits from the last on; numpy sorts such short integers by radix.
    """
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in range(0, 64, 16):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _cut(words: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Words without the bytes that lie behind a term's end."""
    unused = 8 * (8 - np.clip(size, 1, 8)).astype(np.uint64)
    return words.astype(np.uint64) >> unused << unused


def _padded(data: np.ndarray, start: np.ndarray, size: np.ndarray, width: int) -> np.ndarray:
    cells = np.zeros((len(start), width), np.uint8)
    cells[np.arange(width) < size[:, None]] = data[_positions(start, size)]
    return cells.view(f"S{width}")[:, 0]


def _positions(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places of all bytes of some terms, one term after the other."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def _runs(keys: list[np.ndarray], rows: np.ndarray, start: np.ndarray, size: np.ndarray, doc: np.ndarray,
          group: np.ndarray, data: np.ndarray) -> pa.Table:
    new = np.ones(len(rows), bool)
    own, doc = group[doc[rows]], doc[rows]
    new[1:] = own[1:] != own[:-1]
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    new_doc = new.copy()
    new_doc[1:] |= doc[1:] != doc[:-1]
    at = np.flatnonzero(new)
    start, size = start[rows[at]], size[rows[at]]
    offsets = np.append(0, np.cumsum(size)).astype(np.int32)
    term = pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(data[_positions(start, size)])])
    return pa.table({"group": own[at], "term": term, "n": np.diff(np.append(at, len(rows))), "docs": np.add.reduceat(new_doc.astype(np.int64), at)})
