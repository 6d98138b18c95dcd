"""Which licences texts name, and how much those restrict reuse.

An Aho-Corasick automaton reads all texts of a batch once, as words with single spaces, and
finds notice phrases and identifier tags. The expression after a tag, such as
``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND CC-BY-4.0``, is read by a shunting yard.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.arrow_groups import small_slices, text_bytes

#: Notices whose places are counted, by their words in small letters.
BASE_NOTICES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Further notices, which only add labels.
FURTHER_NOTICES = {
    "gnu lesser general public license": "lgpl", "gnu affero general public license": "agpl", "mozilla public license": "mpl",
    "eclipse public license": "epl", "bsd license": "bsd", "isc license": "isc", "boost software license": "bsl",
    "cc by sa": "cc-by-sa", "cc by nc": "cc-by-nc", "cc by nd": "cc-by-nd", "cc by nc sa": "cc-by-nc-sa", "cc by nc nd": "cc-by-nc-nd",
    "creative commons zero": "cc0", "released into the public domain": "public-domain", "all rights reserved": "proprietary"}
#: Tags before a licence expression.
TAGS = ("SPDX-License-Identifier", "License-Expression")

#: How much the licences of a family restrict reuse; what isn't listed counts as 1.
RESTRICTION = {
    **dict.fromkeys(("public-domain", "cc0", "unlicense", "0bsd", "mit-0"), 0.0),
    **dict.fromkeys(("mit", "bsd", "isc", "apache", "bsl", "zlib", "psf", "cc-by"), 0.25),
    **dict.fromkeys(("lgpl", "mpl", "epl", "cddl"), 0.5),
    **dict.fromkeys(("gpl", "agpl", "cc-by-sa"), 0.75)}
#: An exception permits more than its licence does: no more than this is left of the restriction.
WITH_EXCEPTION = 0.5

_EXPRESSION = re.compile(rb"(?i)(?:" + "|".join(TAGS).encode() + rb")[ \t]*:([^\r\n]*)")
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][\w.+-]*", re.ASCII)
_VERSION = re.compile(r"-v?\d.*|\+$")
_BINDS = {"or": 1, "and": 2, "with": 3}

#: Words are digits, letters and all of characters beyond ASCII; capitals become small letters, the rest spaces.
_WORDS = np.full(256, 0x20, np.uint8)
for _code in (*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)):
    _WORDS[_code] = _code
_WORDS[0x41:0x5B] = np.arange(0x61, 0x7B)


class Licence(NamedTuple):
    labels: frozenset[str]
    restriction: float


def scan_licences(docs: DataFrame, key: str = "doc_id", text: str = "text", base: Mapping[str, str] = BASE_NOTICES,
                  further: Mapping[str, str] = FURTHER_NOTICES) -> DataFrame:
    """Find the licences that each whole text names.

    Returns one row per row of ``docs``: the key, n_words, n_base (places where a phrase of ``base``
    stands, overlapping ones too), first_word and last_word (the numbers of the first words of the first and
    last such place, else null), base_labels, labels (of all notices and expressions),
    expressions (those that could be read) and score. Labels are distinct, sorted and joined by commas; empty if there
    are none. The score is the restriction of all that a text names, together: 0 for none, 1 for
    licences that forbid most reuse or aren't known. A null text counts as empty. Other columns aren't kept.
    """
    source = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    notices = [(phrase, label, counted) for counted, own in ((True, base), (False, further)) for phrase, label in own.items()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = automaton(notices)
        for batch in (part for whole in batches for part in small_slices(whole, 1)):
            columns = _scan(batch.column(1), search)
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns.values()], ["key", *columns])

    found = source.mapInArrow(run, f"key {source.schema['key'].dataType.simpleString()}, n_words long, n_base long, first_word long, last_word long, "
                                   "base_labels string, labels string, expressions array<string>, score double")
    return found.withColumnRenamed("key", key)


def automaton(notices: list[tuple[str, str, bool]]):
    """Finds every notice, and the words of every tag, between spaces."""
    import ahocorasick

    search = ahocorasick.Automaton()
    entries = [(phrase, (label, counted)) for phrase, label, counted in notices]
    entries += [(tag.lower().replace("-", " "), None) for tag in TAGS]
    for phrase, meaning in entries:
        spaced = f" {phrase} "
        search.add_word(spaced.encode().decode("latin-1"), (len(spaced.encode()), meaning))
    search.make_automaton()
    return search


def spaced_words(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """All texts as words with a space before and after each, and a zero byte after every text."""
    ends = np.repeat(edges[1:], 3)
    words = np.insert(_WORDS[data], ends, np.tile(np.array([0x20, 0, 0x20], np.uint8), len(edges) - 1))
    words = np.append(np.uint8(0x20), words)
    space = words == 0x20
    space[1:] &= space[:-1]
    space[0] = False
    return words[~space]


def _scan(text: pa.Array, search) -> dict[str, pa.Array]:
    data, edges = text_bytes(text)
    words = spaced_words(data, edges)
    spaces, ends = np.flatnonzero(words == 0x20), np.flatnonzero(words == 0)
    until = np.searchsorted(spaces, ends)  # a text has a space before its first word and after each
    before = np.append(0, until[:-1])

    base: dict[int, list[int]] = defaultdict(list)
    base_labels: dict[int, set[str]] = defaultdict(set)
    named: dict[int, list[Licence]] = defaultdict(list)
    tagged: set[int] = set()
    found = [(end, *value) for end, value in search.iter(words.tobytes().decode("latin-1"))]
    starts = np.array([end - size + 1 for end, size, _ in found], np.int64)
    rows = np.searchsorted(ends, starts)
    places = np.searchsorted(spaces, starts) - before[rows] if found else starts
    for row, place, (_, _, meaning) in zip(rows.tolist(), places.tolist(), found):
        if meaning is None:
            tagged.add(row)
            continue
        label, counted = meaning
        named[row].append(one_licence(label))
        if counted:
            base[row].append(place)
            base_labels[row].add(label)

    expressions: dict[int, list[str]] = defaultdict(list)
    for row in tagged:
        for written in _EXPRESSION.findall(data[edges[row]:edges[row + 1]].tobytes()):
            read = read_expression(written.decode("utf-8", "replace"))
            if read is not None:
                named[row].append(read)
                expressions[row].append(written.decode("utf-8", "replace").strip())

    each = range(len(text))
    joined = lambda labels: ",".join(sorted(labels))
    return {"n_words": pa.array(until - before - 1),
            "n_base": pa.array([len(base.get(r, ())) for r in each], pa.int64()),
            "first_word": pa.array([min(base.get(r, ()), default=None) for r in each], pa.int64()),
            "last_word": pa.array([max(base.get(r, ()), default=None) for r in each], pa.int64()),
            "base_labels": pa.array([joined(base_labels.get(r, ())) for r in each], pa.string()),
            "labels": pa.array([joined({x for one in named.get(r, ()) for x in one.labels}) for r in each], pa.string()),
            "expressions": pa.array([expressions.get(r, []) for r in each], pa.list_(pa.string())),
            "score": pa.array([max((one.restriction for one in named.get(r, ())), default=0.0) for r in each], pa.float64())}


def one_licence(identifier: str) -> Licence:
    """The licence family of an identifier: its name in small letters without a version."""
    family = _VERSION.sub("", identifier.lower()) if identifier.lower() not in RESTRICTION else identifier.lower()
    return Licence(frozenset([family]), RESTRICTION.get(family, 1.0))


def read_expression(text: str) -> Licence | None:
    """Evaluate a licence expression; None if it is none.

    ``with`` binds closest, then ``and``, then ``or``; case doesn't matter. Of ``or`` the
    reader may choose the milder side, ``and`` obliges to both. The expression ends before the first
    word that can't continue it, so that a comment may follow.
    """
    values: list[Licence] = []
    waiting: list[str] = []

    def apply() -> None:
        right, left, operator = values.pop(), values.pop(), waiting.pop()
        if operator == "with":
            values.append(Licence(left.labels, min(left.restriction, WITH_EXCEPTION)))
        else:
            choose = min if operator == "or" else max
            values.append(Licence(left.labels | right.labels, choose(left.restriction, right.restriction)))

    operand_next = True
    for token in _TOKEN.findall(text):
        word = token.lower()
        if operand_next:
            if word == "(":
                waiting.append(word)
            elif word == ")" or word in _BINDS:
                return None
            else:
                values.append(one_licence(token))
                operand_next = False
        elif word == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif word in _BINDS:
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[word]:
                apply()
            waiting.append(word)
            operand_next = True
        else:
            break
    if operand_next or "(" in waiting:
        return None
    while waiting:
        apply()
    return values[0]
