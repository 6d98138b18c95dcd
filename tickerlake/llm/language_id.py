"""Language identification by unigram pieces, summed over all segmentations.

A word can be cut into pieces of a fixed public vocabulary in many ways. Its
probability in a language is the sum, over all cuts, of the product of the
pieces' probabilities there; a forward pass adds them up. The same pass, run in
both directions, gives the expected piece counts from which each language's
probabilities are learned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.arrow_groups import small_slices, widened
from tickerlake.llm.storage import Workspace

UNDETERMINED = "und"
#: Documents of each language that the probabilities are learned from, at most about so many.
TRAINING_DOCUMENTS = 1000
ROUNDS = 4
#: Longest piece and word in bytes; longer words are scored in stretches of that length.
PIECE_BYTES, WORD_BYTES = 8, 48
#: Share of every language's probability that is spread over the single bytes, so that no text is impossible.
BYTE_SHARE = 0.02
REMEMBERED_WORDS = 400_000

_BASE, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities: a row for every piece, a column for every language."""

    languages: tuple[str, ...]
    pieces: tuple[bytes, ...]
    probabilities: np.ndarray


def vocabulary_pieces(tokens: Iterable[bytes]) -> tuple[bytes, ...]:
    """Every single byte, and the lower-cased letters of each vocabulary token."""
    found = {bytes([b]) for b in range(256)}
    for token in tokens:
        piece = token.strip(b" ").lower()
        if 1 < len(piece) <= PIECE_BYTES and all(b >= 0x80 or 0x61 <= b <= 0x7A for b in piece):
            found.add(piece)
    return tuple(sorted(found))


def learn_languages(docs: DataFrame, pieces: tuple[bytes, ...], per_language: int = TRAINING_DOCUMENTS,
                    rounds: int = ROUNDS) -> LanguageModel:
    """Learn the piece probabilities of every language from labelled documents.

    Uses text and lang of about ``per_language`` documents of each language, drawn
    by a hash of the text, and their whole texts. Rows without a language or text
    are ignored; without any labelled row the model knows no language.
    """
    work = Workspace(docs.sparkSession, "language-id")
    labelled = docs.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = tuple(sorted(counts))
    pieces_at = np.array([len(p) == 1 for p in pieces])
    if not languages:
        return LanguageModel((), pieces, np.empty((len(pieces), 0)))

    rate = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, per_language / counts[k])]), F.col("lang"))
    drawn = labelled.where(F.pmod(F.xxhash64("text", F.lit(7)), F.lit(1 << 20)) < rate * (1 << 20))
    words = work.keep(drawn.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
                      .groupBy("lang", "word").count(), "words")
    model = LanguageModel(languages, pieces, np.full((len(pieces), len(languages)), 1 / len(pieces)))
    for _ in range(rounds):
        expected = np.zeros_like(model.probabilities)
        for r in _expected_pieces(words, model).collect():
            expected[r.piece, languages.index(r.lang)] = r.n
        share = expected / np.maximum(expected.sum(0), 1e-9)
        model = LanguageModel(languages, pieces, share * (1 - BYTE_SHARE) + pieces_at[:, None] * BYTE_SHARE / pieces_at.sum())
    work.drop(words)
    return model


def _expected_pieces(words: DataFrame, model: LanguageModel) -> DataFrame:
    """How often each piece is expected in each language's words, given the model."""
    shared = words.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        total = np.zeros_like(model.probabilities)
        for batch in batches:
            languages = np.array([model.languages.index(x) for x in batch.column(0).to_pylist()], np.int64)
            cells = lattice([w.encode() for w in batch.column(1).to_pylist()], model)
            chance = model.probabilities[cells.piece, languages[cells.word]]
            ahead, back = cells.forward(chance[:, None])[:, 0], cells.backward(chance[:, None])[:, 0]
            times = batch.column(2).to_numpy()[cells.word]
            seen = ahead[cells.start] * chance * back[cells.end] / back[cells.first[cells.word]] * times
            np.add.at(total, (cells.piece, languages[cells.word]), seen)
        piece, language = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.languages[k] for k in language], pa.string()), pa.array(piece, pa.int64()),
             pa.array(total[piece, language], pa.float64())], ["lang", "piece", "n"])

    return words.mapInArrow(run, "lang string, piece long, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Lattice:
    """All pieces inside a list of words: word, start and end node, piece, and what starts at each offset."""

    word: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    steps: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def forward(self, chance: np.ndarray) -> np.ndarray:
        """For every node the summed probability of all ways from its word's beginning."""
        total = np.zeros((self.last[-1] + 1 if len(self.last) else 0, chance.shape[1]))
        total[self.first] = 1
        for a, b in zip(self.steps[:-1], self.steps[1:]):
            # Pieces of one length and one offset end at different nodes.
            total[self.end[a:b]] += total[self.start[a:b]] * chance[a:b]
        return total

    def backward(self, chance: np.ndarray) -> np.ndarray:
        """For every node the summed probability of all ways to its word's end."""
        total = np.zeros((self.last[-1] + 1 if len(self.last) else 0, chance.shape[1]))
        total[self.last] = 1
        for a, b in zip(self.steps[-2::-1], self.steps[:0:-1]):
            total[self.start[a:b]] += total[self.end[a:b]] * chance[a:b]
        return total


def lattice(words: list[bytes], model: LanguageModel) -> Lattice:
    """Find every piece of the model's vocabulary in every word; a word has WORD_BYTES at most before its last node."""
    keys, order, present = _piece_index(model.pieces)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    data = np.frombuffer(b"".join(words), np.uint8).astype(np.uint64) + np.uint64(1)
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(words)), sizes)
    offset = np.arange(len(data)) - begins[owner]
    room = sizes[owner] - offset
    found, value = [], np.zeros(len(data), np.uint64)
    at = np.arange(len(data))
    for length in range(1, PIECE_BYTES + 1):
        keep = room[at] >= length
        at, value = at[keep], value[keep] * _BASE + data[at[keep] + length - 1]
        spread = value * _SPREAD
        near = present[(spread >> np.uint64(45)).astype(np.int64)]
        spot = np.minimum(np.searchsorted(keys, value[near]), len(keys) - 1)
        same = keys[spot] == value[near]
        found.append((at[near][same], np.full(same.sum(), length), order[spot[same]]))
    at, length, piece = (np.concatenate(x) for x in zip(*found))
    step = offset[at] * (PIECE_BYTES + 1) + length
    by_step = np.argsort(step, kind="stable")
    at, length, piece, step = at[by_step], length[by_step], piece[by_step], step[by_step]
    word = owner[at]
    edges = np.append(np.flatnonzero(np.append(True, step[1:] != step[:-1]))[: len(step)], len(step))
    first = begins + np.arange(len(words))
    return Lattice(word, at + word, at + word + length, piece, edges, first, first + sizes)


@lru_cache(maxsize=2)
def _piece_index(pieces: tuple[bytes, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted piece hashes, the pieces they belong to, and a table that most other strings miss."""
    values = []
    for piece in pieces:
        value = 0
        for b in piece:
            value = (value * int(_BASE) + b + 1) % (1 << 64)
        values.append(value)
    values = np.array(values, np.uint64)
    order = np.argsort(values)
    present = np.zeros(1 << 19, bool)
    present[((values * _SPREAD) >> np.uint64(45)).astype(np.int64)] = True
    return values[order], order, present


def identify_languages(docs: DataFrame, model: LanguageModel, lang_pred: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the most probable language of each whole text and its share of the probability.

    Only the text counts. A text that is null, empty or without letters gets
    ``und`` and 0, and so does every text if the model knows no language; of
    equally probable languages the first by name wins. All columns and rows are
    kept; columns with the names of the added ones are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in (lang_pred.lower(), score.lower())]
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col("text").cast("string").alias("_scored"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shared.value, {}
        for batch in (part for whole in batches for part in small_slices(whole, len(kept), 8 << 20)):
            found = [_best(v, model) for v in text_scores(batch.column(len(kept)), model, known)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(kept)], pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], [*kept, lang_pred, score])

    return source.mapInArrow(run, widened(source.drop("_scored").schema, f"`{lang_pred}` string, `{score}` double"))


def text_scores(texts: pa.Array, model: LanguageModel, known: dict[str, bytes]) -> Iterator[np.ndarray | None]:
    """Log probability of each text in every language; none without letters. known: words scored before."""
    rows = pc.split_pattern_regex(pc.utf8_lower(texts.fill_null("")), r"[^\p{L}]+")
    coded = rows.values.dictionary_encode()
    if len(known) > REMEMBERED_WORDS:
        known.clear()
    words = coded.dictionary.to_pylist()
    new = [w for w in words if w not in known]
    for at in range(0, len(new), 20_000):
        part = new[at:at + 20_000]
        for word, value in zip(part, word_scores([w.encode() for w in part], model)):
            known[word] = value.tobytes()
    scores = np.frombuffer(b"".join(map(known.__getitem__, words))).reshape(len(words), -1)
    codes, ends = coded.indices.to_numpy(), rows.offsets.to_numpy()
    lettered = np.array([w != "" for w in words])[codes] if len(words) else np.empty(0, bool)
    for a, b in zip(ends[:-1], ends[1:]):
        yield scores[codes[a:b]].sum(0) if lettered[a:b].any() and model.languages else None


def word_scores(words: list[bytes], model: LanguageModel) -> np.ndarray:
    """Log probability of each word in every language, summed over all segmentations."""
    stretches = [[w[k:k + WORD_BYTES] for k in range(0, len(w), WORD_BYTES)] or [b""] for w in words]
    cells = lattice([s for own in stretches for s in own], model)
    total = np.log(cells.forward(model.probabilities[cells.piece])[cells.last])
    return np.add.reduceat(total, np.cumsum([0, *map(len, stretches[:-1])]), axis=0) if len(words) else total


def _best(scores: np.ndarray | None, model: LanguageModel) -> tuple[str, float]:
    if scores is None:
        return UNDETERMINED, 0.0
    top = int(np.argmax(scores))
    return model.languages[top], float(1 / np.exp(scores - scores[top]).sum())


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: one in four, by a checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
