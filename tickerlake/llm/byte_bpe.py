"""Byte-level BPE: whole texts to token ids with character offsets, and back.

A rank file names every token's bytes. The tokenizers library applies the merges;
it works on characters that stand for bytes, so the vocabulary is written in
that alphabet and read back from it. Splitting a text comes first, and most of
its parts occur again and again, so that each task encodes every part once.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.arrow_groups import small_slices, widened

#: The published split pattern of the rank files: contractions, words, numbers, signs and spaces.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Encoded words that a task remembers, and the longest text worth remembering.
REMEMBERED_WORDS, REMEMBERED_CHARS = 200_000, 64

#: Finds a space beside other white space, where parts can go on over spaces.
_SPACES = re.compile(r"\s \s|\s \Z").search


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file: a base64 token and a number per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, text: str = "text") -> DataFrame:
    """Add the token ids of every whole text.

    Keeps all columns of ``docs`` but the text and adds n_tokens, tokens (the ids
    as little-endian unsigned 32-bit integers) and char_starts (for each token,
    packed alike, the character in which its first byte lies; tokens that split a
    character share its number). A null or empty text has no tokens. Strings that
    look like special tokens are ordinary text. Columns of ``docs`` with the names
    of the added ones are replaced.
    """
    added = ["n_tokens", "tokens", "char_starts"]
    kept = [c for c in docs.columns if c.lower() not in {text.lower(), *added}]
    model = docs.sparkSession.sparkContext.broadcast((tuple(ranks.items()), pattern))
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string").alias("_text"))
    schema = widened(source.drop("_text").schema, "n_tokens long, tokens binary, char_starts binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, lengths = part_encoder(*model.value)
        for batch in (part for whole in batches for part in small_slices(whole, len(kept))):
            texts = [t or "" for t in batch.column(len(kept)).to_pylist()]
            tokens = encode(texts)
            starts = [_char_starts(t, np.frombuffer(ids, "<u4"), lengths) for t, ids in zip(texts, tokens)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(kept)], pa.array([len(ids) // 4 for ids in tokens], pa.int64()),
                 pa.array(tokens, pa.binary()), pa.array(starts, pa.binary())], [*kept, *added])

    return source.mapInArrow(run, schema)


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int], tokens: str = "tokens") -> DataFrame:
    """Add ``decoded``, the bytes that packed token ids stand for; null for null.

    A run of tokens can begin or end inside a character; ``as_text`` reads its
    bytes as text.
    """
    names = [c for c in encoded.columns if c.lower() != "decoded"]
    source = encoded.select(*[F.col(f"`{c}`") for c in names])
    at = names.index(tokens)
    model = encoded.sparkSession.sparkContext.broadcast(tuple(ranks.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = byte_table(model.value)
        for batch in batches:
            decoded = [None if ids is None else b"".join(map(token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                       for ids in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], [*names, "decoded"])

    return source.mapInArrow(run, widened(source.schema, "decoded binary"))


def as_text(decoded: Column) -> Column:
    """Decoded bytes as text, with the replacement character for what is left of a split one."""
    return F.make_valid_utf8(decoded.cast("string"))


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Round trip of every document: doc_id, n_tokens and digests of its ids and decoded bytes."""
    encoded = encode_texts(docs.select("doc_id", "text"), ranks)
    return decode_tokens(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves, the others for characters from 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


@lru_cache(maxsize=2)
def byte_table(ranks: tuple[tuple[bytes, int], ...]) -> dict[int, bytes]:
    return {rank: token for token, rank in ranks}


def merges(ranks: dict[bytes, int]) -> list[tuple[bytes, bytes]]:
    """The two parts that join to each longer token, lowest rank first."""
    found = []
    for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
        parts = [token[k:k + 1] for k in range(len(token))]
        while len(parts) > 2:
            joined = [ranks.get(a + b, rank) for a, b in zip(parts, parts[1:])]
            least = min(joined)
            if least >= rank:
                break
            at = joined.index(least)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 2:
            found.append((parts[0], parts[1]))
    return found


@lru_cache(maxsize=2)
def part_encoder(ranks: tuple[tuple[bytes, int], ...], pattern: str) -> tuple[Callable[[list[str]], list[bytes]], np.ndarray]:
    """A function from texts to packed ids, and the number of bytes of every token."""
    import regex
    from tokenizers import Tokenizer, models, pre_tokenizers

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for every core already
    by_bytes = dict(ranks)
    letters = byte_characters()
    written = lambda token: "".join(letters[b] for b in token)
    library = Tokenizer(models.BPE({written(t): r for t, r in ranks}, [(written(a), written(b)) for a, b in merges(by_bytes)]))
    library.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    lengths = np.zeros(max(by_bytes.values(), default=0) + 1, np.int64)
    for token, rank in ranks:
        lengths[rank] = len(token)
    split = regex.compile(pattern).findall
    parts: dict[str, bytes] = {}
    words: dict[str, bytes] = {}

    def learn(new: list[str]) -> None:
        """Encode strings that begin where the pattern begins a part, and end where one ends."""
        cut = [split(word) for word in new]
        missing = list({p for own in cut for p in own} - parts.keys())
        for part, own in zip(missing, library.encode_batch_fast(missing, add_special_tokens=False)):
            parts[part] = np.array(own.ids, "<u4").tobytes()
        for word, own in zip(new, cut):
            words[word] = b"".join(map(parts.__getitem__, own))

    def encode(texts: list[str]) -> list[bytes]:
        if len(words) > REMEMBERED_WORDS:  # before looking for new words, so that none is missed
            words.clear()
            parts.clear()
        # A part never goes on over a single space, so that words with their space are encoded apart.
        rows = [[text] if _SPACES(text) else text.replace(" ", "\0 ").split("\0") if "\0" not in text else [text]
                for text in texts]
        learn(list({word for row in rows for word in row} - words.keys()))
        found = [b"".join(map(words.get, row)) for row in rows]
        for row in rows:
            if len(row) == 1 and len(row[0]) > REMEMBERED_CHARS:
                words.pop(row[0], None)
        return found

    return encode, lengths


def _char_starts(text: str, ids: np.ndarray, lengths: np.ndarray) -> bytes:
    """For each token, the position of the character that holds its first byte."""
    starts = np.cumsum(lengths[ids]) - lengths[ids]
    if not text.isascii():
        data = np.frombuffer(text.encode(), np.uint8)
        starts = (np.cumsum((data & 0xC0) != 0x80) - 1)[starts]
    return starts.astype("<u4").tobytes()
