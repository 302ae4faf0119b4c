"""Byte-pair encoding of documents, and decoding back to vocabulary strings."""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesboard.llm.batches import by_bytes, pieces

WORD_END = "</w>"
CACHED_WORDS = 300_000

# The words of this vocabulary: English contractions, runs of letters, single
# numerals, and runs of anything else that is not white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    itself for visible Latin-1 characters, else the next unused one from 256."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class Bpe:
    """A lower-casing byte-pair vocabulary whose words end in a marker."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        ids: dict[str, int] = parts["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.strings = {i: s for s, i in [*ids.items(), *self.special.items()]}
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b])
                       for rank, (a, b) in enumerate(parts["model"]["merges"])}
        symbols = byte_symbols()
        self.inner = [ids[s] for s in symbols]
        self.final = [ids[s + WORD_END] for s in symbols]
        self.special_at = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.words = _Words(self)

    def merge(self, symbols: list[int]) -> list[int]:
        """``symbols`` after all merges, lowest rank first, then leftmost.

        The symbols form a doubly linked list; a queue holds the possible
        merges by rank. A merge leaves entries of its neighbours behind, which
        are skipped when they no longer match the list.
        """
        end, merges = len(symbols), self.merges
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        queue = [(found[0], i) for i, pair in enumerate(zip(symbols, symbols[1:]))
                 if (found := merges.get(pair))]
        heapify(queue)
        while queue:
            rank, left = heappop(queue)
            right = after[left]
            if right >= end or (found := merges.get((symbols[left], symbols[right]))) is None or found[0] != rank:
                continue
            symbols[left], symbols[right] = found[1], -1
            after[left] = following = after[right]
            after[right] = end
            if following < end:
                before[following] = left
                if found := merges.get((symbols[left], symbols[following])):
                    heappush(queue, (found[0], left))
            previous = before[left]
            if previous >= 0 and (found := merges.get((symbols[previous], symbols[left]))):
                heappush(queue, (found[0], previous))
        return [s for s in symbols if s >= 0]

    def encode(self, text: str) -> array:
        """The token ids of ``text``, as unsigned 32-bit integers."""
        out = array("I")
        for piece in pieces(text):
            start = 0
            for found in self.special_at.finditer(piece):
                self._encode_plain(piece[start:found.start()], out)
                out.append(self.special[found.group()])
                start = found.end()
            self._encode_plain(piece[start:] if start else piece, out)
        return out

    def _encode_plain(self, text: str, out: array) -> None:
        # str.lower() has another form for a sigma at the end of a word; the
        # vocabulary lower-cases characters one by one.
        lowered = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        words = self.words
        out.frombytes(b"".join([words[w] for w in WORDS.findall(lowered)]))

    def decode(self, ids: array) -> str:
        """The vocabulary strings of ``ids``, space-joined, special ones too."""
        return " ".join(map(self.strings.__getitem__, ids))


class _Words(dict):
    """Packed ids of the words met so far; emptied when it grows too large."""

    def __init__(self, bpe: Bpe):
        super().__init__()
        self.bpe = bpe

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        data = word.encode("utf-8", "surrogatepass")
        symbols = [self.bpe.inner[b] for b in data[:-1]] + [self.bpe.final[data[-1]]]
        self[word] = packed = array("I", self.bpe.merge(symbols)).tobytes()
        return packed


def bpe_tokens(text: Column, vocabulary_file: str) -> Column:
    """``struct<token_ids binary, decoded string>`` of a text.

    ``token_ids`` packs the ids as little-endian unsigned 32-bit integers, the
    form that training jobs read; ``decoded`` is what those ids spell. A null
    text is encoded as an empty one: no ids, an empty string.
    """
    definition = Path(vocabulary_file).read_text(encoding="utf-8")
    result = pa.struct([("token_ids", pa.binary()), ("decoded", pa.string())])

    @F.arrow_udf("token_ids binary, decoded string")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = Bpe(definition)
        for column in columns:
            for batch in by_bytes(column):
                ids = [bpe.encode(text) for text in batch.to_pylist()]
                yield pa.StructArray.from_arrays(
                    [pa.array([i.tobytes() for i in ids], pa.binary()),
                     pa.array([bpe.decode(i) for i in ids], pa.string())], fields=list(result))

    return encode(F.coalesce(text, F.lit("")))


def encode_documents(docs: DataFrame, vocabulary_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``n_tokens``, ``token_ids`` and
    ``decoded`` (see ``bpe_tokens``).

    Every row of ``docs`` gives a row, repeated ones too; other columns of
    ``docs`` are not read.
    """
    tokens = docs.select(F.col(key), bpe_tokens(F.col(text), vocabulary_file).alias("_tokens"))
    return tokens.select(
        key, (F.octet_length("_tokens.token_ids") / 4).cast("long").alias("n_tokens"),
        "_tokens.token_ids", "_tokens.decoded")
