"""SentencePiece encoding whose pieces know their bytes in the original text."""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesboard.llm.batches import by_bytes
from salesboard.llm.character_map import SPACE, Normaliser

NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
TOKENS_DDL = "tokens array<struct<id:int,start:int,end:int>>, decoded string"

# Bytes that form no character decode to one replacement character each.
codecs.register_error("each_byte", lambda error: ("�", error.start + 1))


class PieceModel:
    """A SentencePiece model with byte fallback, read from its file.

    The text is normalised here, so that its alignment is known; the library
    then only divides the normal form into pieces.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        parts = sentencepiece_model_pb2.ModelProto()
        parts.ParseFromString(model)
        kinds = {p.type for p in parts.pieces}
        if not parts.trainer_spec.byte_fallback or not kinds <= {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("only models with byte fallback and no user-defined pieces can be read")
        form = parts.normalizer_spec
        self.normalise = Normaliser(form.precompiled_charsmap, form.add_dummy_prefix, form.remove_extra_whitespaces)
        self.prefixed = form.add_dummy_prefix
        form.precompiled_charsmap, form.add_dummy_prefix, form.remove_extra_whitespaces = b"", False, False
        self.divide = SentencePieceProcessor(model_proto=parts.SerializeToString()).encode
        #: The bytes that each id stands for; control pieces stand for none.
        self.spelling = [p.piece.replace(SPACE, " ").encode() if p.type == NORMAL else b"" for p in parts.pieces]
        #: The characters that each id covers; 0 for a byte inside a character.
        self.width = np.array([len(p.piece) if p.type == NORMAL else 0 for p in parts.pieces], np.int32)
        self.is_byte = np.array([p.type == BYTE for p in parts.pieces])
        for value, i in enumerate(np.flatnonzero(self.is_byte)):
            self.spelling[i] = bytes([value])
        self.continues = np.array([b"\x80" <= spelt < b"\xc0" for spelt in self.spelling]) & self.is_byte

    def encode(self, normals: list[str]) -> list[np.ndarray]:
        """The ids of texts in normal form."""
        return self.divide(normals, return_type="numpy", num_threads=1)

    def ends(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where each piece ends in the original text, from the ``offsets`` of
        the normal form. A character spelt in bytes belongs to its last byte."""
        width = self.width[ids]
        width[self.is_byte[ids] & ~np.append(self.continues[ids[1:]], False)[:len(ids)]] = 1
        return offsets[np.cumsum(width)]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` spell, without the space put before it."""
        spelt = b"".join(map(self.spelling.__getitem__, ids.tolist())).decode("utf-8", "each_byte")
        return spelt[1:] if self.prefixed and spelt.startswith(" ") else spelt


def piece_tokens(text: Column, model_file: str) -> Column:
    """``struct<tokens array<struct<id, start, end>>, decoded string>`` of a text.

    ``start`` and ``end`` are byte offsets in the UTF-8 form of the text: every
    byte lies in exactly one token, and the space put before the text in none. A
    character spelt in several byte tokens belongs to the last of them.
    ``decoded`` is what the ids spell. A null text counts as empty: no tokens and
    an empty string.
    """
    definition = Path(model_file).read_bytes()
    result = pa.struct([("tokens", pa.list_(pa.struct([(n, pa.int32()) for n in ("id", "start", "end")]))),
                        ("decoded", pa.string())])

    @F.arrow_udf(TOKENS_DDL)
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = PieceModel(definition)
        for column in columns:
            done = [_encode_batch(model, batch.to_pylist(), result) for batch in by_bytes(column)]
            yield pa.concat_arrays(done) if done else pa.array([], result)

    return encode(F.coalesce(text, F.lit("")))


def _encode_batch(model: PieceModel, texts: list[str], result: pa.StructType) -> pa.StructArray:
    normal = [model.normalise(text) for text in texts]
    ids = model.encode([form for form, _ in normal])
    ends = [model.ends(own, offsets) for own, (_, offsets) in zip(ids, normal)]
    starts = [np.append(offsets[:1], until[:-1])[:len(until)] for until, (_, offsets) in zip(ends, normal)]
    limits = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    tokens = pa.StructArray.from_arrays([pa.array(np.concatenate(x), pa.int32()) for x in (ids, starts, ends)],
                                        fields=list(result.field("tokens").type.value_type))
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(limits), tokens, type=result.field("tokens").type),
         pa.array(map(model.decode, ids), pa.string())], fields=list(result))


def encode_pieces(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``n_tokens``, ``tokens`` and ``decoded``
    (see ``piece_tokens``).

    Every row of ``docs`` gives a row, repeated ones too; other columns of
    ``docs`` are not read.
    """
    encoded = docs.select(F.col(key), piece_tokens(F.col(text), model_file).alias("_encoded"))
    return encoded.select(key, F.size("_encoded.tokens").cast("long").alias("n_tokens"),
                          "_encoded.tokens", "_encoded.decoded")
