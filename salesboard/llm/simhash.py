"""Near-equal texts: 64-bit fingerprints that differ in a few bits."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesboard.llm.batches import by_bytes
from salesboard.llm.tables import stored
from salesboard.operators.components import smallest_reachable

SEED = 42
BLOCK_BYTES = 1 << 20
WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")
BYTES = 8


def _word_blocks(data: bytes) -> Iterator[list[bytes]]:
    """The words of a text, a megabyte at a time."""
    start = 0
    while start < len(data):
        found = WHITE_SPACE.search(data, start + BLOCK_BYTES)
        end = found.end() if found else len(data)
        yield data[start:end].split()
        start = end


def fingerprint(text: str, shingle: int) -> int:
    """The SimHash of a text, as a signed 64-bit integer.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A bit is
    set if it is set in over half of the XXH64 hashes of all runs of
    ``shingle`` words, repeats included. A text with fewer words is one run; a
    text without words gives zero.
    """
    ones, total, words = np.zeros(64, np.int64), 0, []
    for block in _word_blocks(text.encode("utf-8", "surrogatepass").lower()):
        words = words[-(shingle - 1):] + block if shingle > 1 else block
        ends = np.cumsum([len(w) + 1 for w in words]).tolist()
        line = b" ".join(words)
        digest = xxhash.xxh64_intdigest
        hashes = np.array([digest(line[a:b - 1], SEED) for a, b in zip([0, *ends], ends[shingle - 1:])], "<u8")
        total += len(hashes)
        for part in range(0, len(hashes), 1 << 14):
            bits = np.unpackbits(hashes[part:part + (1 << 14)].view(np.uint8).reshape(-1, BYTES), axis=1,
                                 bitorder="little")
            ones += bits.sum(0, dtype=np.int64)
    if not total:
        return int(np.uint64(xxhash.xxh64_intdigest(b" ".join(words), SEED)).astype(np.int64)) if words else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle: int) -> Column:
    """The ``fingerprint`` of a text column; null counts as empty."""

    @F.arrow_udf("long")
    def fingerprints(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([fingerprint(t, shingle) for part in by_bytes(column) for t in part.to_pylist()],
                           pa.int64())

    return fingerprints(F.coalesce(text, F.lit("")))


def _flips(free_bits: int, distance: int) -> np.ndarray:
    """Masks of up to half of ``distance`` bits: two values within
    ``distance`` (even) meet after one such change each, others never do."""
    bits = [1 << b for b in range(free_bits)]
    return np.array([sum(c) for k in range(distance // 2 + 1) for c in combinations(bits, k)], np.int64)


def _tie(values: np.ndarray, ids: np.ndarray, flips: np.ndarray) -> np.ndarray:
    """The smallest id that each value reaches over steps of few bits."""
    _, meeting = np.unique(values[:, None] ^ flips, return_inverse=True)
    meeting = meeting.reshape(len(values), -1)
    label = ids
    while True:
        least = np.full(meeting.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, meeting, label[:, None])
        new = least[meeting].min(1)
        if (new == label).all():
            return label
        label = new


def close_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``distance``
    bits (even, up to 6).

    ``prints`` has distinct fingerprints ``fp`` with an ``id`` each. A pair
    within the distance shares at least ``8 - distance`` of its eight bytes by
    position. The inverted index lists fingerprints by every choice of that
    many positional bytes, so only pairs that have reached this guaranteed
    count meet in a list. Members of a list differ in ``distance`` bytes alone;
    their bits are compared there, and members that are linked, directly or
    over others, are tied to the smallest id instead of being paired off. Each
    list is bounded by the values of its free bytes, not by the data.
    """
    free = list(combinations(range(BYTES), distance))
    masks = [sum(0xFF << 8 * p for p in places) for places in free]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    places = F.array(*[F.struct(F.lit(i).alias("place"), F.col("fp").bitwiseAND(F.lit(~m)).alias("shared"))
                       for i, m in enumerate(signed)])
    lists = (prints.select("fp", "id", F.explode(places).alias("p"))
             .groupBy("p.place", "p.shared").agg(F.collect_list(F.struct("fp", "id")).alias("members"))
             .where(F.size("members") > 1))
    flips = _flips(8 * distance, distance)

    @F.arrow_udf("array<struct<a: long, b: long>>")
    def tie(place: pa.Array, members: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        out = []
        for where, own in zip(place.to_pylist(), members):
            fps, ids = (own.values.field(n).to_numpy(zero_copy_only=False) for n in ("fp", "id"))
            value = np.zeros(len(fps), np.int64)
            for k, byte in enumerate(free[where]):
                value |= (fps >> 8 * byte & 0xFF) << 8 * k
            least = _tie(value, ids, flips)
            out.append([{"a": a, "b": b} for a, b in zip(ids.tolist(), least.tolist()) if a != b])
        return pa.array(out, kind)

    return lists.select(F.explode(tie("place", "members")).alias("link")).select("link.a", "link.b").distinct()


def near_equal_texts(docs: DataFrame, shingle: int, distance: int,
                     key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``fingerprint`` (16 hexadecimal digits)
    and ``component_id``, the smallest key it is linked to over any number of
    steps of at most ``distance`` bits, itself included.

    Keys are integers. Null and empty texts have fingerprint zero and are
    linked like any other. Documents of one fingerprint are first reduced to
    their smallest key, so copies cost nothing further. Repeated rows give
    repeated results; a null key never names a component that has another.
    Other columns of ``docs`` are not read.
    """
    prints = stored(docs.select(F.col(key).cast("long").alias("id"), simhash(F.col(text), shingle).alias("fp")),
                    "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("id").alias("first"))
    links = close_fingerprints(distinct.where("first is not null").select("fp", F.col("first").alias("id")), distance)
    roots = stored(distinct.join(smallest_reachable(links), F.col("first") == F.col("node"), "left").select(
        "fp", F.coalesce("root", "first").alias("component_id")), "fingerprint-groups")
    return prints.join(roots, "fp").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
