"""How the tokens of two vocabularies lie over each other in the same text.

Both vocabularies divide the same bytes: a space, then the text. Offsets where a
token of each ends cut the tokens into groups, and tokens that share a byte are
linked. Long documents are aligned in parts. A part of a document, taken by byte
range, is a ``Fragment``: tokens before its first cut, whole groups, and tokens
after its last cut. Joining two neighbours closes the group between them. That is
associative, so fragments are joined in a tree, by many tasks.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import reduce
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from salesboard.llm.batches import PIECE_CHARS, by_bytes, pieces
from salesboard.llm.sentence_pieces import PieceModel
from salesboard.llm.tables import stored

# How byte-level vocabularies divide a text before merging: English
# contractions, letters, numerals, other characters, and white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

RANGE_BYTES = 1 << 16
JOINED_AT_ONCE = 16
#: Id pairs whose counts are sent to all tasks; the others are joined by a shuffle.
COMMON_PAIRS = 1 << 19

TOKENS = ["head_a", "head_b", "tail_a", "tail_b", "link_a", "link_b"]
COUNTS = ["n_groups", "n_a", "n_b"]
FRAGMENT_DDL = ", ".join(["groups string, is_cut boolean", *[f"{n} long" for n in COUNTS],
                          *[f"{n} array<int>" for n in TOKENS]])
FRAGMENT_TYPE = pa.struct([("groups", pa.string()), ("is_cut", pa.bool_()), *[(n, pa.int64()) for n in COUNTS],
                           *[(n, pa.list_(pa.int32())) for n in TOKENS]])
NONE = np.zeros(0, np.int32)


@dataclass
class Fragment:
    """The tokens of both vocabularies that end in a range of bytes.

    ``head`` holds those up to the first cut, or all of them if there is none
    (``is_cut``); ``tail`` those after the last. Of what lies between, ``groups``
    names the ids of each group, ``link_a`` and ``link_b`` hold those of each link,
    and the numbers count groups and tokens.
    """

    head_a: np.ndarray
    head_b: np.ndarray
    is_cut: bool = False
    groups: str = ""
    n_groups: int = 0
    n_a: int = 0
    n_b: int = 0
    link_a: np.ndarray = field(default_factory=lambda: NONE)
    link_b: np.ndarray = field(default_factory=lambda: NONE)
    tail_a: np.ndarray = field(default_factory=lambda: NONE)
    tail_b: np.ndarray = field(default_factory=lambda: NONE)


class Aligner:
    """Encodes texts with both vocabularies and aligns the tokens."""

    def __init__(self, ranks: bytes, model: bytes):
        import tiktoken

        entries = dict(line.split() for line in ranks.splitlines() if line)
        spelling = {base64.b64decode(spelt): int(rank) for spelt, rank in entries.items()}
        self.encode_a = tiktoken.Encoding("own", pat_str=WORDS, mergeable_ranks=spelling,
                                          special_tokens={}).encode_ordinary
        self.length_a = np.zeros(1 + max(spelling.values()), np.int64)
        self.length_a[list(spelling.values())] = list(map(len, spelling))
        self.pieces = PieceModel(model)
        self.length_b = np.array([len(s) for s in self.pieces.spelling])
        #: Each id with what may follow it in the names of groups.
        self.names = [f"{i}{mark}" for i in range(max(len(self.length_a), len(self.length_b))) for mark in ",|;"]

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray] | None]:
        """The ids of each text in both vocabularies; None if the tokens of one
        don't spell a space and the text."""
        normal = [self.pieces.normalise(text)[0] for text in texts]
        for text, b in zip(texts, self.pieces.encode(normal)):
            a = np.array(self.encode_a(f" {text}"), np.int32)
            whole = f" {text}".encode()
            # Tokens of A are cut from the text's own bytes, so their length tells.
            if (self.length_a[a].sum() == len(whole)
                    and b"".join(map(self.pieces.spelling.__getitem__, b.tolist())) == whole):
                yield a, b
            else:
                yield None

    def closed(self, a: np.ndarray, b: np.ndarray) -> Fragment:
        """Tokens that start and end together, as a fragment without open ends."""
        if not len(a):
            return Fragment(NONE, NONE, True)
        ends_a, ends_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        is_cut = ends[1:] == ends[:-1]
        cuts = ends[1:][is_cut]
        # Between two neighbouring ends lies one link.
        ends = ends[np.append(~is_cut, True)]
        link_a, link_b = a[np.searchsorted(ends_a, ends)], b[np.searchsorted(ends_b, ends)]
        # Each group's tokens of the first vocabulary, then those of the second.
        side = np.concatenate([2 * np.searchsorted(cuts, ends_a), 2 * np.searchsorted(cuts, ends_b) + 1])
        order = np.argsort(side, kind="stable")
        side = side[order]
        mark = np.where(np.append(side[1:] != side[:-1], True), 1 + side % 2, 0)
        names = map(self.names.__getitem__, (3 * np.concatenate([a, b])[order] + mark).tolist())
        return Fragment(NONE, NONE, True, "".join(names), len(cuts), len(a), len(b), link_a, link_b)

    def fragments(self, a: np.ndarray, b: np.ndarray, start: int,
                  width: int = RANGE_BYTES) -> Iterator[tuple[int, Fragment]]:
        """The tokens of a part that starts at byte ``start`` of its document,
        by range of ``width`` bytes, each with the offset where it begins."""
        ends_a, ends_b = start + np.cumsum(self.length_a[a]), start + np.cumsum(self.length_b[b])
        limits = [start, *range((start // width + 1) * width, int(ends_a[-1]), width), ends_a[-1]]
        at_a, at_b = (np.searchsorted(ends, limits, "right") for ends in (ends_a, ends_b))
        for i, low in enumerate(limits[:-1]):
            own_a, own_b = slice(at_a[i], at_a[i + 1]), slice(at_b[i], at_b[i + 1])
            cuts = np.intersect1d(ends_a[own_a], ends_b[own_b], assume_unique=True)
            if not len(cuts):
                yield low, Fragment(a[own_a], b[own_b])
                continue
            first_a, last_a = np.searchsorted(ends_a, cuts[[0, -1]], "right")
            first_b, last_b = np.searchsorted(ends_b, cuts[[0, -1]], "right")
            yield low, replace(
                self.closed(a[first_a:last_a], b[first_b:last_b]),
                head_a=a[own_a.start:first_a], head_b=b[own_b.start:first_b],
                tail_a=a[last_a:own_a.stop], tail_b=b[last_b:own_b.stop])

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        """Two neighbouring fragments as one."""
        if not left.is_cut:
            return replace(right, head_a=np.concatenate([left.head_a, right.head_a]),
                           head_b=np.concatenate([left.head_b, right.head_b]))
        between = np.concatenate([left.tail_a, right.head_a]), np.concatenate([left.tail_b, right.head_b])
        if not right.is_cut:
            return replace(left, tail_a=between[0], tail_b=between[1])
        middle = self.closed(*between)
        return Fragment(
            left.head_a, left.head_b, True, left.groups + middle.groups + right.groups,
            *[getattr(left, n) + getattr(middle, n) + getattr(right, n) for n in COUNTS],
            np.concatenate([left.link_a, middle.link_a, right.link_a]),
            np.concatenate([left.link_b, middle.link_b, right.link_b]), right.tail_a, right.tail_b)

    def whole(self, fragment: Fragment) -> Fragment:
        """The fragment of a whole document, which has no open ends."""
        return self.join(Fragment(NONE, NONE, True), self.join(fragment, Fragment(NONE, NONE, True)))


_made: dict[int, Aligner] = {}


def _aligner(ranks: bytes, model: bytes) -> Aligner:
    """One aligner for all that a Python worker does."""
    at = hash((ranks, model))
    if at not in _made:
        _made.clear()
        _made[at] = Aligner(ranks, model)
    return _made[at]


def _structs(fragments: list[Fragment | None]) -> pa.Array:
    """The fragments as a column."""
    filled = [f or Fragment(NONE, NONE) for f in fragments]
    columns = []
    for part in FRAGMENT_TYPE:
        values = [getattr(f, part.name) for f in filled]
        if part.name in TOKENS:
            limits = np.cumsum([0, *map(len, values)]).astype(np.int32)
            columns.append(pa.ListArray.from_arrays(limits, np.concatenate(values), type=part.type))
        else:
            columns.append(pa.array(values, part.type))
    return pa.StructArray.from_arrays(columns, fields=list(FRAGMENT_TYPE), mask=pa.array([f is None for f in fragments]))


def _align_short(rows: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """The last column's texts, null ones as empty, as fragments ``_f``; null if
    the tokens don't spell the text. The results of one small batch leave the
    worker before the next is read."""
    *names, text = rows.columns

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(ranks, model)
        for batch in batches:
            done = 0
            for texts in by_bytes(batch.column(text)):
                found = [own and aligner.closed(*own) for own in aligner.encode([t or "" for t in texts.to_pylist()])]
                same = batch.slice(done, len(texts))
                done += len(texts)
                yield pa.RecordBatch.from_arrays([*map(same.column, names), _structs(found)], [*names, "_f"])

    fragment = StructField("_f", StructType.fromDDL(FRAGMENT_DDL))
    return rows.mapInArrow(align, StructType([*map(rows.schema.__getitem__, names), fragment]))


def _parts(text: Column) -> Column:
    """A long text in parts that no token spans, each without the space it starts
    with (the first has none) and with that space's offset."""

    @F.arrow_udf("array<struct<start:long,body:string>>")
    def cut(column: pa.Array) -> pa.Array:
        found = []
        for text in column.to_pylist():
            own, start = [], 0
            for i, piece in enumerate(pieces(text)):
                body = piece[1:] if i else piece
                own.append({"start": start, "body": body})
                start += 1 + len(body.encode())
            found.append(own)
        return pa.array(found, pa.list_(pa.struct([("start", pa.int64()), ("body", pa.string())])))

    return cut(text)


def _align_long(parts: DataFrame, key: str, ranks: bytes, model: bytes) -> DataFrame:
    """One fragment for each long document (``_row``), from its parts."""

    @F.arrow_udf(f"array<struct<start:long,fragment:struct<{FRAGMENT_DDL}>>>")
    def align(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        aligner = _aligner(ranks, model)
        for starts, bodies in columns:
            found = []
            for start, body in zip(starts.to_pylist(), bodies):
                tokens, = aligner.encode([body.as_py()])
                own = list(aligner.fragments(*tokens, start)) if tokens else [(start, None)]
                found.append(pa.StructArray.from_arrays(
                    [pa.array([at for at, _ in own], pa.int64()), _structs([f for _, f in own])],
                    names=["start", "fragment"]))
            yield pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)]).astype(np.int32), pa.concat_arrays(found))

    def joined(last: bool):
        def join(group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values("start")
            first = group.iloc[[0]][["_row", key, "start"]]
            if group["n_groups"].isna().any():
                return first.assign(**{n.name: None for n in FRAGMENT_TYPE})
            aligner = _aligner(ranks, model)
            names = [n.name for n in FRAGMENT_TYPE]
            whole = reduce(aligner.join, [Fragment(**dict(zip(names, row))) for row in group[names].values])
            whole = aligner.whole(whole) if last else whole
            return first.assign(**{n: [getattr(whole, n)] for n in names})
        return join

    found = parts.select("_row", key, F.explode(align("start", "body")).alias("_f"))
    found = stored(found.select("_row", key, "_f.start", "_f.fragment.*"), "alignment-fragments")
    width, longest = RANGE_BYTES, found.agg(F.max("start")).first()[0] or 0
    while True:
        width *= JOINED_AT_ONCE
        last = width > longest
        found = found.groupBy("_row", F.floor(F.col("start") / width)).applyInPandas(joined(last), found.schema)
        if last:
            return found.select("_row", key, F.when(F.col("n_groups").isNotNull(), F.struct(
                *[n.name for n in FRAGMENT_TYPE])).alias("_f"))


def align_tokens(docs: DataFrame, ranks_file: str, model_file: str, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Token groups and links of each document.

    ``ranks_file`` holds a byte-level vocabulary (A), encoding a space and the
    text; ``model_file`` a SentencePiece model (B), encoding the text. One row per
    row of ``docs``: its key, ``row`` (a number of its own), ``groups`` (the ids of
    each group as ``a1,a2|b1;a3|b2,b3``), ``n_groups``, ``n_a`` and ``n_b`` (tokens),
    and ``link_a``, ``link_b`` (the ids of each link). A text that is null or empty, or that the tokens of A
    or B don't spell, has no groups: an empty string, 0 and empty lists.

    Rows are numbered anew each time the result is computed, so write it, or the
    columns needed, before counting and scoring its links.
    """
    ranks, model = Path(ranks_file).read_bytes(), Path(model_file).read_bytes()
    rows = docs.select(F.col(key), F.col(text).alias("_text"), F.monotonically_increasing_id().alias("_row"))
    # Even numbers for short texts, odd ones for long texts: both are numbered apart.
    is_long = F.coalesce(F.length("_text") > PIECE_CHARS, F.lit(False))
    short = _align_short(rows.where(~is_long).select(key, (F.col("_row") * 2).alias("_row"), "_text"), ranks, model)
    parts = rows.where(is_long).select(
        key, (F.col("_row") * 2 + 1).alias("_row"), F.explode(_parts(F.col("_text"))).alias("_part"))
    parts = parts.select("_row", key, "_part.*").repartition("_row", "start")
    found = short.select("_row", key, "_f").unionByName(_align_long(parts, key, ranks, model))
    return found.select(
        key, F.col("_row").alias("row"), F.coalesce(F.rtrim(F.col("_f.groups"), F.lit(";")), F.lit("")).alias("groups"),
        *[F.coalesce(f"_f.{n}", F.lit(0)).alias(n) for n in COUNTS],
        *[F.coalesce(f"_f.{n}", F.array().cast("array<int>")).alias(n) for n in ("link_a", "link_b")])


def _links(aligned: DataFrame) -> DataFrame:
    """One row per link: its document's ``row`` and its ``pair`` of ids."""
    links = aligned.select("row", F.inline(F.arrays_zip("link_a", "link_b")))
    return links.select("row", (F.shiftleft(F.col("link_a").cast("long"), 32) + F.col("link_b")).alias("pair"))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links of the corpus hold each pair of ids, written to a table.

    Returns ``pair`` (the id of A in the upper 32 bits, that of B in the lower),
    ``n`` and ``is_best``: whether no other id of A has more links with that of B.
    """
    counts = stored(_links(aligned).groupBy("pair").agg(F.count(F.lit(1)).alias("n")), "pair-counts")
    own = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    best = counts.groupBy(own.alias("b")).agg(F.max("n").alias("most"))
    return stored(counts.join(best, own == F.col("b")).select(
        "pair", "n", (F.col("n") == F.col("most")).alias("is_best")), "pair-counts")


def link_scores(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Per document with links: ``row``, ``n_best`` (links of the best pairs) and
    ``count_sum`` (over the counts of all its links).

    The most frequent pairs make up most links and are looked up in each task;
    links of the others are rare by definition and joined by a shuffle.
    """
    common = counts.orderBy(F.desc("n"), "pair").limit(COMMON_PAIRS)
    found = _links(aligned).join(F.broadcast(common), "pair", "left")
    sums = [F.count_if("is_best").alias("n_best"), F.sum("n").alias("count_sum")]
    rare = found.where(F.col("n").isNull()).select("row", "pair").join(counts, "pair")
    both = found.where(F.col("n").isNotNull()).groupBy("row").agg(*sums).unionByName(rare.groupBy("row").agg(*sums))
    return both.groupBy("row").agg(*[F.sum(n).alias(n) for n in ("n_best", "count_sum")])
