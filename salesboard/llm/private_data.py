"""Personal data in documents, and terms that give it away."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesboard.llm.batches import by_bytes
from salesboard.llm.filters import HashFilter
from salesboard.llm.tables import stored

KINDS = ("email", "ip", "card", "phone")
TERM = "term"

EMAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]*\Z")
EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NOT_NAME = re.compile(r"[^A-Za-z0-9._%+-]")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]{3,}")
LETTER = re.compile(r"[^\W\d_]")

NEARBY_CHARS = 80
MIN_CONTEXTS = 3
MIN_SHARE = 0.5
MIN_BITS = 8.0
COUNTED_TERMS = 200_000
SPANS = "array<struct<kind: string, start: int, end: int>>"
SPANS_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def luhn(digits: list[int]) -> bool:
    """Whether the check digit of a card number fits the others."""
    doubled = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses. Looking from each @ backwards gives the matches of
    name, @ and host in one pattern, without trying every word as a name."""
    free = at = 0
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > free:
            block = max(free, start - 64)
            run = EMAIL_NAME.search(text, block, start).start()
            start = run
            if run > block:
                break
        host = EMAIL_HOST.match(text, at) if start < at else None
        if host:
            yield start, host.end()
            free = at = host.end()
        else:
            at += 1


def entities(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's place in ``KINDS``, end) of all personal data, in order.

    Of each kind, the leftmost matches that don't overlap are taken; an address
    part over 255, a card number of other than 12 to 19 digits or with a wrong
    check digit, and a phone number of other than 9 to 15 digits drop out.
    """
    found = [(start, 0, end) for start, end in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
              if all(int(part[-4:]) <= 255 and len(part.lstrip("0")) < 4 for part in m.group().split("."))]
    found += [(m.start(), 2, m.end()) for m in CARD.finditer(text)
              if 12 <= len(d := _digits(m.group())) <= 19 and luhn(d)]
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return sorted(found)


def _hash(text: str) -> int:
    value = xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass"))
    return value - (1 << 64) if value >> 63 else value


def words_nearby(text: str, start: int, end: int) -> list[str]:
    """The lower-cased words up to 80 characters before and after a span, but
    for those of which only a part lies there."""
    return [m.group().lower()
            for a, b in ((max(0, start - NEARBY_CHARS), start), (end, min(len(text), end + NEARBY_CHARS)))
            for m in WORD.finditer(text, a, b)
            if not (m.start() and LETTER.match(text, m.start() - 1)) and not LETTER.match(text, m.end())]


def _known_data(text: Column) -> Column:
    """Spans of personal data, and the terms around each: what it is, which
    term, and up to two words on each side of the term, as hashes. The words
    after personal data follow those before it, so that a name right beside an
    address has words on both sides."""
    near = pa.list_(pa.struct([("entity", pa.int64()), ("term", pa.int64()), ("context", pa.int64())]))

    @F.arrow_udf(f"spans {SPANS}, near array<struct<entity: long, term: long, context: long>>")
    def find(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for part in by_bytes(column):
                spans, around = [], []
                for text in part.to_pylist():
                    own = entities(text)
                    spans.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in own])
                    around.append([
                        {"entity": entity, "term": _hash(word),
                         "context": _hash(" ".join([*words[max(0, i - 2):i], "", *words[i + 1:i + 3]]))}
                        for a, _, b in own
                        for entity, words in [(_hash(text[a:b]), words_nearby(text, a, b))]
                        for i, word in enumerate(words)])
                yield pa.StructArray.from_arrays(
                    [pa.array(spans, SPANS_TYPE), pa.array(around, near)], names=["spans", "near"])

    return find(F.coalesce(text, F.lit("")))


class _Hashes(dict):
    """Hashes of the words met so far."""

    def __missing__(self, word: str) -> int:
        if len(self) >= COUNTED_TERMS:
            self.clear()
        self[word] = value = _hash(word)
        return value


def _term_counts(docs: DataFrame, text: str, wanted: HashFilter) -> DataFrame:
    """``term`` and ``docs``: how many documents have each term that may be in
    ``wanted``. Tasks add up their own documents first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, totals = _Hashes(), Counter()

        def flush() -> pa.RecordBatch:
            return pa.record_batch([pa.array(list(totals), pa.int64()), pa.array(list(totals.values()), pa.int64())],
                                   names=["term", "docs"])

        for batch in batches:
            for text in batch[0]:
                own = np.array([hashes[w] for w in {w.lower() for w in WORD.findall(text.as_py())}], np.int64)
                totals.update(own[wanted.may_contain(own)].tolist())
                if len(totals) > COUNTED_TERMS:
                    yield flush()
                    totals.clear()
        yield flush()

    return (docs.where(F.col(text).isNotNull()).select(text).mapInArrow(count, "term long, docs long")
            .groupBy("term").agg(F.sum("docs").alias("docs")))


def revealing_terms(docs: DataFrame, near: DataFrame, text: str = "text") -> DataFrame:
    """Terms that give an entity away: ``term`` (hash), ``share``, ``bits``.

    ``near`` has a row (id, entity, term, context) for each term beside personal
    data in a document. ``share`` is how many of the documents with the term have the entity
    beside it, and ``bits`` how much more likely the term makes the entity than
    it is at large. A term must stand beside the entity in three different
    contexts, so that copies of one passage prove nothing.
    """
    joint = stored(near.groupBy("term", "entity")
                   .agg(F.countDistinct("id").alias("together"), F.countDistinct("context").alias("contexts"))
                   .where(F.col("contexts") >= MIN_CONTEXTS).drop("contexts"), "terms-beside-entities")
    at_large = near.groupBy("entity").agg(F.countDistinct("id").alias("with_entity"))
    counts = _term_counts(docs, text, HashFilter.build(joint.select("term")))
    total = docs.count()
    share = F.least(F.lit(1.0), F.col("together") / F.col("docs"))
    bits = F.log2(F.col("share") * total / F.col("with_entity"))
    return (joint.join(counts, "term").join(at_large, "entity")
            .withColumn("share", share).withColumn("bits", bits)
            .where((F.col("share") >= MIN_SHARE) & (F.col("bits") >= MIN_BITS))
            .groupBy("term").agg(F.max("share").alias("share"), F.max("bits").alias("bits")))


def _term_places(text: Column, wanted: HashFilter) -> Column:
    """``array<struct<term, start, end>>`` of all words that may be wanted."""
    kind = pa.list_(pa.struct([("term", pa.int64()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf("array<struct<term: long, start: int, end: int>>")
    def find(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = _Hashes()
        for column in columns:
            for part in by_bytes(column):
                out = []
                for text in part.to_pylist():
                    words = list(WORD.finditer(text))
                    own = np.array([hashes[m.group().lower()] for m in words], np.int64)
                    out.append([{"term": int(own[i]), "start": words[i].start(), "end": words[i].end()}
                                for i in np.flatnonzero(wanted.may_contain(own))])
                yield pa.array(out, kind)

    return find(F.coalesce(text, F.lit("")))


def find_private_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key and ``spans``, the personal data in it and
    the terms that give personal data away, in order of start.

    A span has a ``kind`` (``email``, ``ip``, ``card``, ``phone``, ``term``), and
    ``start`` and ``end`` in characters. How strongly terms reveal personal data
    is estimated from all documents, see ``revealing_terms``. Null texts have no
    spans. Keys are unique; documents that repeat a key each get the terms of
    all of them. Other columns of ``docs`` are not read.
    """
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    known = stored(docs.select("id", _known_data(F.col("text")).alias("found")).select("id", "found.*"), "private-data")
    near = known.select("id", F.explode("near").alias("n")).select("id", "n.*")
    terms = stored(revealing_terms(docs, near), "revealing-terms")
    spans = known.select(F.col("id").alias(key), "spans")
    if terms.isEmpty():
        return spans
    places = (docs.select("id", F.explode(_term_places(F.col("text"), HashFilter.build(terms.select("term")))).alias("p"))
              .select("id", "p.*").join(terms, "term")
              .groupBy("id").agg(F.collect_set(F.struct(F.lit(TERM).alias("kind"), "start", "end")).alias("terms")))
    both = F.concat("spans", F.coalesce("terms", F.array().cast(SPANS)))
    order = F.array(*[F.lit(k) for k in (*KINDS, TERM)])
    ranked = F.array_sort(F.transform(both, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"))))
    named = F.transform(ranked, lambda s: F.struct(
        F.element_at(order, s["rank"].cast("int")).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return (spans.withColumnRenamed(key, "id").join(places, "id", "left")
            .select(F.col("id").alias(key), named.alias("spans")))


def sanitise(text: Column, spans: Column) -> Column:
    """A text with its spans generalised: personal data becomes its kind in
    angle brackets, and revealing terms are removed. Overlapping spans are
    taken from the left. Null stays null."""

    @F.arrow_udf("string")
    def replace(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts.to_pylist(), spans.to_pylist()):
            if text is None:
                out.append(None)
                continue
            parts, at = [], 0
            for span in own or []:
                if span["start"] >= at:
                    parts += [text[at:span["start"]], "" if span["kind"] == TERM else f"<{span['kind']}>"]
                at = max(at, span["end"])
            out.append("".join([*parts, text[at:]]))
        return pa.array(out, pa.string())

    return replace(text, spans)
