"""Documents that repeat benchmark questions, reworded numbers and all."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesboard.llm.batches import by_bytes, pieces
from salesboard.llm.filters import HashFilter
from salesboard.llm.tables import stored

WINDOW = 5
COVERAGE = 0.8
CACHED_WORDS = 300_000
CACHED_LENGTH = 40
NAME_SHARE = 2 / 3

# Scripts written without spaces, where every character counts as a word:
# Thai to Myanmar, Khmer, kana, Han and its extensions.
SPACELESS = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u31f0-\u31ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
SENTENCE_ENDS = ".!?:\n。！？："
TOKENS = re.compile(rf"[^\W\d_{SPACELESS}]+|\d+(?:[.,]\d+)*|[%$€£°{SENTENCE_ENDS}]|(?=[^\W\d_])[{SPACELESS}]")
UNITS = frozenset("""
    mm cm dm m km inch inches foot feet ft yard yards mile miles mg g kg t lb lbs oz ml cl l litre litres liter liters
    s sec second seconds min minute minutes h hour hours day days week weeks month months year years
    % $ € £ ° cent cents dollar dollars euro euros pound pounds usd eur gbp kmh mph w kw kwh v a hz
""".split())

# What a token is, in the low bits of its code: anything else is a plain word.
NUMBER, UNIT, TITLE, STOP = 1, 2, 4, 8
KINDS = 31
# Codes of the placeholders for numbers, units and names.
NUMBER_SLOT, UNIT_SLOT, NAME_SLOT = 32, 64, 96
FACTOR = np.int64(0x1E3779B97F4A7C15)


def _code(token: str) -> int:
    """A hash of a token's lower-cased form, and what the token is."""
    lowered = token.lower()
    kind = NUMBER if token[0].isdigit() else STOP if token in SENTENCE_ENDS else 0
    if lowered in UNITS:
        kind |= UNIT
    if token[0].isupper() and token[1:] == lowered[1:] and len(token) > 1:
        kind |= TITLE
    return xxhash.xxh64_intdigest(lowered.encode("utf-8", "surrogatepass")) >> 1 & ~KINDS | kind


class _Codes(dict):
    """What stands between two spaces, to the codes of its tokens."""

    def __missing__(self, chunk: str) -> list[int]:
        found = [_code(token) for token in TOKENS.findall(chunk)]
        if len(chunk) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[chunk] = found
        return found

    def of(self, text: str) -> np.ndarray:
        """Codes of a text's tokens, after a stop."""
        chunks = chain.from_iterable(piece.split(" ") for piece in pieces(text))
        return np.fromiter(chain([STOP], chain.from_iterable(map(self.__getitem__, chunks))), np.int64)


class Templates:
    """The words of some texts, with typed placeholders for what a copy may change.

    Numbers, units after a number, and capitalised words inside a sentence
    become placeholders; other words are lower-cased. A capitalised word that
    opens a sentence may be a name or not, so windows with such words have a
    reading for each choice.

    ``words`` has what each word reads as, ``slots`` the hash of the original
    for placeholders (marked if it is a name) and 0 for others, ``openers``
    the same for words that may be names, and ``owners`` the text of each.
    """

    def __init__(self, texts: list[str], codes: _Codes):
        parts = [codes.of(text) for text in texts]
        found = np.concatenate(parts) if parts else np.zeros(0, np.int64)
        before = np.roll(found, 1)  # every text begins with a stop
        number = found & NUMBER > 0
        unit = (found & UNIT > 0) & (before & NUMBER > 0)
        title = (found & TITLE > 0) & ~unit
        opens = title & (before & STOP > 0)
        value, name = found & ~KINDS, title & ~opens
        kept = found & STOP == 0
        self.words = np.select([number, unit, name], [NUMBER_SLOT, UNIT_SLOT, NAME_SLOT], value)[kept]
        self.slots = np.where(number | unit, value, np.where(name, value | TITLE, 0))[kept]
        self.openers = np.where(opens, value | TITLE, 0)[kept]
        self.owners = np.repeat(np.arange(len(parts)), [len(part) for part in parts])[kept]
        self.starts = np.searchsorted(self.owners, np.arange(len(parts)))

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, place and reading of every run of five words of one text; bit
        k of a reading says that word k, which opens a sentence, is taken as a
        name. Runs with fewer than two words outside placeholders say too
        little and are left out, as are texts of fewer than five words."""
        count = max(0, len(self.words) - WINDOW + 1)
        plain, choices = np.zeros(count, np.int8), np.zeros(count, np.int8)
        for k in range(WINDOW if count else 0):
            plain += self.slots[k:k + count] == 0
            choices |= (self.openers[k:k + count] > 0).astype(np.int8) << k
        at = np.flatnonzero((plain >= 2) & (self.owners[:count] == self.owners[WINDOW - 1:]))
        found = [(self._hashes(at, 0), at, np.zeros(len(at), np.int64))]
        open_at = at[choices[at] > 0]
        patterns = np.unique(choices[open_at]).tolist()
        for reading in range(1, 1 << WINDOW):
            if any(pattern & reading == reading for pattern in patterns):
                own = open_at[choices[open_at] & reading == reading]
                found.append((self._hashes(own, reading), own, np.full(len(own), reading)))
        hashes, places, readings = map(np.concatenate, zip(*found))
        return hashes, places, readings

    def _hashes(self, at: np.ndarray, reading: int) -> np.ndarray:
        mixed = np.zeros(len(at), np.int64)
        for k in range(WINDOW):
            mixed = (mixed ^ (NAME_SLOT if reading >> k & 1 else self.words[at + k])) * FACTOR
            mixed ^= mixed >> 29
        return mixed

    def fillings(self, place: int, reading: int) -> list[int]:
        """What fills the placeholders of one window, in order."""
        found = [(self.openers if reading >> k & 1 else self.slots)[place + k] for k in range(WINDOW)]
        return [int(slot) for slot in found if slot]


def windows(text: Column, known: HashFilter | None = None) -> Column:
    """``array<struct<hash, place, slots>>`` of a text's template windows, or of
    those only that may be in ``known``. Null counts as empty."""
    kind = pa.list_(pa.struct([("hash", pa.int64()), ("place", pa.int32()), ("slots", pa.list_(pa.int64()))]))

    @F.arrow_udf("array<struct<hash: long, place: int, slots: array<long>>>")
    def find(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codes = _Codes()
        for column in columns:
            for part in by_bytes(column):
                templates = Templates(part.to_pylist(), codes)
                found = templates.windows()
                if known is not None:
                    hit = known.may_contain(found[0])
                    found = [values[hit] for values in found]
                out = [[] for _ in range(len(part))]
                for h, p, reading in zip(*(values.tolist() for values in found)):
                    owner = templates.owners[p]
                    out[owner].append({"hash": h, "place": int(p - templates.starts[owner]),
                                       "slots": templates.fillings(p, reading)})
                yield pa.array(out, kind)

    return find(F.coalesce(text, F.lit("")))


def agreeing_places(run: list[dict]) -> list[int]:
    """Places of the windows of a run whose slots keep to the run's mapping.

    A number or unit of the item stands for the value it has in most windows;
    of equals, for itself. Different ones may share a value. A name must stand
    for one name, and that for it, in two thirds of the windows of each: where
    one person becomes two, it is unclear who is who, and neither counts.
    """
    windows = [(w["place"], set(zip(w["slots"], w["doc_slots"]))) for w in run]
    pairs = Counter(pair for _, own in windows for pair in own)
    old, new, best = Counter(), Counter(), {}
    for (a, b), n in pairs.items():
        old[a] += n
        new[b] += n
        best[a] = max(best.get(a, (0, False, 0)), (n, a == b, b))
    kept = {(a, b) for (a, b), n in pairs.items()
            if (n >= NAME_SHARE * max(old[a], new[b]) if a & TITLE else best[a][2] == b)}
    return sorted({place for place, own in windows if own <= kept})


def _agreeing(run: Column) -> Column:
    """``agreeing_places`` of a run; null for null."""

    @F.arrow_udf("array<int>")
    def find(runs: pa.Array) -> pa.Array:
        return pa.array([run and agreeing_places(run) for run in runs.to_pylist()], pa.list_(pa.int32()))

    return find(run)


def _telling_windows(items: DataFrame, sizes: DataFrame, coverage: float) -> DataFrame:
    """``item``, ``hash`` of the rarest windows of each item, so many that a
    document without any of them can't reach the coverage."""
    shared = items.groupBy("hash").agg(F.countDistinct("item").alias("sharing"))
    places = items.join(shared, "hash").groupBy("item", "place").agg(
        F.max("sharing").alias("sharing"), F.collect_set("hash").alias("hashes"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy("sharing", "place"))
    needed = F.greatest(F.lit(1), F.ceil(F.col("windows") * coverage - 1e-6))
    return (places.withColumn("rank", rank).join(sizes, "item")
            .where(F.col("rank") <= F.col("windows") - needed + 1)
            .select("item", F.explode("hashes").alias("hash")).distinct())


def leaked_questions(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                     item_key: str = "item_id", item_text: str = "text", coverage: float = COVERAGE) -> DataFrame:
    """Pairs of a document and a benchmark item it holds: ``doc_id``,
    ``item_id``, ``coverage``, ``verbatim``.

    Both sides are turned into templates, in which numbers, units and names
    are placeholders, and cut into windows of five words. A document's windows
    pass a filter of the benchmark's windows. Those that only few items share
    then decide which pairs can reach the coverage, so that a phrase of many
    items pairs nothing off, and an exact join compares these pairs in full.

    Windows that lie at one distance from the item's form a run. Windows whose
    slots contradict the others of their run are left out, see
    ``agreeing_places``. ``coverage`` is the share of the item's windows found,
    at least the given one; ``verbatim`` says that some run kept all slot
    values, so that the question was not given new numbers or names.

    Items under five words can't be told from ordinary text and match nothing;
    in scripts without spaces, each character is a word. Null texts count as
    empty. Rows repeated in either table give one pair.
    """
    items = stored(
        benchmark.select(F.col(item_key).alias("item"), F.explode(windows(F.col(item_text))).alias("w"))
        .select("item", "w.*").distinct(), "benchmark-windows")
    sizes = items.groupBy("item").agg(F.countDistinct("place").alias("windows"))
    known = HashFilter.build(items.select("hash"))
    hits = stored(
        docs.select(F.col(key).alias("doc"), F.explode(windows(F.col(text), known)).alias("w"))
        .select("doc", "w.hash", F.col("w.place").alias("doc_place"), F.col("w.slots").alias("doc_slots")),
        "benchmark-hits")
    pairs = (hits.select("doc", "hash").distinct().join(_telling_windows(items, sizes, coverage), "hash")
             .select("doc", "item").distinct())
    runs = (pairs.join(items, "item").join(hits, ["doc", "hash"])
            .groupBy("doc", "item", (F.col("doc_place") - F.col("place")).alias("shift"))
            .agg(F.collect_set(F.struct("place", "slots", "doc_slots")).alias("run"),
                 F.array_distinct(F.flatten(F.collect_list(F.arrays_zip("slots", "doc_slots")))).alias("pairs")))
    count = F.size("pairs")
    consistent = ((F.size(F.array_distinct("pairs.slots")) == count)
                  & (F.size(F.array_distinct("pairs.doc_slots")) == count))
    places = F.coalesce(_agreeing(F.when(~consistent, F.col("run"))), F.col("run.place"))
    found = (runs.select("doc", "item", "pairs", places.alias("places"))
             .groupBy("doc", "item")
             .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"),
                  F.max(F.forall("pairs", lambda p: p["slots"] == p["doc_slots"])).alias("verbatim"))
             .join(sizes, "item").withColumn("coverage", F.col("found") / F.col("windows")))
    return found.where(F.col("coverage") >= coverage).select(
        F.col("doc").alias(key), F.col("item").alias(item_key), "coverage", "verbatim")
