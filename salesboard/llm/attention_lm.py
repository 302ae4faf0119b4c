"""How predictable each text is, to a language model trained on the corpus."""

from __future__ import annotations

import base64
import math
from array import array
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesboard.llm import attention
from salesboard.llm.batches import by_bytes
from salesboard.llm.tables import stored

# How the rank file's vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_WORD = b"\n"
FREQUENT_WORDS = 1 << 18
COUNTED_WORDS = 200_000
BATCH_BYTES = 1 << 18
ROUNDS = 3
ATTENTION_SHARE = 0.8


class Subwords:
    """Subword ids of lower-cased words."""

    def __init__(self, ranks: str):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
        self.end = len(table)
        self.size = self.end + 1
        encoding = tiktoken.Encoding("subwords", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self.known = _WordIds(encoding.encode_ordinary)

    def ids(self, words: list[bytes]) -> np.ndarray:
        """The ids of the words, each encoded by itself after a space."""
        return np.frombuffer(b"".join([self.known[w] for w in words]), np.int32)

    def lengths(self, words: list[bytes]) -> list[int]:
        """How many ids each word has, 1 at least."""
        return [len(self.known[w]) // 4 for w in words]


class _WordIds(dict):
    """Packed ids of the words met so far; emptied when it grows too large."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= COUNTED_WORDS:
            self.clear()
        self[word] = ids = array("i", self.encode(" " + word.decode("utf-8", "replace"))).tobytes()
        return ids


def words_of(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").lower().split()


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= COUNTED_WORDS:
            self.clear()
        value = xxhash.xxh64_intdigest(word)
        self[word] = value = value - (1 << 64) if value >> 63 else value
        return value


def corpus_counts(texts: DataFrame, ranks: str) -> DataFrame:
    """``subword`` (or null), ``word`` (a hash, or null) and ``n``: how often
    each occurs in a column of texts, one end per text included. Tasks add up
    their own texts first, in tables of bounded size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, words = Subwords(ranks), Counter()
        totals = np.zeros(subwords.size, np.int64)

        def flush() -> pa.RecordBatch:
            by_count: dict[int, list[bytes]] = {}
            for word, n in words.items():
                if word != END_WORD:
                    by_count.setdefault(n, []).append(word)
            totals[subwords.end] += words[END_WORD]
            for n, some in by_count.items():
                totals[:] += n * np.bincount(subwords.ids(some), minlength=subwords.size)
            hashes = _WordHashes()
            return pa.record_batch([pa.nulls(len(words), pa.int32()), pa.array([hashes[w] for w in words], pa.int64()),
                                    pa.array(words.values(), pa.int64())], names=["subword", "word", "n"])

        for batch in batches:
            for text in batch[0]:
                words.update(words_of(text.as_py()))
                words[END_WORD] += 1
                if len(words) > COUNTED_WORDS:
                    yield flush()
                    words.clear()
        yield flush()
        used = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(used, pa.int32()), pa.nulls(len(used), pa.int64()), pa.array(totals[used])],
                              names=["subword", "word", "n"])

    return (texts.mapInArrow(count, "subword int, word long, n long")
            .groupBy("subword", "word").agg(F.sum("n").alias("n")))


def _flatten(p: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([p[name].ravel() for name in sorted(p)]).astype(np.float64)


def _restore(values: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    out, at = {}, 0
    for name in sorted(like):
        out[name] = values[at:at + like[name].size].reshape(like[name].shape).astype(np.float32)
        at += like[name].size
    return out


def fit(texts: DataFrame, vocabulary: attention.Vocabulary, ranks: str, rounds: int = ROUNDS) -> dict[str, np.ndarray]:
    """An attention model trained on all texts, from start to end.

    Each text belongs to one round. In each round, every task trains the model
    on its own share of the texts, and the results are averaged, weighted by
    subwords. So the work grows with the corpus, and the driver gets one model
    a round. The average, and with it every score, depends somewhat on how the
    texts are divided among tasks.
    """
    column = F.col(texts.columns[0])
    model = attention.initial(vocabulary)

    def improve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, own, seen = Subwords(ranks), {name: a.copy() for name, a in model.items()}, 0
        for batch in batches:
            for part in by_bytes(batch[0]):
                ids = [np.array([subwords.end, *subwords.ids(words_of(t)), subwords.end]) for t in part.to_pylist()]
                attention.train(own, vocabulary, ids)
                seen += sum(map(len, ids))
        if seen:
            values = _flatten(own)
            yield pa.record_batch([pa.array(np.arange(len(values))), pa.array(values * seen),
                                   pa.array(np.full(len(values), seen))], names=["place", "value", "weight"])

    for number in range(rounds):
        found = (texts.where(column.isNotNull() & (F.pmod(F.xxhash64(column), F.lit(rounds)) == number))
                 .mapInArrow(improve, "place long, value double, weight long")
                 .groupBy("place").agg((F.sum("value") / F.sum("weight")).alias("value")).toArrow())
        if len(found):
            values = np.empty(len(found))
            values[found["place"].to_numpy()] = found["value"].to_numpy()
            model = _restore(values, model)
    return model


SCORES = "n_tokens long, n_known long, base double, score double, rare array<struct<word: long, chance: double>>"


def _scores(text: Column, ranks: str, vocabulary: attention.Vocabulary, model: dict[str, np.ndarray],
            words: np.ndarray, counts: np.ndarray, total: int, distinct: int) -> Column:
    """Scores of a text, but for the words not among the frequent ``words``
    (sorted hashes), which are returned in ``rare``, each with the attention
    model's part of its probability (natural log)."""
    rare = pa.struct([("word", pa.int64()), ("chance", pa.float64())])
    kind = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()),
                      ("score", pa.float64()), ("rare", pa.list_(rare))])
    base = np.log10((counts + 0.5) / (total + 0.5 * (distinct + 1)))
    listed = np.log(counts / max(1, total) * (1 - ATTENTION_SHARE))

    @F.arrow_udf(SCORES)
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        subwords, hashes, scorer = Subwords(ranks), _WordHashes(), attention.Scorer(model, vocabulary)
        for column in columns:
            for part in by_bytes(column, BATCH_BYTES):
                texts = [[*words_of(t), END_WORD] for t in part.to_pylist()]
                ids = [np.array([subwords.end, *subwords.ids(t[:-1]), subwords.end]) for t in texts]
                chances = scorer.log_probabilities(ids)
                starts = np.cumsum([0, *(n for t in texts for n in (*subwords.lengths(t[:-1]), 1))])[:-1]
                by_word = np.add.reduceat(chances, starts) + np.log(ATTENTION_SHARE)
                own = np.array([hashes[w] for t in texts for w in t], np.int64)
                place = np.minimum(np.searchsorted(words, own), max(0, len(words) - 1))
                known = words[place] == own if len(words) else np.zeros(len(own), bool)
                by_word[known] = np.logaddexp(by_word[known], listed[place[known]])
                ends = np.cumsum([len(t) for t in texts])
                out = []
                for a, b in zip([0, *ends], ends):
                    hit = known[a:b]
                    out.append({"n_tokens": int(b - a), "n_known": int(hit.sum()),
                                "base": float(base[place[a:b][hit]].sum()),
                                "score": float(by_word[a:b][hit].sum() / np.log(10)),
                                "rare": [{"word": w, "chance": c} for w, c in
                                         zip(own[a:b][~hit].tolist(), by_word[a:b][~hit].tolist())]})
                yield pa.array(out, kind)

    return score(F.coalesce(text, F.lit("")))


def score_texts(docs: DataFrame, learn: Column, ranks_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` and ``score``.

    Tokens are words (see ``words_of``) and one end per text. Counts of words
    come from all documents where ``learn`` holds: ``n_known`` tokens of a
    document occur there, among ``train_tokens``. ``base_score`` is the log10
    probability of the text from these counts alone, with half a count added to
    each word and to the unknown one.

    ``score`` is that of the trained model. A causal self-attention model gives
    the probability of each subword after those before it, and so of each word.
    It is averaged, with the larger weight, with the word's share of all
    ``train_tokens``. ``ranks_file`` has the subword vocabulary.

    The most frequent words, a fixed number, go to all tasks; only occurrences
    of others are shuffled, to be joined with their counts. Null texts count as
    empty and are scored by their end alone. Keys are unique. Other columns of
    ``docs`` are not read, unless ``learn`` names them.
    """
    ranks = Path(ranks_file).read_text(encoding="ascii")
    source = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), learn.alias("learn"))
    training = source.where("learn").select("text")
    counts = stored(corpus_counts(training, ranks), "corpus-counts")
    words = counts.where("word is not null").select("word", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()

    known = counts.where("subword is not null").select("subword", "n").toArrow()
    subword_counts = np.zeros(len(ranks.splitlines()) + 1)
    subword_counts[known["subword"].to_numpy()] = known["n"].to_numpy()
    vocabulary = attention.Vocabulary(subword_counts)
    model = fit(training, vocabulary, ranks)

    frequent = words.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow().sort_by("word")
    found = _scores(F.col("text"), ranks, vocabulary, model, frequent["word"].to_numpy(), frequent["n"].to_numpy(),
                    total, distinct)
    scored = stored(source.select("id", found.alias("s")).select("id", "s.*"), "text-scores")

    chance = F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(total + 0.5 * (distinct + 1)))
    # The log of the sum of both parts, which may be too small to be added as they are.
    listed = F.log(F.col("n") / F.lit(max(1, total)) * (1 - ATTENTION_SHARE))
    mixed = F.greatest("chance", listed) + F.log1p(F.exp(-F.abs(F.col("chance") - listed)))
    rare = (scored.select("id", F.explode("rare").alias("r")).select("id", "r.*").join(words, "word", "left")
            .groupBy("id").agg(F.count("n").alias("more_known"), F.sum(chance).alias("more_base"),
                               (F.sum(F.coalesce(mixed, "chance")) / math.log(10)).alias("more_score")))
    return scored.join(rare, "id", "left").select(
        F.col("id").alias(key), "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"))
