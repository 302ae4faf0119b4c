"""The language of each document, learned from labelled ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesboard.llm.batches import by_bytes, pieces

BUCKETS = 1 << 15
SMOOTHING = 0.5
UNDETERMINED = "und"
SPACE = 32

# Odd multipliers that spread the characters of an n-gram over the buckets.
SPREAD = np.array([2654435761, 2246822519, 3266489917], np.uint32)
PLAIN = np.array([c if chr(c).isalpha() else SPACE for c in range(128)], np.uint32)


def ngram_buckets(text: str) -> np.ndarray:
    """Hash buckets of the lower-cased text's runs of one, two and three
    characters. ASCII other than letters counts as space; runs of nothing else
    are left out."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    chars = np.where(chars < 128, PLAIN[np.minimum(chars, 127)], chars)
    found, mixed, filled = [], np.zeros(len(chars), np.uint32), np.zeros(len(chars), bool)
    for n, factor in enumerate(SPREAD):
        end = len(chars) - n
        if end <= 0:
            break
        mixed = (mixed[:end] ^ chars[n:]) * factor
        filled = filled[:end] | (chars[n:] != SPACE)
        found.append((mixed >> np.uint32(17))[filled])
    return np.concatenate(found)


def bucket_counts(text: str) -> np.ndarray:
    """How many n-grams of the text fall into each bucket; long texts are
    counted piece by piece."""
    return sum(np.bincount(ngram_buckets(piece), minlength=BUCKETS) for piece in pieces(text))


def ngram_counts(labelled: DataFrame, label: str, text: str) -> DataFrame:
    """``label``, ``bucket`` and ``n``: how often the n-grams of each bucket
    occur in all texts of a label. Each task adds up its own texts first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, content in zip(batch[0].to_pylist(), batch[1]):
                own = totals.setdefault(name, np.zeros(BUCKETS, np.int64))
                own += bucket_counts(content.as_py())
        for name, own in totals.items():
            used = np.flatnonzero(own)
            yield pa.record_batch([pa.array([name] * len(used), pa.string()), pa.array(used, pa.int64()),
                                   pa.array(own[used], pa.int64())], names=["label", "bucket", "n"])

    known = labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    return (known.select(F.col(label).cast("string"), text)
            .mapInArrow(count, "label string, bucket long, n long")
            .groupBy("label", "bucket").agg(F.sum("n").alias("n")))


class LanguageModel:
    """Log-probabilities of n-gram buckets by language (naive Bayes)."""

    def __init__(self, labels: list[str], counts: np.ndarray):
        self.labels = labels
        smooth = counts + SMOOTHING
        self.weights = np.log(smooth / smooth.sum(0, keepdims=True)).astype(np.float32)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability; of equals the
        first by name. ``und`` and 0 without a letter or a learned language."""
        if not text or not self.labels or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        used = bucket_counts(text)
        some = np.flatnonzero(used)
        scores = used[some].astype(np.float64) @ self.weights[some]
        best = int(scores.argmax())
        return self.labels[best], float(1 / np.exp(scores - scores[best]).sum())


def fit_language_model(labelled: DataFrame, label: str = "lang", text: str = "text") -> LanguageModel:
    """A model of all rows that have a text and a label.

    What reaches the driver is one number per language and hash bucket, so its
    size depends on the number of languages alone.
    """
    rows = ngram_counts(labelled, label, text).toArrow()
    names = rows["label"].to_pylist()
    labels = sorted(set(names))
    place = {name: i for i, name in enumerate(labels)}
    counts = np.zeros((BUCKETS, len(labels)))
    counts[rows["bucket"].to_numpy(), [place[n] for n in names]] = rows["n"].to_numpy()
    return LanguageModel(labels, counts)


def language(text: Column, model: LanguageModel) -> Column:
    """``struct<lang string, score double>``: the predicted language of a text
    and its probability, ``und`` and 0 for a null text or one without letters."""
    result = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang string, score double")
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for part in by_bytes(column):
                found = [model.predict(t) for t in part.to_pylist()]
                yield pa.StructArray.from_arrays(
                    [pa.array([lang for lang, _ in found], pa.string()),
                     pa.array([score for _, score in found], pa.float64())], fields=list(result))

    return predict(text)


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``lang_pred`` and ``score``. Repeated
    rows give repeated results; other columns of ``docs`` are not read."""
    found = docs.select(F.col(key), language(F.col(text), model).alias("_found"))
    return found.select(key, F.col("_found.lang").alias("lang_pred"), "_found.score")
