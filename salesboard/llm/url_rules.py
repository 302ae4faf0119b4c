"""Allowing or blocking web pages by rules on host and path."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesboard.llm.filters import HashFilter
from salesboard.llm.tables import stored

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z lower-cased; empty for null and for text without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, CAPITALS, CAPITALS.lower()), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _possible(known: HashFilter):
    """A function that tells for each of an array of hashes whether it may be
    in the filter."""

    @F.arrow_udf("array<boolean>")
    def test(hashes: pa.Array) -> pa.Array:
        sizes = np.asarray(hashes.value_lengths())
        hit = known.may_contain(hashes.flatten().to_numpy(zero_copy_only=False))
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hit, pa.bool_()))

    return test


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow",
               key: str = "page_id", url: str = "url") -> DataFrame:
    """One row per page: its key, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` lists canonical URLs: ``host``, ``path`` (empty, or from its first
    slash) and ``verdict``. A rule fits its host and all subdomains of it where
    the page's path starts with the rule's. The longest fitting rule wins; of
    two verdicts for one rule the last by name (block before allow). Pages that
    no rule fits have a null rule and the ``default`` verdict.

    A page's possible rules are the ends of its host joined to the beginnings
    of its path, in the lengths that occur among the rules. They are tested
    against a Bloom filter of the rules, whose size is fixed. Only pages with a
    hit are joined with the rules, which removes false hits; the others pass
    straight through. Null and malformed urls fit no rule. Repeated rows give
    repeated results; other columns of ``pages`` are not read.
    """
    listed = rules.select(F.concat("host", "path").alias("rule"), F.col("verdict").alias("rule_verdict"),
                          F.size(F.split("host", r"\.")).alias("labels"), F.char_length("path").alias("chars"))
    shapes = sorted(map(tuple, listed.select("labels", "chars").distinct().collect()))
    known = HashFilter.build(listed.select(F.xxhash64("rule")))

    candidates = [F.when((F.size(F.split("host", r"\.")) >= labels) & (F.char_length("path") >= chars),
                         F.concat(F.substring_index("host", ".", -labels), F.left(F.col("path"), F.lit(chars))))
                  for labels, chars in shapes]
    possible = F.array_compact(F.array(*candidates)) if candidates else F.array().cast("array<string>")
    tested = (pages.select(F.col(key).alias("id"), host(F.col(url)).alias("host"), path(F.col(url)).alias("path"))
              .withColumn("rules", possible)
              .withColumn("hits", _possible(known)(F.transform("rules", lambda r: F.xxhash64(r))))
              .withColumn("rules", F.filter("rules", lambda r, i: F.get("hits", i))).drop("hits"))
    tested = stored(tested, "url-candidates")

    fitting = (tested.select("host", "path", F.explode("rules").alias("rule")).distinct().join(listed, "rule")
               .groupBy("host", "path")
               .agg(F.max(F.struct(F.char_length("rule").alias("length"), "rule", "rule_verdict")).alias("best")))
    hit = F.size("rules") > 0
    judged = tested.where(hit).join(fitting, ["host", "path"], "left").select(
        "id", "host", "path", "best.rule", F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict"))
    others = tested.where(~hit).select(
        "id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    return judged.union(others).withColumnRenamed("id", key)
