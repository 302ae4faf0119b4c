"""Equal and near-equal texts against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
import xxhash
from odd_texts import ODD_TEXTS

from salesboard.llm.exact_dedup import equal_texts
from salesboard.llm.simhash import close_fingerprints, near_equal_texts
from salesboard.operators.components import smallest_reachable


@pytest.mark.parametrize("filter_bits", [64, 1 << 20])
def test_equal_texts(odd_docs, filter_bits):
    got = {tuple(r) for r in equal_texts(odd_docs, filter_bits=filter_bits).collect()}
    groups: dict[str, list] = {}
    for i, text in ODD_TEXTS:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    expected = {(i, min(own)[1], len(own), i == min(own)[1], hashlib.sha256(text.encode()).hexdigest())
                for text, own in groups.items() for _, i in own}
    assert got == expected


def test_equal_texts_use_no_python(odd_docs):
    plan = equal_texts(odd_docs)._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def test_unique_texts_are_not_shuffled_to_be_grouped(spark):
    docs = spark.range(500).selectExpr("id doc_id", "concat('text ', id) text")
    got = equal_texts(docs).collect()
    assert len(got) == 500 and all(r.kept and r.group_size == 1 for r in got)


def _components(ids: list[int], linked) -> dict[int, int]:
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def test_fingerprints_of_a_dense_group_and_far_ones(spark):
    pick = random.Random(5)
    centre = pick.getrandbits(64)
    values = {centre, 0, (1 << 64) - 1}
    while len(values) < 90:
        value = pick.choice(sorted(values))
        for _ in range(pick.choice([1, 2, 2, 3, 30])):
            value ^= 1 << pick.randrange(64)
        values.add(value)
    rows = [(v - (1 << 64) if v >> 63 else v, i) for i, v in enumerate(sorted(values))]
    links = close_fingerprints(spark.createDataFrame(rows, "fp long, id long"), 2)
    roots = {r.node: r.root for r in smallest_reachable(links).collect()}
    by_id = {i: v & (1 << 64) - 1 for v, i in rows}
    expected = _components(list(by_id), lambda a, b: (by_id[a] ^ by_id[b]).bit_count() <= 2)
    assert {i: roots.get(i, i) for i in by_id} == expected


def test_near_equal_texts(odd_docs):
    def fingerprint(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(text) for i, text in ODD_TEXTS}
    label = _components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    got = sorted(map(tuple, near_equal_texts(odd_docs, 3, 2).collect()))
    assert got == sorted((i, f"{prints[i]:016x}", label[i]) for i, _ in ODD_TEXTS)


def test_long_chains_are_followed(spark):
    links = spark.range(1, 200).selectExpr("id a", "id - 1 b")
    got = {r.node: r.root for r in smallest_reachable(links).collect()}
    assert got == {i: 0 for i in range(1, 200)}


def test_empty_tables(no_docs):
    assert equal_texts(no_docs).count() == 0
    assert near_equal_texts(no_docs, 3, 2).count() == 0
