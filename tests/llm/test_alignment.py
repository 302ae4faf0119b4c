"""Token alignment against a plain loop over the bytes of each text."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict
from functools import reduce
from pathlib import Path

import pytest
from odd_texts import ODD_TEXTS
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from salesboard.llm import jobs
from salesboard.llm.bpe import byte_symbols
from salesboard.llm.token_alignment import Aligner, align_tokens


@pytest.fixture(scope="module")
def by_byte(vocabularies):
    """Groups and links of a text, from both libraries, byte by byte."""
    byte_level = Tokenizer.from_file(f"{vocabularies}/byte_bpe_50k.json")
    byte_level.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=f"{vocabularies}/piece_bpe_32k.model")
    value = {symbol: bytes([b]) for b, symbol in enumerate(byte_symbols())}

    def spelt(piece):
        return bytes([int(piece[3:5], 16)]) if piece.startswith("<0x") and len(piece) == 6 else (
            piece.replace("▁", " ").encode())

    def align(text):
        a = [(i, b"".join(value[c] for c in byte_level.id_to_token(i)))
             for i in byte_level.encode(f" {text or ''}", add_special_tokens=False).ids]
        b = [(i, spelt(pieces.id_to_piece(i))) for i in pieces.encode(text or "")]
        whole = f" {text}".encode()
        if not text or b"".join(s for _, s in a) != whole or b"".join(s for _, s in b) != whole:
            return "", [], 0, 0
        owner = [[(k, i) for k, (i, s) in enumerate(side) for _ in s] for side in (a, b)]
        links = dict.fromkeys(zip(*owner))
        groups, own_a, own_b = [], {}, {}
        for at, (x, y) in enumerate(zip(*owner)):
            own_a[x], own_b[y] = None, None
            if at + 1 == len(whole) or (owner[0][at + 1] != x and owner[1][at + 1] != y):
                groups.append("|".join(",".join(str(i) for _, i in own) for own in (own_a, own_b)))
                own_a, own_b = {}, {}
        return ";".join(groups), [(x[1], y[1]) for x, y in links], len(a), len(b)

    return align


def test_alignments_match_byte_by_byte(spark, scratch, odd_docs, by_byte):
    odd_docs.write.parquet(f"{scratch}/documents.parquet")
    expected = [(i, *by_byte(text)) for i, text in ODD_TEXTS]
    counts = Counter(pair for _, _, links, _, _ in expected for pair in links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    rows = [(i, n_a, n_b, len(groups.split(";")) if groups else 0, len(links),
             sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links),
             hashlib.sha256(groups.encode()).hexdigest() if groups else "")
            for i, groups, links, n_a, n_b in expected]
    assert sorted(map(tuple, jobs.document_alignments(spark, scratch).collect())) == sorted(rows)


def test_fragments_join_to_the_same_whole_in_any_order(vocabularies, by_byte):
    aligner = Aligner(Path(vocabularies, "byte_bpe_50k.tiktoken").read_bytes(),
                      Path(vocabularies, "piece_bpe_32k.model").read_bytes())
    text = "Übermäßig naïve tokens: 漢字漢字漢字, 12345678 and unbelievable   gaps.\n\nEnd"
    (a, b), = aligner.encode([text])
    groups, links, _, _ = by_byte(text)
    pick = random.Random(5)
    for width in (1, 2, 3, 7, 50, 1000):
        parts = [f for _, f in aligner.fragments(a, b, 0, width)]
        while len(parts) > 1:
            at = pick.randrange(len(parts) - 1)
            parts[at:at + 2] = [reduce(aligner.join, parts[at:at + 2])]
        whole = aligner.whole(parts[0])
        assert whole.groups == f"{groups};"
        assert list(zip(whole.link_a.tolist(), whole.link_b.tolist())) == links
        assert (whole.n_a, whole.n_b, len(whole.head_a), len(whole.tail_b)) == (len(a), len(b), 0, 0)


def test_texts_that_a_vocabulary_cannot_spell_have_no_groups(spark, vocabularies):
    # Made-up texts; U+2581 is what SentencePiece writes for a space.
    docs = spark.createDataFrame([(1, "a▁b"), (2, "a b " * 40_000 + "▁"), (None, "a b")], "doc_id long, text string")
    files = f"{vocabularies}/byte_bpe_50k.tiktoken", f"{vocabularies}/piece_bpe_32k.model"
    got = {r.doc_id: (r.groups, r.n_a, len(r.link_b)) for r in align_tokens(docs, *files).collect()}
    assert got[1] == got[2] == ("", 0, 0) and got[None][1:] == (2, 2)
    assert align_tokens(docs.limit(0), *files).count() == 0
