"""SentencePiece encoding against the library, ids, spans and decoded texts."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from odd_texts import ODD_TEXTS
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from salesboard.llm import jobs
from salesboard.llm.character_map import Normaliser
from salesboard.llm.sentence_pieces import PieceModel, encode_pieces


@pytest.fixture(scope="module")
def model_file(vocabularies):
    return f"{vocabularies}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


def test_tokens_spans_and_texts_match_the_library(odd_docs, model_file, library):
    got = encode_pieces(odd_docs, model_file).collect()
    texts = dict(ODD_TEXTS)
    assert len(got) == len(ODD_TEXTS)
    for row in got:
        expected = [(p.id, p.begin, p.end) for p in library.encode(texts[row.doc_id] or "", return_type="proto").pieces]
        assert [tuple(t) for t in row.tokens] == expected and row.n_tokens == len(expected)
        assert row.decoded == library.decode([i for i, _, _ in expected])


def test_any_text_encodes_as_in_the_library(model_file, library):
    with open(model_file, "rb") as file:
        ours = PieceModel(file.read())

    @settings(max_examples=400, deadline=None)
    @given(st.text(st.sampled_from("abeht ▁\n\x00é漢🙂</s>0�"), max_size=40))
    def same(text):
        normal, offsets = ours.normalise(text)
        ids, = ours.encode([normal])
        pieces = library.encode(text, return_type="proto").pieces
        assert list(zip(ids.tolist(), ours.ends(ids, offsets).tolist())) == [(p.id, p.end) for p in pieces]
        assert ours.decode(ids) == library.decode(ids.tolist())

    same()


def test_bytes_without_a_character_decode_as_in_the_library(model_file, library):
    with open(model_file, "rb") as file:
        ours = PieceModel(file.read())
    ids = [library.piece_to_id(p) for p in ("▁a", "<0xE6>", "<0xBC>", "b", "<0x80>")]
    assert ours.decode(np.array(ids)) == library.decode(ids)


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_compiled_character_maps_normalise_as_in_the_library(rule):
    """The longest key wins, and every character knows where it came from."""
    library = SentencePieceNormalizer(rule_name=rule)
    parts = sentencepiece_model_pb2.ModelProto()
    parts.ParseFromString(library.serialized_model_proto())
    form = parts.normalizer_spec
    ours = Normaliser(form.precompiled_charsmap, form.add_dummy_prefix, form.remove_extra_whitespaces)

    @settings(max_examples=400, deadline=None)
    @given(st.text(st.sampled_from("aA é̀ｱﾞ①㌔…　\t\n漢​\x01ﬁ"), max_size=14))
    def same(text):
        normal, offsets = ours(text)
        expected, characters = library.normalize(text, with_offsets=True)
        assert normal == expected
        if normal:
            assert offsets.tolist() == [len(text[:i].encode()) for i in characters]

    same()


def test_digests_of_the_job(spark, scratch, odd_docs, library):
    odd_docs.write.parquet(f"{scratch}/documents.parquet")
    texts = dict(ODD_TEXTS)
    for row in jobs.document_pieces(spark, scratch).collect():
        ids = library.encode(texts[row.doc_id] or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_empty_table(no_docs, model_file):
    assert encode_pieces(no_docs, model_file).count() == 0
