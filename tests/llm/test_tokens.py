"""Token counts and byte-pair encoding against the tokenizers library."""

from __future__ import annotations

from array import array

import pytest
from odd_texts import ODD_TEXTS
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from salesboard.llm.batches import pieces
from salesboard.llm.bpe import Bpe, encode_documents
from salesboard.llm.token_counts import count_tokens


@pytest.fixture(scope="module")
def word_vocabulary(vocabularies):
    return f"{vocabularies}/word_bpe_49k.json"


def test_counts_match_the_library(odd_docs, vocabularies):
    path = f"{vocabularies}/byte_bpe_50k.json"
    got = count_tokens(odd_docs, path, 512).collect()
    library = Tokenizer.from_file(path)
    expected = [(i, len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False)), n > 512)
                for i, t in ODD_TEXTS]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_encoding_matches_the_library_and_decodes(odd_docs, word_vocabulary):
    got = encode_documents(odd_docs, word_vocabulary).collect()
    library = Tokenizer.from_file(word_vocabulary)
    texts = dict(ODD_TEXTS)
    assert len(got) == len(ODD_TEXTS)
    for row in got:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert array("I", bytes(row.token_ids)).tolist() == ids
        assert row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_empty_tables(no_docs, word_vocabulary, vocabularies):
    assert encode_documents(no_docs, word_vocabulary).count() == 0
    assert count_tokens(no_docs, f"{vocabularies}/byte_bpe_50k.json", 512).count() == 0


def test_any_text_encodes_as_in_the_library(word_vocabulary):
    with open(word_vocabulary, encoding="utf-8") as file:
        definition = file.read()
    ours, library = Bpe(definition), Tokenizer.from_str(definition)
    alphabet = st.sampled_from("abcdefgh thier'sS 0123.,!?éèüßΣσ\n\t<|>漢")

    @settings(max_examples=300, deadline=None)
    @given(st.text(alphabet, max_size=60))
    def same(text):
        assert ours.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids

    same()


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from("ab \n."), max_size=80))
def test_pieces_join_to_the_text_and_keep_words(text):
    cut = list(pieces(text, 7))
    assert "".join(cut) == text
    assert [w for piece in cut for w in piece.split()] == text.split()
