"""Word-end BPE ids against the public library on made-up texts."""

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from arenalytics.llm import word_pieces

# Made-up texts with odd spacing, scripts, repeated letters, added tokens and very long words.
ODD = [None, "", " \n\t ", "a", "aaaaaaa AAAA aaaaaaaaaaa", "Don't  RE-do it's 12345 %%%", "İstanbul ΑΣ ΣΑΣ été ́x ÜBER",
       "漢字🙂🙂 a b c　d\x00e", "x<|endoftext|>y <|startoftext|> <|endoftext|<|endoftext|>", "the quick brown fox " * 50,
       "abcab" * 900, "z" * 5000, "漢字かな" * 800, "漢字 " + "x" * 3000 + "Σ ok <|endoftext|>" + "y" * 2100, "thethethe" * 400 + "'s"]


@pytest.fixture(scope="module")
def vocabulary():
    return word_pieces.load_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_str(vocabulary.definition)


def test_ids_and_decoded_texts_equal_those_of_the_library(spark, vocabulary, library):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(ODD)] * 2, "doc_id long, text string, ids string, n_tokens int").repartition(3)
    found = word_pieces.decode(word_pieces.encode(docs, vocabulary), vocabulary).collect()
    assert len(found) == 2 * len(ODD)
    for row in found:
        ids = library.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def ids_of(encoder, texts):
    ids, counts = encoder.encode([text.encode() for text in texts])
    return [own.tolist() for own in np.split(ids, np.cumsum(counts)[:-1])] if texts else []


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs"])) | st.text("abcth e'sS\n"), max_size=5))
def test_any_text_gets_the_ids_of_the_library(vocabulary, library, texts):
    assert ids_of(word_pieces.Encoder(vocabulary), texts) == [library.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("word", ["abcab" * 5, "aaaaaaa", "internationalisation", "q"])
def test_long_words_merge_as_short_ones(vocabulary, word):
    symbols = vocabulary.symbols[[0] * (len(word) - 1) + [1], [ord(c) for c in word]]
    assert word_pieces.merge_long_word(vocabulary, symbols) == word_pieces.merge_words(vocabulary, symbols, np.array([len(word)]))[0].tolist()


def test_what_is_kept_stays_bounded(vocabulary, library, monkeypatch):
    monkeypatch.setattr(word_pieces, "KEPT", 2)
    encoder = word_pieces.Encoder(vocabulary)
    for text in ("some words here", "other words there", "some words here"):
        assert ids_of(encoder, [text]) == [library.encode(text, add_special_tokens=False).ids]
        assert len(encoder.chunks) <= 3


def test_digests(spark, vocabulary):
    docs = spark.createDataFrame([(1, "a <|endoftext|>"), (2, None)], "doc_id long, text string")
    found = {r.doc_id: tuple(r)[1:] for r in word_pieces.digests(word_pieces.encode(docs, vocabulary), vocabulary).collect()}
    sha = lambda data: hashlib.sha256(data).hexdigest()
    assert found == {1: (2, sha(np.array([320, 49407], "<u4").tobytes()), sha(b"a</w> <|endoftext|>")), 2: (0, sha(b""), sha(b""))}


def test_empty_table_null_and_unknown_ids(spark, vocabulary):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert word_pieces.digests(word_pieces.encode(none, vocabulary), vocabulary).count() == 0
    assert word_pieces.decode(spark.createDataFrame([(None,)], "ids array<int>"), vocabulary).first().decoded == ""
    with pytest.raises(Exception, match="Error"):
        word_pieces.decode(spark.createDataFrame([([-1],)], "ids array<int>"), vocabulary).collect()
