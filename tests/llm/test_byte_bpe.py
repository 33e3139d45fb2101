"""Ids and texts of the merge transducer against the library for the rank file."""

import os
import random

import numpy as np
import pytest
import tiktoken

from hemicycle.llm import byte_bpe
from hemicycle.llm.tokens import WORDS

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
PICK = random.Random(8)
CHARACTERS = "abcdeE'st ll0129 .,!?-_  \t\n\r\x0b\x1c\x1f\x85  　éüßñ日本語🙂\x00नमस्ते"
TEXTS = [None, "", " ", "   ", "\n\n x", "a" * 3000, "don't we'll  it's", " <|endoftext|> a", "é" * 500, "!?" * 900]
TEXTS += ["".join(PICK.choices(CHARACTERS, k=PICK.randint(1, 400))) for _ in range(300)]


@pytest.fixture(scope="module")
def ids():
    ranks = byte_bpe.transducer(PATH).ranks
    library = tiktoken.Encoding("test", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    return [library.encode_ordinary(t or "") for t in TEXTS]


def test_texts_give_the_library_s_ids_and_come_back(spark, ids):
    frame = spark.createDataFrame([(t, i, "old") for i, t in enumerate(TEXTS)], "text string, doc_id long, ids string")
    encoded = byte_bpe.encode_texts(frame, PATH)
    assert encoded.columns == ["text", "doc_id", "ids"]
    rows = byte_bpe.decode_ids(encoded, PATH).collect()
    assert {r["doc_id"]: r["ids"] for r in rows} == dict(enumerate(ids))
    assert all(r["decoded"] == (r["text"] or "") for r in rows)
    assert byte_bpe.encode_texts(frame.limit(0), PATH).count() == 0


def test_chunks_early_tokens_and_forgotten_pairs_change_nothing(monkeypatch, ids):
    monkeypatch.setattr(byte_bpe, "CHUNK", 7)
    monkeypatch.setattr(byte_bpe, "LOOKAHEAD", 3)
    monkeypatch.setattr(byte_bpe, "MOST_PAIRS", 50)
    small = byte_bpe.MergeTransducer(PATH)
    for text, expected in zip(TEXTS, ids):
        found = np.frombuffer(small.encode(text or ""), np.int32)
        assert found.tolist() == expected and small.decode(found) == (text or "")


def test_every_token_is_its_own_encoding():
    known = byte_bpe.transducer(PATH)
    for token in PICK.sample(sorted(known.ranks), 3000):
        assert np.frombuffer(known.word_ids(token), np.int32).tolist() == [known.ranks[token]]


def test_bytes_that_are_no_text_are_replaced():
    known = byte_bpe.transducer(PATH)
    cut = "é".encode()[:1]
    assert known.decode(np.array([known.ranks[b"a"], known.ranks[cut], known.ranks[b"b"], known.ranks[cut]])) == "a�b�"
