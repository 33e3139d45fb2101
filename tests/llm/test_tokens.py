"""Token counts and packing against the tokenizer itself."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from hemicycle.llm.packing import pack_pieces, placements, token_pieces
from hemicycle.llm.token_counts import TokenTransducer, count_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PICK = random.Random(4)
CHARACTERS = "abcdeE'st ll0129 .,!?-_  \t\n\r\x0b\x1c\x1f  　᠎﻿éüßñ日本語🙂\x00"
ODD = [None, "", " ", "   ", "\n\n x", "a" * 3000, "don't we'll  it's", " <|endoftext|> a<|endoftext|>b", "é" * 500, "  x   y", "!?" * 900]
TEXTS = ODD + ["".join(PICK.choices(CHARACTERS, k=PICK.randint(1, 400))) for _ in range(300)]


@pytest.fixture(scope="module")
def ids():
    return [Tokenizer.from_file(PATH).encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def frame(spark):
    return spark.createDataFrame([(i, t, -1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens long")


def test_counts_equal_the_tokenizer(spark, ids):
    found = {r["doc_id"]: r for r in count_tokens(frame(spark), PATH, limit=100).collect()}
    assert {i: r["n_tokens"] for i, r in found.items()} == {i: len(x) for i, x in enumerate(ids)}
    assert all(r["n_bytes"] == len((TEXTS[i] or "").encode()) and r["over_limit"] == (r["n_tokens"] > 100) for i, r in found.items())
    assert count_tokens(frame(spark).limit(0), PATH).count() == 0


def test_chunks_join_to_the_same_count(ids):
    counter = TokenTransducer(PATH)
    for text, expected in zip(TEXTS, ids):
        for chunk in (1, 7, 64):
            assert counter.text_tokens(text or "", chunk) == len(expected)


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_packed_pieces_give_back_every_document(spark, ids, rule):
    limits = {"max_documents": 6, "max_cost": 40_000.0}
    rows = pack_pieces(token_pieces(frame(spark), PATH, capacity=256, keep=("n_tokens",)), capacity=256, rule=rule,
                       **{**limits, "max_cost": 256 ** 2}).collect()
    documents, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        own = documents.setdefault(r["doc_id"], [])
        assert (r["start"], r["length"]) == (len(own), len(r["ids"]) // 4)
        own.extend(np.frombuffer(r["ids"], "<u4").tolist())
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert documents == {i: [*x, 2] for i, x in enumerate(ids)}
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256 and len(places) <= 6


def test_every_capacity_holds_and_groups_equal_single_placement():
    counts = {100: 40, 60: 33, 30: 71, 7: 200, 1: 5}
    plan = placements(counts, capacity=128, max_documents=5, max_cost=11_000.0)
    contents = {}
    for r in plan.itertuples():
        for k in range(r.end_rank - r.first_rank):
            contents.setdefault(r.first_sequence + k, []).append((r.offset, r.length))
    placed = [n for x in contents.values() for _, n in x]
    assert {n: placed.count(n) for n in counts} == counts
    for x in contents.values():
        assert len(x) <= 5 and sum(n for _, n in x) <= 128 and sum(n * n for _, n in x) <= 11_000
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(x), sorted(x)[1:]))


def test_no_documents(spark):
    assert pack_pieces(token_pieces(frame(spark).limit(0), PATH)).count() == 0
