"""Token groups and links of two tokenizers against loops over their tokens."""

import base64
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hemicycle.llm import alignment

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
PICK = random.Random(5)
CHARACTERS = "abcdeE'st ll0129 .,!?-_  \t\n\réüßñ日本語🙂\x00"
TEXTS = [None, "", " ", "  x  ", "a▁b", "a" * 300, "<s> hello</s> <|endoftext|>", "🙂" * 20, "The same text again.", "The same text again."]
TEXTS += ["".join(PICK.choices(CHARACTERS, k=PICK.randint(1, 200))) for _ in range(150)]


def spans(parts):
    at, found = 0, []
    for part in parts:
        found.append((at, at + len(part)))
        at += len(part)
    return found


@pytest.fixture(scope="module")
def expected():
    """For each text: ids of both kinds, overlap links and groups, by comparing all spans."""
    a_library, b_library = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a_library.encode_special_tokens = True
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:   # the same ids as ranks
        a_tokens = {int(i): base64.b64decode(token) for token, i in map(bytes.split, file)}
    found = []
    for text in TEXTS:
        a = a_library.encode(" " + (text or ""), add_special_tokens=False)
        a_bytes = [a_tokens[i] for i in a.ids]
        b = b_library.encode(text or "")
        names = [b_library.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(n[3:5], 16)]) if b_library.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names)]
        raw = (" " + (text or "")).encode()
        if not text or b"".join(a_bytes) != raw or b"".join(b_bytes) != raw:
            found.append(([], [], [], []))
            continue
        a_spans, b_spans = spans(a_bytes), spans(b_bytes)
        links = [(i, j) for i, (s, e) in enumerate(a_spans) for j, (u, v) in enumerate(b_spans) if s < v and u < e]
        groups, start = [], 0
        for end in sorted({e for _, e in a_spans} & {e for _, e in b_spans}):
            groups.append(([i for i, (s, e) in enumerate(a_spans) if s >= start and e <= end],
                           [j for j, (s, e) in enumerate(b_spans) if s >= start and e <= end]))
            start = end
        found.append((a.ids, b, links, groups))
    return found


def frame(spark):
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, block long")


def test_documents_equal_the_loops(spark, expected, monkeypatch, tmp_path):
    path = str(tmp_path / "aligned")
    alignment.align_texts(frame(spark), A, B).write.parquet(path)
    rows = {r["doc_id"]: r for r in alignment.with_link_counts(spark.read.parquet(path), A, B).collect()}
    counts = Counter((a[i], b[j]) for a, b, links, _ in expected for i, j in links)
    highest = {}
    for (_, j), n in counts.items():
        highest[j] = max(n, highest.get(j, 0))
    assert len(rows) == len(TEXTS) and sum(r["n_a"] == 0 for r in rows.values()) == sum(not a for a, *_ in expected) < 10
    for i, (a, b, links, groups) in enumerate(expected):
        own = [counts[a[x], b[y]] for x, y in links]
        text = ";".join(",".join(str(a[x]) for x in g) + "|" + ",".join(str(b[y]) for y in h) for g, h in groups)
        r = rows[i]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["groups"]) == (len(a), len(b), len(groups), len(links), text)
        assert r["count_sum"] == sum(own)
        assert r["n_best"] == sum(counts[a[x], b[y]] == highest[b[y]] for x, y in links)
    assert alignment.align_texts(frame(spark).limit(0), A, B).count() == 0


@pytest.mark.parametrize("shared", ["bytes", "group"])
def test_links_of_single_tokens(spark, expected, shared):
    rows = alignment.token_links(frame(spark), A, B, shared=shared).collect()
    found = {(r["doc_id"], r["a_place"]): (r["a_id"], r["b_places"]) for r in rows}
    wanted = {}
    for i, (a, _, links, groups) in enumerate(expected):
        pairs = links if shared == "bytes" else [(x, y) for g, h in groups for x in g for y in h]
        for x, y in pairs:
            wanted.setdefault((i, x), (a[x], []))[1].append(y)
    assert len(rows) == len(found) and found == wanted


def test_long_texts_are_read_in_parts(monkeypatch):
    both = alignment.aligner(A, B)
    whole = [both.tokens(t or "") for t in TEXTS]
    monkeypatch.setattr(alignment, "CHUNK", 5)
    for text, (a, b) in zip(TEXTS, whole):
        parts = both.tokens(text or "")
        assert np.array_equal(a, parts[0]) and np.array_equal(b, parts[1])


def test_products_equal_dense_ones():
    values = np.random.default_rng(1)
    a, b = values.random((7, 9)) < 0.3, values.random((9, 5)) < 0.4

    def sparse(m):
        return alignment.Csr(np.append(0, np.cumsum(m.sum(1))), np.nonzero(m)[1], m.shape[1])

    found, dense = alignment.row_product(sparse(a), sparse(b)), np.zeros((7, 5), int)
    for r in range(7):
        dense[r, found.columns[found.starts[r]:found.starts[r + 1]]] = found.values[found.starts[r]:found.starts[r + 1]]
    assert np.array_equal(dense, a.astype(int) @ b.astype(int))
