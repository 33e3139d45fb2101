"""Suffix-index removal against a brute-force version on small made-up texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from hemicycle.llm import suffix_dedup
from hemicycle.llm.suffix_dedup import remove_repeats, string_groups


def brute_force(rows, length):
    first = {}
    data = [(i, (t or "").encode()) for i, t in rows]
    for i, t in data:
        for at in range(len(t) - length + 1):
            s = t[at:at + length]
            first[s] = min(first.get(s, i), i)
    out = []
    for i, t in data:
        gone = bytearray(len(t))
        for at in range(len(t) - length + 1):
            if first[t[at:at + length]] < i:
                gone[at:at + length] = b"\1" * length
        out.append((i, bytes(c for c, g in zip(t, gone) if not g), sum(gone)))
    return sorted(out)


def made_up_texts(seed):
    pick = random.Random(seed)
    words = ["the", "of", "été", "straße", "a", "vote", "assembly", "niño", "x" * 70, "\n"]
    passages = [" ".join(pick.choices(words, k=pick.randint(5, 60))) for _ in range(12)]
    rows = []
    for i in range(60):
        parts = [pick.choice(passages) if pick.random() < 0.5 else " ".join(str(pick.random()) for _ in range(4))
                 for _ in range(pick.randint(0, 6))]
        rows.append((i * 7 % 60, " ".join(parts)))
    return rows + [(100, None), (101, ""), (102, "z" * 49), (103, "z" * 49), (104, "ab" * 400), (105, "ab" * 300), (7, rows[0][1])]


@pytest.mark.parametrize("block_bytes", [1 << 12, 4 << 20])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(suffix_dedup, "GRAM_PART_BYTES", 2 * block_bytes)
    rows = made_up_texts(block_bytes)
    frame = spark.createDataFrame([(i, t, "kept as it is") for i, t in rows], "doc_id long, text string, block string")
    found = sorted((r["doc_id"], bytes(r["kept"]), sum(s["length"] for s in r["removed"])) for r in remove_repeats(frame).collect())
    assert found == brute_force(rows, 50)


def passage_in_many_texts():
    """Made-up texts that all hold one passage, each between its own words."""
    pick = random.Random(11)
    own = lambda: "".join(pick.choices("abcdefghijklmnopqrstuvwxyz ", k=60))
    passage = "the sitting is suspended and will be resumed at three o'clock in the afternoon of the same day"
    return [(i, own() + passage + own()) for i in range(3000)], passage


def test_surroundings_of_a_common_passage_are_spread_over_the_parts():
    rows, _ = passage_in_many_texts()
    sizes = {"length": 50, "gram_parts": 1}
    blocks = [pa.table({"block": [n] * 1000, "order_id": [i for i, _ in rows[n::3]], "text": [t.encode() for _, t in rows[n::3]]})
              for n in range(3)]
    answers = suffix_dedup.answer_grams(pa.concat_tables([suffix_dedup.name_grams(b, **sizes) for b in blocks]))
    received = np.zeros(16)
    for n, block in enumerate(blocks):
        own = answers.filter(pa.compute.equal(answers["block"], n))
        for sent in suffix_dedup.send_segments(block, own, **sizes, parts=16).to_pylist():
            received[sent["part"]] += len(sent["body"])
    assert received.max() < 2 * received.mean()


def test_common_passage_stays_only_in_the_first_text(spark):
    rows, passage = passage_in_many_texts()
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r["doc_id"], bytes(r["kept"]), sum(s["length"] for s in r["removed"])) for r in remove_repeats(frame).collect())
    assert found == brute_force(rows, 50)
    assert sum(passage.encode() in kept for _, kept, _ in found) == 1


def test_null_ids_come_last_and_no_rows_give_no_rows(spark):
    text = "one line that is longer than fifty bytes and stands in both texts"
    frame = spark.createDataFrame([(None, text), (None, text), (5, text)], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, len(r["kept"])) for r in remove_repeats(frame).collect()) == [(0, 0), (0, 0), (5, len(text))]
    assert remove_repeats(frame.limit(0)).count() == 0


def test_groups_of_suffixes_share_exactly_the_prefix():
    pick = random.Random(3)
    text = bytes(pick.choice(b"ab") for _ in range(3000)) + b"\xff"
    order, begins = string_groups(np.frombuffer(text, np.uint8), 12)
    ring = text + text
    heads = [ring[p:p + 12] for p in order.tolist()]
    assert heads == sorted(heads)
    assert begins.tolist() == [True] + [a != b for a, b in zip(heads, heads[1:])]


def test_whole_characters_leave_readable_text(spark):
    shared = "é" * 40
    rows = [(1, "a" + shared), (2, "ü" + shared[:30] + "è"), (3, "x" + shared + "日本")]
    kept = {r["doc_id"]: bytes(r["kept"]).decode() for r in remove_repeats(
        spark.createDataFrame(rows, "doc_id long, text string"), whole_characters=True).collect()}
    assert kept == {1: "a" + shared, 2: "ü", 3: "x日本"}
