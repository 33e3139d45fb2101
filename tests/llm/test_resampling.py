"""Importance resampling against a plain version of its rules."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from hemicycle.llm import resampling

PICK = random.Random(9)
WORDS = ["tree", "Sun", "été", "x1", "OR", "日本", "a_b", "it's", "moon", "river", " ", "--"]


def made_up(n):
    texts = [None, "", "  !! ", "one", "one two", "É é", "word " * 25, "tree sun " * 400]
    texts += [" ".join(PICK.choices(WORDS, k=PICK.randint(1, 60))) for _ in range(n)]
    return texts + texts[8:20]


def plain_features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(r.encode()) % 10_000 for r in runs]


def plain_draw(documents, target, share=(5, 100)):
    found = [(i, *plain_features(t)) for i, t in documents]
    corpus = Counter(b for *_, f in found for b in f)
    wanted = Counter(b for t in target for b in plain_features(t)[1])
    s_all, t_all = sum(corpus.values()), sum(wanted.values())

    def gain(b):
        return math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((corpus[b] + 1) * (t_all + 10_000))))

    rows = []
    for i, words, features in found:
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, features))
        rows.append([i, words, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))])
    fit = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: n for n, r in enumerate(fit[:share[0] * len(fit) // share[1]], 1)}
    return {r[0]: (*r[2:], ranks.get(r[0])) for r in rows}


@pytest.mark.parametrize("share, error", [((5, 100), 0.002), ((1, 2), 0.2), ((1, 1), 0.002), ((0, 1), 0.1)])
def test_every_row_equals_the_plain_version(spark, share, error):
    documents = list(enumerate(made_up(300)))
    target = ["river moon tree", None, "tree tree", "été"]
    frame = spark.createDataFrame([(i, t, 5) for i, t in documents], "doc_id long, text string, rank int")
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    rows = resampling.resample(frame, aim, share=share, error=error).collect()
    found = {r["doc_id"]: (r["n_features"], r["weight"], r["score"], r["rank"]) for r in rows}
    assert len(rows) == len(documents) and found == plain_draw(documents, target, share)


def test_parts_of_a_text_give_the_same_features(monkeypatch):
    text = " ".join(PICK.choices(WORDS, k=500)).encode()
    whole = Counter(b for _, f in resampling.text_features(text, 10_000) for b in f.tolist())
    assert whole == Counter(plain_features(text.decode())[1])
    for chunk in (1, 5, 60):
        monkeypatch.setattr(resampling, "CHUNK", chunk)
        parts = list(resampling.text_features(text, 10_000))
        assert len(parts) > 5 and Counter(b for _, f in parts for b in f.tolist()) == whole


def test_repeated_rows_and_missing_ids_are_drawn_one_by_one(spark):
    frame = spark.createDataFrame([(i, "same words " * 15) for i in [None, None, 7, 7, 7]], "doc_id long, text string")
    drawn = resampling.resample(frame, frame, share=(4, 5)).collect()
    assert sorted(r["rank"] for r in drawn if r["rank"]) == [1, 2, 3, 4]
    assert resampling.resample(frame.limit(0), frame.limit(0)).count() == 0
