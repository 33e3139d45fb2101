"""Largest inner products against scoring every pair."""

import random

import pytest
from pyspark.sql import functions as F

from hemicycle.llm import inner_products
from hemicycle.llm.inner_products import largest_products


def plain_search(rows, k):
    usable = [(i, v) for i, v in rows if v is not None and None not in v]
    out = []
    for q, a in usable:
        if q % 10 == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q)[:k]
            out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scored)]
    return sorted(out)


@pytest.mark.parametrize("block", [64, 8192])
def test_search_equals_brute_force(spark, monkeypatch, block):
    for name, value in {"VECTORS_PER_BLOCK": block, "QUERIES_PER_BLOCK": 16, "POOL": 50, "STEP": 32}.items():
        monkeypatch.setattr(inner_products, name, value)
    pick = random.Random(block)
    rows = [(i, [int(pick.gauss(0, 900) * (1 + i % 7)) for _ in range(40)]) for i in range(400)]
    rows += [(i, rows[10][1]) for i in range(400, 460)] + [(460, None), (470, [None] * 40), (480, [0] * 40)]
    repeated = rows + rows[:25] + [(None, rows[3][1])]   # repeated rows count once, a vector without id not at all
    frame = spark.createDataFrame([(*r, 1.0) for r in repeated], "vec_id long, vector array<long>, score double")
    found = largest_products(frame, F.col("vec_id") % 10 == 0, k=10)
    assert sorted(map(tuple, found.collect())) == plain_search(rows, 10)


def test_few_and_no_vectors(spark):
    rows = [(0, [5, 1]), (1, [2, 2]), (10, [1, 0])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    assert sorted(map(tuple, largest_products(frame, F.col("vec_id") % 10 == 0).collect())) == plain_search(rows, 10)
    assert largest_products(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_blocks_of_short_vectors_are_not_sent(spark, monkeypatch):
    """Where lengths fall off, few pairs of blocks meet, and they hold every match that can count."""
    monkeypatch.setattr(inner_products, "VECTORS_PER_BLOCK", 32)
    monkeypatch.setattr(inner_products, "QUERIES_PER_BLOCK", 8)
    pick = random.Random(1)
    rows = [(i, [int(pick.gauss(0, 100_000 / (1 + i % 400))) for _ in range(4)]) for i in range(1600)]
    lengths = [(i, v, float(sum(x * x for x in v)), 0.0) for i, v in rows]
    frame = spark.createDataFrame(lengths, "vec_id long, vector array<long>, length2 double, floor double")
    scored = {q: {i: sum(x * y for x, y in zip(a, b)) for i, b in rows if i != q} for q, a in rows[::10]}
    floors = {q: sorted(found.values())[-10] for q, found in scored.items()}
    queries = spark.createDataFrame([(*r[:3], float(floors[r[0]])) for r in lengths[::10]], frame.schema)
    pairs = inner_products.meeting_blocks(queries, frame, 4).select("query.ids", F.col("vector.ids").alias("others")).collect()
    met = {(q, i) for p in pairs for q in memoryview(p["ids"]).cast("q") for i in memoryview(p["others"]).cast("q")}
    assert all((q, i) in met for q, found in scored.items() for i, score in found.items() if score >= floors[q])
    assert len(pairs) < 0.6 * (1600 / 32) * (160 / 8)
