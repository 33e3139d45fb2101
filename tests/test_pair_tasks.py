"""Pair products are spread over all tasks and leave ids in Arrow's columns."""

import pyarrow as pa

from hemicycle.operators import pairs as P
from test_pairs import votes_df
from test_parsing_work import plan


def ballots(spark):
    return P.ballots(votes_df(spark, [(f"S{c}-{n}", f"PA{c}-{m}", "pour") for c in range(20) for n in range(3) for m in range(4)]))


def test_blocks_are_dealt_out_however_small_they_are(spark):
    placed = P.blocks(ballots(spark), [], P.DEFAULT_BLOCK_ROWS)
    assert placed.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    busy = placed.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert sum(busy) == 240 and sum(n > 0 for n in busy) > 1


def test_products_take_arrow_columns(spark):
    products = P.pair_products(ballots(spark), [])
    assert "InPandas" not in plan(products)
    assert products.count() == 20 * 6


def test_members_are_paired_in_binary_order():
    ids = ["é", "b", "Z", "b"]
    block = pa.table({"acteurRef": ids, "uid_scrutin": ["S1", "S1", "S1", "S2"], "_tile": [0] * 4, "_low": [0] * 4, "_high": [0] * 4,
                      "n": [1, 2, 1, 5], "n_pour": [1, 1, 0, 5], "n_contre": [0, 1, 1, 0], "n_abstention": [0] * 4})
    for at_once in (1, 2, 10):
        assert sorted(map(tuple, (r.values() for r in P.multiply(block, at_once).to_pylist()))) == [
            ("Z", "b", 1, 2), ("Z", "é", 0, 1), ("b", "é", 1, 2)]
