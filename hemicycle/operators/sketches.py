"""Approximate answers with stated error: distinct counts, quantiles, similar pairs, heavy pairs."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.operators import pairs
from hemicycle.operators.pairs import EXPRESSED
from hemicycle.sources.storage import cut_lineage, written

# Summaries are made in Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HLL_LG_K = 14  # 2^14 registers: about 0.8% standard error; small counts stay exact in list/set mode.


def approx_distinct_voters(chamber_votes: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct members per chamber and month from mergeable HLL sketches."""
    v = chamber_votes.filter(F.col("acteurRef").isNotNull() & F.col("chamber").isNotNull()
                             & F.col("dateScrutin").isNotNull())
    return (v.groupBy("chamber", F.trunc("dateScrutin", "month").alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("acteurRef", lg_k)).alias("n_voters")))


def approx_turnout_quantiles(chamber_votes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of members per roll call, per chamber."""
    v = chamber_votes.filter(F.col("chamber").isNotNull() & F.col("uid_scrutin").isNotNull())
    turnout = v.groupBy("chamber", "uid_scrutin").agg(F.count_distinct("acteurRef").alias("t"))
    q = F.percentile_approx("t", [0.1, 0.5, 0.9], accuracy)
    return turnout.groupBy("chamber").agg(F.count(F.lit(1)).alias("n_scrutins"), q.alias("q")).select(
        "chamber", "n_scrutins", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(["q10", "q50", "q90"])])


MERSENNE = (1 << 31) - 1


def _minhash_coeffs(n: int, seed: int = 7) -> list[tuple[int, int]]:
    import random
    rnd = random.Random(seed)
    return [(rnd.randrange(1, MERSENNE), rnd.randrange(0, MERSENNE)) for _ in range(n)]


def similar_pairs_minhash(votes: DataFrame, *, min_size: int = 10, bands: int = 10, rows: int = 5,
                          keep_at_least: float = 0.7) -> DataFrame:
    """Member pairs with high Jaccard similarity of their (roll call, position) sets.

    MinHash signatures (bands x rows universal hashes of each element) are
    cut into bands; members sharing a band bucket become candidates, and each
    candidate's Jaccard index is then computed exactly from the two sets, so
    returned values are exact and pairs below ``keep_at_least`` are dropped.
    With 10 bands of 5 rows a pair at J = 0.8 becomes a candidate with
    probability 1 - (1 - 0.8^5)^10 = 0.98.

    The sets are written once and merged with the candidates: they hold a row
    for every vote, too many for a broadcast.
    """
    k = bands * rows
    sets = written(votes.filter(F.col("acteurRef").isNotNull() & F.col("uid_scrutin").isNotNull()
                                & F.col("vote_position").isin(EXPRESSED))
                   .select("acteurRef", F.concat_ws("|", "uid_scrutin", "vote_position").alias("e")).distinct(), "positions")
    sizes = sets.groupBy("acteurRef").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") >= min_size)
    sets = sets.join(sizes.select("acteurRef"), "acteurRef", "left_semi")
    x = F.pmod(F.xxhash64("e"), F.lit(MERSENNE))
    least = [F.min(F.pmod(F.lit(a) * x + F.lit(b), F.lit(MERSENNE))) for a, b in _minhash_coeffs(k)]
    buckets = F.array(*[F.xxhash64(*least[i:i + rows]) for i in range(0, k, rows)])
    band = sets.groupBy("acteurRef").agg(buckets.alias("_buckets")).select(
        "acteurRef", F.posexplode("_buckets").alias("band", "bucket"))
    cand = (band.alias("a").join(band.alias("b"), ["band", "bucket"])
            .filter(F.col("a.acteurRef") < F.col("b.acteurRef"))
            .select(F.col("a.acteurRef").alias("acteur1"), F.col("b.acteurRef").alias("acteur2")).distinct())
    inter = (cand.join(sets.withColumnRenamed("acteurRef", "acteur1").hint("merge"), "acteur1")
             .join(sets.withColumnRenamed("acteurRef", "acteur2").hint("merge"), ["acteur2", "e"], "left_semi")
             .groupBy("acteur1", "acteur2").agg(F.count(F.lit(1)).alias("inter")))
    s1 = sizes.select(F.col("acteurRef").alias("acteur1"), F.col("size").alias("s1"))
    s2 = sizes.select(F.col("acteurRef").alias("acteur2"), F.col("size").alias("s2"))
    j = inter.join(s1, "acteur1").join(s2, "acteur2").withColumn(
        "jaccard", F.col("inter") / (F.col("s1") + F.col("s2") - F.col("inter")))
    return j.filter(F.col("jaccard") >= keep_at_least).select("acteur1", "acteur2", "jaccard")


COUNTERS = 4000   # pairs that a summary keeps: the error is below 1 / COUNTERS of all agreements
SUMMARY = "acteur1 string, acteur2 string, n long, lost long, total long"
SUMMARY_FIELDS = pa.schema([("acteur1", pa.string()), ("acteur2", pa.string()), ("n", pa.int64()), ("lost", pa.int64()), ("total", pa.int64())])


def shrink(counts: pd.DataFrame, counters: int) -> pd.DataFrame:
    """A summary of at most ``counters`` pairs; the row without a pair holds ``lost`` and ``total``.

    If more pairs have counts, the largest count beyond ``counters`` is taken off
    all of them.  No count is then too low by more than the sum taken off, ``lost``.
    """
    sums = counts.groupby(["acteur1", "acteur2"], as_index=False, sort=False)["n"].sum()
    cut = 0
    if len(sums) > counters:
        cut = int(np.partition(sums["n"], len(sums) - counters - 1)[len(sums) - counters - 1])
        sums["n"] -= cut
        sums = sums[sums["n"] > 0]
    head = pd.DataFrame({"acteur1": [None], "acteur2": [None], "n": [0], "lost": [int(counts["lost"].sum()) + cut],
                         "total": [int(counts["total"].sum())]})
    return pd.concat([head, sums.assign(lost=0, total=0)])


def heavy_agreement_pairs(votes: DataFrame, share: float = 0.001, counters: int = COUNTERS) -> DataFrame:
    """Pairs that hold at least ``share`` of all agreements, with estimated counts.

    Each block of ballots gives a summary of its most frequent pairs, and
    summaries are merged into one, task by task.  So no more than ``counters``
    pairs leave a task, however many there are.  With c agreements of a pair and
    T of all, estimates lie between c and c + T / ``counters``; every pair with
    c >= ``share`` T is returned, and none with c < (``share`` - 1 / ``counters``) T.
    """
    placed = pairs.blocks(cut_lineage(pairs.ballots(votes.filter(F.col("vote_position").isin(EXPRESSED)))), [], pairs.DEFAULT_BLOCK_ROWS)

    def summary(rows: pa.Table) -> pa.Table:
        found = pairs.multiply(rows)
        alike = found.filter(pc.greater(found["sim"], 0)).select(["acteur1", "acteur2", "sim"]).to_pandas().rename(columns={"sim": "n"})
        return pa.Table.from_pandas(shrink(alike.assign(lost=0, total=alike["n"]), counters), SUMMARY_FIELDS, preserve_index=False)

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = shrink(batch if held is None else pd.concat([held, batch]), counters)
        if held is not None:
            yield held

    parts = placed.groupBy(*pairs.BLOCK).applyInArrow(summary, SUMMARY).mapInPandas(merge, SUMMARY)
    some = max(1, math.isqrt(int(votes.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    for tasks in (some, 1):
        parts = parts.repartition(tasks).mapInPandas(merge, SUMMARY)
    merged = cut_lineage(parts)
    bounds = merged.filter(F.col("acteur1").isNull()).select(F.col("lost").alias("_lost"), F.col("total").alias("_total"))
    found = merged.filter(F.col("acteur1").isNotNull()).join(F.broadcast(bounds))   # one row
    return found.withColumn("nb_votes_semblables", F.col("n") + F.col("_lost")).filter(
        F.col("nb_votes_semblables") >= share * F.col("_total")).select("acteur1", "acteur2", "nb_votes_semblables")
