"""Importance resampling of documents towards a target distribution.

Texts are described by hashed counts of their word runs.  A bucket's gain is
the log ratio of its smoothed shares in the target and in the raw corpus, and a
document's weight is the sum of the gains of its features.  With Gumbel noise
added, the documents with the highest scores are a sample without replacement
in proportion to their weights.

The cutoff of the sample is found without sorting the corpus: a quantile sketch
names a bracket of scores, exact counts outside it confirm the bracket or widen
it, and only the rows inside are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.operators.ranking import with_rank
from hemicycle.sources.landing import read_table
from hemicycle.sources.storage import scratch_path

BUCKETS = 10_000
CHUNK = 1 << 20   # bytes of a text whose words are held at once
# Lower-cases A-Z; digits, letters and all bytes above ASCII belong to words.
WORD_BYTES = bytes(b if chr(b).isalnum() or b > 0x7F else 0x20 for b in bytes(range(256)).lower())


def text_features(text: bytes, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Words and buckets of all runs of one to three words, for one part of a text after the other.

    A checksum can be carried on, so each run's is taken from that of the run
    without its last word, also across parts.
    """
    marked = text.translate(WORD_BYTES)
    last_one: list[int] = []
    last_two: list[int] = []
    start = 0
    while start < len(marked):
        end = marked.find(b" ", start + CHUNK)
        end = len(marked) if end < 0 else end
        words = marked[start:end].split()
        start = end
        if not words:
            continue
        spaced = [b" " + w for w in words]
        one = list(map(crc32, words))
        two = list(map(crc32, spaced[1 - len(last_one):], last_one + one))
        pairs = last_two + two   # the first one ends before the word that makes it three
        three = list(map(crc32, spaced[0 if last_two else 2 - len(last_one):], pairs))
        last_one, last_two = one[-1:], pairs[-1:]
        yield len(words), np.array(one + two + three, np.int64) % buckets


def feature_counts(documents: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket.

    Every task adds up its own texts, so at most ``buckets`` rows leave it, and
    as many reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, found in text_features(text.as_py() or b"", buckets):
                    total += np.bincount(found, minlength=buckets)
        hit = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(hit), pa.array(total[hit])], names=["bucket", "n"])

    rows = documents.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for row in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed share in target and corpus, rounded down."""
    in_corpus, in_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * in_corpus / ((s + 1.0) * in_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def with_scores(documents: DataFrame, gains: np.ndarray, *, seed: int = 42) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every row.

    The noise in ``score`` depends on ``seed`` and ``doc_id`` alone.  A null
    text has no features, a null id counts as an empty one.
    """
    buckets = len(gains)

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = features = weight = 0
            for n, found in text_features(text or b"", buckets):
                words, features, weight = words + n, features + len(found), weight + int(gains[found].sum())
            rows.append((words, features, weight))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8),
                   16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 2.0 ** 32)))
    return (
        documents.select("doc_id", weigh(F.col("text").cast("binary")).alias("found"))
        .select("doc_id", "found.*").withColumn("score", F.col("weight") + noise)
    )


def score_bracket(scored: DataFrame, rows: int, wanted: int, error: float) -> tuple[float, float, int]:
    """Scores ``low`` and ``high`` between which the ``wanted``-th highest lies, and how many rows are above.

    The bracket comes from a quantile sketch of relative ``error``.  Exact
    counts outside of it tell whether it holds the cutoff; otherwise it is widened.
    """
    place, margin = 1 - wanted / rows, 2 * error
    while True:
        low, high = scored.approxQuantile("score", [max(0.0, place - margin), min(1.0, place + margin)], error)
        low = -math.inf if margin >= place else low
        high = math.inf if margin >= 1 - place else high
        above, below = scored.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") < low)).first()
        if above < wanted <= rows - below:
            return low, high, above
        margin *= 4


def draw_highest(scored: DataFrame, *, share: tuple[int, int] = (5, 100), min_words: int = 20,
                 error: float = 0.002) -> DataFrame:
    """``scored`` with ``rank`` 1, 2, 3... on the drawn rows and null on the others.

    Of the N rows with at least ``min_words`` words, the N * share (rounded
    down) with the highest ``score`` are drawn; ties go to the smaller
    ``doc_id``, null last.  Repeated rows count one by one.  ``scored`` must be
    a written table, as it is read several times.
    """
    fit = scored.filter(F.col("n_words") >= min_words)
    rows = fit.count()
    wanted = rows * share[0] // share[1]
    nowhere = F.lit(None).cast("long")
    if not wanted:
        return scored.withColumn("rank", nowhere)
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("row")]
    low, high, above = score_bracket(fit, rows, wanted, error)
    inside = with_rank(fit.filter(F.col("score").between(low, high)).select("score", "doc_id", "row"), order)
    last = inside.filter(F.col("rank") == wanted - above).first()

    def place(score: Column, doc_id: Column, row: Column) -> Column:
        """Sorts like ``order``."""
        return F.struct((-score).alias("score"), doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), row.alias("row"))

    cut = place(F.lit(last["score"]), F.lit(last["doc_id"]).cast(scored.schema["doc_id"].dataType), F.lit(last["row"]))
    drawn = (F.col("n_words") >= min_words) & (place(*map(F.col, ("score", "doc_id", "row"))) <= cut)
    return with_rank(scored.filter(drawn), order).unionByName(scored.filter(~drawn).withColumn("rank", nowhere))


def resample(documents: DataFrame, target: DataFrame, *, buckets: int = BUCKETS, seed: int = 42, **draw) -> DataFrame:
    """Every document's features, weight and score against the texts of ``target``, and its rank if drawn."""
    gains = bucket_gains(feature_counts(documents, buckets), feature_counts(target, buckets))
    path = scratch_path(documents.sparkSession, "importance")
    with_scores(documents, gains, seed=seed).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    return draw_highest(documents.sparkSession.read.parquet(path), **draw)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draws 5 % of the documents, preferring those that read like the benchmark's texts."""
    drawn = resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
