"""Exact search for the largest inner products.

Vectors are handled in descending order of length.  Both sides are rotated by
the singular vectors of the longest vectors, which puts most of a product into
the first coordinates; the rest is bounded by the product of the remaining
lengths (Cauchy-Schwarz).  A candidate whose bound stays below the query's
current k-th best score is dropped, every other one is scored exactly.  The same
bound on whole lengths tells beforehand which blocks of vectors a block of
queries needs, and only those are sent to it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hemicycle.sources.landing import read_table
from hemicycle.sources.storage import cut_lineage

POOL = 4096          # longest vectors: give the rotation and each query's first bound
LEADING = 24         # rotated coordinates summed before the bound is applied
VECTORS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 1024
STEP = 1024          # vectors scored between two updates of the bounds


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products of all rows of ``a`` with all rows of ``b``."""
    longest = math.sqrt(float((a.astype(float) ** 2).sum(1).max(initial=0)) * float((b.astype(float) ** 2).sum(1).max(initial=0)))
    if longest < 2.0 ** 52:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def best(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` best entries: higher score first, then smaller vector id."""
    order = np.lexsort((vec, -score, query))
    q = query[order]
    first = np.r_[True, q[1:] != q[:-1]] if len(q) else np.zeros(0, bool)
    rank = np.arange(len(q)) - np.maximum.accumulate(np.where(first, np.arange(len(q)), 0))
    return order[rank < k]


def search_block(q_ids, queries, floors, v_ids, vectors, rotation, k):
    """Each query's best ``k`` vectors of one block as (query id, vector id, score) arrays.

    ``floors`` holds scores that the final k-th best of each query cannot fall
    below.  ``vectors`` come in descending length.
    """
    turned, rest = vectors @ rotation, queries @ rotation
    q_tail = np.sqrt((rest[:, LEADING:] ** 2).sum(1))
    v_tail = np.sqrt((turned[:, LEADING:] ** 2).sum(1))
    q_norm, v_norm = np.sqrt((queries.astype(float) ** 2).sum(1)), np.sqrt((vectors.astype(float) ** 2).sum(1))
    floors = floors.astype(float).copy()
    kept = [np.zeros((3, 0), np.int64)]
    for at in range(0, len(vectors), STEP):
        part = slice(at, at + STEP)
        slack = 1e-6 * (1 + q_norm * v_norm[at])
        live = np.flatnonzero(q_norm * v_norm[at] + slack >= floors)
        if not len(live):
            break
        bound = rest[live, :LEADING] @ turned[part, :LEADING].T + np.outer(q_tail[live], v_tail[part])
        i, j = np.nonzero(bound + slack[live, None] >= floors[live, None])
        used_q, used_v = np.unique(i), np.unique(j)
        scores = exact_products(queries[live[used_q]], vectors[part][used_v])
        score = scores[np.searchsorted(used_q, i), np.searchsorted(used_v, j)]
        q, v = live[i], v_ids[part][j]
        ok = (score >= floors[q]) & (q_ids[q] != v)
        merged = np.concatenate([kept[0], np.stack([q[ok], v[ok], score[ok]])], axis=1)
        merged = merged[:, best(*merged, k)]
        full, count = np.unique(merged[0], return_counts=True)
        lowest = np.full(len(floors), -np.inf)
        ends = np.cumsum(count) - 1
        lowest[full[count == k]] = merged[2][ends[count == k]]
        floors = np.maximum(floors, lowest)
        kept[0] = merged
    q, v, s = kept[0]
    return q_ids[q], v, s


@dataclass
class Queue:
    """Row counts of a table by ascending ``step``, to cut it into blocks of about ``size`` rows."""

    size: int
    steps: np.ndarray
    ends: np.ndarray   # rows up to each step, itself included

    def first_step(self, block: int) -> int:
        return self.steps[np.searchsorted(self.ends, block * self.size, "right")]

    def blocks_up_to(self, step: int) -> int:
        """Number of blocks whose first step is not above ``step``; they are the first ones."""
        return math.ceil(np.append(0, self.ends)[np.searchsorted(self.steps, step, "right")] / self.size)


def length_class(length2: Column) -> Column:
    """Class of a squared length: longer vectors never have a lower one, and there are about a thousand at most."""
    return F.floor(F.log2(1 + length2) * 8)


def in_blocks(rows: DataFrame, size: int) -> tuple[DataFrame, Queue]:
    """``rows`` with the ``block`` of each; only the number of rows per step visits the driver."""
    counts = rows.groupBy("step").count().orderBy("step").toPandas()
    many = counts["count"].to_numpy(np.int64)
    queue = Queue(size, counts["step"].to_numpy(np.int64), np.cumsum(many))
    places = pd.DataFrame({"step": queue.steps, "before": queue.ends - many, "many": many})
    placed = rows.join(F.broadcast(rows.sparkSession.createDataFrame(places, "step long, before long, many long")), "step")
    place = F.col("before") + F.pmod(F.xxhash64("vec_id", "vector"), F.col("many"))
    return placed.withColumn("block", F.floor(place / size)), queue


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row per vector, filled up with zeros."""
    rows = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        rows[i, :len(v)] = v
    return rows


def packed(frame: pd.DataFrame, width: int) -> dict[str, bytes]:
    """The vectors of ``frame`` in one row, longest first."""
    frame = frame.sort_values(["length2", "vec_id"], ascending=[False, True])
    return {"ids": frame["vec_id"].to_numpy(np.int64).tobytes(), "rows": matrix(frame["vector"], width).tobytes(),
            "floors": frame["floor"].to_numpy(float).tobytes()}


def sent_blocks(rows: DataFrame, own: Queue, other: Queue, width: int, names: tuple[str, str]) -> DataFrame:
    """Each packed block of ``rows`` once for every block of the other side that it has to meet.

    Two blocks meet if their first steps add up to zero or less.  ``names`` are
    those of the own and the other side's block.
    """
    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        block = int(frame["block"].iat[0])
        return pd.DataFrame([{"block": block, "meets": other.blocks_up_to(-own.first_step(block)), **packed(frame, width)}])

    blocks = rows.select("block", "vec_id", "vector", "length2", "floor").groupBy("block").applyInPandas(
        pack, "block long, meets long, ids binary, rows binary, floors binary")
    return blocks.filter(F.col("meets") > 0).select(
        F.struct("ids", "rows", "floors").alias(names[0]), F.col("block").alias(f"{names[0]}_block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("meets") - 1)).alias(f"{names[1]}_block"))


def meeting_blocks(queries: DataFrame, vectors: DataFrame, width: int) -> DataFrame:
    """Pairs of a block of queries and one of vectors that may hold one of their best matches.

    Both sides have ``vec_id``, ``vector``, ``length2`` (squared length) and
    ``floor``.  A product cannot exceed the product of both lengths, so a query
    needs no vector shorter than its floor divided by its own length.  Vectors
    queue up by descending length and queries by ascending need: a block meets
    only the first blocks of the other side.
    """
    floor, length2 = F.col("floor"), F.col("length2")
    need = F.when((floor > 0) & (length2 > 0), floor * floor / length2 * (1 - 1e-6)).otherwise(0.0)
    asked, query_queue = in_blocks(queries.withColumn("step", length_class(need)), QUERIES_PER_BLOCK)
    known, vector_queue = in_blocks(vectors.withColumn("step", -length_class(length2)), VECTORS_PER_BLOCK)
    return sent_blocks(asked, query_queue, vector_queue, width, ("query", "vector")).join(
        sent_blocks(known, vector_queue, query_queue, width, ("vector", "query")), ["query_block", "vector_block"])


def largest_products(vectors: DataFrame, is_query: Column, *, k: int = 10) -> DataFrame:
    """The ``k`` largest inner products of each query vector with all other vectors.

    ``vectors`` has ``vec_id`` and ``vector`` (array of long); other columns are
    ignored, and null vectors, vectors with a null component and vectors without
    ``vec_id`` take no part.  Repeated rows count once.
    Shorter vectors count as filled up with zeros.  Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller
    ``vec_id``, and a query with fewer candidates returns all of them.

    Queries and vectors travel in blocks of bounded size that meet in many
    tasks; see :func:`meeting_blocks`.  Only the ``POOL`` longest vectors visit
    the driver.
    """
    spark = vectors.sparkSession
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    known = cut_lineage(vectors.filter(usable).dropDuplicates(["vec_id", "vector"]).select(
        "vec_id", "vector", is_query.alias("is_query"),
        F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x).alias("length2")))
    n_queries, width = known.agg(F.count_if("is_query"), F.max(F.size("vector"))).first()
    schema = "query_id long, rank int, vec_id long, score long"
    if not n_queries or not width:
        return spark.createDataFrame([], schema)
    longest = known.orderBy(F.desc("length2"), "vec_id").limit(POOL).withColumn("floor", F.lit(0.0)).toPandas()
    pool = packed(longest, width)
    pool_ids, pool_rows = np.frombuffer(pool["ids"], np.int64), np.frombuffer(pool["rows"], np.int64).reshape(-1, width)
    rotation = np.linalg.svd(pool_rows.T.astype(float) @ pool_rows)[0]

    def with_floors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each query's ``k``-th best score among the longest vectors."""
        for frame in frames:
            for at in range(0, len(frame), QUERIES_PER_BLOCK):
                part = frame.iloc[at:at + QUERIES_PER_BLOCK]
                scores = exact_products(matrix(part["vector"], width), pool_rows).astype(float)
                scores[part["vec_id"].to_numpy()[:, None] == pool_ids[None, :]] = -np.inf
                scores = np.sort(scores, axis=1)
                yield part.assign(floor=scores[:, -k] if scores.shape[1] >= k else -np.inf)

    columns = "vec_id long, vector array<long>, length2 double"
    queries = cut_lineage(known.filter("is_query").select("vec_id", "vector", "length2").mapInPandas(with_floors, f"{columns}, floor double"))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for q, v in zip(frame["query"], frame["vector"]):
                found = search_block(
                    np.frombuffer(q["ids"], np.int64), np.frombuffer(q["rows"], np.int64).reshape(-1, width),
                    np.frombuffer(q["floors"], float),
                    np.frombuffer(v["ids"], np.int64), np.frombuffer(v["rows"], np.int64).reshape(-1, width), rotation, k)
                yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found)))

    hits = meeting_blocks(queries, known.withColumn("floor", F.lit(0.0)), width).select("query", "vector").mapInPandas(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best matches of every hundredth embedding among all others.

    Components are compared as whole 1/1024ths, so scores are exact integers.
    Embeddings that are null or hold a null or non-finite component take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, folder, "embeddings").filter(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    return largest_products(vectors, F.col("vec_id") % 100 == 0, k=10)
