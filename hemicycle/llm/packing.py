"""Packing of tokenized documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared piece lengths).  Pieces are placed in descending length, each into
the open sequence that fits best under all three, either by the smallest
weighted norm of what stays free or by the largest weighted dot product of
demand and free room.

Pieces of one length are alike, and so are sequences with the same contents.
The choice is therefore made for whole groups at once, from the count of each
length: a table bounded by the sequence length, however many documents there
are.  Pieces then look up their places by their rank within their length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from hemicycle.llm.tokens import text_encoder
from hemicycle.sources.landing import read_table
from hemicycle.sources.storage import cut_lineage

END_ID = 2           # id that closes every document
END = END_ID.to_bytes(4, "little")
TEXTS_AT_ONCE = 256  # documents whose ids a worker holds before it hands them on
ROWS_PER_RANKING = 2000


def token_pieces(documents: DataFrame, tokenizer_path: str, *, capacity: int = 1024, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every document's token ids, closed by ``END_ID`` and cut into pieces of at most ``capacity``.

    Returns ``doc_id``, the ``keep`` columns, ``piece`` (from 0), ``start``,
    ``length`` and ``ids`` (little-endian 32-bit).  Only documents longer than
    ``capacity`` are cut, and only their first piece may be shorter.  A null
    text counts as empty and gives one piece with the closing id.
    """
    texts = documents.select("doc_id", *keep, F.coalesce("text", F.lit("")).alias("text"))
    kept = texts.drop("text").schema
    schema = StructType(kept.fields + [StructField("piece", IntegerType()), StructField("start", LongType()),
                                       StructField("length", LongType()), StructField("ids", BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer_path).encode
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                row, piece, start, length, ids = [], [], [], [], []
                for i, text in enumerate(part.column(part.num_columns - 1).to_pylist()):
                    raw = encode(text).tobytes() + END
                    total = len(raw) // 4
                    ends = range((total - 1) % capacity + 1, total + 1, capacity)
                    starts = [0, *ends[:-1]]
                    row += [i] * len(ends)
                    piece += range(len(ends))
                    start += starts
                    length += [b - a for a, b in zip(starts, ends)]
                    ids += [raw[4 * a:4 * b] for a, b in zip(starts, ends)]
                columns = [part.column(c).take(pa.array(row, pa.int64())) for c in range(part.num_columns - 1)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                     pa.array(ids, pa.binary())], names=schema.names)

    return texts.mapInArrow(cut, schema)


def placements(counts: dict[int, int], *, capacity: int, max_documents: int, max_cost: float,
               weights: tuple[float, float, float] = (1.0, 0.1, 0.1), rule: str = "norm") -> pd.DataFrame:
    """Where the pieces of each length go.

    Row: the pieces of ``length`` ranked from ``first_rank`` to before
    ``end_rank`` go one each to the sequences numbered from
    ``first_sequence``, at token ``offset``.
    """
    full = np.array([capacity, max_documents, max_cost], float)
    scale = np.array(weights) / full ** 2
    free, begin, many = np.zeros((0, 3)), np.zeros(0, np.int64), np.zeros(0, np.int64)
    rows, opened = [], 0
    for length in sorted(counts, reverse=True):
        need, left, rank = np.array([length, 1, length ** 2], float), counts[length], 0
        if (need > full).any():
            raise ValueError(f"a piece of {length} tokens exceeds an empty sequence's capacities")
        while left:
            fits = np.flatnonzero((free >= need).all(1))
            if not len(fits):
                sequences = -(-left // int((full // need).min()))
                free, begin, many = np.vstack([free, full]), np.append(begin, opened), np.append(many, sequences)
                opened += sequences
                fits = np.array([len(free) - 1])
            if rule == "norm":
                best = fits[np.argmin(((free[fits] - need) ** 2 * scale).sum(1))]
            else:
                best = fits[np.argmax((free[fits] * need * scale).sum(1))]
            placed = min(left, int(many[best]))
            rows.append((length, rank, rank + placed, int(begin[best]), int(capacity - free[best, 0])))
            if placed < many[best]:
                free, begin = np.vstack([free, free[best]]), np.append(begin, begin[best] + placed)
                many = np.append(many, many[best] - placed)
                many[best] = placed
            free[best] -= need
            left, rank = left - placed, rank + placed
            if free[best, 0] < 1 or free[best, 1] < 1:
                free, begin, many = (np.delete(x, best, 0) for x in (free, begin, many))
    return pd.DataFrame(rows, columns=["length", "first_rank", "end_rank", "first_sequence", "offset"])


def pack_pieces(pieces: DataFrame, *, capacity: int = 1024, max_documents: int | None = None,
                max_cost: float | None = None, rule: str = "norm") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, packed under every capacity.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``);
    other columns are kept.  Unset capacities do not bind.  Pieces of a
    sequence lie one after another from offset 0.  An empty table stays empty.
    """
    known = cut_lineage(pieces)
    counts = {int(r["length"]): r["count"] for r in known.groupBy("length").count().collect()}
    slots = max(1, sum(counts.values()) // ROWS_PER_RANKING)
    plan = placements(counts, capacity=capacity, max_documents=max_documents or capacity,
                      max_cost=max_cost or capacity ** 2, rule=rule)
    plan = known.sparkSession.createDataFrame(
        plan, "length long, first_rank long, end_rank long, first_sequence long, offset long")
    slotted = known.withColumn("_slot", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slots)))
    before = Window.partitionBy("length").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    firsts = slotted.groupBy("length", "_slot").agg(F.count(F.lit(1)).alias("_rows")).select(
        "length", "_slot", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_slot").orderBy("doc_id", "piece")
    ranked = slotted.withColumn("_rank", F.row_number().over(within) - 1).join(firsts, ["length", "_slot"]) \
        .withColumn("_rank", F.col("_rank") + F.col("_before"))
    p, r = F.broadcast(plan).alias("p"), ranked.alias("r")
    place = (F.col("r.length") == F.col("p.length")) & (F.col("_rank") >= F.col("first_rank")) & (F.col("_rank") < F.col("end_rank"))
    return r.join(p, place).select(
        *[F.col(f"r.{c}") for c in pieces.columns],
        (F.col("first_sequence") + F.col("_rank") - F.col("first_rank")).alias("sequence_id"), F.col("p.offset"))


def packed_documents(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens; one row per piece."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(read_table(spark, folder, "documents"), path)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(digests)
