"""Near-duplicate texts by SimHash fingerprints.

Each text's word shingles are hashed to 64 bits; a fingerprint bit is set when
more than half of the hashes set it.  Fingerprints within ``max_bits`` differing
bits are linked, and linked texts form components.

Links come from an inverted index over byte positions.  Fingerprints that
differ in at most b bits differ in at most b of their eight bytes, so they agree
on at least 8 - b positional bytes.  A posting therefore stands for 8 - b
positions together: only pairs that reach this guaranteed count ever meet, and
the bit distance is checked inside the join.  Postings hold distinct
fingerprints, so copies of one text add nothing to them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.llm.components import smallest_reachable
from hemicycle.sources.landing import read_table
from hemicycle.sources.storage import cut_lineage

SEED = 42


def text_fingerprint(text: bytes | None, words_per_shingle: int) -> int:
    """Signed 64-bit SimHash of a UTF-8 text; zero when it has no word."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    n = max(1, len(words) - words_per_shingle + 1)
    ends = ends[-n:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends.tolist())), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for part in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, words_per_shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row; a null text counts as empty."""
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, words_per_shingle) for t in texts], dtype="int64")

    return documents.select("doc_id", fingerprint(F.col("text").cast("binary")).alias("fingerprint"))


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (``a`` < ``b``) of distinct fingerprints that differ in at most ``max_bits`` bits.

    The planner takes the postings for no larger than the fingerprints they are made
    of, so it would broadcast tables that outgrow the driver.  They are merged instead.
    """
    masks = [sum(0xFF << 8 * p for p in kept) for kept in combinations(range(8), 8 - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    postings = distinct.select(
        "fingerprint", F.posexplode(F.array(*[F.lit(m).cast("long") for m in signed])).alias("positions", "mask"),
    ).select("fingerprint", "positions", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bytes"))
    a, b = postings.alias("a"), postings.alias("b").hint("merge")
    near = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits
    return (
        a.join(b, (F.col("a.positions") == F.col("b.positions")) & (F.col("a.bytes") == F.col("b.bytes"))
               & (F.col("a.fingerprint") < F.col("b.fingerprint")) & near)
        .select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))
        .distinct()
    )


def near_duplicate_components(documents: DataFrame, *, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest ``doc_id`` reachable over links.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Texts without words share fingerprint zero, which links like any other.
    Rows without ``doc_id`` link others and get their component; only one without
    any id has a null ``component_id``.  Repeated rows stay repeated; an empty
    table gives no rows.
    """
    marked = cut_lineage(fingerprints(documents, words_per_shingle))
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    links = fingerprint_links(classes.select("fingerprint"), max_bits)
    roots = smallest_reachable(links.select(F.col("a").alias("left"), F.col("b").alias("right")))
    rooted = classes.join(roots, F.col("fingerprint") == F.col("id"), "left").select(
        "fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root"))
    components = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    reached = rooted.join(components, "root").select("fingerprint", "component_id")
    return marked.join(reached, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash component of every document: 3-word shingles, at most 2 differing bits."""
    found = near_duplicate_components(read_table(spark, folder, "documents"), words_per_shingle=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
