"""Alignment of two tokenizers over the same texts.

Both tokenizers cut the bytes of a text, so each has an incidence matrix of
tokens and bytes.  The product of one with the other's transpose links the
tokens that overlap.  Places where tokens of both end cut the text into groups,
and the product of the group incidences links all tokens of a group.

How often a pair of ids is linked in the whole corpus is counted per block of
documents first.  Each block then gets back the totals of its own pairs only, so
no task and no broadcast ever holds the pairs of all documents.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hemicycle.llm.tokens import SPACE, text_encoder
from hemicycle.sources.landing import read_table
from hemicycle.sources.storage import scratch_path

CHUNK = 1 << 18         # characters of a text encoded at once
TOGETHER = 1 << 19      # bytes of texts aligned at once
BLOCK_LINKS = 1 << 22   # links after which a new block of documents begins
LINKS_AT_ONCE = 1 << 20

GAP = re.compile(f"(?<=[^{SPACE}]) (?=[^{SPACE}])")   # no token of either kind reaches across


@dataclass
class Csr:
    """Rows of a sparse matrix: row r has entries in ``columns[starts[r]:starts[r + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int
    values: np.ndarray | None = None   # None: all entries are 1

    def rows(self, first: int, end: int) -> Csr:
        a, b = self.starts[first], self.starts[end]
        return Csr(self.starts[first:end + 1] - a, self.columns[a:b], self.width)


def row_product(a: Csr, b: Csr) -> Csr:
    """The product of two incidence matrices, row by row.

    A row of the product adds up those rows of ``b`` that the entries of its
    row in ``a`` name.
    """
    sizes = np.diff(b.starts)[a.columns]
    entries = np.repeat(b.starts[a.columns] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    rows = np.repeat(np.arange(len(a.starts) - 1), np.diff(a.starts))
    cells = np.repeat(rows * b.width, sizes) + b.columns[entries]
    if (cells[1:] < cells[:-1]).any():
        cells.sort()
    first = np.flatnonzero(np.diff(cells, prepend=-1))
    values = np.diff(first, append=len(cells))
    rows, columns = np.divmod(cells[first], max(1, b.width))
    return Csr(np.searchsorted(rows, np.arange(len(a.starts))), columns, b.width, values)


@dataclass
class Aligned:
    """Tokens of several texts in a row; text t has those from ``a_first[t]`` to before ``a_first[t + 1]``."""

    a: np.ndarray
    b: np.ndarray
    a_first: np.ndarray
    b_first: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray

    def __post_init__(self) -> None:
        self.group_ends = np.intersect1d(self.a_ends, self.b_ends, assume_unique=True)
        self.a_group = np.searchsorted(self.group_ends, self.a_ends)
        self.b_group = np.searchsorted(self.group_ends, self.b_ends)

    def overlaps(self) -> Csr:
        """Tokens of both kinds that share bytes; the values say how many."""
        n = int(self.a_ends[-1]) if len(self.a) else 0
        tokens_bytes = Csr(np.append(0, self.a_ends), np.arange(n), n)
        bytes_tokens = Csr(np.arange(n + 1), np.repeat(np.arange(len(self.b)), np.diff(self.b_ends, prepend=0)), len(self.b))
        return row_product(tokens_bytes, bytes_tokens)

    def group_incidence(self) -> tuple[Csr, Csr]:
        """First tokenizer's tokens by groups, and groups by the second one's tokens."""
        groups = len(self.group_ends)
        return (Csr(np.arange(len(self.a) + 1), self.a_group, groups),
                Csr(np.searchsorted(self.b_group, np.arange(groups + 1)), np.arange(len(self.b)), len(self.b)))


class Aligner:
    """Aligns the byte-level vocabulary at ``a_path`` with the piece vocabulary at ``b_path``."""

    def __init__(self, a_path: str, b_path: str):
        self.encoder = text_encoder(a_path, special=False)
        self.pieces = SentencePieceProcessor(model_file=b_path)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError(f"pieces of {b_path} reach across spaces")
        self.b_bytes = [bytes([int(name[3:-1], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]
        self.a_bytes = [b""] * (max(self.encoder.ranks.values()) + 1)
        for token, i in self.encoder.ranks.items():
            self.a_bytes[i] = token
        self.a_sizes, self.b_sizes = (np.array(list(map(len, x))) for x in (self.a_bytes, self.b_bytes))
        # Every id as text with each of the marks that may follow it.
        self.marked = [f"{i}{mark}" for i in range(max(len(self.a_bytes), len(names))) for mark in ",|;"]

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers for a space and ``text``; none if one of them changes its bytes."""
        text = " " + text
        a, b, start = [], [], 0
        while start < len(text):
            gap = GAP.search(text, start + CHUNK) if len(text) - start > CHUNK else None
            end = gap.start() if gap else len(text)
            part, start = text[start:end], end
            a.append(self.encoder.encode(part))
            b.append(np.array(self.pieces.encode(part[1:]), np.int64))   # the library puts the space back
            raw = part.encode()
            if raw != b"".join(map(self.b_bytes.__getitem__, b[-1].tolist())) or raw != b"".join(map(self.a_bytes.__getitem__, a[-1].tolist())):
                return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate(a).astype(np.int64), np.concatenate(b)

    def align(self, texts: list[str | None]) -> Aligned:
        """The tokens of ``texts``; null and empty ones have none."""
        found = [self.tokens(t) if t else (np.zeros(0, np.int64),) * 2 for t in texts]
        a, b = (np.concatenate([np.zeros(0, np.int64), *(x[side] for x in found)]) for side in (0, 1))
        a_first, b_first = (np.cumsum([0, *(len(x[side]) for x in found)]) for side in (0, 1))
        return Aligned(a, b, a_first, b_first, np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b]))

    def group_texts(self, x: Aligned) -> list[str]:
        """Each text's groups, as in ``a1,a2|b1;a3|b2,b3`` with the ids of both tokenizers."""
        into_a, into_b = x.group_incidence()
        a_before = np.searchsorted(x.a_group, np.arange(into_a.width + 1))
        last_a, last_b = (np.diff(g, append=-1) != 0 for g in (x.a_group, x.b_group))
        marked = np.zeros(len(x.a) + len(x.b), np.int64)
        marked[np.arange(len(x.a)) + into_b.starts[x.a_group]] = 3 * x.a + last_a
        marked[np.arange(len(x.b)) + a_before[x.b_group + 1]] = 3 * x.b + 2 * last_b
        first = x.a_first + x.b_first
        return ["".join(map(self.marked.__getitem__, marked[i:j].tolist()))[:-1] for i, j in zip(first, first[1:])]


@lru_cache(maxsize=2)
def aligner(a_path: str, b_path: str) -> Aligner:
    """This worker's aligner for two tokenizer files."""
    return Aligner(a_path, b_path)


def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Rows with their texts (the last column), in groups of about ``TOGETHER`` bytes."""
    for batch in batches:
        first, texts, size = 0, [], 0
        for i, text in enumerate(batch.column(batch.num_columns - 1)):
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size > TOGETHER or i == batch.num_rows - 1:
                yield batch.slice(first, i + 1 - first), texts
                first, texts, size = i + 1, [], 0


def token_links(documents: DataFrame, a_path: str, b_path: str, *, shared: str = "bytes") -> DataFrame:
    """One row per token of the first tokenizer, with the tokens of the second that it is linked to.

    ``shared`` says what links them: "bytes" for an overlap, "group" for a group
    in common.  ``a_place`` and ``b_places`` count the tokens of a document from 0.
    """
    texts = documents.select("doc_id", "text")
    schema = StructType([texts.schema["doc_id"], StructField("a_place", IntegerType()), StructField("a_id", IntegerType()),
                         StructField("b_places", ArrayType(IntegerType()))])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, part in grouped(batches):
            x = aligner(a_path, b_path).align(part)
            left, right = x.group_incidence() if shared == "group" else (x.overlaps(), None)
            sizes = np.diff(right.starts)[left.columns] if right else np.diff(left.starts)
            document = np.repeat(np.arange(len(part)), np.diff(x.a_first))
            cuts = np.unique(np.searchsorted(np.cumsum(sizes), np.arange(0, sizes.sum() + LINKS_AT_ONCE, LINKS_AT_ONCE)))
            for first, end in zip(cuts, np.append(cuts[1:], len(sizes))):
                of = document[first:end]
                links = row_product(left.rows(first, end), right) if right else left.rows(first, end)
                places = links.columns - np.repeat(x.b_first[of], np.diff(links.starts))
                yield pa.RecordBatch.from_arrays([
                    rows.column(0).take(pa.array(of)), pa.array(np.arange(first, end) - x.a_first[of], pa.int32()),
                    pa.array(x.a[first:end], pa.int32()),
                    pa.ListArray.from_arrays(pa.array(links.starts, pa.int32()), pa.array(places, pa.int32()))], names=schema.names)

    return texts.mapInArrow(link, schema)


ALIGNED = StructType([StructField("n_a", LongType()), StructField("n_b", LongType()), StructField("n_groups", LongType()),
                      StructField("n_links", LongType()), StructField("groups", StringType()),
                      StructField("block", LongType()), StructField("links", BinaryType())])


def align_texts(documents: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Token groups and overlap links of every document.

    Returns ``doc_id``, the numbers of tokens, groups and links, ``groups`` as
    text, and for :func:`with_link_counts` a ``block`` number and the ``links``
    as 64-bit or 32-bit pair codes.  Texts that are null, empty or not given back
    byte by byte by both tokenizers have no tokens.  Repeated rows stay
    repeated; other columns are ignored.
    """
    texts = documents.select("doc_id", "text")
    schema = StructType([texts.schema["doc_id"], *ALIGNED.fields])
    width, kind = pair_codes(a_path, b_path)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(a_path, b_path)
        block, linked = TaskContext.get().partitionId() << 32, 0
        for rows, part in grouped(batches):
            x = both.align(part)
            overlaps = x.overlaps()
            codes = (np.repeat(x.a, np.diff(overlaps.starts)) * width + x.b[overlaps.columns]).astype(kind)
            first = overlaps.starts[x.a_first]
            ends = np.searchsorted(x.group_ends, np.append(0, x.a_ends)[x.a_first], "right")
            numbers = [pa.array(np.diff(n), pa.int64()) for n in (x.a_first, x.b_first, ends, first)]
            yield pa.RecordBatch.from_arrays([
                rows.column(0), *numbers, pa.array(both.group_texts(x), pa.string()), pa.array(np.full(len(part), block)),
                pa.array([codes[i:j].tobytes() for i, j in zip(first, first[1:])], pa.binary())], names=schema.names)
            linked += len(codes)
            if linked > BLOCK_LINKS:
                block, linked = block + 1, 0

    return texts.mapInArrow(align, schema)


def pair_codes(a_path: str, b_path: str) -> tuple[int, np.dtype]:
    """Factor of the first id in a pair's code, and the least unsigned type that holds all codes."""
    width = SentencePieceProcessor(model_file=b_path).get_piece_size()
    most = width * Tokenizer.from_file(a_path).get_vocab_size()
    return width, np.promote_types(np.uint32, np.min_scalar_type(most))


def with_link_counts(aligned: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of ``block`` and ``links``.

    The count of an id pair is the number of links between the two ids in all of
    ``aligned``, which must be a written table.  ``n_best`` is the number of a
    document's links whose count is the highest of their second id, ``count_sum``
    the sum of the counts over its links.
    """
    width, kind = pair_codes(a_path, b_path)
    columns = [c for c in aligned.columns if c not in ("block", "links")]
    schema = StructType([*aligned.select(columns).schema.fields, StructField("n_best", LongType()), StructField("count_sum", LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, size = None, [], 0

        def counted() -> pa.RecordBatch:
            codes, n = np.unique(np.frombuffer(b"".join(held), kind), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(codes), block, np.int64)), pa.array(codes.astype(np.int64)),
                                               pa.array((codes % width).astype(np.int32)), pa.array(n)], names=["block", "code", "b", "n"])

        for batch in batches:
            for at, links in zip(batch.column(0).to_pylist(), batch.column(1)):
                if held and (at != block or size > 8 * BLOCK_LINKS):
                    yield counted()
                    held, size = [], 0
                block = at
                held.append(links.as_py())
                size += len(held[-1])
        if held:
            yield counted()

    pairs = aligned.select("block", "links").mapInArrow(count, "block long, code long, b int, n long")
    path = scratch_path(aligned.sparkSession, "linked-pairs")
    pairs.write.parquet(path)
    pairs = aligned.sparkSession.read.parquet(path)
    totals = pairs.groupBy("code", "b").agg(F.sum("n").alias("total"))
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    totals = totals.join(highest, "b").select("code", "total", (F.col("total") == F.col("highest")).alias("best"))
    own = pairs.select("block", "code").join(totals, "code")

    def look_up(documents: pa.Table, known: pa.Table) -> pa.Table:
        codes = known.column("code").to_numpy()
        order = np.argsort(codes)
        links = documents.column("links").to_pylist()
        place = order[np.searchsorted(codes, np.frombuffer(b"".join(links), kind).astype(np.int64), sorter=order)]
        ends = np.cumsum([0, *(len(x) // kind.itemsize for x in links)])
        sums = [np.diff(np.append(0, np.cumsum(known.column(c).to_numpy()[place].astype(np.int64)))[ends]) for c in ("best", "total")]
        out = documents.select(columns)
        return out.append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))

    return aligned.groupBy("block").cogroup(own.groupBy("block")).applyInArrow(look_up, schema)


def tokenizer_alignment(spark: SparkSession, folder: str, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """How a byte-level and a piece vocabulary align on every document, with a digest of the groups."""
    a_path = a_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    b_path = b_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    aligned = align_texts(read_table(spark, folder, "documents"), a_path, b_path)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    path = scratch_path(spark, "aligned")
    aligned.withColumn("groups_sha256", digest).drop("groups").write.parquet(path)
    return with_link_counts(spark.read.parquet(path), a_path, b_path)
