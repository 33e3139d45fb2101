"""Byte-level BPE encoding and decoding with a transducer compiled from the merge ranks.

A token may begin at any byte of a word.  Following all these beginnings at once
gives a finite automaton, whose states are determinised when first met and know
the tokens that end at the current byte.  Of these, one only is the last token
of the word up to here: the one that the merges keep whole after the token
before it.  Tokens are emitted once every unfinished beginning agrees on them,
which takes no more bytes than the longest token has.

Decoding joins the bytes of the tokens and feeds them to an incremental UTF-8
decoder, so characters may be spread over tokens and over chunks of them.
"""

from __future__ import annotations

import base64
import codecs
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from hemicycle.llm.tokens import WORDS, forget
from hemicycle.sources.landing import read_table

CHUNK = 1 << 20        # characters of a text read at once, and tokens decoded at once
LOOKAHEAD = 4096       # bytes of a word after which sure tokens are emitted
MOST_PAIRS = 300_000   # pairs of tokens whose merging is remembered
BATCH_TOKENS = 1 << 20  # tokens after which a worker hands texts on

NEVER = 1 << 32        # above all ranks
SPLIT = regex.compile(WORDS)
GAP = regex.compile(r"(?<=\S)\s")   # tokens never reach across such a place


class State(dict):
    """Next state for each byte; missing ones are compiled.

    ``open`` is the longest end of the text so far with which a token may begin.
    ``tokens`` are those that end here: (id, length), the longest first.
    """

    __slots__ = ("owner", "open", "tokens")

    def __missing__(self, byte: int) -> State:
        self[byte] = target = self.owner.state(self.open + bytes((byte,)))
        return target


class MergeTransducer:
    """Encodes and decodes with the merge ranks of the file at ``path`` (base64 token and rank on each line)."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.beginnings = {t[:n] for t in self.ranks for n in range(1, len(t) + 1)}
        self.edges: dict[int, tuple[list, list] | None] = {}
        self.apart: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        self.states: dict[bytes, State] = {}
        self.start = self.state(b"")

    def state(self, text: bytes) -> State:
        """The state after ``text``, which ends in the open end of a state and one more byte."""
        while text and text not in self.beginnings:
            text = text[1:]
        found = self.states.get(text)
        if found is None:
            self.states[text] = found = State()
            found.owner, found.open = self, text
            ends = [self.ranks[text[i:]] for i in range(len(text)) if text[i:] in self.ranks]
            found.tokens = [(token, len(self.tokens[token])) for token in ends if self.token_edges(token)]
        return found

    def token_edges(self, token: int) -> tuple[list, list] | None:
        """The pieces that stand at the right and at the left edge of a token while it is merged.

        Each is (piece, rank of the merge that makes it, rank of the merge that
        takes it up).  None if the merges never lead to the token.
        """
        if token not in self.edges:
            parts = [bytes((b,)) for b in self.tokens[token]]
            right, left = [[parts[-1], -1, NEVER]], [[parts[0], -1, NEVER]]
            while len(parts) > 1:
                pairs = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
                best = min(pairs)
                if best == NEVER:
                    break
                at = pairs.index(best)
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
                for pieces, edge in ((right, parts[-1]), (left, parts[0])):
                    if edge != pieces[-1][0]:
                        pieces[-1][2] = best
                        pieces.append([edge, best, NEVER])
            self.edges[token] = (right, left) if len(parts) == 1 else None
        return self.edges[token]

    def stay_apart(self, before: int, token: int) -> bool:
        """Whether two tokens in a row stay as they are, as no merge joins pieces of both.

        Pieces at the common edge are joined if they meet before either is taken
        up by its own token.  Of equal merges the one further left comes first.
        """
        for x, x_made, x_gone in self.token_edges(before)[0]:
            for y, y_made, y_gone in self.token_edges(token)[1]:
                joined = self.ranks.get(x + y, NEVER)
                if joined < x_gone and joined <= y_gone and joined != NEVER and x_made <= y_gone and y_made <= x_gone:
                    return False
        return True

    def word_ids(self, word: bytes) -> bytes:
        """32-bit ids of one word; a word that is a token stays whole."""
        if word in self.ranks:
            return array("i", [self.ranks[word]]).tobytes()
        sure: list[int] = []
        last = [-1]   # last token of the word up to each byte since the sure ones
        state, apart = self.start, self.apart
        for byte in word:
            state = state[byte]
            here = len(last)
            for token, size in state.tokens:
                if size > here:
                    continue
                before = last[here - size]
                if before < 0:
                    break
                kept = apart.get((before, token))
                if kept is None:
                    if len(apart) >= MOST_PAIRS:
                        apart.clear()
                    apart[before, token] = kept = self.stay_apart(before, token)
                if kept:
                    break
            last.append(token)
            if here > LOOKAHEAD:
                last = self.settle(last, here - len(state.open), sure)
        self.settle(last, len(last) - 1, sure)
        return array("i", sure).tobytes()

    def settle(self, last: list[int], first: int, sure: list[int]) -> list[int]:
        """Move to ``sure`` the tokens on which all places from ``first`` on agree; returns the rest of ``last``."""
        places = set(range(max(first, 0), len(last)))
        while len(places) > 1:
            place = max(places)
            places.remove(place)
            places.add(place - len(self.tokens[last[place]]))
        agreed = place = places.pop()
        found = []
        while place > 0:
            found.append(last[place])
            place -= len(self.tokens[last[place]])
        sure.extend(reversed(found))
        return last[agreed:]

    def encode(self, text: str) -> bytes:
        """32-bit ids of a whole text, read in chunks that no token spans."""
        found, start = [], 0
        while start < len(text):
            gap = GAP.search(text, start + CHUNK) if len(text) - start > CHUNK else None
            end = gap.start() if gap else len(text)
            words = SPLIT.findall(text, start, end)
            start = end
            known = self.known
            new = set(words).difference(known)
            for word in new:
                known[word] = self.word_ids(word.encode())
            found.extend(map(known.__getitem__, words))
            forget(known, new)
        return b"".join(found)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become replacement characters."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        parts = [decoder.decode(b"".join(map(self.tokens.__getitem__, ids[at:at + CHUNK].tolist())))
                 for at in range(0, len(ids), CHUNK)]
        return "".join(parts) + decoder.decode(b"", final=True)


@lru_cache(maxsize=2)
def transducer(path: str) -> MergeTransducer:
    """This worker's transducer for the rank file at ``path``."""
    return MergeTransducer(path)


def encode_texts(documents: DataFrame, ranks_path: str) -> DataFrame:
    """``documents`` with the token ids of every whole ``text`` in ``ids``.

    A null or empty text has no ids.  Texts hold no special tokens: strings
    that look like them are ordinary text.  Other columns stay, but for ``ids``,
    which is replaced; repeated rows stay repeated.
    """
    kept = documents.drop("ids")
    at = kept.columns.index("text")
    schema = StructType([*kept.schema.fields, StructField("ids", ArrayType(IntegerType(), False), False)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = transducer(ranks_path).encode

        def with_ids(rows: pa.RecordBatch, found: list[bytes]) -> pa.RecordBatch:
            offsets = np.cumsum([0, *(len(x) // 4 for x in found)])
            ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
            return pa.RecordBatch.from_arrays([*rows.columns, ids], names=schema.names)

        for batch in batches:
            first, found, size = 0, [], 0
            for i, text in enumerate(batch.column(at)):
                found.append(of(text.as_py() or ""))
                size += len(found[-1])
                if size > 4 * BATCH_TOKENS:
                    yield with_ids(batch.slice(first, i + 1 - first), found)
                    first, found, size = i + 1, [], 0
            yield with_ids(batch.slice(first), found)

    return kept.mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, ranks_path: str, *, column: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its ``ids`` in ``column``; null ids give an empty text."""
    @F.pandas_udf("string")
    def text(ids: pd.Series) -> pd.Series:
        of = transducer(ranks_path).decode
        return pd.Series([of(np.asarray(() if x is None else x, np.int64)) for x in ids], dtype=object)

    return encoded.withColumn(column, text("ids"))


def document_round_trip(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    decoded = decode_ids(encode_texts(documents, path).drop("text"), path)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
