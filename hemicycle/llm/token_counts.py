"""Token counts by a transducer compiled from a byte-pair vocabulary.

Reading a word from left to right, the last token of every prefix follows from
the vocabulary alone: it is the one token that ends there and may stand after
the last token of what comes before it.  So a finite state is enough: the
unfinished tokens that end at the current place, each with the token before it.
States and transitions are compiled when first met, and each transition carries
the number of tokens it adds (negative when tokens merge).

White space after another character always brings the transducer back to its
start.  The map of a text chunk is therefore two open ends and a number, and the
maps of a long text's chunks are joined by an associative operation.
"""

from __future__ import annotations

import os
from functools import lru_cache, reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hemicycle.llm.tokens import UNITS, forget
from hemicycle.sources.landing import read_table

CHUNK = 1 << 20      # characters of a text read at once
MOST_STATES = 400_000  # compiled states kept; compiling starts anew beyond them


class TokenTransducer:
    """Counts the tokens that the tokenizer at ``path`` gives for a text."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = set(self.tokenizer.get_vocab(with_added_tokens=False))
        self.beginnings = {t[:n] for t in self.vocabulary for n in range(1, len(t) + 1)}
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.neighbours: dict[tuple, bool] = {}
        self.known: dict[str, int] = {}
        self.reset()

    def reset(self) -> None:
        start = (("", None, 0),)
        self.states = [start]
        self.numbers = {start: 0}
        self.moves: list[dict[str, tuple[int, int]]] = [{}]

    def may_follow(self, before: str | None, token: str) -> bool:
        """Whether the vocabulary keeps ``token`` whole after ``before``."""
        key = (before, token)
        if key not in self.neighbours:
            if len(self.neighbours) > 4 * MOST_STATES:
                self.neighbours.clear()
            given = [t.value for t in self.tokenizer.model.tokenize((before or "") + token)]
            self.neighbours[key] = given == ([token] if before is None else [before, token])
        return self.neighbours[key]

    def compile(self, state: int, char: str) -> tuple[int, int]:
        """The transition of ``state`` on ``char``: next state and tokens added.

        A state lists (unfinished token, token before it, count before it
        relative to the current count).
        """
        longer = [(part + char, before, count) for part, before, count in self.states[state]]
        token, added = next((part, count + 1) for part, before, count in longer
                            if part in self.vocabulary and self.may_follow(before, part))
        target = (*((part, before, count - added) for part, before, count in longer if part in self.beginnings),
                  ("", token, 0))
        if target not in self.numbers:
            self.numbers[target] = len(self.states)
            self.states.append(target)
            self.moves.append({})
        self.moves[state][char] = move = (self.numbers[target], added)
        return move

    def word_tokens(self, word: str) -> int:
        """Tokens of one word, given in the vocabulary's byte characters."""
        if len(self.states) > MOST_STATES:
            self.reset()
        state = tokens = 0
        moves = self.moves
        for char in word:
            state, added = moves[state].get(char) or self.compile(state, char)
            tokens += added
        return tokens

    def unit_tokens(self, unit: str) -> int:
        """Tokens of a text; special strings count as one token each, as the tokenizer has it."""
        for mark in self.special:
            if mark in unit:
                parts = unit.split(mark)
                return len(parts) - 1 + sum(map(self.unit_tokens, parts))
        return sum(self.word_tokens(word) for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(unit))

    def closed_tokens(self, text: str) -> int:
        """Tokens of a text that starts and ends where the transducer is at its start."""
        units = UNITS.findall(text)
        known = self.known
        new = set(units).difference(known)
        known.update({u: self.unit_tokens(u) for u in new})
        tokens = sum(map(known.__getitem__, units))
        forget(known, new)
        return tokens

    def chunk_map(self, chunk: str) -> tuple[str, int | None, str]:
        """(text before the first sure start, tokens between, text from the last sure start).

        The middle is None when the chunk holds no such place.
        """
        units = [m.start() for m in UNITS.finditer(chunk)][1:]
        if not units:
            return chunk, None, ""
        return chunk[:units[0]], self.closed_tokens(chunk[units[0]:units[-1]]), chunk[units[-1]:]

    def join_maps(self, a: tuple[str, int | None, str], b: tuple[str, int | None, str]) -> tuple[str, int | None, str]:
        """The map of two neighbouring chunks read as one."""
        if a[1] is None and b[1] is None:
            return self.chunk_map(a[0] + b[0])
        if b[1] is None:
            head, tokens, tail = self.chunk_map(a[2] + b[0])
            return (a[0], a[1], head) if tokens is None else (a[0], a[1] + self.closed_tokens(head) + tokens, tail)
        if a[1] is None:
            head, tokens, tail = self.chunk_map(a[0] + b[0])
            return (head, b[1], b[2]) if tokens is None else (head, tokens + self.closed_tokens(tail) + b[1], b[2])
        return a[0], a[1] + self.closed_tokens(a[2] + b[0]) + b[1], b[2]

    def text_tokens(self, text: str, chunk: int = CHUNK) -> int:
        """Tokens of a whole text."""
        if len(text) <= chunk:
            return self.closed_tokens(text)
        maps = (self.chunk_map(text[at:at + chunk]) for at in range(0, len(text), chunk))
        head, tokens, tail = reduce(self.join_maps, maps)
        return self.closed_tokens(head) + (tokens or 0) + self.closed_tokens(tail)


@lru_cache(maxsize=2)
def transducer(path: str) -> TokenTransducer:
    """This worker's transducer for the tokenizer file at ``path``."""
    return TokenTransducer(path)


def count_tokens(documents: DataFrame, tokenizer_path: str, *, limit: int = 1024) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every row's whole text.

    ``tokenizer_path`` names a byte-level BPE file that every executor can
    read.  A null text counts as empty; an empty text has no tokens.  Repeated
    rows stay repeated, other columns are ignored.
    """
    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        count = transducer(tokenizer_path).text_tokens
        return pd.Series([count(t) for t in texts], dtype="int64")

    text = F.coalesce("text", F.lit(""))
    return (
        documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )


def document_tokens(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token count of every document under the 50,257-entry byte-level vocabulary."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, folder, "documents"), path)
