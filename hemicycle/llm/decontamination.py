"""Detection of test items inside training texts.

The test items form a BM25 inverted index with block maxima.  Every passage of
every training text is a query, and block-max WAND retrieves all items that score
above a threshold, skipping items and whole blocks that cannot reach it.  A hit
counts when the passage also repeats the item's question and its answer.

A score is divided by what the item scores for its own text, so the threshold is
a share: 1 means that the passage holds every term of the item.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.sources.landing import read_table

WORDS = re.compile(r"\w+")
K1, B = 1.2, 0.75          # BM25's term saturation and length weight
ITEMS_PER_BLOCK = 32
INDEX_BYTES = 8 << 20      # item text per index; more items give more indexes
THRESHOLD = 0.6            # share of the item's own score
SHINGLE = 5                # words
OVERLAP = 0.8              # share of shingles that must occur
SPAN = 4                   # length of a passage, in lengths of the items it is searched for
LEAK = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"


def text_words(text: str) -> list[str]:
    return WORDS.findall(text.lower())


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[i:i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))} if words else set()


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """Words before and after the item's last line break, or else its last sentence break."""
    lines = [x for x in re.split(r"\n+", text) if WORDS.search(x)]
    parts = lines if len(lines) > 1 else [x for x in re.split(r"(?<=[.?!])\s+", text) if WORDS.search(x)]
    return text_words("\n".join(parts[:-1])), text_words(parts[-1] if parts else "")


class ItemIndex:
    """BM25 index of test items (pairs of id and text); items without words are left out."""

    def __init__(self, items: list[tuple[int, str]]):
        split = [(i, t, Counter(text_words(t or ""))) for i, t in items]
        split = sorted(((i, t, c) for i, t, c in split if c), key=lambda x: (sum(x[2].values()), x[0]))
        self.ids = [i for i, _, _ in split]
        self.parts = [tuple(map(shingles, question_and_answer(t))) for _, t, _ in split]
        sizes = [sum(c.values()) for _, _, c in split]
        usual = sum(sizes) / max(1, len(sizes))
        spread = Counter(term for _, _, c in split for term in c)
        postings = defaultdict(list)
        for n, (_, _, counts) in enumerate(split):
            weights = {term: math.log(1 + (len(split) - spread[term] + 0.5) / (spread[term] + 0.5))
                       * f * (K1 + 1) / (f + K1 * (1 - B + B * sizes[n] / usual)) for term, f in counts.items()}
            whole = sum(weights.values())
            for term, weight in weights.items():
                postings[term].append((n, weight / whole))
        self.terms = {term: k for k, term in enumerate(postings)}
        self.items = [[n for n, _ in found] for found in postings.values()]
        self.impacts = [[w for _, w in found] for found in postings.values()]
        self.block_most = [defaultdict(float) for _ in postings]
        for most, found in zip(self.block_most, postings.values()):
            for n, w in found:
                most[n // ITEMS_PER_BLOCK] = max(most[n // ITEMS_PER_BLOCK], w)
        self.most = [max(w) for w in self.impacts]
        # Items of like length are searched with passages of a like length.  Terms of few items
        # have a posting table per such class; ``usual_share`` is what all other terms can give.
        few = max(1, len(split) // 40)
        classes = [1 << max(0, math.ceil(math.log2(size))) for size in sizes]
        # Items whose usual terms alone reach the threshold have all their terms in the table.
        self.usual_share = np.zeros(len(split))
        for found in postings.values():
            for n, w in found if len(found) > few else ():
                self.usual_share[n] += w
        self.plain = self.usual_share >= THRESHOLD - 1e-6
        self.usual_share[self.plain] = 0
        self.plain_terms = defaultdict(dict)
        tables = {length: [] for length in sorted(set(classes))}
        for k, found in enumerate(postings.values()):
            for n, w in found:
                if self.plain[n]:
                    self.plain_terms[n][k] = w
                if self.plain[n] or len(found) <= few:
                    tables[classes[n]].append((k, n, w))
        self.tables = {}
        for length, rows in tables.items():
            term, item, impact = (np.array(c) for c in zip(*rows)) if rows else (np.zeros(0, np.int64),) * 3
            self.tables[length] = np.searchsorted(term, np.arange(len(postings) + 2)), item, impact

    def promising(self, terms: np.ndarray, length: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
        """Passages in which some item of this length class can reach the threshold.

        Returns the numbers of the passages to search, and (passage, item) for
        items of usual terms only.  Such an item comes near the threshold in many
        passages, which need not be searched for all others because of it.

        Passage k has the words from k * ``length`` on, ``SPAN`` times ``length`` many.
        Each run of ``SPAN`` - 1 lengths lies in one of them, so a copy with words
        inserted is found wherever it begins, up to three times the item's length.
        """
        first, items, impacts = self.tables[length]
        last = max(0, (len(terms) - 1) // length - SPAN + 1)
        many = first[terms + 1] - first[terms]
        at = np.flatnonzero(many)
        many = many[at]
        ends = np.cumsum(many)
        place = np.repeat(first[terms[at]] - ends + many, many) + np.arange(ends[-1] if len(ends) else 0)
        stretch = np.repeat(at // length, many)
        item, impact = items[place], impacts[place]
        # Every word counts for the passage that begins with its stretch and for those before that reach it.
        key = np.concatenate([stretch - k for k in range(SPAN)]) * len(self.ids) + np.tile(item, SPAN)
        order = np.argsort(key)
        key = key[order]
        begins = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
        if not len(begins):
            return begins, []
        reach = np.add.reduceat(np.tile(impact, SPAN)[order], begins)
        key = key[begins]
        passage, item = np.divmod(key, len(self.ids))
        near = (reach + self.usual_share[item] >= THRESHOLD - 1e-6) & (passage >= 0) & (passage <= last)
        plain = near & self.plain[item]
        return np.unique(passage[near & ~plain]), list(zip(passage[plain].tolist(), item[plain].tolist()))

    def retrieve(self, terms: set[int], threshold: float) -> list[tuple[int, float]]:
        """All items whose score for the query ``terms`` reaches ``threshold``, by block-max WAND."""
        lists = [[self.items[t][0], 0, t] for t in terms]   # current item, its place, term
        hits = []
        while lists:
            lists.sort()
            bound, pivot = 0.0, None
            for at, (item, _, term) in enumerate(lists):
                bound += self.most[term]
                if bound >= threshold:
                    pivot = item
                    break
            if pivot is None:
                break
            while at + 1 < len(lists) and lists[at + 1][0] == pivot:
                at += 1
            ahead, block = lists[:at + 1], pivot // ITEMS_PER_BLOCK
            if sum(self.block_most[t].get(block, 0.0) for _, _, t in ahead) < threshold:
                # No item before the block's end or the next list's item can reach the threshold.
                goal = (block + 1) * ITEMS_PER_BLOCK
                if at + 1 < len(lists):
                    goal = min(goal, lists[at + 1][0])
            elif lists[0][0] == pivot:
                score = sum(self.impacts[t][place] for _, place, t in ahead)
                if score >= threshold:
                    hits.append((pivot, score))
                goal = pivot + 1
            else:
                goal = pivot
            for entry in ahead:
                if entry[0] < goal:
                    entry[1] = place = bisect_left(self.items[entry[2]], goal, entry[1])
                    entry[0] = self.items[entry[2]][place] if place < len(self.items[entry[2]]) else -1
            lists = [e for e in lists if e[0] >= 0]
        return hits

    def leaks(self, text: str | None) -> list[tuple[int, float, float, float]]:
        """Items that ``text`` repeats: id, best score, and the shares of question and answer found."""
        words = text_words(text or "")
        if not words or not self.ids:
            return []
        get, other = self.terms.get, len(self.terms)
        terms = np.fromiter((get(w, other) for w in words), np.int64, len(words))
        found: dict[int, tuple[float, float, float]] = {}
        for length in self.tables:
            searched, plain = self.promising(terms, length)
            hits = [(k, self.retrieve(set(terms[k * length:(k + SPAN) * length].tolist()) - {other}, THRESHOLD - 1e-9))
                    for k in searched.tolist()]
            for k, item in plain:
                held = set(terms[k * length:(k + SPAN) * length].tolist())
                hits.append((k, [(item, sum(w for t, w in self.plain_terms[item].items() if t in held))]))
            for k, scores in hits:
                passage, part_words = None, words[k * length:(k + SPAN) * length]
                for item, score in scores:
                    if score < THRESHOLD - 1e-9:
                        continue
                    passage = passage or shingles(part_words)
                    near = [self.overlap(part, passage, part_words) for part in self.parts[item]]
                    if min(near) >= OVERLAP:
                        found[item] = max(found.get(item, (0.0,)), (score, *near))
        return [(self.ids[item], *values) for item, values in sorted(found.items())]

    @staticmethod
    def overlap(part: set[tuple[str, ...]], passage: set[tuple[str, ...]], words: list[str]) -> float:
        """Share of ``part``'s shingles in the passage; an empty part is always there."""
        if not part:
            return 1.0
        if len(part) == 1 and len(short := next(iter(part))) < SHINGLE:
            return float(any(tuple(words[i:i + len(short)]) == short for i in range(len(words))))
        return len(part & passage) / len(part)


def item_indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """Indexes over all items (``item_id``, ``text``), each holding about ``INDEX_BYTES`` of text, one after another."""
    items = benchmark.select("item_id", "text").filter(F.col("text").isNotNull())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = math.ceil(size / INDEX_BYTES) or 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    for n in range(parts):
        yield ItemIndex([tuple(r) for r in items.filter(part == n).distinct().collect()])


def leaks_in(text: Column, index: Broadcast) -> Column:
    """The leaks of each text under one shared index."""
    @F.pandas_udf(LEAK)
    def leaks(texts: pd.Series) -> pd.Series:
        keys = ("item_id", "score", "question_overlap", "answer_overlap")
        return pd.Series([[dict(zip(keys, leak)) for leak in index.value.leaks(t)] for t in texts], dtype=object)

    return leaks(text)


def with_leaks(documents: DataFrame, benchmark: DataFrame, name: str = "leaks") -> DataFrame:
    """``documents`` with one more column: the test items that each whole text repeats.

    ``benchmark`` has ``item_id`` and ``text``.  Items without words match
    nothing, texts without words repeat nothing, and an empty benchmark gives
    empty lists.  Repeated rows stay repeated; an existing column of that name
    is replaced.  One index of bounded size is broadcast after another.
    """
    found = F.array().cast(LEAK)
    for index in item_indexes(benchmark):
        found = F.concat(found, leaks_in(F.col("text"), documents.sparkSession.sparkContext.broadcast(index)))
    return documents.withColumn(name, found)


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Test items found in documents: one row per document and item."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_leaks(documents, read_table(spark, folder, "benchmark")).select("doc_id", F.inline("leaks"))
