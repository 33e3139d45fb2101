"""Removal of long byte strings that an earlier document already holds.

A suffix index finds every string of ``length`` bytes that starts in several
documents.  Suffixes are ordered by their Burrows-Wheeler transform, and common
prefixes are derived by increasing length: intervals of suffixes grow backwards
one byte a round, breadth first, and stop at ``length``.  Suffixes that are still
together then share a whole string.

The index is cut so that equal strings always meet in one part.  The smallest
hash among a string's grams names its part, and neighbouring strings mostly have
that gram in common, so a document's text travels in short overlapping segments.
Only grams that occur in several documents are followed up.  The steps pass
small messages between blocks of documents and parts of the index:

1. each block names its grams; 2. each part answers which are shared;
3. each block sends its distinct segments around shared grams; 4. each part
builds its suffix index and answers the first document of every string;
5. each block cuts its texts.

A passage that many documents hold between different surroundings gives every
one of them its own segments around the same gram.  Strings of such crowded grams
travel on their own, each to the part that the hash of all its bytes names.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.sources.landing import read_table

GRAM = 24                   # bytes
BLOCK_BYTES = 4 << 20       # text per block of documents and per part of the suffix index
GRAM_PART_BYTES = 16 << 20  # text per part of the gram lists
PIECE = 1 << 15             # bytes hashed at once, small enough for the processor's cache
GROUPS = 16                 # suffix indexes per part, for the same reason
BREAK = 0xFF                # stands between segments; never occurs in UTF-8
CROWD = 2000                # distinct segments around one gram from which its strings travel on their own
FEW = 8                     # a block counts the segments only of grams with as many
LAST = np.iinfo(np.int64).max


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def string_grams(data: np.ndarray, length: int) -> np.ndarray:
    """For every string of ``length`` bytes in ``data``, the smallest hash of its grams."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    n = len(data) - GRAM + 1
    eights = mixed(words)
    least = eights[:n] + (eights[8:n + 8] << np.uint64(1)) + (eights[16:n + 16] << np.uint64(2))
    width, wanted = 1, length - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least


def spread_hashes(data: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """A hash of all ``length`` bytes from each start on."""
    words = np.ndarray(max(0, len(data) - 7), "<u8", data, strides=(1,))
    found = np.zeros(len(starts), np.uint64)
    for at in [*range(0, length - 8, 8), length - 8]:
        found = mixed(found * np.uint64(0x9E3779B97F4A7C15) + words[starts + at])
    return found


class Block:
    """Texts of one block, cut into runs of strings that have their smallest gram in common."""

    def __init__(self, docs: pa.Table, length: int):
        self.docs = docs = docs.sort_by([("order_id", "ascending"), ("text", "ascending")])  # alike in every step
        texts = docs["text"].to_pylist()
        self.length = length
        self.data = b"".join(texts)
        self.ids = docs["order_id"].to_numpy()
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(sizes)
        self.begins = self.ends - sizes
        data = np.frombuffer(self.data, np.uint8)
        found = [np.zeros((0,), np.int64)], [np.zeros((0,), np.uint64)]
        for at in range(0, len(data) - length + 1, PIECE):
            least = string_grams(data[at:at + PIECE + length - 1], length)
            change = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
            found[0].append(change + at)
            found[1].append(least[change])
        starts, grams = np.concatenate(found[0]), np.concatenate(found[1])
        # A document's last strings end with it, so runs are also cut at both of its ends.
        full = sizes >= length
        edges = np.sort(np.concatenate([starts, self.begins[full], self.ends[full] - length + 1]), kind="stable")
        edges = edges[np.append(True, edges[1:] != edges[:-1])[:len(edges)]]
        doc = np.searchsorted(self.begins[full], edges, "right") - 1
        stops = np.append(edges[1:], len(data))
        real = (doc >= 0) & (edges < (self.ends[full] - length + 1)[np.maximum(doc, 0)]) if full.any() else np.zeros(len(edges), bool)
        self.starts, self.stops = edges[real], stops[real]
        self.doc = np.flatnonzero(full)[doc[real]]
        gram = mixed(grams[np.searchsorted(starts, self.starts, "right") - 1]) if len(starts) else grams
        self.gram = gram

    def named_grams(self, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct grams (part and 32-bit value together, ascending), whether several documents
        hold them, and each run's place among them."""
        key = (self.gram % np.uint64(parts)) << np.uint64(32) | self.gram >> np.uint64(32)
        order = np.argsort(key)
        first = np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1])[:len(key)])
        if not len(first):
            return key, np.zeros(0, bool), order
        ids = self.ids[self.doc[order]]
        several = np.minimum.reduceat(ids, first) != np.maximum.reduceat(ids, first)
        place = np.empty(len(key), np.int64)
        place[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(key))))
        return key[order][first], several, place

    def segment_counts(self, place: np.ndarray, grams: int) -> np.ndarray:
        """Distinct segments around each gram, where a long one counts by its length; 1 for grams with few."""
        sizes = -((self.starts - self.stops) // self.length)
        many = np.bincount(place, sizes, grams) >= FEW
        runs = np.flatnonzero(many[place])
        counts = np.ones(grams, np.int64)
        if len(runs):
            ends = [spread_hashes(self.data, x[runs], self.length) for x in (self.starts, self.stops - 1)]
            _, first = np.unique(mixed(ends[0]) + ends[1] + sizes[runs].astype(np.uint64), return_index=True)
            runs = runs[first]
            counts[many] = np.bincount(place[runs], sizes[runs], grams)[many]
        return counts

    def segments(self, answers: dict[int, tuple[bytes, bytes | None]], gram_parts: int, parts: int):
        """Runs with shared grams (start, strings, document), each run's segment number, the distinct
        segments by suffix index, and their documents.  Around crowded grams, every string is a run."""
        key, _, place = self.named_grams(gram_parts)
        part_of = (key >> np.uint64(32)).astype(np.int64)
        kept, crowded = np.zeros((2, len(key)), bool)
        for part in np.unique(part_of).tolist():
            if part in answers:
                at = slice(*np.searchsorted(part_of, [part, part + 1]))
                for bits, answer in zip((kept, crowded), answers[part]):
                    if answer is not None:
                        bits[at] = np.unpackbits(np.frombuffer(answer, np.uint8), count=at.stop - at.start)
        runs = np.flatnonzero(kept[place]) if len(place) else place
        alone = crowded[place[runs]] if len(runs) else np.zeros(0, bool)
        starts, strings, doc, target = self.starts[runs], (self.stops - self.starts)[runs], self.doc[runs], self.gram[runs] >> np.uint64(8)
        if alone.any():
            many = strings[alone]
            single = np.repeat(starts[alone] - np.cumsum(many) + many, many) + np.arange(many.sum())
            starts = np.concatenate([starts[~alone], single])
            strings = np.concatenate([strings[~alone], np.ones(len(single), np.int64)])
            doc = np.concatenate([doc[~alone], np.repeat(doc[alone], many)])
            target = np.concatenate([target[~alone], spread_hashes(self.data, single, self.length) >> np.uint64(8)])
        target = (target % np.uint64(parts * GROUPS)).astype(np.int64)
        order = np.argsort(target, kind="stable")
        starts, strings, doc, target = (x[order] for x in (starts, strings, doc, target))
        data, known, number = self.data, {}, np.empty(len(starts), np.int64)
        owners = []
        ids = self.ids[doc].tolist()
        spans = zip(starts.tolist(), (starts + strings + self.length - 1).tolist(), target.tolist(), ids)
        for i, (a, b, part, owner) in enumerate(spans):
            n = number[i] = known.setdefault((part, data[a:b]), len(owners))
            if n == len(owners):
                owners.append(owner)
            elif owner < owners[n]:
                owners[n] = owner
        return (starts, strings, doc), number, known, np.array(owners, np.int64)


def by_part(parts: np.ndarray) -> list[tuple[int, slice]]:
    """Each value of an ascending array with its range."""
    values, first = np.unique(parts, return_index=True)
    ends = np.append(first[1:], len(parts))
    return [(int(v), slice(int(a), int(b))) for v, a, b in zip(values, first, ends)]


MESSAGE = "part long, block long, kind string, body binary, extra binary, owners binary"


def messages(rows: list[tuple]) -> pa.Table:
    kinds = [("part", pa.int64()), ("block", pa.int64()), ("kind", pa.string()), ("body", pa.binary()),
             ("extra", pa.binary()), ("owners", pa.binary())]
    return pa.table([pa.array(c, t) for c, (_, t) in zip(zip(*rows) if rows else [[]] * 6, kinds)], names=[k for k, _ in kinds])


def name_grams(docs: pa.Table, *, length: int, gram_parts: int) -> pa.Table:
    block = Block(docs, length)
    key, several, place = block.named_grams(gram_parts)
    counts = block.segment_counts(place, len(key))
    number = docs["block"][0].as_py()

    def larger(counts: np.ndarray) -> bytes:
        at = np.flatnonzero(counts > 1)
        return np.stack([at, np.minimum(counts[at], CROWD)], axis=1).astype("<u4").tobytes()

    return messages([(part, number, "grams", key[at].astype("<u4").tobytes(), np.packbits(several[at]).tobytes(), larger(counts[at]))
                     for part, at in by_part((key >> np.uint64(32)).astype(np.int64))])


def answer_grams(lists: pa.Table) -> pa.Table:
    """Which grams of each block occur in several documents, and which of them are crowded."""
    values = [np.frombuffer(b, "<u4") for b in lists["body"].to_pylist()]
    several = [np.unpackbits(np.frombuffer(b, np.uint8), count=len(v)).astype(bool)
               for b, v in zip(lists["extra"].to_pylist(), values)]
    every = np.concatenate(values)
    order = np.argsort(every)
    ranked = every[order]
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    many = np.diff(np.append(first, len(every)))
    shared, crowded = np.empty((2, len(every)), bool)
    shared[order] = np.repeat((many > 1) | np.maximum.reduceat(np.concatenate(several)[order], first), many)
    ends = np.cumsum(list(map(len, values))).tolist()
    counts = np.ones(len(every), np.int32)
    for begin, larger in zip([0, *ends], lists["owners"].to_pylist()):
        at, count = np.frombuffer(larger, "<u4").reshape(-1, 2).T
        counts[begin + at.astype(np.int64)] = count
    crowded[order] = np.repeat(np.add.reduceat(counts[order], first, dtype=np.int64) >= CROWD, many)
    return messages([(part, block, "shared", np.packbits(shared[a:b]).tobytes(),
                      np.packbits(crowded[a:b]).tobytes() if crowded[a:b].any() else None, None)
                     for part, block, a, b in zip(lists["part"].to_pylist(), lists["block"].to_pylist(), [0, *ends], ends)])


def send_segments(docs: pa.Table, answers: pa.Table, *, length: int, gram_parts: int, parts: int) -> pa.Table:
    if not docs.num_rows:
        return messages([])
    block = Block(docs, length)
    shared = dict(zip(answers["part"].to_pylist(), zip(answers["body"].to_pylist(), answers["extra"].to_pylist())))
    _, _, known, owners = block.segments(shared, gram_parts, parts)
    number, texts = docs["block"][0].as_py(), [text for _, text in known]
    index = np.fromiter((index for index, _ in known), np.int64, len(known))
    about = np.stack([np.fromiter(map(len, texts), np.int64, len(texts)), index % GROUPS], axis=1).astype("<i4")
    return messages([(part, number, "segments", b"".join(texts[at]), about[at].tobytes(), owners[at].tobytes())
                     for part, at in by_part(index // GROUPS)])


def suffix_order(text: np.ndarray, length: int) -> np.ndarray:
    """Positions of ``text``, read as a ring, in the order of their next ``length`` bytes or more."""
    ring = np.concatenate([text, np.resize(text, 8)])
    key = np.ndarray(len(text), ">u8", ring, strides=(1,)).astype(np.uint64)
    bits = len(text).bit_length()
    width, joined = 8, 64 // bits     # so many ranks fit into one key
    while True:
        order = np.argsort(key)
        if width >= length:
            return order
        ranked = key[order]
        rank = np.empty(len(text), np.uint64)
        rank[order] = np.cumsum(np.append(False, ranked[1:] != ranked[:-1])).astype(np.uint64)
        key = rank
        for k in range(1, joined):
            key = key << np.uint64(bits) | np.roll(rank, -k * width)
        width *= joined


def string_groups(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of ``text`` and where a new group of suffixes with equal first ``length`` bytes begins.

    A group's end is found in the round of its common prefix's length: interval
    [low, high) holds the suffixes that start with some string, and the rows of it
    that follow one byte are, in order, the interval of that byte and the string.
    """
    n = len(text)
    order = suffix_order(text, length).astype(np.int32)
    before = text[order - 1]                       # the Burrows-Wheeler transform
    source = np.argsort(before, kind="stable").astype(np.int32)   # row of the next suffix, for each row
    target = np.empty(n, np.int32)
    target[source] = np.arange(n, dtype=np.int32)  # row of the suffix one byte longer
    head = before[source]
    # The nearest rows above and below that follow the same byte.
    same = np.append(head[1:] == head[:-1], False)
    below, above = np.full(n, n, np.int32), np.full(n, -1, np.int32)
    pairs = np.flatnonzero(same)
    below[source[pairs]], above[source[pairs + 1]] = source[pairs + 1], source[pairs]
    begins = np.zeros(n + 1, bool)
    begins[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for depth in range(length):
        sizes = high - low
        rows = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        first = np.sort(target[rows[above[rows] < np.repeat(low, sizes)]])
        last = np.sort(target[rows[below[rows] >= np.repeat(high, sizes)]]) + 1
        fresh = ~begins[last] if depth else np.ones(len(last), bool)
        begins[last] = True
        low, high = first[fresh], last[fresh]
        if not len(low):
            break
    return order, begins[:n]


def first_owners(text: np.ndarray, owner: np.ndarray, last: np.ndarray, length: int) -> np.ndarray:
    """For every place of ``text``, the smallest owner of the string of ``length`` bytes there.

    ``last`` is the last place in each place's segment that still has a whole string.
    """
    order, begins = string_groups(text, length)
    owner = np.where(np.arange(len(text)) <= last, owner, LAST)[order]
    first = np.flatnonzero(begins)
    found = np.empty(len(text), np.int64)
    found[order] = np.repeat(np.minimum.reduceat(owner, first), np.diff(np.append(first, len(text))))
    return found


def answer_segments(sent: pa.Table, *, length: int) -> pa.Table:
    """For every string of every segment, the smallest document id that holds it (in runs)."""
    about = [np.frombuffer(b, "<i4").reshape(-1, 2).astype(np.int64) for b in sent["extra"].to_pylist()]
    sizes = [x[:, 0] for x in about]
    owners = [np.frombuffer(b, np.int64) for b in sent["owners"].to_pylist()]
    known: list[dict[bytes, int]] = [{} for _ in range(GROUPS)]
    number, least = [], []
    for text, info, owner in zip(sent["body"].to_pylist(), about, owners):
        at = 0
        for (size, group), doc in zip(info.tolist(), owner.tolist()):
            i = known[group].setdefault(text[at:at + size], len(least))
            at += size
            number.append(i)
            if i == len(least):
                least.append(doc)
            elif doc < least[i]:
                least[i] = doc
    least = np.array(least, np.int64)
    begin, earliest, done = np.empty(len(least), np.int64), [], 0
    for segments in filter(None, known):
        text = np.frombuffer(bytes([BREAK]).join([*segments, b""]), np.uint8)
        mine = np.fromiter(segments.values(), np.int64, len(segments))
        spans = np.fromiter(map(len, segments), np.int64, len(segments)) + 1
        ends = np.cumsum(spans)
        begin[mine] = done + ends - spans
        done += len(text)
        earliest.append(first_owners(text, np.repeat(least[mine], spans), np.repeat(ends - 1 - length, spans), length))
    earliest = np.concatenate(earliest)
    rows, at = [], 0
    for part, block, size in zip(sent["part"].to_pylist(), sent["block"].to_pylist(), sizes):
        mine = np.array(number[at:at + len(size)])
        at += len(size)
        strings = size - length + 1
        places = np.repeat(begin[mine] - np.cumsum(strings) + strings, strings) + np.arange(strings.sum())
        found = earliest[places]
        change = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
        runs = np.diff(np.append(change, len(found))).astype("<i4")
        rows.append((part, block, "owners", None, runs.tobytes(), found[change].tobytes()))
    return messages(rows)


def cut_texts(docs: pa.Table, answers: pa.Table, *, length: int, gram_parts: int, parts: int, whole_characters: bool) -> pa.Table:
    block = Block(docs, length)
    answered = answers.to_pylist()
    shared = {a["part"]: (a["body"], a["extra"]) for a in answered if a["kind"] == "shared"}
    (starts, _, doc), number, known, _ = block.segments(shared, gram_parts, parts)
    covered = np.zeros(len(block.data) + 1, np.int32)
    if len(starts):
        replies = sorted((a for a in answered if a["kind"] == "owners"), key=lambda a: a["part"])
        owners = np.concatenate([np.repeat(np.frombuffer(a["owners"], np.int64), np.frombuffer(a["extra"], "<i4")) for a in replies])
        strings = np.fromiter((len(text) for _, text in known), np.int64, len(known)) - length + 1
        begin = (np.cumsum(strings) - strings)[number]
        many = strings[number]
        steps = np.arange(many.sum())
        offset = np.cumsum(many) - many
        earliest = owners[np.repeat(begin - offset, many) + steps]
        place = np.repeat(starts - offset, many) + steps
        gone = place[earliest < np.repeat(block.ids[doc], many)]
        covered[gone] += 1
        covered[gone + length] -= 1
        covered = np.cumsum(covered, dtype=np.int32)
    data, kept, spans = block.data, [], []
    for a, b in zip(block.begins.tolist(), block.ends.tolist()):
        if not covered[a:b].any():
            kept.append(data[a:b])
            spans.append([])
            continue
        mask = np.concatenate([[False], covered[a:b] > 0, [False]])
        if whole_characters:   # up to four bytes: three follow the first
            later = np.concatenate([[False], np.frombuffer(data[a:b], np.uint8) & 0xC0 == 0x80, [False]])
            for _ in range(3):
                mask[1:] |= mask[:-1] & later[1:]
                mask[:-1] |= mask[1:] & later[1:]
        turns = np.flatnonzero(mask[1:] != mask[:-1]).tolist()
        spans.append([{"start": s, "length": e - s} for s, e in zip(turns[::2], turns[1::2])])
        kept.append(b"".join(data[a + s:a + e] for s, e in zip([0, *turns[1::2]], [*turns[::2], b - a])))
    span = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
    return block.docs.drop_columns(["block", "order_id", "text"]).append_column("kept", pa.array(kept, pa.binary())) \
        .append_column("removed", pa.array(spans, span))


def remove_repeats(documents: DataFrame, *, length: int = 50, keep: tuple[str, ...] = (),
                   whole_characters: bool = False) -> DataFrame:
    """Documents without the bytes that a document with a smaller ``doc_id`` holds.

    A byte goes when a string of ``length`` bytes (32 or more) around it also
    starts in a document with a smaller ``doc_id``; strings are judged on the
    input texts.  Returns ``doc_id``, the ``keep`` columns, ``kept`` (the
    remaining bytes) and ``removed`` (start and length of each removed run).
    With ``whole_characters``, a character that loses a byte goes as a whole.

    A null text counts as empty.  A null ``doc_id`` counts as larger than all
    others.  Rows with the same ``doc_id`` don't remove each other's text.  An
    empty table gives no rows.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sizes = {"length": length, "gram_parts": math.ceil(size / GRAM_PART_BYTES) or 1}
    parts = math.ceil(size / BLOCK_BYTES) or 1
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = documents.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).alias("block"),
        F.coalesce("doc_id", F.lit(int(LAST))).alias("order_id"), "doc_id", *keep, text.alias("text"))
    blocks = docs.groupBy("block")
    shared = blocks.applyInArrow(lambda docs: name_grams(docs, **sizes), MESSAGE).groupBy("part").applyInArrow(answer_grams, MESSAGE)
    owners = (
        blocks.cogroup(shared.groupBy("block")).applyInArrow(lambda docs, answers: send_segments(docs, answers, **sizes, parts=parts), MESSAGE)
        .groupBy("part").applyInArrow(lambda sent: answer_segments(sent, length=length), MESSAGE)
    )
    kinds = {f.name: f.dataType.simpleString() for f in documents.select("doc_id", *keep).schema}
    result = ", ".join(f"`{name}` {kind}" for name, kind in kinds.items())
    return blocks.cogroup(shared.union(owners).groupBy("block")).applyInArrow(
        lambda docs, answers: cut_texts(docs, answers, **sizes, parts=parts, whole_characters=whole_characters),
        f"{result}, kept binary, removed array<struct<start: long, length: long>>")


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many bytes earlier documents hold in strings of 50, and the digest of the rest."""
    cut = remove_repeats(read_table(spark, folder, "documents"), length=50)
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["length"])
    return cut.select(
        "doc_id", (F.octet_length("kept") + gone).alias("n_bytes"), gone.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
