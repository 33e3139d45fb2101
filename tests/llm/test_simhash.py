"""SimHash groups against a brute-force version on small made-up texts."""

import random
import re

import xxhash

from hemicycle.llm.simhash import fingerprint_links, near_duplicate_components


def plain_fingerprint(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", lower) if w]
    if not words:
        return 0
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(marks):
    group = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for i, a in marks.items():
            for j, b in marks.items():
                if (a ^ b).bit_count() <= 2 and group[i] < group[j]:
                    group[j], changed = group[i], True
    return group


def test_groups_equal_brute_force(spark):
    pick = random.Random(2)
    base = [pick.choices("a b c d e f g h i j k l m n Été ÀÉ x\u0085y".split(" "), k=pick.randint(1, 80)) for _ in range(25)]
    texts = []
    for _ in range(150):
        words = list(pick.choice(base))
        for _ in range(pick.choice([0, 0, 1, 2])):
            words[pick.randrange(len(words))] = "Z"
        texts.append(pick.choice([" ", "\t\n"]).join(words))
    rows = list(enumerate(texts + [None, "", " \x0b\x0c "])) + [(0, texts[0])]
    found = near_duplicate_components(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, fingerprint int")).collect()
    marks = {i: plain_fingerprint(t) for i, t in rows}
    assert len(found) == len(rows)
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in found} == marks
    assert {r["doc_id"]: r["component_id"] for r in found} == plain_groups(marks)


def test_rows_without_id_carry_links(spark):
    def frame(*rows):
        return spark.createDataFrame(rows, "doc_id long, text string")

    base = " ".join(f"w{i}" for i in range(100))
    marks = {n: plain_fingerprint(f"{base} end{n}") for n in range(30)}

    def bits(a, b):
        return (marks[a] ^ marks[b]).bit_count()

    # A chain: the ends differ too much from each other and meet through the middle alone.
    near = {b: [a for a in marks if 0 < bits(a, b) <= 2] for b in marks}
    first, middle, last = next((a, b, c) for b in marks for a in near[b] for c in near[b] if bits(a, c) > 2)
    rows = [(9, f"{base} end{first}"), (None, f"{base} end{middle}"), (5, f"{base} end{last}"), (None, "alone")]
    found = near_duplicate_components(frame(*rows)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found) == [(0, 0), (0, 5), (5, 5), (9, 5)]


def test_empty_table(spark):
    assert near_duplicate_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_postings_are_never_broadcast(spark, capsys):
    marks = spark.createDataFrame([(1,), (3,), (1 << 40,)], "fingerprint long")
    links = fingerprint_links(marks, 2)
    assert [(r["a"], r["b"]) for r in links.collect()] == [(1, 3), (1, 1 << 40)]
    links.explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out
