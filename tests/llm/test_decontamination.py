"""Test items in training texts, on made-up items and texts."""

import random

from hemicycle.llm import decontamination
from hemicycle.llm.decontamination import ItemIndex, with_leaks

PICK = random.Random(5)
VOCABULARY = ["".join(PICK.choices("abcdefghij", k=PICK.randint(1, 6))) for _ in range(400)]


def sentence(n):
    return " ".join(PICK.choices(VOCABULARY, k=n)).capitalize() + "."


ITEMS = [(i, sentence(PICK.randint(8, 40)) + ("\n" if i % 2 else " ") + sentence(PICK.randint(2, 9))) for i in range(150)]


def test_wand_retrieves_what_scoring_everything_finds():
    index = ItemIndex(ITEMS)
    for _ in range(60):
        words = PICK.choices(VOCABULARY, k=60) + PICK.choice(ITEMS)[1].lower().replace(".", " ").split()[:PICK.randint(3, 40)]
        terms = {index.terms[w] for w in words if w in index.terms}
        scores = {}
        for t in terms:
            for item, impact in zip(index.items[t], index.impacts[t]):
                scores[item] = scores.get(item, 0) + impact
        for threshold in (0.3, 0.6):
            found = index.retrieve(terms, threshold)
            assert [i for i, _ in found] == sorted(i for i, s in scores.items() if s >= threshold)


def test_passages_are_searched_wherever_an_item_reaches_the_threshold():
    """The items found equal those of scoring every item in every passage, items of usual words included."""
    usual = VOCABULARY[:8]
    items = [(i, f"{' '.join(PICK.choices(usual, k=4))} {text}") for i, text in ITEMS] + [(500, " ".join(usual)), (501, " ".join(usual[::-1]))]
    index = ItemIndex(items)
    assert index.plain.sum() >= 2
    for n in range(60):
        words = PICK.choices(VOCABULARY + usual * 30, k=150)
        words[40:40] = decontamination.text_words(items[PICK.randrange(len(items))][1])
        expected = set()
        terms = [index.terms.get(w, -1) for w in words]
        for length in index.tables:
            for start in range(0, max(1, len(words) - (decontamination.SPAN - 1) * length), length):
                part = words[start:start + decontamination.SPAN * length]
                held, passage = set(terms[start:start + decontamination.SPAN * length]), decontamination.shingles(part)
                scores = {}
                for t in held - {-1}:
                    for item, impact in zip(index.items[t], index.impacts[t]):
                        scores[item] = scores.get(item, 0) + impact
                expected |= {index.ids[i] for i, s in scores.items() if s >= decontamination.THRESHOLD
                             and min(index.overlap(p, passage, part) for p in index.parts[i]) >= decontamination.OVERLAP}
        assert [leak[0] for leak in index.leaks(" ".join(words))] == sorted(expected, key=index.ids.index), n


def test_planted_items_are_found_and_clean_texts_are_not(spark, monkeypatch):
    texts, planted = [], {}
    for i in range(80):
        parts = [sentence(PICK.randint(3, 90)) for _ in range(PICK.randint(1, 8))]
        if i % 3 == 0:
            item, text = ITEMS[i]
            parts.insert(PICK.randint(0, len(parts)), text.upper() if i % 2 else text)
            planted[i] = item
        texts.append((i, "\n".join(parts), "clashing name"))
    rows = texts + [(200, None, ""), (201, "", ""), (202, "?!", ""), (203, ITEMS[7][1].split("\n")[0], "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, leaks string")
    items = spark.createDataFrame(ITEMS + [(900, None), (901, ""), ITEMS[0]], "item_id long, text string")
    for size in (8 << 20, 4000):
        monkeypatch.setattr(decontamination, "INDEX_BYTES", size)
        found = {r["doc_id"]: [x["item_id"] for x in r["leaks"]] for r in with_leaks(frame, items).collect()}
        assert len(found) == len(rows)
        assert {i: x for i, x in found.items() if x} == {i: [item] for i, item in planted.items()}


def test_copies_with_words_inserted_are_found_at_every_position():
    def words(name, n):
        return " ".join(f"{name}{i}" for i in range(n))

    for question, inserted, answer in ((54, 20, 10), (32, 60, 32)):
        index = ItemIndex([(1, words("q", question) + "\n" + words("a", answer)), *ITEMS])
        copy = f"{words('q', question)} {words('new', inserted)} {words('a', answer)}"
        for before in range(0, 200, 8):
            text = f"{words('x', before)} {copy} {words('y', 150)}"
            assert [leak[0] for leak in index.leaks(text)] == [1], before


def test_empty_benchmark_and_empty_documents(spark):
    items = spark.createDataFrame(ITEMS[:2], "item_id long, text string")
    frame = spark.createDataFrame([(1, ITEMS[0][1])], "doc_id long, text string")
    assert with_leaks(frame, items.limit(0)).first()["leaks"] == []
    assert with_leaks(frame.limit(0), items).count() == 0
