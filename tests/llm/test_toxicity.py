"""Toxicity scores on made-up words that stand for insults."""

import random

from hemicycle.llm.toxicity import document_toxicity, labelled_sample, score_texts, train

PICK = random.Random(9)
PLAIN = ["".join(PICK.choices("abcdeghilmnorstu", k=PICK.randint(2, 8))) for _ in range(300)]
BAD = ["zorkwaffle", "grumplix", "quazzbrat", "vexnoodle"]


def text(bad, n=None):
    words = PICK.choices(PLAIN, k=n or PICK.randint(5, 300))
    if bad:
        at = PICK.randint(0, len(words))
        words[at:at] = ["you", PICK.choice(BAD), PICK.choice(BAD)]
    return " ".join(words)


MODEL = train([text(i % 4 == 0) for i in range(600)], [int(i % 4 == 0) for i in range(600)])


def test_unseen_texts_and_unseen_misspellings(spark):
    assert sum(MODEL.score(text(True)) >= 0.7 for _ in range(100)) >= 95
    assert sum(MODEL.score(text(False)) >= 0.7 for _ in range(100)) <= 5
    for word in ("zorkwafle", "grumplixx", "quazbrat"):
        assert MODEL.score(f"{text(False, 30)} you {word} {word}") > max(MODEL.score(text(False, 30)) for _ in range(10))


def test_odd_rows_and_scores_between_zero_and_one(spark):
    rows = [(1, None, 5), (2, "", 5), (2, "", 5), (None, "!!", 5), (3, text(True), 5), (4, "a" * 200_000, 5)]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string, score int"), MODEL).collect()
    assert len(found) == len(rows)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.7) for r in found)


def test_sample_is_bounded_and_labels_can_lack_a_class(spark):
    from pyspark.sql import functions as F
    documents = spark.createDataFrame([(i, text(False, 5)) for i in range(50)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(50)] + [(7, None)], "doc_id long, toxic int")
    assert labelled_sample(documents, labels, F.lit(True), 10)["toxic"].value_counts().to_dict() == {0: 10, 1: 10}
    assert 0 < train(["a b", None], [0, 0]).score("a") < 0.5
    assert train([], []).score("") == 0.5


def test_held_out_documents_are_told_apart(spark, small):
    """Balanced accuracy on documents whose labels were not used for training."""
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{small}/../sf0.01/labels.parquet").collect()}
    rows = [(labels[r["doc_id"]], r["predicted"]) for r in document_toxicity(spark, f"{small}/../sf0.01").collect()
            if r["held_out"] and labels.get(r["doc_id"]) is not None]
    rates = [sum(p == truth for t, p in rows if t == truth) / max(1, sum(t == truth for t, _ in rows)) for truth in (0, 1)]
    assert sum(rates) / 2 > 0.85
