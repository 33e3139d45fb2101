"""Stages of the corpus pipeline on small made-up documents."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import drop_near_duplicates

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_one_row_of_every_group_stays(spark):
    texts = {name: " ".join(f"{name}{i}" for i in range(40)) for name in "abcd"}
    ids = [(1, "a"), (1, "a"), (4, "a"), (None, "a"),   # repeated rows, a copy and a copy without id
           (None, "b"), (None, "b"),
           (2, "c"), (3, "c"), (3, "d")]                # id 3 stands on a copy and on a text of its own
    frame = spark.createDataFrame([(i, texts[t], "en", "made up", len(texts[t])) for i, t in ids], SCHEMA)
    found = [(r["doc_id"], r["text"][0]) for r in drop_near_duplicates(spark, frame, "").collect()]
    assert sorted(found, key=lambda x: x[1]) == [(1, "a"), (None, "b"), (2, "c"), (3, "d")]


def test_all_stages_over_odd_documents(spark, small, tmp_path):
    """Copies, benchmark passages, repeated rows and empty texts go as they should, and what stays is packed whole."""
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    benchmark = spark.read.parquet(os.path.join(small, "benchmark.parquet"))
    item = benchmark.filter(F.length("text") > 200).orderBy("item_id").first()["text"]
    clean = docs.filter("lang = 'en' and n_chars between 2000 and 4000").orderBy("doc_id").limit(3).collect()
    extra = [(90_001, clean[0]["text"], "en", "made up", 0), (90_002, f"{clean[1]['text'][:900]}\n{item}", "en", "made up", 0),
             (90_003, None, None, None, None), (90_004, "", "en", None, 0), (None, clean[2]["text"], "en", "made up", 0)]
    folder = str(tmp_path)
    docs.unionByName(docs.limit(5)).union(spark.createDataFrame(extra, SCHEMA)).withColumn("row", F.lit(1)).withColumn("ids", F.lit("x")) \
        .write.parquet(f"{folder}/documents.parquet")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = {r["doc_id"] for r in rows}
    assert not kept & {90_001, 90_002} and len(kept) > 50
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = [a + n for a, n in sorted(places)]
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 1024


def test_stages_take_an_empty_table(spark, small):
    empty = spark.createDataFrame([], SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, small).count() == 0, name
