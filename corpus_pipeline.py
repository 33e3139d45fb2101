"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before it kept (``doc_id``, ``text``,
``lang``, ``source``, ``n_chars``) and the folder with the side tables.  ``run``
writes every stage's result as Parquet under the shared checkpoint folder and
goes on from the written table, so lost executors never cost an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.llm import decontamination, languages, packing, simhash, suffix_dedup
from hemicycle.sources.landing import read_table
from hemicycle.sources.storage import scratch_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers 1,000 at a time, unless the session sets a number of its own.

    Spark's usual 10,000 rows suit narrow rows; as whole texts they take much
    memory outside the heap, once for each task and direction.
    """
    if spark.conf.get(BATCH_ROWS) == "10000":
        spark.conf.set(BATCH_ROWS, "1000")


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a known language, with the identified language in ``lang``."""
    bound_batches(spark)
    model = languages.text_model(spark, folder)
    found = languages.identify(languages.document_evidence(docs), model)
    return found.filter(F.col("language") != languages.UNKNOWN).withColumn("lang", F.col("language")).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of every group of near duplicates: the one with the smallest id, null ids last.

    Ids may be missing or repeated, so rows get numbers of their own.  They are
    written down, as a repeated task could number them differently.
    """
    bound_batches(spark)
    path = scratch_path(spark, "numbered")
    docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = simhash.near_duplicate_components(rows.select(F.col("row").alias("doc_id"), "text"), words_per_shingle=3, max_bits=2)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))["row"]
    kept = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc_id"), "row") \
        .groupBy("component_id").agg(first.alias("row")).select("row")
    return rows.join(kept, "row", "left_semi").select(COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without strings of 50 bytes that an earlier one holds.

    A document of which nothing is left goes as a whole.
    """
    bound_batches(spark)
    cut = suffix_dedup.remove_repeats(docs, length=50, keep=("lang", "source"), whole_characters=True)
    return (
        cut.withColumn("text", F.col("kept").cast("string"))
        .filter((F.size("removed") == 0) | (F.col("text") != ""))
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(COLUMNS)
    )


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    bound_batches(spark)
    found = decontamination.with_leaks(docs, read_table(spark, folder, "benchmark"), "leaks")
    return found.filter(F.size("leaks") == 0).select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 1,024 tokens."""
    bound_batches(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_pieces(packing.token_pieces(docs, path))


STAGES = [
    ("language", keep_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", cut_repeats),
    ("benchmark_leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
