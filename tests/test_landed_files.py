"""Tables that grow while a session runs, unreadable input, and written versions."""

import io
import os
import tempfile
import zipfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hemicycle.functions.json import parse_document
from hemicycle.plans import ingest
from hemicycle.sources import archives, landing, storage
from hemicycle.streaming import jobs


@pytest.fixture
def growing(spark, small):
    """A landed folder whose vote table is a folder of part files, and the rows of its second half."""
    root = tempfile.mkdtemp(prefix="landed-test-")
    votes = spark.read.parquet(os.path.join(small, "vote_files.parquet")).filter("path like '%.json'")
    halves = [votes.filter(F.pmod(F.hash("file_id"), F.lit(2)) == n) for n in (0, 1)]
    halves[0].coalesce(1).write.parquet(os.path.join(root, "vote_files.parquet"))
    return root, halves[1]


def rows(frame):
    return Counter(map(tuple, frame.collect()))


def test_files_that_land_later_are_read_in_the_same_session(spark, growing):
    root, rest = growing
    first = ingest.vote_flatten(spark, root).count()
    streamed = jobs.stream_vote_flatten(spark, root).count()
    assert first > 0 and streamed > 0
    rest.coalesce(1).write.mode("append").parquet(os.path.join(root, "vote_files.parquet"))
    assert ingest.vote_flatten(spark, root).count() > first
    found = rows(jobs.stream_vote_flatten(spark, root).select("file_id", "acteurRef", "vote_position"))
    whole = tempfile.mkdtemp(prefix="landed-test-")
    spark.read.parquet(os.path.join(root, "vote_files.parquet")).write.parquet(os.path.join(whole, "vote_files.parquet"))
    assert found == rows(jobs.stream_vote_flatten(spark, whole).select("file_id", "acteurRef", "vote_position"))


def test_summary_stream_keeps_the_latest_version_over_two_landings(spark, growing):
    root, rest = growing
    jobs.stream_scrutin_summary(spark, root)
    rest.coalesce(1).write.mode("append").parquet(os.path.join(root, "vote_files.parquet"))
    found = jobs.stream_scrutin_summary(spark, root).collect()
    votes = jobs._accepted_vote_docs(spark.read.parquet(os.path.join(root, "vote_files.parquet")))
    latest = jobs._document_counts(votes).groupBy("uid_scrutin").agg(F.max(F.struct("landed_at", "file_id"))["file_id"].alias("f"))
    expected = {r["uid_scrutin"]: r["f"] for r in latest.collect()}
    assert found and all(expected[r["uid_scrutin"]] == r["file_id"] for r in found)
    assert len({r["uid_scrutin"] for r in found}) == len(found)


@pytest.mark.parametrize("text, valid", [
    ('{"a":1}', True), (' [1, 2]\n', True), ('null', True), ('{"a":1}]', False), ('{"a":1}] junk', False),
    ('{"a":1},{"b":2}', False), ('{"a":1', False), ('', False), ('1,2', False), ('{"a":1} x', False), (None, False)])
def test_only_one_whole_value_is_a_document(spark, text, valid):
    frame = spark.createDataFrame([(text,)], "t string")
    assert frame.select(parse_document(F.col("t")).isNotNull()).first()[0] == valid


def test_a_table_is_replaced_only_by_a_complete_one(spark, tmp_path):
    paths = [str(tmp_path / n) for n in ("a", "b")]
    storage.publish({p: spark.range(3) for p in paths})
    broken = spark.range(5).select(F.raise_error(F.lit("unreadable")).cast("long").alias("id"))
    with pytest.raises(Exception, match="unreadable"):
        storage.publish({paths[0]: spark.range(9), paths[1]: broken})
    assert [spark.read.parquet(p).count() for p in paths] == [3, 3]
    first = storage.publish({paths[0]: spark.range(0)})[paths[0]]
    storage.publish({paths[0]: spark.range(2)})
    assert first.columns == ["id"] and first.count() == 0 and spark.read.parquet(paths[0]).count() == 2


def test_a_table_of_one_row_group_is_parsed_by_several_tasks(spark, tmp_path):
    path = str(tmp_path / "vote_files.parquet")
    text = F.concat(F.uuid(), F.uuid(), F.uuid(), F.uuid())
    rows = spark.range(60_000, numPartitions=1).select(F.col("id").alias("file_id"), F.lit("x").alias("path"), text.alias("content"))
    rows.write.option("parquet.block.size", 1 << 28).parquet(path)   # above 4 MB, where Spark begins to split files
    plain = spark.read.parquet(path)
    assert plain.select(F.spark_partition_id()).distinct().count() == 1 < plain.rdd.getNumPartitions()
    spread = landing.read_landing(spark, str(tmp_path), "vote")
    assert spread.select(F.spark_partition_id()).distinct().count() == 4 and spread.count() == 60_000


def test_good_entries_of_a_damaged_archive_stay(spark):
    blob = io.BytesIO()
    with zipfile.ZipFile(blob, "w") as z:
        for name in ("a", "b", "c"):
            z.writestr(f"json/{name}.json", f'{{"name": "{name * 50}"}}')
    damaged = blob.getvalue().replace(b"b" * 50, b"x" * 50)   # no longer fits its checksum
    frame = spark.createDataFrame([(1, "landing/votes_1.zip", bytearray(damaged)), (2, "landing/votes_2.zip", bytearray(b"no archive"))],
                                  "archive_id long, path string, content binary")
    assert {r["base_name"] for r in archives.kept_entries(frame).collect()} == {"a.json", "c.json"}
    assert {(r["archive_id"], r["entry_name"]) for r in archives.unreadable(frame).collect()} == {(1, "json/b.json"), (2, None)}
