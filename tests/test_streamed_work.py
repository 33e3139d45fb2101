"""Streams deal documents out to all cores, and parse and sum them up without Python."""

from hemicycle.operators import flatten
from hemicycle.streaming import jobs
from hemicycle.streaming.source import read_landing_stream, run_until_caught_up
from pyspark.sql import functions as F
from test_parsing_work import plan, vote_files


def test_one_landed_part_file_keeps_all_cores_busy(spark, tmp_path):
    vote_files(spark).coalesce(1).write.parquet(f"{tmp_path}/vote_files.parquet")
    busy = []
    query = read_landing_stream(spark, str(tmp_path), "vote").writeStream.option("checkpointLocation", f"{tmp_path}/c") \
        .foreachBatch(lambda batch, _: busy.append(batch.select(F.spark_partition_id()).distinct().count())) \
        .trigger(availableNow=True).start()
    run_until_caught_up(query)
    assert busy[0] >= spark.sparkContext.defaultParallelism


def test_latest_counts_are_kept_by_an_aggregate(spark):
    counts = jobs._latest_counts(flatten.checked_votes(vote_files(spark)))
    assert "Pandas" not in plan(counts)
    assert {(r["n_pour"], r["n_contre"]) for r in counts.collect()} == {(2, 0)}


def test_ballots_of_a_batch_come_from_one_parse(spark):
    ballots = jobs._batch_ballots(flatten.checked_votes(vote_files(spark)))
    assert "parse_json" not in plan(ballots).lower()
    assert ballots.count() == 80


def test_ballots_are_not_summed_up_again_to_find_the_latest_versions(spark):
    """Versions to leave out are known by then, so ballots are neither aggregated nor sorted once more."""
    ballots = plan(jobs._batch_ballots(flatten.checked_votes(vote_files(spark))))
    assert "Aggregate" not in ballots and "LeftAnti" in ballots


def test_ballots_of_odd_documents_in_one_batch(spark):
    """A roll call landed in two versions, one landed twice, one without an id, one without voters and an unreadable one."""
    docs = vote_files(spark, 7)
    i = F.col("file_id")
    text = F.when(i == 1, F.replace("content", F.lit('"VT1"'), F.lit('"VT0"'))).when(i == 3, F.replace("content", F.lit('"uid"'), F.lit('"id"'))) \
        .when(i == 4, F.lit('{"scrutin": {"uid": "VT4"}}')).when(i == 5, F.lit("{")).otherwise(F.col("content"))
    docs = docs.withColumn("content", text)
    rows = jobs._batch_ballots(flatten.checked_votes(docs.unionByName(docs.filter(i == 2)))).collect()
    assert sorted((r["uid_scrutin"], r["file_id"], r["acteurRef"] or "", r["n"]) for r in rows) == [
        ("VT0", 1, "PA1", 1), ("VT0", 1, "PA2", 1), ("VT2", 2, "PA1", 2), ("VT2", 2, "PA2", 2), ("VT4", 4, "", 1),
        ("VT6", 6, "PA1", 1), ("VT6", 6, "PA2", 1)]
