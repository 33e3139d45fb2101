"""Tables kept current by batches, streams and the whole refresh, against the latest version of every key."""

import datetime as dt
import glob
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import oracle
from hemicycle.operators import flatten
from hemicycle.plans import ingest, pairs, refresh, upserts
from hemicycle.sources import landing
from hemicycle.sources.storage import work_root, written
from hemicycle.sources.tables import merge_versions, read_current
from hemicycle.streaming import jobs

START = dt.datetime(2024, 1, 1)


def rows_of(frame):
    return Counter(map(tuple, frame.collect()))


def batch(spark, *rows):
    """Rows (key, value, day landed, file_id)."""
    return spark.createDataFrame([(k, v, START + dt.timedelta(days=d), f) for k, v, d, f in rows], "k string, v int, landed_at timestamp, file_id long")


def test_merges_keep_the_latest_version(spark, tmp_path):
    path = str(tmp_path / "table")

    def merge(*rows):
        merge_versions(path, batch(spark, *rows), "k", buckets=16)
        return rows_of(read_current(spark, path).select("k", "v"))

    assert merge() == Counter()
    first = [("a", 1, 1, 1), ("a", 2, 1, 1), ("b", 5, 1, 2), (None, 0, 1, 3)]
    assert merge(*first) == merge(*first) == {("a", 1): 1, ("a", 2): 1, ("b", 5): 1}
    files = {k: set(glob.glob(f"{path}/bucket=*/*")) for k in "x"}["x"]
    late = merge(("a", 9, 0, 9), ("b", 6, 2, 4))
    assert late == {("a", 1): 1, ("a", 2): 1, ("b", 6): 1}   # an older version of a comes late
    merge(("b", 7, 3, 5))
    kept = set(glob.glob(f"{path}/bucket=*/*"))
    b_bucket = spark.range(1).select(F.pmod(F.xxhash64(F.lit("b")), F.lit(16))).first()[0]
    assert all(f"bucket={b_bucket}/" in f for f in kept - files) or len(files & kept) == 0
    assert merge(("c", 1, 3, 6)) == {("a", 1): 1, ("a", 2): 1, ("b", 7): 1, ("c", 1): 1}


def test_only_touched_partitions_are_written(spark, tmp_path):
    path = str(tmp_path / "table")
    merge_versions(path, batch(spark, *[(f"k{n}", n, 1, n) for n in range(50)]), "k", buckets=16)
    before = set(glob.glob(f"{path}/bucket=*/*.parquet"))
    merge_versions(path, batch(spark, ("k3", 1000, 2, 99)), "k", buckets=16)
    after = set(glob.glob(f"{path}/bucket=*/*.parquet"))
    assert len(before) == len(after) > 5 and len(before - after) == 1
    assert read_current(spark, path).count() == 50


def test_a_merge_that_stopped_is_finished_by_the_next(spark, tmp_path):
    path = str(tmp_path / "table")
    merge_versions(path, batch(spark, ("a", 1, 1, 1), ("b", 2, 1, 2)), "k", buckets=1)
    whole = spark.read.parquet(path).collect()
    # As if the run had ended after the old partition went and before the new one came.
    spark.createDataFrame(whole, spark.read.parquet(path).schema).write.mode("overwrite").parquet(f"{path}-pending")
    spark.read.parquet(path).limit(0).write.mode("overwrite").parquet(path)
    merge_versions(path, batch(spark, ("b", 3, 2, 3)), "k", buckets=1)
    assert rows_of(read_current(spark, path).select("k", "v")) == {("a", 1): 1, ("b", 3): 1}


@pytest.mark.parametrize("batches", [1, 4])
def test_member_and_body_tables(spark, odd, tmp_path, batches):
    root = str(tmp_path)
    docs = spark.read.parquet(f"{odd}/member_files.parquet").filter("path like '%.json'")
    accepted = flatten.flatten_members(docs, ["file_id", "landed_at"]).rows.filter("uid is not null").collect()
    newest = {}
    for r in sorted(accepted, key=lambda r: (r["landed_at"], r["file_id"])):
        newest[r["uid"]] = r["file_id"]
    found = upserts.member_upsert(spark, odd, batches, f"{root}/m").collect()
    assert {r["uid"]: r["file_id"] for r in found} == newest and len(found) == len(newest)
    # A repeated run changes nothing.
    assert rows_of(upserts.member_upsert(spark, odd, 2, f"{root}/m")) == Counter(map(tuple, found))
    rejected = flatten.flatten_members(docs, ["file_id"]).quarantine.count()
    assert read_current(spark, f"{root}/m/quarantine").count() == rejected > 0
    assert rows_of(upserts.body_upsert(spark, odd, batches, f"{root}/b")) == rows_of(ingest.bodies(spark, odd))


def latest_votes(spark, folder):
    """Vote rows of the latest landed accepted document of every roll call, by a plain loop."""
    docs = spark.read.parquet(f"{folder}/vote_files.parquet").filter("path like '%.json'")
    newest = {}
    for r in flatten.accepted_vote_headers(docs, ["file_id", "landed_at"]).collect():
        if r["uid_scrutin"] is not None:
            newest[r["uid_scrutin"]] = max((r["landed_at"], r["file_id"]), newest.get(r["uid_scrutin"], (dt.datetime.min, 0)))
    files = {f for _, f in newest.values()}
    return [r for r in flatten.flatten_votes(docs, ["file_id"]).rows.collect() if r["file_id"] in files and r["uid_scrutin"] is not None]


def test_vote_table_and_streams_hold_the_latest_versions(spark, odd, tmp_path):
    expected = latest_votes(spark, odd)
    columns = ["file_id", *flatten.VOTE_COLUMNS]
    found = upserts.vote_upsert(spark, odd, 3, str(tmp_path))
    assert rows_of(found) == Counter(tuple(r[c] for c in columns) for r in expected)
    counts = Counter((r["uid_scrutin"], r["vote_position"]) for r in expected)
    for r in jobs.stream_scrutin_summary(spark, odd).collect():
        for name, position in zip(jobs.SUMMARY_FIELDS, ("pour", "contre", "abstention", "nonVotant")):
            assert r[name] == counts.pop((r["uid_scrutin"], position), 0)
    assert not counts
    pair_rows = {(r[0], r[1]): (r[2], r[3]) for r in jobs.stream_co_presence_counts(spark, odd).collect()}
    assert pair_rows == oracle.pair_counts((r["uid_scrutin"], r["acteurRef"], r["vote_position"]) for r in expected)


def vote(uid, *voters):
    blocks = {"pours": {"votant": [{"acteurRef": v} for v in voters]}}
    group = {"organeRef": "PO1", "vote": {"decompteNominatif": blocks}}
    return json.dumps({"scrutin": {"uid": uid, "ventilationVotes": {"organe": {"groupes": {"groupe": group}}}}})


def test_a_batch_of_votes_is_stored_once_before_it_is_merged(spark, tmp_path):
    """The batch also holds a vote without an id, a file landed twice and an unreadable file."""
    texts = [vote("V1", "A", "B"), vote(None, "C"), "{", vote("V2", "A")]
    docs = spark.createDataFrame([(n, f"raw/vote/{n}.json", START, text) for n, text in enumerate([*texts, texts[3]])],
                                 "file_id long, path string, landed_at timestamp, content string")
    docs = docs.withColumn("file_id", F.least("file_id", F.lit(3)))
    stored = set(glob.glob(f"{work_root(spark)}/scratch/*"))
    for _ in range(2):
        upserts.apply_vote_batch(str(tmp_path), docs)
    new = set(glob.glob(f"{work_root(spark)}/scratch/*")) - stored
    assert sum("vote_position" in spark.read.parquet(folder).columns for folder in new) == 2   # one for each batch
    table = read_current(spark, f"{tmp_path}/table").select("uid_scrutin", "acteurRef")
    assert rows_of(table) == {("V1", "A"): 1, ("V1", "B"): 1, ("V2", "A"): 2}
    assert [r["file_id"] for r in read_current(spark, f"{tmp_path}/quarantine").collect()] == [2]


def test_corrections_over_several_landings(spark, tmp_path):
    """Each landing is one stream batch: a correction, a late older version, and a version without voters."""
    landings = [[("V1", 5, "A", "B"), ("V2", 5, "A", "B")], [("V1", 7, "A", "C")], [("V1", 6, "B", "C")], [("V2", 8)], []]
    expected = [{("A", "B"): 2}, {("A", "B"): 1, ("A", "C"): 1}, {("A", "B"): 1, ("A", "C"): 1}, {("A", "C"): 1}, {("A", "C"): 1}]
    number = 0
    for landing, pairs_now in zip(landings, expected):
        rows = []
        for uid, day, *voters in landing:
            number += 1
            rows.append((number, f"raw/vote/{uid}.json", START + dt.timedelta(days=day), vote(uid, *voters)))
        if rows:
            spark.createDataFrame(rows, "file_id long, path string, landed_at timestamp, content string").coalesce(1) \
                .write.mode("append").parquet(str(tmp_path / "vote_files.parquet"))
        found = {(r[0], r[1]): r[3] for r in jobs.stream_co_presence_counts(spark, str(tmp_path)).collect()}
        assert found == pairs_now
        summary = {r["uid_scrutin"]: r["n_pour"] for r in jobs.stream_scrutin_summary(spark, str(tmp_path)).collect()}
        assert summary == ({"V1": 2, "V2": 2} if day < 8 else {"V1": 2})


def test_refresh_twice_and_after_a_bad_document(spark, odd, tmp_path):
    out = str(tmp_path / "out")
    first = {r["job"]: r["n_rows"] for r in refresh.roll_call_refresh(spark, odd, out).collect()}
    tables = {job: rows_of(spark.read.parquet(f"{out}/{job}")) for job in ("co_votes", "graph_nodes", "vote_flatten")}
    assert first["vote_flatten"] == ingest.votes(spark, odd).count() and len(first) == 16
    assert tables["co_votes"] == rows_of(pairs.co_votes(spark, odd))
    assert {r["job"]: r["n_rows"] for r in refresh.roll_call_refresh(spark, odd, out).collect()} == first
    bad = str(tmp_path / "bad")
    for name in ("vote_files", "member_files", "landing_archives"):
        os.makedirs(bad, exist_ok=True)
        os.symlink(f"{odd}/{name}.parquet", f"{bad}/{name}.parquet")
    spark.createDataFrame([(1, "raw/organe/PO1.json", START, "{")], "file_id long, path string, landed_at timestamp, content string") \
        .write.parquet(f"{bad}/body_files.parquet")
    with pytest.raises(Exception, match="unreadable body document"):
        refresh.roll_call_refresh(spark, bad, out)
    assert {job: rows_of(spark.read.parquet(f"{out}/{job}")) for job in tables} == tables


def test_refresh_reads_each_kind_of_document_once(spark, small, tmp_path, monkeypatch):
    reads, current = [], landing.current_documents
    monkeypatch.setattr(landing, "current_documents", lambda docs, **options: reads.append(docs) or current(docs, **options))
    refresh.roll_call_refresh(spark, small, str(tmp_path))
    assert len(reads) == 3   # members, bodies and votes


@pytest.mark.parametrize("name, flattened", [("member", flatten.flatten_members), ("vote", flatten.flatten_votes)])
def test_stored_rows_and_quarantine_equal_those_of_two_parses(spark, odd, name, flattened):
    """Odd documents, some of them landed twice and some without a landing time."""
    docs = spark.read.parquet(f"{odd}/{name}_files.parquet").filter("path like '%.json'")
    docs = docs.unionByName(docs.filter("file_id % 5 = 0").withColumn("landed_at", F.lit(None).cast("timestamp")))
    plain, stored = (flattened(docs, ["file_id", "path", "landed_at"], **options) for options in ({}, {"store": lambda rows: written(rows, "rows")}))
    assert stored.rows.columns == plain.rows.columns and rows_of(stored.rows) == rows_of(plain.rows)
    assert rows_of(stored.quarantine) == rows_of(plain.quarantine) != Counter()
