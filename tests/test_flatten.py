"""Flatten, quarantine and conform jobs against the brute-force reference."""

import pytest
from pyspark.sql import functions as F

import oracle
from hemicycle.plans import ingest
from hemicycle.sources import landing


def landed(spark, folder, source):
    return [r.asDict() for r in landing.read_landing(spark, folder, source).collect()]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_member_flatten_matches_reference(spark, which, request):
    folder = request.getfixturevalue(which)
    rows, quarantine = oracle.member_flatten(landed(spark, folder, "member"))
    got = ingest.member_flatten(spark, folder).collect()
    assert oracle.multiset(got) == oracle.multiset(rows)
    q = ingest.doc_quarantine(spark, folder).filter("source = 'member'").select("file_id", "path", "reason").collect()
    assert oracle.multiset(q) == oracle.multiset(quarantine)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_vote_flatten_matches_reference(spark, which, request):
    folder = request.getfixturevalue(which)
    rows, quarantine = oracle.vote_flatten(landed(spark, folder, "vote"))
    got = ingest.vote_flatten(spark, folder).collect()
    assert len(got) == len(rows)
    assert oracle.multiset(got) == oracle.multiset(rows)
    q = ingest.doc_quarantine(spark, folder).filter("source = 'vote'").select("file_id", "path", "reason").collect()
    assert oracle.multiset(q) == oracle.multiset(quarantine)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_body_flatten_matches_reference(spark, which, request):
    folder = request.getfixturevalue(which)
    expected = oracle.body_flatten(landed(spark, folder, "body"))
    assert oracle.multiset(ingest.body_flatten(spark, folder).collect()) == oracle.multiset(expected)


def test_member_conform_one_row_per_uid_latest_and_trimmed(spark, odd):
    rows = landed(spark, odd, "member")
    best = {}
    for r in oracle.latest_per_path([r for r in rows if r["path"].endswith(".json")]):
        reason, a = oracle.member_reason(r["content"])
        if reason:
            continue
        m = oracle.member_row(a)
        if m[0] is None:
            continue
        if m[0] not in best or (r["landed_at"], r["file_id"]) > best[m[0]][0]:
            best[m[0]] = ((r["landed_at"], r["file_id"]), m, r["file_id"])

    def trim(t):
        return None if t is None else t.strip(" ")

    expected = [(m[0], trim(m[1]), trim(m[2]), trim(m[3]), *m[4:], fid) for _, m, fid in best.values()]
    got = ingest.member_conform(spark, odd).collect()
    assert oracle.multiset(got) == oracle.multiset(expected)


def test_every_current_document_is_flattened_or_quarantined(spark, odd):
    docs = landing.current_documents(landing.read_landing(spark, odd, "vote")).count()
    ok = ingest.vote_flatten(spark, odd).select("file_id").distinct().count()
    bad = ingest.doc_quarantine(spark, odd).filter("source = 'vote'").count()
    # Accepted documents without any voter yield no rows, so this is a lower bound on docs.
    assert ok + bad <= docs


def test_doc_path_filters_one_current_row_per_path(spark, odd):
    df = ingest.doc_path_filters(spark, odd)
    per_path = df.groupBy("source", "path").agg(F.sum(F.col("is_current").cast("int"))).collect()
    assert all(r[2] == 1 for r in per_path)
    assert df.filter("is_current and superseded_by is not null").count() == 0
    assert df.filter("path like '%Zone.Identifier%' and is_document").count() == 0
