"""Mandates on the day of a vote, absences, deltas and heavy pairs against plain loops over made-up rows."""

import datetime as dt
import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import oracle
from conftest import data_dir
from hemicycle.operators import absences, deltas, mandates, pairs, sketches
from hemicycle.plans import analytics, ingest

PICK = random.Random(2)


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def test_mandates_at_end_days_and_overlaps(spark):
    def mandate(kind, ref, start=None, end=None):
        dates = {k: str(v) for k, v in (("dateDebut", start), ("dateFin", end)) if v}
        return {"typeOrgane": kind, "organes": {"organeRef": ref}, **dates}

    mandats = [mandate("GP", "PO1", day(10), day(20)), mandate("GP", ["PO2", "XX"], day(20), day(30)), mandate("GP", "XX", day(25)),
               mandate("GP", "PO3", day(20), day(22)), mandate("PARPOL", "PO7", None, day(15)), mandate("PARPOL", "PO8")]
    docs = spark.createDataFrame([(json.dumps({"acteur": {"uid": {"#text": "PA1"}, "mandats": {"mandat": mandats}}}),),
                                  (json.dumps({"acteur": {"uid": {"#text": "PA2"}}}),)], "content string")
    votes = spark.createDataFrame([("PA1", day(n)) for n in (9, 10, 19, 20, 22, 23, 30, 31)] + [("PA1", None), ("PA2", day(9)), (None, day(9)),
                                                                                                ("PA1", day(10))], "acteurRef string, dateScrutin date")
    found = Counter(map(tuple, mandates.votes_as_of(votes, docs).collect()))
    # On day 20 three groups are in force: the latest start counts, then the earliest end.
    groups = {9: None, 10: "PO1", 19: "PO1", 20: "PO3", 22: "PO3", 23: "PO2", 30: "PO2", 31: None}
    expected = Counter(("PA1", day(n), g, "PO7" if n <= 15 else "PO8") for n, g in groups.items())
    expected[("PA1", day(10), "PO1", "PO7")] += 1
    expected.update([("PA1", None, None, None), ("PA2", day(9), None, None), (None, day(9), None, None)])
    assert found == expected


def test_every_vote_stays_once_with_its_mandates(spark, odd):
    votes = ingest.votes(spark, odd)
    columns = ["uid_scrutin", "dateScrutin", "organeRef_groupe", "acteurRef", "vote_position"]
    found = ingest.votes_mandate_as_of(spark, odd)
    assert Counter(map(tuple, found.select(columns).collect())) == Counter(map(tuple, votes.select(columns).collect()))
    assert found.filter("id_gp_at_vote is not null").count() > 0


def test_deletes_and_inserts_lead_from_before_to_after(spark):
    schema = "a string, b int"
    before = [PICK.choice([("x", 1), ("y", None), (None, None), ("z", 2)]) for _ in range(40)]
    after = [PICK.choice([("x", 1), (None, None), ("z", 2), ("w", 3)]) for _ in range(40)]
    delta = deltas.multiset_delta(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema)).collect()
    deleted, inserted = (Counter((r["a"], r["b"]) for r in delta if r["op"] == op) for op in ("delete", "insert"))
    assert Counter(before) - deleted + inserted == Counter(after)
    assert not deleted - Counter(before) and not deleted & inserted


@pytest.mark.parametrize("since", [dt.datetime(2025, 1, 1), dt.datetime(2000, 1, 1)])
def test_votes_delta_over_landed_files(spark, odd, since, tmp_path):
    landed = spark.read.parquet(f"{odd}/vote_files.parquet")
    landed.filter(F.col("landed_at") < F.lit(f"{since} UTC").cast("timestamp")).write.parquet(str(tmp_path / "vote_files.parquet"))
    before, after = (Counter(map(tuple, ingest.votes(spark, f).collect())) for f in (str(tmp_path), odd))
    delta = ingest.votes_delta_export(spark, odd, since).collect()
    deleted, inserted = (Counter(tuple(r)[1:] for r in delta if r["op"] == op) for op in ("delete", "insert"))
    assert before - deleted + inserted == after and not deleted & inserted and not deleted - before


def longest_absence(calls, own):
    """(length, first date, last date) of the first longest run of ``calls`` (uid, date) without ``own`` uids."""
    best, run = (0, None, None), []
    for uid, date in calls:
        run = [] if uid in own else [*run, date]
        if len(run) > best[0]:
            best = (len(run), run[0], run[-1])
    return best


def test_absences_equal_a_loop(spark):
    landed = dt.datetime(2024, 5, 1)
    calls = [(f"V{n:02}", PICK.choice("AB"), day(PICK.randint(0, 9)), PICK.choice(["9", "10", "x", None])) for n in range(40)]
    rows = [(n, landed, c, number, uid, date, f"PA{m}") for n, (uid, c, date, number) in enumerate(calls)
            for m in range(12) if PICK.random() < m / 12 or m == 11 and n % 3 == 0]
    rows += [(99, landed, None, "1", "V98", day(1), "PA1"), (98, landed, "A", "1", "V97", None, "PA1"), (1, landed, "A", None, "V97", day(3), None)]
    frame = spark.createDataFrame(rows, "file_id long, landed_at timestamp, chamber string, numero string, uid_scrutin string, "
                                        "dateScrutin date, acteurRef string")
    present = {r[4] for r in rows}
    expected = {}
    for chamber in "AB":
        own = sorted((c for c in calls if c[1] == chamber and c[0] in present),
                     key=lambda c: (c[2], float(c[3]) if c[3] in ("9", "10") else 1e9, c[0]))
        for member in {r[6] for r in rows if r[2] == chamber and r[4] in {c[0] for c in own}} - {None}:
            seen = {r[4] for r in rows if r[6] == member}
            expected[member, chamber] = (len(own), *longest_absence([(c[0], c[2]) for c in own], seen))
    found = {(r[0], r[1]): tuple(r)[2:] for r in absences.absence_streaks(frame).collect()}
    assert found == expected


def test_absences_over_landed_files(spark, odd):
    rows = analytics.member_absence_streaks(spark, odd).collect()
    assert len({(r["acteurRef"], r["chamber"]) for r in rows}) == len(rows) > 0
    assert all(0 <= r["longest_absence"] < r["n_scrutins"] and (r["from_date"] is None) == (r["longest_absence"] == 0) for r in rows)


@pytest.mark.parametrize("scale, share, counters", [("sf0.001", 0.001, 4000), ("odd", 0.001, 4000), ("odd", 0.0003, 6000)])
def test_heavy_pairs_keep_their_error_bounds(spark, scale, share, counters):
    votes = ingest.votes(spark, data_dir(scale))
    exact = {k: v[0] for k, v in oracle.pair_counts(votes.select("uid_scrutin", "acteurRef", "vote_position").collect()).items()}
    check_bounds(sketches.heavy_agreement_pairs(votes, share, counters), exact, share, counters)


def test_heavy_pairs_in_little_memory(spark, monkeypatch):
    """More pairs than counters, over many blocks; a few members always vote alike."""
    monkeypatch.setattr(pairs, "SCRUTINS", 8)
    rows = [(f"V{n}", day(1), None, None, f"PA{m}", None, "pour" if m < 4 else PICK.choice(["pour", "contre", "abstention"]), False, 1)
            for n in range(100) for m in range(30) if m < 4 or PICK.random() < 0.3]
    votes = spark.createDataFrame(rows, "uid_scrutin string, dateScrutin date, titre string, organeRef_groupe string, acteurRef string, "
                                        "mandatRef string, vote_position string, parDelegation boolean, numPlace int")
    exact = {k: v[0] for k, v in oracle.pair_counts(votes.select("uid_scrutin", "acteurRef", "vote_position").collect()).items()}
    found = check_bounds(sketches.heavy_agreement_pairs(votes, 0.02, 100), exact, 0.02, 100)
    assert len(exact) > 400 and len(found) >= 6


def check_bounds(frame, exact, share, counters):
    total = sum(exact.values())
    found = {(r[0], r[1]): r[2] for r in frame.collect()}
    assert {k for k, c in exact.items() if c >= share * total} <= set(found)
    assert all(exact[k] >= (share - 1 / counters) * total and exact[k] <= n <= exact[k] + total / counters for k, n in found.items())
    return found
