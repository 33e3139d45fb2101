"""Pair counts against brute force, the hand-sized vote table, and block splitting of hot roll calls."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import oracle
from hemicycle.operators import pairs as P
from hemicycle.plans import ingest, pairs

VOTE_SCHEMA = ("uid_scrutin string, dateScrutin date, titre string, organeRef_groupe string, acteurRef string, "
               "mandatRef string, vote_position string, parDelegation boolean, numPlace int")


def votes_df(spark, rows):
    d = dt.date(2024, 1, 1)
    return spark.createDataFrame([(s, d, "t", "PO9", a, None, p, False, 1) for s, a, p in rows], VOTE_SCHEMA)


# Hand-sized table: PA10 (party X), PA2 (party Y), PA3 (no party); text order puts PA10 before PA2.
HAND = [("S1", "PA10", "pour"), ("S1", "PA2", "pour"), ("S1", "PA3", "contre"),
        ("S2", "PA10", "abstention"), ("S2", "PA2", "abstention"), ("S2", "PA3", "nonVotant"),
        ("S3", "PA10", "nonVotant"), ("S3", "PA2", "nonVotant"),
        ("S4", "PA10", "pour"), ("S4", "PA2", "contre"), ("S4", "PA3", "pour")]


def test_hand_table(spark):
    v = votes_df(spark, HAND)
    got = {(r["acteur1"], r["acteur2"]): (r["nb_votes_semblables"], r["nb_votes_tot"])
           for r in P.pair_counts(v, include_zero=False).collect()}
    assert got == {("PA10", "PA2"): (2, 4), ("PA10", "PA3"): (1, 3)}
    members = spark.createDataFrame([("PA10", "N10", "P10", "POX"), ("PA2", "N2", "P2", "POY"),
                                     ("PA3", "N3", "P3", None)], "uid string, nom string, prenom string, id_par_pol string")
    bodies = spark.createDataFrame([("POX", "PARPOL", "Parti X", "X"), ("POY", "PARPOL", "Parti Y", "Y")],
                                   "uid string, codeType string, libelle string, libelleAbrev string")
    co = P.co_votes(v, members, bodies)
    top = P.top_interparty(co).collect()
    assert [(r["rank"], r["acteur1"], r["acteur2"], r["ratio_votes_semblables"]) for r in top] == [
        (1, "PA10", "PA2", 0.5)]
    assert top[0]["parti2_libelleAbrev"] == "Y"


def test_duplicates_multiply(spark):
    v = votes_df(spark, [("S1", "A", "pour"), ("S1", "A", "pour"), ("S1", "B", "pour"), ("S1", "B", "contre"),
                         ("S1", None, "pour")])
    got = P.pair_counts(v).collect()
    assert [(r["acteur1"], r["acteur2"], r["nb_votes_semblables"], r["nb_votes_tot"]) for r in got] == [
        ("A", "B", 2, 4)]


@pytest.mark.parametrize("block_rows", [1, 3, 2048])
def test_block_split_gives_same_counts(spark, small, block_rows):
    votes = ingest.votes(spark, small)
    rows = votes.select("uid_scrutin", "acteurRef", "vote_position").collect()
    expected = oracle.pair_counts(rows)
    got = P.pair_counts(votes, block_rows=block_rows).collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in got} == expected


def test_co_presence_and_agreement(spark, odd):
    rows = ingest.votes(spark, odd).select("uid_scrutin", "acteurRef", "vote_position").collect()
    expected = oracle.pair_counts(rows)
    pres = {(r[0], r[1]): r[2] for r in pairs.co_presence(spark, odd).collect()}
    assert pres == {k: v[1] for k, v in expected.items()}
    agr = {(r[0], r[1]): r[2] for r in pairs.co_agreement(spark, odd).collect()}
    assert agr == {k: v[0] for k, v in expected.items() if v[0] > 0}


def test_co_votes_properties(spark, odd):
    co = pairs.co_votes(spark, odd)
    assert co.filter("acteur1 >= acteur2 or ratio_votes_semblables <= 0 or ratio_votes_semblables > 1").count() == 0
    zero = pairs.co_votes_with_zero(spark, odd)
    assert zero.filter("nb_votes_semblables >= 1").exceptAll(co).count() == 0
    assert co.count() == zero.filter("nb_votes_semblables >= 1").count()


def test_by_year_sums_to_totals(spark, small):
    y = pairs.co_votes_by_year(spark, small).groupBy("acteur1", "acteur2").agg(
        F.sum("nb_votes_semblables").alias("s"), F.sum("nb_votes_tot").alias("t"))
    rows = ingest.votes(spark, small).filter("dateScrutin is not null").select(
        "uid_scrutin", "acteurRef", "vote_position").collect()
    expected = {k: v for k, v in oracle.pair_counts(rows).items()}
    got = {(r[0], r[1]): (r[2], r[3]) for r in y.collect()}
    # Pairs appear by year only where they agreed in that year; totals never exceed the overall ones.
    for k, (s, t) in got.items():
        assert s <= expected[k][0] and t <= expected[k][1]


def test_neighbours_ranked(spark, odd):
    nb = pairs.member_similarity_neighbours(spark, odd).collect()
    by = {}
    for r in nb:
        by.setdefault(r["acteur"], []).append(r)
    for rows in by.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 10
        keys = [(-r["ratio_votes_semblables"], -r["nb_votes_tot"], r["neighbour"]) for r in rows]
        assert keys == sorted(keys)
