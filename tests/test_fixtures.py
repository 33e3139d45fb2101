"""Hand-written documents covering the one-or-many, null and white-space cases."""

import datetime as dt
import json

import pytest

from hemicycle.operators import flatten

T0 = dt.datetime(2024, 1, 1)


def landed(spark, docs):
    rows = [(i + 1, p, T0 + dt.timedelta(days=i), c if isinstance(c, str) else json.dumps(c))
            for i, (p, c) in enumerate(docs)]
    return spark.createDataFrame(rows, "file_id bigint, path string, landed_at timestamp, content string")


def member_doc(mandats=None, **extra):
    a = {"uid": {"#text": "PA1"}, "etatCivil": {"ident": {"prenom": " Ana ", "nom": "Dupont"}},
         "profession": {"libelleCourant": "Juge", "socProcINSEE": {"catSocPro": "Cadres"}}}
    if mandats is not None:
        a["mandats"] = mandats
    a.update(extra)
    return {"acteur": a}


def test_member_mandate_shapes(spark):
    gp = {"typeOrgane": "GP", "organes": {"organeRef": "PO1"}}
    gp2 = {"typeOrgane": "GP", "organes": {"organeRef": ["PO2", "XX9", "PO3", "AB"]}}
    party = {"typeOrgane": "PARPOL", "organes": {"organeRef": "PO7"}}
    docs = [
        ("a/one.json", member_doc({"mandat": gp})),
        ("a/many.json", member_doc({"mandat": [gp, gp2, party]})),
        ("a/none.json", member_doc()),
        ("a/noprof.json", {"acteur": {"uid": {"#text": "PA2"}}}),
        ("a/nullprof.json", member_doc(profession=None)),
        ("a/trunc.json", '{"acteur": {"uid": '),
        ("a/uri.json", member_doc(uri_hatvp={"@xsi:nil": "true"})),
        ("a/nullorganes.json", member_doc({"mandat": [{"typeOrgane": "GP", "organes": None}]})),
        ("a/noroot.json", {"other": 1}),
    ]
    fl = flatten.flatten_members(landed(spark, docs), ["path"])
    got = {r["path"]: r for r in fl.rows.collect()}
    assert got["a/one.json"]["nb_mandats"] == 1 and got["a/one.json"]["id_gp"] == "PO1"
    many = got["a/many.json"]
    assert (many["nb_mandats"], many["id_gp"], many["id_par_pol"]) == (3, "PO3", "PO7")
    assert got["a/none.json"]["nb_mandats"] == 0 and got["a/none.json"]["id_gp"] is None
    assert got["a/noprof.json"]["profession"] is None and got["a/noprof.json"]["uid"] == "PA2"
    assert got["a/uri.json"]["uri_hatvp"] == '{"@xsi:nil":"true"}'
    assert got["a/one.json"]["prenom"] == " Ana "
    reasons = {r["path"]: r["reason"] for r in fl.quarantine.collect()}
    assert reasons == {"a/nullprof.json": "explicit_null", "a/trunc.json": "unparsable",
                       "a/nullorganes.json": "explicit_null", "a/noroot.json": "no_root"}


def vote_doc(groupe, titre="  Titre, \"cité\"\n suite  \t"):
    return {"scrutin": {"uid": "VT1", "dateScrutin": "2024-02-03", "titre": titre,
                        "ventilationVotes": {"organe": {"groupes": {"groupe": groupe}}}}}


def voter(a, deleg="false", place="12"):
    v = {"acteurRef": a, "mandatRef": "PM" + a, "parDelegation": deleg}
    if place is not None:
        v["numPlace"] = place
    return v


def test_vote_blocks_and_titles(spark):
    g1 = {"organeRef": "PO1", "vote": {"decompteNominatif": {
        "pours": {"votant": voter("PA1")}, "contres": {"votant": [voter("PA2", "true"), voter("PA3", place=None)]},
        "abstentions": None, "nonVotants": {"votant": None}}}}
    g2 = {"organeRef": "PO2", "vote": {"decompteNominatif": {"pours": {}, "abstentions": {"votant": []},
                                                              "nonVotants": {"votant": [voter("PA4"), voter("PA4")]}}}}
    docs = [
        ("v/a.json", "﻿" + json.dumps(vote_doc([g1, g2]))),
        ("v/one.json", vote_doc(g1)),
        ("v/bad.json", vote_doc([g1, {"organeRef": "PO3", "vote": None}])),
        ("v/empty.json", vote_doc([])),
        ("v/junk.json", '{"scrutin": {}} trailing'),
        ("v/blank.json", ""),
    ]
    fl = flatten.flatten_votes(landed(spark, docs), ["path"])
    rows = fl.rows.collect()
    a = [r for r in rows if r["path"] == "v/a.json"]
    assert sorted((r["acteurRef"], r["vote_position"]) for r in a) == [
        ("PA1", "pour"), ("PA2", "contre"), ("PA3", "contre"), ("PA4", "nonVotant"), ("PA4", "nonVotant")]
    assert {r["titre"] for r in a} == {'Titre, "cité"\n suite'}
    assert {r["dateScrutin"] for r in a} == {dt.date(2024, 2, 3)}
    pa2 = [r for r in a if r["acteurRef"] == "PA2"][0]
    assert pa2["parDelegation"] is True and pa2["numPlace"] == 12
    assert [r for r in a if r["acteurRef"] == "PA3"][0]["numPlace"] is None
    assert len([r for r in rows if r["path"] == "v/one.json"]) == 3
    assert not [r for r in rows if r["path"] == "v/empty.json"]
    reasons = {r["path"]: r["reason"] for r in fl.quarantine.collect()}
    assert reasons == {"v/bad.json": "explicit_null", "v/junk.json": "unparsable", "v/blank.json": "unparsable"}


def test_body_policy_fails_on_null_region(spark):
    good = {"organe": {"uid": "PO1", "codeType": "GP", "libelle": "G", "legislature": "17",
                       "lieu": {"region": {"libelle": "R"}}}}
    other = {"organe": {"uid": "PO2", "codeType": "DELEG", "libelle": "D"}}
    rows = flatten.flatten_bodies(landed(spark, [("o/1.json", good), ("o/2.json", other)]), ["path"]).collect()
    assert [(r["uid"], r["legislature"], r["region"], r["departement"]) for r in rows] == [("PO1", 17, "R", None)]
    bad = {"organe": {"uid": "PO3", "codeType": "GP", "lieu": {"region": None}}}
    with pytest.raises(Exception):
        flatten.flatten_bodies(landed(spark, [("o/1.json", good), ("o/3.json", bad)]), ["path"]).collect()
