"""Enrichment, exports and audits on hand-written rows and over the odd tables."""

import datetime as dt
import json
import os

from hemicycle.operators import audit
from hemicycle.plans import graph, pairs

START = dt.datetime(2024, 1, 1)


def landed(spark, *documents):
    """Landed rows (path, document), one a day."""
    rows = [(n, path, START + dt.timedelta(days=n), doc if isinstance(doc, str) else json.dumps(doc)) for n, (path, doc) in enumerate(documents)]
    return spark.createDataFrame(rows, "file_id long, path string, landed_at timestamp, content string")


def test_exported_pairs_come_back_in_rank_order(spark, odd):
    ranked = [tuple(r)[1:] for r in pairs.ranked_pairs(spark, odd).orderBy("rank").collect()]
    back = [tuple(r)[1:] for r in graph.interparty_csv_export(spark, odd).orderBy("line").collect()]
    assert back == ranked and 0 < len(back) <= 200


def body(uid, label, short="x", kind="GP"):
    return {"organe": {"uid": uid, "codeType": kind, "libelle": label, "libelleAbrev": short}}


def test_every_rename_is_listed(spark):
    docs = landed(spark, ("o/1.json", body("PO1", "a")), ("o/2.json", body("PO1", "a")), ("o/3.json", body("PO1", "b")), ("o/4.json", "{"),
                  ("o/5.json", body("PO1", "b", None)), ("o/6.json", body("PO2", "c")), ("o/7.json", body("PO3", "d", kind="DELEG")))
    found = [(r["file_id"], r["old_libelle"], r["new_libelle"], r["old_libelleAbrev"], r["new_libelleAbrev"])
             for r in audit.body_rename_history(docs).orderBy("file_id").collect()]
    assert found == [(2, "a", "b", "x", "x"), (4, "b", "b", "x", None)]


def test_corrections_count_members_whose_position_changed(spark):
    def vote(uid, pours, contres=()):
        blocks = {name: {"votant": [{"acteurRef": a} for a in who]} for name, who in (("pours", pours), ("contres", contres))}
        return {"scrutin": {"uid": uid, "ventilationVotes": {"organe": {"groupes": {"groupe": {"vote": {"decompteNominatif": blocks}}}}}}}

    docs = landed(spark, ("v/1.json", vote("V1", "AB")), ("v/1.json", vote("V1", "A", "BC")), ("v/2.json", vote("V2", "A")),
                  ("v/2.json", vote("V2", "A")), ("v/3.json", vote("V3", "A")))
    found = {r["uid_scrutin"]: (r["n_versions"], r["identical"], r["n_changed_members"]) for r in audit.corrected_scrutins(docs).collect()}
    assert found == {"V1": (2, False, 2), "V2": (2, True, 0)}
