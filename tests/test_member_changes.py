"""The stream of member changes compares documents in landing order, over batches, without Python."""

import datetime as dt
import json

from hemicycle.streaming import jobs
from test_parsing_work import plan


def landed(spark, *documents):
    """Member files (file_id, day, uid, name), made up for the test."""
    return spark.createDataFrame([(f, f"raw/depute/{u}.json", dt.datetime(2024, 1, d), json.dumps(
        {"acteur": {"uid": {"#text": u}, "etatCivil": {"ident": {"nom": n}}}})) for f, d, u, n in documents],
        "file_id long, path string, landed_at timestamp, content string")


def test_changes_go_on_from_earlier_batches(spark, tmp_path):
    def run(*documents):
        landed(spark, *documents).coalesce(1).write.mode("append").parquet(f"{tmp_path}/member_files.parquet")
        return {(r["file_id"], r["change"], r["nom"]) for r in jobs.stream_member_changes(spark, str(tmp_path)).collect()}

    first = run((3, 3, "A", "x"), (1, 1, "A", "x"), (2, 2, "A", None), (4, 4, "B", "b"), (5, 5, "B", "b"))
    assert first == {(1, "insert", "x"), (2, "update", None), (3, "update", "x"), (4, "insert", "b")}
    second = run((6, 6, "A", "x"), (7, 7, "B", "c"), (8, 8, "C", None))
    assert second - first == {(7, "update", "c"), (8, "insert", None)} and first < second
    assert run((9, 9, "A", "y"), (10, 10, "B", "c")) - second == {(9, "update", "y")}


def test_changes_are_found_without_python(spark):
    rows = spark.createDataFrame([], "file_id long, uid string, landed_at timestamp, prenom string, nom string, profession string, "
                                     "id_gp string, id_par_pol string")
    assert "Pandas" not in plan(jobs.member_changes(rows, None))
