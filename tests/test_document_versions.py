"""Versions of documents across files and archives, and their fields, against plain Python."""

import datetime as dt
import json
from collections import Counter

from pyspark.sql import functions as F

import oracle
from conftest import data_dir
from hemicycle.operators.fields import field_inventory
from hemicycle.operators.versions import content_digest
from hemicycle.plans import archives, ingest
from hemicycle.sources.storage import folder_key, output_path

TABLES = {"acteur": "member_files", "organe": "body_files", "vote": "vote_files"}


def all_versions(spark, folder):
    """{(folder, base name): [(landed_at, source, id, content), ...]}, oldest first."""
    times = {r[0]: r[1] for r in spark.read.parquet(f"{folder}/landing_archives.parquet").select("archive_id", "landed_at").collect()}
    found = {}
    for r in archives.extracted(spark, folder).collect():
        found.setdefault((r["folder"], r["base_name"]), []).append((times[r["archive_id"]], "archive", r["archive_id"], r["content"]))
    for name, table in TABLES.items():
        for r in spark.read.parquet(f"{folder}/{table}.parquet").filter("path like '%.json'").collect():
            found.setdefault((name, r["path"].rsplit("/", 1)[-1]), []).append((r["landed_at"], "file", r["file_id"], r["content"]))
    return {key: sorted(rows, key=lambda r: r[:3]) for key, rows in found.items()}


def value(text):
    try:
        return json.loads(text.removeprefix("\ufeff"))
    except ValueError:
        return ("text", text)


def test_votes_of_all_sources(spark):
    folder = data_dir("sf0.001")
    expected, rejected = Counter(), 0
    for (name, _), rows in all_versions(spark, folder).items():
        if name == "vote":
            _, source, number, content = rows[-1]
            reason, scrutin = oracle.vote_reason(content)
            rejected += reason is not None
            expected[source, number] += 0 if reason else len(oracle.vote_rows(scrutin))
    found = archives.all_source_votes(spark, folder)
    assert Counter((r["source"], r["source_id"]) for r in found.collect()) == +expected
    assert {r[0] for r in found.select("source").distinct().collect()} == {"file", "archive"}
    quarantine = spark.read.parquet(output_path(spark, "tables", folder_key(folder), "all_source_votes_quarantine"))
    assert quarantine.count() == rejected and quarantine.filter("reason is null").isEmpty()


def test_changes_against_the_version_before(spark):
    folder = data_dir("sf0.001")
    expected = {}
    for (name, base), rows in all_versions(spark, folder).items():
        for before, (_, source, number, content) in zip([None, *rows], rows):
            status = "new" if before is None else "unchanged" if value(before[3]) == value(content) else "changed"
            if source == "archive":
                expected[number, name, base] = (status, *(before[1:3] if before else (None, None)))
    found = archives.archive_document_changes(spark, folder).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected and len(found) == len(expected)
    kept = spark.read.parquet(output_path(spark, "tables", folder_key(folder), "archive_document_changes"))
    assert kept.count() == sum(status != "unchanged" for status, *_ in expected.values())


def test_digest_of_equal_values(spark):
    texts = ['{"a": [1, 2], "b": null}', '\ufeff{"b":null,\n"a":[1,2]}', '{"a":[2,1],"b":null}', '{"a":[1,2]}', 'not JSON', 'not  JSON', '"1"', '1']
    digests = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "content string").coalesce(1).select(content_digest(F.col("content"))).collect()]
    assert digests[0] == digests[1] and len(set(digests)) == len(texts) - 1


def test_fields_of_made_up_documents(spark):
    first, second, third = (dt.datetime(2024, 1, n) for n in (1, 2, 3))
    rows = [("vote", second, '{"a": {"b": 1, "c": [null, {"d": "x"}]}, "e.f": true}'), ("vote", first, '\ufeff{"a": null, "a": {"b": "1"}}'),
            ("vote", third, '{"a": {"c": []}}'), ("member", third, '[{"a": 1e400}, {"a": 2}]'), ("member", first, '{"a": NaN}'),
            ("member", first, '{"a": 1} x'), ("member", first, None), ("body", first, '3'), ("body", first, "")]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in field_inventory(spark.createDataFrame(rows, "source string, landed_at timestamp, content string")).collect()}
    assert found == {
        ("vote", "a"): (3, 1, ["null", "object"], first, third), ("vote", "a.b"): (2, 0, ["number", "string"], first, second),
        ("vote", "a.c"): (2, 1, ["array", "null", "object"], second, third), ("vote", "a.c.d"): (1, 0, ["string"], second, second),
        ("vote", "e.f"): (1, 0, ["boolean"], second, second), ("member", "a"): (1, 0, ["number"], third, third)}


def test_fields_of_landed_documents(spark, odd):
    found = {(r["source"], r["field"]): r for r in ingest.json_field_inventory(spark, odd).collect()}
    assert {s for s, _ in found} == {"member", "body", "vote"} and ("vote", "scrutin.uid") in found
    assert all(0 <= r["n_null"] <= r["n_documents"] and ("null" in r["types"]) == (r["n_null"] > 0) for r in found.values())
