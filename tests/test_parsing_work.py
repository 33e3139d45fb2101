"""Documents are parsed once, on all cores, and not again for every voter."""

import datetime as dt
import json

from hemicycle.operators import flatten
from hemicycle.functions.json import as_struct_list, parse_document
from pyspark.sql import functions as F


def vote_files(spark, n=40):
    """Made-up vote documents of two voters each."""
    votants = [{"acteurRef": "PA1", "numPlace": "7"}, {"acteurRef": "PA2", "parDelegation": "true"}]
    groupe = {"organeRef": "PO1", "vote": {"decompteNominatif": {"pours": {"votant": votants}}}}
    rows = [(i, f"v/{i}.json", dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), json.dumps({"scrutin": {
        "uid": f"VT{i}", "dateScrutin": "2024-01-01", "titre": f" titre {i} ",
        "ventilationVotes": {"organe": {"groupes": {"groupe": groupe}}}}})) for i in range(n)]
    return spark.createDataFrame(rows, "file_id bigint, path string, landed_at timestamp, content string")


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_columns_of_a_vote_document_are_computed_before_its_voters_are_laid_out(spark):
    rows = flatten.flatten_votes(vote_files(spark), []).rows
    above, found, below = plan(rows).partition("Generate inline")
    assert found and "regexp_replace" not in above and "regexp_replace" in below
    assert rows.count() == 80


def test_lists_of_voters_keep_their_odd_elements(spark):
    texts = ['{"v": [{"a": "1", "b": 2}, null, "x", {"a": {"c": 1}}]}', '{"v": {"a": "1"}}', '{"v": "x"}', '{"v": null}', '{}',
             '{"v": [{"a": "1"}, {"b": true}]}', '{"v": []}']
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, t string").withColumn("doc", parse_document(F.col("t")))
    got = [[tuple(v) for v in r[0]] for r in docs.orderBy("i").select(as_struct_list(F.col("doc"), "$.v", ["a", "b"])).collect()]
    assert got == [[("1", "2"), (None, None), ('{"c":1}', None)], [("1", None)], [(None, None)], [], [],
                   [("1", None), (None, "true")], []]
