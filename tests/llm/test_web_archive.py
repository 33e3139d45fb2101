"""Revisit resolution on made-up records, against a plain search."""

import random
from datetime import datetime, timedelta

import pytest

from hemicycle.llm import web_archive
from hemicycle.llm.web_archive import canonical_url, read_records, resolve_revisits

SCHEMA = "record_id string, url string, captured_at timestamp, status int, headers array<struct<name: string, value: string>>, body string"


def test_records_are_read_and_resolved(spark):
    def record(kind, n, url, day, http):
        return (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {n}\r\nWARC-Target-URI: {url}\r\n"
                f"WARC-Date: 2024-01-{day:02}T00:00:00Z\r\n\r\n{http}",)
    rows = [
        record("response", "a", "http://www.example.org/x/", 1, 'HTTP/1.1 200 OK\r\nETag: "1"\r\nContent-Type: text/html\r\n\r\nbody\r\n\r\nmore'),
        record("revisit", "b", "https://example.org/x?utm_source=f", 2, 'HTTP/1.1 304 Not Modified\r\netag: W/"1"\r\nContent-Type: none\r\nDate: now\r\n\r\n'),
        record("revisit", "c", "https://example.org/x", 3, 'HTTP/1.1 304 Not Modified\r\nETag: "2"\r\n\r\n'),
        record("warcinfo", "d", "", 3, ""), ("no record",), (None,), ("",),
    ]
    found = {r["record_id"]: r for r in resolve_revisits(read_records(spark.createDataFrame(rows, "record string"))).collect()}
    assert set(found) == {"a", "b", "c"}
    assert (found["a"]["source_id"], found["a"]["body_bytes"]) == ("a", len("body\r\n\r\nmore"))
    assert (found["b"]["source_id"], found["b"]["validator"], found["b"]["body_sha256"]) == ("a", "etag", found["a"]["body_sha256"])
    assert {(h["name"], h["value"]) for h in found["b"]["headers"]} == {("content-type", "text/html"), ("etag", 'W/"1"'), ("date", "now")}
    assert (found["c"]["source_id"], found["c"]["validator"], found["c"]["body_bytes"]) == (None, "mismatch", None)


def test_revisits_with_a_whole_header_are_no_source(spark):
    def record(kind, n, day, digest, http):
        return (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {n}\r\nWARC-Target-URI: http://example.org/\r\n"
                f"WARC-Date: 2024-01-{day:02}T00:00:00Z\r\nWARC-Payload-Digest: {digest}\r\n\r\n{http}",)
    rows = [
        record("response", "a", 1, "sha1:X", "HTTP/1.1 200 OK\r\nServer: old\r\n\r\nbody"),
        record("revisit", "b", 2, "sha1:X", "HTTP/1.1 200 OK\r\nServer: new\r\n\r\n"),
        record("revisit", "c", 3, "sha1:Y", "HTTP/1.1 200 OK\r\n\r\n"),
        record("revisit", "d", 4, "sha1:E", "HTTP/1.1 304 Not Modified\r\n\r\n"),
    ]
    found = {r["record_id"]: r for r in resolve_revisits(read_records(spark.createDataFrame(rows, "record string"))).collect()}
    assert {n: (r["source_id"], r["validator"], r["body_bytes"]) for n, r in found.items()} == {
        "a": ("a", None, 4), "b": ("a", "payload-digest", 4), "c": (None, "mismatch", None), "d": ("a", "none", 4)}
    assert [h["value"] for h in found["b"]["headers"]] == ["new"]


def test_canonical_addresses(spark):
    same = ["http://example.org/a?x=1&b=2", "https://www.Example.org:443/a/?b=2&utm_medium=m&x=1#top"]
    other = ["http://a.org:8080/x", "https://a.org/x", "http://a.org/x?ref=dev", "http://a.org:443/x", "http://[::1]:80/"]
    frame = spark.createDataFrame([(u,) for u in [*same, "not an address", None, *other]], "url string")
    found = [r[0] for r in frame.select(canonical_url(frame.url)).collect()]
    assert found == ["example.org/a?b=2&x=1"] * 2 + ["not an address", None, "a.org:8080/x", "a.org/x", "a.org/x?ref=dev", "a.org:443/x", "[::1]"]


@pytest.mark.parametrize("rows_per_slice", [7, 100_000])
def test_latest_earlier_response_equals_plain_search(spark, monkeypatch, rows_per_slice):
    monkeypatch.setattr(web_archive, "ROWS_PER_SLICE", rows_per_slice)
    pick = random.Random(rows_per_slice)
    rows = []
    for i in range(120):   # one address holds most rows, and times repeat
        url = "http://hot.example/" if pick.random() < 0.7 else pick.choice(["http://b.example/", "http://c.example/", None])
        time = None if pick.random() < 0.05 else datetime(2024, 1, 1) + timedelta(hours=pick.randint(0, 60))
        rows.append((f"{i:03}", url, time, pick.choice([200, 304, 304, 404, None]), [], f"text {i}"))
    frame = spark.createDataFrame(rows + rows[:3], SCHEMA)
    for r in resolve_revisits(frame).collect():
        before = [(x[2], x[0]) for x in rows if x[3] == 200 and x[1] and x[1] == r["url"] and x[2] and r["captured_at"] and x[2] < r["captured_at"]]
        expected = r["record_id"] if r["status"] != 304 else max(before)[1] if before else None
        assert r["source_id"] == expected
    assert resolve_revisits(frame).count() == len(rows) + 3
    assert resolve_revisits(frame.limit(0)).count() == 0
