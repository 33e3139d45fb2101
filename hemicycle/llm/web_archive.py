"""Web archive records, and revisits that only say "not modified".

A crawler that meets an unchanged page stores a revisit record with the 304
answer's headers and no body, or with the headers of a whole answer whose body it
already had.  :func:`resolve_revisits` finds what such a record stands for: the
latest earlier full response of the same canonical address, if its validators or
payload digests agree, with the headers that a 304 answer may update.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemicycle.sources.storage import cut_lineage

# Headers of a 304 answer that replace the stored ones (RFC 9110, section 15.4.5).
UPDATED_HEADERS = ["cache-control", "content-location", "date", "etag", "expires", "vary"]
TRACKING = r"^(utm_[a-z]+|gclid|fbclid)="   # query parameters that don't name another page
ROWS_PER_SLICE = 100_000
BREAK = "\r\n"


def canonical_url(url: Column) -> Column:
    """Host without ``www.``, path without a final slash, and sorted query without tracking.

    Scheme, usual port (80 for http, 443 for https) and fragment are dropped.  An address that cannot be read stays as it is.
    """
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    port = F.regexp_extract(F.try_parse_url(url, F.lit("AUTHORITY")), r":\d+$", 0)
    usual = F.when(F.lower(F.try_parse_url(url, F.lit("PROTOCOL"))) == "https", ":443").otherwise(":80")
    host = F.concat(host, F.when(port == usual, "").otherwise(port))
    path = F.regexp_replace(F.coalesce(F.try_parse_url(url, F.lit("PATH")), F.lit("")), "/+$", "")
    query = F.split(F.coalesce(F.try_parse_url(url, F.lit("QUERY")), F.lit("")), "&")
    kept = F.array_join(F.array_sort(F.filter(query, lambda q: (q != "") & ~F.rlike(F.lower(q), F.lit(TRACKING)))), "&")
    return F.coalesce(F.concat(host, path, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")), url)


def header_list(block: Column) -> Column:
    """``name`` (lower case) and ``value`` of every header line after the first line."""
    lines = F.filter(F.split(block, BREAK), lambda line, i: (i > 0) & line.contains(":"))
    return F.transform(lines, lambda line: F.struct(
        F.lower(F.trim(F.substring_index(line, ":", 1))).alias("name"),
        F.trim(F.substr(line, F.instr(line, ":") + 1)).alias("value")))


def header(headers: Column, name: str) -> Column:
    """First value of one header, or null."""
    return F.get(F.filter(headers, lambda h: h["name"] == name), F.lit(0))["value"]


def read_records(records: DataFrame) -> DataFrame:
    """Captures from WARC response and revisit records, one text per row in ``record``.

    Returns ``record_id``, ``url``, ``captured_at``, ``status``, ``headers``,
    ``body``, ``record_type`` and ``payload_digest``.  Other record types and texts that are no WARC record give no rows;
    a missing body is an empty one.
    """
    parts = F.split("record", BREAK * 2, 3)
    about = header_list(parts[0])
    found = records.filter(F.startswith("record", F.lit("WARC/"))).select(about.alias("about"), parts.alias("parts"))
    return found.filter(header(F.col("about"), "warc-type").isin("response", "revisit")).select(
        header(F.col("about"), "warc-record-id").alias("record_id"),
        header(F.col("about"), "warc-target-uri").alias("url"),
        F.try_to_timestamp(header(F.col("about"), "warc-date")).alias("captured_at"),
        F.regexp_extract(F.get("parts", F.lit(1)), r"^HTTP/\S+ (\d{3})", 1).try_cast("int").alias("status"),
        header_list(F.get("parts", F.lit(1))).alias("headers"),
        F.coalesce(F.get("parts", F.lit(2)), F.lit("")).alias("body"),
        header(F.col("about"), "warc-type").alias("record_type"),
        header(F.col("about"), "warc-payload-digest").alias("payload_digest"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Every capture with the record that holds its content.

    ``captures`` has the columns that :func:`read_records` returns; other columns
    are ignored.  Without the last two, all captures count as response records.  Returns ``record_id``, ``url``, ``captured_at``, ``status``,
    ``source_id``, ``validator``, ``headers``, ``body_bytes`` and ``body_sha256``.

    A response other than a 304 is its own source.  A 304 or a revisit record has
    the latest strictly earlier response record with status 200 of the same
    canonical address as source.  ``validator`` says what was compared:
    ``payload-digest`` (revisits other than a 304), ``etag``, ``last-modified`` or ``none``;
    on ``mismatch``, and without an earlier capture, source and body stay null.
    Captures without address or time resolve to nothing.  Repeated rows stay
    repeated; an empty table gives no rows.

    Bodies stay where they are: only their digests are moved.  An address may
    hold a large share of all captures, so time-ordered slices are searched on
    their own, and each slice takes over the last response before it.
    """
    headers = F.col("headers")
    for name, usual in (("record_type", "response"), ("payload_digest", None)):
        if name not in captures.columns:
            captures = captures.withColumn(name, F.lit(usual).cast("string"))
    repeats = F.coalesce((F.col("status") == 304) | (F.col("record_type") == "revisit"), F.lit(False))
    content = F.struct("record_id", "headers", "payload_digest", F.octet_length("body").cast("long").alias("body_bytes"),
                       F.sha2("body", 256).alias("body_sha256"))
    narrow = captures.select(
        canonical_url(F.col("url")).alias("key"), "record_id", "url", "captured_at", "status", "headers", content.alias("own"), repeats.alias("revisit"),
        F.coalesce((F.col("status") == 200) & ~repeats & F.col("url").isNotNull() & F.col("captured_at").isNotNull(), F.lit(False)).alias("full"))
    order = ["captured_at", "full", "record_id"]   # a response of the same moment comes after its revisits
    slices = math.ceil(captures.count() / ROWS_PER_SLICE) or 1
    # Slices are written down, so that a repeated task meets the same borders.
    sliced = cut_lineage(narrow.repartitionByRange(slices, "key", *order).withColumn("slice", F.spark_partition_id()))

    earlier = Window.partitionBy("slice", "key").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    last_full = F.when(F.col("full"), F.col("own"))
    ends = sliced.groupBy("key", "slice").agg(
        F.max_by(last_full, F.when(F.col("full"), F.struct("captured_at", "record_id"))).alias("end"))
    before = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.withColumn("carried", F.last("end", ignorenulls=True).over(before)).filter(F.col("carried").isNotNull()) \
        .select("key", "slice", "carried")   # at most one address for each border
    matched = sliced.withColumn("near", F.last(last_full, ignorenulls=True).over(earlier)).join(carried, ["key", "slice"], "left") \
        .withColumn("source", F.when(F.col("captured_at").isNotNull(), F.coalesce("near", "carried")))

    stored = F.col("source.headers")
    tag, stored_tag = (F.regexp_replace(header(h, "etag"), "^W/", "") for h in (headers, stored))
    changed, stored_changed = header(headers, "last-modified"), header(stored, "last-modified")
    digest, stored_digest = F.col("own.payload_digest"), F.col("source.payload_digest")
    not_modified = F.coalesce(F.col("status") == 304, F.lit(False))
    compared = (
        F.when(F.col("source").isNull(), None)
        .when(~not_modified & digest.isNotNull() & stored_digest.isNotNull(),
              F.when(digest == stored_digest, "payload-digest").otherwise("mismatch"))
        .when(tag.isNotNull() & stored_tag.isNotNull(), F.when(tag == stored_tag, "etag").otherwise("mismatch"))
        .when(changed.isNotNull() & stored_changed.isNotNull(), F.when(changed == stored_changed, "last-modified").otherwise("mismatch"))
        .otherwise("none"))
    revisit = F.col("revisit")
    resolved = matched.withColumn("validator", F.when(revisit, compared)).withColumn(
        "content", F.when(~revisit, F.col("own")).when(F.col("validator") != "mismatch", F.col("source")))
    update = F.filter(headers, lambda h: h["name"].isin(UPDATED_HEADERS))
    names = F.transform(update, lambda h: h["name"])
    merged = F.concat(F.filter("content.headers", lambda h: ~F.array_contains(names, h["name"])), update)
    return resolved.select(
        "record_id", "url", "captured_at", "status", F.col("content.record_id").alias("source_id"), "validator",
        F.when(not_modified & F.col("content").isNotNull(), merged).otherwise(headers).alias("headers"),
        "content.body_bytes", "content.body_sha256")
