"""Archive jobs: extract landed ZIP archives and flatten their documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.functions.text import base_name
from hemicycle.operators import flatten, versions
from hemicycle.plans import ingest
from hemicycle.plans.loads import ARCHIVED
from hemicycle.sources import archives, landing
from hemicycle.sources.storage import folder_key, output_path, publish, written

CARRY = ["archive_id", "base_name"]


def extracted(spark: SparkSession, folder: str) -> DataFrame:
    """One row per kept JSON entry of the landed archives."""
    return archives.kept_entries(archives.read_archives(spark, folder))


def archive_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The table of documents found in the landed archives, by folder, with a table of what could not be read."""
    entries = written(archives.archive_entries(archives.read_archives(spark, folder)), "entries")
    documents, report = (output_path(spark, "tables", folder_key(folder), n) for n in ("archive_extract", "archive_report"))
    return publish({documents: archives.kept(entries), report: archives.damaged(entries)},
                   partition_by={documents: ["folder"]})[documents]


def _folder(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return extracted(spark, folder).filter(F.col("folder") == name)


def archive_member_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Typed member rows of the archives' documents, with a quarantine table."""
    return ingest.split_rejected(folder, "archive_member_flatten", flatten.all_members(_folder(spark, folder, "acteur"), CARRY),
                                 [*CARRY, *flatten.MEMBER_COLUMNS], CARRY)


def archive_body_flatten(spark: SparkSession, folder: str) -> DataFrame:
    label = F.concat_ws("/", F.col("archive_id").cast("string"), F.col("base_name"))
    return flatten.flatten_bodies(_folder(spark, folder, "organe"), CARRY, label=label)


def archive_vote_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Individual votes of the archives' documents, with a quarantine table."""
    rows = flatten.all_votes(_folder(spark, folder, "vote"), CARRY)
    voters = rows.filter(F.col("vote_position").isNotNull() | F.col("reason").isNotNull())
    return ingest.split_rejected(folder, "archive_vote_flatten", voters, [*CARRY, *flatten.VOTE_COLUMNS], CARRY)


def all_source_votes(spark: SparkSession, folder: str) -> DataFrame:
    """One votes table from landed vote files and vote archives, with a quarantine table.

    Archives extract into the folder where files land, so documents with one base
    name are versions of each other and only the latest is read.  At equal times a
    file is later than an archive entry, then the larger id.  Its rejection brings
    no older version back.
    """
    times = landing.read_table(spark, folder, "landing_archives").select("archive_id", "landed_at")
    entries = _folder(spark, folder, "vote").join(times, "archive_id").select(
        F.lit("archive").alias("source"), F.col("archive_id").alias("source_id"), "base_name", "landed_at", "content")
    files = landing.read_landing(spark, folder, "vote").filter(F.col("path").endswith(".json")).select(
        F.lit("file").alias("source"), F.col("file_id").alias("source_id"), base_name(F.col("path")).alias("base_name"), "landed_at", "content")
    versions = written(files.unionByName(entries), "vote_versions")   # archives are unpacked once
    version = ["landed_at", "source", "source_id"]                    # 'file' sorts after 'archive'
    newest = versions.groupBy("base_name").agg(F.max(F.struct(*version)).alias("v")).select("base_name", "v.*")
    rows = flatten.all_votes(versions.join(newest, ["base_name", *version], "left_semi"), ["source", "source_id", "base_name"])
    voters = rows.filter(F.col("vote_position").isNotNull() | F.col("reason").isNotNull())
    return ingest.split_rejected(folder, "all_source_votes", voters, ["source", "source_id", *flatten.VOTE_COLUMNS],
                                 ["source", "source_id", "base_name"])


def archive_document_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived document with its status against the version that landed before it, in an archive or as a file.

    New and changed documents are written as a table of their own, by folder, for
    loads that process only those.
    """
    times = landing.read_table(spark, folder, "landing_archives").select("archive_id", "landed_at")
    entries = written(extracted(spark, folder).join(times, "archive_id"), "entries")
    digest = versions.content_digest(F.col("content")).alias("digest")
    known = entries.select("folder", "base_name", "landed_at", F.lit("archive").alias("source"), F.col("archive_id").alias("id"), digest)
    names = entries.select("folder", "base_name").distinct()
    for source, name in ARCHIVED.items():
        files = landing.read_landing(spark, folder, source).filter(F.col("path").endswith(".json")).withColumn("folder", F.lit(name)) \
            .withColumn("base_name", base_name(F.col("path"))).join(names, ["folder", "base_name"], "left_semi")   # others need no parsing
        known = known.unionByName(files.select("folder", "base_name", "landed_at", F.lit("file").alias("source"), F.col("file_id").alias("id"), digest))
    changes = written(versions.document_changes(known).filter(F.col("source") == "archive").select(
        F.col("id").alias("archive_id"), "folder", "base_name", "status", "previous_source", "previous_id"), "changes")
    key = ["archive_id", "folder", "base_name"]
    documents = output_path(spark, "tables", folder_key(folder), "archive_document_changes")
    publish({documents: entries.join(changes.filter(F.col("status") != "unchanged"), key).select(*key, "status", "content")},
            partition_by={documents: ["folder"]})
    return changes
