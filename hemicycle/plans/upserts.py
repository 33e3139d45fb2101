"""Incremental jobs: merge landed batches into current tables and append a member history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.functions.text import trim_spaces
from hemicycle.operators import flatten
from hemicycle.operators.conform import latest_row_per
from hemicycle.sources import landing
from hemicycle.sources.storage import folder_key, output_path, path_exists, written
from hemicycle.sources.tables import merge_versions, read_current

MEMBER_TABLE_COLUMNS = flatten.MEMBER_COLUMNS + ["file_id"]
BODY_TABLE_COLUMNS = flatten.BODY_COLUMNS + ["file_id"]


def landed_batches(landed: DataFrame, n: int) -> list[DataFrame]:
    """Cut landed rows into about ``n`` batches in landing order (boundaries from approximate quantiles)."""
    key = F.unix_micros("landed_at")
    probs = [i / n for i in range(1, n)]
    cuts = landed.select(key.alias("k")).approxQuantile("k", probs, 0.01) if probs else []
    bounds = [None, *sorted(set(cuts)), None]
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (key > F.lit(lo))
        if hi is not None:
            cond = cond & (key <= F.lit(hi))
        out.append(landed.filter(cond))
    return out


# Each job below applies its landing table in batches, merging every batch into
# the table left by the one before, or by an earlier run.


def merge_rejected(path: str, rows: DataFrame) -> None:
    """Merge the rejected documents among flattened ``rows`` into the quarantine table, one row per file."""
    rejected = rows.filter(F.col("reason").isNotNull())
    merge_versions(path, rejected.select("file_id", "path", "landed_at", "reason"), "file_id")


# ------------------------------------------------------------------ members

def apply_member_batch(root: str, batch: DataFrame) -> None:
    """Merge landed member files into the member table and the quarantine under ``root``."""
    docs = batch.filter(F.col("path").endswith(".json"))
    rows = written(flatten.all_members(docs, ["file_id", "path", "landed_at"]), "members")
    accepted = rows.filter(F.col("reason").isNull()).select(
        "uid", *[trim_spaces(F.col(c)).alias(c) for c in ("prenom", "nom", "profession")],
        "catSocPro", "uri_hatvp", "id_gp", "id_par_pol", "nb_mandats", "file_id", "landed_at")
    merge_versions(f"{root}/table", accepted, "uid")
    merge_rejected(f"{root}/quarantine", rows)


def member_upsert(spark: SparkSession, folder: str, batches: int = 3, root: str | None = None) -> DataFrame:
    """Merge member_files into the member table in landing-order batches and return the table."""
    root = root or output_path(spark, "member_upsert", folder_key(folder))
    for batch in landed_batches(landing.read_landing(spark, folder, "member"), batches):
        apply_member_batch(root, batch)
    return read_current(spark, f"{root}/table").select(*MEMBER_TABLE_COLUMNS)


# ------------------------------------------------------------------ bodies

def apply_body_batch(root: str, batch: DataFrame) -> None:
    """Merge the groups and parties among landed body files into the body table; unreadable files are ignored."""
    p = flatten.parsed(batch.filter(landing.is_document_path(F.col("path"))), strip_mark=False)
    doc = F.col("doc")
    rows = (p.filter(doc.isNotNull() & flatten.is_object(doc, "$.organe"))
            .select("file_id", "landed_at", *flatten.body_fields(doc)).filter(F.col("codeType").isin(flatten.BODY_TYPES)))
    merge_versions(f"{root}/table", rows, "uid")


def body_upsert(spark: SparkSession, folder: str, batches: int = 3, root: str | None = None) -> DataFrame:
    """Merge body_files into the body table in landing-order batches and return the table."""
    root = root or output_path(spark, "body_upsert", folder_key(folder))
    for batch in landed_batches(landing.read_landing(spark, folder, "body"), batches):
        apply_body_batch(root, batch)
    return read_current(spark, f"{root}/table").select(*BODY_TABLE_COLUMNS)


# ------------------------------------------------------------------ votes

def apply_vote_batch(root: str, batch: DataFrame) -> None:
    """Merge landed vote files into the votes table and the quarantine under ``root``.

    A roll call's rows are replaced as a whole.  A version without voters keeps
    one row without ``vote_position``, so that it can replace an older version.
    """
    docs = batch.filter(F.col("path").endswith(".json"))
    rows = written(flatten.all_votes(docs, ["file_id", "path", "landed_at"]), "votes")
    accepted = rows.filter(F.col("reason").isNull()).select("file_id", "landed_at", *flatten.VOTE_COLUMNS)
    merge_versions(f"{root}/table", accepted, "uid_scrutin", stored=True)
    merge_rejected(f"{root}/quarantine", rows)


def vote_upsert(spark: SparkSession, folder: str, batches: int = 3, root: str | None = None) -> DataFrame:
    """Merge vote_files into the votes table in landing-order batches and return the individual votes."""
    root = root or output_path(spark, "vote_upsert", folder_key(folder))
    for batch in landed_batches(landing.read_landing(spark, folder, "vote"), batches):
        apply_vote_batch(root, batch)
    votes = read_current(spark, f"{root}/table").filter(F.col("vote_position").isNotNull())
    return votes.select("file_id", *flatten.VOTE_COLUMNS)


# ------------------------------------------------------------------ member history

HISTORY_COLUMNS = ["file_id", "landed_at", "path", *flatten.MEMBER_COLUMNS]


def ingest_member_history(spark: SparkSession, landed: DataFrame, log_path: str, max_rows: int | None = None) -> int:
    """Append the next unprocessed member files to the history log; returns how many were taken.

    The log holds history rows and quarantine rows of one run in a single
    write (``run`` is the partition column), so a run is
    committed whole or not at all.  Progress is the largest (landed_at,
    file_id) found in the log; a re-run after a stop resumes after it.
    """
    progress, run = None, 1
    if path_exists(spark, log_path):
        log = spark.read.parquet(log_path)
        done = log.agg(F.max(F.struct("landed_at", "file_id")).alias("m"), F.max("run").alias("r")).first()
        progress, run = done["m"], (done["r"] or 0) + 1
    todo = landed
    if progress is not None:
        lt, fid = progress["landed_at"], progress["file_id"]
        todo = landed.filter((F.col("landed_at") > F.lit(lt))
                             | ((F.col("landed_at") == F.lit(lt)) & (F.col("file_id") > F.lit(fid))))
    if max_rows is not None:
        todo = todo.orderBy("landed_at", "file_id").limit(max_rows)
    todo = todo.persist()
    n = todo.count()
    if n == 0:
        todo.unpersist()
        return 0
    fl = flatten.flatten_members(todo.filter(F.col("path").endswith(".json")), ["file_id", "landed_at", "path"])
    hist = fl.rows.select(*HISTORY_COLUMNS, F.lit(None).cast("string").alias("reason"), F.lit("history").alias("kind"))
    quar = fl.quarantine.select("file_id", "landed_at", "path", *[F.lit(None).cast(t).alias(c) for c, t in (
        ("uid", "string"), ("prenom", "string"), ("nom", "string"), ("profession", "string"),
        ("catSocPro", "string"), ("uri_hatvp", "string"), ("id_gp", "string"), ("id_par_pol", "string"),
        ("nb_mandats", "int"))], "reason", F.lit("quarantine").alias("kind"))
    # Files with other names are recorded as skipped so that progress moves past them.
    skipped = todo.filter(~F.col("path").endswith(".json")).select(
        "file_id", "landed_at", "path", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("uid", "string"), ("prenom", "string"), ("nom", "string"), ("profession", "string"),
            ("catSocPro", "string"), ("uri_hatvp", "string"), ("id_gp", "string"), ("id_par_pol", "string"),
            ("nb_mandats", "int"))], F.lit("not_a_document").alias("reason"), F.lit("skipped").alias("kind"))
    (hist.unionByName(quar).unionByName(skipped).withColumn("run", F.lit(run))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run")
     .parquet(log_path))
    todo.unpersist()
    return n


def incremental_member_ingest(spark: SparkSession, folder: str, max_rows: int | None = None,
                              log_path: str | None = None) -> DataFrame:
    """Run the member history ingest until every landed file is processed; return the history.

    By default one run takes everything landed since the last committed
    progress; ``max_rows`` bounds a run (in landing order) when files are to be
    taken in several committed steps.
    """
    log_path = log_path or output_path(spark, "member_history", folder_key(folder))
    landed = landing.read_landing(spark, folder, "member")
    while ingest_member_history(spark, landed, log_path, max_rows) > 0:
        pass
    log = spark.read.parquet(log_path)
    # file_id is unique in the landing table; one row per file even if a run was repeated.
    hist = log.filter(F.col("kind") == "history")
    return latest_row_per(hist, "file_id", [c for c in HISTORY_COLUMNS if c != "file_id"] + ["run"],
                          ("run",)).select(*HISTORY_COLUMNS)
