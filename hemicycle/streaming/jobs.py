"""Streaming jobs.

Stateless jobs (vote flatten, late files) write to file sinks, whose commit
log gives exactly-once output across restarts.  Stateful jobs keep per-key
state in the checkpoint, with an aggregate (roll-call summaries), or add what a
batch changes to a log under the batch id, which a replayed batch writes again
(member changes, pair counts with retraction of corrected roll calls).  Every job is run with an ``availableNow`` trigger, processes what has
landed, and returns its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hemicycle.operators import flatten, pairs as P
from hemicycle.operators.conform import latest_row_per
from hemicycle.sources.storage import written
from hemicycle.sources.tables import merge_versions, read_current
from hemicycle.streaming.source import read_landing_stream, run_until_caught_up, stream_paths


def _accepted_vote_docs(stream: DataFrame) -> DataFrame:
    return flatten.checked_votes(stream.filter(F.col("path").endswith(".json")))


# ------------------------------------------------------------------ vote flatten

def stream_vote_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Append the vote rows of every accepted landed vote file exactly once; rejected files to quarantine."""
    root = stream_paths(spark, "vote_flatten", folder)
    p = _accepted_vote_docs(read_landing_stream(spark, folder, "vote"))
    rows = flatten.one_row_per_voter(p, ["file_id", "landed_at", *flatten.vote_header(F.col("doc"))]) \
        .filter(F.col("vote_position").isNotNull()).select("file_id", "landed_at", *flatten.VOTE_COLUMNS)
    quarantine = p.filter(F.col("reason").isNotNull()).select("file_id", "landed_at", "path", "reason")
    q1 = (rows.writeStream.format("parquet").option("checkpointLocation", f"{root}/_checkpoints/rows")
          .trigger(availableNow=True).start(f"{root}/rows"))
    q2 = (quarantine.writeStream.format("parquet").option("checkpointLocation", f"{root}/_checkpoints/quarantine")
          .trigger(availableNow=True).start(f"{root}/quarantine"))
    run_until_caught_up(q1)
    run_until_caught_up(q2)
    return spark.read.parquet(f"{root}/rows")


# ------------------------------------------------------------------ late files

LATE_HOURS = 168.0


def lag_hours(landed_at, date) -> F.Column:
    """Hours from ``date`` at 00:00 UTC to ``landed_at``."""
    return (F.unix_micros(landed_at) - F.unix_date(date).cast("long") * F.lit(86_400_000_000)) / F.lit(3.6e9)


def stream_late_files(spark: SparkSession, folder: str, threshold_hours: float = LATE_HOURS) -> DataFrame:
    """Accepted vote files that landed more than ``threshold_hours`` after their roll-call date."""
    root = stream_paths(spark, "late_files", folder)
    p = _accepted_vote_docs(read_landing_stream(spark, folder, "vote"))
    late = (p.filter(F.col("reason").isNull())
            .select("file_id", *flatten.vote_header(F.col("doc"))[:2], "landed_at")
            .withColumn("lag_hours", lag_hours(F.col("landed_at"), F.col("dateScrutin")))
            .filter(F.col("lag_hours") > threshold_hours))
    q = (late.writeStream.format("parquet").option("checkpointLocation", f"{root}/_checkpoint")
         .trigger(availableNow=True).start(f"{root}/late"))
    run_until_caught_up(q)
    return spark.read.parquet(f"{root}/late").select("file_id", "uid_scrutin", "dateScrutin", "landed_at", "lag_hours")


# ------------------------------------------------------------------ roll-call summaries

SUMMARY_FIELDS = ["n_pour", "n_contre", "n_abstention", "n_non_votant"]


def _document_counts(p: DataFrame) -> DataFrame:
    """One row per accepted document that names its roll call, with its voters by position."""
    positions = flatten.vote_voters(F.col("doc"), F.col("_groups"))["vote_position"]
    # A one-element generator, so that the voters are read once for all four counts.
    accepted = p.filter(F.col("reason").isNull()).select("*", F.explode(F.array(positions)).alias("_positions"))

    def n(pos: str) -> F.Column:
        return F.size(F.filter("_positions", lambda v: v == F.lit(pos))).cast("bigint")

    return accepted.select(
        *flatten.vote_header(F.col("doc"))[:2], n("pour").alias("n_pour"), n("contre").alias("n_contre"),
        n("abstention").alias("n_abstention"), n("nonVotant").alias("n_non_votant"), "file_id", "landed_at",
    ).filter(F.col("uid_scrutin").isNotNull())


def _latest_counts(p: DataFrame) -> DataFrame:
    """The counts of each roll call's latest version; in a stream they are the state of the aggregate."""
    counts = _document_counts(p)
    return latest_row_per(counts, "uid_scrutin", [c for c in counts.columns if c != "uid_scrutin"])


def stream_scrutin_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per roll call, the position counts of its latest accepted version, kept current as files stream in."""
    root = stream_paths(spark, "scrutin_summary", folder)
    updates = _latest_counts(_accepted_vote_docs(read_landing_stream(spark, folder, "vote")))
    q = (updates.writeStream.outputMode("update")
         .foreachBatch(lambda batch, _: merge_versions(f"{root}/summary", batch, "uid_scrutin"))
         .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    run_until_caught_up(q)
    total = sum((F.col(c) for c in SUMMARY_FIELDS), F.lit(0))
    return read_current(spark, f"{root}/summary").filter(total > 0).select(
        "uid_scrutin", "dateScrutin", *SUMMARY_FIELDS, "file_id")


# ------------------------------------------------------------------ pair counts with retraction

VERSION = ["uid_scrutin", "file_id", "landed_at"]


def _batch_ballots(batch: DataFrame) -> DataFrame:
    """Ballots of the latest version of each roll call in a batch; one without a member if it has no voters."""
    voters = flatten.one_row_per_voter(batch.filter(F.col("reason").isNull()), [
        "file_id", "landed_at", *flatten.vote_header(F.col("doc"))[:1]])
    # Nearly every voter is a ballot of its own, so a task that counts them holds all its rows: they are dealt out first.
    counted = written(P.ballots(P.dealt_out(voters, VERSION), VERSION, keep_absent=True), "ballots")
    versions = written(counted.select(*VERSION).distinct(), "versions")
    newest = latest_row_per(versions, "uid_scrutin", ["file_id", "landed_at"])
    return _without(counted, versions.join(newest.select("file_id"), "file_id", "left_anti"), ["file_id"])


def _without(ballots: DataFrame, versions: DataFrame, keys: list[str]) -> DataFrame:
    """Ballots of other versions than these.

    The versions to leave out are mostly few.  They are written down first, so that their size is known when
    the join is planned and the ballots are not sorted for it.
    """
    return ballots.join(written(versions.select(*keys), "left_out"), keys, "left_anti")


def stream_co_presence_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pair co-presence and agreement over the current version of every roll call, as files stream in.

    Each micro-batch writes two partitions named by its id: the ballots of the
    versions it brings, and by how much they change the pair counts.  The
    changes are the new version's pairs less those of the version it replaces,
    found among the ballots of earlier batches.  The counts are the sums of all
    changes.
    """
    root = stream_paths(spark, "co_presence", folder)
    docs = _accepted_vote_docs(read_landing_stream(spark, folder, "vote"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        new_path = f"{root}/ballots/batch={batch_id}"
        _batch_ballots(batch).write.mode("overwrite").parquet(new_path)
        new = spark.read.parquet(new_path)
        earlier = spark.read.parquet(f"{root}/ballots").filter(F.col("batch") < batch_id).drop("batch")
        landed = written(new.select(*VERSION).distinct(), "versions")
        replaced = earlier.join(landed.select("uid_scrutin"), "uid_scrutin", "left_semi")
        both = new.withColumn("sign", F.lit(1)).unionByName(replaced.withColumn("sign", F.lit(-1)))
        versions = written(landed.withColumn("sign", F.lit(1)).unionByName(
            replaced.select(*VERSION).distinct().withColumn("sign", F.lit(-1))), "versions")
        current = versions.groupBy("uid_scrutin").agg(
            F.max(F.struct("landed_at", "file_id")).alias("now"),
            F.max(F.when(F.col("sign") < 0, F.struct("landed_at", "file_id"))).alias("before"))
        # Nothing changes where the version of an earlier batch is the later one.
        turns = current.filter(F.col("before").isNull() | (F.col("before") < F.col("now")))
        version = F.struct("landed_at", "file_id")
        counts = F.when(F.col("sign") > 0, version == F.col("now")).otherwise(version == F.col("before"))
        left_out = versions.join(turns, "uid_scrutin", "left").filter(~F.coalesce(counts, F.lit(False)))
        counted = _without(both, left_out, [*VERSION, "sign"])
        P.pair_products(counted, ["sign"]).select(
            "acteur1", "acteur2", (F.col("sim") * F.col("sign")).alias("sim"), (F.col("tot") * F.col("sign")).alias("tot")) \
            .write.mode("overwrite").parquet(f"{root}/changes/batch={batch_id}")

    q = (docs.writeStream.foreachBatch(apply).option("checkpointLocation", f"{root}/_checkpoint")
         .trigger(availableNow=True).start())
    run_until_caught_up(q)
    return (
        spark.read.parquet(f"{root}/changes").groupBy("acteur1", "acteur2")
        .agg(F.sum("sim").alias("nb_votes_semblables"), F.sum("tot").alias("nb_votes_tot"))
        .filter(F.col("nb_votes_tot") > 0)
    )


# ------------------------------------------------------------------ member changes

TRACKED = ["prenom", "nom", "profession", "id_gp", "id_par_pol"]


def member_changes(documents: DataFrame, known: DataFrame | None) -> DataFrame:
    """Documents that change their member (``change``) or are the member's last (``is_last``), in landing order.

    ``known`` holds the tracked fields of members from before these documents.
    """
    rows = documents.withColumn("_new", F.lit(True))
    if known is not None:
        rows = rows.unionByName(known.select("uid", *TRACKED).withColumn("_new", F.lit(False)), allowMissingColumns=True)
    in_order = Window.partitionBy("uid").orderBy("_new", "landed_at", "file_id")
    now, before = F.struct(*TRACKED), F.lag(F.struct(*TRACKED)).over(in_order)
    change = F.when(before.isNull(), "insert").when(~before.eqNullSafe(now), "update")
    found = rows.select("file_id", "uid", "landed_at", change.alias("change"), *TRACKED,
                        F.lead("uid").over(in_order).isNull().alias("is_last"), "_new")
    return found.filter(F.col("_new") & (F.col("change").isNotNull() | F.col("is_last"))).drop("_new")


def stream_member_changes(spark: SparkSession, folder: str) -> DataFrame:
    """An insert or update record whenever a member's tracked fields change between accepted documents.

    Each micro-batch writes one partition named by its id.  It holds the changes and
    the last document of each member, which is the member's state for later batches.
    """
    root = stream_paths(spark, "member_changes", folder)
    log = f"{root}/log"
    stream = read_landing_stream(spark, folder, "member").filter(F.col("path").endswith(".json"))
    p = flatten.parsed(stream).withColumn("reason", flatten.member_reason(F.col("doc")))
    rows = p.filter(F.col("reason").isNull()).select("file_id", "landed_at", *flatten.member_fields(F.col("doc"))) \
        .filter(F.col("uid").isNotNull()).select("file_id", "uid", "landed_at", *TRACKED)

    def apply(batch: DataFrame, batch_id: int) -> None:
        known = None
        if batch_id > 0:
            batch = written(batch, "members")
            last = spark.read.parquet(log).filter((F.col("batch") < batch_id) & F.col("is_last"))
            known = latest_row_per(last.join(batch.select("uid").distinct(), "uid", "left_semi"), "uid", TRACKED, ("batch",))
        member_changes(batch, known).write.mode("overwrite").parquet(f"{log}/batch={batch_id}")

    q = (rows.writeStream.foreachBatch(apply).option("checkpointLocation", f"{root}/_checkpoint")
         .trigger(availableNow=True).start())
    run_until_caught_up(q)
    return spark.read.parquet(log).filter(F.col("change").isNotNull()).select("file_id", "uid", "landed_at", "change", *TRACKED)
