"""Landed document tables.

A landing table holds one row per landed file: ``file_id`` (larger ids never
landed earlier), ``path``, ``landed_at`` and the file text ``content``.  The
same path may land several times; the current version of a path is the row
with the largest ``landed_at``, ties broken by the larger ``file_id``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.functions.text import base_name

MOST_SPLITS_PER_CORE = 4   # tables with more splits than this are large enough to keep all cores busy
LANDING_TABLES = {"member": "member_files", "body": "body_files", "vote": "vote_files"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def read_landing(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """Landing table of ``source`` ('member', 'body' or 'vote')."""
    return spread_small_input(read_table(spark, folder, LANDING_TABLES[source]))


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread a table over the session's cores if fewer tasks than cores would have rows.

    Parsing documents costs far more than moving them.  Parquet rows are read
    by the task that holds the middle of their row group, so a table of few row
    groups keeps few tasks busy, however many splits Spark makes of it.  Only
    such tables are shuffled; their size is that of a few row groups.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > MOST_SPLITS_PER_CORE * cores:
        return df
    busy = df.select(F.spark_partition_id().alias("task")).distinct().count()
    return df.repartition(cores) if busy < cores else df


def is_document_path(path, *, exclude_zone_identifier: bool = True):
    """Names the jobs read: ending exactly in '.json', no 'Zone.Identifier'."""
    cond = path.endswith(".json")
    if exclude_zone_identifier:
        cond = cond & ~path.contains("Zone.Identifier")
    return cond


def latest_per_key(df: DataFrame, keys: list[str], order: tuple[str, ...] = ("landed_at", "file_id"),
                   id_col: str = "file_id") -> DataFrame:
    """Keep, for each key, the row that is greatest in ``order``.

    Only the narrow columns are shuffled to decide: the winner of each key
    comes from a partial (map-side) aggregate that stays balanced when one key
    holds a large share of the rows, and the superseded rows are the others.
    The wide rows then drop the superseded ids with an anti join on the
    unique ``id_col``.  Superseded rows are the few re-landed versions, so
    adaptive execution broadcasts them once measured and the wide rows (the
    document texts) are never shuffled; if they turn out large, the join
    falls back to a sort-merge join.
    """
    narrow = df.select(*keys, *{*order, id_col})
    winners = narrow.groupBy(*keys).agg(F.max_by(F.col(id_col), F.struct(*order)).alias("_winner"))
    superseded = (
        narrow.join(winners, keys)
        .filter(F.col(id_col) != F.col("_winner"))
        .select(id_col)
    )
    return df.join(superseded, id_col, "left_anti")


def current_documents(landing: DataFrame, *, exclude_zone_identifier: bool = False) -> DataFrame:
    """Current version of every document path (latest row per path)."""
    docs = landing.filter(is_document_path(F.col("path"), exclude_zone_identifier=exclude_zone_identifier))
    return latest_per_key(docs, ["path"])


def classify_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every landed row of the three landing tables.

    ``is_document``: the name is read by the jobs; ``is_current``: the row is
    the latest of its path; ``superseded_by``: the current row's id otherwise.
    """
    parts = []
    for source in ("member", "body", "vote"):
        df = read_landing(spark, folder, source).select("file_id", "path", "landed_at")
        current = (
            df.groupBy("path")
            .agg(F.max_by("file_id", F.struct("landed_at", "file_id")).alias("current_id"))
        )
        parts.append(
            df.join(current, "path", "left")
            .select(
                F.lit(source).alias("source"),
                "file_id",
                "path",
                base_name(F.col("path")).alias("base_name"),
                is_document_path(F.col("path")).alias("is_document"),
                (F.col("file_id") == F.col("current_id")).alias("is_current"),
                F.when(F.col("file_id") != F.col("current_id"), F.col("current_id")).alias("superseded_by"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
