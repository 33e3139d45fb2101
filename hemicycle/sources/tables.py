"""Tables that are kept current: Parquet partitioned by a hash of the key.

A batch of landed versions is merged into the partitions that hold its keys, and
only those are read and overwritten.  For every key the rows of the version that
landed last stay, so batches may come late, twice or cut differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hemicycle.sources.storage import path_exists, written

BUCKETS = 64   # partitions of a table; must stay the same over its life
BUCKET = "bucket"


def merge_versions(path: str, rows: DataFrame, key: str, *, buckets: int = BUCKETS, stored: bool = False) -> None:
    """Merge ``rows`` into the table at ``path``; it is made if missing.

    ``rows`` need ``landed_at`` and ``file_id``, which together name a version.  A
    version may have several rows.  Rows without a key are left out.  To make a
    version without content replace an older one, give it a row that says so.

    A merge reads ``rows`` twice, so they are written down first.  With ``stored``
    they are only picked from a table of :func:`written`, and are read from there.

    The new partitions are written beside the table first.  If a run stops while
    Spark puts them in place, the next merge does it again.
    """
    spark = rows.sparkSession
    pending = f"{path}-pending"
    if path_exists(spark, f"{pending}/_SUCCESS"):
        put_in_place(spark, pending, path)
    new = rows.filter(F.col(key).isNotNull()).withColumn(BUCKET, F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
    if not stored:
        new = written(new, "landed")
    both = new.withColumn("_new", F.lit(True))
    if path_exists(spark, path):
        touched = [r[BUCKET] for r in new.select(BUCKET).distinct().collect()]   # at most ``buckets``
        old = spark.read.parquet(path).filter(F.col(BUCKET).isin(touched))
        both = both.unionByName(old.withColumn("_new", F.lit(False)))
    version = F.struct("landed_at", "file_id", "_new")
    latest = F.max(version).over(Window.partitionBy(key))
    both.withColumn("_latest", latest).filter(version == F.col("_latest")).drop("_new", "_latest") \
        .write.mode("overwrite").parquet(pending)
    put_in_place(spark, pending, path)


def put_in_place(spark: SparkSession, pending: str, path: str) -> None:
    """Overwrite the partitions of ``path`` that ``pending`` holds, then empty ``pending``."""
    rows = spark.read.parquet(pending)
    schema = rows.schema
    if not rows.isEmpty():
        rows.repartition(BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy(BUCKET).parquet(path)
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(pending)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a table that was merged into at least once, without the partition column."""
    return spark.read.parquet(path if path_exists(spark, path) else f"{path}-pending").drop(BUCKET)
