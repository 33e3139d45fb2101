"""Where jobs write: the shared folder named by ``spark.checkpoint.dir``.

Outputs and lineage cuts go to the folder the cluster names for checkpoints,
so every executor can read them back after a failure.  A local session that
names none gets a fresh folder of its own, as tests do; on a cluster an unset
setting is an error rather than a silent machine-local path.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared work folder of this session."""
    root = spark.conf.get(CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(f"set {CONF} to a shared folder for outputs and checkpoints")
        root = tempfile.mkdtemp(prefix="hemicycle-")
        spark.conf.set(CONF, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the work folder's ``outputs`` area."""
    return os.path.join(work_root(spark), "outputs", *parts)


def folder_key(folder: str) -> str:
    """A short stable key for an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:12]


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the work folder (never reused across runs)."""
    return os.path.join(work_root(spark), "scratch", f"{name}-{uuid.uuid4().hex}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and continue from it.

    Reliable checkpoints survive the loss of the executor that computed them,
    unlike cached or locally checkpointed blocks.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; storage errors are raised, not taken for an answer."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a new scratch folder and read back, for results that are used several times."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def publish(tables: dict[str, DataFrame], *, partition_by: dict[str, list[str]] | None = None,
            stored: bool = False) -> dict[str, DataFrame]:
    """Replace the Parquet tables at the given paths and return their rows.

    All tables are computed into new folders first, and copied over the old
    ones once every one is complete.  A job that fails replaces nothing.  The
    rows are read from the new folders, so they stay when a later run replaces
    the tables again.  ``partition_by`` names partition columns of some paths.
    Rows that are only picked from tables of :func:`written` are complete already:
    with ``stored`` they are not written to new folders once more.
    """
    staged = tables if stored else {path: written(rows, "staged") for path, rows in tables.items()}
    for path, rows in staged.items():
        rows.write.mode("overwrite").partitionBy(*(partition_by or {}).get(path, [])).parquet(path)
    return staged


def published(folder: str, name: str, rows: DataFrame) -> DataFrame:
    """``rows`` written as the table ``name`` of the input ``folder``; see :func:`publish`."""
    path = output_path(rows.sparkSession, "tables", folder_key(folder), name)
    return publish({path: rows})[path]
