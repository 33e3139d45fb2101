"""Landed ZIP archives: list and decode their JSON entries.

Spark has no ZIP reader, so each archive row is opened by a small Python
function inside ``mapInPandas`` (one archive per row, entries streamed out in
Arrow batches).  Everything else, selecting, de-duplicating and flattening the
entries, is ordinary DataFrame work.
"""

from __future__ import annotations

import io
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from hemicycle.functions.text import base_name
from hemicycle.sources.landing import read_table, spread_small_input

# Ship this module's task functions by value, so Python workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OPENED = StructType([StructField("opened", BooleanType()), StructField("error", StringType()), StructField("entry_index", IntegerType()),
                     StructField("entry_name", StringType()), StructField("content", StringType())])
BATCH_BYTES = 1 << 24   # of text after which entries are handed on


def _entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def frame(archive: tuple, rows: list[tuple]) -> pd.DataFrame:
        found = pd.DataFrame([(*archive, *r) for r in rows], columns=["archive_id", "path", *OPENED.names])
        return found.astype({"entry_index": "Int32"})

    for batch in batches:
        for archive_id, path, blob in zip(batch["archive_id"], batch["path"], batch["content"]):
            archive = (archive_id, path)
            try:
                zf = zipfile.ZipFile(io.BytesIO(blob))
            except Exception as exc:
                yield frame(archive, [(False, str(exc), None, None, None)])
                continue
            rows, size = [], 0
            for i, info in enumerate(zf.infolist()):
                if info.is_dir():
                    continue
                content = error = None
                if info.filename.startswith("json/") and info.filename.endswith(".json"):   # others are only listed
                    try:
                        content = zf.read(info).decode("utf-8", errors="replace")
                    except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError) as exc:
                        error = str(exc)   # the archive's other entries stay
                rows.append((True, error, i, info.filename, content))
                size += len(content or "")
                if size > BATCH_BYTES:
                    yield frame(archive, rows)
                    rows, size = [], 0
            if rows:
                yield frame(archive, rows)


def archive_entries(archives: DataFrame) -> DataFrame:
    """Every file entry of every archive, in directory order, or one row per archive that fails to open.

    Only JSON documents are unpacked; ``content`` is null for other entries.
    """
    source = archives.select("archive_id", "path", "content")
    return source.mapInPandas(_entries, StructType([*source.schema.fields[:2], *OPENED.fields]))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    return spread_small_input(read_table(spark, folder, "landing_archives"))


def kept(entries: DataFrame) -> DataFrame:
    """JSON documents among :func:`archive_entries`, one per (archive, folder, base name).

    Roster archives keep ``json/acteur/`` (folder 'acteur') and
    ``json/organe/`` (folder 'organe') entries; vote archives keep every
    ``json/`` entry (folder 'vote').  Of two entries with the same base name
    the later one in directory order wins.
    """
    name = F.col("entry_name")
    roster = F.col("path").contains("/roster_")
    votes = F.col("path").contains("/votes_")
    folder = (
        F.when(roster & name.startswith("json/acteur/"), F.lit("acteur"))
        .when(roster & name.startswith("json/organe/"), F.lit("organe"))
        .when(votes, F.lit("vote"))
    )
    e = entries.filter(F.col("content").isNotNull()).withColumn("folder", folder).filter(F.col("folder").isNotNull()) \
        .withColumn("base_name", base_name(name))
    return (
        e.groupBy("archive_id", "folder", "base_name")
        .agg(F.max_by(F.struct("entry_name", "content"), F.col("entry_index")).alias("e"))
        .select("archive_id", "folder", "base_name", "e.entry_name", "e.content")
    )


def damaged(entries: DataFrame) -> DataFrame:
    """Archives that could not be opened (``entry_name`` null) and damaged entries of others, with the error."""
    return entries.filter(F.col("error").isNotNull()).select("archive_id", "path", "entry_name", "error")


def kept_entries(archives: DataFrame) -> DataFrame:
    """The JSON documents of ``archives``; see :func:`kept`."""
    return kept(archive_entries(archives))


def unreadable(archives: DataFrame) -> DataFrame:
    """What could not be read of ``archives``; see :func:`damaged`."""
    return damaged(archive_entries(archives))
