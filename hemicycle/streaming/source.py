"""Landing tables read as streams."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hemicycle.sources.landing import LANDING_TABLES, MOST_SPLITS_PER_CORE
from hemicycle.sources.storage import folder_key, output_path


def read_landing_stream(spark: SparkSession, folder: str, source: str, files_per_trigger: int = 256) -> DataFrame:
    """Stream the landing table of ``source``, one file or a folder of part files, oldest file first.

    A batch of one file would pay a batch's fixed cost for each file.  The files of
    a batch may be few and large, and each row group is read by one task, so
    documents are dealt out to all cores before they are parsed.
    """
    name = LANDING_TABLES[source]
    schema = spark.read.parquet(os.path.join(folder, f"{name}.parquet")).schema
    # As a pattern the path may name a file; a plain path has to be a folder.
    landed = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", files_per_trigger)
              .parquet(os.path.join(folder, f"{name}.parque[t]")))
    return landed.repartition(MOST_SPLITS_PER_CORE * spark.sparkContext.defaultParallelism, "file_id")


def stream_paths(spark: SparkSession, job: str, folder: str) -> str:
    """Output root of a streaming job for one input folder (sinks and checkpoints below it)."""
    return output_path(spark, "streams", job, folder_key(folder))


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
