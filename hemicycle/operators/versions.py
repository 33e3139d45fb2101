"""Whether a landed document says anything new."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemicycle.functions.json import parse_document, strip_bom


def content_digest(content: Column) -> Column:
    """Equal for texts that are identical, and for JSON of the same value.

    Written from its parsed form, JSON has its keys in order and no white space
    between tokens.  Numbers with an exponent stay apart from those without.
    """
    return F.sha2(F.coalesce(F.to_json(parse_document(strip_bom(content))), content), 256)


def document_changes(versions: DataFrame) -> DataFrame:
    """``versions`` with their ``status``: 'new', 'changed' or 'unchanged' against the version before.

    Rows with one ``folder`` and ``base_name`` are versions of a document, in order of
    ``landed_at``, ``source`` and ``id``; ``digest`` comes from :func:`content_digest`.
    ``previous_source`` and ``previous_id`` name the version before, if any.
    """
    order = Window.partitionBy("folder", "base_name").orderBy("landed_at", "source", "id")
    before = F.lag(F.struct("source", "id", "digest")).over(order)
    status = F.when(F.col("before").isNull(), "new").when(F.col("before.digest") == F.col("digest"), "unchanged").otherwise("changed")
    return versions.withColumn("before", before).select(
        *versions.columns, status.alias("status"), F.col("before.source").alias("previous_source"), F.col("before.id").alias("previous_id"))
