"""Differences between two states of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def multiset_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows to 'delete' from ``before`` and to 'insert' to get ``after``, in ``op``.

    Repeated rows count, and null equals null.
    """
    signed = before.withColumn("_n", F.lit(-1)).unionByName(after.withColumn("_n", F.lit(1)))
    change = signed.groupBy(*before.columns).agg(F.sum("_n").cast("int").alias("_n")).filter(F.col("_n") != 0)
    op = F.when(F.col("_n") > 0, "insert").otherwise("delete")
    return change.select(F.explode(F.array_repeat(op, F.abs("_n"))).alias("op"), *before.columns)
