"""Ranks over a whole table without a window that holds all of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemicycle.sources.storage import cut_lineage

ROW_BITS = 33   # monotonically increasing ids hold the partition above these bits


def with_rank(rows: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``rows`` with their 1-based place in ``order`` as ``name``.

    Rows are dealt to partitions by ranges of ``order`` and sorted there, so a
    row's rank is its place in its partition plus the sizes of the partitions
    before it.  Only those sizes, one row per partition, meet in one task.
    ``order`` should tell all rows apart; equal rows get any of their ranks and
    all land in one partition.
    """
    place, part = "_place", "_part"
    dealt = cut_lineage(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                        .withColumn(place, F.monotonically_increasing_id()))
    number = F.shiftright(place, ROW_BITS)
    sizes = dealt.groupBy(number.alias(part)).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select(part, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    return (
        dealt.withColumn(part, number).join(F.broadcast(firsts), part)
        .withColumn(name, F.col("_before") + F.col(place) - F.shiftleft(part, ROW_BITS) + 1)
        .drop(place, part, "_before")
    )
