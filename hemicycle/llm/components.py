"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.sources.storage import written


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id reachable over ``links`` (``left``, ``right``).

    Only linked ids have a row.  Each round gives every id the smallest root
    among its neighbours and then follows that root's own root, so the rounds
    grow with the logarithm of a component's length.  Rounds go on until
    nothing changes.  Minima are pre-aggregated before each shuffle.

    The roots are written as a table after each round.  A checkpoint would keep
    the planner's size estimate, which multiplies over joins: its digits would
    double each round, until they filled the driver's memory.
    """
    edges = written(
        links.select(F.col("left").alias("id"), F.col("right").alias("other"))
        .union(links.select(F.col("right").alias("id"), F.col("left").alias("other"))), "edges",
    )
    roots = written(edges.groupBy("id").agg(F.min("other").alias("near"))
                    .select("id", F.least("id", "near").alias("root")), "roots")
    while True:
        seen = edges.join(roots.withColumnRenamed("id", "other"), "other").groupBy("id").agg(F.min("root").alias("near"))
        hooked = roots.join(seen, "id").select("id", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        jump = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        moved = written(
            hooked.join(jump, "root", "left")
            .select("id", "old", F.least("root", F.coalesce("next", "root")).alias("root")), "roots",
        )
        roots = moved.select("id", "root")
        if moved.filter(F.col("root") != F.col("old")).isEmpty():
            return roots
