"""Runs of roll calls that members missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hemicycle.operators.ranking import with_rank


def absence_streaks(rows: DataFrame) -> DataFrame:
    """The longest run of consecutive roll calls of a chamber without the member, per (acteurRef, chamber).

    ``rows`` are vote rows with ``chamber``, ``numero``, ``landed_at`` and
    ``file_id``, and are read more than once.  The chamber's roll calls are
    numbered in order of time, so a run of absences is a gap between two numbers
    that a member attended: members are never paired with the roll calls they missed.
    """
    header = F.struct("landed_at", "file_id")
    calls = (
        rows.filter(F.col("uid_scrutin").isNotNull()).groupBy("uid_scrutin")
        .agg(F.max_by(F.struct("chamber", "dateScrutin", "numero"), header).alias("h")).select("uid_scrutin", "h.*")
        .filter(F.col("chamber").isNotNull() & F.col("dateScrutin").isNotNull())
        .withColumn("numero", F.col("numero").try_cast("decimal(38,10)"))
    )
    ranked = with_rank(calls, [F.col("chamber"), F.col("dateScrutin"), F.col("numero").asc_nulls_last(), F.col("uid_scrutin")])
    chambers = ranked.groupBy("chamber").agg((F.min("rank") - 1).alias("_first"), F.count(F.lit(1)).alias("n_scrutins"))
    calls = ranked.join(chambers, "chamber").select(
        "uid_scrutin", "chamber", "dateScrutin", "n_scrutins", (F.col("rank") - F.col("_first")).alias("place"))
    attended = rows.select("acteurRef", "uid_scrutin").filter(F.col("acteurRef").isNotNull()).distinct().join(calls, "uid_scrutin")
    before = F.coalesce(F.lag("place").over(Window.partitionBy("acteurRef", "chamber").orderBy("place")), F.lit(0))

    def run(length, start):
        """Sorts by length, then the earlier start."""
        return F.struct(length.alias("length"), (-start).alias("start"))

    gaps = attended.withColumn("gap", run(F.col("place") - before - 1, before + 1))
    longest = (
        gaps.groupBy("acteurRef", "chamber", "n_scrutins").agg(F.max("gap").alias("gap"), F.max("place").alias("last"))
        .withColumn("gap", F.greatest("gap", run(F.col("n_scrutins") - F.col("last"), F.col("last") + 1)))
        .select("acteurRef", "chamber", "n_scrutins", F.col("gap.length").alias("longest_absence"), (-F.col("gap.start")).alias("_from"))
        .withColumn("_to", F.col("_from") + F.col("longest_absence") - 1)
    )
    for end in ("from", "to"):
        days = calls.select("chamber", F.col("place").alias(f"_{end}"), F.col("dateScrutin").alias(f"{end}_date"))
        longest = longest.join(days, ["chamber", f"_{end}"], "left")
    some = F.col("longest_absence") > 0
    return longest.select("acteurRef", "chamber", "n_scrutins", "longest_absence",
                          *[F.when(some, F.col(c)).alias(c) for c in ("from_date", "to_date")])
