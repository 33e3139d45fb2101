"""Which voting groups decide roll calls, alone or together.

Documents hold no outcome: a roll call counts as adopted when more rows are for
it than against, else as rejected, ties included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.operators.groups import count_if, strict_majority


def group_sides(votes: DataFrame) -> DataFrame:
    """Rows per roll call and voting group by position, where any row of the roll call is for or against.

    Rows without a group make one of their own, as they count towards the
    outcome.  ``pour`` and ``contre`` are the roll call's sums, ``g`` has the groups,
    which are few, with their own counts.
    """
    position = F.col("vote_position")
    counts = votes.filter(F.col("uid_scrutin").isNotNull()).groupBy("uid_scrutin", "organeRef_groupe").agg(
        *[count_if(position == p).alias(p) for p in ("pour", "contre", "abstention")])
    return counts.groupBy("uid_scrutin").agg(
        F.sum("pour").alias("pour"), F.sum("contre").alias("contre"),
        F.collect_list(F.struct("organeRef_groupe", *[F.col(p).alias(f"own_{p}") for p in ("pour", "contre", "abstention")])).alias("g"),
    ).filter(F.col("pour") + F.col("contre") > 0).withColumn("adopted", F.col("pour") > F.col("contre"))


def pivotal_groups(votes: DataFrame) -> DataFrame:
    """Per voting group, in how many roll calls the outcome would be another one without its votes."""
    own = group_sides(votes).select("pour", "contre", "adopted", F.inline("g")).filter(
        F.col("organeRef_groupe").isNotNull() & (F.col("own_pour") + F.col("own_contre") > 0))
    without = F.col("pour") - F.col("own_pour") > F.col("contre") - F.col("own_contre")
    return own.groupBy("organeRef_groupe").agg(
        F.count(F.lit(1)).alias("n_scrutins"), count_if(without != F.col("adopted")).alias("n_pivotal")) \
        .withColumn("share", F.col("n_pivotal") / F.col("n_scrutins"))


def winning_coalitions(rows: DataFrame) -> DataFrame:
    """Per chamber and outcome, how often each set of groups had its majorities on the winning side.

    ``rows`` are vote rows with ``chamber``, ``landed_at`` and ``file_id``; chamber and
    date are those of the document landed last.
    """
    won = F.when(F.col("adopted"), "pour").otherwise("contre")
    side = F.filter("g", lambda g: g["organeRef_groupe"].isNotNull()
                    & F.coalesce(strict_majority(g["own_pour"], g["own_contre"], g["own_abstention"]) == won, F.lit(False)))
    sets = group_sides(rows).select("uid_scrutin", "adopted", F.array_sort(F.transform(side, lambda g: g["organeRef_groupe"])).alias("groups"))
    headers = rows.filter(F.col("uid_scrutin").isNotNull()).groupBy("uid_scrutin").agg(
        F.max_by(F.struct("chamber", "dateScrutin"), F.struct("landed_at", "file_id")).alias("h"))
    return sets.join(headers, "uid_scrutin").groupBy(F.col("h.chamber").alias("chamber"), "adopted", "groups").agg(
        F.count(F.lit(1)).alias("n_scrutins"), F.min("h.dateScrutin").alias("first_date"), F.max("h.dateScrutin").alias("last_date")
    ).select("chamber", "adopted", F.array_join("groups", ",").alias("coalition"), F.size("groups").alias("n_groups"),
             "n_scrutins", "first_date", "last_date")
