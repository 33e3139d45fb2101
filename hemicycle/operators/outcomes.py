"""Margins and outcomes of roll calls, and how groups and members stand to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.operators.groups import count_if, group_positions
from hemicycle.operators.pairs import EXPRESSED


def scrutin_margin(rows: DataFrame) -> DataFrame:
    """Per roll call, the margin between pour and contre, and whether the delegated votes exceed it.

    ``rows`` are vote rows with ``landed_at`` and ``file_id``; date and title are
    those of the document landed last.  Votes are counted per document first: to find
    the latest title among them, Spark would sort every vote with its title.
    """
    position, header = F.col("vote_position"), ["dateScrutin", "titre"]
    documents = rows.filter(F.col("uid_scrutin").isNotNull()).groupBy("uid_scrutin", "landed_at", "file_id", *header).agg(
        count_if(position == "pour").alias("n_pour"), count_if(position == "contre").alias("n_contre"),
        count_if(F.col("parDelegation")).alias("n_delegated"))
    counted = documents.groupBy("uid_scrutin").agg(
        F.max_by(F.struct(*header), F.struct("landed_at", "file_id")).alias("h"),
        *[F.sum(n).alias(n) for n in ("n_pour", "n_contre", "n_delegated")])
    return counted.select("uid_scrutin", "h.dateScrutin", "h.titre", "n_pour", "n_contre", "n_delegated",
                          F.abs(F.col("n_pour") - F.col("n_contre")).alias("margin")) \
        .withColumn("within_delegated", F.col("margin") < F.col("n_delegated"))


def group_agreement_trend(votes: DataFrame) -> DataFrame:
    """Per pair of voting groups and month, in how many roll calls both had a majority and it was the same.

    A roll call's groups are few, so they are listed in one row and paired there.
    """
    cast = votes.filter(F.col("uid_scrutin").isNotNull() & F.col("organeRef_groupe").isNotNull() & F.col("vote_position").isin(EXPRESSED))
    months = cast.groupBy("uid_scrutin").agg(F.trunc(F.min("dateScrutin"), "month").alias("month")).filter(F.col("month").isNotNull())
    majorities = group_positions(cast).filter(F.col("majority").isNotNull()).groupBy("uid_scrutin").agg(
        F.array_sort(F.collect_list(F.struct("organeRef_groupe", "majority"))).alias("g")).join(months, "uid_scrutin")
    first = majorities.select("month", "g", F.posexplode("g").alias("place", "a"))
    pairs = first.select("month", "a", F.explode(F.slice("g", F.col("place") + 2, F.size("g"))).alias("b"))
    return pairs.groupBy(F.col("a.organeRef_groupe").alias("groupe1"), F.col("b.organeRef_groupe").alias("groupe2"), "month").agg(
        F.count(F.lit(1)).alias("n_both"), count_if(F.col("a.majority") == F.col("b.majority")).alias("n_same")) \
        .withColumn("ratio", F.col("n_same") / F.col("n_both"))


def member_winning_side(votes: DataFrame) -> DataFrame:
    """Per member, how many of their votes for or against were on the side that won.

    Documents hold no outcome: a roll call counts as adopted when more rows are
    for it than against.
    """
    cast = votes.filter(F.col("uid_scrutin").isNotNull() & F.col("vote_position").isin("pour", "contre"))
    outcome = cast.groupBy("uid_scrutin").agg(
        F.when(count_if(F.col("vote_position") == "pour") > count_if(F.col("vote_position") == "contre"), "pour").otherwise("contre").alias("won"))
    own = cast.filter(F.col("acteurRef").isNotNull()).select("uid_scrutin", "acteurRef", "vote_position").distinct()
    return own.join(outcome, "uid_scrutin").groupBy("acteurRef").agg(
        F.count(F.lit(1)).alias("n_considered"), count_if(F.col("vote_position") == F.col("won")).alias("n_won")) \
        .withColumn("share", F.col("n_won") / F.col("n_considered"))
