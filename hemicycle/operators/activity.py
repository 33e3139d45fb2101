"""Member, roll-call and chamber activity over individual votes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hemicycle.operators.groups import count_if, position_counts
from hemicycle.operators.pairs import EXPRESSED


def member_participation(votes: DataFrame) -> DataFrame:
    """Roll calls per member, split into expressed and non-votes, with first and last dates.

    Distinct counts are computed in two aggregates, first per (member, roll
    call), then per member, rather than as several DISTINCT aggregates.
    """
    v = votes.filter(F.col("acteurRef").isNotNull())
    per_call = v.groupBy("acteurRef", "uid_scrutin").agg(
        count_if(F.col("vote_position").isin(EXPRESSED)).alias("e"),
        count_if(F.col("vote_position") == "nonVotant").alias("nv"),
        count_if(F.col("parDelegation") == F.lit(True)).alias("d"),
        F.min("dateScrutin").alias("lo"), F.max("dateScrutin").alias("hi"),
    )
    return per_call.groupBy("acteurRef").agg(
        F.count("uid_scrutin").alias("n_scrutins"),
        count_if(F.col("uid_scrutin").isNotNull() & (F.col("e") > 0)).alias("n_expressed"),
        count_if(F.col("uid_scrutin").isNotNull() & (F.col("nv") > 0)).alias("n_non_votant"),
        F.sum("d").cast("bigint").alias("n_delegated"),
        F.min("lo").alias("first_date"), F.max("hi").alias("last_date"),
    )


def member_monthly_activity(votes: DataFrame) -> DataFrame:
    """Roll calls and rows by position per member and month."""
    v = votes.filter(F.col("acteurRef").isNotNull() & F.col("dateScrutin").isNotNull()) \
        .withColumn("month", F.trunc("dateScrutin", "month"))
    counts = position_counts(v, ["acteurRef", "month"])
    calls = v.filter(F.col("uid_scrutin").isNotNull()).groupBy("acteurRef", "month", "uid_scrutin").count() \
        .groupBy("acteurRef", "month").agg(F.count(F.lit(1)).alias("n_scrutins"))
    return counts.join(calls, ["acteurRef", "month"], "left").select(
        "acteurRef", "month", F.coalesce("n_scrutins", F.lit(0)).cast("bigint").alias("n_scrutins"),
        "n_pour", "n_contre", "n_abstention", "n_non_votant")


def chamber_attendance(chamber_votes: DataFrame) -> DataFrame:
    """Roll calls per chamber and month and the mean and largest number of members taking part."""
    v = chamber_votes.filter(F.col("chamber").isNotNull() & F.col("dateScrutin").isNotNull()
                             & F.col("uid_scrutin").isNotNull())
    per_call = (
        v.groupBy("chamber", F.trunc("dateScrutin", "month").alias("month"), "uid_scrutin")
        .agg(F.count_distinct("acteurRef").alias("members"))
    )
    return per_call.groupBy("chamber", "month").agg(
        F.count(F.lit(1)).alias("n_scrutins"),
        F.avg("members").alias("mean_members"),
        F.max("members").cast("bigint").alias("max_members"),
    )


def group_switch_history(votes: DataFrame) -> DataFrame:
    """Dates on which a member's day group differs from the previous voting day's.

    Rows are first reduced to one per (member, date), so the ordered window
    per member holds at most one row per voting day.
    """
    days = (
        votes.filter(F.col("acteurRef").isNotNull() & F.col("organeRef_groupe").isNotNull()
                     & F.col("dateScrutin").isNotNull())
        .groupBy("acteurRef", "dateScrutin").agg(F.min("organeRef_groupe").alias("day_group"))
    )
    w = Window.partitionBy("acteurRef").orderBy("dateScrutin")
    return (
        days.withColumn("from_group", F.lag("day_group").over(w))
        .filter(F.col("from_group").isNotNull() & (F.col("from_group") != F.col("day_group")))
        .select("acteurRef", F.col("dateScrutin").alias("change_date"), "from_group",
                F.col("day_group").alias("to_group"))
    )


def scrutin_summary(votes: DataFrame) -> DataFrame:
    """Per roll call: date, title, rows by position, members and delegated rows."""
    p = F.col("vote_position")
    per_member = votes.groupBy("uid_scrutin", "acteurRef").agg(
        F.max("dateScrutin").alias("dateScrutin"), F.max("titre").alias("titre"),
        count_if(p == "pour").alias("n_pour"), count_if(p == "contre").alias("n_contre"),
        count_if(p == "abstention").alias("n_abstention"), count_if(p == "nonVotant").alias("n_non_votant"),
        F.count(F.lit(1)).alias("n_rows"), count_if(F.col("parDelegation") == F.lit(True)).alias("n_delegated"),
    )
    sums = ["n_pour", "n_contre", "n_abstention", "n_non_votant", "n_rows"]
    return per_member.groupBy("uid_scrutin").agg(
        F.max("dateScrutin").alias("dateScrutin"), F.max("titre").alias("titre"),
        *[F.sum(c).cast("bigint").alias(c) for c in sums],
        F.count("acteurRef").alias("n_members"),
        F.sum("n_delegated").cast("bigint").alias("n_delegated"),
    )


def duplicate_ballots(votes: DataFrame) -> DataFrame:
    """Members listed more than once in a roll call, with their distinct positions.

    The position set holds at most the four position names.
    """
    return (
        votes.filter(F.col("acteurRef").isNotNull())
        .groupBy("uid_scrutin", "acteurRef")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_set("vote_position")).alias("positions"))
        .filter(F.col("n_rows") >= 2)
        .withColumn("conflicting", F.size("positions") >= 2)
    )


def missing_member_refs(votes: DataFrame, members: DataFrame) -> DataFrame:
    """Member ids with votes but no member record."""
    v = votes.filter(F.col("acteurRef").isNotNull()).join(
        members.select(F.col("uid").alias("acteurRef")), "acteurRef", "left_anti")
    per_call = v.groupBy("acteurRef", "uid_scrutin").agg(
        F.count(F.lit(1)).alias("n"), F.min("dateScrutin").alias("lo"), F.max("dateScrutin").alias("hi"))
    return per_call.groupBy("acteurRef").agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.count("uid_scrutin").alias("n_scrutins"),
        F.min("lo").alias("first_date"), F.max("hi").alias("last_date"))


def group_membership_check(votes: DataFrame, members: DataFrame) -> DataFrame:
    """Members whose declared group differs from the group of their last voting day."""
    days = (
        votes.filter(F.col("acteurRef").isNotNull() & F.col("dateScrutin").isNotNull()
                     & F.col("organeRef_groupe").isNotNull())
        .groupBy("acteurRef", "dateScrutin").agg(F.min("organeRef_groupe").alias("g"))
    )
    last = days.groupBy("acteurRef").agg(
        F.max("dateScrutin").alias("last_vote_date"), F.max_by("g", "dateScrutin").alias("vote_group"))
    m = members.select(F.col("uid").alias("acteurRef"), "id_gp")
    return (
        last.join(m, "acteurRef")
        .filter(F.col("id_gp").isNull() | (F.col("id_gp") != F.col("vote_group")))
        .select("acteurRef", "id_gp", "vote_group", "last_vote_date")
    )


def enrichment_coverage(votes: DataFrame, members: DataFrame, bodies: DataFrame) -> DataFrame:
    """Per voting group: rows, rows matching a member, a group, and a member with a party."""
    m = members.select(F.col("uid").alias("_m"), F.lit(True).alias("_mf"),
                       F.col("id_par_pol").isNotNull().alias("_pk"))
    b = bodies.select(F.col("uid").alias("_b"), F.lit(True).alias("_bf"))
    j = votes.join(m, votes["acteurRef"] == m["_m"], "left").join(b, votes["organeRef_groupe"] == b["_b"], "left")
    return j.groupBy("organeRef_groupe").agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_if(F.col("_mf")).alias("n_member_found"),
        count_if(F.col("_bf")).alias("n_group_found"),
        count_if(F.col("_pk")).alias("n_party_known"),
    )
