"""Voting-group and party statistics over individual votes.

Every statistic is a chain of partial (map-side combined) aggregates:
first per (roll call, group) or (roll call, party), then per group, so a
group holding most of the rows never meets in a single task before the
counts are reduced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemicycle.operators.pairs import EXPRESSED


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def position_counts(votes: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per position for each key: n_pour, n_contre, n_abstention, n_non_votant."""
    p = F.col("vote_position")
    return votes.groupBy(*keys).agg(
        count_if(p == "pour").alias("n_pour"),
        count_if(p == "contre").alias("n_contre"),
        count_if(p == "abstention").alias("n_abstention"),
        count_if(p == "nonVotant").alias("n_non_votant"),
    )


def strict_majority(pour: Column, contre: Column, abstention: Column) -> Column:
    """The expressed position with strictly the most rows; null on a tie or when all are zero."""
    top = F.greatest(pour, contre, abstention)
    n_top = sum(((c == top).cast("int") for c in (pour, contre, abstention)), F.lit(0))
    return (
        F.when((top == 0) | (n_top > 1), F.lit(None).cast("string"))
        .when(pour == top, F.lit("pour"))
        .when(contre == top, F.lit("contre"))
        .otherwise(F.lit("abstention"))
    )


def group_positions(votes: DataFrame) -> DataFrame:
    """Counts and majority position per (roll call, voting group)."""
    counts = position_counts(votes.filter(F.col("organeRef_groupe").isNotNull()),
                             ["uid_scrutin", "organeRef_groupe"])
    return counts.withColumn("majority", strict_majority(F.col("n_pour"), F.col("n_contre"), F.col("n_abstention")))


def _share_per(votes: DataFrame, keys: list[str]) -> DataFrame:
    counts = position_counts(votes.filter(F.col("vote_position").isin(EXPRESSED)), keys)
    top = F.greatest("n_pour", "n_contre", "n_abstention")
    return counts.withColumn("share", top / (F.col("n_pour") + F.col("n_contre") + F.col("n_abstention")))


def group_cohesion(votes: DataFrame) -> DataFrame:
    """Mean and least share of expressed votes following the group's top position."""
    shares = _share_per(votes.filter(F.col("organeRef_groupe").isNotNull()), ["organeRef_groupe", "uid_scrutin"])
    return shares.groupBy("organeRef_groupe").agg(
        F.count(F.lit(1)).alias("n_scrutins"),
        F.avg("share").alias("cohesion"),
        F.min("share").alias("min_share"),
    )


def party_cohesion(enriched: DataFrame) -> DataFrame:
    """Cohesion of each party's members across groups, from enriched votes."""
    v = enriched.filter(F.col("depute_id_par_pol").isNotNull() & F.col("vote_position").isin(EXPRESSED)) \
        .withColumnRenamed("depute_id_par_pol", "parti_id")
    shares = _share_per(v, ["parti_id", "uid_scrutin"]).groupBy("parti_id").agg(
        F.count(F.lit(1)).alias("n_scrutins"), F.avg("share").alias("cohesion"))
    members = v.filter(F.col("acteurRef").isNotNull()).groupBy("parti_id").agg(
        F.countDistinct("acteurRef").alias("n_members"))
    return shares.join(members, "parti_id", "left").select(
        "parti_id", "n_scrutins", "cohesion", F.coalesce("n_members", F.lit(0)).cast("bigint").alias("n_members"))


def _expressed_ballots_with_majority(votes: DataFrame, periods: dict[str, Column], extra: list[Column] | None = None) -> DataFrame:
    """Distinct expressed votes with the group majority of each period in ``majority_<name>``; null outside the period.

    The distinct votes carry their row counts, and majorities are summed from
    these beside them.  Votes are thus read once and shuffled once, by roll call
    and group, whatever the number of periods.
    """
    p = F.col("vote_position")
    distinct = votes.filter(F.col("uid_scrutin").isNotNull() & F.col("organeRef_groupe").isNotNull() & p.isin(EXPRESSED)) \
        .repartition("uid_scrutin", "organeRef_groupe") \
        .groupBy("uid_scrutin", "organeRef_groupe", "acteurRef", "vote_position") \
        .agg(*[count_if(cond).alias(f"_n_{name}") for name, cond in periods.items()], *(extra or []))
    group = Window.partitionBy("uid_scrutin", "organeRef_groupe")
    summed = distinct.withColumns({
        f"_{name}_{x}": F.sum(F.when(p == x, F.col(f"_n_{name}")).otherwise(0)).over(group) for name in periods for x in EXPRESSED})
    return summed.filter(F.col("acteurRef").isNotNull()).withColumns({
        f"majority_{name}": F.when(F.col(f"_n_{name}") > 0, strict_majority(*[F.col(f"_{name}_{x}") for x in EXPRESSED]))
        for name in periods})


def member_loyalty_by_period(votes: DataFrame, periods: dict[str, Column]) -> DataFrame:
    """Per member and period, the distinct expressed votes with a group majority and those that follow it.

    ``periods`` names conditions on vote rows, which may overlap; only a period's
    own rows count for its majorities.  Columns: ``n_considered_<name>``, ``n_loyal_<name>``.
    """
    b = _expressed_ballots_with_majority(votes, periods)
    return b.groupBy("acteurRef").agg(*[c for name in periods for c in (
        F.count(f"majority_{name}").alias(f"n_considered_{name}"),
        count_if(F.col("vote_position") == F.col(f"majority_{name}")).alias(f"n_loyal_{name}"))])


def member_group_loyalty(votes: DataFrame) -> DataFrame:
    """Share of a member's distinct expressed votes that follow the group majority."""
    return member_loyalty_by_period(votes, {"all": F.lit(True)}).filter(F.col("n_considered_all") > 0).select(
        "acteurRef", F.col("n_considered_all").alias("n_considered"), F.col("n_loyal_all").alias("n_loyal"),
        (F.col("n_loyal_all") / F.col("n_considered_all")).alias("loyalty"))


def dissent_votes(votes: DataFrame) -> DataFrame:
    """Distinct expressed votes against the voter's group majority."""
    b = _expressed_ballots_with_majority(votes, {"all": F.lit(True)}, [F.max("dateScrutin").alias("dateScrutin")])
    return b.filter(F.col("vote_position") != F.col("majority_all")).select(
        "uid_scrutin", "acteurRef", "organeRef_groupe", "vote_position", "dateScrutin",
        F.col("majority_all").alias("group_majority"))


def delegation_share(votes: DataFrame) -> DataFrame:
    """Rows cast by delegation per voting group, and members who delegated."""
    v = votes.filter(F.col("organeRef_groupe").isNotNull())
    deleg = F.col("parDelegation") == F.lit(True)
    per_member = v.groupBy("organeRef_groupe", "acteurRef").agg(
        F.count(F.lit(1)).alias("n"), count_if(deleg).alias("d"))
    return per_member.groupBy("organeRef_groupe").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.sum("d").cast("bigint").alias("n_delegated"),
        count_if(F.col("acteurRef").isNotNull() & (F.col("d") > 0)).alias("n_members_delegating"),
    ).select("organeRef_groupe", "n_rows", "n_delegated", (F.col("n_delegated") / F.col("n_rows")).alias("share"),
             "n_members_delegating")


def group_pair_agreement(votes: DataFrame) -> DataFrame:
    """How often two groups' majority positions coincide in roll calls where both had one.

    Groups per roll call are few, so the self join is on (roll call) over
    one row per group; the pair sums are combined map-side.
    """
    v = votes.filter(F.col("organeRef_groupe").isNotNull() & F.col("vote_position").isin(EXPRESSED))
    m = group_positions(v).filter(F.col("majority").isNotNull()).select("uid_scrutin", "organeRef_groupe", "majority")
    a = m.select("uid_scrutin", F.col("organeRef_groupe").alias("groupe1"), F.col("majority").alias("m1"))
    b = m.select("uid_scrutin", F.col("organeRef_groupe").alias("groupe2"), F.col("majority").alias("m2"))
    j = a.join(b, "uid_scrutin").filter(F.col("groupe1") < F.col("groupe2"))
    return j.groupBy("groupe1", "groupe2").agg(
        F.count(F.lit(1)).alias("n_both"),
        count_if(F.col("m1") == F.col("m2")).alias("n_same"),
    ).withColumn("ratio", F.col("n_same") / F.col("n_both"))
