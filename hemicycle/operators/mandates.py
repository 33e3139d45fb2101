"""Groups, parties and seats that members' mandates named on a day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemicycle.operators import flatten
from hemicycle.operators.groups import count_if, group_positions


def dated_references(mandates: Column, organ_type: str) -> Column:
    """Mandates of one type as an array that sorts by precedence, each with its last ``PO`` reference.

    The later start counts first (no start: earliest), then the earlier end (no
    end: latest), then the later place in the document.  Nulls sort lowest.
    """
    fields = F.transform(
        F.filter(mandates, lambda m: m["typeOrgane"] == F.lit(organ_type)),
        lambda m: F.struct(m["dateDebut"].alias("start"), (-F.unix_date(m["dateFin"])).alias("end"), m["ordinal"].alias("ordinal"),
                           F.try_element_at(F.filter(m["organe_refs"], lambda r: r.startswith("PO")), F.lit(-1)).alias("ref")))
    return F.filter(fields, lambda m: m["ref"].isNotNull())


def in_force(references: Column, day: Column) -> Column:
    """The reference in force on ``day``, both end days included; null if there is none."""
    valid = F.filter(references, lambda m: (m["start"].isNull() | (m["start"] <= day))
                     & (m["end"].isNull() | (-m["end"] >= F.unix_date(day))))
    return F.array_max(valid)["ref"]


NO_BEGINNING = -1_000_000   # day number before every date a document can hold


def end_days(references: Column) -> Column:
    """Day numbers on which what is in force may change, ascending; the first one is ``NO_BEGINNING``."""
    starts = F.transform(references, lambda m: F.unix_date(m["start"]))
    after = F.transform(references, lambda m: 1 - m["end"])
    return F.array_compact(F.concat(F.array(F.lit(NO_BEGINNING)), starts, after))


def runs_between(points: Column, value) -> Column:
    """The stretches of days that ``points`` cut, as ``first`` and ``last`` day number (null: no end) and ``value(day)``."""
    days = F.array_sort(F.array_distinct(points))
    return F.transform(days, lambda day, i: F.struct(
        day.alias("first"), (F.try_element_at(days, (i + 2).cast("int")) - 1).alias("last"), value(F.date_from_unix_date(day)).alias("value")))


def daily_counts(runs: DataFrame, keys: list[str]) -> DataFrame:
    """How many ``runs`` (``first``, ``last``) hold each day, as the day numbers ``day`` on which it changes and ``change``."""
    edges = F.array(F.struct(F.col("first").alias("day"), F.lit(1).alias("change")), F.struct((F.col("last") + 1).alias("day"), F.lit(-1).alias("change")))
    return runs.select(*keys, F.inline(edges)).filter(F.col("day").isNotNull()).groupBy(*keys, "day").agg(
        F.sum("change").alias("change")).filter(F.col("change") != 0)


def member_terms(member_docs: DataFrame) -> DataFrame:
    """``uid`` and ``mandates`` of current member documents."""
    doc = F.col("doc")
    return flatten.parsed(member_docs).select(flatten.at(doc, "$.acteur.uid['#text']").alias("uid"), flatten.member_mandates(doc).alias("mandates"))


def seat_history(terms: DataFrame) -> DataFrame:
    """Stretches of days with the same number of members, per voting group.

    ``terms`` come from :func:`member_terms`.  A member counts in the group that a
    vote of theirs on that day would be given.
    """
    group = dated_references(F.col("mandates"), "GP")
    runs = terms.select(group.alias("gp")).select(F.inline(runs_between(end_days(F.col("gp")), lambda day: in_force(F.col("gp"), day))))
    changes = daily_counts(runs.filter(F.col("value").isNotNull()).withColumnRenamed("value", "organeRef_groupe"), ["organeRef_groupe"])
    days = Window.partitionBy("organeRef_groupe").orderBy("day")
    day = F.col("day")
    return changes.select(
        "organeRef_groupe", F.when(day > NO_BEGINNING, F.date_from_unix_date(day.cast("int"))).alias("from_date"),
        F.date_from_unix_date((F.lead("day").over(days) - 1).cast("int")).alias("to_date"), F.sum("change").over(days).alias("n_members"),
    ).filter(F.col("n_members") > 0)


def full_attendance(rows: DataFrame, terms: DataFrame) -> DataFrame:
    """Per roll call, its outcome and the one it had if absent members had voted like their groups.

    ``rows`` are vote rows with ``chamber``, ``landed_at`` and ``file_id``, ``terms`` come
    from :func:`member_terms`; both are read several times.  Absent members are
    never listed: their number per group is that of the chamber's members on that
    day less those who took part.
    """
    known = rows.filter(F.col("uid_scrutin").isNotNull())
    calls = known.groupBy("uid_scrutin").agg(
        F.max_by(F.struct("chamber", "dateScrutin"), F.struct("landed_at", "file_id")).alias("h"),
        count_if(F.col("vote_position") == "pour").alias("pour"), count_if(F.col("vote_position") == "contre").alias("contre"),
    ).select("uid_scrutin", "h.*", "pour", "contre").filter(F.col("chamber").isNotNull() & F.col("dateScrutin").isNotNull())

    seats = F.filter("mandates", lambda m: m["typeOrgane"] == "ASSEMBLEE")
    seated = terms.withColumn("gp", dated_references(F.col("mandates"), "GP")).select(
        "uid", "gp", F.explode(F.array_distinct(F.flatten(F.transform(seats, lambda m: m["organe_refs"])))).alias("chamber"), seats.alias("seats")
    ).withColumn("seats", F.transform(F.filter("seats", lambda m: F.array_contains(m["organe_refs"], F.col("chamber"))), lambda m: F.struct(
        m["dateDebut"].alias("start"), (-F.unix_date(m["dateFin"])).alias("end"), F.lit("seat").alias("ref"))))

    def group_on(day: Column) -> Column:
        """The group of a member of the chamber on ``day``, '' without one; null if they are no member."""
        return F.when(in_force(F.col("seats"), day).isNotNull(), F.coalesce(in_force(F.col("gp"), day), F.lit("")))

    runs = seated.select("chamber", F.inline(runs_between(F.concat(end_days(F.col("seats")), end_days(F.col("gp"))), group_on)))
    changes = daily_counts(runs.filter(F.col("value").isNotNull()).withColumnRenamed("value", "group"), ["chamber", "group"])
    dates = calls.select("chamber", F.unix_date("dateScrutin").alias("day")).distinct()
    asked = changes.select("chamber", "group").distinct().join(dates, "chamber").withColumn("change", F.lit(None).cast("long"))
    upto = Window.partitionBy("chamber", "group").orderBy("day")   # rows of the same day count
    members = changes.unionByName(asked).withColumn("members", F.sum("change").over(upto)).filter(F.col("change").isNull())

    took_part = known.select("uid_scrutin", F.col("acteurRef").alias("uid")).distinct().join(calls, "uid_scrutin").join(
        seated, ["uid", "chamber"]).select("uid_scrutin", group_on(F.col("dateScrutin")).alias("group"))
    present = took_part.filter(F.col("group").isNotNull()).groupBy("uid_scrutin", "group").agg(F.count(F.lit(1)).alias("present"))
    majorities = group_positions(known).select("uid_scrutin", F.col("organeRef_groupe").alias("group"), "majority")
    absent = F.col("members") - F.coalesce("present", F.lit(0))
    added = calls.withColumn("day", F.unix_date("dateScrutin")).join(members, ["chamber", "day"]).join(
        present, ["uid_scrutin", "group"], "left").join(majorities, ["uid_scrutin", "group"], "left").groupBy("uid_scrutin").agg(
        F.sum(absent).alias("n_absent"), *[F.sum(F.when(F.col("majority") == p, absent)).alias(f"added_{p}") for p in ("pour", "contre")])
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_absent", "added_pour", "added_contre")]
    return calls.join(added, "uid_scrutin", "left").select("uid_scrutin", "pour", "contre", *counts).select(
        "uid_scrutin", "n_absent", "added_pour", "added_contre", (F.col("pour") > F.col("contre")).alias("adopted"),
        (F.col("pour") + F.col("added_pour") > F.col("contre") + F.col("added_contre")).alias("adopted_full"),
    ).withColumn("changed", F.col("adopted") != F.col("adopted_full"))


def votes_as_of(votes: DataFrame, member_docs: DataFrame) -> DataFrame:
    """``votes`` with ``id_gp_at_vote`` and ``id_par_pol_at_vote``, the group and party on the day of the vote.

    ``member_docs`` has the current document of every member.  A member's
    mandates stay together in one row, so each vote meets one row and is neither
    repeated nor lost, however many mandates overlap.
    """
    mandates = F.col("mandates")
    terms = member_terms(member_docs).select(
        F.col("uid").alias("_uid"), dated_references(mandates, "GP").alias("_gp"), dated_references(mandates, "PARPOL").alias("_par_pol"))
    day = F.col("dateScrutin")
    return votes.join(terms, votes["acteurRef"] == terms["_uid"], "left").select(
        *votes.columns, F.when(day.isNotNull(), in_force(F.col("_gp"), day)).alias("id_gp_at_vote"),
        F.when(day.isNotNull(), in_force(F.col("_par_pol"), day)).alias("id_par_pol_at_vote"))
