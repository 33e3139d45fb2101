"""One record per member for publication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.operators import activity, groups, pairs


def closest_allies(counts: DataFrame, members: DataFrame) -> DataFrame:
    """Per member, who of another party voted alike with them most often; ties go to the smaller id."""
    parties = members.filter(F.col("id_par_pol").isNotNull()).select("uid", "id_par_pol")
    for n in ("1", "2"):
        counts = counts.join(parties.toDF(f"acteur{n}", f"parti{n}"), f"acteur{n}")
    across = counts.filter(F.col("parti1") != F.col("parti2"))

    def ally(own: str, other: str) -> DataFrame:
        return across.select(F.col(own).alias("uid"), F.struct(
            (-F.col("nb_votes_semblables")).alias("fewest"), F.col(other).alias("uid"), F.col("nb_votes_tot").alias("tot")).alias("ally"))

    best = ally("acteur1", "acteur2").unionByName(ally("acteur2", "acteur1")).groupBy("uid").agg(F.min("ally").alias("ally"))
    return best.select("uid", F.col("ally.uid").alias("ally_uid"), (-F.col("ally.fewest")).alias("ally_semblables"), F.col("ally.tot").alias("ally_tot"))


def member_profiles(votes: DataFrame, members: DataFrame, bodies: DataFrame) -> DataFrame:
    """Names, group, party, participation, loyalty and closest ally of every member.

    All three tables are read several times.
    """
    def labels(kind: str, key: str, name: str) -> DataFrame:
        return bodies.filter(F.col("codeType") == kind).select(F.col("uid").alias(key), F.col("libelle").alias(name))

    took_part = activity.member_participation(votes).select(F.col("acteurRef").alias("uid"), "n_scrutins", "first_date", "last_date")
    loyal = groups.member_group_loyalty(votes).select(F.col("acteurRef").alias("uid"), "loyalty")
    allies = closest_allies(pairs.pair_counts(votes, include_zero=False), members)
    found = members.join(labels("GP", "id_gp", "gp_libelle"), "id_gp", "left").join(labels("PARPOL", "id_par_pol", "parti_libelle"), "id_par_pol", "left")
    for part in (took_part, loyal, allies):
        found = found.join(part, "uid", "left")
    return found.select("uid", "prenom", "nom", "profession", "id_gp", "gp_libelle", "id_par_pol", "parti_libelle",
                        F.coalesce("n_scrutins", F.lit(0)).cast("long").alias("n_scrutins"), "first_date", "last_date", "loyalty",
                        "ally_uid", "ally_semblables", "ally_tot")
