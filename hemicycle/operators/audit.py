"""Audits across landed versions: corrected roll calls, body renames, mandates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hemicycle.operators import flatten
from hemicycle.operators.flatten import member_mandates


def corrected_scrutins(vote_docs: DataFrame) -> DataFrame:
    """Roll calls with two or more accepted landed versions, and members whose positions changed.

    ``vote_docs`` holds every landed vote row with a document name
    (file_id, path, landed_at, content), not only the current version.
    """
    headers = flatten.accepted_vote_headers(vote_docs, ["file_id", "landed_at", "content"]).filter(
        F.col("uid_scrutin").isNotNull())
    order = F.struct("landed_at", "file_id")
    versions = (
        headers.groupBy("uid_scrutin").agg(
            F.count(F.lit(1)).alias("n_versions"),
            F.min_by("file_id", order).alias("first_file_id"),
            F.max_by("file_id", order).alias("last_file_id"),
            (F.min("content") == F.max("content")).alias("identical"),
        ).filter(F.col("n_versions") >= 2)
    )
    ends = versions.select("uid_scrutin", F.col("first_file_id").alias("file_id"), F.lit(1).alias("side")).unionByName(
        versions.select("uid_scrutin", F.col("last_file_id").alias("file_id"), F.lit(2).alias("side")))
    end_docs = vote_docs.join(ends.select("file_id").distinct(), "file_id", "left_semi")
    rows = flatten.flatten_votes(end_docs, ["file_id"]).rows.filter(F.col("acteurRef").isNotNull())
    counts = (
        rows.join(ends.select("file_id", "side"), "file_id")
        .groupBy("uid_scrutin", "acteurRef", "vote_position")
        .agg(F.count(F.when(F.col("side") == 1, 1)).alias("n1"), F.count(F.when(F.col("side") == 2, 1)).alias("n2"))
    )
    # When first and last are the same file both sides count the same rows; a
    # roll call needs two different files to differ at all.
    changed = (
        counts.filter(F.col("n1") != F.col("n2"))
        .groupBy("uid_scrutin").agg(F.countDistinct("acteurRef").alias("n_changed_members"))
    )
    return versions.join(changed, "uid_scrutin", "left").select(
        "uid_scrutin", "n_versions", "first_file_id", "last_file_id", "identical",
        F.coalesce("n_changed_members", F.lit(0)).cast("bigint").alias("n_changed_members"))


def body_rename_history(body_docs: DataFrame) -> DataFrame:
    """Every change of libelle or libelleAbrev between consecutive landed versions of a body."""
    p = flatten.parsed(body_docs, strip_mark=False)
    doc = F.col("doc")
    rows = (
        p.filter(doc.isNotNull() & flatten.is_object(doc, "$.organe"))
        .select("file_id", "landed_at", *flatten.body_fields(doc)[:5])
        .filter(F.col("codeType").isin(flatten.BODY_TYPES) & F.col("uid").isNotNull())
    )
    w = Window.partitionBy("uid").orderBy("landed_at", "file_id")
    hist = rows.select(
        "uid", "file_id", "landed_at",
        F.lag("libelle").over(w).alias("old_libelle"), F.col("libelle").alias("new_libelle"),
        F.lag("libelleAbrev").over(w).alias("old_libelleAbrev"), F.col("libelleAbrev").alias("new_libelleAbrev"),
        F.row_number().over(w).alias("_n"),
    )
    return hist.filter(
        (F.col("_n") > 1) & (~F.col("old_libelle").eqNullSafe(F.col("new_libelle"))
                             | ~F.col("old_libelleAbrev").eqNullSafe(F.col("new_libelleAbrev")))
    ).drop("_n")


def mandates_of(member_docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """One row per mandate of the member documents whose file_id is in ``chosen``."""
    docs = member_docs.join(chosen.select("file_id"), "file_id", "left_semi")
    p = flatten.parsed(docs)
    doc = F.col("doc")
    return p.select(flatten.at(doc, "$.acteur.uid['#text']").alias("uid"),
                    F.inline(member_mandates(doc)))
