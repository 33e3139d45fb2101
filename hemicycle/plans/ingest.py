"""Ingest jobs: landed files to flattened, conformed and enriched tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.operators import conform, deltas, enrich, fields, flatten, mandates
from hemicycle.sources import landing
from hemicycle.sources.storage import folder_key, output_path, publish, published, written

MEMBER_CARRY = ["file_id", "path", "landed_at"]

# DuckDB SQL over the landed tables stating what the jobs below return; the
# tests run it beside the Spark jobs and compare the results row for row.
VOTE_FLATTEN_SQL = Path(__file__).with_name("vote_flatten.sql").read_text()
DOC_PATH_FILTERS_SQL = Path(__file__).with_name("doc_path_filters.sql").read_text()
BODY_ROWS_SQL = Path(__file__).with_name("body_rows.sql").read_text()
MEMBER_ROWS_SQL = Path(__file__).with_name("member_rows.sql").read_text()
MEMBER_FIELDS_SQL = "uid, prenom, nom, profession, catSocPro, uri_hatvp, id_gp, id_par_pol, nb_mandats"
MEMBER_FLATTEN_SQL = (f"WITH member_rows AS (\n{MEMBER_ROWS_SQL}\n)\n"
                      f"SELECT file_id, path, {MEMBER_FIELDS_SQL} FROM member_rows")
# Latest accepted row per member uid, names and profession trimmed of U+0020 only.
MEMBER_CONFORM_CTES = f"""member_rows AS (
{MEMBER_ROWS_SQL}
), member_conform AS (
  SELECT uid, trim(prenom, ' ') AS prenom, trim(nom, ' ') AS nom, trim(profession, ' ') AS profession,
    catSocPro, uri_hatvp, id_gp, id_par_pol, nb_mandats, file_id FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY landed_at DESC, file_id DESC) AS rn
    FROM member_rows WHERE uid IS NOT NULL)
  WHERE rn = 1
)"""
MEMBER_CONFORM_SQL = f"WITH {MEMBER_CONFORM_CTES}\nSELECT * FROM member_conform"
BODY_FIELDS_SQL = "uid, codeType, libelle, libelleAbrege, libelleAbrev, regime, legislature, region, departement"
BODY_FLATTEN_SQL = f"WITH body_rows AS (\n{BODY_ROWS_SQL}\n)\nSELECT file_id, path, {BODY_FIELDS_SQL} FROM body_rows"


# Latest landed row per body uid.
BODY_CONFORM_CTES = f"""body_rows AS (
{BODY_ROWS_SQL}
), body_conform AS (
  SELECT {BODY_FIELDS_SQL}, file_id FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY landed_at DESC, file_id DESC) AS rn FROM body_rows)
  WHERE rn = 1
)"""


def over_body_conform(tail: str) -> str:
    """SQL with the body table as relation ``body_conform``, followed by ``tail``."""
    return f"WITH {BODY_CONFORM_CTES}\n{tail}"


BODY_CONFORM_SQL = over_body_conform("SELECT * FROM body_conform")


def over_vote_flatten(tail: str) -> str:
    """SQL with the flattened votes as relation ``vote_flatten``, followed by ``tail``.

    ``tail`` is a SELECT, or further common table expressions starting with a comma.
    """
    return f"WITH vote_flatten AS (\n{VOTE_FLATTEN_SQL.rstrip()}\n)\n{tail}"


# Jobs named like their table write it and return it as read back; the others
# only describe its rows, for use in further plans.  Those that start from
# flattened documents take them as an argument too, if they are there already.

Store = Callable[[DataFrame], DataFrame]


def member_flattened(spark: SparkSession, folder: str, *, store: Store | None = None) -> flatten.Flattened:
    docs = landing.current_documents(landing.read_landing(spark, folder, "member"))
    return flatten.flatten_members(docs, MEMBER_CARRY, store=store)


def member_rows(spark: SparkSession, folder: str, flattened: flatten.Flattened | None = None) -> DataFrame:
    """Typed member rows, one per accepted current member document."""
    return (flattened or member_flattened(spark, folder)).rows.select("file_id", "path", *flatten.MEMBER_COLUMNS)


def split_rejected(folder: str, name: str, rows: DataFrame, columns: list[str], names: list[str] | None = None) -> DataFrame:
    """Write accepted rows as table ``name`` and rejected documents as its quarantine, both from one parse."""
    rows = written(rows, name)
    table, quarantine = (output_path(rows.sparkSession, "tables", folder_key(folder), n) for n in (name, f"{name}_quarantine"))
    return publish({
        table: rows.filter(F.col("reason").isNull()).select(columns),
        quarantine: rows.filter(F.col("reason").isNotNull()).select(*(names or ["file_id", "path"]), "reason")})[table]


def member_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """The formatted member table, one row per accepted current member document, with its quarantine."""
    docs = landing.current_documents(landing.read_landing(spark, folder, "member"))
    return split_rejected(folder, "member_flatten", flatten.all_members(docs, ["file_id", "path"]),
                          ["file_id", "path", *flatten.MEMBER_COLUMNS])


def body_rows(spark: SparkSession, folder: str) -> DataFrame:
    docs = landing.current_documents(landing.read_landing(spark, folder, "body"), exclude_zone_identifier=True)
    return flatten.flatten_bodies(docs, ["file_id", "path", "landed_at"])


def body_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """The formatted table of groups and parties; an unreadable document fails the job and leaves the old table."""
    return published(folder, "body_flatten", body_rows(spark, folder).select("file_id", "path", *flatten.BODY_COLUMNS))


def vote_flattened(spark: SparkSession, folder: str, carry: tuple[str, ...] = ("file_id", "path"), *,
                   store: Store | None = None) -> flatten.Flattened:
    docs = landing.current_documents(landing.read_landing(spark, folder, "vote"))
    return flatten.flatten_votes(docs, list(carry), store=store)


def vote_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """The votes table, one typed row per voter entry of every accepted current vote document, with its quarantine."""
    docs = landing.current_documents(landing.read_landing(spark, folder, "vote"))
    rows = flatten.all_votes(docs, ["file_id", "path"])
    voters = rows.filter(F.col("vote_position").isNotNull() | F.col("reason").isNotNull())
    return split_rejected(folder, "vote_flatten", voters, ["file_id", *flatten.VOTE_COLUMNS])


def votes(spark: SparkSession, folder: str) -> DataFrame:
    """The votes table's rows (vote columns only)."""
    return vote_flattened(spark, folder, ()).rows


def rejected_documents(spark: SparkSession, folder: str, members: flatten.Flattened | None = None,
                       votes: flatten.Flattened | None = None) -> DataFrame:
    """Every current member or vote document the flatten jobs reject, with the reason."""
    m, v = ((found or flattened(spark, folder)).quarantine.select(F.lit(source).alias("source"), "file_id", "path", "reason")
            for source, found, flattened in (("member", members, member_flattened), ("vote", votes, vote_flattened)))
    return m.unionByName(v)


def doc_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The table of rejected member and vote documents."""
    return published(folder, "doc_quarantine", rejected_documents(spark, folder))


def doc_path_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Classification of every landed row: read by the jobs, and current version of its path."""
    return landing.classify_paths(spark, folder)


def json_field_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every field of the landed documents, superseded ones included, with its value types and counts."""
    documents = [landing.read_landing(spark, folder, source).filter(landing.is_document_path(F.col("path"))).select(
        F.lit(source).alias("source"), "landed_at", "content") for source in landing.LANDING_TABLES]
    return fields.field_inventory(documents[0].unionByName(documents[1]).unionByName(documents[2]))


def members(spark: SparkSession, folder: str, flattened: flatten.Flattened | None = None) -> DataFrame:
    """One row per member uid from its latest landed accepted document."""
    return conform.conform_members((flattened or member_flattened(spark, folder)).rows)


def member_conform(spark: SparkSession, folder: str) -> DataFrame:
    """The member table."""
    return published(folder, "member_conform", members(spark, folder))


def bodies(spark: SparkSession, folder: str, rows: DataFrame | None = None) -> DataFrame:
    """One row per group or party uid from its latest landed document."""
    return conform.conform_bodies(body_rows(spark, folder) if rows is None else rows).select(
        "uid", *[c for c in flatten.BODY_COLUMNS if c != "uid"], "file_id")


def body_conform(spark: SparkSession, folder: str) -> DataFrame:
    """The table of groups and parties."""
    return published(folder, "body_conform", bodies(spark, folder))


def enriched_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vote with its member and voting-group attributes."""
    return enrich.enrich_votes(votes(spark, folder), members(spark, folder), bodies(spark, folder))


def votes_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """The table of enriched votes."""
    return published(folder, "votes_enriched", enriched_votes(spark, folder))


def votes_delta_export(spark: SparkSession, folder: str, since: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """The table of rows to delete and insert to bring a copy of the votes from ``since`` (UTC) up to date.

    Documents that were current then and are now cancel out, so only the others are flattened.
    """
    landed = landing.read_landing(spark, folder, "vote")
    moment = F.timestamp_micros(F.lit(int(since.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)))
    before = landing.current_documents(landed.filter(F.col("landed_at") < moment))
    after = landing.current_documents(landed)
    gone = before.join(after.select("file_id"), "file_id", "left_anti")
    new = after.join(before.select("file_id"), "file_id", "left_anti")
    return published(folder, "votes_delta_export", deltas.multiset_delta(
        flatten.flatten_votes(gone, []).rows, flatten.flatten_votes(new, []).rows))


def member_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The landed document of every row of the member table."""
    return landing.read_landing(spark, folder, "member").join(members(spark, folder).select("file_id"), "file_id", "left_semi")


def votes_mandate_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every vote with the group and party that the member's mandates named on its day."""
    return mandates.votes_as_of(votes(spark, folder), member_documents(spark, folder)).select(
        "uid_scrutin", "dateScrutin", "organeRef_groupe", "acteurRef", "vote_position", "id_gp_at_vote", "id_par_pol_at_vote")


def votes_enriched_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Every vote with member attributes and all voting-group attributes."""
    return enrich.enrich_votes(votes(spark, folder), members(spark, folder), bodies(spark, folder), wide=True)
