"""Group, member, roll-call and audit jobs over the flattened tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.operators import absences, activity, audit, coalitions, flatten, groups, mandates, outcomes, titles
from hemicycle.plans import ingest
from hemicycle.sources import landing
from hemicycle.sources.storage import written

# DuckDB SQL over the landed tables stating what some of the jobs below return.
SCRUTIN_SUMMARY_SQL = ingest.over_vote_flatten("""
SELECT uid_scrutin, any_value(dateScrutin) AS dateScrutin, any_value(titre) AS titre,
  count(*) FILTER (WHERE vote_position = 'pour') AS n_pour,
  count(*) FILTER (WHERE vote_position = 'contre') AS n_contre,
  count(*) FILTER (WHERE vote_position = 'abstention') AS n_abstention,
  count(*) FILTER (WHERE vote_position = 'nonVotant') AS n_non_votant,
  count(*) AS n_rows,
  count(DISTINCT acteurRef) AS n_members,
  count(*) FILTER (WHERE parDelegation) AS n_delegated
FROM vote_flatten GROUP BY uid_scrutin
""")

MEMBER_PARTICIPATION_SQL = ingest.over_vote_flatten("""
SELECT acteurRef,
  count(DISTINCT uid_scrutin) AS n_scrutins,
  count(DISTINCT uid_scrutin) FILTER (WHERE vote_position IN ('pour', 'contre', 'abstention')) AS n_expressed,
  count(DISTINCT uid_scrutin) FILTER (WHERE vote_position = 'nonVotant') AS n_non_votant,
  count(*) FILTER (WHERE parDelegation) AS n_delegated,
  min(dateScrutin) AS first_date, max(dateScrutin) AS last_date
FROM vote_flatten WHERE acteurRef IS NOT NULL GROUP BY acteurRef
""")

MEMBER_MONTHLY_ACTIVITY_SQL = ingest.over_vote_flatten("""
SELECT acteurRef, date_trunc('month', dateScrutin)::DATE AS month,
  count(DISTINCT uid_scrutin) AS n_scrutins,
  count(*) FILTER (WHERE vote_position = 'pour') AS n_pour,
  count(*) FILTER (WHERE vote_position = 'contre') AS n_contre,
  count(*) FILTER (WHERE vote_position = 'abstention') AS n_abstention,
  count(*) FILTER (WHERE vote_position = 'nonVotant') AS n_non_votant
FROM vote_flatten WHERE acteurRef IS NOT NULL AND dateScrutin IS NOT NULL
GROUP BY acteurRef, date_trunc('month', dateScrutin)::DATE
""")

GROUP_POSITION_BY_SCRUTIN_SQL = ingest.over_vote_flatten("""
, counts AS (
  SELECT uid_scrutin, organeRef_groupe,
    count(*) FILTER (WHERE vote_position = 'pour') AS n_pour,
    count(*) FILTER (WHERE vote_position = 'contre') AS n_contre,
    count(*) FILTER (WHERE vote_position = 'abstention') AS n_abstention,
    count(*) FILTER (WHERE vote_position = 'nonVotant') AS n_non_votant
  FROM vote_flatten WHERE organeRef_groupe IS NOT NULL GROUP BY uid_scrutin, organeRef_groupe
)
SELECT *, CASE
    WHEN n_pour > n_contre AND n_pour > n_abstention THEN 'pour'
    WHEN n_contre > n_pour AND n_contre > n_abstention THEN 'contre'
    WHEN n_abstention > n_pour AND n_abstention > n_contre THEN 'abstention' END AS majority
FROM counts
""")

DELEGATION_SHARE_SQL = ingest.over_vote_flatten("""
SELECT organeRef_groupe, count(*) AS n_rows, count(*) FILTER (WHERE parDelegation) AS n_delegated,
  (count(*) FILTER (WHERE parDelegation))::DOUBLE / count(*) AS share,
  count(DISTINCT acteurRef) FILTER (WHERE parDelegation) AS n_members_delegating
FROM vote_flatten WHERE organeRef_groupe IS NOT NULL GROUP BY organeRef_groupe
""")

DUPLICATE_BALLOTS_SQL = ingest.over_vote_flatten("""
SELECT uid_scrutin, acteurRef, count(*) AS n_rows,
  list_sort(list_distinct(list(vote_position))) AS positions,
  count(DISTINCT vote_position) >= 2 AS conflicting
FROM vote_flatten WHERE acteurRef IS NOT NULL
GROUP BY uid_scrutin, acteurRef HAVING count(*) >= 2
""")

# Strict majority among expressed positions per (roll call, group), ties none.
GROUP_MAJORITIES_CTE = """
, majorities AS (
  SELECT uid_scrutin, organeRef_groupe, CASE
      WHEN n_pour > n_contre AND n_pour > n_abstention THEN 'pour'
      WHEN n_contre > n_pour AND n_contre > n_abstention THEN 'contre'
      WHEN n_abstention > n_pour AND n_abstention > n_contre THEN 'abstention' END AS majority
  FROM (
    SELECT uid_scrutin, organeRef_groupe,
      count(*) FILTER (WHERE vote_position = 'pour') AS n_pour,
      count(*) FILTER (WHERE vote_position = 'contre') AS n_contre,
      count(*) FILTER (WHERE vote_position = 'abstention') AS n_abstention
    FROM vote_flatten WHERE organeRef_groupe IS NOT NULL GROUP BY uid_scrutin, organeRef_groupe)
)
"""

DISSENT_VOTES_SQL = ingest.over_vote_flatten(GROUP_MAJORITIES_CTE + """
, considered AS (
  SELECT DISTINCT v.uid_scrutin, v.acteurRef, v.organeRef_groupe, v.vote_position, v.dateScrutin, m.majority
  FROM vote_flatten v JOIN majorities m USING (uid_scrutin, organeRef_groupe)
  WHERE v.acteurRef IS NOT NULL AND v.vote_position IN ('pour', 'contre', 'abstention') AND m.majority IS NOT NULL
)
SELECT uid_scrutin, acteurRef, organeRef_groupe, vote_position, dateScrutin, majority AS group_majority
FROM considered WHERE vote_position <> majority
""")

MEMBER_GROUP_LOYALTY_SQL = ingest.over_vote_flatten(GROUP_MAJORITIES_CTE + """
, considered AS (
  SELECT DISTINCT v.uid_scrutin, v.acteurRef, v.organeRef_groupe, v.vote_position, m.majority
  FROM vote_flatten v JOIN majorities m USING (uid_scrutin, organeRef_groupe)
  WHERE v.acteurRef IS NOT NULL AND v.vote_position IN ('pour', 'contre', 'abstention') AND m.majority IS NOT NULL
)
SELECT acteurRef, count(*) AS n_considered, count(*) FILTER (WHERE vote_position = majority) AS n_loyal,
  (count(*) FILTER (WHERE vote_position = majority))::DOUBLE / count(*) AS loyalty
FROM considered GROUP BY acteurRef
""")

GROUP_COHESION_SQL = ingest.over_vote_flatten("""
, shares AS (
  SELECT organeRef_groupe, uid_scrutin,
    greatest(count(*) FILTER (WHERE vote_position = 'pour'), count(*) FILTER (WHERE vote_position = 'contre'),
             count(*) FILTER (WHERE vote_position = 'abstention'))::DOUBLE / count(*) AS share
  FROM vote_flatten
  WHERE organeRef_groupe IS NOT NULL AND vote_position IN ('pour', 'contre', 'abstention')
  GROUP BY organeRef_groupe, uid_scrutin
)
SELECT organeRef_groupe, count(*) AS n_scrutins, avg(share) AS cohesion, min(share) AS min_share
FROM shares GROUP BY organeRef_groupe
""")

MISSING_MEMBER_REFS_SQL = ingest.over_vote_flatten(", " + ingest.MEMBER_CONFORM_CTES + """
SELECT acteurRef, count(*) AS n_rows, count(DISTINCT uid_scrutin) AS n_scrutins,
  min(dateScrutin) AS first_date, max(dateScrutin) AS last_date
FROM vote_flatten
WHERE acteurRef IS NOT NULL AND acteurRef NOT IN (SELECT uid FROM member_conform)
GROUP BY acteurRef
""")

BODY_TYPE_COUNTS_SQL = ingest.over_body_conform(
    "SELECT codeType, count(*) AS n FROM body_conform GROUP BY codeType ORDER BY n DESC, codeType")

BODY_TYPE_LABEL_COUNTS_SQL = ingest.over_body_conform(
    "SELECT codeType, libelle, count(*) AS n FROM body_conform GROUP BY codeType, libelle"
    " ORDER BY codeType, libelle NULLS FIRST")




SCRUTIN_MARGIN_SQL = ingest.over_vote_flatten("""
, counts AS (
  SELECT uid_scrutin, arg_max({'d': dateScrutin, 't': titre}, {'l': landed_at, 'f': file_id}) AS h,
    count(*) FILTER (WHERE vote_position = 'pour') AS n_pour, count(*) FILTER (WHERE vote_position = 'contre') AS n_contre,
    count(*) FILTER (WHERE parDelegation) AS n_delegated
  FROM vote_flatten JOIN (SELECT file_id, landed_at FROM vote_files) USING (file_id)
  WHERE uid_scrutin IS NOT NULL GROUP BY uid_scrutin
)
SELECT uid_scrutin, h.d AS dateScrutin, h.t AS titre, n_pour, n_contre, n_delegated, abs(n_pour - n_contre) AS margin,
  abs(n_pour - n_contre) < n_delegated AS within_delegated
FROM counts
""")

GROUP_AGREEMENT_TREND_SQL = ingest.over_vote_flatten(GROUP_MAJORITIES_CTE + """
, months AS (
  SELECT uid_scrutin, date_trunc('month', min(dateScrutin))::DATE AS month FROM vote_flatten
  WHERE organeRef_groupe IS NOT NULL AND vote_position IN ('pour', 'contre', 'abstention') GROUP BY uid_scrutin
)
SELECT a.organeRef_groupe AS groupe1, b.organeRef_groupe AS groupe2, month, count(*) AS n_both,
  count(*) FILTER (WHERE a.majority = b.majority) AS n_same,
  (count(*) FILTER (WHERE a.majority = b.majority))::DOUBLE / count(*) AS ratio
FROM majorities a JOIN majorities b ON a.uid_scrutin = b.uid_scrutin AND a.organeRef_groupe < b.organeRef_groupe
JOIN months m ON m.uid_scrutin = a.uid_scrutin
WHERE a.majority IS NOT NULL AND b.majority IS NOT NULL AND month IS NOT NULL
GROUP BY a.organeRef_groupe, b.organeRef_groupe, month
""")

MEMBER_WINNING_SIDE_SQL = ingest.over_vote_flatten("""
, outcomes AS (
  SELECT uid_scrutin, count(*) FILTER (WHERE vote_position = 'pour') > count(*) FILTER (WHERE vote_position = 'contre') AS adopted
  FROM vote_flatten WHERE uid_scrutin IS NOT NULL GROUP BY uid_scrutin
), own AS (
  SELECT DISTINCT uid_scrutin, acteurRef, vote_position FROM vote_flatten
  WHERE uid_scrutin IS NOT NULL AND acteurRef IS NOT NULL AND vote_position IN ('pour', 'contre')
)
SELECT acteurRef, count(*) AS n_considered, count(*) FILTER (WHERE (vote_position = 'pour') = adopted) AS n_won,
  (count(*) FILTER (WHERE (vote_position = 'pour') = adopted))::DOUBLE / count(*) AS share
FROM own JOIN outcomes USING (uid_scrutin) GROUP BY acteurRef
""")

# Roll calls with a vote for or against, and their outcome; a document's header fields by roll call.
OUTCOMES_CTE = """
, outcomes AS (
  SELECT uid_scrutin, count(*) FILTER (WHERE vote_position = 'pour') AS n_pour,
    count(*) FILTER (WHERE vote_position = 'contre') AS n_contre
  FROM vote_flatten WHERE uid_scrutin IS NOT NULL AND vote_position IN ('pour', 'contre') GROUP BY uid_scrutin
), headers AS (
  SELECT uid_scrutin, arg_max({'chamber': json_extract_string(ltrim(content, chr(65279)), '$.scrutin.organeRef'),
      'day': dateScrutin, 'titre': titre}, {'l': landed_at, 'f': file_id}) AS h
  FROM (SELECT DISTINCT file_id, uid_scrutin, dateScrutin, titre FROM vote_flatten) JOIN vote_files USING (file_id)
  WHERE uid_scrutin IS NOT NULL GROUP BY uid_scrutin
)
"""

PIVOTAL_GROUPS_SQL = ingest.over_vote_flatten(OUTCOMES_CTE + """
, own AS (
  SELECT uid_scrutin, organeRef_groupe, count(*) FILTER (WHERE vote_position = 'pour') AS p,
    count(*) FILTER (WHERE vote_position = 'contre') AS c
  FROM vote_flatten WHERE organeRef_groupe IS NOT NULL AND vote_position IN ('pour', 'contre') GROUP BY ALL
), judged AS (
  SELECT organeRef_groupe, (n_pour > n_contre) <> (n_pour - p > n_contre - c) AS pivotal FROM own JOIN outcomes USING (uid_scrutin)
)
SELECT organeRef_groupe, count(*) AS n_scrutins, count(*) FILTER (WHERE pivotal) AS n_pivotal,
  (count(*) FILTER (WHERE pivotal))::DOUBLE / count(*) AS share
FROM judged GROUP BY organeRef_groupe
""")

WINNING_COALITIONS_SQL = ingest.over_vote_flatten(GROUP_MAJORITIES_CTE + OUTCOMES_CTE + """
, sets AS (
  SELECT o.uid_scrutin, n_pour > n_contre AS adopted, count(organeRef_groupe)::INTEGER AS n_groups,
    coalesce(string_agg(organeRef_groupe, ',' ORDER BY organeRef_groupe), '') AS coalition
  FROM outcomes o LEFT JOIN majorities m
    ON m.uid_scrutin = o.uid_scrutin AND majority = CASE WHEN n_pour > n_contre THEN 'pour' ELSE 'contre' END
  GROUP BY ALL
)
SELECT h.chamber AS chamber, adopted, coalition, n_groups, count(*) AS n_scrutins, min(h.day) AS first_date, max(h.day) AS last_date
FROM sets JOIN headers USING (uid_scrutin) GROUP BY ALL
""")

# Accents are combining marks after decomposition; DuckDB's strip_accents removes them.
TITLE_WORD_POSITIONS_SQL = ingest.over_vote_flatten(GROUP_MAJORITIES_CTE + OUTCOMES_CTE + """
, words AS (
  SELECT uid_scrutin, unnest(list_distinct(regexp_extract_all(lower(strip_accents(h.titre)), '\\pL+'))) AS word FROM headers
)
SELECT word, organeRef_groupe, count(*) AS n_scrutins, count(*) FILTER (WHERE majority = 'pour') AS n_pour,
  count(*) FILTER (WHERE majority = 'contre') AS n_contre, count(*) FILTER (WHERE majority = 'abstention') AS n_abstention
FROM words JOIN majorities USING (uid_scrutin) GROUP BY ALL
""")


def chamber_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Vote rows with the chamber (``scrutin.organeRef``) of their document."""
    docs = landing.current_documents(landing.read_landing(spark, folder, "vote"))
    chamber = flatten.at(F.col("doc"), "$.scrutin.organeRef").alias("chamber")
    return flatten.flatten_votes(docs, [], extra=[chamber]).rows


def member_absence_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per member and chamber, the longest run of consecutive roll calls without the member."""
    rows = versioned_votes(spark, folder, chamber="organeRef", numero="numero")
    return absences.absence_streaks(written(rows.select(
        "file_id", "landed_at", "chamber", "numero", "uid_scrutin", "dateScrutin", "acteurRef"), "attendance"))


def scrutin_margin(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.scrutin_margin(ingest.vote_flattened(spark, folder, ("file_id", "landed_at")).rows)


def pivotal_groups(spark: SparkSession, folder: str) -> DataFrame:
    return coalitions.pivotal_groups(ingest.votes(spark, folder))


def versioned_votes(spark: SparkSession, folder: str, **header: str) -> DataFrame:
    """Vote rows with their document's ``file_id`` and ``landed_at``, and the ``scrutin`` fields that ``header`` names."""
    docs = landing.current_documents(landing.read_landing(spark, folder, "vote"))
    extra = [flatten.at(F.col("doc"), f"$.scrutin.{field}").alias(name) for name, field in header.items()]
    return flatten.flatten_votes(docs, ["file_id", "landed_at"], extra=extra).rows


def winning_coalitions(spark: SparkSession, folder: str) -> DataFrame:
    """Per chamber, the sets of voting groups that prevailed together, and how often."""
    rows = versioned_votes(spark, folder, chamber="organeRef").select(
        "file_id", "landed_at", "chamber", "uid_scrutin", "dateScrutin", "organeRef_groupe", "vote_position")
    return coalitions.winning_coalitions(written(rows, "sides"))


def group_seat_history(spark: SparkSession, folder: str) -> DataFrame:
    """The number of members of every voting group over time, from their mandates."""
    return mandates.seat_history(mandates.member_terms(ingest.member_documents(spark, folder)))


def full_attendance_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Roll calls with the outcome they had, and the one with every absent member voting like their group."""
    rows = versioned_votes(spark, folder, chamber="organeRef").select(
        "file_id", "landed_at", "chamber", "uid_scrutin", "dateScrutin", "organeRef_groupe", "acteurRef", "vote_position")
    terms = mandates.member_terms(ingest.member_documents(spark, folder))
    return mandates.full_attendance(written(rows, "attendance"), written(terms, "terms"))


def title_word_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Per word of roll-call titles and voting group, how often the group took each position."""
    rows = versioned_votes(spark, folder).select("file_id", "landed_at", "uid_scrutin", "titre", "organeRef_groupe", "vote_position")
    return titles.word_positions(written(rows, "titles"))


def group_agreement_trend(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.group_agreement_trend(ingest.votes(spark, folder))


def member_winning_side(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.member_winning_side(ingest.votes(spark, folder))


def group_position_by_scrutin(spark: SparkSession, folder: str) -> DataFrame:
    return groups.group_positions(ingest.votes(spark, folder))


def group_cohesion(spark: SparkSession, folder: str) -> DataFrame:
    return groups.group_cohesion(ingest.votes(spark, folder))


def member_group_loyalty(spark: SparkSession, folder: str) -> DataFrame:
    return groups.member_group_loyalty(ingest.votes(spark, folder))


def dissent_votes(spark: SparkSession, folder: str) -> DataFrame:
    return groups.dissent_votes(ingest.votes(spark, folder))


def delegation_share(spark: SparkSession, folder: str) -> DataFrame:
    return groups.delegation_share(ingest.votes(spark, folder))


def party_cohesion(spark: SparkSession, folder: str) -> DataFrame:
    return groups.party_cohesion(ingest.enriched_votes(spark, folder))


def group_pair_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return groups.group_pair_agreement(ingest.votes(spark, folder))


def member_participation(spark: SparkSession, folder: str) -> DataFrame:
    return activity.member_participation(ingest.votes(spark, folder))


def member_monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    return activity.member_monthly_activity(ingest.votes(spark, folder))


def chamber_attendance(spark: SparkSession, folder: str) -> DataFrame:
    return activity.chamber_attendance(chamber_votes(spark, folder))


def group_switch_history(spark: SparkSession, folder: str) -> DataFrame:
    return activity.group_switch_history(ingest.votes(spark, folder))


def scrutin_summary(spark: SparkSession, folder: str) -> DataFrame:
    return activity.scrutin_summary(ingest.votes(spark, folder))


def duplicate_ballots(spark: SparkSession, folder: str) -> DataFrame:
    return activity.duplicate_ballots(ingest.votes(spark, folder))


def missing_member_refs(spark: SparkSession, folder: str) -> DataFrame:
    return activity.missing_member_refs(ingest.votes(spark, folder), ingest.members(spark, folder))


def group_membership_check(spark: SparkSession, folder: str) -> DataFrame:
    return activity.group_membership_check(ingest.votes(spark, folder), ingest.members(spark, folder))


def enrichment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return activity.enrichment_coverage(ingest.votes(spark, folder), ingest.members(spark, folder),
                                        ingest.bodies(spark, folder))


def corrected_scrutins(spark: SparkSession, folder: str) -> DataFrame:
    docs = landing.read_landing(spark, folder, "vote").filter(F.col("path").endswith(".json"))
    return audit.corrected_scrutins(docs)


def body_rename_history(spark: SparkSession, folder: str) -> DataFrame:
    docs = landing.read_landing(spark, folder, "body").filter(landing.is_document_path(F.col("path")))
    return audit.body_rename_history(docs)


def member_mandates(spark: SparkSession, folder: str) -> DataFrame:
    docs = landing.read_landing(spark, folder, "member").filter(F.col("path").endswith(".json"))
    return audit.mandates_of(docs, ingest.members(spark, folder))


def body_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return (ingest.bodies(spark, folder).groupBy("codeType").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("codeType").asc()))


def body_type_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    return (ingest.bodies(spark, folder).groupBy("codeType", "libelle").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("codeType").asc(), F.col("libelle").asc_nulls_first()))


SAMPLE_ORDER = ["uid_scrutin", "acteurRef", "vote_position", "organeRef_groupe", "mandatRef", "parDelegation",
                "numPlace"]


def first_rows(enriched: DataFrame, n: int) -> DataFrame:
    """The first n of the given enriched rows in a fixed total order."""
    rest = [c for c in enriched.columns if c not in SAMPLE_ORDER]
    return enriched.orderBy(*[F.col(c).asc_nulls_first() for c in SAMPLE_ORDER + rest]).limit(n)


def enriched_sample(spark: SparkSession, folder: str, n: int = 5000) -> DataFrame:
    """The first n enriched rows in a fixed total order (a reproducible sample)."""
    return first_rows(ingest.enriched_votes(spark, folder), n)
