"""Pair jobs: co-presence, agreement, co-vote tables and their rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.operators import pairs as P
from hemicycle.operators import profiles
from hemicycle.plans import analytics, ingest
from hemicycle.sources.storage import published, written

# DuckDB SQL over the landed tables: pair co-presence by brute-force self-join.
CO_PRESENCE_SQL = ingest.over_vote_flatten("""
, per_member AS (
  SELECT uid_scrutin, acteurRef, count(*) AS m FROM vote_flatten
  WHERE acteurRef IS NOT NULL AND uid_scrutin IS NOT NULL GROUP BY uid_scrutin, acteurRef
)
SELECT a.acteurRef AS acteur1, b.acteurRef AS acteur2, sum(a.m * b.m) AS nb_votes_tot
FROM per_member a JOIN per_member b ON a.uid_scrutin = b.uid_scrutin AND a.acteurRef < b.acteurRef
GROUP BY a.acteurRef, b.acteurRef
""")

# DuckDB SQL: pair agreement by brute-force self join on roll call and position.
CO_AGREEMENT_SQL = ingest.over_vote_flatten("""
, per_member AS (
  SELECT uid_scrutin, vote_position, acteurRef, count(*) AS m FROM vote_flatten
  WHERE acteurRef IS NOT NULL AND uid_scrutin IS NOT NULL AND vote_position IN ('pour', 'contre', 'abstention')
  GROUP BY uid_scrutin, vote_position, acteurRef
)
SELECT a.acteurRef AS acteur1, b.acteurRef AS acteur2, sum(a.m * b.m) AS nb_votes_semblables
FROM per_member a JOIN per_member b
  ON a.uid_scrutin = b.uid_scrutin AND a.vote_position = b.vote_position AND a.acteurRef < b.acteurRef
GROUP BY a.acteurRef, b.acteurRef
""")

# DuckDB SQL: the labelled pair table by brute-force self join of per-member ballots.
CO_VOTES_CTES = ", " + ingest.MEMBER_CONFORM_CTES + ", " + ingest.BODY_CONFORM_CTES + """
, ballots AS (
  SELECT uid_scrutin, acteurRef, count(*) AS n,
    count(*) FILTER (WHERE vote_position = 'pour') AS n_pour,
    count(*) FILTER (WHERE vote_position = 'contre') AS n_contre,
    count(*) FILTER (WHERE vote_position = 'abstention') AS n_abstention
  FROM vote_flatten WHERE acteurRef IS NOT NULL AND uid_scrutin IS NOT NULL GROUP BY uid_scrutin, acteurRef
), pair_counts AS (
  SELECT a.acteurRef AS acteur1, b.acteurRef AS acteur2, sum(a.n * b.n)::BIGINT AS tot,
    sum(a.n_pour * b.n_pour + a.n_contre * b.n_contre + a.n_abstention * b.n_abstention)::BIGINT AS sim
  FROM ballots a JOIN ballots b ON a.uid_scrutin = b.uid_scrutin AND a.acteurRef < b.acteurRef
  GROUP BY a.acteurRef, b.acteurRef
), parties AS (
  SELECT uid, libelle, libelleAbrev FROM body_conform WHERE codeType = 'PARPOL'
), co_votes AS (
  SELECT p.acteur1, m1.nom AS depute1_nom, m1.prenom AS depute1_prenom, m1.id_par_pol AS parti1_id,
    q1.libelle AS parti1_libelle, q1.libelleAbrev AS parti1_libelleAbrev,
    p.acteur2, m2.nom AS depute2_nom, m2.prenom AS depute2_prenom, m2.id_par_pol AS parti2_id,
    q2.libelle AS parti2_libelle, q2.libelleAbrev AS parti2_libelleAbrev,
    p.sim AS nb_votes_semblables, p.tot AS nb_votes_tot, p.sim::DOUBLE / p.tot AS ratio_votes_semblables
  FROM pair_counts p
  LEFT JOIN member_conform m1 ON m1.uid = p.acteur1 LEFT JOIN parties q1 ON q1.uid = m1.id_par_pol
  LEFT JOIN member_conform m2 ON m2.uid = p.acteur2 LEFT JOIN parties q2 ON q2.uid = m2.id_par_pol
  WHERE p.sim >= 1
)
"""

CO_VOTES_SQL = ingest.over_vote_flatten(CO_VOTES_CTES + "SELECT * FROM co_votes")

# The 200 cross-party pairs that agreed most, from the same pair table.
TOP_INTERPARTY_PAIRS_SQL = ingest.over_vote_flatten(CO_VOTES_CTES + """SELECT (row_number() OVER (ORDER BY nb_votes_semblables DESC, acteur1, acteur2))::INTEGER AS rank, *
FROM co_votes
WHERE parti1_id IS NOT NULL AND parti2_id IS NOT NULL AND parti1_id <> parti2_id
ORDER BY nb_votes_semblables DESC, acteur1, acteur2
LIMIT 200
""")


# DuckDB SQL: the brute-force pair counts, split by the vote type of the roll call's document.
PAIR_AGREEMENT_BY_TOPIC_SQL = ingest.over_vote_flatten(", " + ingest.MEMBER_CONFORM_CTES + """
, types AS (
  SELECT uid_scrutin, arg_max({'t': json_extract_string(ltrim(content, chr(65279)), '$.scrutin.typeVote.codeTypeVote')},
    {'l': landed_at, 'f': file_id}) AS h
  FROM (SELECT DISTINCT file_id, uid_scrutin FROM vote_flatten WHERE acteurRef IS NOT NULL) JOIN vote_files USING (file_id)
  WHERE uid_scrutin IS NOT NULL GROUP BY uid_scrutin
), ballots AS (
  SELECT uid_scrutin, acteurRef, vote_position FROM vote_flatten WHERE uid_scrutin IS NOT NULL AND acteurRef IS NOT NULL
), counted AS (
  SELECT h.t AS type_vote, a.acteurRef AS acteur1, b.acteurRef AS acteur2, count(*) AS nb_votes_tot,
    count(*) FILTER (WHERE a.vote_position = b.vote_position AND a.vote_position <> 'nonVotant') AS nb_votes_semblables
  FROM ballots a JOIN ballots b ON a.uid_scrutin = b.uid_scrutin AND a.acteurRef < b.acteurRef
  JOIN types t ON t.uid_scrutin = a.uid_scrutin GROUP BY ALL
)
SELECT type_vote, acteur1, m1.id_par_pol AS parti1_id, acteur2, m2.id_par_pol AS parti2_id, nb_votes_semblables, nb_votes_tot,
  nb_votes_semblables::DOUBLE / nb_votes_tot AS ratio
FROM counted LEFT JOIN member_conform m1 ON m1.uid = acteur1 LEFT JOIN member_conform m2 ON m2.uid = acteur2
""")
# DuckDB SQL: the member table with what the statements for participation, loyalty and pairs say of each member.
MEMBER_PROFILES_SQL = ingest.over_vote_flatten(CO_VOTES_CTES + f"""
, participation AS ({analytics.MEMBER_PARTICIPATION_SQL}), loyalty AS ({analytics.MEMBER_GROUP_LOYALTY_SQL})
, across AS (
  SELECT acteur1 AS uid, acteur2 AS ally, nb_votes_semblables AS sim, nb_votes_tot AS tot FROM co_votes WHERE parti1_id <> parti2_id
  UNION ALL SELECT acteur2, acteur1, nb_votes_semblables, nb_votes_tot FROM co_votes WHERE parti1_id <> parti2_id
), allies AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY sim DESC, ally) AS rn FROM across) WHERE rn = 1
)
SELECT m.uid, m.prenom, m.nom, m.profession, m.id_gp, g.libelle AS gp_libelle, m.id_par_pol, p.libelle AS parti_libelle,
  coalesce(v.n_scrutins, 0) AS n_scrutins, v.first_date, v.last_date, l.loyalty,
  a.ally AS ally_uid, a.sim AS ally_semblables, a.tot AS ally_tot
FROM member_conform m LEFT JOIN body_conform g ON g.uid = m.id_gp AND g.codeType = 'GP' LEFT JOIN parties p ON p.uid = m.id_par_pol
LEFT JOIN participation v ON v.acteurRef = m.uid LEFT JOIN loyalty l ON l.acteurRef = m.uid LEFT JOIN allies a ON a.uid = m.uid
""")


def co_presence(spark: SparkSession, folder: str) -> DataFrame:
    return P.co_presence(ingest.votes(spark, folder))


def co_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return P.co_agreement(ingest.votes(spark, folder))


def labelled_pairs(spark: SparkSession, folder: str, *, include_zero: bool = False) -> DataFrame:
    """Pairs with names, parties and ratio; without ``include_zero`` only those that agreed at least once."""
    return P.co_votes(ingest.votes(spark, folder), ingest.members(spark, folder), ingest.bodies(spark, folder),
                      include_zero=include_zero)


def co_votes(spark: SparkSession, folder: str) -> DataFrame:
    """The table of pairs that agreed at least once."""
    return published(folder, "co_votes", labelled_pairs(spark, folder))


def co_votes_with_zero(spark: SparkSession, folder: str) -> DataFrame:
    """All pairs that shared a roll call, agreeing or not."""
    return labelled_pairs(spark, folder, include_zero=True)


def ranked_pairs(spark: SparkSession, folder: str, k: int = 200) -> DataFrame:
    """The k pairs from different parties that agreed most."""
    return P.top_interparty(labelled_pairs(spark, folder), k)


def top_interparty_pairs(spark: SparkSession, folder: str, k: int = 200) -> DataFrame:
    """The table of the k pairs from different parties that agreed most."""
    return published(folder, "top_interparty_pairs", ranked_pairs(spark, folder, k))


def party_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    pairs = P.pair_counts(ingest.votes(spark, folder))
    parties = ingest.members(spark, folder).select("uid", "id_par_pol")
    for n in ("1", "2"):
        pairs = pairs.join(parties.toDF(f"acteur{n}", f"parti{n}_id"), f"acteur{n}")
    return P.party_pair_affinity(pairs)


def pair_agreement_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Shared and alike votes per pair of members and type of vote, with both parties.

    If several documents hold a roll call, the one landed last gives its type.
    """
    rows = written(analytics.versioned_votes(spark, folder, type_vote="typeVote.codeTypeVote").filter(
        F.col("acteurRef").isNotNull() & F.col("uid_scrutin").isNotNull()).select(
        "file_id", "landed_at", "type_vote", "uid_scrutin", "acteurRef", "vote_position"), "typed_votes")
    # A missing type is a type of its own, but pairs are only counted under keys that are not null.
    kind = F.coalesce(F.concat(F.lit("="), "type_vote"), F.lit(""))
    documents = rows.select("uid_scrutin", "landed_at", "file_id", kind.alias("kind")).distinct()
    types = documents.groupBy("uid_scrutin").agg(F.max_by("kind", F.struct("landed_at", "file_id")).alias("kind"))
    counts = P.pair_counts(rows.drop("type_vote").join(types, "uid_scrutin"), group=["kind"])
    parties = ingest.members(spark, folder).select("uid", "id_par_pol")
    for n in ("1", "2"):
        counts = counts.join(parties.toDF(f"acteur{n}", f"parti{n}_id"), f"acteur{n}", "left")
    return counts.select(
        F.when(F.col("kind") != "", F.substring("kind", 2, 1 << 30)).alias("type_vote"), "acteur1", "parti1_id", "acteur2", "parti2_id",
        "nb_votes_semblables", "nb_votes_tot", (F.col("nb_votes_semblables") / F.col("nb_votes_tot")).alias("ratio"))


def member_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The table of member profiles."""
    votes, members = written(ingest.votes(spark, folder), "votes"), written(ingest.members(spark, folder), "members")
    return published(folder, "member_profiles", profiles.member_profiles(votes, members, ingest.bodies(spark, folder)))


def co_votes_by_year(spark: SparkSession, folder: str) -> DataFrame:
    v = ingest.votes(spark, folder).filter(F.col("dateScrutin").isNotNull()).withColumn(
        "year", F.year("dateScrutin").cast("int"))
    out = P.with_ratio(P.pair_counts(v, group=["year"], include_zero=False))
    return out.select("year", "acteur1", "acteur2", "nb_votes_semblables", "nb_votes_tot", "ratio_votes_semblables")


def member_similarity_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    return P.similarity_neighbours(P.with_ratio(P.pair_counts(ingest.votes(spark, folder))))
