"""Each job against its DuckDB SQL statement over the same landed tables."""

import math
import os
from collections import Counter

import duckdb
import pytest

from conftest import data_dir
from hemicycle.plans import analytics, ingest, pairs

TABLES = ["vote_files", "member_files", "body_files"]

CASES = [
    ("doc_path_filters", ingest.doc_path_filters, ingest.DOC_PATH_FILTERS_SQL),
    ("vote_flatten", ingest.vote_flatten, ingest.VOTE_FLATTEN_SQL),
    ("member_flatten", ingest.member_flatten, ingest.MEMBER_FLATTEN_SQL),
    ("member_conform", ingest.member_conform, ingest.MEMBER_CONFORM_SQL),
    ("missing_member_refs", analytics.missing_member_refs, analytics.MISSING_MEMBER_REFS_SQL),
    ("body_flatten", ingest.body_flatten, ingest.BODY_FLATTEN_SQL),
    ("body_conform", ingest.body_conform, ingest.BODY_CONFORM_SQL),
    ("body_type_counts", analytics.body_type_counts, analytics.BODY_TYPE_COUNTS_SQL),
    ("body_type_label_counts", analytics.body_type_label_counts, analytics.BODY_TYPE_LABEL_COUNTS_SQL),
    ("scrutin_summary", analytics.scrutin_summary, analytics.SCRUTIN_SUMMARY_SQL),
    ("member_participation", analytics.member_participation, analytics.MEMBER_PARTICIPATION_SQL),
    ("member_monthly_activity", analytics.member_monthly_activity, analytics.MEMBER_MONTHLY_ACTIVITY_SQL),
    ("group_position_by_scrutin", analytics.group_position_by_scrutin, analytics.GROUP_POSITION_BY_SCRUTIN_SQL),
    ("delegation_share", analytics.delegation_share, analytics.DELEGATION_SHARE_SQL),
    ("duplicate_ballots", analytics.duplicate_ballots, analytics.DUPLICATE_BALLOTS_SQL),
    ("group_cohesion", analytics.group_cohesion, analytics.GROUP_COHESION_SQL),
    ("member_group_loyalty", analytics.member_group_loyalty, analytics.MEMBER_GROUP_LOYALTY_SQL),
    ("dissent_votes", analytics.dissent_votes, analytics.DISSENT_VOTES_SQL),
    ("scrutin_margin", analytics.scrutin_margin, analytics.SCRUTIN_MARGIN_SQL),
    ("group_agreement_trend", analytics.group_agreement_trend, analytics.GROUP_AGREEMENT_TREND_SQL),
    ("member_winning_side", analytics.member_winning_side, analytics.MEMBER_WINNING_SIDE_SQL),
    ("pivotal_groups", analytics.pivotal_groups, analytics.PIVOTAL_GROUPS_SQL),
    ("winning_coalitions", analytics.winning_coalitions, analytics.WINNING_COALITIONS_SQL),
    ("title_word_positions", analytics.title_word_positions, analytics.TITLE_WORD_POSITIONS_SQL),
    ("pair_agreement_by_topic", pairs.pair_agreement_by_topic, pairs.PAIR_AGREEMENT_BY_TOPIC_SQL),
    ("member_profiles", pairs.member_profiles, pairs.MEMBER_PROFILES_SQL),
    ("co_presence", pairs.co_presence, pairs.CO_PRESENCE_SQL),
    ("co_agreement", pairs.co_agreement, pairs.CO_AGREEMENT_SQL),
    ("co_votes", pairs.co_votes, pairs.CO_VOTES_SQL),
    ("top_interparty_pairs", pairs.top_interparty_pairs, pairs.TOP_INTERPARTY_PAIRS_SQL),
]


def _norm(row):
    out = []
    for x in row:
        if isinstance(x, list):
            x = tuple(x)
        elif isinstance(x, float) and not math.isnan(x):
            x = round(x, 9)
        out.append(x)
    return tuple(out)


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, scale, name, job, sql):
    folder = data_dir(scale)
    df = job(spark, folder)
    got = Counter(_norm(r) for r in df.collect())
    res = _duck(folder).execute(sql)
    assert [c[0] for c in res.description] == df.columns
    want = Counter(_norm(r) for r in res.fetchall())
    assert got == want
