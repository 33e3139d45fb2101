"""Jobs over all votes must not send these through the driver, nor plan with sizes that grow without end."""

import re

import pytest

from hemicycle.operators import sketches


@pytest.fixture(scope="module")
def votes(spark):
    rows = [(f"s{s:02}", f"a{m}", "pour" if (s * 7 + m // 2) % 3 else "contre", "chamber") for s in range(20) for m in range(6)]
    return spark.createDataFrame(rows, "uid_scrutin string, acteurRef string, vote_position string, chamber string")


def test_similar_pairs_merge_the_sets_of_votes(votes, capsys):
    found = sketches.similar_pairs_minhash(votes)
    assert {(r["acteur1"], r["acteur2"]): r["jaccard"] for r in found.collect()} == {("a0", "a1"): 1, ("a2", "a3"): 1, ("a4", "a5"): 1}
    capsys.readouterr()
    found.explain()
    assert not re.search(r"BroadcastHashJoin \[acteur2#\d+, e#", capsys.readouterr().out)
