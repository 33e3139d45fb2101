"""A roll call's latest title is looked for among its documents, not among all their votes."""

import datetime as dt
import re

import pytest

from hemicycle.operators import outcomes

DAY = dt.datetime(2024, 1, 1)


def versions(spark):
    """Roll call S in an earlier document of two votes and a later one of one vote."""
    rows = [(1, DAY, "S", DAY.date(), "Ancien titre", "G", "pour", True), (1, DAY, "S", DAY.date(), "Ancien titre", "G", "pour", None),
            (2, DAY + dt.timedelta(1), "S", None, "Énergie", "G", "contre", False)]
    return spark.createDataFrame(rows, "file_id long, landed_at timestamp, uid_scrutin string, dateScrutin date, titre string, "
                                       "organeRef_groupe string, vote_position string, parDelegation boolean")


@pytest.mark.parametrize("job, expected", [
    (outcomes.scrutin_margin, [("S", None, "Énergie", 2, 1, 1, 1, False)])])
def test_votes_are_never_sorted_with_their_titles(spark, job, expected):
    found = job(versions(spark))
    assert list(map(tuple, found.collect())) == expected
    # The aggregates lowest in each branch of the plan read the votes.
    branches = found._jdf.queryExecution().sparkPlan().toString().split("Scan ExistingRDD")[:-1]
    assert branches and all(re.findall(r"(\w+)Aggregate\(", branch)[-1] == "Hash" for branch in branches)
