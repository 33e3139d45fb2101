"""Model jobs on votes generated from a known one-dimensional structure."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from hemicycle.operators import groups


def _spearman(a, b):
    ra = np.argsort(np.argsort(a))
    rb = np.argsort(np.argsort(b))
    return float(np.corrcoef(ra, rb)[0, 1])


VOTES = "uid_scrutin string, dateScrutin date, organeRef_groupe string, acteurRef string, vote_position string"


def test_votes_are_shuffled_once_for_all_periods(spark):
    votes = spark.createDataFrame([("V1", dt.date(2024, 1, 1), "G", "PA", "pour")], VOTES)
    periods = {f"y{y}": F.year("dateScrutin") == y for y in range(2020, 2026)}
    plan = groups.member_loyalty_by_period(votes, periods)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line.split("hashpartitioning(")[1] for line in plan.splitlines() if "hashpartitioning(uid_scrutin" in line]
    # By roll call and group only, and once for majorities and distinct votes together.
    assert len(shuffles) == 1 and "acteurRef" not in shuffles[0]
