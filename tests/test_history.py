"""Member history ingest: taken in small committed steps or in one run, each file lands once."""

import os
import tempfile
from collections import Counter

from hemicycle.plans import upserts
from hemicycle.sources import landing


def test_steps_and_single_run_agree(spark, small):
    root = tempfile.mkdtemp(prefix="history-test-")
    landed = landing.read_landing(spark, small, "member")
    stepped = os.path.join(root, "stepped")
    steps = 0
    while upserts.ingest_member_history(spark, landed, stepped, max_rows=40) > 0:
        steps += 1
    assert steps > 1
    # A stop after the last step and a restart take nothing more.
    assert upserts.ingest_member_history(spark, landed, stepped, max_rows=40) == 0
    single = os.path.join(root, "single")
    assert upserts.ingest_member_history(spark, landed, single) == landed.count()

    def history(path):
        log = spark.read.parquet(path).filter("kind = 'history'")
        return Counter(tuple(r) for r in log.select(*upserts.HISTORY_COLUMNS).collect())

    a, b = history(stepped), history(single)
    assert a == b
    assert max(Counter(k[0] for k in a.elements()).values()) == 1
