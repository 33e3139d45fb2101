"""Connected components over long chains."""

import re

from pyspark.sql import functions as F

from hemicycle.llm.components import smallest_reachable


def test_size_estimate_stays_small_over_many_rounds(spark, capsys):
    links = spark.range(100).select(F.col("id").alias("left"), (F.col("id") + 1).alias("right"))
    roots = smallest_reachable(links)
    assert {(r["id"], r["root"]) for r in roots.collect()} == {(i, 0) for i in range(101)}
    roots.explain("cost")
    assert not re.search(r"sizeInBytes=[\d.]+(E\+| EiB| PiB| TiB)", capsys.readouterr().out)
