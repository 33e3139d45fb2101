"""Words of roll-call titles and how voting groups stood to them."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.operators.groups import count_if, group_positions


def words(title):
    """Distinct words of a title: runs of letters, whatever their case and accents."""
    # Spark has no function for canonical decomposition.
    @F.pandas_udf("string")
    def decomposed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: unicodedata.normalize("NFD", t), na_action="ignore")

    plain = F.lower(F.regexp_replace(decomposed(title), r"\p{M}+", ""))
    return F.array_distinct(F.regexp_extract_all(plain, F.lit(r"(\p{L}+)")))


def word_positions(rows: DataFrame) -> DataFrame:
    """Per word and voting group, the group's roll calls with the word in the title, by its majority position.

    ``rows`` are vote rows with ``landed_at`` and ``file_id``; the document landed last
    gives a roll call's title.
    """
    known = rows.filter(F.col("uid_scrutin").isNotNull())
    titles = known.groupBy("uid_scrutin").agg(F.max_by(F.struct("titre"), F.struct("landed_at", "file_id"))["titre"].alias("titre"))
    worded = titles.filter(F.col("titre").isNotNull()).select("uid_scrutin", F.explode(words(F.col("titre"))).alias("word"))
    return worded.join(group_positions(known), "uid_scrutin").groupBy("word", "organeRef_groupe").agg(
        F.count(F.lit(1)).alias("n_scrutins"),
        *[count_if(F.col("majority") == p).alias(f"n_{p}") for p in ("pour", "contre", "abstention")])
