"""Conformed dimension tables: one row per member id and per body id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.functions.text import trim_spaces
from hemicycle.operators.flatten import BODY_COLUMNS, MEMBER_COLUMNS


def latest_row_per(df: DataFrame, key: str, columns: list[str],
                   order: tuple[str, ...] = ("landed_at", "file_id")) -> DataFrame:
    """One row per ``key``: the row greatest in ``order``, as ``columns``.

    ``max_by`` over a struct is a plain aggregate, so Spark combines it
    map-side before the shuffle and a key holding many versions costs no
    more than one row per task.
    """
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*columns), F.struct(*order)).alias("_r"))
        .select(key, *[F.col("_r")[c].alias(c) for c in columns])
    )


def conform_members(member_rows: DataFrame) -> DataFrame:
    """Member table from accepted member rows (needs ``landed_at`` and ``file_id``).

    Names and profession lose leading and trailing U+0020 only.
    """
    rest = [c for c in MEMBER_COLUMNS if c != "uid"] + ["file_id"]
    out = latest_row_per(member_rows.filter(F.col("uid").isNotNull()), "uid", rest)
    return out.select(
        "uid",
        trim_spaces(F.col("prenom")).alias("prenom"),
        trim_spaces(F.col("nom")).alias("nom"),
        trim_spaces(F.col("profession")).alias("profession"),
        "catSocPro", "uri_hatvp", "id_gp", "id_par_pol", "nb_mandats", "file_id",
    )


def conform_bodies(body_rows: DataFrame) -> DataFrame:
    """Body table (groups and parties) from flattened body rows."""
    rest = [c for c in BODY_COLUMNS if c != "uid"] + ["file_id"]
    return latest_row_per(body_rows.filter(F.col("uid").isNotNull()), "uid", rest)
