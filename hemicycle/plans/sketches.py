"""Approximate jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hemicycle.operators import sketches
from hemicycle.plans import ingest
from hemicycle.plans.analytics import chamber_votes


def approx_distinct_voters(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_voters(chamber_votes(spark, folder))


def approx_turnout_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_turnout_quantiles(chamber_votes(spark, folder))


def approx_similar_pairs_minhash(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.similar_pairs_minhash(ingest.votes(spark, folder))


def approx_pair_counts_sketch(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_agreement_pairs(ingest.votes(spark, folder))
