"""Roll-call vote analytics on Spark.

Landed member, body and vote documents (JSON text in Parquet tables, or ZIP
archives) are parsed with Spark's VARIANT type, flattened into typed tables,
conformed to one row per id, enriched, and turned into pair, group, graph and
streaming analytics.  Every function takes and returns DataFrames; none starts
a session.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
