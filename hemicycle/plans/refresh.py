"""The whole chain, from landed files to graph tables, as one run.

Every job replaces its own table once its result is complete, and later jobs
read the tables of earlier ones.  A run that was stopped can simply be started
again: jobs that were done give the same tables once more.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from hemicycle.operators import enrich, exports, flatten, graph, pairs as P
from hemicycle.plans import archives, graph as graph_jobs, ingest
from hemicycle.sources.storage import folder_key, output_path, publish, scratch_path, written


def roll_call_refresh(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run every job in dependency order, each writing its table under ``out``; return the rows per job.

    An unreadable body document stops the run before any table that follows it
    is replaced.
    """
    root = out or output_path(spark, "refresh", folder_key(folder))
    n_rows: dict[str, int] = {}

    def step(job: str, rows: DataFrame, *, stored: bool = False) -> DataFrame:
        seen = Observation()   # rows are counted while they are written
        table = publish({f"{root}/{job}": rows.observe(seen, F.count(F.lit(1)).alias("n"))}, stored=stored)[f"{root}/{job}"]
        n_rows[job] = seen.get["n"]
        return rows if stored else table

    step("archive_extract", archives.extracted(spark, folder))
    # Documents are parsed once; the jobs that start from them share the stored rows.
    member_files = ingest.member_flattened(spark, folder, store=partial(written, name="members"))
    step("member_flatten", ingest.member_rows(spark, folder, member_files), stored=True)
    body_files = written(ingest.body_rows(spark, folder), "bodies")
    step("body_flatten", body_files.select("file_id", "path", *flatten.BODY_COLUMNS), stored=True)
    vote_files = ingest.vote_flattened(spark, folder, store=partial(written, name="votes"))
    votes = step("vote_flatten", vote_files.rows.drop("path"), stored=True).select(*flatten.VOTE_COLUMNS)
    step("doc_quarantine", ingest.rejected_documents(spark, folder, member_files, vote_files))
    members = step("member_conform", ingest.members(spark, folder, member_files))
    bodies = step("body_conform", ingest.bodies(spark, folder, body_files))
    step("votes_enriched", enrich.enrich_votes(votes, members, bodies))
    top = step("top_interparty_pairs", P.top_interparty(step("co_votes", P.co_votes(votes, members, bodies))))
    csv = scratch_path(spark, "interparty_csv")
    step("interparty_csv_export", read_back(spark, top, csv))
    kept = step("graph_input_read", graph_jobs.read_graph_input(spark, csv))
    step("graph_edge_style", graph.edge_style(step("graph_edges", graph.edges(kept))))
    step("graph_node_style", graph.node_style(step("graph_nodes", graph.nodes(kept))))
    return spark.createDataFrame([*n_rows.items()], "job string, n_rows bigint")


def read_back(spark: SparkSession, top: DataFrame, path: str) -> DataFrame:
    """Write the ranked pairs as one CSV file and return its lines, numbered."""
    exports.write_csv(top.orderBy("rank").drop("rank"), path, single_file=True)
    back = graph_jobs.with_file_order(exports.read_csv(spark, path, graph_jobs.CO_VOTES_SCHEMA))
    # At most k exported rows: one ordered window numbers them.
    return back.select(F.row_number().over(Window.orderBy("_pos")).cast("int").alias("line"), *back.columns[:-1])
