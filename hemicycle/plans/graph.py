"""Export and graph jobs: the inter-party CSV, graph tables, graph queries and algorithms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hemicycle.operators import exports, graph, pairs as P
from hemicycle.operators.ranking import with_rank
from hemicycle.plans import ingest, pairs as pair_jobs
from hemicycle.sources.storage import cut_lineage, published, scratch_path

CO_VOTES_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in P.CO_VOTES_COLUMNS[:12]]
    + [T.StructField("nb_votes_semblables", T.LongType()), T.StructField("nb_votes_tot", T.LongType()),
       T.StructField("ratio_votes_semblables", T.DoubleType())]
)


def write_interparty_csv(spark: SparkSession, folder: str, out: str | None = None) -> str:
    """Write the ranked inter-party pairs, in rank order, as one CSV file; returns the folder."""
    out = out or scratch_path(spark, "interparty_csv")
    top = pair_jobs.ranked_pairs(spark, folder)
    exports.write_csv(top.orderBy("rank").drop("rank"), out, single_file=True)
    return out


def with_file_order(df: DataFrame) -> DataFrame:
    """Add ``_pos``: increasing in file order for a folder of one file read in order."""
    return df.withColumn("_pos", F.monotonically_increasing_id())


def interparty_csv_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export the ranked pairs as one CSV file and return what a CSV reader gets back, numbered."""
    out = write_interparty_csv(spark, folder, out)
    back = with_file_order(exports.read_csv(spark, out, CO_VOTES_SCHEMA))
    # The export holds at most k rows, so numbering them in one ordered window is bounded.
    return back.select(F.row_number().over(Window.orderBy("_pos")).cast("int").alias("line"),
                       *P.CO_VOTES_COLUMNS)


def read_graph_input(spark: SparkSession, path: str, threshold: float = graph.DEFAULT_THRESHOLD) -> DataFrame:
    """Read a pair CSV folder, locate ratio and count columns by name and keep pairs over the threshold."""
    if exports.csv_data_files(spark, path).isEmpty():
        raise graph.GraphInputError(f"no CSV file in {path}")
    text = with_file_order(exports.read_csv(spark, path))
    return graph.graph_input(text, threshold)


def graph_input_read(spark: SparkSession, folder: str) -> DataFrame:
    return read_graph_input(spark, write_interparty_csv(spark, folder))


def graph_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """The node table."""
    return published(folder, "graph_nodes", graph.nodes(graph_input_read(spark, folder)))


def graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The edge table."""
    return published(folder, "graph_edges", graph.edges(graph_input_read(spark, folder)))


def graph_edge_style(spark: SparkSession, folder: str) -> DataFrame:
    return graph.edge_style(graph.edges(graph_input_read(spark, folder)))


def graph_node_style(spark: SparkSession, folder: str) -> DataFrame:
    return graph.node_style(graph.nodes(graph_input_read(spark, folder)))


def k_hop_neighbourhood(spark: SparkSession, folder: str) -> DataFrame:
    kept = graph_input_read(spark, folder)
    return graph.k_hop(graph.nodes(kept), graph.edges(kept))


def node_property_filter(spark: SparkSession, folder: str, prop: str = "parti",
                         values: list[str] | None = None) -> DataFrame:
    """Nodes whose property matches a list; by default the parties of the first kept pair."""
    kept = graph_input_read(spark, folder)
    if values is None:
        first = kept.filter(F.col("line") == 1)
        values_df = first.select(F.col("parti1_libelleAbrev").alias("v")).unionByName(
            first.select(F.col("parti2_libelleAbrev").alias("v")))
        return graph.node_filter(graph.nodes(kept), values_df, prop)
    return graph.node_filter(graph.nodes(kept), values, prop)


def edge_property_endpoints(spark: SparkSession, folder: str, prop: str = "nb_semblables",
                            values: list[str] | None = None) -> DataFrame:
    """Endpoints of edges whose count matches a list; by default the counts of the first kept pair."""
    kept = graph_input_read(spark, folder)
    n, e = graph.nodes(kept), graph.edges(kept)
    if values is None:
        values_df = kept.filter(F.col("line") == 1).select(F.col(prop).cast("string").alias("v"))
        return graph.edge_filter_endpoints(n, e, values_df, prop)
    return graph.edge_filter_endpoints(n, e, values, prop)


def agreement_edges(spark: SparkSession, folder: str, threshold: float = graph.DEFAULT_THRESHOLD) -> DataFrame:
    """Kept pairs as edges, written once to the checkpoint folder: the iterative jobs read them every round."""
    co = P.with_ratio(P.pair_counts(ingest.votes(spark, folder), include_zero=False))
    return cut_lineage(co.filter(F.col("ratio_votes_semblables") >= threshold).select(
        "acteur1", "acteur2", "ratio_votes_semblables"))


def agreement_components(spark: SparkSession, folder: str) -> DataFrame:
    comp = graph.connected_components(agreement_edges(spark, folder), "acteur1", "acteur2")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("acteur"), "component", "size")


def agreement_label_propagation(spark: SparkSession, folder: str) -> DataFrame:
    lp = graph.label_propagation(agreement_edges(spark, folder), "acteur1", "acteur2")
    return lp.select(F.col("node").alias("acteur"), "label", "rounds")


def agreement_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    pr = graph.pagerank(agreement_edges(spark, folder), "acteur1", "acteur2", "ratio_votes_semblables")
    ranked = with_rank(pr, [F.col("pr").desc(), F.col("node").asc()])
    return ranked.select(F.col("node").alias("acteur"), F.col("pr").alias("pagerank"), F.col("rank").cast("int"))
