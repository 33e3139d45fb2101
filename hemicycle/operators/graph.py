"""The inter-party agreement graph as node and edge tables, and graph queries.

The graph is kept as two DataFrames, ``nodes(id, ...)`` and ``edges(u, v,
...)`` with ``u < v``.  Traversals and iterative algorithms are joins and
aggregates over the edge table, repeated from the driver with a bounded
number of rounds; lineage is cut in the checkpoint folder every few rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemicycle.functions.text import percent_one_decimal
from hemicycle.sources.storage import cut_lineage

REQUIRED = ["acteur1", "acteur2", "depute1_nom", "depute1_prenom", "parti1_libelleAbrev",
            "depute2_nom", "depute2_prenom", "parti2_libelleAbrev"]
DEFAULT_THRESHOLD = 0.55

# Categorical palette for party colours, in order; a null party gets the fallback.
PALETTE = ["#1f77b4", "#ff7f0e", "#2ca02c", "#d62728", "#9467bd",
           "#8c564b", "#e377c2", "#7f7f7f", "#17becf", "#bcbd22"]
NO_PARTY_COLOUR = "#cccccc"


class GraphInputError(ValueError):
    """The pair export lacks a file, a ratio column or a required column."""


def find_columns(columns: list[str]) -> dict[str, str | None]:
    """Locate the ratio and count columns by case-insensitive name fragments.

    The ratio is the first column containing 'ratio'; the similar count the
    last containing 'nb_votes_semblables' or 'nb_semblables'; the total the
    last containing 'nb_votes_tot', 'nb_total' or 'nb_tot'.
    """
    low = [(c, c.lower()) for c in columns]
    ratio = next((c for c, lc in low if "ratio" in lc), None)
    if ratio is None:
        raise GraphInputError("no ratio column")
    sim = [c for c, lc in low if "nb_votes_semblables" in lc or "nb_semblables" in lc]
    tot = [c for c, lc in low if "nb_votes_tot" in lc or "nb_total" in lc or "nb_tot" in lc]
    missing = [c for c in REQUIRED if c not in columns]
    if missing:
        raise GraphInputError(f"missing required columns: {missing}")
    return {"ratio": ratio, "sim": sim[-1] if sim else None, "tot": tot[-1] if tot else None}


def graph_input(pairs_text: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Kept pairs from a text pair table in file order, with 1-based ``line``.

    ``pairs_text`` must carry a ``_pos`` column giving file order.
    """
    cols = [c for c in pairs_text.columns if not c.startswith("Unnamed") and c != "_pos"]
    found = find_columns(cols)

    def num(name: str | None, kind: str) -> Column:
        return F.col(f"`{name}`").try_cast(kind) if name else F.lit(None).cast(kind)

    ratio = num(found["ratio"], "double")
    kept = pairs_text.select(
        "_pos", *[F.col(c) for c in REQUIRED[:2]], *[F.col(c) for c in REQUIRED[2:]],
        ratio.alias("ratio"), num(found["sim"], "bigint").alias("nb_semblables"),
        num(found["tot"], "bigint").alias("nb_tot"),
    ).filter(F.col("ratio").isNotNull() & ~F.isnan("ratio") & (F.col("ratio") >= F.lit(threshold)))
    # The kept rows are bounded by the exported top-k, so one ordered window is fine here.
    line = F.row_number().over(Window.orderBy("_pos")).cast("int")
    return kept.select(line.alias("line"), "acteur1", "acteur2", "depute1_nom", "depute1_prenom",
                       "parti1_libelleAbrev", "depute2_nom", "depute2_prenom", "parti2_libelleAbrev",
                       "ratio", "nb_semblables", "nb_tot")


def nodes(kept: DataFrame) -> DataFrame:
    """One node per id; attributes from its last occurrence (later line, side 2 after side 1)."""
    occ = kept.select("line", F.lit(1).alias("side"), F.col("acteur1").alias("id"),
                      F.col("depute1_nom").alias("nom"), F.col("depute1_prenom").alias("prenom"),
                      F.col("parti1_libelleAbrev").alias("parti")).unionByName(
        kept.select("line", F.lit(2).alias("side"), F.col("acteur2").alias("id"),
                    F.col("depute2_nom").alias("nom"), F.col("depute2_prenom").alias("prenom"),
                    F.col("parti2_libelleAbrev").alias("parti")))
    return (occ.groupBy("id").agg(F.max_by(F.struct("nom", "prenom", "parti"), F.struct("line", "side")).alias("a"))
            .select("id", "a.nom", "a.prenom", "a.parti"))


def edges(kept: DataFrame) -> DataFrame:
    """One undirected edge per pair (u < v); attributes from the last line of the pair."""
    u = F.least("acteur1", "acteur2")
    v = F.greatest("acteur1", "acteur2")
    return (kept.groupBy(u.alias("u"), v.alias("v"))
            .agg(F.max_by(F.struct("ratio", "nb_semblables", "nb_tot"), F.col("line")).alias("a"))
            .select("u", "v", "a.ratio", "a.nb_semblables", "a.nb_tot"))


def edge_style(e: DataFrame) -> DataFrame:
    """Width scaled from the ratio between the least and greatest ratio, and a tooltip."""
    stats = e.agg(F.min("ratio").alias("rmin"), F.max("ratio").alias("rmax")).withColumn("_k", F.lit(1))
    # ``stats`` is exactly one row: joining it on a constant key attaches the two bounds to every edge.
    j = e.withColumn("_k", F.lit(1)).join(F.broadcast(stats), "_k")
    width = F.when(F.col("rmax") == F.col("rmin"), F.lit(3.5)).otherwise(
        1 + 5 * (F.col("ratio") - F.col("rmin")) / (F.col("rmax") - F.col("rmin")))
    counts = F.when(F.col("nb_semblables").isNotNull() & F.col("nb_tot").isNotNull(), F.concat(
        F.lit("<br>"), F.col("nb_semblables").cast("string"), F.lit(" votes semblables sur "),
        F.col("nb_tot").cast("string"))).otherwise(F.lit(""))
    tooltip = F.concat(F.lit("Ratio votes semblables : "), percent_one_decimal(F.col("ratio")), counts)
    return j.select("u", "v", "ratio", "nb_semblables", "nb_tot", width.alias("width"), tooltip.alias("tooltip"))


def node_style(n: DataFrame) -> DataFrame:
    """Label, hover title and a palette colour per party."""
    def txt(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(""))

    # Distinct parties are few (party bodies do not grow with the data): one ordered window.
    parties = n.select("parti").filter(F.col("parti").isNotNull()).distinct()
    palette = F.array(*[F.lit(c) for c in PALETTE])
    ranked = parties.select("parti", F.element_at(
        palette, ((F.row_number().over(Window.orderBy("parti")) - 1) % len(PALETTE) + 1).cast("int")).alias("color"))
    return n.join(F.broadcast(ranked), "parti", "left").select(
        "id", "nom", "prenom", "parti",
        F.concat(txt("nom"), F.lit(" ("), txt("parti"), F.lit(")")).alias("label"),
        F.concat(txt("prenom"), F.lit(" "), txt("nom"), F.lit("<br>Parti : "), txt("parti")).alias("title"),
        F.coalesce(F.col("color"), F.lit(NO_PARTY_COLOUR)).alias("color"),
    )


def directed(e: DataFrame, a: str = "u", b: str = "v") -> DataFrame:
    """Both directions of every undirected edge as (src, dst)."""
    return e.select(F.col(a).alias("src"), F.col(b).alias("dst")).unionByName(
        e.select(F.col(b).alias("src"), F.col(a).alias("dst")))


def k_hop(n: DataFrame, e: DataFrame) -> DataFrame:
    """(seed, node, hop) for every node within two edges of every seed."""
    d = directed(e).distinct()
    zero = n.select(F.col("id").alias("seed"), F.col("id").alias("node"), F.lit(0).alias("hop"))
    one = d.select(F.col("src").alias("seed"), F.col("dst").alias("node"), F.lit(1).alias("hop"))
    two = (d.alias("a").join(d.alias("b"), F.col("a.dst") == F.col("b.src"))
           .select(F.col("a.src").alias("seed"), F.col("b.dst").alias("node"), F.lit(2).alias("hop"))
           .filter(F.col("seed") != F.col("node")))
    return zero.unionByName(one).unionByName(two).groupBy("seed", "node").agg(F.min("hop").cast("int").alias("hop"))


def node_filter(n: DataFrame, values: DataFrame | list[str], prop: str = "parti") -> DataFrame:
    """Nodes whose ``prop`` is non-empty and equal to one of ``values`` (exact text)."""
    if prop not in ("nom", "prenom", "parti"):
        raise ValueError(f"unknown node property {prop}")
    vals = _values(n, values)
    keep = n.filter(F.col(prop).isNotNull() & (F.col(prop) != ""))
    return keep.join(vals, keep[prop] == vals["_value"], "left_semi")


def edge_filter_endpoints(n: DataFrame, e: DataFrame, values: DataFrame | list[str],
                          prop: str = "nb_semblables") -> DataFrame:
    """Nodes at either end of edges whose count ``prop`` (non-zero) matches one of ``values`` as text."""
    if prop not in ("nb_semblables", "nb_tot"):
        raise ValueError(f"unknown edge property {prop}")
    vals = _values(e, values)
    matched = e.filter(F.col(prop).isNotNull() & (F.col(prop) != 0)).withColumn("_t", F.col(prop).cast("string"))
    matched = matched.join(vals, matched["_t"] == vals["_value"], "left_semi")
    ends = matched.select(F.col("u").alias("id")).unionByName(matched.select(F.col("v").alias("id"))).distinct()
    return n.join(ends, "id", "left_semi")


def _values(like: DataFrame, values: DataFrame | list[str]) -> DataFrame:
    if isinstance(values, DataFrame):
        return values.select(F.col(values.columns[0]).cast("string").alias("_value")).distinct()
    spark = like.sparkSession
    return spark.createDataFrame([(v,) for v in values], "_value string")


# ------------------------------------------------------------------ algorithms

def connected_components(e: DataFrame, a: str = "u", b: str = "v", *, max_rounds: int = 100) -> DataFrame:
    """Component (least id) of every node on an edge, by alternating large-star and small-star.

    Each round is two aggregates and joins over the edge list and the
    number of rounds grows with the logarithm of the component size, not
    its diameter (Kiveris et al., 2014).  Returns (node, component).
    """
    cur = cut_lineage(e.select(F.col(a).alias("x"), F.col(b).alias("y")).filter(F.col("x") != F.col("y")).distinct())
    for _ in range(max_rounds):
        # Each round reads the previous edge list several times, so it is
        # materialised every round to keep the plan from growing.
        nxt = cut_lineage(_small_star(cut_lineage(_large_star(cur))))
        if nxt.exceptAll(cur).isEmpty() and cur.exceptAll(nxt).isEmpty():
            break
        cur = nxt
    else:
        raise RuntimeError(f"components still change after {max_rounds} rounds")
    d = directed(cur, "x", "y")
    return d.groupBy(F.col("src").alias("node")).agg(F.least(F.min("dst"), F.first("src")).alias("component"))


def _large_star(ed: DataFrame) -> DataFrame:
    d = directed(ed, "x", "y")
    m = d.groupBy("src").agg(F.least(F.min("dst"), F.min("src")).alias("m"))
    return (d.join(m, "src").filter(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("x"), F.col("m").alias("y")).distinct())


def _small_star(ed: DataFrame) -> DataFrame:
    o = ed.select(F.greatest("x", "y").alias("src"), F.least("x", "y").alias("dst"))
    m = o.groupBy("src").agg(F.least(F.min("dst"), F.min("src")).alias("m"))
    j = o.join(m, "src")
    out = j.select(F.col("dst").alias("x"), F.col("m").alias("y")).unionByName(
        j.select(F.col("src").alias("x"), F.col("m").alias("y")))
    return out.filter(F.col("x") != F.col("y")).distinct()


def label_propagation(e: DataFrame, a: str = "u", b: str = "v", *, max_rounds: int = 20) -> DataFrame:
    """Synchronous label propagation: each node takes its neighbours' most frequent label.

    Ties go to the least label; a node's own label does not vote.  A round
    is one aggregate: ``mode(label, deterministic=True)`` over the labels the
    neighbours carried, which returns the lowest of equally frequent values
    and is combined map-side before the shuffle.  Every round's labels are
    written to the checkpoint folder.  Stops after the first round without
    change or after ``max_rounds``.  Returns (node, label, rounds).
    """
    d = cut_lineage(directed(e.select(F.col(a).alias("u"), F.col(b).alias("v"))).distinct())
    labels = cut_lineage(d.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node")))
    rounds = 0
    for i in range(max_rounds):
        new = cut_lineage(
            d.join(labels.select(F.col("node").alias("src"), "label"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.mode("label", True).alias("label")))
        rounds = i + 1
        unchanged = new.join(labels.withColumnRenamed("label", "old"), "node").filter(
            F.col("label") != F.col("old")).isEmpty()
        labels = new
        if unchanged:
            break
    return labels.withColumn("rounds", F.lit(rounds).cast("int"))


def pagerank(e: DataFrame, a: str, b: str, w: str, *, damping: float = 0.85, tol: float = 1e-9,
             max_rounds: int = 400, check_every: int = 5) -> DataFrame:
    """Weighted PageRank on an undirected graph where every node has an edge.

    PR(v) = (1 - d) / N + d * sum_u PR(u) * w(u, v) / W(u), by power iteration.
    Every node has a neighbour, so every node receives a contribution and a
    round is one join of the transition table with the scores plus one
    aggregate.  Rounds are chained lazily and materialised in the checkpoint
    folder every ``check_every`` rounds.  The run stops when no score changed by
    more than the share ``tol`` of itself over those rounds, whatever the size of
    the graph.  Returns (node, pagerank).
    """
    d = (e.select(F.col(a).alias("src"), F.col(b).alias("dst"), F.col(w).alias("w")).unionByName(
        e.select(F.col(b).alias("src"), F.col(a).alias("dst"), F.col(w).alias("w"))))
    out_w = d.groupBy("src").agg(F.sum("w").alias("w_out"))
    trans = cut_lineage(d.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("w_out")).alias("p")))
    nodes_ = trans.select(F.col("src").alias("node")).distinct()
    n = nodes_.count()
    pr = cut_lineage(nodes_.withColumn("pr", F.lit(1.0 / n)))
    base = (1 - damping) / n
    done = 0
    while done < max_rounds:
        cur = pr
        for _ in range(min(check_every, max_rounds - done)):
            cur = (trans.join(cur.withColumnRenamed("node", "src"), "src")
                   .groupBy(F.col("dst").alias("node"))
                   .agg((F.lit(base) + damping * F.sum(F.col("pr") * F.col("p"))).alias("pr")))
            done += 1
        cur = cut_lineage(cur)
        delta = cur.join(pr.withColumnRenamed("pr", "old"), "node").agg(
            F.max(F.abs(F.col("pr") - F.col("old")) / F.col("pr"))).first()[0]
        pr = cur
        if delta is None or delta < tol:
            return pr
    raise RuntimeError(f"scores still change by {delta} after {max_rounds} rounds")
