"""Member-pair statistics: co-presence, agreement and the co-vote table.

For two members a < b (binary text order) sharing a roll call, every
combination (row of a, row of b) counts, so a member listed m times
multiplies.  Vote rows are never joined with each other:

1. *Ballots*: one row per (roll call, member) with the member's row count per
   position.
2. *Blocks*: roll calls of the same members are put together, up to
   ``SCRUTINS`` of them, and members into tiles of at most ``block_rows``.
3. *Products*: a block's ballots are matrices of members and roll calls, one
   per position.  Multiplied with its own transpose, such a matrix holds the
   combinations of all pairs at once.  A pair therefore leaves a block once,
   however many roll calls its members share there.
4. *Pairs*: the sums per pair are aggregated over the blocks.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemicycle.sources.storage import cut_lineage

# Products run in Python workers; ship them by value, so that these need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXPRESSED = ["pour", "contre", "abstention"]
DEFAULT_BLOCK_ROWS = 2048
SCRUTINS = 1024
COUNTS = ["n"] + [f"n_{p}" for p in EXPRESSED]
PAIR = ["acteur1", "acteur2"]
BLOCK = ["_company", "_slice", "_low", "_high"]


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def ballots(votes: DataFrame, keys: list[str] | None = None, *, keep_absent: bool = False) -> DataFrame:
    """One row per (keys..., acteurRef): ``n`` rows and ``n_<position>`` rows by position.

    ``keep_absent`` keeps rows without a member, which stand for roll calls without voters.
    """
    keys = keys or ["uid_scrutin"]
    for k in keys if keep_absent else [*keys, "acteurRef"]:
        votes = votes.filter(F.col(k).isNotNull())
    return votes.groupBy(*keys, "acteurRef").agg(
        F.count(F.lit(1)).alias("n"),
        *[_count_if(F.col("vote_position") == p).alias(f"n_{p}") for p in EXPRESSED],
    )


def dealt_out(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` by ``keys`` in as many tasks as the session sets for shuffles.

    Ballots shrink to a few bytes each when compressed.  Going by bytes, adaptive
    execution would leave all of them to a task or two, which then hold them unpacked.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def blocks(b: DataFrame, group: list[str], block_rows: int) -> DataFrame:
    """Ballots with their block: ``_company``, ``_slice``, and ``_low`` and ``_high`` for a pair of member tiles.

    Roll calls are in one company if the first of their members in a fixed
    shuffled order is the same, as is mostly so within a chamber.
    """
    order = F.xxhash64("acteurRef")
    b = dealt_out(b, ["uid_scrutin", *group])
    calls = b.groupBy("uid_scrutin", *group).agg(F.min(order).alias("_company"), F.count(F.lit(1)).alias("_size"))
    company = Window.partitionBy("_company", *group)
    slices = F.ceil(F.count(F.lit(1)).over(company) / SCRUTINS)
    tiles = F.ceil(F.max("_size").over(company) / block_rows)
    calls = calls.select("uid_scrutin", *group, "_company", F.pmod(F.xxhash64("uid_scrutin"), slices).alias("_slice"),
                         tiles.cast("int").alias("_tiles"))
    own = F.pmod(F.shiftright(order, 8), F.col("_tiles")).cast("int")
    placed = b.join(calls, ["uid_scrutin", *group]).withColumn("_tile", own)
    tiled = placed.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1))).select(
        *group, "_company", "_slice", F.least("_tile", "_other").alias("_low"), F.greatest("_tile", "_other").alias("_high"),
        "_tile", "uid_scrutin", "acteurRef", *COUNTS)
    return dealt_out(tiled, [*group, *BLOCK])


def _numbered(texts: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """The place of each text among the distinct ones in binary order, and these."""
    coded = texts.combine_chunks().dictionary_encode()
    order = pc.array_sort_indices(coded.dictionary)
    place = np.empty(len(order), np.int32)
    place[order.to_numpy()] = np.arange(len(order), dtype=np.int32)
    return place[coded.indices.to_numpy()], coded.dictionary.take(order)


def multiply(rows: pa.Table, members_at_once: int = DEFAULT_BLOCK_ROWS) -> pa.Table:
    """Combinations (``tot``) and those alike (``sim``) of all pairs of members in a block of ballots.

    Ids stay in Arrow's columns, which take a fraction of the memory of Python's texts.
    """
    (member, names), (call, calls) = _numbered(rows["acteurRef"]), _numbered(rows["uid_scrutin"])
    tile = np.zeros(len(names), np.int32)
    tile[member] = rows["_tile"].to_numpy()
    across = rows["_low"][0] != rows["_high"][0]   # pairs within a tile belong to that tile's own block

    def matrices(first: int) -> np.ndarray:
        own = (member >= first) & (member < first + members_at_once)
        dense = np.zeros((len(COUNTS), min(members_at_once, len(names) - first), len(calls)))
        for matrix, column in zip(dense, COUNTS):
            matrix[member[own] - first, call[own]] = rows[column].to_numpy()[own]
        return dense

    found = []
    for i in range(0, len(names), members_at_once):
        left = matrices(i)
        for j in range(i, len(names), members_at_once):
            right = left if i == j else matrices(j)
            tot = left[0] @ right[0].T
            sim = left[1] @ right[1].T
            for x, y in zip(left[2:], right[2:]):
                sim += x @ y.T
            x, y = np.nonzero(np.triu(tot, 1) if i == j else tot)
            if across:
                kept = tile[x + i] != tile[y + j]
                x, y = x[kept], y[kept]
            found.append(pa.table({"acteur1": names.take(pa.array(x + i)), "acteur2": names.take(pa.array(y + j)),
                                   "sim": sim[x, y].astype(np.int64), "tot": tot[x, y].astype(np.int64)}))
    return pa.concat_tables(found)


def pair_products(b: DataFrame, group: list[str], *, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Sums of combinations per (group..., acteur1, acteur2) in ``sim`` and ``tot``."""
    placed = blocks(b.filter(F.col("acteurRef").isNotNull()), group, block_rows)
    types = dict(placed.dtypes)

    def product(rows: pa.Table) -> pa.Table:
        found = multiply(rows)
        return pa.table({g: pa.repeat(rows[g][0], len(found)) for g in group} | dict(zip(found.column_names, found.columns)))

    schema = ", ".join([f"{g} {types[g]}" for g in group] + ["acteur1 string, acteur2 string, sim long, tot long"])
    parts = placed.groupBy(*group, *BLOCK).applyInArrow(product, schema)
    return parts.groupBy(*group, *PAIR).agg(F.sum("sim").alias("sim"), F.sum("tot").alias("tot"))


def pair_counts(votes: DataFrame, *, group: list[str] | None = None, block_rows: int = DEFAULT_BLOCK_ROWS,
                include_zero: bool = True) -> DataFrame:
    """``nb_votes_semblables`` and ``nb_votes_tot`` per (group..., acteur1, acteur2).

    ``group`` adds grouping columns that are also part of the roll-call key
    (for example the year).  Without ``include_zero`` only pairs that agreed
    at least once are kept.
    """
    group = group or []
    # Roll calls and blocks are both taken from the ballots, so these are written down once.
    own = cut_lineage(ballots(votes, ["uid_scrutin", *group]))
    out = pair_products(own, group, block_rows=block_rows).select(
        *group, *PAIR, F.col("sim").alias("nb_votes_semblables"), F.col("tot").alias("nb_votes_tot"))
    return out if include_zero else out.filter(F.col("nb_votes_semblables") >= 1)


def co_presence(votes: DataFrame, **kw) -> DataFrame:
    """Combinations shared in the same roll call, any positions, per pair."""
    return pair_counts(votes, **kw).select("acteur1", "acteur2", "nb_votes_tot")


def co_agreement(votes: DataFrame, **kw) -> DataFrame:
    """Combinations with the same expressed position in the same roll call, per pair."""
    expressed = votes.filter(F.col("vote_position").isin(EXPRESSED))
    return pair_counts(expressed, include_zero=False, **kw).select("acteur1", "acteur2", "nb_votes_semblables")


def with_ratio(pairs: DataFrame) -> DataFrame:
    """Add ``ratio_votes_semblables``; a zero total gives null, never a division error."""
    return pairs.withColumn(
        "ratio_votes_semblables",
        F.when(F.col("nb_votes_tot") > 0, F.col("nb_votes_semblables") / F.col("nb_votes_tot")),
    )


CO_VOTES_COLUMNS = [
    "acteur1", "depute1_nom", "depute1_prenom", "parti1_id", "parti1_libelle", "parti1_libelleAbrev",
    "acteur2", "depute2_nom", "depute2_prenom", "parti2_id", "parti2_libelle", "parti2_libelleAbrev",
    "nb_votes_semblables", "nb_votes_tot", "ratio_votes_semblables",
]


def label_pairs(pairs: DataFrame, members: DataFrame, bodies: DataFrame) -> DataFrame:
    """Add names and party of both members; party labels from PARPOL bodies only.

    Members and their party labels are joined into one table keyed by member
    id and written to the checkpoint folder once (one row per member), so the
    member and body documents are parsed once, not once per side; that table
    is then joined to each side of the pair (a role-playing dimension).  It
    is keyed by id, so no pair row is duplicated.
    """
    parties = bodies.filter(F.col("codeType") == "PARPOL").select(
        F.col("uid").alias("id_par_pol"), "libelle", "libelleAbrev")
    side = cut_lineage(members.select("uid", "nom", "prenom", "id_par_pol").join(parties, "id_par_pol", "left"))
    out = pairs
    for n in ("1", "2"):
        s = side.select(
            F.col("uid").alias(f"_m{n}"), F.col("nom").alias(f"depute{n}_nom"),
            F.col("prenom").alias(f"depute{n}_prenom"), F.col("id_par_pol").alias(f"parti{n}_id"),
            F.col("libelle").alias(f"parti{n}_libelle"), F.col("libelleAbrev").alias(f"parti{n}_libelleAbrev"))
        out = out.join(s, out[f"acteur{n}"] == s[f"_m{n}"], "left").drop(f"_m{n}")
    return out.select(*CO_VOTES_COLUMNS)


def co_votes(votes: DataFrame, members: DataFrame, bodies: DataFrame, *, include_zero: bool = False,
             **kw) -> DataFrame:
    """The pair table with names, parties and the agreement ratio."""
    pairs = with_ratio(pair_counts(votes, include_zero=include_zero, **kw))
    return label_pairs(pairs, members, bodies)


def top_interparty(co: DataFrame, k: int = 200) -> DataFrame:
    """The k pairs from different known parties that agreed most, ranked 1..k.

    ``orderBy`` + ``limit`` runs as a per-partition top-k followed by a merge
    of k rows per partition, so only k rows ever meet in one task.
    """
    order = [F.col("nb_votes_semblables").desc(), F.col("acteur1").asc(), F.col("acteur2").asc()]
    top = (
        co.filter(F.col("parti1_id").isNotNull() & F.col("parti2_id").isNotNull()
                  & (F.col("parti1_id") != F.col("parti2_id")))
        .orderBy(*order)
        .limit(k)
    )
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *CO_VOTES_COLUMNS)


def party_pair_affinity(co_with_zero: DataFrame) -> DataFrame:
    """Agreement summed over member pairs, per unordered party pair (same-party included)."""
    p1, p2 = F.col("parti1_id"), F.col("parti2_id")
    return (
        co_with_zero.filter(p1.isNotNull() & p2.isNotNull())
        .groupBy(F.least(p1, p2).alias("parti_a"), F.greatest(p1, p2).alias("parti_b"))
        .agg(F.count(F.lit(1)).alias("n_pairs"),
             F.sum("nb_votes_semblables").cast("bigint").alias("nb_votes_semblables"),
             F.sum("nb_votes_tot").cast("bigint").alias("nb_votes_tot"))
        .withColumn("ratio", F.col("nb_votes_semblables") / F.col("nb_votes_tot"))
    )


def similarity_neighbours(co_with_zero: DataFrame, *, min_total: int = 20, k: int = 10) -> DataFrame:
    """For each member, the k partners with the highest agreement ratio.

    A ``row_number() <= k`` filter is planned with a partial window group
    limit before the shuffle, so each task keeps at most k rows per member.
    """
    q = co_with_zero.filter(F.col("nb_votes_tot") >= min_total)
    cols = ["ratio_votes_semblables", "nb_votes_semblables", "nb_votes_tot"]
    both = q.select(F.col("acteur1").alias("acteur"), F.col("acteur2").alias("neighbour"), *cols).unionByName(
        q.select(F.col("acteur2").alias("acteur"), F.col("acteur1").alias("neighbour"), *cols))
    w = Window.partitionBy("acteur").orderBy(
        F.col("ratio_votes_semblables").desc(), F.col("nb_votes_tot").desc(), F.col("neighbour").asc())
    return (
        both.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("acteur", "rank", "neighbour", *cols)
    )
