"""Language of texts by fused evidence.

Four kinds of evidence meet in Bayes' rule: the text's byte trigrams under each
language, the language that the markup declares, and a prior from the texts of the
same host.  Host priors are smoothed towards their address suffix, and those
towards all texts, so a host with few pages says little.  An extra class,
``UNKNOWN``, expects every trigram alike and wins where a text is no language at all.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.sources.landing import read_table
from hemicycle.sources.storage import cut_lineage

LANGUAGES = ("de", "en", "es", "fr")
UNKNOWN = "und"
BUCKETS = 1 << 15
PIECE = 1 << 20          # bytes scored at once
SMOOTHING = 20.0         # texts that a host's or suffix's parent counts for
BROADCAST_HOSTS = 50_000
SALTS = 64               # parts of one host when hosts are too many to broadcast


def trigrams(text: str | None) -> np.ndarray:
    """Hashed byte trigrams of a lower-cased text, with one space at either end."""
    data = np.frombuffer(f" {(text or '').lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    mixed = (data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)) * np.uint32(0x9E3779B1)
    return mixed >> np.uint32(17)


def train(samples: dict[str, list[str]]) -> np.ndarray:
    """Log probability of every trigram bucket: one column per language, the last one for ``UNKNOWN``."""
    table = np.zeros((BUCKETS, len(samples) + 1), np.float32)
    for k, texts in enumerate(samples.values()):
        counts = np.full(BUCKETS, 0.05)
        for text in texts:
            counts += np.bincount(trigrams(text), minlength=BUCKETS)
        table[:, k] = np.log(counts / counts.sum())
    table[:, -1] = -np.log(BUCKETS)
    return table


def likelihoods(text: str | None, table: np.ndarray) -> np.ndarray:
    """Log likelihood of a whole text under each class; overlapping trigrams count for a third each."""
    grams = trigrams(text)
    if not (text or "").strip():
        return np.zeros(table.shape[1])
    return sum(table[grams[at:at + PIECE]].sum(0, dtype=float) for at in range(0, len(grams), PIECE)) / 3


def labelled_texts(documents: DataFrame, languages: tuple[str, ...], per_language: int) -> dict[str, list[str]]:
    """At most ``per_language`` texts of each language, picked by a hash of their id."""
    ids = [documents.filter(F.col("lang") == x).select("doc_id", "lang").orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_language)
           for x in languages]
    chosen = ids[0]
    for more in ids[1:]:
        chosen = chosen.union(more)
    rows = documents.join(F.broadcast(chosen.distinct()), ["doc_id", "lang"]).select("lang", "text").toPandas()
    return {x: rows.loc[rows["lang"] == x, "text"].tolist() for x in languages}


def text_evidence(text: Column, table: Broadcast) -> Column:
    @F.pandas_udf("array<double>")
    def evidence(texts: pd.Series) -> pd.Series:
        return pd.Series([likelihoods(t, table.value) for t in texts], dtype=object)

    return evidence(text)


def shares(logs: Column) -> Column:
    """Probabilities from log weights."""
    top = F.array_max(logs)
    odds = F.transform(logs, lambda x: F.exp(x - top))
    return F.transform(odds, lambda x: x / F.aggregate(odds, F.lit(0.0), lambda a, b: a + b))


def smoothed(counts: Column, parent: Column) -> Column:
    """Shares of ``counts`` after ``SMOOTHING`` more texts that are spread as ``parent``."""
    total = F.aggregate(counts, F.lit(SMOOTHING), lambda a, b: a + b)
    return F.zip_with(counts, parent, lambda n, p: (n + SMOOTHING * p) / total)


def identify(rows: DataFrame, table: np.ndarray, languages: tuple[str, ...] = LANGUAGES, *, sure: float = 0.99) -> DataFrame:
    """``rows`` with ``language`` and ``language_probability``.

    A text counts as unknown if it is in none of the languages with a probability
    of at least ``sure``, and as the likeliest language otherwise.

    ``rows`` has ``text``, ``declared`` (a language tag), ``suffix`` and ``host``;
    all may be null, and null hosts and suffixes share one prior.  A text without
    any letter or sign is judged by the other evidence alone.  Existing columns of
    the two names are replaced, all rows stay, and an empty table stays empty.
    """
    spark = rows.sparkSession
    classes, n = [*languages, UNKNOWN], len(languages) + 1
    tag = F.lower(F.substring(F.trim("declared"), 1, 2))
    declared = F.when(tag.isin(*languages), tag).otherwise(F.when(F.coalesce(tag, F.lit("")) == "", "none").otherwise("other"))
    with_text = rows.withColumn("_text", text_evidence(F.col("text"), spark.sparkContext.broadcast(table))) \
        .withColumn("_declared", declared)

    # Expected number of texts in each class, by host and declared tag.
    believed = with_text.select("host", "suffix", "_declared", shares(F.col("_text")).alias("p"))
    counted = cut_lineage(believed.groupBy("host", "suffix", "_declared").agg(*[F.sum(F.col("p")[k]).alias(f"n{k}") for k in range(n)]))

    def totals(*keys: str) -> DataFrame:
        return counted.groupBy(*keys).agg(F.array(*[F.sum(f"n{k}") for k in range(n)]).alias("counts"))

    tags = ["none", "other", *languages]
    seen = {r["_declared"]: r["counts"] for r in totals("_declared").collect()}
    given = np.array([seen.get(x, [0.0] * n) for x in tags]) + 0.5
    everywhere = (given.sum(0) / given.sum()).tolist()
    given = np.log(given / given.sum(0))
    tag_evidence = F.create_map(*[x for k, t in enumerate(tags) for x in (F.lit(t), F.array(*map(F.lit, given[k].tolist())))])

    suffixes = totals("suffix").select("suffix", smoothed(F.col("counts"), F.array(*map(F.lit, everywhere))).alias("_parent"))
    hosts = totals("host", "suffix").alias("h").join(suffixes.alias("s"), F.col("h.suffix").eqNullSafe(F.col("s.suffix"))) \
        .select(F.col("h.host").alias("_host"), F.col("h.suffix").alias("_suffix"), smoothed(F.col("counts"), F.col("_parent")).alias("_prior"))
    same = F.col("host").eqNullSafe(F.col("_host")) & F.col("suffix").eqNullSafe(F.col("_suffix"))
    hosts = cut_lineage(hosts)
    if hosts.count() <= BROADCAST_HOSTS:
        joined = with_text.join(F.broadcast(hosts), same)
    else:   # a host may hold a large share of all rows: deal it out in parts
        salted = hosts.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
        joined = with_text.withColumn("_part", F.pmod(F.xxhash64("text"), F.lit(SALTS))).join(
            salted, same & (F.col("_part") == F.col("_salt"))).drop("_part", "_salt")
    fused = F.zip_with(F.zip_with("_text", F.transform("_prior", lambda x: F.log(x)), lambda a, b: a + b),
                       F.element_at(tag_evidence, F.col("_declared")), lambda a, b: a + b)
    # Unknown, the last class, stands aside unless it is sure.
    chances = F.when(F.col("_chance")[n - 1] >= sure, F.col("_chance")).otherwise(F.slice("_chance", 1, n - 1))
    return (
        joined.withColumn("_chance", shares(fused)).withColumn("_chance", chances)
        .withColumn("language_probability", F.array_max("_chance"))
        .withColumn("language", F.element_at(F.array(*map(F.lit, classes)),
                                             F.array_position("_chance", F.col("language_probability")).cast("int")))
        .drop("_text", "_declared", "_host", "_suffix", "_prior", "_chance")
    )


def page_evidence(pages: DataFrame) -> DataFrame:
    """``page_id``, readable ``text``, ``declared``, ``suffix`` and ``host`` of web pages (``url``, ``html``)."""
    host = F.lower(F.try_parse_url("url", F.lit("HOST")))
    hidden = r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[^>]*>"
    return pages.select(
        "page_id", F.regexp_replace("html", hidden, " ").alias("text"),
        F.nullif(F.regexp_extract("html", r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-z]+)""", 1), F.lit("")).alias("declared"),
        F.substring_index(host, ".", -1).alias("suffix"), host.alias("host"))


def document_evidence(documents: DataFrame) -> DataFrame:
    """``documents`` with their ``lang`` as the declared language and their ``source`` as host."""
    return documents.withColumns({"declared": F.col("lang"), "suffix": F.lit(None).cast("string"), "host": F.col("source")})


def text_model(spark: SparkSession, folder: str, per_language: int = 500) -> np.ndarray:
    """Trigram model fitted on at most ``per_language`` documents of each language."""
    return train(labelled_texts(read_table(spark, folder, "documents"), LANGUAGES, per_language))


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document and every web page (one of the two ids is null)."""
    table = text_model(spark, folder)
    documents = document_evidence(read_table(spark, folder, "documents")).select("doc_id", "text", "declared", "suffix", "host")
    rows = documents.unionByName(page_evidence(read_table(spark, folder, "pages")), allowMissingColumns=True)
    return identify(rows, table).select("doc_id", "page_id", "language", "language_probability")
