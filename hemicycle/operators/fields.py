"""Fields of JSON documents: where values stand, of which types, and how often."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.functions.json import strip_bom

# Ship this module's task functions by value, so Python workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KINDS = {tuple: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}   # others are numbers


def no_number(text: str) -> None:
    raise ValueError(text)   # NaN and Infinity are not JSON


def document_fields(text: str) -> dict[str, set[str]]:
    """The types found at each field of a document; nothing for a text that is not one JSON value.

    Objects are read as pairs, so a repeated key counts with all its values.
    """
    try:
        root = json.loads(text, object_pairs_hook=tuple, parse_int=float, parse_constant=no_number)
    except (ValueError, RecursionError):
        return {}
    found: dict[str, set[str]] = {}
    pending = [((), root)]
    while pending:
        keys, value = pending.pop()
        if keys:
            found.setdefault(".".join(keys), set()).add(KINDS.get(type(value), "number"))
        if isinstance(value, tuple):
            pending += [((*keys, key), inner) for key, inner in value]
        elif isinstance(value, list):
            pending += [(keys, inner) for inner in value]
    return found


def listed_fields(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per source, field, and set of types in each batch, with the number of documents and their times."""
    for frame in frames:
        counts: dict[tuple, list] = {}
        for source, landed, text in zip(frame["source"], frame["landed"], frame["content"]):
            for field, types in document_fields(text).items():
                key = (source, field.encode("utf-8", "replace").decode(), ",".join(sorted(types)))
                n, first, last = counts.get(key, (0, landed, landed))
                counts[key] = [n + 1, min(first, landed), max(last, landed)]
        yield pd.DataFrame([(*k, *v) for k, v in counts.items()], columns=["source", "field", "types", "n", "first", "last"])


def field_inventory(documents: DataFrame) -> DataFrame:
    """Every field of the JSON documents of each ``source``, with its types, counts and first and last landing.

    ``documents`` has ``source``, ``landed_at`` and ``content``.  A field is named by its keys,
    joined by dots; lists add nothing to the name.  ``n_null`` counts documents
    with an explicit null there.  Texts that are not JSON are left out.
    """
    texts = documents.filter(F.col("content").isNotNull()).select(
        "source", F.unix_micros("landed_at").alias("landed"), strip_bom(F.col("content")).alias("content"))
    parts = texts.mapInPandas(listed_fields, "source string, field string, types string, n long, first long, last long")
    types = F.split("types", ",")
    return parts.groupBy("source", "field", "types").agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last")) \
        .groupBy("source", "field").agg(
            F.sum("n").alias("n_documents"), F.coalesce(F.sum(F.when(F.array_contains(types, "null"), F.col("n"))), F.lit(0)).alias("n_null"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list(types)))).alias("types"),   # few sets of types per field
            F.timestamp_micros(F.min("first")).alias("first_landed_at"), F.timestamp_micros(F.max("last")).alias("last_landed_at"))
