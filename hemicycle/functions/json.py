"""VARIANT helpers for documents whose fields may hold one value or a list.

All helpers build Catalyst expressions, so they run inside the JVM and are
evaluated per row without any Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"


def strip_bom(text: Column) -> Column:
    """Remove one leading byte-order mark, if present."""
    return F.when(F.startswith(text, F.lit(BOM)), F.substring(text, 2, 1 << 30)).otherwise(text)


def parse_document(text: Column) -> Column:
    """Parse a text that must hold exactly one JSON value; null otherwise.

    Spark's parser stops after the first complete value, so the text is put in
    a list before its own hash.  Only a text that is one whole value leaves the
    hash in second place: an empty text, a second value and anything after the
    value, a closing bracket included, all give null.
    """
    mark = F.xxhash64(text)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(listed, "$[1]", "long") == mark, F.try_variant_get(listed, "$[0]", "variant"))


def at(v: Column, path: str, kind: str = "string") -> Column:
    """Value at a JSON path cast to ``kind``; null when missing or not castable."""
    return F.try_variant_get(v, path, kind)


def is_object(v: Column, path: str = "$") -> Column:
    """True when the value at ``path`` is a JSON object (a cast to an empty struct succeeds)."""
    return at(v, path, "struct<>").isNotNull()


def is_explicit_null(v: Column, path: str) -> Column:
    """True when the key exists and holds JSON null (missing gives false).

    Reading a value as VARIANT copies all that is below it, so objects and
    lists are ruled out first.
    """
    container = is_object(v, path) | at(v, path, "array<boolean>").isNotNull()
    return ~container & F.coalesce(F.is_variant_null(at(v, path, "variant")), F.lit(False))


def as_list(v: Column, path: str) -> Column:
    """The value at ``path`` as ``array<variant>``.

    A list is returned as it is, one value becomes a list of one, and a
    missing or null value gives an empty list.  Null elements are dropped.
    """
    many = at(v, path, "array<variant>")
    one = F.array(at(v, path, "variant"))
    return F.filter(
        F.coalesce(many, one),
        lambda x: x.isNotNull() & ~F.is_variant_null(x),
    )


def as_text_list(v: Column, path: str) -> Column:
    """Text or list of texts at ``path`` as ``array<string>`` in order."""
    return F.transform(as_list(v, path), lambda x: F.try_variant_get(x, "$", "string"))


def as_struct_list(v: Column, path: str, fields: list[str]) -> Column:
    """The objects at ``path`` as a list of structs with the text ``fields``, by the rules of :func:`as_list`.

    A list of objects is read in one cast.  One object, a missing value and
    lists that hold anything else go through :func:`as_list`, where an element
    that is no object gives a struct of nulls.
    """
    many = at(v, path, f"array<struct<{', '.join(f'{f}: string' for f in fields)}>>")
    each = F.transform(as_list(v, path), lambda x: F.struct(*[at(x, f"$.{f}").alias(f) for f in fields]))
    # The list of one list names ``many``, so that it is read once.
    return F.flatten(F.transform(F.array(many), lambda m: F.when(
        m.isNotNull() & ~F.exists(m, lambda x: x.isNull()), m).otherwise(each)))
