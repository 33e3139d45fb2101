"""Chat formatting by prefix-target expansion, in DataFrame functions only.

Every assistant turn becomes one training example: all turns before it are
context and only its own text is trainable.  Turns after the last assistant
turn (or a conversation without one) come as one more example with nothing
trainable, so the formatted output always holds the whole conversation.

A turn is written as ``<turn ROLE>\\n`` + text + ``</turn>\\n``.  Inside roles and
texts the backslash and both angle brackets are written as ``\\b``, ``\\l`` and
``\\g``, so an angle bracket in the output always belongs to the template and
:func:`unescape` gives back the exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.sources.landing import read_table

CLOSE = "</turn>\n"
ESCAPES = {"\\": "\\b", "<": "\\l", ">": "\\g"}


def escape(text: Column) -> Column:
    for plain, code in ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for plain, code in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def format_examples(conversations: DataFrame) -> DataFrame:
    """One row per training example: ``conv_id``, ``example`` (from 1), ``formatted``,
    ``loss_start`` (1-based character) and ``loss_length``.

    ``conversations`` has one row per turn (``conv_id``, ``turn``, ``role``,
    ``text``); other columns are ignored.  Null roles and texts count as
    empty.  Repeated rows and repeated turn numbers are all kept, ordered by
    turn (null first), role and text.  An empty table gives no rows.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def opening(t: Column) -> Column:
        return F.concat(F.lit("<turn "), escape(t["role"]), F.lit(">\n"))

    written = turns.select(
        "conv_id",
        F.transform("turns", lambda t: F.struct(
            opening(t).alias("opening"), escape(t["text"]).alias("text"),
            (t["role"] == "assistant").alias("trainable"))).alias("turns"),
    )
    last = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), last), lambda i: (i == last) | F.element_at("turns", i)["trainable"])
    examples = written.select("conv_id", "turns", F.posexplode(ends).alias("example", "end"))
    before = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("end") - 1),
                                      lambda t: F.concat(t["opening"], t["text"], F.lit(CLOSE))), "")
    target = F.element_at("turns", F.col("end"))
    return (
        examples
        .select("conv_id", (F.col("example") + 1).alias("example"), target.alias("target"),
                F.concat(before, target["opening"]).alias("head"))
        .select("conv_id", "example",
                F.concat("head", "target.text", F.lit(CLOSE)).alias("formatted"),
                (F.length("head") + 1).alias("loss_start"),
                F.when(F.col("target.trainable"), F.length("target.text")).otherwise(0).alias("loss_length"))
    )


def read_back(examples: DataFrame) -> DataFrame:
    """Conversations recovered from formatted examples: ``turns`` (role, text) in order,
    ``loss_text`` (all trainable text, in order) and ``formatted_chars``.

    Each conversation's last example holds all its turns; the trainable text is
    one slice of every example.
    """
    trained = F.struct("example", F.expr("substring(formatted, loss_start, loss_length)").alias("text"))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("formatted"),
        F.sort_array(F.collect_list(trained)).alias("trained"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    parts = F.split("formatted", CLOSE)
    turns = F.transform(
        F.slice(parts, F.lit(1), F.size(parts) - 1),
        lambda t: F.struct(
            unescape(F.substring_index(F.substr(t, F.lit(len("<turn ") + 1)), ">\n", 1)).alias("role"),
            unescape(F.substr(t, F.instr(t, ">\n") + 2)).alias("text")))
    return whole.select(
        "conv_id", turns.alias("turns"),
        unescape(F.array_join(F.transform("trained", lambda t: t["text"]), "")).alias("loss_text"),
        "formatted_chars")


def chat_digest(conversations: DataFrame) -> DataFrame:
    """Per conversation, counts and digests read back from its formatted examples."""
    rows = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back(format_examples(conversations)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(rows, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Training examples of every conversation in ``folder``."""
    return format_examples(read_table(spark, folder, "conversations"))
