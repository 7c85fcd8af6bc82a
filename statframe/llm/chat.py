"""Conversations as training examples with a loss mask.

Every assistant turn becomes an example of its own: all turns before it are
context, and only that reply is trained on. Turns are marked like this:

    <turn user>
    Is it raining?
    </turn>

Inside a text, each ``<turn`` and ``</turn`` gets a backslash in front, and so
does one that already has backslashes, so that reading back removes exactly one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "\n</turn>\n"
# runs of backslashes are matched from their start only, which keeps long runs linear
PLAIN, ESCAPED = r"(?<!\\)(\\*+</?turn)", r"(?<!\\)\\(\\*+</?turn)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, PLAIN, r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, example, text, loss_start, loss_length) for ``turns`` (conv_id, turn, role, text).

    One example per assistant turn, numbered by that turn's place in the
    conversation from 1 on. ``loss_start`` and ``loss_length`` give the reply
    in code points of the example's text. Turns after the last reply come with
    one more example, which has no loss (null), so that no turn is lost.

    Turns are ordered by ``turn`` (null first), then role and text; repeated
    rows are turns of their own. A null role or text counts as empty. All rows
    with a null conv_id are one conversation. A conversation is read by one task.
    """
    ordered = F.array_sort(F.collect_list(F.struct(
        F.coalesce("turn", F.lit(-(2**63))).alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )))
    parts = F.transform("turns", lambda t: F.struct(
        (t["role"] == "assistant").alias("reply"),
        F.concat(F.lit("<turn "), F.url_encode(t["role"]), F.lit(">\n")).alias("head"),
        escape(t["text"]).alias("body"),
    ))
    chats = turns.groupBy("conv_id").agg(ordered.alias("turns")).select("conv_id", parts.alias("parts"))
    examples = chats.select("conv_id", "parts", F.posexplode("parts").alias("at", "last")).where("last.reply or at = size(parts) - 1")
    before = F.array_join(F.transform(F.slice("parts", F.lit(1), F.col("at")), lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    examples = examples.select("conv_id", (F.col("at") + 1).alias("example"), F.concat(before, F.col("last.head")).alias("context"), "last")
    return examples.select(
        "conv_id", "example",
        F.concat("context", F.col("last.body"), F.lit(END)).alias("text"),
        F.when(F.col("last.reply"), F.length("context")).alias("loss_start"),
        F.when(F.col("last.reply"), F.length("last.body")).alias("loss_length"),
    )


def read_turns(text: Column) -> Column:
    """The turns (role, text) of an example's text."""
    marked = F.filter(F.split(text, END), lambda t: t != "")
    return F.transform(marked, lambda t: F.struct(
        F.url_decode(F.regexp_extract(t, r"\A<turn ([^>]*)>\n", 1)).alias("role"),
        unescape(F.regexp_replace(t, r"\A<turn [^>]*>\n", "")).alias("text"),
    ))


def read_loss(examples: DataFrame) -> Column:
    """The text under an example's loss mask, null without one."""
    return unescape(F.substring(examples["text"], examples["loss_start"] + 1, examples["loss_length"]))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What formatted examples hold, read back from them: one row per conversation.

    (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars).
    The first digest covers role and text of every turn, each followed by a
    line feed; the second, all text under the loss masks in order.
    """
    read = examples.select("conv_id", "example", "text", read_loss(examples).alias("loss"))
    chats = read.groupBy("conv_id").agg(
        read_turns(F.max_by("text", "example")).alias("turns"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", "loss"))), lambda x: F.coalesce(x["loss"], F.lit(""))), "").alias("loss"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
