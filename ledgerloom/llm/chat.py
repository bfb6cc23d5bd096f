"""Formatting conversations for chat training, and reading the format back.

Each run of turns of one role is one block::

    <|role|>\\n message <|next|> message <|end|>\\n

Adjacent turns of the same role share a block; a mark keeps them apart.  A
vertical bar inside a role or message is escaped, so no text can forge a
mark, and reading the format back gives the turns exactly.  The loss mask
lists the stretches of assistant text, without marks, for training on these
alone.  Everything is written in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, SHUT, NEXT, END = "<|", "|>\n", "<|next|>", "<|end|>\n"


def escape(text: Column) -> Column:
    """Write bars and backslashes so that no mark can appear in the text."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\!"))


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    # Escaped text has no bar, so a bar can stand for the escaped backslashes while the others are read.
    parts = F.split(F.replace(text, F.lit("\\\\"), F.lit("|")), r"\|", -1)
    return F.array_join(F.transform(parts, lambda part: F.replace(part, F.lit("\\!"), F.lit("|"))), "\\")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format every conversation: ``conv_id, formatted, loss_mask``.

    ``turns`` has ``conv_id, turn, role, text``.  Turns are ordered by number
    (NULL first), then role and text; repeated rows stay.  NULL roles and
    texts count as empty, and rows without a conversation id form one
    conversation.  ``loss_mask`` lists ``start`` (from 0) and ``length``, in
    code points of ``formatted``, of each message of ``trained_role``.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    collected = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("turns"))
    # A message opens a block, or continues that of the turn before it.
    opened = F.transform("turns", lambda t, i: F.struct(
        F.when(F.get("turns", i - 1)["role"] == t["role"], F.lit(NEXT))
        .otherwise(F.concat(F.when(i > 0, END).otherwise(""), F.lit(OPEN), escape(t["role"]), F.lit(SHUT))).alias("before"),
        escape(t["text"]).alias("text"), (t["role"] == trained_role).alias("trained")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("mask"))
    spans = F.aggregate("parts", start, lambda done, p: F.struct(
        (done["at"] + F.length(p["before"]) + F.length(p["text"])).alias("at"),
        F.when(p["trained"], F.concat(done["mask"], F.array(F.struct((done["at"] + F.length(p["before"])).alias("start"), F.length(p["text"]).alias("length")))))
        .otherwise(done["mask"]).alias("mask")))
    joined = F.array_join(F.transform("parts", lambda p: F.concat(p["before"], p["text"])), "")
    return (collected.select("conv_id", opened.alias("parts"))
            .select("conv_id", F.concat(joined, F.lit(END)).alias("formatted"), spans["mask"].alias("loss_mask")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role, text``."""
    blocks = F.filter(F.split(formatted, r"<\|end\|>\n", -1), lambda b: b != "")

    def messages(block: Column) -> Column:
        halves = F.split(block, r"\|>\n", 2)
        return F.transform(F.split(halves[1], r"<\|next\|>", -1),
                           lambda m: F.struct(unescape(F.substring(halves[0], 3, 1 << 30)).alias("role"), unescape(m).alias("text")))

    return F.flatten(F.transform(blocks, messages))


def trained_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(loss_mask, lambda m: unescape(F.substring(formatted, m["start"] + 1, m["length"]))), "")
