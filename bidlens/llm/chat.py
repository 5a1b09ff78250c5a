"""Turns conversations into training texts with a loss mask, and back.

``<|role|>user<|text|>first<|and|>second<|end|>`` holds two user turns in a
row; the next speaker follows. Control strings inside roles and texts get a
backslash after their first character, or one more if they have some, so the
texts can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLE, TEXT, AND, END = "<|role|>", "<|text|>", "<|and|>", "<|end|>"

# What follows "<" or "[" in control strings of this and other common templates.
CONTROL = r"(\||/?s>|/?INST\]|/?SYS>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``,
    ``text``): ``formatted`` and ``loss``, the (``start``, ``length``) of every
    text of the role ``learn_from``, in code points.

    Turns are ordered by ``turn``, then role and text; repeated rows are turns
    of their own. Null roles and texts are empty, a null turn comes first, and
    rows without ``conv_id`` form one conversation. Other columns are ignored.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.lag("role").over(order)
    opening = F.length("role") + len(ROLE + TEXT)
    lead = F.when(before.isNull(), opening).when(before == F.col("role"), len(AND)).otherwise(opening + len(END))
    placed = (turns.select("conv_id", "turn", escape(F.coalesce("role", F.lit(""))).alias("role"),
                           escape(F.coalesce("text", F.lit(""))).alias("text"))
              .select("*", F.coalesce(before != F.col("role"), F.lit(True)).cast("int").alias("change"), lead.alias("lead"))
              .select("conv_id", "role", "text", F.sum("change").over(upto).alias("block"),
                      (F.sum(F.col("lead") + F.length("text")).over(upto) - F.length("text")).cast("int").alias("start")))
    # adjacent turns of one role are merged into one block, then the blocks into one text
    texts = F.array_join(F.transform("turns", lambda t: t["text"]), AND)
    spans = F.transform("turns", lambda t: F.struct(t["start"].alias("start"), F.length(t["text"]).alias("length")))
    blocks = (placed.groupBy("conv_id", "block", "role").agg(F.array_sort(F.collect_list(F.struct("start", "text"))).alias("turns"))
              .select("conv_id", "block", F.concat(F.lit(ROLE), "role", F.lit(TEXT), texts, F.lit(END)).alias("text"),
                      F.when(F.col("role") == learn_from, spans).otherwise(F.slice(spans, 1, 0)).alias("loss")))
    return (blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "text", "loss"))).alias("blocks"))
            .select("conv_id", F.array_join(F.transform("blocks", lambda b: b["text"]), "").alias("formatted"),
                    F.flatten(F.transform("blocks", lambda b: b["loss"])).alias("loss")))


def read_turns(formatted: Column) -> Column:
    """The (``role``, ``text``) of all turns in a formatted conversation."""
    literal = lambda mark: f"\\Q{mark}\\E"
    blocks = F.split(formatted, literal(END), -1)

    def turns(block: Column) -> Column:
        halves = F.split(block, literal(TEXT), -1)
        role = unescape(F.substring(halves[0], len(ROLE) + 1, 1 << 30))
        return F.transform(F.split(halves[1], literal(AND), -1),
                           lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns))


def read_learned(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, restored and joined."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")
