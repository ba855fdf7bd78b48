"""Conversations as training text with a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropwise.llm.expressions import let

# A block is <|role|>ROLE<|text|>TEXT<|end|>. Further turns of the same role
# follow in the same block, each after <|next|>.
ROLE, TEXT, NEXT, END = "<|role|>", "<|text|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    """Break up every ``<|`` of a text by one backslash more than it has."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text before ``escape``."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One training text per conversation, from rows of conv_id, turn, role and text.

    Returns ``conv_id``, ``formatted`` and ``segments``: the same text in
    parts, each marked whether its tokens count for the loss. Those are the
    texts of ``learned_role``, without the marks around them.

    Turns are ordered by turn, then role and text, so that repeated turn
    numbers have a defined order; rows without a turn number come first and
    repeated rows stay. Adjacent turns of one role share a block. A null role
    or text is an empty one. ``<|`` inside roles and texts is escaped, so no
    text can imitate a mark, and read_conversations() gets the turns back.
    """
    blank = lambda c: F.coalesce(F.col(c), F.lit(""))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", blank("role").alias("role"), blank("text").alias("text")))).alias("turns"))

    def merged(t: Column) -> Column:
        """Blocks of adjacent turns with the same role: role and texts."""
        opens = F.filter(F.sequence(F.lit(0), F.size(t) - 1), lambda i: (i == 0) | (F.get(t, i)["role"] != F.get(t, i - 1)["role"]))
        upto = lambda s, k: F.coalesce(F.get(s, k + 1), F.size(t))
        return let(opens, lambda s: F.transform(s, lambda i, k: F.struct(F.get(t, i)["role"].alias("role"), F.transform(F.slice(t, i + 1, upto(s, k) - i), lambda x: x["text"]).alias("texts"))))

    def parts(block: Column) -> Column:
        learned = block["role"] == learned_role
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        head = lambda i: F.when(i == 0, F.concat(F.lit(ROLE), escape(block["role"]), F.lit(TEXT))).otherwise(F.lit(NEXT))
        texts = F.flatten(F.transform(block["texts"], lambda t, i: F.array(part(head(i), F.lit(False)), part(escape(t), learned))))
        return F.concat(texts, F.array(part(F.lit(END), F.lit(False))))

    blocks = grouped.select("conv_id", let(F.col("turns"), merged).alias("blocks"))
    segments = blocks.select("conv_id", F.flatten(F.transform("blocks", parts)).alias("segments"))
    return segments.select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def read_conversations(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role and text."""
    mark = lambda m: m.replace("|", r"\|")

    def turns(block: Column) -> Column:
        role = unescape(F.substring_index(F.substring(block, len(ROLE) + 1, 2**31 - 1), TEXT, 1))
        texts = F.split(F.split(block, mark(TEXT), 2)[1], mark(NEXT), -1)
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    blocks = F.filter(F.split(formatted, mark(END), -1), lambda b: b != "")
    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe each one as read back from its training text."""
    out = format_conversations(turns).withColumn("turns", read_conversations(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    out = out.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"), learned.alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"))
    return out.select("conv_id", "n_turns", "turns_sha256", F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
