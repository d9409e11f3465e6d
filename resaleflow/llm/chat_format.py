"""Conversations as one training text each, with a loss mask.

Turns are collected as structs, sorted, merged where neighbours have the same
role, and joined to a text. A block is ``<|turn|>role<|text|>text<|end|>``;
merged turns stand in one block with ``<|more|>`` between them, so the turns
can be read back. Control strings inside roles and texts, those of other
common templates included, get a backslash after their first character.
Everything is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, MORE, END = "<|turn|>", "<|text|>", "<|more|>", "<|end|>"
# What may follow the first character of a control string: <|...|>, <s>, </s>, [INST] and [/INST].
_REST = r"(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2")


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """``conv_id``, the ``formatted`` text, and ``loss_spans``: the start and
    length, in characters, of every text of the learned role.

    Rows are ordered by turn, then role and text, nulls first; repeated turns
    are kept. A null role or text is empty. Rows without a conversation id
    form one conversation. A conversation becomes one text, so it must fit in
    a task's memory.
    """
    parts = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.select("conv_id", parts.alias("part")).groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))

    def piece(part: Column, at: Column) -> Column:
        """A turn's text with the marker that precedes it, and whether it is learned."""
        before = F.get("parts", at - 1)["role"]
        head = F.concat(F.lit(TURN), escape(part["role"]), F.lit(TEXT))
        opening = F.when(at == 0, head).when(before == part["role"], F.lit(MORE)).otherwise(F.concat(F.lit(END), head))
        return F.struct(opening.alias("opening"), escape(part["text"]).alias("text"), (part["role"] == learned_role).alias("learned"))

    pieces = talks.select("conv_id", F.transform("parts", piece).alias("pieces"))
    formatted = F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["opening"], p["text"])), ""), F.lit(END))

    def step(state: Column, p: Column) -> Column:
        start = state["at"] + F.length(p["opening"])
        span = F.when(p["learned"], F.array(F.struct(start.alias("start"), F.length(p["text"]).alias("length"))))
        return F.struct((start + F.length(p["text"])).alias("at"), F.concat(state["spans"], F.coalesce(span, no_spans)).alias("spans"))

    no_spans = F.array().cast("array<struct<start:int,length:int>>")
    spans = F.aggregate("pieces", F.struct(F.lit(0).alias("at"), no_spans.alias("spans")), step, lambda s: s["spans"])
    return pieces.select("conv_id", formatted.alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as structs of role and text."""

    def turns_of(block: Column) -> Column:
        halves = F.split(block, r"<\|text\|>")
        role = unescape(F.get(halves, F.lit(0)))
        texts = F.split(F.get(halves, F.lit(1)), r"<\|more\|>")
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    inner = F.substr(formatted, F.lit(len(TURN) + 1))
    blocks = F.split(F.regexp_replace(inner, r"<\|end\|>$", ""), r"<\|end\|><\|turn\|>")
    return F.flatten(F.transform(blocks, turns_of))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")


def format_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations, reads the result back, and returns for each its
    number of turns, the digest of its turns (role and text, a line feed after
    each), the length and digest of the learned text, and the formatted length."""
    read = format_conversations(turns).select(
        "conv_id",
        F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
