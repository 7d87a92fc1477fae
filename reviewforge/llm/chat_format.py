"""Training examples from conversations: one for each assistant turn.

Every assistant turn becomes an example whose prompt is the whole conversation
before it and whose target is that reply, the only part under the loss. Turns
after the last reply give a last row without a target, so the rows of a
conversation together hold all its turns.

A turn is written as <|turn|>role<|text|>text<|end|>. Inside roles and texts, a
backslash is doubled and the control strings of this and other common templates
are broken by a backslash after their first character; dropping each backslash
that precedes another character restores them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Empty places inside <| , <s> , </s> , [INST] , [/INST] , <<SYS>> and <</SYS>> , after the first character.
CONTROL = r"(?<=<)(?=\||/?s>|</?SYS>>)|(?<=\[)(?=/?INST\])"


def escape(value: Column) -> Column:
    """The value without control strings; null gives an empty string."""
    doubled = F.replace(F.coalesce(value, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, CONTROL, r"\\")


def unescape(value: Column) -> Column:
    """The inverse of escape."""
    return F.regexp_replace(value, r"(?s)\\(.)", "$1")


def format_chats(conversations: DataFrame, reply_role: str = "assistant") -> DataFrame:
    """Per conversation and reply: conv_id, example, prompt, target and full (the prompt, the target and its end mark).

    Takes columns conv_id, turn, role and text. Turns sort by turn, then role and text; equal rows all count,
    and rows without conv_id form one conversation. A conversation that doesn't end in a reply has a last row
    with its whole text as prompt and a null target. An empty table gives no rows.
    """
    shown = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    turn = F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        shown.alias("head"), escape(F.col("text")).alias("body"),
    )
    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    last = F.size("turns")
    is_reply = lambda i: F.get("turns", i - 1)["role"] == reply_role
    ends = F.filter(F.sequence(F.lit(1), last), lambda i: is_reply(i) | (i == last))
    examples = turns.select("conv_id", "turns", F.posexplode(ends).alias("example", "at"))
    written = F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END)))
    before = F.array_join(F.slice(written, 1, F.col("at") - 1), "")
    this = F.get("turns", F.col("at") - 1)
    reply = this["role"] == reply_role
    return examples.select(
        "conv_id",
        "example",
        F.concat(before, this["head"], F.when(reply, "").otherwise(F.concat(this["body"], F.lit(END)))).alias("prompt"),
        F.when(reply, this["body"]).alias("target"),
    ).withColumn("full", F.concat("prompt", F.coalesce(F.concat("target", F.lit(END)), F.lit(""))))


def parse_turns(full: Column) -> Column:
    """Array of (role, text) read back from formatted text."""
    parts = F.slice(F.split(full, r"<\|turn\|>"), 2, F.size(F.split(full, r"<\|turn\|>")))
    return F.transform(
        parts,
        lambda p: F.struct(
            unescape(F.substring_index(p, TEXT, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(p, TEXT, -1), END, 1)).alias("text"),
        ),
    )


def chat_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, read back from its examples: turns and replies as digests, and the characters written.

    The last example holds every turn. The targets in order are all text under the loss.
    """
    rows = examples.groupBy("conv_id").agg(
        F.max_by("full", "example").alias("full"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", "target"))), lambda x: unescape(x["target"])), "").alias("loss"),
        F.sum(F.length("full")).alias("formatted_chars"),
    )
    turns = rows.withColumn("turns", parse_turns(F.col("full")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
