"""Chat formatting with Spark expressions only.

The turns of a conversation are collected as structs, sorted, and adjacent turns
of one role merged into one block by an array aggregation::

    <s>[INST]user[/INST]first text<sep>second text</s>

``<sep>`` keeps the turns of a block apart.  A control string inside a text gets
a backslash after its first character, and a backslash is doubled, so no text
can open, close or split a block, and reading back restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Strings that mark turns in this template or in common chat models.
CONTROL = r"(/?s>|sep>|\|)"
INSTRUCTION = r"(/?INST\]|/?SYS\])"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Makes a text free of control strings; ``unescape`` undoes it."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    angled = F.regexp_replace(doubled, "<" + CONTROL, "<\\\\$1")
    return F.regexp_replace(angled, r"\[" + INSTRUCTION, "[\\\\$1")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``formatted``.

    Turns are sorted by turn number; ties by role, then text, so repeated rows
    stay and their order is fixed; a null turn number comes first.  A null role
    or text counts as empty.  Rows with a null conversation id form one
    conversation.  Other columns are ignored.  A conversation is one string, so
    its turns meet in one task; conversations spread over all tasks.
    """
    role, text = (escape(F.coalesce(turns[c].cast("string"), F.lit(""))) for c in (role_col, text_col))
    collected = (
        turns.select(turns[conv_col].alias("conv_id"), F.struct(turns[turn_col].alias("turn"), role.alias("role"), text.alias("text")).alias("t"))
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list("t")).alias("turns"))
    )
    indexes = F.sequence(F.lit(0), F.size("turns") - 1)

    def piece(i: Column) -> Column:
        turn, before = F.col("turns")[i], F.try_element_at("turns", F.when(i > 0, i).otherwise(F.size("turns") + 1))
        opening = F.concat(F.lit("<s>[INST]"), turn["role"], F.lit("[/INST]"))
        start = F.when(i == 0, opening).when(before["role"] == turn["role"], F.lit("<sep>")).otherwise(F.concat(F.lit("</s>"), opening))
        return F.concat(start, turn["text"])

    return collected.select("conv_id", F.concat(F.array_join(F.transform(indexes, piece), ""), F.lit("</s>")).alias("formatted"))


def read_conversations(formatted: DataFrame, text_col: str = "formatted") -> DataFrame:
    """Reads formatted conversations back.

    Adds ``turns``, an array of (role, text, learned); ``learned`` is the loss
    mask: true for the texts a model is trained to write.  A null string gives
    null turns.
    """
    blocks = F.filter(F.split(formatted[text_col], "</s>"), lambda b: b != "")

    def turns_of(block: Column) -> Column:
        head = F.instr(block, "[/INST]")
        role = unescape(F.substr(block, F.lit(10), head - 10))
        texts = F.split(F.substr(block, head + 7), "<sep>")
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text"), (role == LEARNED_ROLE).alias("learned")))

    return formatted.withColumn("turns", F.flatten(F.transform(blocks, turns_of)))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations, reads them back and returns counts and digests of what was read."""
    read = read_conversations(format_conversations(turns))
    learned = F.array_join(F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: t["text"]), "")
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
