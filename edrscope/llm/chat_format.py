"""Chat training examples by prefix-target expansion, with built-in functions only.

Every assistant turn becomes an example of its own: all turns before it are context, and only
that reply is trained on. Turns are written as ``<|turn|>role<|text|>text<|end|>``. Control
strings inside roles and texts, those of this template and other common ones, get a backslash
after their first character (one more if they have some), which ``read_turns`` takes away again.

Null texts and roles count as empty. Turns are ordered by turn number (null first), then role and
text, so repeated rows stay, next to each other. Turns after the last assistant turn, or all of a
conversation without one, are kept in an example without a target. An empty table gives no
examples; extra columns are not read. A conversation is gathered in one row, since its examples
hold all of it; their size grows with the number of its replies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS\])"  # what follows < or [ in a control string: <|, </s>, [INST] ...


def escape(text: Column) -> Column:
    """``text`` without control strings; reversed by ``unescape``."""
    return F.regexp_replace(text, rf"([<\[])(\\*+){_CONTROL}", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*+){_CONTROL}", "$1$2")


def format_conversations(conversations: DataFrame, target_role: str = "assistant") -> DataFrame:
    """Examples of ``conversations`` (conv_id, turn, role, text).

    Returns ``conv_id``, ``target`` (position of the trained turn from 0; null: nothing is
    trained), ``n_turns``, ``formatted`` and the code points under the loss mask as
    ``loss_start`` and ``loss_length``.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    marked = F.concat(F.lit(TURN), escape(role), F.lit(TEXT), escape(text), F.lit(END))
    turns = (
        conversations.select(
            "conv_id",
            F.struct("turn", role.alias("role"), text.alias("text"), marked.alias("marked"), F.length(escape(text)).alias("size")).alias("said"),
        )
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("said")).alias("said"))
    )
    last = F.size("said") - 1
    targets = turns.select(
        "conv_id",
        "said",
        F.posexplode("said").alias("at", "turn"),
    ).filter((F.col("turn.role") == target_role) | (F.col("at") == last))
    trained = F.col("turn.role") == target_role
    formatted = F.array_join(F.slice(F.col("said.marked"), F.lit(1), F.col("at") + 1), "")
    return targets.select(
        "conv_id",
        F.when(trained, F.col("at")).alias("target"),
        (F.col("at") + 1).alias("n_turns"),
        formatted.alias("formatted"),
        F.col("turn.size").alias("size"),
    ).select(
        "conv_id",
        "target",
        "n_turns",
        "formatted",
        F.when(F.col("target").isNotNull(), F.length("formatted") - F.col("size") - len(END)).alias("loss_start"),
        F.when(F.col("target").isNotNull(), F.col("size")).alias("loss_length"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example: array of struct(role, text)."""

    def parts(turn: Column) -> Column:
        halves = F.split(F.regexp_replace(turn, r"<\|end\|>$", ""), r"<\|text\|>", -1)
        return F.struct(unescape(F.get(halves, F.lit(0))).alias("role"), unescape(F.get(halves, F.lit(1))).alias("text"))

    turns = F.split(formatted, r"<\|turn\|>", -1)
    return F.transform(F.slice(turns, F.lit(2), F.greatest(F.size(turns) - 1, F.lit(0))), parts)


def trained_text(formatted: Column, loss_start: Column, loss_length: Column) -> Column:
    """The text under the loss mask, as it was before escaping; null without a target."""
    return unescape(F.substring(formatted, loss_start + 1, loss_length))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What a reader gets back from the examples of each conversation, as digests.

    ``n_turns`` and ``turns_sha256`` (role, line end, text, line end for each turn) come from the
    example that holds all turns; ``loss_chars`` and ``loss_sha256`` from the trained texts of all
    examples in order; ``formatted_chars`` counts the characters of all examples.
    """
    loss = F.struct("target", trained_text(F.col("formatted"), F.col("loss_start"), F.col("loss_length")).alias("text"))
    whole = F.max_by("formatted", "n_turns")
    gathered = examples.groupBy("conv_id").agg(
        F.max("n_turns").cast("long").alias("n_turns"),
        read_turns(whole).alias("turns"),
        F.array_join(F.sort_array(F.collect_list(F.when(F.col("target").isNotNull(), loss)))["text"], "").alias("loss"),
        F.sum(F.length("formatted")).cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return gathered.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
