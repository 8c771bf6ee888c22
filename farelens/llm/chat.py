"""Chat formatting: every assistant turn becomes a training example of its own.

An example's context is all that came before the reply in its conversation,
and only the reply is trained on.  Written out in full, the examples of a
conversation of n turns repeat its text up to n / 2 times.  ``full_examples``
writes them so, for a trainer that wants whole strings.  ``prefix_examples``
gives each example only the part of its context that is new since the previous
reply, for storage that grows with the turns.

A turn is rendered as ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Control
strings inside texts and roles get a backslash after their first character,
and backslashes are doubled, so ``unescape`` restores every text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

# Strings that chat templates and tokenisers treat as control, not as text.
CONTROL_STRINGS = [
    START, SEP, END, "<|endoftext|>", "<|system|>", "<|user|>", "<|assistant|>",
    "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
]


def escape(text: Column) -> Column:
    """``text`` with its control strings broken up; ``unescape`` is the exact inverse."""
    opened = "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROL_STRINGS)
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), f"({opened})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def prefix_examples(turns: DataFrame) -> DataFrame:
    """One row per assistant turn of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, example (from 0 within the conversation), context_turns,
    context_chars (length of the whole context), prompt (the rendered context
    since the previous reply) and reply (the trainable text).  Turns after the
    last reply come as one more row whose reply is null, so no turn is lost.

    Null roles and texts count as empty.  Turns are taken by ``turn``, nulls
    first; equal turn numbers by role, then text; repeated rows all stay.
    Other columns are ignored.  An empty table gives no rows.
    """
    conversation = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = conversation.rowsBetween(Window.unboundedPreceding, -1)
    is_reply = F.col("role") == "assistant"
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(SEP))
    body = escape(F.col("text"))
    placed = (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumns({"head": head, "body": body})
        .select(
            "conv_id",
            F.row_number().over(conversation).alias("position"),
            F.count(F.when(is_reply, 1)).over(before).alias("example"),
            F.coalesce(F.sum(F.length("head") + F.length("body") + len(END)).over(before), F.lit(0)).alias("start"),
            F.when(is_reply, F.col("head")).otherwise(F.concat("head", "body", F.lit(END))).alias("prompt"),
            F.when(is_reply, F.col("body")).alias("reply"),
        )
    )
    pieces = F.sort_array(F.collect_list(F.struct("position", "prompt")))
    return placed.groupBy("conv_id", "example").agg(
        (F.max("position") - F.when(F.count("reply") > 0, 1).otherwise(0)).alias("context_turns"),
        F.max(F.col("start") + F.length("prompt")).alias("context_chars"),
        F.array_join(F.transform(pieces, lambda p: p["prompt"]), "").alias("prompt"),
        F.max("reply").alias("reply"),
    )


def with_context(examples: DataFrame) -> DataFrame:
    """Each example of ``prefix_examples`` with its ``context`` written out in full.

    The output of a conversation grows with the square of its length, which is
    what whole strings cost.  The row of the turns after the last reply has the
    whole conversation as its context.
    """
    before = Window.partitionBy("conv_id").orderBy("example").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.array_join(F.collect_list(F.concat("prompt", "reply", F.lit(END))).over(before), "")
    return examples.withColumn("context", F.concat(earlier, "prompt"))


def full_examples(turns: DataFrame) -> DataFrame:
    """``prefix_examples`` of ``turns`` with ``context``, all that came before the reply, in place of the prompt."""
    return with_context(prefix_examples(turns)).drop("prompt")


def read_back(examples: DataFrame) -> DataFrame:
    """Per conversation, what its full examples hold once the template is undone.

    Returns conv_id, n_turns, turns_sha256 (hex digest of role, newline, text,
    newline of every turn), loss_chars and loss_sha256 (length and digest of
    the trainable text) and formatted_chars (length of all examples, each with
    its whole context).  Equal digests before and after formatting prove that
    nothing was lost or changed.
    """
    replies = F.sort_array(F.collect_list(F.struct("example", "reply")))
    whole = F.concat("context", F.coalesce(F.concat("reply", F.lit(END)), F.lit("")))
    text = F.col("text")
    plain = unescape(F.replace(F.replace(F.replace(text, F.lit(START), F.lit("")), F.lit(SEP), F.lit("\n")), F.lit(END), F.lit("\n")))
    return (
        examples.withColumn("whole", whole).groupBy("conv_id")
        # The last example holds every turn.
        .agg(F.max_by("whole", "example").alias("text"), replies.alias("replies"), F.sum(F.length("whole")).alias("formatted_chars"))
        .select("conv_id", "text", "formatted_chars", unescape(F.array_join(F.transform("replies", lambda e: e["reply"]), "")).alias("loss"))
        .select(
            "conv_id",
            F.regexp_count("text", F.lit(re.escape(END))).cast("long").alias("n_turns"),
            F.sha2(plain, 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
