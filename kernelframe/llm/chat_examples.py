"""Supervised chat examples: one per assistant turn, with only that reply trainable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every mark starts with "<", which turn texts can't hold once escaped.
TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"
# Escapes: "~" first when writing and last when reading, so that each text
# is read back exactly.  "<" and "[" open all control strings in common use.
ESCAPES = [("~", "~0"), ("<", "~1"), ("[", "~2")]


def escape(text: Column) -> Column:
    for plain, coded in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(coded))
    return text


def unescape(text: Column) -> Column:
    for plain, coded in reversed(ESCAPES):
        text = F.replace(text, F.lit(coded), F.lit(plain))
    return text


def _head(turn: Column) -> Column:
    return F.concat(F.lit(TURN), escape(turn["role"]), F.lit(BODY))


def prefix_examples(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                    role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Expand every assistant turn into an example with all earlier turns as context.

    Returns (conv_id, example, context, target, tail): the formatted text is
    their concatenation, and the loss mask covers ``target`` alone, the
    escaped reply.  Turns after the last reply form a closing example with a
    null target, so nothing of a conversation is lost.

    Turns are ordered by number, then role and text; null numbers come first.
    A null role or text is empty.  Repeated rows are repeated turns, and rows
    without a conversation id form one conversation.  Contexts are cut from
    the formatted conversation one example at a time, never held together.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                    F.coalesce(text_col, F.lit("")).alias("text"))
    grouped = turns.groupBy(F.col(conv_col).alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # Of each turn: where its text starts and ends in the formatted conversation.
    spans = F.aggregate(
        F.transform("turns", lambda t: F.struct(F.length(_head(t)).alias("head"),
                                                F.length(escape(t["text"])).alias("body"))),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda acc, t: F.struct(
            (acc["at"] + t["head"] + t["body"] + F.lit(len(END))).alias("at"),
            F.concat(acc["spans"], F.array(F.struct((acc["at"] + t["head"]).alias("start"),
                                                    (acc["at"] + t["head"] + t["body"]).alias("end")))).alias("spans")),
        lambda acc: acc["spans"])
    whole = F.array_join(F.transform("turns", lambda t: F.concat(_head(t), escape(t["text"]), F.lit(END))), "")
    placed = grouped.select("conv_id", whole.alias("whole"), F.arrays_zip(
        F.transform("turns", lambda t: t["role"]).alias("role"), spans.alias("span")).alias("placed"))
    last = F.element_at("placed", -1)
    replies = F.filter("placed", lambda t: t["role"] == "assistant")
    rest = F.when(last["role"] != "assistant", F.array(last)).otherwise(F.filter("placed", lambda t: F.lit(False)))
    cut = placed.select("conv_id", "whole", F.posexplode(F.concat(replies, rest)).alias("example", "t"))
    start, end = F.col("t.span.start"), F.col("t.span.end")
    is_reply = F.col("t.role") == "assistant"
    return cut.select(
        "conv_id", "example",
        F.substring("whole", F.lit(1), F.when(is_reply, start).otherwise(end + len(END))).alias("context"),
        F.when(is_reply, F.substring("whole", start + 1, end - start)).alias("target"),
        F.when(is_reply, F.lit(END)).otherwise("").alias("tail"))


def example_digest(examples: DataFrame) -> DataFrame:
    """Read formatted examples back: turns, trainable text and size per conversation.

    The last example of a conversation holds all of its turns.
    """
    text = F.concat("context", F.coalesce("target", F.lit("")), "tail")
    read = examples.select("conv_id", "example", text.alias("text"), "target")
    per_conv = read.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("whole"),
        F.sort_array(F.collect_list(F.when(F.col("target").isNotNull(), F.struct("example", "target")))).alias("loss"),
        F.sum(F.length("text").cast("long")).alias("formatted_chars"))
    turns = F.filter(F.split("whole", r"\Q" + TURN + r"\E"), lambda turn, i: i > 0)

    def plain(turn: Column) -> Column:
        role = F.substring_index(turn, BODY, 1)
        body = F.substring_index(F.substring_index(turn, BODY, -1), END, 1)
        return F.concat(unescape(role), F.lit("\n"), unescape(body), F.lit("\n"))

    loss = F.array_join(F.transform("loss", lambda x: unescape(x["target"])), "")
    return per_conv.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform(turns, plain), ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars")
