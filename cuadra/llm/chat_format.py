"""Chat formatting with Spark expressions only.

A conversation becomes one string of marked turns::

    <|turn|>user<|text|>Hello<|end|><|turn|>assistant<|text|>Hi<|next|>there<|end|>

Adjacent turns of one role share a header; their texts stay apart by a mark.
Control strings inside roles and texts, also those of other common templates,
get a backslash after their first character, one more if they already have
some, so that the original can always be read back.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"
#: This template's marks and those that common tokenizers read as control ids.
CONTROL_STRINGS = (
    TURN, TEXT, NEXT, END, "<|im_start|>", "<|im_end|>", "<|endoftext|>",
    "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
)
_TAILS = "|".join(re.escape(x[1:]) for x in CONTROL_STRINGS)
_PLAIN, _ESCAPED = rf"([<\[])(\\*)({_TAILS})", rf"([<\[])\\(\\*)({_TAILS})"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _PLAIN, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def format_chats(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``segments``, an array of (text, loss), and
    ``formatted``, their concatenation.

    Segments under the loss mask hold the texts of ``trained_role`` and nothing
    else. Turns are ordered by ``turn``, then role and text; null roles and texts
    count as empty, null turns come first, repeated rows stay. Rows without a
    ``conv_id`` form one conversation. Other columns are ignored; an empty table
    gives an empty result.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def render(item: Column, i: Column) -> Column:
        previous = F.col("turns")[F.greatest(i - 1, F.lit(0))]
        header = F.concat(F.when(i > 0, F.lit(END)).otherwise(""), F.lit(TURN), escape(item["role"]), F.lit(TEXT))
        mark = F.when((i > 0) & (previous["role"] == item["role"]), F.lit(NEXT)).otherwise(header)
        return F.array(segment(mark, F.lit(False)), segment(escape(item["text"]), item["role"] == trained_role))

    segments = F.concat(F.flatten(F.transform("turns", render)), F.array(segment(F.lit(END), F.lit(False))))
    chats = chats.select("conv_id", segments.alias("segments"))
    return chats.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_chat(formatted: Column) -> Column:
    """The array of (role, text) turns read back from a formatted conversation."""

    def turns_of(run: Column) -> Column:
        head = F.substring_index(run, TEXT, 1)
        texts = F.split(F.substring(run, F.length(head) + len(TEXT) + 1, F.length(run)), re.escape(NEXT), -1)
        return F.transform(texts, lambda t: F.struct(unescape(head).alias("role"), unescape(t).alias("text")))

    body = F.substring(formatted, F.lit(len(TURN) + 1), F.length(formatted) - len(TURN) - len(END))
    return F.flatten(F.transform(F.split(body, re.escape(END + TURN), -1), turns_of))


def trained_text(segments: Column) -> Column:
    """The original texts under the loss mask, in order, nothing between them."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
