"""Formats conversations as training text, with Spark expressions only.

Turns are marked with control strings. Neighbouring turns of one role share a
block, in which a separator keeps them apart. Control strings inside texts get
a backslash in front, so every conversation can be read back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that this or other common templates and tokenizers give a meaning.
_CONTROL = r"(?:<\|[a-z_]+\|>|</?s>|\[/?INST\]|<</?SYS>>)"


def escape(text: Column) -> Column:
    """Put a backslash before each control string, and before the backslashes
    that already stand there."""
    return F.regexp_replace(text, rf"(\\*{_CONTROL})", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"\\(\\*{_CONTROL})", "$1")


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``segments``.

    ``segments`` are the consecutive pieces of ``formatted`` with their loss
    mask: ``trained`` is true for the texts of ``trained_role`` and false for
    everything else. Turns are ordered by turn, then role and text, so ties and
    repeated rows have a fixed order and all stay. Null texts and roles count
    as empty; a null id is a conversation of its own.
    """
    ordered = turns.groupBy(F.col(conversation)).agg(F.array_sort(F.collect_list(F.struct(
        F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")))).alias("turns"))
    before = lambda i: F.get("turns", i - 1)["role"]
    opening = lambda x: F.concat(F.lit(START), F.url_encode(x["role"]), F.lit("\n"))
    markup = lambda x, i: (
        F.when(i == 0, opening(x))
        .when(before(i) == x["role"], F.lit(f"\n{SEPARATOR}\n"))
        .otherwise(F.concat(F.lit(f"\n{END}\n"), opening(x)))
    )
    segment = lambda value, trained: F.struct(value.alias("text"), trained.alias("trained"))
    pieces = F.transform("turns", lambda x, i: F.array(
        segment(markup(x, i), F.lit(False)), segment(escape(x["text"]), x["role"] == trained_role)))
    closing = F.array(segment(F.lit(f"\n{END}\n"), F.lit(False)))
    segments = ordered.select(conversation, F.concat(F.flatten(pieces), closing).alias("segments"))
    return segments.select(conversation, F.array_join("segments.text", "").alias("formatted"), "segments")


def parse_turns(formatted: Column) -> Column:
    """The (role, text) turns that a formatted conversation was made from."""
    blocks = F.split(formatted, rf"\n\Q{END}\E\n", -1)
    turns = F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), lambda block: F.transform(
        F.split(F.regexp_replace(block, r"\A[^\n]*\n", ""), rf"\n\Q{SEPARATOR}\E\n", -1),
        lambda part: F.struct(
            F.url_decode(F.substring_index(F.substring(block, len(START) + 1, 2**31 - 1), "\n", 1)).alias("role"),
            unescape(part).alias("text"))))
    return F.flatten(turns)


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescape(s["text"])), "")
