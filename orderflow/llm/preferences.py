"""Chat formatting of preference pairs.

A pair is two conversations, one chosen and one rejected, that begin alike. The
turns they share become one prompt; what differs becomes two completions in
which only the assistant's words are to be learned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def _escaped(text: Column) -> Column:
    r"""Text in which no turn mark can stand: ``<|`` becomes ``<\|``, and a backslash is added where some are there already."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def _opening(turn: Column) -> Column:
    return F.concat(F.lit(START), _escaped(turn["role"]), F.lit("\n"))


def _closed_text(turn: Column) -> Column:
    return F.concat(_escaped(turn["text"]), F.lit(f"{END}\n"))


def shared_turns(chosen: Column, rejected: Column) -> Column:
    """Number of turns from the start in which role and text are equal."""
    alike = F.zip_with(chosen, rejected, lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    alike = F.slice(alike, F.lit(1), F.least(F.size(chosen), F.size(rejected)))
    differs = F.array_position(alike, F.lit(False))
    return F.when(differs > 0, differs - 1).otherwise(F.size(alike)).cast("int")


def _completion(turns: Column, shared: Column) -> Column:
    """The turns after the shared ones as one text, and as segments that say whether they are learned."""
    segments = F.flatten(F.transform(F.slice(turns, shared + 1, F.size(turns)), lambda t: F.array(
        F.struct(_opening(t).alias("text"), F.lit(False).alias("learned")),
        F.struct(_closed_text(t).alias("text"), F.coalesce(t["role"] == "assistant", F.lit(False)).alias("learned")))))
    return F.struct(F.array_join(F.transform(segments, lambda s: s["text"]), "").alias("text"), segments.alias("segments"))


def format_pairs(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """``pairs`` with ``prompt``, ``shared_turns``, and completions in place of both conversations.

    A conversation is an array of ``(role, text)`` turns in order. A completion
    is a struct of ``text`` and ``segments``: a mask by pieces of the text.
    Prompt and completion joined are the whole conversation. Equal conversations,
    or one that continues the other, leave empty completions. A null
    conversation counts as one without turns, null roles and texts as empty;
    repeated rows stay; columns named like a result are replaced.
    """
    kept = [c for c in pairs.columns if c not in (chosen, rejected, "prompt", "shared_turns", "chosen", "rejected")]
    turns = pairs.select(*kept, *[F.coalesce(F.col(c), F.array().cast(pairs.schema[c].dataType)).alias(to)
                                  for c, to in ((chosen, "chosen"), (rejected, "rejected"))])
    shared = turns.withColumn("shared_turns", shared_turns(F.col("chosen"), F.col("rejected")))
    prompt = F.array_join(F.transform(F.slice("chosen", F.lit(1), F.col("shared_turns")), lambda t: F.concat(_opening(t), _closed_text(t))), "")
    return shared.select(*kept, "shared_turns", prompt.alias("prompt"),
                         *[_completion(F.col(c), F.col("shared_turns")).alias(c) for c in ("chosen", "rejected")])
