"""Training dialogues from the point of view of every participant.

Each speaker of a conversation in turn becomes the assistant. The others are
rendered as users with their names, and the mask covers what the speaker in
question said, so one dialogue teaches every role in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
# Turns to a rendered part. Longer dialogues are split, so no row grows without bound.
TURNS_PER_PART = 128


def _header(speaker: Column, perspective: Column, instruction: str) -> Column:
    return (F.when(speaker == instruction, F.lit("system"))
            .when(speaker == perspective, F.lit("assistant"))
            .otherwise(F.concat(F.lit("user name="), _name(speaker))))


def _name(speaker: Column) -> Column:
    """The speaker's name without blanks and marks; a changed one ends in a digest, so that no two become the same."""
    plain = F.regexp_replace(speaker, r"[\s<>|]+", "_")
    return F.when(plain == speaker, plain).otherwise(F.concat(plain, F.lit("~"), F.substring(F.md5(speaker), 1, 8)))


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
                        text: str = "text", instruction: str = "system",
                        turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """One row per conversation, participant and part of the dialogue.

    Columns: ``conv_id``, ``perspective`` (the speaker who is the assistant),
    ``part`` (from 0; turns are dealt to parts by their number), ``rendered``
    (the parts of a dialogue joined in order are the whole dialogue),
    ``mask`` (``start`` and ``end`` of each trained span, in characters of
    ``rendered``, end exclusive: the speaker's own words and the mark that ends
    them), ``n_turns`` and ``n_trained``.

    ``instruction`` names the speaker whose turns are instructions; it is shown
    to everyone and gets no perspective. A null speaker is called ``unknown``,
    a null text is empty, and a null turn number comes first. Rows that repeat
    conversation, turn, speaker and text count once; other rows with the same
    turn number follow each other by speaker, then text. Markup inside a text
    is broken up by a space, so it can't forge a turn. A conversation with
    instructions only gives no row.
    """
    clean = F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("<|"), F.lit("< |"))
    rows = turns.select(
        F.col(conversation).alias("conv_id"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(speaker), F.lit("unknown")).alias("speaker"), clean.alias("text")).distinct()
    part = F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(0))
    speakers = (turns.select(F.col(conversation).alias("conv_id"),
                             F.coalesce(F.col(speaker), F.lit("unknown")).alias("perspective"))
                .where(F.col("perspective") != instruction).distinct())
    parts = (rows.groupBy("conv_id", part.cast("long").alias("part"))
             .agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns")))
    views = parts.alias("p").join(speakers.alias("s"), F.expr("p.conv_id <=> s.conv_id")).select(
        "p.conv_id", "perspective", "part", "turns")

    me = F.col("perspective")
    head = lambda t: F.concat(F.lit(START), _header(t["speaker"], me, instruction), F.lit("\n"))
    body = lambda t: F.concat(t["text"], F.lit(END))
    rendered = F.array_join(F.transform("turns", lambda t: F.concat(head(t), body(t), F.lit("\n"))), "")
    sizes = F.transform("turns", lambda t: F.struct(
        F.length(head(t)).alias("head"), F.length(body(t)).alias("body"), (t["speaker"] == me).alias("own")))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(acc: Column, t: Column) -> Column:
        start = acc["at"] + t["head"]
        end = start + t["body"]
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"),
                        F.when(t["own"], F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    return views.select(
        "conv_id", "perspective", "part", rendered.alias("rendered"),
        F.aggregate(sizes, empty, add, lambda a: a["spans"]).alias("mask"),
        F.size("turns").alias("n_turns"),
        F.size(F.filter("turns", lambda t: t["speaker"] == me)).alias("n_trained"))
