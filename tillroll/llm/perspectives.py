"""Render a conversation once for each of its speakers, with that speaker as the assistant.

A dialogue of several people holds a training example for every one of them:
seen from a speaker's place, that speaker's turns are the assistant's, all
others are named users, and only the assistant's words count for the loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import materialise_in_order, number_within

TURNS_PER_PART = 256


def _system_turns_before(numbered: DataFrame, narrator: str) -> DataFrame:
    """Turns of `narrator` once more for every later part, until a part has said the same again."""
    last = numbered.groupBy("_conv").agg(F.max("part").alias("_last")).where("_last > 0")
    said = numbered.where(F.col("_speaker") == narrator).join(last, "_conv")
    latest = said.groupBy("_conv", "_speaker", "_text", "part", "_last").agg(*(F.max_by(c, "_place").alias(c) for c in ("conv_id", "_turn")), F.max("_place").alias("_place"))
    again = F.lead("part").over(Window.partitionBy("_conv", "_text").orderBy("part"))
    until = latest.withColumn("_until", F.coalesce(again, "_last")).where("part < _until")
    return until.withColumn("part", F.explode(F.sequence(F.col("part") + 1, F.col("_until"))))


def render_perspectives(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
    narrator: str = "system",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """One chat text per conversation, speaker and part, with the spans to learn from.

    Returns conv_id, perspective (the speaker who is the assistant), part,
    n_turns, n_repeated, text and loss_spans: the code points [start, end) of
    `text` that the assistant wrote, end marker included. Turns of `narrator` stay system
    turns and give no perspective of their own.

    A dialogue of more than `turns_per_part` turns continues in further parts,
    so no task gathers an unbounded conversation; nothing is left out. Every
    later part opens with the system turns said before it, in their order; of
    those with equal text, only the latest. They are the part's `n_repeated`
    turns and come on top of its own `n_turns`. Turns
    are ordered by `turn`, then speaker and text; repeated turns are all kept. A null speaker is
    named "unknown", a null text is an empty turn, turns with a null
    conversation form one dialogue, and a dialogue of only the narrator or an
    empty table gives no rows. Markers of the chat format that occur inside a
    text are broken up with a space, so a text cannot forge a turn.
    """
    rows = turns.select(
        F.col(conversation).alias("conv_id"),
        F.struct(F.col(conversation).alias("c")).alias("_conv"),
        F.col(turn).alias("_turn"),
        F.coalesce(F.col(speaker).cast("string"), F.lit("unknown")).alias("_speaker"),
        F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("<|"), F.lit("< |")).alias("_text"),
    )
    order = ["_conv", "_turn", "_speaker", "_text"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = number_within(materialise_in_order(ordered, "turns"), ["_conv"], "_place")
    numbered = numbered.withColumn("part", F.floor(F.col("_place") / turns_per_part).cast("int"))

    seats = numbered.where(F.col("_speaker") != narrator).select("_conv", F.col("_speaker").alias("perspective")).distinct()
    told = numbered.unionByName(_system_turns_before(numbered, narrator).select(numbered.columns))
    own = F.col("_speaker") == F.col("perspective")
    name = F.translate("_speaker", "<|>\r\n", "     ")
    head = F.when(F.col("_speaker") == narrator, "system").when(own, "assistant").otherwise(F.concat(F.lit("user name="), name))
    opening = F.concat(F.lit("<|im_start|>"), head, F.lit("\n"))
    said = F.concat("_text", F.lit("<|im_end|>"))
    segments = told.join(seats, "_conv").select(
        "_conv", "perspective", "_place", "part",
        F.concat(opening, said, F.lit("\n")).alias("_segment"),
        F.length(opening).alias("_opening"),
        F.length(said).alias("_said"),
        own.alias("_own"),
    )
    group = ["_conv", "perspective", "part"]
    before = Window.partitionBy(*group).orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("_segment")).over(before), F.lit(0)) + F.col("_opening")
    span = F.when(F.col("_own"), F.struct(start.alias("start"), (start + F.col("_said")).alias("end")))
    repeated = F.size(F.filter("_turns", lambda t: t["_place"] < F.col("part").cast("long") * turns_per_part))
    return (
        segments.withColumn("_span", span)
        .groupBy(*group)
        .agg(
            F.array_sort(F.collect_list(F.struct("_place", "_segment"))).alias("_turns"),
            F.array_sort(F.collect_list("_span")).alias("loss_spans"),
        )
        .select(
            F.col("_conv.c").alias("conv_id"), "perspective", "part",
            (F.size("_turns") - repeated).alias("n_turns"),
            repeated.alias("n_repeated"),
            F.array_join(F.transform("_turns", lambda t: t["_segment"]), "").alias("text"),
            "loss_spans",
        )
    )
