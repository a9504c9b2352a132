"""Chat formatting: every dialogue rendered once from each participant's side.

In a rendering the chosen speaker becomes the assistant whose words are
trained on, and everybody else becomes a named user.  One multi-party
dialogue so yields as many training texts as it has speakers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fedframe.session import read_table

END = "<|end|>\n"


def _escaped(text: Column) -> Column:
    """Text whose own ``<|`` cannot be read as a marker of the template."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def _segment(turn: Column, perspective: Column, instructors: tuple[str, ...]) -> Column:
    """A turn's header, its body, and whether the body is trained on."""
    mine = turn["speaker"] == perspective
    header = (F.when(mine, F.lit("<|assistant|>\n"))
              .when(turn["speaker"].isin(*instructors), F.lit("<|system|>\n"))
              .otherwise(F.concat(F.lit("<|user name="), _escaped(turn["speaker"]), F.lit("|>\n"))))
    return F.struct(header.alias("header"), F.concat(_escaped(turn["text"]), F.lit(END)).alias("body"),
                    mine.alias("mine"))


def _mask(segments: Column) -> Column:
    """[start, end) character spans of the bodies that are trained on."""
    start = F.struct(F.lit(0).alias("at"),
                     F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state, s):
        begin = state["at"] + F.length(s["header"])
        end = begin + F.length(s["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"),
                        F.when(s["mine"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(segments, start, step, lambda state: state["spans"])


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                        speaker: str = "role", text: str = "text", turns_per_part: int = 64,
                        instructors: tuple[str, ...] = ("system",)) -> DataFrame:
    """One row per dialogue part and participant, with text and training mask.

    A dialogue is cut into parts of ``turns_per_part`` consecutive turn
    numbers, so that a dialogue of any length spreads over tasks; a part is a
    training text of its own.  Every participant of the whole dialogue gets
    every part, also one in which they stay silent (its mask is empty).
    Speakers named in ``instructors`` give instructions: they are rendered as
    system text and never become the assistant.

    Turns follow each other by number, ties by speaker and text; repeated
    rows count once.  Turns without a number form a last part.  A null
    speaker is called ``unknown``, a null text is empty, and turns without a
    dialogue id are left out, as they belong to no dialogue.  Other columns
    are ignored.

    Columns: conversation, perspective, part, n_turns, text, mask (array of
    ``{start, end}`` character positions in text).
    """
    clean = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(speaker), F.lit("unknown")).alias("speaker"),
        F.coalesce(F.col(text), F.lit("")).alias("text"))
    last_part = F.lit(2 ** 62)
    parts = (clean.withColumn("part", F.coalesce(F.floor(F.col("turn") / turns_per_part), last_part))
             .groupBy("conversation", "part")
             .agg(F.array_distinct(F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))))
                  .alias("turns")))
    speakers = (clean.where(~F.col("speaker").isin(*instructors))
                .select("conversation", F.col("speaker").alias("perspective")).distinct())
    rendered = parts.join(speakers, "conversation").withColumn(
        "segments", F.transform("turns", lambda t: _segment(t, F.col("perspective"), instructors)))
    return rendered.select(
        "conversation", "perspective", "part", F.size("turns").alias("n_turns"),
        F.array_join(F.transform("segments", lambda s: F.concat(s["header"], s["body"])), "").alias("text"),
        _mask(F.col("segments")).alias("mask"))


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations from the side of each of their participants."""
    return (rotate_perspectives(read_table(spark, data_dir, "conversations"))
            .withColumnRenamed("conversation", "conv_id"))
