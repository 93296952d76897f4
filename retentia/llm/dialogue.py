"""Chat training examples from every speaker's point of view.

A dialogue of several parties gives one example a speaker: that speaker's turns are written as
the assistant's and are to be learned, all others become named users. Long dialogues are written
in segments of consecutive messages, so no dialogue has to fit into one row. Every speaker gets
all segments, and each segment opens with the scene set before it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentia.llm.staging import running_total

#: Messages in a segment.
SEGMENT = 64
#: Roles that set the scene for everybody and never speak themselves.
SCENE = ("system",)
NOBODY = "unknown"


@dataclass(frozen=True)
class Template:
    """Marks around a message; ``{}`` in ``user`` is the speaker's name."""

    assistant: str = "<|im_start|>assistant\n"
    user: str = "<|im_start|>user name={}\n"
    scene: str = "<|im_start|>system\n"
    end: str = "<|im_end|>\n"

    def head(self, role: Column, speaker: Column) -> Column:
        before, after = (F.lit(part) for part in self.user.split("{}"))
        named = F.concat(before, role, after)
        return F.when(role == speaker, self.assistant).when(role.isin(*SCENE), self.scene).otherwise(named)


def rotate_perspectives(turns: DataFrame, template: Template = Template(), segment: int = SEGMENT) -> DataFrame:
    """Render every dialogue once for each of its speakers.

    ``turns`` has conv_id, turn, role and text, and should be a stored table. Returns one row a
    dialogue, segment and speaker of the dialogue, also where that speaker is silent:
    ``conv_id``, ``segment``, ``speaker``, ``n_turns``, ``text``, ``mask`` and ``scene_end``.
    ``mask`` holds the character spans (start, end exclusive) of ``text`` to learn from: the
    speaker's words and the end mark after them, so the model learns to stop.

    Segments count from 0. A later one first repeats the scene messages of those before it, each
    different one once, up to the character ``scene_end``. The texts from there on, in the order
    of their segments, join up to the whole dialogue. ``n_turns`` leaves repeated messages out.

    Messages follow by turn, then role and text; those without a turn number come last. A null
    role speaks as ``unknown``, a null text is an empty message, and a repeated row is a message
    of its own. A dialogue in which only the scene is set gives no row, nor does an empty table.
    Other columns are left out.
    """
    said = turns.select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit(NOBODY)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.lit(1).cast("long").alias("one"),
    )
    placed = running_total(said, ["conv_id", "unnumbered", "turn", "role", "text"], "one", "dialogue-turns")
    message = F.struct(F.col("before").alias("place"), "role", "text")

    # Repeated scene messages are dropped before any are collected.
    sets_scene = F.col("role").isin(*SCENE)
    parties = (
        placed.groupBy("conv_id", "role", F.when(sets_scene, F.col("text")).alias("text"))
        .agg(F.min("before").alias("before"))
        .groupBy(F.col("conv_id").alias("_conv_id"))
        .agg(
            F.min("before").alias("first"),
            F.collect_list(F.when(~sets_scene, F.col("role"))).alias("speakers"),
            F.array_sort(F.collect_list(F.when(sets_scene, message))).alias("scene"),
        )
    )
    same = F.col("conv_id").eqNullSafe(F.col("_conv_id"))
    segments = (
        placed.join(parties.select("_conv_id", "first"), same)
        .groupBy("conv_id", F.floor((F.col("before") - F.col("first")) / segment).alias("segment"))
        .agg(F.array_sort(F.collect_list(message)).alias("own"))
    )
    earlier = F.filter("scene", lambda m: m["place"] < F.col("own")[0]["place"])
    views = (
        segments.join(parties, same)
        .select("conv_id", "segment", "own", earlier.alias("earlier"), F.explode("speakers").alias("speaker"))
        .withColumn("messages", F.concat("earlier", "own"))
    )

    def write(done: Column, message: Column) -> Column:
        start = done["at"] + F.length(template.head(message["role"], F.col("speaker")))
        end = start + F.length(message["text"]) + len(template.end)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        own = F.when(message["role"] == F.col("speaker"), F.concat(done["mask"], span)).otherwise(done["mask"])
        return F.struct(end.alias("at"), own.alias("mask"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask"))
    line = lambda m: F.concat(template.head(m["role"], F.col("speaker")), m["text"], F.lit(template.end))
    lines = lambda messages: F.array_join(F.transform(messages, line), "")
    return views.select(
        "conv_id",
        "segment",
        "speaker",
        F.size("own").alias("n_turns"),
        lines("messages").alias("text"),
        F.aggregate("messages", nothing, write, lambda x: x["mask"]).alias("mask"),
        F.length(lines("earlier")).alias("scene_end"),
    )
