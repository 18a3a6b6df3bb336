"""Training chats from dialogues of several speakers, once from each speaker's side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receivables.llm.storage import stored
from receivables.operators.statements import number_within_groups

PART_TURNS = 256
OPENING = 32
NARRATOR = "system"


def _segment(role: Column, name: Column, text: Column) -> Column:
    return F.concat(F.lit("<|im_start|>"), role, F.when(name.isNotNull(), F.concat(F.lit(" name="), name)).otherwise(""), F.lit("\n"),
                    text, F.lit("<|im_end|>\n"))


def speaker_views(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Renders every dialogue (conv_id, turn, role, text) once for each participant.

    That speaker is the assistant, all others are users with their names, and turns
    of `system` stay as they are and belong to no participant. Returns conv_id,
    speaker, part, piece, n_turns, text and spans: the [start, end) characters of the
    text that the model learns to write, which are the speaker's own words with their end mark.

    A dialogue comes in parts of `part_turns` consecutive turn numbers. A part with more
    rows than that, as numbers can repeat, comes in several pieces of `part_turns` rows,
    counted from 0, so that no row grows with its dialogue; the pieces joined in order of
    part and piece are the whole. Turns with one number are ordered by role and text (by
    its hash if the first OPENING characters are equal), and repeated rows are rendered
    each. A turn without a number comes first, in part -1; a null role is the speaker
    `unknown`, a null text is empty, and turns without a conv_id form one dialogue. A
    dialogue with system turns only has no participant and no row. Other columns are ignored.
    """
    said = stored(turns.select(
        F.col("conv_id").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.monotonically_increasing_id().alias("copy")), "turns")
    speakers = stored(said.where(F.col("role") != NARRATOR).select(F.col("conv_id").alias("of"), F.col("role").alias("speaker")).distinct(), "speakers")
    # The order's keys are short, as a sample of them is collected; `copy` lets equal rows go to several tasks.
    placed = said.select("conv_id", F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-1)).cast("long").alias("part"), "turn", "role",
                         F.substring("text", 1, OPENING).alias("opening"), F.xxhash64("text").alias("text_hash"), "copy", "text")
    numbered = number_within_groups(placed, ("conv_id", "part"), ("turn", "role", "opening", "text_hash", "copy"))
    pieces = numbered.groupBy("conv_id", "part", F.floor((F.col("position") - 1) / part_turns).cast("long").alias("piece")).agg(
        F.array_sort(F.collect_list(F.struct("position", "role", "text"))).alias("said"))

    def line(x: Column) -> Column:
        own, narrator = x.role == F.col("speaker"), x.role == NARRATOR
        role = F.when(own, "assistant").when(narrator, NARRATOR).otherwise("user")
        return F.struct(_segment(role, F.when(~own & ~narrator, x.role), x.text).alias("segment"), own.alias("own"))

    views = pieces.join(speakers, pieces.conv_id.eqNullSafe(speakers.of)).withColumn("lines", F.transform("said", line))
    ends = F.aggregate("lines", F.array(F.lit(0).cast("long")), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + F.length(x.segment))))
    views = views.withColumn("ends", ends)
    head = F.length(F.lit("<|im_start|>assistant\n"))
    spans = F.filter(F.transform("lines", lambda x, k: F.when(x.own, F.struct(
        (F.get(F.col("ends"), k) + head).alias("start"), (F.get(F.col("ends"), k + 1) - 1).alias("end")))), lambda s: s.isNotNull())
    return views.select("conv_id", "speaker", "part", "piece", F.size("lines").cast("long").alias("n_turns"),
                        F.array_join(F.transform("lines", lambda x: x.segment), "").alias("text"), spans.alias("spans"))
