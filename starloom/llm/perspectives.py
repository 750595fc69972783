"""Chat formatting that renders a conversation from each participant's perspective, using built-in Spark functions.

The participant takes the assistant role and everyone else becomes a named user. A multi-party conversation therefore
yields one training text per participant, and each participant's turns contribute to the loss exactly once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    floor,
    format_string,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from starloom.llm.running import with_running_total_per_group
from starloom.operators.skew import lookup, lookup_bounded
from starloom.sources.scratch import materialize, stage

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"
PART_CHARS = 2**17

# Fixed cost added to each turn's text length, which bounds the number of turns per part.
TURN_CHARS = 32


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering a turn. ``user`` has a ``%s`` placeholder for the speaker's name. Defaults to ChatML."""

    system: str = "<|im_start|>system\n"
    assistant: str = "<|im_start|>assistant\n"
    user: str = "<|im_start|>user name=%s\n"
    end: str = "<|im_end|>"
    separator: str = "\n"


CHAT_ML = ChatTemplate()


def render_perspectives(
    turns: DataFrame,
    speaker: str = "role",
    template: ChatTemplate = CHAT_ML,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render a stored table of ``conv_id``, ``turn``, ``speaker`` and ``text`` once per participant.

    Returns ``conv_id``, ``participant``, ``part``, ``n_turns``, the rendered ``text`` and its ``loss_spans``: the code
    point offsets (``start``, exclusive ``end``) of the participant's own text and end markers. The rest is masked.

    Conversations longer than ``part_chars`` are split at turn boundaries, so no conversation has to fit in one task.
    Concatenating them in ``part`` order gives the full rendering. A single turn is never split, regardless of length.

    The 'system' speaker is not a participant and keeps its role. A system-only conversation is rendered once, with a
    null participant and no spans. A null speaker becomes 'unknown', null text is treated as empty, and rows with a
    null ``conv_id`` form one conversation. Turns are ordered by number (nulls last), then by speaker and text;
    duplicate rows are kept as separate turns. Other columns are ignored, and empty input gives an empty result.
    """
    name = coalesce(col(speaker).cast("string"), lit(UNKNOWN_SPEAKER))
    text = coalesce("text", lit(""))
    turn = struct(
        col("turn").isNull().alias("is_late"),
        "turn",
        name.alias("speaker"),
        text.alias("text"),
    )
    normalized = turns.select(
        struct("conv_id").alias("conversation"),
        turn.alias("turn"),
        (length(text) + TURN_CHARS).alias("size"),
    )
    participants = array_remove("speakers", SYSTEM)
    perspectives = _split_conversations(normalized, part_chars).select(
        "*", explode_outer(participants).alias("participant")
    )

    def format_turn(turn: Column) -> Column:
        is_own = turn["speaker"].eqNullSafe(col("participant"))
        user_header = format_string(
            template.user, regexp_replace(turn["speaker"], r"\s", "_")
        )
        header = (
            when(is_own, template.assistant)
            .when(turn["speaker"] == SYSTEM, template.system)
            .otherwise(user_header)
        )
        body = concat(turn["text"], lit(template.end))
        return struct(
            header.alias("header"), body.alias("body"), is_own.alias("is_own")
        )

    rendered = transform(
        "turns",
        lambda turn: concat(turn["header"], turn["body"], lit(template.separator)),
    )
    return perspectives.withColumn("turns", transform("turns", format_turn)).select(
        "conversation.conv_id",
        "participant",
        "part",
        size("turns").alias("n_turns"),
        array_join(rendered, "").alias("text"),
        _loss_spans(col("turns"), len(template.separator)).alias("loss_spans"),
    )


def _split_conversations(df: DataFrame, part_chars: int) -> DataFrame:
    """Group sorted ``turns`` by ``conversation`` and ``part``, with the ``speakers`` of the whole conversation."""
    sorted_turns = sort_array(collect_list("turn")).alias("turns")
    sizes = df.groupBy("conversation").agg(F.sum("size").alias("size"))
    oversized = stage(sizes.filter(col("size") > part_chars).select("conversation"))

    def join_oversized(how: str) -> DataFrame:
        return lookup_bounded(df, oversized.df, "conversation", oversized.n_rows, how)

    unsplit = join_oversized("left_anti").groupBy("conversation").agg(sorted_turns)
    unsplit = unsplit.withColumns(
        {"part": lit(0).cast("bigint"), "speakers": array_distinct("turns.speaker")}
    )
    if not oversized.n_rows:
        return unsplit

    # The row ID is only there to avoid skew: it spreads large runs of identical turns across tasks.
    turns_to_split = materialize(
        join_oversized("left_semi").withColumn("row", monotonically_increasing_id())
    )
    with_offsets = with_running_total_per_group(
        turns_to_split, "conversation", ["turn", "row"], "size", "end"
    )
    part = floor((col("end") - col("size")) / part_chars).alias("part")
    participants = (
        turns_to_split.select("conversation", "turn.speaker")
        .distinct()
        .filter(col("speaker") != SYSTEM)
    )
    speaker_arrays = participants.select(
        "conversation", array("speaker").alias("speakers")
    )
    parts = lookup(
        with_offsets.groupBy("conversation", part).agg(sorted_turns),
        speaker_arrays,
        "conversation",
        "left",
    )
    return unsplit.unionByName(parts)


def _loss_spans(turns: Column, separator_chars: int) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(turn["header"])
        end = start + length(turn["body"])
        span = struct(start.alias("start"), end.alias("end"))
        spans = when(turn["is_own"], array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct((end + separator_chars).alias("length"), spans.alias("spans"))

    initial_acc = struct(
        lit(0).alias("length"),
        array().cast("array<struct<start:int,end:int>>").alias("spans"),
    )
    return aggregate(turns, initial_acc, accumulate_spans)["spans"]
