"""Render per-participant chat training examples using only built-in Spark functions.

Each conversation is rendered once per speaker. That speaker's turns take the assistant role and
count towards the loss; all other speakers appear as named users.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchfeed.operators.joins import join_lookup
from merchfeed.sources.workspace import materialize

SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"
# Fixed overhead added to each turn's text length, which bounds the number of turns per part.
TURN_CHARS = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters and role labels. Defaults follow ChatML."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    assistant: str = "assistant"
    named_user: str = "user name="


def render_participant_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = 1 << 20,
    conversation_col: str = "conv_id",
    order_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Return one training example per conversation, `participant` and `part`.

    Each row has the rendered `text`, `n_turns` and a loss mask. `loss_spans` holds the zero-based
    [`start`, `end`) code point ranges of the participant's own texts, including their end markers,
    and `n_loss_chars` is their total length. Conversations longer than `part_chars` are split,
    without truncation, into parts with increasing numbers. A single turn is never split.

    Turns are deduplicated and ordered by `order_col` (nulls last), then by speaker and text. The
    `system` speaker keeps the system role, and a null speaker becomes a user named `unknown`.
    Neither is a participant, so a conversation with no other speaker yields no rows. Null text is
    treated as empty. Markers in texts and names are escaped with a space to prevent turn injection.
    Rows with a null conversation id form a single conversation. Other columns are ignored, and
    empty input yields empty output.
    """
    turn = F.struct(
        F.isnull(order_col).alias("unplaced"),
        F.col(order_col).alias("order"),
        F.col(speaker_col).cast("string").alias("speaker"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    # Wrap the id in a struct to make the join key null-safe.
    conversation_key = F.struct(F.col(conversation_col).alias("id"))
    views = _build_participant_views(
        turns.select(conversation_key.alias("conversation"), turn.alias("turn")),
        part_chars,
    )
    messages = F.transform(
        "turns", lambda turn: _render_message(turn, F.col("participant"), template)
    )
    examples = views.withColumn("messages", messages).withColumn(
        "loss_spans", _compute_loss_spans()
    )
    lines = F.transform(
        "messages", lambda msg: F.concat(msg.head, msg.body, F.lit("\n"))
    )
    n_loss_chars = F.aggregate(
        "loss_spans", F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    return examples.select(
        F.col("conversation.id").alias(conversation_col),
        "participant",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(lines, "").alias("text"),
        "loss_spans",
        n_loss_chars.alias("n_loss_chars"),
    )


def _build_participant_views(turns: DataFrame, part_chars: int) -> DataFrame:
    """Collect the sorted `turns` of each conversation part, with one row per `participant`."""
    weight = F.length("turn.text").cast("long") + TURN_CHARS
    sorted_turns = F.sort_array(F.collect_set("turn")).alias("turns")
    sizes = turns.groupBy("conversation").agg(F.sum(weight).alias("weight"))
    oversized_keys = materialize(
        sizes.filter(F.col("weight") > part_chars).drop("weight")
    )
    views = (
        turns.join(oversized_keys, "conversation", "anti")
        .groupBy("conversation")
        .agg(F.lit(0).cast("long").alias("part"), sorted_turns)
        .withColumn("participant", F.explode(F.array_distinct("turns.speaker")))
    )
    if not oversized_keys.isEmpty():
        # Sum weights per range partition so that no task processes an entire long conversation.
        turns_to_split = turns.join(oversized_keys, "conversation", "semi").distinct()
        turns_to_split = turns_to_split.repartitionByRange("conversation", "turn")
        turns_to_split = materialize(
            turns_to_split.withColumns(
                {"range": F.spark_partition_id(), "weight": weight}
            )
        )
        range_totals = turns_to_split.groupBy("conversation", "range").agg(
            F.sum("weight").alias("weight")
        )
        offsets = range_totals.withColumn(
            "offset", _sum_preceding_weights("range", "conversation")
        )
        preceding_weight = F.col("offset") + _sum_preceding_weights(
            "turn", "conversation", "range"
        )
        parts = (
            turns_to_split.join(offsets.drop("weight"), ["conversation", "range"])
            .withColumn("part", F.floor(preceding_weight / part_chars))
            .groupBy("conversation", "part")
            .agg(sorted_turns)
        )
        speakers = turns_to_split.select(
            "conversation", F.col("turn.speaker").alias("participant")
        )
        participants = materialize(speakers.distinct())
        views = views.unionByName(
            join_lookup(parts, participants, "conversation", like=turns_to_split)
        )
    return views.filter(F.col("participant") != SYSTEM)


def _sum_preceding_weights(order_col: str, *partition_cols: str) -> Column:
    return F.sum("weight").over(
        Window.partitionBy(*partition_cols).orderBy(order_col)
    ) - F.col("weight")


def _render_message(
    turn: Column, participant: Column, template: ChatTemplate
) -> Column:
    """Render a turn as a struct of `head`, `body` and `own` (true for the participant's turns)."""
    markers = (template.start, template.end)
    escape_pattern = "|".join(
        f"(?<={re.escape(marker[0])})(?={re.escape(marker[1:])})" for marker in markers
    )
    speaker_name = F.regexp_replace(
        F.coalesce(turn.speaker, F.lit(UNKNOWN_SPEAKER)), r"\s", "_"
    )
    is_participant = turn.speaker.eqNullSafe(participant)

    def escape_markers(text: Column) -> Column:
        has_marker = text.contains(template.start) | text.contains(template.end)
        return F.when(
            has_marker, F.regexp_replace(text, escape_pattern, " ")
        ).otherwise(text)

    role = (
        F.when(turn.speaker == SYSTEM, SYSTEM)
        .when(is_participant, template.assistant)
        .otherwise(F.concat(F.lit(template.named_user), escape_markers(speaker_name)))
    )
    return F.struct(
        F.concat(F.lit(template.start), role, F.lit("\n")).alias("head"),
        F.concat(escape_markers(turn.text), F.lit(template.end)).alias("body"),
        is_participant.alias("own"),
    )


def _compute_loss_spans() -> Column:
    """Compute the spans of the participant's message bodies in the newline-joined `messages`."""

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.length + F.length(message.head)
        end = start + F.length(message.body)
        span = F.struct(start.alias("start"), end.alias("end"))
        spans = F.when(message.own, F.array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial_state = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
    return F.aggregate(
        "messages", initial_state, accumulate_spans, lambda acc: acc.spans
    )
