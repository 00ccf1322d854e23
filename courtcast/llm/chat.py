"""Convert multi-party conversations into training examples from each participant's perspective."""

import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.functions.arrays import bind_once, prefix_scan
from courtcast.llm.frames import sanitize_text, settle, with_prefix_sum
from courtcast.operators.joins import join_lookup

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"
# Roughly the number of characters in an 8,192-token context window.
PART_CHARS = 32_768


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering chat messages. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"

    def defuse(self, text: Column) -> Column:
        """Escape template markers in ``text`` by inserting a space, to prevent message injection."""
        for marker in (self.opening, self.closing):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text

    def render(self, message: Column) -> Column:
        """Render a struct of ``role``, ``name`` and ``content`` as newline-terminated text."""
        header = F.concat_ws(" name=", message["role"], message["name"])
        suffix = F.lit(self.closing + "\n")
        return F.concat(
            F.lit(self.opening), header, F.lit("\n"), message["content"], suffix
        )


def rotate_perspectives(
    turns: DataFrame,
    speaker: str = "speaker",
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant.

    ``turns`` has ``conv_id``, ``turn``, ``text`` and the column named by ``speaker``. The other
    participants become named users. The ``system`` speaker keeps its role and is not a
    participant, so a system-only conversation produces no rows.

    Conversations are split at turn boundaries into parts of about ``part_chars``; a participant's
    parts in order form the full conversation. The output has one row per ``conv_id``,
    ``participant`` and ``part`` (increasing, possibly with gaps), with ``messages``, their rendered
    ``text``, and ``loss_spans``: the ``start`` and ``end`` offsets of the participant's message
    content in that text, including the closing marker.

    Turns are ordered by number, nulls first, with ties broken by speaker and text. Rows are
    deduplicated. Null text is treated as empty, a null or blank speaker becomes ``unknown``, and
    rows with a null ``conv_id`` form one conversation. A turn is never split, regardless of its
    length. Other columns are ignored, and empty input produces no rows.
    """
    speaker_name = F.trim(
        F.regexp_replace(template.defuse(F.col(speaker)), r"\s+", " ")
    )
    turns = turns.select(
        "conv_id",
        "turn",
        F.coalesce(F.nullif(speaker_name, F.lit("")), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        template.defuse(sanitize_text("text")).alias("text"),
    )
    # Break ties with a text prefix and a hash to avoid sorting on the full text.
    turns = turns.withColumn(
        "tie", F.struct(F.left("text", F.lit(16)), F.xxhash64("text"))
    )
    sort_keys = ["turn", "speaker", "tie"]

    # Assign parts on a narrow projection. Only long conversations have more than one part, so
    # the two lookup tables joined back to the texts are usually tiny.
    markup_chars = len(template.opening + template.closing + "user name=\n\n")
    turn_chars = (F.length("text") + F.length("speaker") + markup_chars).alias("cost")
    turn_sizes = settle(turns.select("conv_id", *sort_keys, turn_chars).distinct())
    assignments = with_prefix_sum(
        turn_sizes, "before", F.col("cost"), sort_keys, by=["conv_id"]
    )
    assignments = assignments.select(
        "conv_id", *sort_keys, F.expr(f"before DIV {part_chars} AS part")
    )
    overflow_turns = settle(assignments.where("part > 0"))
    participant_lookup = turn_sizes.where(F.col("speaker") != SYSTEM).selectExpr(
        "conv_id", "speaker AS participant"
    )
    participant_lookup = join_lookup(
        participant_lookup.distinct(),
        overflow_turns.select("conv_id").distinct(),
        ["conv_id"],
        "left_semi",
    )

    parts = (
        join_lookup(turns, overflow_turns, ["conv_id", *sort_keys])
        .groupBy("conv_id", F.zeroifnull("part").alias("part"))
        .agg(F.sort_array(F.collect_set(F.struct(*sort_keys, "text"))).alias("turns"))
    )
    part_speakers = F.array_remove(F.array_distinct("turns.speaker"), SYSTEM)
    participants = F.when(F.isnull("participant"), part_speakers).otherwise(
        F.array("participant")
    )
    examples = join_lookup(parts, settle(participant_lookup), ["conv_id"]).withColumn(
        "participant", F.explode(participants)
    )
    examples = examples.select(
        "conv_id", "participant", "part", _build_messages().alias("messages")
    )
    rendered = bind_once(
        F.transform("messages", lambda message: template.render(message)),
        lambda rendered_messages: _render_with_loss_mask(rendered_messages, template),
    )
    return examples.select("*", F.inline(F.array(rendered)))


def _build_messages() -> Column:
    """Convert ``turns`` to chat messages with ``participant`` as the assistant."""

    def to_message(turn: Column) -> Column:
        is_assistant = turn["speaker"] == F.col("participant")
        is_system = turn["speaker"] == SYSTEM
        return F.struct(
            F.when(is_assistant, "assistant")
            .when(is_system, SYSTEM)
            .otherwise("user")
            .alias("role"),
            F.when(~is_assistant & ~is_system, turn["speaker"]).alias("name"),
            turn["text"].alias("content"),
        )

    return F.transform("turns", to_message)


def _render_with_loss_mask(rendered_messages: Column, template: ChatTemplate) -> Column:
    """Concatenate the rendered ``messages`` and compute loss spans for the assistant's content."""

    def get_loss_span(message: Column, message_end: Column) -> Column:
        end = message_end - 1
        start = end - len(template.closing) - F.length(message["content"])
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.when(message["role"] == "assistant", span)

    ends = prefix_scan(
        F.transform(rendered_messages, lambda text: F.length(text)), operator.add
    )
    spans = F.array_compact(F.zip_with("messages", ends, get_loss_span))
    return F.struct(
        F.array_join(rendered_messages, "").alias("text"), spans.alias("loss_spans")
    )
