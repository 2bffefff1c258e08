"""Render each conversation once per participant, with that participant as the assistant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    isnotnull,
    least,
    length,
    lit,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from nearpast.llm.support import frames
from nearpast.plans.lineage import with_columns_computed_once, materialize
from nearpast.plans.lookups import lookup_join

# ChatML message delimiters.
MESSAGE_START = "<|im_start|>"
MESSAGE_END = "<|im_end|>"

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"


def rotate_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    max_turns: int = 512,
    context_turns: int = 32,
) -> DataFrame:
    """Build training samples from rows of `conv_id`, `turn`, `speaker_col` and `text`.

    In each sample, the `perspective` speaker is rendered as the assistant and the other speakers
    as named users. `system` messages keep their role. `mask` is the loss mask: one span per
    assistant message, including its end token, given as `start` and exclusive `end` code point
    offsets into `text`. The output also has `conv_id`, `part`, `n_turns` and `n_trained`, the
    number of code points in the mask.

    Conversations longer than `max_turns` are split into parts of that size, numbered from 0, and
    each part is rendered for its own speakers. Later parts are prefixed with the first part's
    leading system messages and the previous part's last `context_turns` turns. These context turns
    count towards `n_turns` but are excluded from the mask, so each message is trained on once. No
    turn is dropped, and no task holds an entire long conversation.

    Turns are ordered by `turn` (nulls first), then speaker and text. Rows are deduplicated, null
    text is treated as empty, and rows with a null `conv_id` are dropped. A null or blank speaker is
    rendered as the user `unknown` and gets no perspective. Whitespace in rendered names becomes
    `_`, and `<|` is escaped as `< |` everywhere, so content cannot inject a message delimiter.
    Other columns are ignored.
    """
    if max_turns < 1 or context_turns < 1:
        raise ValueError("max_turns and context_turns must be positive")
    speaker_name = col(speaker_col).cast("string")
    turns = turns.select(
        "conv_id",
        "turn",
        when(speaker_name.rlike(r"\S"), speaker_name).alias("speaker"),
        coalesce("text", lit("")).alias("text"),
    ).where(isnotnull("conv_id"))

    messages = sort_array(collect_set(struct("turn", "speaker", "text", "is_context")))
    parts = _split_conversations(turns, max_turns, context_turns)
    dialogues = parts.groupBy("conv_id", "part").agg(messages.alias("turns"))
    speakers = F.filter("turns", lambda turn: ~turn["is_context"])["speaker"]
    participants = array_except(array_compact(speakers), array(lit(SYSTEM)))
    samples = dialogues.withColumn("perspective", explode(participants))
    samples = with_columns_computed_once(
        samples, messages=transform("turns", _render_turn)
    )
    samples = with_columns_computed_once(
        samples, mask=_build_loss_mask(col("messages"))
    )

    lines = transform(
        "messages", lambda msg: concat(msg["head"], msg["body"], lit("\n"))
    )
    n_trained = aggregate(
        "mask", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return samples.select(
        *("conv_id", "part", "perspective"),
        size("messages").alias("n_turns"),
        array_join(lines, "").alias("text"),
        "mask",
        n_trained.alias("n_trained"),
    )


def _split_conversations(
    turns: DataFrame, max_turns: int, context_turns: int
) -> DataFrame:
    """Return one row per turn and `part` it appears in, with `is_context` set outside its own part.

    Only turns in long conversations are numbered, using a distributed sort.
    """
    counts = turns.groupBy("conv_id").count().where(col("count") > max_turns)
    long_ids = frames.broadcast_if_small(
        materialize(counts.select("conv_id"), "long-conversations")
    )
    unsplit = turns.join(long_ids, "conv_id", "left_anti")
    unsplit = unsplit.withColumns(
        {"part": lit(0).cast("long"), "is_context": lit(False)}
    )
    if long_ids.isEmpty():
        return unsplit

    ranked = frames.with_rank(
        turns.join(long_ids, "conv_id", "left_semi").distinct(), *turns.columns
    )
    numbered = frames.with_position(materialize(ranked, "long-turns"))
    bounds = numbered.groupBy("conv_id").agg(
        F.min("position").alias("first"),
        F.min(when(~col("speaker").eqNullSafe(SYSTEM), col("position"))).alias(
            "opened"
        ),
        F.max("position").alias("last"),
    )
    own_part, last_part = (
        expr(f"({name} - first) DIV {max_turns}") for name in ("position", "last")
    )
    is_system_prompt = (own_part == 0) & (col("position") < col("opened"))
    is_overlap = (
        col("position") - col("first")
    ) % max_turns >= max_turns - context_turns
    end_part = (
        when(is_system_prompt, last_part)
        .when(is_overlap, least(own_part + 1, last_part))
        .otherwise(own_part)
    )
    part_turns = lookup_join(numbered, bounds, ["conv_id"])
    part_turns = part_turns.withColumn("part", explode(sequence(own_part, end_part)))
    is_context = (col("part") > own_part).alias("is_context")
    return unsplit.unionByName(part_turns.select(*turns.columns, "part", is_context))


def _render_turn(turn: Column) -> Column:
    speaker = turn["speaker"]
    is_assistant = speaker.eqNullSafe(col("perspective"))
    name = regexp_replace(coalesce(speaker, lit(UNKNOWN_SPEAKER)), r"\s", "_")
    role = (
        when(is_assistant, "assistant")
        .when(speaker == SYSTEM, SYSTEM)
        .otherwise(concat(lit("user name="), _escape_special_tokens(name)))
    )
    return struct(
        concat(lit(MESSAGE_START), role, lit("\n")).alias("head"),
        concat(_escape_special_tokens(turn["text"]), lit(MESSAGE_END)).alias("body"),
        (is_assistant & ~turn["is_context"]).alias("is_trained"),
    )


def _build_loss_mask(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + length(message["head"])
        end = start + length(message["body"])
        appended = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message["is_trained"], appended).otherwise(acc["spans"])
        return struct((end + 1).alias("length"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial = struct(lit(0).alias("length"), empty_spans.alias("spans"))
    return aggregate(messages, initial, accumulate_spans)["spans"]


def _escape_special_tokens(text: Column) -> Column:
    return replace(text, lit("<|"), lit("< |"))
