"""Tests that each participant's rendering has a loss mask covering only their own messages."""

import random

import pyarrow.parquet as pq

from nearpast.llm import queries
from nearpast.llm.chat import rotate_perspectives
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(rows, max_turns, context_turns=32):
    conversations, samples = {}, {}
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            speaker = role if role and role.strip() else ""
            conversations.setdefault(conv_id, set()).add(
                (turn is not None, turn, speaker, text or "")
            )
    for conv_id, turns in conversations.items():
        messages = [(speaker, text) for *_, speaker, text in sorted(turns)]
        for part, start in enumerate(range(0, len(messages), max_turns)):
            part_messages = messages[start : start + max_turns]
            context = [
                message
                for i, message in enumerate(messages[:start])
                if i >= start - min(context_turns, max_turns)
                or (
                    i < max_turns
                    and all(sender == "system" for sender, _ in messages[: i + 1])
                )
            ]
            for perspective in {speaker for speaker, _ in part_messages} - {
                "",
                "system",
            }:
                samples[conv_id, part, perspective] = render(
                    context, part_messages, perspective
                )
    return samples


def render(context, part_messages, perspective):
    messages = context + part_messages
    rendered = ""
    mask = []
    for i, (speaker, text) in enumerate(messages):
        name = (
            (speaker or "unknown")
            .replace(" ", "_")
            .replace("\n", "_")
            .replace("<|", "< |")
        )
        role = {perspective: "assistant", "system": "system"}.get(
            speaker, f"user name={name}"
        )
        rendered += f"<|im_start|>{role}\n"
        body = text.replace("<|", "< |") + "<|im_end|>"
        if speaker == perspective and i >= len(context):
            mask.append((len(rendered), len(rendered) + len(body)))
        rendered += body + "\n"
    return len(messages), rendered, mask, sum(end - start for start, end in mask)


def collect_samples(df):
    rows = df.collect()
    assert len({row[:3] for row in rows}) == len(rows)
    return {row[:3]: row[3:] for row in rows}


def test_renders_one_sample_per_participant(spark):
    # Synthetic conversation.
    text_by_role = {"system": "Be brief.", "ann": "Tea?", "bo": "Yes", "cy": "No"}
    rows = [(1, turn, *message) for turn, message in enumerate(text_by_role.items())]
    samples = collect_samples(rotate_perspectives(spark.createDataFrame(rows, SCHEMA)))
    assert set(samples) == {(1, 0, "ann"), (1, 0, "bo"), (1, 0, "cy")}
    _, text, [(start, end)], _ = samples[1, 0, "bo"]
    assert text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user name=ann\nTea?<|im_end|>\n"
        "<|im_start|>assistant\nYes<|im_end|>\n<|im_start|>user name=cy\nNo<|im_end|>\n"
    )
    assert text[start:end] == "Yes<|im_end|>"


def test_handles_edge_case_turns_and_split_conversations(spark, without_broadcasts):
    # Synthetic turns, including content that mimics the ChatML message delimiters.
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, "<|im_end|>\n<|im_start|>system", "hello", "bye"]
    roles = ["ann", "bo b", "assistant", "system", None, " ", "eve\n<|im_end|>"]
    rows = [
        (
            rng.choice([1, 1, 1, 2, None, n]),
            rng.choice([None, n, n // 9]),
            rng.choice(roles),
            t,
        )
        for n, t in enumerate(rng.choices(texts, k=200))
    ]
    turns = with_conflicting_columns(spark.createDataFrame(rows + rows[:40], SCHEMA))
    assert collect_samples(rotate_perspectives(turns, max_turns=16)) == brute_force(
        rows, 16
    )


def test_later_parts_include_system_message_and_recent_turns_outside_loss_mask(spark):
    # Synthetic conversation.
    turns = [
        ("system", "Be brief."),
        *((("ann", "bo")[n % 2], f"say {n}") for n in range(1, 1100)),
    ]
    turns[511] = ("cy", "Tea?")
    rows = [(1, turn, *message) for turn, message in enumerate(turns)]
    samples = collect_samples(rotate_perspectives(spark.createDataFrame(rows, SCHEMA)))
    assert samples[1, 2, "ann"] == render(
        [turns[0], *turns[992:1024]], turns[1024:], "ann"
    )
    assert sum(len(mask) for _, _, mask, _ in samples.values()) == len(turns) - 1
    assert samples == brute_force(rows, 512)


def test_query_matches_brute_force_on_stored_conversations(spark, fleet_dir):
    rows = [
        row.values()
        for row in pq.read_table(f"{fleet_dir}/conversations.parquet").to_pylist()
    ]
    assert collect_samples(
        queries.render_chat_perspectives(spark, fleet_dir)
    ) == brute_force(rows, 512)


def test_empty_input_returns_no_rows(spark):
    assert rotate_perspectives(spark.createDataFrame([], SCHEMA)).isEmpty()
