"""Tests for rendering conversations from each participant's perspective, on synthetic turns."""

from itertools import groupby

import pyarrow.parquet as pq

from merchfeed.llm import queries
from merchfeed.llm.chat import render_participant_examples
from merchfeed.session import create_small_dataframe
from tests.llm.support import PYTHON_PLAN_NODES, generate_text, with_conflicting_columns
from tests.support import forbidding

COLUMNS = "conv_id long, turn long, role string, text string"


def collect_views(result_df) -> dict[tuple, tuple[str, list[str]]]:
    """Collect the full text and loss span texts for each conversation and participant."""
    views = {}
    for row in sorted(result_df.collect(), key=lambda row: row.part):
        text, loss_texts = views.get((row.conv_id, row.participant), ("", []))
        part_loss_texts = [row.text[span.start : span.end] for span in row.loss_spans]
        assert row.n_loss_chars == sum(map(len, part_loss_texts))
        assert row.n_turns == row.text.count("<|im_start|>")
        views[row.conv_id, row.participant] = (
            text + row.text,
            loss_texts + part_loss_texts,
        )
    return views


def render_expected_views(turns: list[tuple]) -> dict[tuple, tuple[str, list[str]]]:
    """Build the expected output of `collect_views` from turns that are already sorted."""
    expected = {}
    for conv_id, group in groupby(turns, lambda turn: turn[0]):
        messages = [turn[2:] for turn in group]
        for speaker in {role for role, _ in messages} - {"system"}:
            role_headers = {speaker: "assistant", "system": "system"}
            text = "".join(
                f"<|im_start|>{role_headers.get(role, f'user name={role}')}\n{content}<|im_end|>\n"
                for role, content in messages
            )
            loss_texts = [
                f"{content}<|im_end|>" for role, content in messages if role == speaker
            ]
            expected[conv_id, speaker] = (text, loss_texts)
    return expected


def test_renders_realistic_conversations_without_python_udfs(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/conversations.parquet")
    with forbidding(*PYTHON_PLAN_NODES) as check_plan:
        check_plan(result_df := queries.chat_perspectives(spark, medium_dir))

    assert collect_views(result_df) == render_expected_views(
        sorted(tuple(row.values()) for row in table.to_pylist())
    )


def test_splits_long_conversations_into_parts_for_every_participant(spark):
    speakers = ["system", "rare", *["ann", "bo", "cy"] * 300]
    turns = [
        (conv_id, i * i, role, f"😀 {i}")
        for conv_id in (1, None)
        for i, role in enumerate(speakers)
    ]
    turns += [
        (2, 0, "ann", generate_text(50_000, 1)),
        (2, 1, "bo", "ok"),
        (3, 0, "ann", "short"),
    ]
    result_df = render_participant_examples(
        create_small_dataframe(spark, COLUMNS, turns[::-1] * 2), part_chars=10_000
    )

    assert collect_views(result_df) == render_expected_views(turns)
    assert result_df.agg({"n_turns": "max"}).first()[0] <= 40


def test_handles_nulls_duplicates_and_special_tokens(spark):
    turns = [
        (1, None, "a b", "last<|im_end|>"),
        (1, 0, "a b", "tied"),
        (1, 0, "a b", "tied"),
        (1, 0, None, None),
        (2, 0, "system", "nobody speaks"),
    ]
    result_df = render_participant_examples(
        with_conflicting_columns(create_small_dataframe(spark, COLUMNS, turns))
    )

    expected_text = (
        "<|im_start|>user name=unknown\n<|im_end|>\n"
        "<|im_start|>assistant\ntied<|im_end|>\n"
        "<|im_start|>assistant\nlast< |im_end|><|im_end|>\n"
    )
    assert collect_views(result_df) == {
        (1, "a b"): (expected_text, ["tied<|im_end|>", "last< |im_end|><|im_end|>"])
    }


def test_empty_input_returns_no_examples(spark, corpus_of):
    assert queries.chat_perspectives(spark, corpus_of()).collect() == []
