"""Tests for chat snapshot deduplication and rendering. All conversations are synthetic."""

import random

from tests.llm.corpus import create_df
from tests.parallel import side_by_side
from tillstream.llm.chats import ChatTemplate, format_chats

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SIMPLE_TEMPLATE = ChatTemplate(before_role="[", after_role="]", after_text=";")


@side_by_side
def test_drops_duplicate_and_prefix_conversations(spread_spark):
    rng = random.Random(12)
    messages = [("user", "hi"), ("assistant", "hi"), ("user", "bye")]
    chats = [tuple(rng.choices(messages, k=rng.randint(1, 6))) for _ in range(300)]
    long_chat = tuple(rng.choices(messages, k=900))
    chats += [long_chat[:-1], long_chat, long_chat[:400], long_chat[::-1]]
    rows = [
        (conv_id, position * (1 + conv_id % 3) - conv_id, role, text)
        for conv_id, turns in enumerate(chats)
        for position, (role, text) in enumerate(turns)
    ]
    turns = create_df(
        spread_spark,
        rows + rows[::7],
        TURNS_SCHEMA,
        "place",
        "content",
        "rendered",
        "part",
    )
    expected = [
        (conv_id, 0, len(chat), "".join(f"[{role}]{text};" for role, text in chat))
        for conv_id, chat in enumerate(chats)
        if chats.index(chat) == conv_id
        and not any(other != chat == other[: len(chat)] for other in chats)
    ]
    assert (
        sorted(format_chats(turns, SIMPLE_TEMPLATE).drop("loss_spans").collect())
        == expected
    )


@side_by_side
def test_loss_spans_cover_assistant_messages(spark):
    rows = [
        (1, 0, "user", "😀?"),
        (1, 1, "assistant", "Ja."),
        (1, 2, "user", ""),
        (1, 3, "assistant", "é"),
    ]
    (chat,) = format_chats(create_df(spark, rows, TURNS_SCHEMA)).collect()
    assert chat.text.startswith(
        "<|im_start|>user\n😀?<|im_end|>\n<|im_start|>assistant\nJa."
    )
    assert [chat.text[start:end] for start, end in chat.loss_spans] == [
        "Ja.<|im_end|>\n",
        "é<|im_end|>\n",
    ]


@side_by_side
def test_splits_long_conversation_without_losing_turns(spark):
    texts = [f"turn {i}" for i in range(100)] + ["x" * 2_000_000, "last"]
    rows = [(1, i, "assistant", text) for i, text in enumerate(texts)]
    parts = sorted(
        format_chats(
            create_df(spark, rows, TURNS_SCHEMA), SIMPLE_TEMPLATE, part_chars=500
        ).collect()
    )
    assert max(part.n_turns for part in parts) < 30
    spans = [part.text[start:end] for part in parts for start, end in part.loss_spans]
    assert spans == [f"{text};" for text in texts]


@side_by_side
def test_renders_nulls_and_tied_turns_deterministically(spark):
    rows = [(1, 0, "user", None), (1, None, None, "first"), (None, 0, "user", "lost")]
    rows += [(2, 5, "a", "b"), (2, 5, "a", "c"), (3, 0, "a", "c"), (3, 0, "a", "b")]
    rows += [(4, 0, "a:b", "c"), (5, 0, "a", "b:c")]
    texts = {
        row.conv_id: row.text
        for row in format_chats(
            create_df(spark, rows, TURNS_SCHEMA), SIMPLE_TEMPLATE
        ).collect()
    }
    assert texts.pop(2) in ("[a]b;[a]c;", "[a]c;[a]b;")
    assert texts == {1: "[unknown]first;[user];", 4: "[a:b]c;", 5: "[a]b:c;"}


@side_by_side
def test_empty_input_returns_no_rows(spark):
    assert format_chats(create_df(spark, [], TURNS_SCHEMA)).collect() == []
