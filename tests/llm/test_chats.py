"""Tests for conversation deduplication and chat formatting. All turns are synthetic."""

import random

import pytest

from keytally.llm.chats import format_chats, find_maximal_conversations
from keytally.llm.tables import CONVERSATIONS
from keytally.operators.running import MIN_BLOCK_ROWS_CONF
from keytally.session import scoped_conf
from tests.llm.corpus import add_conflicting_columns
from tests.support import create_df, sorted_rows


def make_conversations_df(spark, rows):
    return add_conflicting_columns(create_df(spark, rows, CONVERSATIONS.schema))


@pytest.mark.parametrize("seed", [2, 4096])
def test_removes_duplicate_and_prefix_conversations(spark, seed):
    rng = random.Random(seed)
    turns = [("user", "a"), ("user", "b"), ("use", "ra")]
    chats = [rng.choices(turns, k=rng.randint(1, 6)) for _ in range(300)]
    rows = [
        (conv_id, conv_id % 3 + 2 * turn_index, *turn)
        for conv_id, chat in enumerate(chats)
        for turn_index, turn in enumerate(chat)
    ]
    expected = [
        (conv_id, chats.count(chat))
        for conv_id, chat in enumerate(chats)
        if chats.index(chat) == conv_id
        and not any(other[: len(chat)] == chat != other for other in chats)
    ]
    maximal_df = find_maximal_conversations(
        make_conversations_df(spark, rows[::-1] + rows[::7])
    )
    assert sorted_rows(maximal_df) == expected


def test_format_chats_marks_assistant_spans_and_handles_edge_cases(spark):
    long_text = "long " * 100_000
    rows = [
        (1, 0, "user", "héllo 🙂"),
        (2, 0, "user", "héllo 🙂"),
        (2, 1, "assistant", "hi<|im_end|>"),
        (2, 1, "assistant", "hi<|im_end|>"),
        (2, None, "assistant", None),
        (2, 2, None, ""),
        (3, 0, "user", long_text),
        (3, 5_000, "assistant", "late"),
        (None, 0, "user", "lost"),
        *(
            (conv_id, 0, "user", text)
            for conv_id, text in [(4, "x"), (4, "y"), (5, "y"), (5, "x")]
        ),
    ]
    chats = sorted_rows(format_chats(make_conversations_df(spark, rows)))
    assert [chat[:4] for chat in chats] == [(2, 0, 1, 4), (3, 0, 1, 2), (4, 0, 2, 2)]
    text, spans = chats[0][4:]
    assert text == (
        "<|im_start|>user\nhéllo 🙂<|im_end|>\n"
        "<|im_start|>assistant\nhi< |im_end|><|im_end|>\n"
        "<|im_start|>unknown\n<|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|>\n"
    )
    assert [text[start:end] for start, end in spans] == [
        "hi< |im_end|><|im_end|>",
        "<|im_end|>",
    ]
    text, spans = chats[1][4:]
    assert (
        text
        == f"<|im_start|>user\n{long_text}<|im_end|>\n<|im_start|>assistant\nlate<|im_end|>\n"
    )
    assert [text[start:end] for start, end in spans] == ["late<|im_end|>"]
    assert chats[2][5] == []


def test_splits_long_conversations_into_bounded_parts_regardless_of_turn_numbering(
    spark,
):
    rows = [
        *((1, i - 900, "user", f"ask {i}") for i in range(700)),
        *((2, 1_000 * i, "user", f"ask {i}") for i in range(450)),
        *((3, None, "user", f"note {i}") for i in range(500)),
    ]
    with scoped_conf(spark, {MIN_BLOCK_ROWS_CONF: "8"}):
        chats = sorted_rows(
            format_chats(make_conversations_df(spark, rows), part_turns=300)
        )
    part_sizes = [(conv_id, n_turns) for conv_id, _, _, n_turns, *_ in chats]
    assert part_sizes == [(1, 300), (1, 300), (1, 100), (3, 300), (3, 200)]
    expected_text = "".join(
        f"<|im_start|>user\nask {i}<|im_end|>\n" for i in range(700)
    )
    assert "".join(chat[4] for chat in chats[:3]) == expected_text
