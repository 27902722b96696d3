"""Tests for reply linking and conversation formatting. All messages are synthetic."""

import pytest

from tests.llm.corpus import random_text, with_conflicting_columns
from tests.support import to_rows, assert_same_rows
from vitalspark.llm.quotations import format_conversations, link_replies
from vitalspark.runtime import create_local_dataframe


def create_messages_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


@pytest.mark.parametrize("slice_messages", [2, 4096])
def test_links_replies_to_quoted_parent_messages(spark, slice_messages):
    long_text = "\n".join(random_text(seed, 8) for seed in range(3000))
    question = "Is it safe to\nupgrade?\n\nThanks"
    # Each case is the input text, then the expected body, parent, quote level, thread and depth.
    cases = [
        (question, question, None, None, 0, 0),
        ("Lunch anyone?\n\nThanks", "Lunch anyone?\n\nThanks", None, None, 1, 0),
        (
            "Kim wrote:\r\n\r\n> IS it\tsafe\r\n>to  upgrade?\n>\n> Thanks\nYes.",
            "Yes.",
            0,
            1,
            0,
            1,
        ),
        (
            "> > Is it safe to upgrade?\n> Yes.\n\nReally? 2 > 1",
            "Really? 2 > 1",
            2,
            1,
            0,
            2,
        ),
        ("Yes.\n> Lunch anyone?", "Yes.", 1, 1, 1, 1),
        ("> Yes.\nGood", "Good", 4, 1, 1, 2),
        (">> upgrade?\n> a message that is lost\nLate", "Late", 0, 2, 0, 1),
        ("> From the future\nEarly", "Early", None, None, 7, 0),
        ("From the future\n> From the future", "From the future", None, None, 8, 0),
        ("They wrote:\nnothing", "They wrote:\nnothing", None, None, 9, 0),
        (long_text, long_text, None, None, 10, 0),
        ("> " + long_text.replace("\n", " "), "", 10, 1, 10, 1),
    ]
    rows = [(1, turn, "user", case[0]) for turn, case in enumerate(cases)]
    other_conversation_row = (2, 0, "user", "> Lunch anyone?\nOther list")
    messages_df = with_conflicting_columns(
        create_messages_df(spark, [other_conversation_row, *rows]),
        "message",
        "body",
        "thread",
    )
    linked_df = link_replies(messages_df, slice_messages)
    assert_same_rows(
        linked_df.select("message", "body", "parent", "quote_level", "thread", "depth"),
        [
            *((n, *case[1:]) for n, case in enumerate(cases)),
            (12, "Other list", None, None, 12, 0),
        ],
    )


def test_splits_long_threads_into_parts_and_keeps_edge_case_rows(spark):
    reply_chain = [(1, n, f"role{n}", f"> say {n - 1}\nsay {n}") for n in range(11)]
    edge_case_rows = [
        (None, None, None, None),
        (None, 1, "a", "hi"),
        *[(None, 2, "b", "> hi\nho")] * 2,
    ]
    parts_df = format_conversations(
        link_replies(create_messages_df(spark, [*reply_chain[::-1], *edge_case_rows])),
        4,
    )

    def format_chatml(*turns):
        return "".join(
            f"<|im_start|>{role}\n{body}<|im_end|>\n" for role, body in turns
        )

    turns = [(f"role{n}", f"say {n}") for n in range(11)]
    assert_same_rows(
        parts_df.select("conv_id", "thread", "part", "text"),
        [
            (None, 0, 0, format_chatml(("unknown", ""))),
            (None, 1, 0, format_chatml(("a", "hi"), ("b", "ho"), ("b", "ho"))),
            *(
                (1, 4, part, format_chatml(*turns[4 * part : 4 * part + 4]))
                for part in range(3)
            ),
        ],
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        to_rows(format_conversations(link_replies(create_messages_df(spark, [])))) == []
    )
