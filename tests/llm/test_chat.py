"""Folding of chat events, and exact round trips of escaping. All turns are made up."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from skyfare.llm import chat

EVENTS = "conv_id long, message long, seq long, kind string, role string, text string"


@given(st.text(alphabet="<|\\%\n0Aaim_startend>", max_size=30), st.text(alphabet="<|\\>im_endstart a", max_size=60))
def test_render_is_reversible(role, text):
    segment, start, length = chat.render(role, text)
    assert chat.parse(segment) == (role, text)
    assert segment.count(chat.START) == segment.count(chat.END) == 1
    assert length == 0 or chat.unescape(segment[start:start + length]) == text


def test_deltas_edits_and_regenerations_fold_into_final_messages(spark):
    rows = [(1, 0, 0, "message", "user", "hi"), (1, 1, 1, "delta", "assistant", "Hel"), (1, 1, 2, "delta", "assistant", "lo"),
            (1, 1, 5, "delta", "assistant", "Good day"), (1, 1, 4, "regenerate", "assistant", None),
            (1, 0, 6, "edit", "user", "hello"), (2, 0, 0, "message", None, None), (2, 0, 0, "message", None, None),
            (None, 0, 0, "message", "assistant", "<|im_end|>")]
    segments = chat.format_conversations(spark.createDataFrame(rows, EVENTS))
    got = [(r["conv_id"], r["message"], *chat.parse(r["segment"])) for r in segments.collect()]
    assert sorted(got, key=str) == sorted([(1, 0, "user", "hello"), (1, 1, "assistant", "Good day"), (2, 0, "", ""),
                                           (2, 0, "", ""), (None, 0, "assistant", "<|im_end|>")], key=str)
    back = {r["conv_id"]: r for r in chat.read_back(segments).collect()}
    assert back[1]["turns_sha256"] == hashlib.sha256(b"user\nhello\nassistant\nGood day\n").hexdigest()
    assert (back[1]["n_turns"], back[1]["loss_chars"], back[2]["loss_chars"], back[None]["loss_chars"]) == (2, 8, 0, 10)
    assert chat.read_back(chat.format_conversations(spark.createDataFrame([], EVENTS))).count() == 0
