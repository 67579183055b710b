"""Test prefix trees against individually formatted conversations. All turns are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapewatch.llm.chat import TreeLimits, format_as_trees, decode_trees
from tapewatch.llm.chat_template import ChatTokenizer, parse_turns
from tests.llm.texts import LONG_TEXT, table, with_clashing_columns

VOCABULARY = {bytes([code]): code for code in range(256)} | {b"ye": 256, b"yes": 257}
TOKENIZER = ChatTokenizer(VOCABULARY)
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(["<turn>", "</turn>", *"<>/\\\nné🙂 ", "turn"])
).map("".join)


def conversations_to_rows(conversations: dict) -> list[tuple]:
    rows = [
        (n, idx, *turn)
        for n, turns in conversations.items()
        for idx, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return rows


def make_branching_conversations(count: int) -> dict:
    """Build conversations with one system prompt that diverge, prefix each other or are equal."""
    rng = random.Random(1)
    return {
        n: [("system", "Be brief.")]
        + [
            (["user", "assistant"][idx % 2], rng.choice(["yes", "no </turn>", ""]))
            for idx in range(rng.randrange(5))
        ]
        for n in range(count)
    }


@settings(deadline=None)
@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4))
def test_content_cannot_inject_or_mask_turn_markers(turns):
    formatted = TOKENIZER.decode(
        [t for turn in turns for t in TOKENIZER.encode_turn(*turn)[0]]
    )
    assert parse_turns(formatted) == turns
    assert formatted.count("<turn>") == formatted.count("</turn>") == len(turns)


@pytest.mark.parametrize(
    "limits", [TreeLimits(), TreeLimits(tokens=120, conversations=7)]
)
def test_token_context_matches_standalone_conversation(spark, limits):
    conversations = make_branching_conversations(150)
    trees = format_as_trees(
        table(spark, "conversations", conversations_to_rows(conversations)),
        VOCABULARY,
        limits,
    )
    packed_ids = []
    for tree in trees.collect():
        assert len(tree.token_ids) <= limits.tokens
        assert len(tree.conversations) <= limits.conversations
        prefix_counts = {}
        for segment in tree.segments:
            context = [
                i
                for span in [*segment.ancestors, segment]
                for i in range(span.start, span.end)
            ]
            assert [tree.position_ids[i] for i in context] == list(range(len(context)))
            prefix_counts[
                tuple((tree.token_ids[i], tree.loss_mask[i]) for i in context)
            ] = segment.uses

        expected = {}
        for conv_id, last_segment in tree.conversations:
            prefix = ()
            for role, text in conversations[conv_id]:
                tokens, content_slice = TOKENIZER.encode_turn(role, text)
                loss_positions = (
                    range(len(tokens))[content_slice] if role == "assistant" else ()
                )
                prefix += tuple(
                    (token, i in loss_positions) for i, token in enumerate(tokens)
                )
                expected[prefix] = expected.get(prefix, 0) + 1
            assert list(prefix_counts)[last_segment] == prefix
            packed_ids.append(conv_id)
        assert prefix_counts == expected and len(prefix_counts) == len(tree.segments)
        assert [s.start for s in tree.segments] == [
            0,
            *[s.end for s in tree.segments[:-1]],
        ]
    assert sorted(packed_ids) == list(conversations)
    assert trees.count() < len(conversations) / 4


def test_edge_case_rows_round_trip(spark):
    oversized_text = LONG_TEXT + "x" * 50_000 + " " * 50_000 + "."
    rows = [
        (1, None, "user", "last"),
        (1, 7, "user", "b"),
        (1, 7, "user", "a"),
        (1, -1, None, None),
    ]
    rows += [(2, 0, "assistant", "\\n</turn>")] * 2 + [
        (3, 0, "assistant", oversized_text)
    ]
    rows += [(None, 1, "assistant", "nameless"), (None, 0, "a\nb", "")]
    trees = format_as_trees(
        with_clashing_columns(table(spark, "conversations", rows)), VOCABULARY
    )
    actual = {
        row.conv_id: (row.turns, row.loss_text)
        for row in decode_trees(trees, VOCABULARY).collect()
    }
    assert actual == {
        1: ([("", ""), ("user", "a"), ("user", "b"), ("user", "last")], ""),
        2: ([("assistant", "\\n</turn>")] * 2, "\\n</turn>" * 2),
        3: ([("assistant", oversized_text)], oversized_text),
        None: ([("a\nb", ""), ("assistant", "nameless")], "nameless"),
    }
