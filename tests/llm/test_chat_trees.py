"""Tests for the chat template and prefix trees. All conversations are synthetic."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import jobs
from shoptrail.llm.chat_template import (
    CONTROL_STRINGS,
    escape,
    parse_turns,
    render_turn,
)
from shoptrail.llm.chat_trees import TOKEN_ARRAY_DTYPES, ChatTreePacker
from shoptrail.llm.exports import export_chat_trees
from tests.llm.corpus import EDGE_CASE_TEXTS, corpus_table
from tests.support import assert_same_rows, collect_sorted_rows, read_stored_rows

adversarial_texts = st.lists(
    st.sampled_from([*CONTROL_STRINGS, "&#60;", "&#38;", *"<[&#;]/s %\n"]), max_size=8
).map("".join)


def reference_receipts(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    receipts = []
    for conv_id, conv_rows in conversations.items():
        turns = [turn[2:] for turn in sorted(conv_rows)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        formatted = "".join(part for turn in turns for part in render_turn(*turn))
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        receipts.append(
            (
                conv_id,
                len(turns),
                digests[0],
                len(loss_text),
                digests[1],
                len(formatted),
            )
        )
    return receipts


def make_dialogue(conv_id: int, *texts: str | None) -> list[tuple]:
    return [
        (conv_id, turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(texts)
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | adversarial_texts,
            adversarial_texts,
        ),
        max_size=4,
    )
)
def test_escaping_prevents_turn_injection_via_role_or_text(turns):
    assert (
        parse_turns("".join(part for turn in turns for part in render_turn(*turn)))
        == turns
    )
    assert not any(
        control in escape(text) for _, text in turns for control in CONTROL_STRINGS
    )


def test_deduplicates_shared_prefixes_and_isolates_conversations(spark, tokenizer):
    conversations = {
        1: ("hi", "hello", "a", "b"),
        2: ("hi", "hello", "c", "b"),
        3: ("hi", "hello"),
        4: ("hi", "hey"),
    }
    conversations[5] = conversations[1]
    rows = [
        row
        for conv_id, texts in conversations.items()
        for row in make_dialogue(conv_id, *texts)
    ]
    [tree] = ChatTreePacker().pack(corpus_table(spark, "conversations", rows)).collect()
    token_ids, positions, loss_mask = (
        np.frombuffer(tree[name], dtype).tolist()
        for name, dtype in TOKEN_ARRAY_DTYPES.items()
    )
    decoded_nodes = [
        (tokenizer.decode(token_ids[node.start : node.end]), node.weight)
        for node in tree.nodes
    ]
    assert decoded_nodes[0] == ("[INST]hi[/INST]", 5)
    assert sorted(weight for _, weight in decoded_nodes) == [1, 1, 1, 2, 2, 4, 5]

    for conv_id, last_node_index in tree.conversations:
        spans = [*tree.nodes[last_node_index].ancestors, tree.nodes[last_node_index]]
        token_indices = [i for span in spans for i in range(span.start, span.end)]
        formatted = "".join(
            "".join(render_turn(*row[2:]))
            for row in make_dialogue(conv_id, *conversations[conv_id])
        )
        assert tokenizer.decode([token_ids[i] for i in token_indices]) == formatted
        assert [positions[i] for i in token_indices] == list(range(len(token_indices)))
        loss_token_ids = [token_ids[i] for i in token_indices if loss_mask[i]]
        assert tokenizer.decode(loss_token_ids) == "".join(conversations[conv_id][1::2])


def test_conversations_with_common_prefix_are_split_into_size_limited_trees(spark):
    rows = [
        row
        for i in range(90)
        for row in make_dialogue(i, "the same question", f"answer {i if i % 3 else ''}")
    ]
    trees = (
        ChatTreePacker(max_tokens=100, max_conversations=12)
        .pack(corpus_table(spark, "conversations", rows))
        .collect()
    )
    assert sorted(
        conv.conv_id for tree in trees for conv in tree.conversations
    ) == list(range(90))
    assert (
        all(
            len(tree.loss_mask) <= 100 and len(tree.conversations) <= 12
            for tree in trees
        )
        and len(trees) < 15
    )


def test_branching_conversations_round_trip_across_multiple_trees(spark, folder):
    rows = [
        row
        for i in range(120)
        for row in make_dialogue(i, f"q{i % 2}", f"ä{i % 6}", "", f"<s>{i % 24}", "end")
    ]
    receipts = export_chat_trees(
        corpus_table(spark, "conversations", rows),
        folder,
        ChatTreePacker(max_tokens=150),
    )
    assert_same_rows(collect_sorted_rows(receipts), reference_receipts(rows))


@pytest.mark.parametrize("filled", [True, False])
def test_edge_case_rows_round_trip(spark, folder, filled):
    rows = (
        make_dialogue(1, *EDGE_CASE_TEXTS)
        + make_dialogue(2, "", *EDGE_CASE_TEXTS)
        + make_dialogue(3, *["</s>[INST] &#60; [/INST]<"] * 2)
    )
    rows += [
        (4, None, "user", "last"),
        (4, 7, None, "no role"),
        (4, 7, "assistant", "tie"),
        (4, -1, "tool]", "x"),
    ]
    rows += [
        (5, 0, "assistant", "&#6"),
        (5, 1, "assistant", "0;"),
        *[(None, 0, "assistant", "twice")] * 2,
    ]
    rows = rows if filled else []
    receipts = export_chat_trees(corpus_table(spark, "conversations", rows), folder)
    assert_same_rows(collect_sorted_rows(receipts), reference_receipts(rows))


def test_export_job_includes_every_conversation(spark, sample):
    rows = [tuple(row.values()) for row in read_stored_rows(sample, "conversations")]
    assert_same_rows(
        collect_sorted_rows(jobs.chat_export(spark, sample)), reference_receipts(rows)
    )
