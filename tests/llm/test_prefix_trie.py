"""Test the prefix trie against a reference that enumerates every prefix. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from pixelspark.llm.prefix_trie import build_prefix_trie, with_end_digests
from pixelspark.session import create_local_df

COLUMNS = "conv_id depth parent_conv_id n_convs n_ends n_children n_leaves saved_tokens ends_sha256".split()


def build_reference_trie(conversations):
    members = defaultdict(list)
    child_counts = defaultdict(int)
    leaf_counts = defaultdict(int)
    saved_tokens = defaultdict(int)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in filter(None, members):
        child_counts[node[:-1]] += 1
    for node, conv_ids in members.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            saved_tokens[node[:depth]] += (
                (len(conv_ids) - 1) * len(node[-1][1].encode()) if node else 0
            )
    for node, conv_ids in members.items():
        end_ids = [
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        ]
        digest = hashlib.sha256(",".join(end_ids).encode()).hexdigest()
        parent = members[node[:-1]][0] if node else None
        yield conv_ids[0], len(node), parent, len(conv_ids), len(end_ids), child_counts[
            node
        ], leaf_counts[node], saved_tokens[node], digest


def create_turns_df(spark, rows):
    df = create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)
    return df.selectExpr(
        "*",
        *(
            f"'{name}' AS {name}"
            for name in ("path", "step", "depth", "sizes", "node_id")
        ),
    )


def assert_trie_matches_reference(trie, conversations):
    assert sorted(with_end_digests(trie).select(*COLUMNS).collect()) == sorted(
        build_reference_trie(conversations)
    )


@pytest.mark.parametrize(("partitions", "batch_rows"), [(1, 10_000), (13, 7)])
def test_nodes_are_independent_of_partition_and_batch_boundaries(
    spark, configured, partitions, batch_rows
):
    configured(
        {
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
        }
    )
    rng = random.Random(1)
    sample_turns = [("user", "hi"), ("user", "héllo"), ("assistant", "hi")]
    conversations = {
        -3000 + 97 * n: rng.choices(sample_turns, k=rng.randint(1, 6))
        for n in range(400)
    }
    conversations |= {1000 * n + 1: sample_turns[:2] for n in range(-20, 230)}
    conversations |= {2: sample_turns * 100, 3: sample_turns * 99 + sample_turns[::-1]}
    rows = [
        (conv_id, 2 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    assert_trie_matches_reference(
        build_prefix_trie(create_turns_df(spark, rows)), conversations
    )


def test_handles_nulls_duplicates_long_texts_and_empty_conversations(spark):
    long_text = "x" * 500_000
    rows = [
        *(
            (1, 5, "a", "bc"),
            (1, None, None, None),
            (2, 0, "", ""),
            (2, 1, "ab", "c"),
            (None, 0, "a", "bc"),
        ),
        *(
            (3, 0, "a", long_text + "1"),
            (4, 0, "a", long_text + "2"),
            (5, 0, "a", long_text + "1"),
            (5, 0, "a", long_text + "1"),
        ),
    ]
    conversations = {
        1: [("", ""), ("a", "bc")],
        2: [("", ""), ("ab", "c")],
        3: [("a", long_text + "1")],
        4: [("a", long_text + "2")],
        5: [("a", long_text + "1")] * 2,
        9: [],
    }
    conv_ids_df = create_local_df(spark, [(9,), (9,), (1,), (None,)], "conv_id long")
    assert_trie_matches_reference(
        build_prefix_trie(create_turns_df(spark, rows), conv_ids_df), conversations
    )
    assert_trie_matches_reference(build_prefix_trie(create_turns_df(spark, [])), {})


def test_orders_tied_turns_deterministically_and_accepts_token_count_column(spark):
    turns_df = create_turns_df(
        spark, [(1, 0, "a", "x"), (1, 0, "a", "y"), (2, 7, "a", "y"), (2, 7, "a", "x")]
    )
    trie = build_prefix_trie(
        turns_df.selectExpr("*", "if(text = 'x', 40, NULL) AS tokens"), size="tokens"
    )
    root, first, second = trie.nodes.orderBy("depth").collect()
    assert (root.saved_tokens, first.parent_id, second.parent_id) == (
        40,
        root.node_id,
        first.node_id,
    )
    assert sorted(trie.ends.collect()) == [(1, second.node_id), (2, second.node_id)]
