"""All chat turns in these tests are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from cadencia.llm.prefix_trie import build_prefix_trie
from cadencia.llm.tables import CONVERSATIONS
from cadencia.llm.ternary_tree import ROOT, TernaryTree
from tests.llm.corpus import LONG_TEXT, with_colliding_columns
from tests.support import assert_same_rows, create_df, collect_rows


def digest(*conv_ids):
    return sha256(",".join(map(str, sorted(conv_ids))).encode()).hexdigest()


def reference_trie(conversations):
    """Yield expected trie rows by brute force from a mapping of conversation ID to (role, text) turns."""
    ids_by_prefix = defaultdict(list)
    subtrees = defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
            subtrees[turns[:depth]].update(
                turns[:end] for end in range(depth, len(turns) + 1)
            )
    for node, conv_ids in ids_by_prefix.items():
        yield (
            min(conv_ids),
            len(node),
            min(ids_by_prefix[node[:-1]]) if node else None,
            len(conv_ids),
            sum(len(descendant) == len(node) + 1 for descendant in subtrees[node]),
            sum(len(subtrees[descendant]) == 1 for descendant in subtrees[node]),
            sum(
                (len(ids_by_prefix[n]) - 1) * len(n[-1][1].encode())
                for n in subtrees[node]
                if n
            ),
            digest(
                *[conv_id for conv_id in conv_ids if conversations[conv_id] == node]
            ),
        )


def table(spark, rows):
    return create_df(
        spark, CONVERSATIONS, [dict(zip(CONVERSATIONS.columns, row)) for row in rows]
    )


def collect_trie_rows(spark, conversations, **options):
    rows = [
        (c, n, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    conv_ids_df = table(spark, [(conv_id,) for conv_id in conversations])
    turns = with_colliding_columns(table(spark, rows)).repartition(3)
    return collect_rows(build_prefix_trie(turns, conv_ids_df, **options))


def test_trie_matches_hand_computed_example(spark):
    hello = ("user", "héllo")
    reply = ("assistant", "hi")
    other_reply = ("assistant", "yes?")
    assert_same_rows(
        collect_trie_rows(
            spark,
            {10: (hello, reply), 9: (hello, reply), 3: (hello, other_reply), 4: ()},
        ),
        [
            (3, 0, None, 4, 1, 2, 14, digest(4)),
            (3, 1, 3, 3, 2, 2, 14, digest()),
            (9, 2, 3, 2, 0, 1, 2, digest(9, 10)),
            (3, 2, 3, 1, 0, 1, 0, digest(3)),
        ],
    )


@pytest.mark.parametrize("shard_turns", [1, 25, 100_000])
@pytest.mark.usefixtures("cluster_like")
def test_trie_matches_reference_for_any_shard_size(spark, shard_turns):
    rng = random.Random(shard_turns)
    turns = [("user", "a"), ("usera", ""), ("", "💃"), ("assistant", "a")]
    ids = rng.sample(range(-500, 500), 400)
    conversations = {
        c: tuple(rng.choices(turns, k=rng.randrange(6))) for c in ids[:250]
    }
    conversations |= dict.fromkeys(
        [*ids[250:], -(2**63), 2**63 - 1], (turns[0], turns[2])
    )
    actual = collect_trie_rows(spark, conversations, shard_turns=shard_turns)
    assert_same_rows(actual, reference_trie(conversations))


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    rows = [
        (None, 0, "user", "ownerless"),
        (1, 5, None, None),
        (1, None, "user", LONG_TEXT),
        (2, 0, "user", LONG_TEXT),
        (2, 1, "", ""),
        (2, 1, "", ""),
        (3, 0, "user", LONG_TEXT + "!"),
        *[
            (c, 0, "user", text)
            for c, texts in ((4, "xy"), (5, "yx"))
            for text in texts
        ],
    ]
    first_turn = ("user", LONG_TEXT)
    empty_turn = ("", "")
    tied_turns = (("user", "x"), ("user", "y"))
    expected = {
        1: (first_turn, empty_turn),
        2: (first_turn, empty_turn, empty_turn),
        3: (("user", "!"),),
    }
    expected |= {4: tied_turns, 5: tied_turns}
    assert_same_rows(
        collect_rows(build_prefix_trie(table(spark, rows))), reference_trie(expected)
    )


def test_handles_conversations_deeper_than_recursion_limit(spark):
    turns = (("user", "ab"),) * 5000
    actual = collect_trie_rows(spark, {1: turns, 2: turns}, shard_turns=1000)
    assert sorted((row[1], row[6]) for row in actual)[:2] == [(0, 10_000), (1, 10_000)]
    assert len(actual) == 5001


def test_empty_input_yields_no_rows_and_empty_conversations_yield_only_root(spark):
    assert collect_trie_rows(spark, {}) == []
    assert collect_trie_rows(spark, {2: (), 1: ()}) == [
        (1, 0, None, 2, 0, 1, 0, digest(1, 2))
    ]


def test_median_insertion_balances_tree_despite_duplicates():
    tree = TernaryTree([[0]] * 5000 + [[n] for n in range(1, 1023)])
    level, height = [tree.equal[ROOT]], 0
    while level:
        level = [
            child
            for n in level
            for child in (tree.lower[n], tree.higher[n])
            if child != ROOT
        ]
        height += 1
    assert height == 10
