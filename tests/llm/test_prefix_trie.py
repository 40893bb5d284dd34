"""The conversation trie against one built turn by turn."""

from __future__ import annotations

import hashlib
import random

from hirescope.llm.prefix_trie import BLOCK, prefix_trie, with_end_digests

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = ",".join(map(str, sorted(i for i in ids if len(conversations[i]) == len(node))))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), sum(len(n) == len(node) + 1 for n in below),
                     sum(not any(m[:-1] == n for m in members if m) for n in below),
                     sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def built(spark, turns: list[tuple], ids: list[int] = ()) -> list[tuple]:
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, node string, depth int")
    trie, ends = prefix_trie(rows.repartition(3), spark.createDataFrame([(i,) for i in ids], "conv_id long") if ids else None)
    return [tuple(r) for r in with_end_digests(trie, ends).select(*COLUMNS).collect()]


def by_text(rows: list[tuple]) -> list[str]:
    return sorted(map(str, rows))


def test_trie_equals_one_built_turn_by_turn(spark):
    # Made-up turns: few different texts, so that openings are shared at many depths.
    rng = random.Random(5)
    conversations = {}
    for conv_id in range(90):
        opening = conversations[rng.randrange(conv_id)] if conv_id and rng.random() < 0.7 else []
        opening = opening[: rng.randrange(len(opening) + 1)]
        conversations[conv_id] = opening + [(rng.choice("ua"), rng.choice(["", "one", "two  words", "a b c"])) for _ in range(rng.randrange(2 * BLOCK + 2))]
    turns = [(c, i, role, text, "x", 1) for c, said in conversations.items() for i, (role, text) in enumerate(said)]
    assert by_text(built(spark, turns, list(conversations))) == by_text(plain_trie(conversations))


def test_odd_turns(spark):
    # Nulls count as empty, a null turn comes first, repeated rows are turns, and a copy of a whole conversation is shared.
    long = "word " * 50_000
    turns = [(7, None, None, None, None, None), (7, 1, "u", long, None, None), (7, 1, "u", long, None, None),
             (9, 0, "", "", None, None), (9, 1, "u", long, None, None), (9, 2, "u", long, None, None)]
    said = [("", ""), ("u", long), ("u", long)]
    assert by_text(built(spark, turns)) == by_text(plain_trie({7: said, 9: said}))
    assert built(spark, []) == []
    assert by_text(built(spark, [], [4, 2])) == by_text(plain_trie({4: [], 2: []}))


def test_role_and_text_do_not_run_together(spark):
    turns = [(1, 0, "ab", "c", None, None), (2, 0, "a", "bc", None, None)]
    assert len(built(spark, turns)) == 3
