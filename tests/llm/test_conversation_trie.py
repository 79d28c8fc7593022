"""The conversation tree against one built from every prefix in plain Python."""

import hashlib
import random

import pytest

from lexirank.llm.conversation_trie import RESULT, conversation_paths, conversation_trie, ending_digests, gather_turns


def plain(conversations):
    """``(conv_id, depth) -> other columns`` of ``conv_id -> turns``."""
    members = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(conv_id)
    found = {}
    for prefix, ids in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in below if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(ids) if conversations[c] == prefix)
        found[min(ids), len(prefix)] = (min(members[prefix[:-1]]) if prefix else None, len(ids), len(children), len(leaves),
                                        saved, hashlib.sha256(ends.encode()).hexdigest())
    return found


def result(rows, limit):
    paths = conversation_paths(gather_turns(rows))
    ends = {r.path: r.ends_sha256 for r in ending_digests(paths).collect()}
    nodes = conversation_trie(paths, limit).collect()
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens,
                                    ends.get(r.path, hashlib.sha256(b"").hexdigest())) for r in nodes}
    assert len(found) == len(nodes)
    return found


@pytest.mark.parametrize("limit", [5, 10_000])
def test_equals_brute_force(spark, limit):
    """Made-up turns: shared openings, one very common conversation and one very long one."""
    rng = random.Random(limit)
    texts = ["hello there", "one  two three", "", "a b", "été"]
    conversations = {}
    for i in range(120):
        turns = [(rng.choice(["user", "assistant"]), rng.choice(texts)) for _ in range(rng.randint(1, 5))]
        conversations[i * 3] = tuple([("user", "always the same")] * (i % 3) + turns)
    conversations |= {10_000 + i: (("user", "copy"), ("assistant", "copy that")) for i in range(1500)}
    conversations[5] = tuple(("user", str(i)) for i in range(500))
    rows = [(c, t, *turn) for c, turns in conversations.items() for t, turn in enumerate(turns)]
    rng.shuffle(rows)
    found = result(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"), limit)
    assert found == plain(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None, "x"), (1, 0, "user", None), (2, 4, "user", ""), (2, 3, "", "x"), (None, 1, "user", "x")]
    docs = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    both = (("", "x"), ("user", ""))
    assert result(docs, 10) == plain({1: both, 2: both})
    assert result(docs.where("false"), 10) == {}


def test_conversations_without_turns(spark):
    empty = spark.createDataFrame([(4, []), (3, [])], "conv_id bigint, turns array<struct<role: string, text: string>>")
    nodes = conversation_trie(conversation_paths(empty))
    assert nodes.select(*RESULT[1:]).collect() == [(0, 3, None, 2, 0, 1, 0)]
