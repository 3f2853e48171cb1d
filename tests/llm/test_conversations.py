"""The tree of conversations that begin alike. The chat turns are made up."""

from __future__ import annotations

from estatelake.llm import conversation_tree
from estatelake.llm.conversation_tree import prefix_tree

SCHEMA = "conv_id bigint, turn int, role string, text string, key string, depth string"


def test_tree_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(conversation_tree, "SHARD", 3)
    rows = [(c, turn, "user", text, "x", None) for c in range(20) for turn, text in enumerate(["hello", "ab"[c % 2] * 3, f"{c // 4}"][:1 + c % 3])]
    rows += [(None, 1, "user", "lost", None, None), (50, None, None, None, None, None), (50, 1, None, None, None, None)]
    tree = prefix_tree(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(70,), (3,)], "conv_id int"))
    nodes = {(r.conv_id, r.depth): tuple(r)[2:] for r in tree.nodes.collect()}
    # parent, conversations, children, leaves, saved characters
    assert nodes[0, 0] == (None, 22, 2, 7, 19 * 5 + 3 * 11)
    assert nodes[0, 1] == (0, 20, 2, 6, 19 * 5 + 3 * 11)
    assert nodes[50, 2] == (50, 1, 0, 1, 0) and nodes[50, 1][0] == 0
    ends = {}
    for r in tree.ends.orderBy("first").collect():
        ends.setdefault((r.conv_id, r.depth), []).extend(r.ids)
    assert ends[0, 1] == list(range(0, 20, 3)) and ends[0, 0] == [70] and ends[50, 2] == [50]
    assert sum(map(len, ends.values())) == 22


def test_no_conversations(spark):
    tree = prefix_tree(spark.createDataFrame([], SCHEMA))
    assert tree.nodes.collect() == tree.ends.collect() == []
