"""The conversation trie against plain dictionaries; the turns are made up for the tests."""

import numpy as np

from rigscope.llm.conversation_trie import build_trie, subtree_sums


def plain_trie(conversations):
    members, rows = {}, set()
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(i)
    children = {prefix: [p for p in members if len(p) == len(prefix) + 1 and p[:-1] == prefix] for prefix in members}

    def below(prefix):
        return [prefix] + [p for child in children[prefix] for p in below(child)]

    for prefix, ids in members.items():
        subtree = below(prefix)
        rows.add((min(ids), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(ids), len(children[prefix]),
                  sum(not children[p] for p in subtree), sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in subtree if p),
                  tuple(sorted(i for i in ids if len(conversations[i]) == len(prefix)))))
    return rows


def test_trie_equals_plain_dictionaries(spark):
    rng = np.random.default_rng(8)
    conversations = {i: [("user" if k % 2 else "", "é" * int(rng.integers(0, 3))) for k in range(rng.integers(0, 9))] for i in range(60)}
    conversations |= {20_000 + i: [("user", "same"), ("", "")] for i in range(40)}  # many that end alike
    conversations |= {300 + i: [("user", f"step {k}") for k in range(i)] for i in range(0, 40, 3)}  # each begins the next
    rows = [(i, None if k == 0 else k, role or None, text or None, 7) for i, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "no conversation", 7)], "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    got = {(*row[:-1], tuple(row.ended)) for row in build_trie(turns, ids).collect()}
    assert got == plain_trie(conversations)
    assert build_trie(turns).where("depth = 0").first().n_convs == sum(bool(t) for t in conversations.values())
    assert build_trie(turns.where("false")).count() == 0


def test_sums_of_a_long_chain_a_star_and_random_trees(spark):
    rng = np.random.default_rng(9)
    parents = {0: None} | {i: i - 1 for i in range(1, 150)} | {i: 75 for i in range(150, 300)}
    parents |= {300: None} | {i: 300 + int(rng.integers(0, i - 300)) for i in range(301, 500)} | {500: None}
    depth, total = {}, {i: 1 for i in parents}
    for i, parent in parents.items():
        depth[i] = 0 if parent is None else depth[parent] + 1
    for i in sorted(parents, key=depth.get, reverse=True):
        if parents[i] is not None:
            total[parents[i]] += total[i]
    tree = spark.createDataFrame([(i, p, depth[i], depth[i] - 1, 1) for i, p in parents.items()], "node long, parent long, depth int, parent_depth int, n long")
    assert {row.node: row.n for row in subtree_sums(tree, ["n"]).collect()} == total
