from collections import Counter, defaultdict

from cinestar.llm.positions import with_position
from cinestar.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations):
    """The same nodes from a dictionary of openings."""
    members = defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    children = Counter(k[:-1] for k in members if k)
    leaves, saved = Counter(), Counter()
    for k, found in members.items():
        for d in range(len(k) + 1):
            leaves[k[:d]] += not children[k]
            saved[k[:d]] += (len(found) - 1) * len(k[-1][1]) if k else 0
    return {(v[0], len(k), members[k[:-1]][0] if k else None, len(v), children[k], leaves[k], saved[k]) for k, v in members.items()}


def test_trie_equals_a_plain_one(spark):
    # Made-up turns: long runs in common, copies, one conversation inside another, nulls and repeated rows.
    made = {
        1: "abcdefghijk",
        2: "abcdefghijk",
        3: "abcdexy",
        4: "abcde",
        5: "b",
        6: "bb",
        7: "abcdexz",
        12: "a" * 37,
        13: "a" * 20 + "b",
    }
    rows = [(c, i, "user" if i % 2 else None, t * (i + 1), "x") for c, text in made.items() for i, t in enumerate(text)]
    rows += [(20, None, None, None, None), (20, 1, "user", "", None), (20, 1, "user", "", None), (None, 1, "user", "left out", None)]
    told = {c: [("user" if i % 2 else "", t * (i + 1)) for i, t in enumerate(text)] for c, text in made.items()}
    told |= {20: [("", ""), ("user", ""), ("user", "")], 30: []}
    trie, ends = prefix_trie(spark.createDataFrame(rows, TURNS).repartition(5), spark.createDataFrame([(30,), (1,)], "conv_id long"))
    found = [tuple(r) for r in trie.collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_trie(told)
    assert {r["conv_id"]: r["depth"] for r in ends.collect()} == {c: len(t) for c, t in told.items()}
    assert {r["conv_id"]: r["node"] for r in ends.collect()}[2] == 1


def test_no_conversations_and_none_with_turns(spark):
    none = spark.createDataFrame([], TURNS)
    trie, ends = prefix_trie(none)
    assert trie.count() == ends.count() == 0
    trie, _ = prefix_trie(none, spark.createDataFrame([(4,), (3,)], "conv_id long"))
    assert [tuple(r) for r in trie.collect()] == [(3, 0, None, 2, 0, 1, 0)]


def test_positions_of_a_group_spread_over_tasks(spark):
    rows = spark.range(3000).selectExpr("if(id % 10 = 0, id % 7, 99) as key", "id * 7919 % 3000 as value")
    found = with_position(rows.repartition(6), "key", [rows["value"]]).toPandas().sort_values(["key", "value"])
    assert (found["position"] == found.groupby("key").cumcount() + 1).all() and len(found) == 3000
