"""Connected components against a plain search, on stars, chains, loops and odd rows."""

import random

from cinestar.llm.components import connected_components


def smallest_reachable(links):
    near = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for node in sorted(near):
        if node not in found:
            found[node], todo = node, [node]
            while todo:
                for other in near[todo.pop()] - found.keys():
                    found[other] = node
                    todo.append(other)
    return found


def test_equals_a_plain_search(spark):
    rng = random.Random(5)
    star = [(50, n) for n in range(1, 50)] + [(99, 49), (99, 98)]
    chain = [(n, n + 1) for n in range(100, 130)]
    both_ways = [(200, 201), (201, 200), (202, 203), (203, 204), (204, 202)]
    scattered = [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)]
    odd = [(500, 500), (None, 501), (502, None), (50, 1)]
    links = star + chain + both_ways + scattered + odd
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(rows) == len({r["node"] for r in rows})
    assert {r["node"]: r["component"] for r in rows} == smallest_reachable(links)
