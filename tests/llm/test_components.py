"""Connected components against a search from node to node."""

import random

from salesflow.llm.components import components


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(1, 300)] + [(2000, 2000), (-5, -9), (-9, -5)]
    links += [(3000 + rng.randrange(400), 3000 + rng.randrange(400)) for _ in range(250)]
    rng.shuffle(links)
    around: dict[int, set[int]] = {}
    for a, b in links:
        around.setdefault(a, set()).add(b)
        around.setdefault(b, set()).add(a)
    want = {}
    for start in sorted(around):
        queue = [start]
        while queue:
            node = queue.pop()
            if node not in want:
                want[node] = start
                queue += around[node]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.root for r in found} == {n: r for n, r in want.items() if n != r}
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []
