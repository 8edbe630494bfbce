import random

from gridtally.llm.components import connected_components


def expected(links):
    component = {n: n for link in links for n in link}
    for _ in component:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    return component


def test_smallest_node_of_every_component(spark):
    rng = random.Random(8)
    chain = [(i, i + 1) for i in range(1000, 1060)]
    shuffled = rng.sample(range(2000, 2040), 40)
    links = chain + list(zip(shuffled, shuffled[1:] + shuffled[:1]))  # a ring in no order
    links += [(3000, i) for i in range(2980, 3020)]  # a star, with a link to itself
    links += [(rng.randrange(300), rng.randrange(300)) for _ in range(130)] + [(5000, 5000), chain[3], chain[3][::-1]]
    rng.shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == expected(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
