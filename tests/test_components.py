import random

from staylens.operators.components import connected_components


def brute(links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(parent)}


def components(spark, links):
    df = spark.createDataFrame(links, "left long, right long")
    return {r.node: r.component for r in connected_components(df).collect()}


def test_random_graphs_match_union_find(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(7, 7), (900, 900)]
    assert components(spark, links) == brute(links)


def test_chain_of_a_thousand_links_is_one_component(spark):
    ids = list(range(1001))
    random.Random(1).shuffle(ids)
    found = components(spark, list(zip(ids, ids[1:])))
    assert len(found) == 1001 and set(found.values()) == {0}


def test_star_null_ends_and_empty_table(spark):
    assert set(components(spark, [(500, i) for i in range(100)] + [(None, 3), (4, None)]).values()) == {0}
    assert components(spark, []) == {}
