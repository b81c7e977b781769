import heapq
from collections import defaultdict
from itertools import pairwise
from random import Random

from cabstand.operators.graph import connected_components, shortest_paths


def test_connected_components_of_chain_star_and_isolated_node(spark):
    chain = range(200)
    star = range(200, 260)
    isolated = range(260, 261)
    edges = [*pairwise(chain), *((200, node) for node in star)]
    edges_df = spark.createDataFrame(
        edges + [edge[::-1] for edge in edges], ["source", "target"]
    )
    components = defaultdict(set)
    for row in connected_components(spark.range(261).toDF("node"), edges_df).collect():
        components[row.component].add(row.node)
    assert sorted(components.values(), key=min) == [
        set(chain),
        set(star),
        set(isolated),
    ]


def test_shortest_paths_match_dijkstra(spark):
    rng = Random(3)
    edges = [
        (rng.randrange(40), rng.randrange(50), rng.randrange(4)) for _ in range(130)
    ]
    expected, frontier = {}, [(0, 0, 0)]
    while frontier:
        cost, hops, node = heapq.heappop(frontier)
        if node not in expected:
            expected[node] = cost, hops
            for _, target, weight in (edge for edge in edges if edge[0] == node):
                heapq.heappush(frontier, (cost + weight, hops + 1, target))

    edges_df = spark.createDataFrame(edges, ["source", "target", "cost"])
    paths = shortest_paths(spark.range(1).toDF("node"), edges_df).collect()
    assert len(expected) > 30
    assert {row.node: (row.cost, row.hops) for row in paths} == expected
