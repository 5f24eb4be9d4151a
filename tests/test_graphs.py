"""Test graph algorithms on worst-case and edge-case topologies."""

from __future__ import annotations

from itertools import pairwise
from random import Random

import numpy as np
import pytest

from haulhouse.analytics.network import city_hub_rank
from haulhouse.operators.graphs import connected_components, page_rank, shortest_paths
from haulhouse.sources.schema import create_local_df
from tests.builders import write_tables
from tests.compare import to_multiset, collect_sorted, run_sql


def solve_page_rank(edges: list[tuple], damping: float) -> dict:
    """Solve PageRank as a linear system, treating dangling nodes as linking to every node."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[nodes.index(target), nodes.index(source)] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - damping * adjacency / adjacency.sum(axis=0),
                teleport,
            ),
        )
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_connected_components_on_long_chain_and_star(
    spark, write_plans, broadcast_limit
):
    session = spark.newSession()
    initial_write_count = len(write_plans)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    chain = list(pairwise(Random(1).sample(range(60), 60)))
    star = [(199, leaf) for leaf in range(100, 199)]
    components_df = connected_components(
        create_local_df(session, [*chain, *star, *star, (500, 500)], "a int, b int")
    )
    assert collect_sorted(components_df) == [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in range(101, 200)
    ]
    assert not any("Window" in plan for _, plan in write_plans[initial_write_count:])


def test_connected_components_match_naive_union_find_on_random_graph(spark):
    rng = Random(3)
    edges = [(rng.randrange(1000), rng.randrange(1000)) for _ in range(700)]
    components = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        merged = components[source] | components[target]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in sorted(components.items())
        if node != min(members)
    ]
    assert (
        collect_sorted(
            connected_components(create_local_df(spark, edges, "a int, b int"))
        )
        == expected
    )


def test_shortest_paths_on_directed_cycle(spark):
    size = 21
    edges_df = create_local_df(
        spark,
        [(n, (n + 1) % size, 10) for n in range(size)],
        "source int, target int, length int",
    )
    hop_counts = {
        (a, b): (b - a) % size for a in range(size) for b in range(size) if a != b
    }
    assert collect_sorted(shortest_paths(edges_df)) == [
        (*pair, 10 * hops, hops) for pair, hops in hop_counts.items()
    ]


def test_shortest_paths_minimize_length_then_hop_count(spark):
    edges = [(1, 2, 1), (2, 3, 1), (3, 4, 1), (1, 3, 2), (1, 4, 9)]
    paths_df = shortest_paths(
        create_local_df(spark, edges, "source int, target int, length int")
    )
    assert collect_sorted(paths_df.filter("source = 1")) == [
        (1, 2, 1, 1),
        (1, 3, 2, 1),
        (1, 4, 3, 2),
    ]


def test_page_rank_stops_at_convergence_on_larger_graph(spark, write_plans):
    rng = Random(2)
    edges = list({(rng.randrange(200), rng.randrange(400), 1) for _ in range(2000)})
    initial_write_count = len(write_plans)
    scores = dict(
        page_rank(
            create_local_df(spark, edges, "source int, target int, weight bigint")
        ).collect()
    )
    assert len(scores) > 300 and scores == pytest.approx(
        solve_page_rank(edges, 0.85), abs=1e-11
    )
    # Half of the nodes are dangling, so convergence takes a few score writes, versus twelve with no dangling nodes.
    assert len(write_plans) - initial_write_count <= 2 + 4


def test_page_rank_with_dangling_node_self_loop_and_disconnected_component(spark):
    edges = [
        ("a", "b", 3),
        ("a", "c", 1),
        ("b", "a", 1),
        ("b", "b", 2),
        ("s", "a", 1),
        ("x", "y", 1),
        ("y", "x", 5),
    ]
    edges_df = create_local_df(
        spark, edges, "source string, target string, weight bigint"
    )
    scores_df = page_rank(edges_df, damping=0.3, tolerance=1e-9)
    assert dict(scores_df.collect()) == pytest.approx(
        solve_page_rank(edges, 0.3), abs=1e-9
    )


@pytest.mark.parametrize("scale", ["sf0.01", None])
def test_city_hub_rank_matches_reference(spark, data_root, odd_tables, scale):
    tables = data_root / scale if scale else odd_tables
    edges_sql = "SELECT origin_city, destination_city, count(*) FROM trips JOIN routes USING (route_id) GROUP BY ALL"
    edges = list(to_multiset(run_sql(tables, edges_sql)))
    cities = city_hub_rank(spark, tables).collect()
    assert {row.city: row.score for row in cities} == pytest.approx(
        solve_page_rank(edges, 0.85), abs=1e-11
    )
    for city, departures, arrivals, _ in cities:
        assert departures == sum(
            trip_count for origin, _, trip_count in edges if origin == city
        )
        assert arrivals == sum(
            trip_count for _, destination, trip_count in edges if destination == city
        )


def test_city_hub_rank_is_empty_without_trips(spark, tmp_path):
    assert city_hub_rank(spark, write_tables(tmp_path)).isEmpty()
