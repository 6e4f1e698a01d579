"""Check the nearest-neighbour search and graph jobs against brute-force implementations."""

import random
from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from swelter import sql
from swelter.operators.components import connected_components
from swelter.operators.nearest import build_candidate_pairs, find_nearest_neighbours
from swelter.plans.spatial import nearest_stations, regional_heat_episodes
from tests.comparison import assert_same_rows, run_sql
from tests.rows import make_df, to_sorted_tuples, write_tables

LOCATIONS_SCHEMA = "station_code string, latitude double, longitude double"


def make_skewed_network(size: int) -> list[tuple[str, float, float]]:
    """Generate stations with spatially skewed locations.

    A third share one location. The rest form clusters ranging from centimetres to countries
    wide, or are scattered globally, including near the North Pole and the antimeridian.
    """
    rng = random.Random(size)
    locations = [(-8.05, -34.9)] * (size // 3)
    for stddev in (1e-6, 1e-3, 1.0):
        locations += [
            (rng.gauss(-8, stddev), rng.gauss(-35, stddev)) for _ in range(size // 6)
        ]
    while len(locations) < size:
        locations += [
            (rng.uniform(-90, 90), rng.uniform(-180, 180)),
            (rng.uniform(89.9, 90), rng.uniform(-180, 180)),
            (rng.uniform(0, 1), rng.choice((-1, 1)) * rng.uniform(179.9, 180)),
        ]
    return [
        (f"S{i}", *location) for i, location in enumerate(rng.sample(locations, size))
    ]


def find_connected_components(edges, nodes=()) -> set[frozenset]:
    adjacency = defaultdict(set, {node: set() for node in nodes})
    for source, target in edges:
        adjacency[source].add(target)
        adjacency[target].add(source)
    components, unvisited = set(), set(adjacency)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(adjacency[node] for node in frontier)) - component
        unvisited -= component
        components.add(frozenset(component))
    return components


@pytest.mark.parametrize("size", [0, 1, 4, 1200])
def test_nearest_stations_match_brute_force(spark, tmp_path, size):
    stations = [
        {
            "catalog_pos": i,
            "station_code": code,
            "latitude": latitude,
            "longitude": longitude,
        }
        for i, (code, latitude, longitude) in enumerate(make_skewed_network(size))
    ]
    data_dir = write_tables(tmp_path, stations=stations)

    expected = run_sql(sql.load_definition("nearest_stations"), data_dir)
    assert_same_rows(nearest_stations(spark, data_dir), expected)


def test_finds_antipodal_neighbour(spark):
    stations_df = make_df(
        spark, LOCATIONS_SCHEMA, [("A", 10.0, 20.0), ("B", -10.0, -160.0)]
    )

    distances = to_sorted_tuples(find_nearest_neighbours(stations_df, 5), "distance_km")

    assert distances == [(pytest.approx(np.pi * 6371),)] * 2


def test_candidates_per_station_stay_bounded_as_network_grows(spark):
    def candidates_per_station(size: int) -> float:
        return (
            build_candidate_pairs(
                make_df(spark, LOCATIONS_SCHEMA, make_skewed_network(size)), 6
            ).count()
            / size
        )

    assert candidates_per_station(30_000) < 1.5 * candidates_per_station(3_000) < 200


@pytest.mark.parametrize("edges_per_chunk", [50, 1_000_000])
def test_components_of_long_chains_hubs_and_random_graphs(
    spark, settings, edges_per_chunk
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(3)
    chain_edges = [(node, node + 1) for node in range(-1500, 1500)]
    hub_edges = [(5000, node) for node in range(5001, 6500)] * 2
    random_edges = [tuple(rng.sample(range(10_000, 12_000), 2)) for _ in range(1100)]
    edges = chain_edges + hub_edges + random_edges
    edges_df = make_df(
        spark, "source bigint, target bigint", [*edges, (99_999, 99_999)]
    )

    labels = to_sorted_tuples(
        connected_components(edges_df, edges_per_chunk), "node", "component"
    )

    members = defaultdict(list)
    for node, component in labels:
        members[component].append(node)
    assert sorted(members.values()) == sorted(
        map(sorted, find_connected_components(edges))
    )


def test_episodes_are_connected_components_of_dangerous_station_days(spark, data_dir):
    station_days = run_sql(
        sql.load_definition("station_day_table"), data_dir
    ).to_pylist()
    dangerous_days = {
        (row["obs_day"].toordinal(), row["station_code"]): row["corrected_index"]
        for row in station_days
        if (row["corrected_index"] or 0) > 41
    }
    neighbours = defaultdict(list)
    for row in run_sql(sql.load_definition("nearest_stations"), data_dir).to_pylist():
        neighbours[row["station_code"]].append(row["neighbour_code"])
    edges = [
        ((day, code), target)
        for day, code in dangerous_days
        for target in [
            (day + 1, code),
            *((day, neighbour) for neighbour in neighbours[code]),
        ]
        if target in dangerous_days
    ]
    expected = [
        (
            date.fromordinal(min(component)[0]),
            min(component)[1],
            date.fromordinal(max(component)[0]),
            len(component),
            len({code for _, code in component}),
            max(map(dangerous_days.get, component)),
        )
        for component in find_connected_components(edges, dangerous_days)
    ]

    assert to_sorted_tuples(regional_heat_episodes(spark, data_dir)) == sorted(expected)
