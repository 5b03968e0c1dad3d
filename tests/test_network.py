"""Test the zone graph reports against brute-force results computed directly from the trips."""

import random
from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pytest

from farehouse.plain_sql import build_sql
from farehouse.reports import queries
from farehouse.reports.network import zone_flow_rank, zone_travel_times
from tests.builders import make_fact_df, make_trip
from tests.compare import open_duckdb


@pytest.fixture(scope="module")
def rides() -> list[tuple[int, int, float]]:
    """Return trips forming a random graph with a heavy edge, directed path, sink and isolated node."""
    rng = random.Random(5)
    routes = [(rng.randrange(8), rng.randrange(8)) for _ in range(40)] + [(1, 2)] * 30
    routes += [(zone, zone + 1) for zone in range(7, 13)] + [(3, -5), (2**40, 2**40)]
    return [(src, dst, rng.randrange(4, 240) / 4) for src, dst in routes]


@pytest.fixture(scope="module")
def fact(spark, rides):
    rows = [
        make_trip(
            minutes=minutes, vendor_id=vendor_id, pu_location_id=src, do_location_id=dst
        )
        for vendor_id, (src, dst, minutes) in enumerate(rides)
    ]
    return make_fact_df(
        spark, rows + rows[:5] + [make_trip(pu_location_id=None), make_trip(minutes=0)]
    )


def compute_expected_stationary_distribution(rides) -> list[tuple]:
    pickups = Counter(r[0] for r in rides)
    dropoffs = Counter(r[1] for r in rides)
    route_counts = Counter(ride[:2] for ride in rides)
    ranks = dict.fromkeys(pickups + dropoffs, 1 / len(pickups + dropoffs))
    for _ in range(300):
        teleport_mass = sum(
            mass * (0.15 if pickups[zone] else 1) for zone, mass in ranks.items()
        )
        next_ranks = dict.fromkeys(ranks, teleport_mass / len(ranks))
        for (src, dst), trip_count in route_counts.items():
            next_ranks[dst] += 0.85 * trip_count * ranks[src] / pickups[src]
        ranks = next_ranks
    return [
        (zone, pickups[zone], dropoffs[zone], pytest.approx(ranks[zone], rel=1e-4))
        for zone in sorted(ranks)
    ]


def compute_expected_shortest_paths(rides) -> list[tuple]:
    scaled_durations = defaultdict(list)
    for src, dst, minutes in rides:
        if src != dst:
            scaled_durations[src, dst].append(round(100 * minutes))
    edge_weights = {route: median(times) for route, times in scaled_durations.items()}
    zones = sorted({zone for route in edge_weights for zone in route})
    distances = np.array(
        [[edge_weights.get((src, dst), np.inf) for dst in zones] for src in zones]
    )
    for via in range(len(zones)):
        distances = np.minimum(distances, distances[:, [via]] + distances[via])
    direct_minutes = {route: time / 100 for route, time in edge_weights.items()}
    return [
        (src, dst, time / 100, direct_minutes.get((src, dst)))
        for src, times in zip(zones, distances.tolist())
        for dst, time in zip(zones, times)
        if src != dst and time < np.inf
    ]


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_flow_rank_matches_stationary_distribution(fact, rides):
    assert collect_sorted_rows(
        zone_flow_rank(fact)
    ) == compute_expected_stationary_distribution(rides)


def test_travel_times_match_shortest_paths_over_median_durations(fact, rides):
    assert collect_sorted_rows(
        zone_travel_times(fact)
    ) == compute_expected_shortest_paths(rides)


def test_reports_match_reference_on_sample_data(spark, medium_dir):
    trips = open_duckdb(medium_dir).sql(build_sql("fact_trips"))
    rides = trips.select("pickup_zone_id, dropoff_zone_id, trip_minutes").fetchall()
    assert collect_sorted_rows(
        queries.zone_flow_rank(spark, medium_dir)
    ) == compute_expected_stationary_distribution(rides)
    assert collect_sorted_rows(
        queries.zone_travel_times(spark, medium_dir)
    ) == compute_expected_shortest_paths(rides)


def test_reports_are_empty_for_empty_input(spark):
    empty_df = make_fact_df(spark, [make_trip(fare_amount=None)])
    assert zone_flow_rank(empty_df).collect() == []
    assert zone_travel_times(empty_df).collect() == []
