"""Tests comparing nearest-neighbor search and connected components with brute-force results."""

import random

import numpy as np
import pytest

from tests.support import make_df, rows_of
from veleta.operators.components import with_component
from veleta.operators.nearest import find_nearest_places
from veleta.schemas import LOCATIONS


def generate_clustered_places():
    """Generate metre- to continent-scale clusters at a pole, on the antimeridian and elsewhere."""
    rng = random.Random(5)
    positions = [(10.0, 20.0)] * 12
    for center_lat, center_lon in [(10, 20), (89.7, 0), (-17, 180)]:
        for spread in (0.0001, 0.05, 0.5, 30):
            for _ in range(25):
                lat = min(90, center_lat + rng.uniform(-spread, spread))
                lon = (center_lon + rng.uniform(-spread, spread) + 180) % 360 - 180
                positions.append((lat, lon))
    return [(f"{index:03}", *position) for index, position in enumerate(positions)]


def pairwise_distances(places):
    lat, lon = np.radians([place[1:] for place in places]).T
    points = np.c_[np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    return 2 * 6371 * np.arcsin(np.linalg.norm(points[:, None] - points, axis=2) / 2)


def groups(node_labels):
    members = {}
    for node, label in node_labels:
        members.setdefault(label, set()).add(node)
    return sorted(map(sorted, members.values()))


def reference_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for a, b in edges:
        if labels[a] != labels[b]:
            labels = [labels[a] if label == labels[b] else label for label in labels]
    return groups(enumerate(labels))


PLACES = generate_clustered_places()


@pytest.fixture(scope="module")
def places(spark):
    rows = [(int(name), *position) for name, *position in PLACES]
    return make_df(spark, rows, "place long, latitud double, longitud double")


@pytest.mark.parametrize(
    "places", [PLACES, PLACES[-3:], PLACES[:1]], ids=["many", "three", "one"]
)
def test_nearest_places_match_brute_force(spark, places):
    distances_km = pairwise_distances(places)
    expected = [
        (place[0], rank, places[neighbor_index][0])
        for index, place in enumerate(places)
        for rank, neighbor_index in enumerate(
            [
                n
                for n in np.argsort(distances_km[index].round(6), kind="stable")
                if n != index
            ][:3],
            1,
        )
    ]
    result_df = find_nearest_places(make_df(spark, places, LOCATIONS), 3)
    assert rows_of(result_df, "nombre", "neighbor_rank", "neighbor") == expected


@pytest.mark.parametrize("chunk_links", [1, 64, 10_000])
def test_connected_components_match_reference_for_chain_star_and_random_edges(
    spark, chunk_links
):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(200)] + [(300, n) for n in range(300, 400)]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]
    duplicated_edges_df = make_df(spark, edges * 2, "a long, b long")
    result_df = with_component(spark.range(600), "id", duplicated_edges_df, chunk_links)
    assert groups(rows_of(result_df)) == reference_components(600, edges)
