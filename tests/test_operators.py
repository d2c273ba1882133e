"""Compare distributed operators with brute-force Python reference implementations."""

import itertools
import math
import random

import pytest

from regionlift.operators import combinations as choosing
from regionlift.operators.components import find_connected_components
from regionlift.operators.membership import bloom_filter_by_key
from regionlift.operators.ordering import with_global_position
from regionlift.operators.proximity import with_cluster, with_nearest_site
from tests.builders import make_df, collect_sorted_tuples

POINTS_SCHEMA = "id bigint, lat double, lng double"


def great_circle_distance_km(point_a, point_b):
    (_, lat_a, lng_a), (_, lat_b, lng_b) = point_a, point_b

    def to_unit_vector(lat, lng):
        lat, lng = math.radians(lat), math.radians(lng)
        return (
            math.cos(lat) * math.cos(lng),
            math.cos(lat) * math.sin(lng),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(
            math.dist(to_unit_vector(lat_a, lng_a), to_unit_vector(lat_b, lng_b)) / 2
        )
    )


def random_points(count, seed):
    """Generate random points near London, the antimeridian and the North Pole."""
    rng = random.Random(seed)
    samplers = [
        lambda: (rng.uniform(51, 51.8), rng.uniform(-0.6, 0.6)),
        lambda: (rng.uniform(-0.4, 0.4), rng.uniform(359.6, 360.4) % 360 - 180),
        lambda: (rng.uniform(89.5, 90), rng.uniform(-180, 180)),
    ]
    return [(point_id, *rng.choice(samplers)()) for point_id in range(count)]


def find_reference_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        component_by_node.update(
            dict.fromkeys(
                component_by_node[a] | component_by_node[b],
                component_by_node[a] | component_by_node[b],
            )
        )
    return set(component_by_node.values())


def test_row_numbers_running_totals_and_lags_span_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot", "hot", f"k{row_id}"]), row_id, rng.randrange(-5, 9))
        for row_id in range(300)
    ]
    ordered_df = with_global_position(
        make_df(spark, "key string, n int, value bigint", rows),
        ["key", "n"],
        ["value"],
        ["key"],
    )

    keys, row_ids, values = zip(*sorted(rows))
    grand_totals = itertools.repeat(sum(values))
    expected = zip(
        itertools.count(1),
        row_ids,
        itertools.accumulate(values),
        grand_totals,
        (None, *keys),
    )
    assert sorted(
        collect_sorted_tuples(
            ordered_df, "position", "n", "value_so_far", "value_overall", "previous_key"
        )
    ) == list(expected)


def test_combinations_generates_each_subset_once(spark, monkeypatch):
    monkeypatch.setattr(choosing, "CHOICES_PER_TASK_ROW", 16)
    cases = [
        (list("abcdefghi"), 4),
        (list("xyz"), 3),
        (list("pq"), 1),
        (["too", "few"], 3),
        ([], 1),
    ]
    combinations_df = choosing.combinations(
        make_df(spark, "names array<string>, k int", cases), "names", "k"
    )
    expected = [
        subset
        for names, size in cases
        for subset in itertools.combinations(names, size)
    ]
    assert sorted(tuple(row.chosen) for row in combinations_df.collect()) == sorted(
        expected
    )


def test_connected_components_handles_long_chains_cycles_and_stars(spark):
    chain = random.Random(3).sample(range(200), 200)
    cycle = [(300, 301), (301, 302), (302, 300), (301, 300)]
    edges = [
        *itertools.pairwise(chain),
        *cycle,
        (400, 400),
        *((550, leaf) for leaf in range(500, 600)),
    ]
    components = find_reference_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    assert sorted(
        collect_sorted_tuples(
            find_connected_components(make_df(spark, "a bigint, b bigint", edges))
        )
    ) == sorted(expected)


@pytest.mark.parametrize("words, most", [(1 << 21, 105), (2, 1001)])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, words, most):
    keys = [(None,), *((n,) for n in range(1000))]
    input_df, lookup_df = (
        make_df(spark, "id bigint", rows) for rows in (keys, keys[::10])
    )
    matched_keys = {
        (row.id,)
        for row in bloom_filter_by_key(input_df, lookup_df, "id", words=words).collect()
    }
    assert matched_keys >= set(keys[::10]) and len(matched_keys) <= most
    assert bloom_filter_by_key(
        input_df, lookup_df.limit(0), "id", words=words
    ).isEmpty()


def test_clusters_match_brute_force(spark):
    points = [
        *random_points(240, seed=4),
        (240, 10.0, 10.0),
        (241, 10.0, 10.0),
        (242, -30.0, 5.0),
    ]
    nearby_pairs = [
        (a[0], b[0])
        for a, b in itertools.combinations(points, 2)
        if great_circle_distance_km(a, b) <= 8
    ]
    ids_by_cluster = {}
    for row in with_cluster(make_df(spark, POINTS_SCHEMA, points), 8).collect():
        ids_by_cluster.setdefault(row.cluster, set()).add(row.id)
    assert set(map(frozenset, ids_by_cluster.values())) == find_reference_components(
        range(len(points)), nearby_pairs
    )


def test_nearest_sites_match_brute_force(spark):
    points, sites = random_points(200, seed=5), random_points(12, seed=6)
    sites += [(site_id + 100, lat, lng) for site_id, lat, lng in sites]
    nearest_by_point = {
        point[0]: min(
            (great_circle_distance_km(point, site), site[0]) for site in sites
        )
        for point in points
    }
    expected = {
        point_id: (pytest.approx(km), site_id)
        for point_id, (km, site_id) in nearest_by_point.items()
        if km <= 25
    }

    sites_df = make_df(spark, POINTS_SCHEMA, sites).withColumnRenamed("id", "site")
    result_df = with_nearest_site(
        make_df(spark, POINTS_SCHEMA, points), sites_df, "site", 25
    )
    assert 0 < len(expected) < len(points)
    assert {row.id: (row.km, row.site) for row in result_df.collect()} == expected
