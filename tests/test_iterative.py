"""Tests comparing iterative operators with brute-force reference implementations."""

import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.comparing import assert_rows_equal, fetch_sql_rows
from tests.made_up import create_df
from tillstream.operators.baskets import frequent_sets
from tillstream.operators.components import connected_components
from tillstream.operators.outliers import clipped_prices
from tillstream.operators.proximity import cluster_by_proximity
from tillstream.plans import air, products
from tillstream.session import session_settings

SALES_SCHEMA = "invoice_no bigint, stock_code bigint, quantity int"
POINTS_SCHEMA = "id bigint, latitude double, longitude double"


def reference_sigma_clip(lines):
    prices_by_product = defaultdict(list)
    for product, price in lines:
        if product is not None and price is not None and 0 < price < math.inf:
            prices_by_product[product].append(price)
    for product, prices in prices_by_product.items():
        remaining, iterations = prices, 0
        while True:
            mean, threshold = (
                statistics.fmean(remaining),
                3 * statistics.pstdev(remaining) + 0.005,
            )
            inliers = [price for price in remaining if abs(price - mean) <= threshold]
            if len(inliers) == len(remaining):
                break
            remaining, iterations = inliers, iterations + 1
        yield product, len(remaining), len(prices) - len(remaining), iterations, mean


def test_clipped_prices_match_reference_on_archives(spark, archive):
    expected = reference_sigma_clip(
        fetch_sql_rows(archive, "SELECT stock_code, unit_price FROM invoice_lines")
    )
    assert_rows_equal(products.clipped_product_prices(spark, archive), expected)


@pytest.mark.parametrize("max_list_length", [1000, 3])
def test_sigma_clipping_removes_outliers_iteratively(spark, max_list_length):
    with_outliers = (
        [(1, 2.0)] * 30
        + [(1, 2.5)] * 30
        + [(1, 30.0**exponent) for exponent in range(1, 5)]
    )
    uniform = [(2, float(price)) for price in range(1, 9)]
    edge_cases = [(3, 0.1)] * 7 + [
        (4, 5.0),
        (None, 1.0),
        (5, None),
        (5, math.nan),
        (5, math.inf),
        (5, 0.0),
        (5, -1.0),
    ]
    lines = with_outliers + uniform + edge_cases

    clipped_df = clipped_prices(
        create_df(spark, "stock_code bigint, unit_price double", lines), max_list_length
    )

    expected = list(reference_sigma_clip(lines))
    assert expected[0] == (1, 60, 4, 4, 2.25)
    assert_rows_equal(clipped_df, expected)


def reference_frequent_itemsets(lines):
    invoices_by_product = defaultdict(set)
    for invoice, product, quantity in lines:
        if None not in (invoice, product, quantity) and quantity > 0:
            invoices_by_product[product].add(invoice)
    all_invoices = set().union(*invoices_by_product.values())
    min_support_count = max(5, len(all_invoices) / 200)

    def extend_itemset(prefix, prefix_invoices, candidates):
        for index, product in enumerate(candidates):
            invoices = prefix_invoices & invoices_by_product[product]
            if len(invoices) >= min_support_count:
                itemset = [*prefix, product]
                if len(itemset) > 1:
                    yield ",".join(map(str, itemset)), len(itemset), len(invoices), len(
                        invoices
                    ) / len(all_invoices)
                if len(itemset) < 4:
                    yield from extend_itemset(
                        itemset, invoices, candidates[index + 1 :]
                    )

    return list(extend_itemset([], all_invoices, sorted(invoices_by_product)))


def test_frequent_itemsets_match_reference_on_archives(spark, archive):
    expected = reference_frequent_itemsets(
        fetch_sql_rows(
            archive, "SELECT invoice_no, stock_code, quantity FROM invoice_lines"
        )
    )
    assert expected
    assert_rows_equal(products.frequent_product_sets(spark, archive), expected)


def test_frequent_itemsets_with_large_basket_and_multiple_candidate_passes(spark):
    rng = random.Random(3)
    lines = [
        (invoice, product, 1)
        for invoice in range(60)
        for product in rng.sample(range(-2, 11), 6)
    ]
    lines += [(99, product, 1) for product in range(-2, 3000)] * 2 + [
        (1, 5, 0),
        (None, 5, 1),
        (1, None, 1),
    ]

    assert_rows_equal(
        frequent_sets(create_df(spark, SALES_SCHEMA, lines), candidates_per_pass=200),
        reference_frequent_itemsets(lines),
    )


def test_candidate_itemsets_are_not_collected_to_driver(spark, monkeypatch):
    rng = random.Random(4)
    lines = [
        (invoice, product, 1)
        for invoice in range(40)
        for product in rng.sample(range(9), 6)
    ]
    sales_df = create_df(spark, SALES_SCHEMA, lines)

    with monkeypatch.context() as patch, session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        for target, method_name in [
            (sales_df, "toArrow"),
            (sales_df, "collect"),
            (spark.sparkContext, "broadcast"),
        ]:
            patch.setattr(
                type(target),
                method_name,
                lambda *_: pytest.fail("rows left the executors"),
            )
        itemsets_df = frequent_sets(sales_df)

    assert_rows_equal(itemsets_df, reference_frequent_itemsets(lines))


def test_no_frequent_itemsets_with_too_few_baskets(spark):
    assert frequent_sets(
        create_df(spark, SALES_SCHEMA, [(1, 1, 1), (1, 2, 1)])
    ).isEmpty()


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_connected_components_of_long_chain_star_and_cycles(spark):
    chain = random.Random(5).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(900, 950)),
        (500, 501),
        (501, 500),
        (7, 7),
    ]

    components_df = connected_components(
        create_df(spark, "a bigint, b bigint", edges), "a", "b"
    )

    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_rows_equal(
        components_df, [(node, root) for node, root in expected.items() if node != root]
    )


def reference_clusters(points):
    def haversine_km(a, b):
        (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a[1:]), map(
            math.radians, b[1:]
        )
        sin_half_dlat = math.sin((lat_a - lat_b) / 2)
        sin_half_dlon = math.sin((lon_a - lon_b) / 2)
        haversine = (
            sin_half_dlat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlon**2
        )
        return 2 * 6371 * math.asin(math.sqrt(min(haversine, 1)))

    edges = [
        (a[0], b[0]) for a, b in combinations(points, 2) if haversine_km(a, b) <= 10
    ]
    cluster_ids = reference_connected_components([point[0] for point in points], edges)
    sizes = Counter(cluster_ids.values())
    return {
        node: (cluster_id, sizes[cluster_id])
        for node, cluster_id in cluster_ids.items()
    }


def test_station_clusters_match_reference_on_archives(spark, archive):
    stations = fetch_sql_rows(
        archive,
        """SELECT country, city, location_name, report_id, coordinates.latitude, coordinates.longitude
           FROM air_reports
           WHERE country || city || location_name IS NOT NULL
             AND abs(coordinates.latitude) <= 90 AND abs(coordinates.longitude) <= 180
           QUALIFY row_number() OVER (
               PARTITION BY country, city, location_name ORDER BY fetched_at DESC, report_id DESC) = 1""",
    )
    expected = reference_clusters([station[3:] for station in stations])
    assert_rows_equal(
        air.air_station_clusters(spark, archive),
        [(*row[:3], *expected[row[3]]) for row in stations],
    )


def test_dense_cells_merge_only_if_closest_pair_is_within_radius(spark):
    rng = np.random.default_rng(11)
    degrees_per_km = 180 / (math.pi * 6371)

    def make_blobs(longitude, gap_km):
        dlats_km = [
            0.0,
            gap_km,
            *(-0.02 - rng.random(60)),
            *(gap_km + 0.02 + rng.random(60)),
        ]
        dlons = [0.0, 0.0, *rng.uniform(-0.005, 0.005, 120)]
        return [
            (40 + dlat_km * degrees_per_km, longitude + dlon)
            for dlat_km, dlon in zip(dlats_km, dlons)
        ]

    near_date_line = [
        (rng.uniform(0, 0.6), (rng.uniform(-0.3, 0.3) + 360) % 360 - 180)
        for _ in range(40)
    ]
    near_pole = [(rng.uniform(89.7, 90), rng.uniform(-180, 180)) for _ in range(30)]
    locations = (
        make_blobs(10.0, 9.999)
        + make_blobs(20.0, 10.001)
        + near_date_line
        + near_pole
        + [(0.0, 0.0)] * 50
    )
    points = [(point_id, *coords) for point_id, coords in enumerate(locations)]

    result_df = cluster_by_proximity(
        create_df(spark, POINTS_SCHEMA, points), "id", 10.0, probes=3
    )

    expected = reference_clusters(points)
    assert (expected[0][1], expected[122][1]) == (122, 61)
    assert_rows_equal(
        result_df.drop("latitude", "longitude"),
        [(node, *cluster) for node, cluster in expected.items()],
    )
