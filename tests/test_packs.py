"""Tests that roads are sent to tasks as one compact serialized value per region."""

import pytest

from tests.test_regions import build_network


@pytest.fixture(scope="module")
def network(spark):
    points = {f"town {n:04}": (n, n) for n in range(3000)}
    return build_network(
        spark, points, [(a, b, 2) for a, b in zip(points, list(points)[1:])]
    )


def test_area_with_margins_is_serialized_as_one_compact_row(network):
    areas = network.areas().collect()
    assert len(areas) == network.n_regions
    assert sum(len(area.pack) for area in areas) < 20 * network.n_roads


def test_search_pass_shuffles_one_network_row_per_region(spark, network):
    searches_df = spark.range(100).selectExpr(
        "array(int(id % 3)) AS regions", "id AS seed"
    )
    assert (
        network._packs_for(searches_df, 100, with_margins=False).count()
        == network.n_regions
    )
