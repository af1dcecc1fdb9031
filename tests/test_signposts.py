"""Tests that building the next-hop table sends each town to a task once rather than on every pass."""

from ridgeway.operators.routing.router import build_next_hop_table
from tests.plain_routing import ReferenceRouter
from tests.test_wide_trees import CAPITAL, ENTRIES, POINTS, build_instrumented_network


def test_town_costs_are_requested_only_in_final_pass(spark):
    (network, target_counts), reference = build_instrumented_network(
        spark
    ), ReferenceRouter(POINTS, ENTRIES)
    costs = {
        row.town: row.cost for row in build_next_hop_table(network, CAPITAL).collect()
    }
    assert costs == {town: reference.least_cost(town, CAPITAL) for town in POINTS}
    assert len(target_counts) > 2 and sum(target_counts) == target_counts[-1] == len(
        POINTS
    )
