"""Tests that a pair is resolved within its root's area unless a route leaving the area could cost the same or less."""

from ridgeway.operators.routing import cheapest
from tests.plain_routing import ReferenceRouter
from tests.test_regions import build_network, routes_between


def test_only_pairs_with_low_cost_area_exit_fall_back_to_label_search(
    spark, monkeypatch
):
    labelled_pairs = set()
    original_first_labels = cheapest._first_labels

    def spy_first_labels(pairs_df, with_paths):
        labelled_pairs.update(
            frozenset([row.root, row.town]) for row in pairs_df.collect()
        )
        return original_first_labels(pairs_df, with_paths)

    monkeypatch.setattr(cheapest, "_first_labels", spy_first_labels)
    names = [f"town {999 - n}" for n in range(240)]
    points = {name: (0, 10 * n) for n, name in enumerate(names)}
    # High-cost roads fill the first region's margins. One shortcut via the far end is cheaper, and the other ties.
    high_cost_roads = [(n, offset + n, 9999) for n in range(4) for offset in (88, 108)]
    shortcuts = [(30, 230, 25), (230, 38, 25), (50, 235, 40), (235, 58, 40)]
    roads = [
        (names[a], names[b], cost)
        for a, b, cost in [
            *((n, n + 1, 10) for n in range(239)),
            *high_cost_roads,
            *shortcuts,
        ]
    ]
    pairs = [
        (names[a], names[b])
        for a, b in [(30, 38), (50, 58), (5, 5), *((n, n + 3) for n in range(10, 20))]
    ]
    routes = routes_between(spark, build_network(spark, points, roads), pairs)
    assert routes == [
        ReferenceRouter(points, roads).cheapest(*endpoints) for endpoints in pairs
    ]
    assert [route[1] for route in routes[:2]] == [names[230], names[235]]
    assert labelled_pairs == set(map(frozenset, pairs[:2]))
