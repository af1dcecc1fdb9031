"""Brute-force reference router that solves one request at a time, used to validate the distributed searches."""

import math
from functools import cache

import numpy as np

from tests.support import deduplicate_rows, read_rows


class ReferenceRouter:
    def __init__(self, points, entries):
        self.points = points
        self.roads = {town: {} for town in points}
        for a, b, distance in entries:
            if a in points and b in points and a != b and (distance or 0) > 0:
                self.roads[a][b] = self.roads[b][a] = min(
                    distance, self.roads[a].get(b, distance)
                )
        self._number = {town: index for index, town in enumerate(points)}
        self._least = np.where(np.eye(len(points)), 0, np.inf)
        for a, neighbours in self.roads.items():
            for b, distance in neighbours.items():
                self._least[self._number[a], self._number[b]] = distance
        for via in range(len(points)):
            reachable = np.flatnonzero(self._least[via] < np.inf)
            block = np.ix_(reachable, reachable)
            self._least[block] = np.minimum(
                self._least[block], np.add.outer(*[self._least[via, reachable]] * 2)
            )

    def line(self, a, b):
        return math.sqrt(
            sum((p - q) ** 2 for p, q in zip(self.points[a], self.points[b]))
        )

    def cost(self, path):
        return sum(self.roads[a][b] for a, b in zip(path, path[1:]))

    def least_cost(self, a, b):
        cost = self._least[self._number[a], self._number[b]]
        return int(cost) if cost < np.inf else None

    def next_town(self, town, goal):
        remaining_cost = self.least_cost(town, goal)
        if not remaining_cost:
            return None
        return min(
            dst
            for dst, distance in self.roads[town].items()
            if distance + self.least_cost(dst, goal) == remaining_cost
        )

    def cheapest(self, origin, goal):
        path = [origin]
        while (next_hop := self.next_town(path[-1], goal)) is not None:
            path.append(next_hop)
        return path if path[-1] == goal else None

    def best_first(self, origin, goal, cost_weight=0, line_weight=1):
        if self.least_cost(origin, goal) is None:
            return None
        frontier, visited = [(0, [origin])], set()
        while (path := min(frontier)[1])[-1] != goal:
            visited.add(path[-1])
            for new_path in ([*path, town] for town in self.roads[path[-1]]):
                priority = cost_weight * self.cost(new_path) + line_weight * self.line(
                    new_path[-1], goal
                )
                frontier.append((priority, new_path))
            frontier = [
                candidate for candidate in frontier if candidate[1][-1] not in visited
            ]
        return path

    def climb(self, town, goal):
        candidates = [
            (self.line(dst, goal), dst)
            for dst in self.roads[town]
            if self.line(dst, goal) < self.line(town, goal)
        ]
        return [town, *self.climb(min(candidates)[1], goal)] if candidates else [town]

    def anneal(self, origin, goal, temperatures, rng, revisits=False, by_cost=False):
        walk = [origin]
        for temperature in temperatures:
            current = walk[-1]
            candidates = sorted(self.roads[current].keys() - (() if revisits else walk))
            if current == goal or not candidates:
                break
            dst = rng.choice(candidates)
            delta = (
                self.roads[current][dst]
                if by_cost
                else self.line(dst, goal) - self.line(current, goal)
            )
            walk += [dst] * (delta <= rng.expovariate(1 / temperature))
        return walk


@cache
def plain_map(folder):
    points = {row["town"]: (row["x"], row["y"]) for row in read_rows(folder, "towns")}
    entries = []
    for row in read_rows(folder, "road_lists"):
        entries += [
            (row["town"], *entry) for entry in (row["neighbour_map"] or {}).items()
        ]
        entries += [
            (row["town"], *entry.values())
            for entry in row["neighbour_list"] or []
            if entry
        ]
    return ReferenceRouter(points, entries)


def known_requests(folder):
    """Map request ID to (origin, goal) for requests whose endpoints are both known towns."""
    points = plain_map(folder).points
    endpoints = {
        row["request_id"]: ((row["origin"] or "").strip(), (row["goal"] or "").strip())
        for row in deduplicate_rows(read_rows(folder, "route_requests"))
    }
    return {
        request_id: pair
        for request_id, pair in endpoints.items()
        if pair[0] in points and pair[1] in points
    }


def valid_requests(folder):
    return {
        request_id: (origin, goal)
        for request_id, (origin, goal) in known_requests(folder).items()
        if origin != goal
    }
