"""Tests that shortest-path search work scales with the explored subgraph rather than the region size."""

import numpy as np
import pyarrow as pa
import pytest

from ridgeway.operators.routing import relaxation
from ridgeway.operators.routing.region import RegionRoads, pack_region


def build_chain_region(n_towns):
    """Build a single region whose towns form a linear chain and are named by index."""
    src = np.r_[0 : n_towns - 1, 1:n_towns]
    dst = np.r_[1:n_towns, 0 : n_towns - 1]
    columns = {"distance": np.ones_like(src)}
    for endpoint, ids in (("src", src), ("dst", dst)):
        columns |= {
            endpoint: ids.astype(str),
            f"{endpoint}_x": ids,
            f"{endpoint}_y": 0 * ids,
            f"{endpoint}_region": 0 * ids,
        }
    return RegionRoads([pack_region(pa.table(columns))])


def compute_tree_paths(region, pairs):
    labels = []
    for root, target in pairs:
        tree = {
            "root": str(root),
            "outward": True,
            "bound": 1e9,
            "holds_all": True,
            "answer": 10**9,
        }
        tree |= {"low": [target, 0], "high": [target, 0]}
        labels.append(
            tree
            | {
                "town": str(root),
                "cost": 0,
                "path": f"{root}\0",
                "fresh": True,
                "wanted": False,
            }
        )
        labels.append(tree | {"town": str(target), "wanted": True})
    result = relaxation.grow_trees(
        region, pa.Table.from_pylist(labels), stretch=1.0, stride=1.0, with_paths=True
    )
    return sorted(
        [int(name) for name in path.split("\0")[:-1]]
        for path in result["path"].to_pylist()
    )


@pytest.fixture
def batches(monkeypatch):
    batch_sizes, trees_cls = [], relaxation._Trees
    monkeypatch.setattr(
        relaxation,
        "_Trees",
        lambda *args: batch_sizes.append(len(args[1])) or trees_cls(*args),
    )
    return batch_sizes


def test_short_searches_in_large_region_run_in_single_batch(batches):
    pairs = [(town, town + 5) for town in range(0, 100_000, 100)]
    assert compute_tree_paths(build_chain_region(100_000), pairs) == [
        list(range(a, b + 1)) for a, b in pairs
    ]
    assert len(batches) == 1


def test_oversized_batch_is_split_and_returns_all_paths(batches, monkeypatch):
    monkeypatch.setattr(relaxation, "BATCH_ROADS", 5_000)
    pairs = [(town, town + 300) for town in range(12)]
    assert compute_tree_paths(build_chain_region(400), pairs) == [
        list(range(a, b + 1)) for a, b in pairs
    ]
    assert batches[1] < batches[0]
