"""Path memory per task is bounded, regardless of the number of searches or the length of their paths."""

import numpy as np
import pyarrow as pa
from ridgeway.operators.routing import network


def test_long_paths_limit_searches_per_chunk():
    path = pa.array(["x" * (network.PIECE_BYTES // 4)])
    null_pack = pa.nulls(1, pa.binary())
    input_tables = (
        pa.table({"seed": [seed], "path": path, "pack": null_pack, "share": [0]})
        for seed in range(12)
    )
    seeds = [
        chunk["seed"].to_pylist()
        for _, chunk in network._iter_lane_chunks(input_tables, list)
    ]
    assert sum(seeds, []) == list(range(12)) and max(map(len, seeds)) <= 4
