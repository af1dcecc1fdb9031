"""Range-partition the map into strips and then bands, so a town's band depends only on its name and position.

This lets roads compute the bands of their endpoints without a join. The range bounds come from a sample, which affects
only how balanced the bands are: every town is assigned a band, and results do not depend on which one.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeway.functions.arrow import to_numpy

# Sample size per band, and an approximate cap on the total sample size.
DRAWS_PER_BAND, MAX_DRAWS = 400, 1_000_000


def build_band_partitioner(
    towns: DataFrame, roads: DataFrame, n_strips: int, n_bands: int
) -> Callable[..., Column]:
    """Return a UDF that maps a town's name, x and y to its band. Each town is weighted by one plus its degree, so
    bands have similar road counts even when the data is spatially skewed.
    """
    weighted = towns.select("town", "x", "y").union(
        roads.select("src", "src_x", "src_y")
    )
    fraction = min(DRAWS_PER_BAND * n_bands, MAX_DRAWS) / max(weighted.count(), 1)
    sample_columns = weighted.sample(min(fraction, 1.0), seed=0).toArrow().columns
    strip_bounds = _compute_range_bounds(
        _strip_sort_keys(*sample_columns[:2]), n_strips
    )
    band_bounds = _compute_range_bounds(
        _serpentine_sort_keys(strip_bounds, *sample_columns), n_bands
    )

    def assign_band(town: pa.Array, x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array(
            _count_bounds_before(
                band_bounds, _serpentine_sort_keys(strip_bounds, town, x, y)
            )
        )

    return F.arrow_udf(assign_band, "int")


def _strip_sort_keys(town: pa.Array, x: pa.Array) -> pa.Table:
    return pa.table({"x": to_numpy(x, null=0), "town": town.cast(pa.string())})


def _serpentine_sort_keys(
    strip_bounds: pa.Table, town: pa.Array, x: pa.Array, y: pa.Array
) -> pa.Table:
    """Return keys that sort by strip and then by y, alternating between ascending and descending y."""
    strip = _count_bounds_before(strip_bounds, _strip_sort_keys(town, x))
    y = to_numpy(y, null=0)
    return pa.table(
        {
            "strip": strip,
            "along": np.where(strip % 2, ~y, y),
            "town": town.cast(pa.string()),
        }
    )


def _compute_range_bounds(keys: pa.Table, n_parts: int) -> pa.Table:
    """Return the inclusive upper bound of every partition except the last."""
    return (
        keys.take(
            _argsort_keys(keys)[(np.arange(1, n_parts) * len(keys) - 1) // n_parts]
        )
        if len(keys)
        else keys
    )


def _count_bounds_before(bounds: pa.Table, keys: pa.Table) -> np.ndarray:
    order = _argsort_keys(pa.concat_tables([keys, bounds]))
    counts = np.empty(len(keys) + len(bounds), np.int32)
    counts[order] = np.cumsum(order >= len(keys))
    return counts[: len(keys)]


def _argsort_keys(keys: pa.Table) -> np.ndarray:
    return to_numpy(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )
