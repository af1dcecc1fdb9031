"""Tests that each task processes its searches in bounded chunks."""

import pyarrow as pa
from pyspark.sql.types import StructType

from ridgeway.operators.routing.network import MAX_TASK_SEARCHES
from ridgeway.runtime.parallel import parallelism
from tests.test_regions import build_network


def test_full_partition_is_processed_in_chunks_without_splitting_searches(spark):
    network = build_network(spark, {"a": (0, 0), "b": (1, 0)}, [("a", "b", 1)])
    n_rows = MAX_TASK_SEARCHES * parallelism(spark) // 7 * 7
    searches_df = spark.range(n_rows).selectExpr(
        f"array(int(id div {n_rows})) AS regions", "xxhash64(id div 7) AS seed"
    )

    def count_rows_and_searches(_, chunk):
        return pa.table(
            {"rows": [len(chunk)], "searches": [len(chunk["seed"].unique())]}
        )

    chunks = network.in_regions(
        searches_df,
        n_rows,
        count_rows_and_searches,
        StructType.fromDDL("rows long, searches long"),
    ).collect()
    assert sum(chunk.rows for chunk in chunks) == n_rows
    assert all(
        chunk.rows == 7 * chunk.searches < MAX_TASK_SEARCHES / 3 for chunk in chunks
    )
