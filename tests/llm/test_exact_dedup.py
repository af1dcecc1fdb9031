import re

import pytest
from pyspark.sql import functions as F

from ridgeway.llm.bloom import BloomFilter, split_duplicate_candidates
from ridgeway.llm.exact_dedup import drop_duplicates, flag_duplicates
from ridgeway.llm.queries_sql import EXACT_DUPLICATES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    executed_plan,
    run_sql,
    with_clashing_columns,
)
from tests.support import assert_rows_equal

CASE_VARIANTS = [
    (1, "Café AU Lait"),
    (2, "café au lait"),
    (3, "CAFÉ au lait"),
    (4, "café  au lait"),
]
SKEWED_DUPLICATES = [(100 + n, "A third of all rows") for n in range(300)] + [
    (1000 + n, f"Text {n}") for n in range(600)
]


@pytest.fixture(scope="module")
def docs(spark):
    return with_clashing_columns(
        documents(spark, CASE_VARIANTS + SKEWED_DUPLICATES + EDGE_CASE_TEXTS)
    )


@pytest.mark.parametrize("filter_bytes", [1, 1 << 20])
def test_duplicate_flags_match_reference_sql(docs, filter_bytes):
    assert_rows_equal(
        flag_duplicates(docs, filter_bytes), run_sql(EXACT_DUPLICATES, documents=docs)
    )


def test_drop_duplicates_keeps_one_full_row_per_text(docs):
    dropped_ids = {1, 9001, 9008, *range(100, 399)}
    assert_rows_equal(
        drop_duplicates(docs),
        {row for row in docs.collect() if row.doc_id not in dropped_ids},
    )


def test_plans_contain_no_python_udfs(docs):
    for result in (flag_duplicates(docs), drop_duplicates(docs)):
        assert not re.search("Python|Arrow|Pandas", executed_plan(result))


def test_bloom_filter_finds_all_duplicates_with_few_false_positives(spark):
    df = spark.range(60_000).selectExpr("IF(id < 10000, id div 2, id) AS key")
    candidates, unique_rows = split_duplicate_candidates(df, F.col("key"))
    assert candidates.where("key < 5000").count() == 10_000
    assert 49_700 < unique_rows.count() == 60_000 - candidates.count()


def test_saturated_bloom_filter_has_no_false_negatives(spark):
    keys = spark.range(100_000)
    bloom = BloomFilter.of(keys, F.col("id"), max_bytes=4096)
    assert bloom.bitmaps.count() == 1
    assert bloom.split(keys, F.col("id"))[1].isEmpty()


def test_unique_rows_keep_their_partitions(spark):
    df = spark.range(0, 1000, numPartitions=5)
    _, unique_rows = split_duplicate_candidates(df, F.col("id"))
    assert (
        unique_rows.selectExpr("spark_partition_id() = id div 200 AS stayed")
        .where("stayed")
        .count()
        == 1000
    )
