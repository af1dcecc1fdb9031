import random
import re
from itertools import combinations

import pytest
import xxhash

from ridgeway.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored,
    with_clashing_columns,
)
from tests.support import assert_rows_equal


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def near_duplicate_clusters(fingerprints, max_distance=2):
    return reference_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if distance(*pair) <= max_distance
        ),
    )


@pytest.fixture(scope="module")
def docs(spark):
    near_duplicates = [
        (n, f"{generate_text(400, n % 3)} {generate_text(1 + n % 7, n)}")
        for n in range(90)
    ]
    return with_clashing_columns(
        documents(
            spark,
            near_duplicates
            + [(100 + n, generate_text(n, "own")) for n in range(5)]
            + EDGE_CASE_TEXTS,
        )
    )


@pytest.fixture(scope="module")
def groups(docs):
    """Return (row, fingerprint, group rows) for each document, using an all-pairs comparison."""
    hashed_rows = [(row, fingerprint(row.text)) for row in docs.collect()]
    clusters = near_duplicate_clusters({bits for _, bits in hashed_rows})
    return [
        (
            row,
            bits,
            [
                other
                for other, other_bits in hashed_rows
                if other_bits in clusters[bits]
            ],
        )
        for row, bits in hashed_rows
    ]


def least_id(rows):
    return min((row.doc_id for row in rows if row.doc_id is not None), default=None)


def test_groups_match_all_pairs_reference(docs, groups):
    assert any(len({fingerprint(row.text) for row in rows}) > 3 for *_, rows in groups)
    assert_rows_equal(
        find_near_duplicate_groups(docs),
        [(row.doc_id, bits, least_id(rows), len(rows)) for row, bits, rows in groups],
    )


def test_deduplication_keeps_one_complete_row_per_group(docs, groups):
    assert_rows_equal(
        drop_near_duplicates(docs),
        {row for row, _, rows in groups if row.doc_id == least_id(rows)},
    )


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"),
    [(0, 64), (1, 64), (2, 10_000), (2, 3), (3, 3), (4, 64)],
)
def test_edges_respect_max_distance_and_match_reference_clusters(
    spark, max_distance, max_bucket
):
    rng = random.Random(1)
    values = [0, 2**64 - 1, 0x5555_0000_FFFF_1234]
    for _ in range(400):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    fingerprints = {to_signed_int64(value) for value in values}
    fingerprints_df = stored(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = (
        link_fingerprints(fingerprints_df, max_distance, max_bucket)
        .distinct()
        .collect()
    )
    assert all(distance(*edge) <= max_distance for edge in edges)
    assert reference_components(fingerprints, edges) == near_duplicate_clusters(
        fingerprints, max_distance
    )


def test_oversized_bucket_is_not_expanded_into_all_pairs(spark):
    # All 4,096 values share a bucket, and each has 78 near duplicates. Each value needs one edge for each of the
    # 13 keys it shares with them, plus half an edge for each of its 12 two-element buckets.
    fingerprints = range(2**12)
    edges = link_fingerprints(
        spark.range(len(fingerprints)).toDF("fingerprint")
    ).collect()
    assert len(edges) <= (13 + 12 / 2) * len(fingerprints)
    assert {max(edge) for edge in edges} == set(fingerprints[1:])
