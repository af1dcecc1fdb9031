"""SimHash near-duplicate detection using deletion-variant signatures.

When split into `d // 2 + 1` segments, two fingerprints within Hamming distance `d` differ by at most one bit in
some segment, so they match on that segment with one bit masked out. Each variant is a bucket. An equi-join on buckets
generates candidate pairs, which are verified by Hamming distance and grouped into connected components.

Identical fingerprints are deduplicated before the search. Oversized buckets are linked exactly, without a self-join.

Null or blank text has fingerprint zero and is matched normally. Texts are not truncated. Repeated rows count as
duplicates, null ids are ignored when choosing a group's id, and empty input produces empty output.
"""

from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeway.functions.sql import array, named_exprs
from ridgeway.llm.batches import apply_text_kernel
from ridgeway.llm.bloom import BloomFilter
from ridgeway.operators.combine import join_per_group, join_per_group_salted
from ridgeway.operators.components import connected_components
from ridgeway.runtime.scratch import write_snapshot

SHINGLE_WORDS, MAX_DISTANCE = 3, 2
# Buckets with at most this many distinct fingerprints are self-joined.
MAX_BUCKET_SIZE = 64

_BITS, _SEED, _SHINGLES_AT_ONCE = 64, 42, 65_535


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the SimHash `fingerprint`: the bits set in more than half of the text's XXH64 shingle hashes.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text with too few words forms a single shingle.
    """
    return apply_text_kernel(
        docs,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "fingerprint bigint",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint`, `component_id` (the minimum id in its component) and `group_size`.

    Other columns are ignored.
    """
    fingerprints = _materialize_fingerprints(docs, shingle_words)
    grouped = join_per_group_salted(
        fingerprints,
        _cluster_fingerprints(fingerprints, max_distance),
        ["fingerprint"],
        spread_by="doc_id",
    )
    return grouped.selectExpr(
        "doc_id",
        "fingerprint",
        "nvl(component_id, doc_id) AS component_id",
        "nvl(group_size, 1) AS group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum id in each group, with all its columns. Texts in no group are not shuffled."""
    fingerprints = _materialize_fingerprints(docs, shingle_words)
    groups = _cluster_fingerprints(fingerprints, max_distance).select(
        "fingerprint", "root"
    )
    candidates, singletons = BloomFilter.of(
        fingerprints.join(groups, "fingerprint"), F.col("doc_id")
    ).split(docs, F.col("doc_id"))
    ranked = candidates.selectExpr(
        "struct(*) AS row", "text", "(doc_id IS NULL, doc_id, xxhash64(text)) AS rank"
    )
    min_rank_aggs = named_exprs(row="min_by(row, rank)", rank="min(rank)")
    distinct = (
        with_fingerprints(ranked, shingle_words)
        .groupBy("fingerprint")
        .agg(*min_rank_aggs)
    )
    grouped = distinct.join(groups, "fingerprint", "left").groupBy(
        F.coalesce("root", "fingerprint")
    )
    return grouped.agg(*min_rank_aggs).select("row.*").union(singletons)


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges `(src, dst)` connecting near-duplicates among distinct `fingerprint` values. Scans the input twice.

    Every edge is within `max_distance`, and every pair within that distance is connected by a path.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError(
            "above 4 bits, segments of a 64-bit fingerprint are too short to search by"
        )
    signatures = (
        f"xxhash64({n}, fingerprint & {_to_long_literal(mask)})"
        for n, mask in enumerate(_build_wildcard_masks(max_distance))
    )
    index = fingerprints.selectExpr(
        "fingerprint", f"explode({array(signatures)}) AS bucket"
    )
    shared_buckets = write_snapshot(
        index.groupBy("bucket").agg(*named_exprs(size="count(*)")).where("size > 1")
    ).rows
    filtered_index, _ = BloomFilter.of(shared_buckets, F.col("bucket")).split(
        index, F.col("bucket")
    )
    members = write_snapshot(filtered_index.join(shared_buckets, "bucket")).rows
    small_buckets = members.where(f"size <= {max_bucket_size}")
    candidates = small_buckets.selectExpr("bucket", "fingerprint AS src").join(
        small_buckets.selectExpr("bucket", "fingerprint AS dst"), "bucket"
    )
    verified = candidates.where(
        f"src < dst AND bit_count(src ^ dst) <= {max_distance}"
    ).select("src", "dst")
    large_bucket_fingerprints = (
        members.where(f"size > {max_bucket_size}").select("fingerprint").distinct()
    )
    return verified.union(_link_at_midpoints(large_bucket_fingerprints, max_distance))


def _build_wildcard_masks(max_distance: int) -> list[int]:
    """Return one mask per bit position, selecting that bit's segment with the bit itself cleared as a wildcard."""
    n_segments = max_distance // 2 + 1
    bounds = [_BITS * n // n_segments for n in range(n_segments + 1)]
    return [
        (1 << high) - (1 << low) - (1 << wildcard)
        for low, high in pairwise(bounds)
        for wildcard in range(low, high)
    ]


def _link_at_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges using a fixed number of rows per fingerprint, regardless of how many neighbours it has.

    Two fingerprints within `max_distance` have a midpoint in Hamming space, and any other fingerprint equally close
    to it is also their neighbour. Each therefore only needs an edge to the minimum fingerprint at each point it probes.
    """
    radii = range((max_distance + 1) // 2 + 1)
    flip_masks = (
        sum(1 << bit for bit in bits)
        for radius in radii
        for bits in combinations(range(_BITS), radius)
    )
    probes = fingerprints.selectExpr(
        "fingerprint AS src",
        f"explode({array(map(_to_long_literal, flip_masks))}) AS flip",
    ).selectExpr(
        "src",
        "src ^ flip AS point",
        f"bit_count(flip) <= {max_distance // 2} AS is_central",
    )
    representatives = (
        probes.where("is_central").groupBy("point").agg(*named_exprs(dst="min(src)"))
    )
    return (
        join_per_group(probes, representatives, ["point"])
        .where("src != dst")
        .select("src", "dst")
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return the group's `root` fingerprint, minimum id and size for each fingerprint in a multi-row group."""
    distinct = write_snapshot(
        fingerprints.groupBy("fingerprint").agg(
            *named_exprs(least_id="min(doc_id)", rows="count(*)")
        )
    ).rows
    components = connected_components(
        link_fingerprints(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_root = distinct.join(components, "fingerprint", "left").selectExpr(
        "*", "nvl(component, fingerprint) AS root"
    )
    group_stats = with_root.groupBy("root").agg(
        *named_exprs(component_id="min(least_id)", group_size="sum(rows)")
    )
    return write_snapshot(
        join_per_group(
            with_root.select("fingerprint", "root"), group_stats, ["root"]
        ).where("group_size > 1")
    ).rows


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return write_snapshot(
        with_fingerprints(docs.select("doc_id", "text"), shingle_words).drop("text")
    ).rows


def _to_long_literal(bits: int) -> str:
    return f"{int.from_bytes(bits.to_bytes(8), signed=True)}L"


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> dict[str, np.ndarray]:
    fingerprint_bits = [
        _majority_bits(text, shingle_words)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return {"fingerprint": np.packbits(fingerprint_bits).view(np.int64)}


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the bitwise majority of the shingle hashes. Takes `bytes` so that `lower` and `split` are ASCII-only."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(islice(words, n, None) for n in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    while (chunk := np.fromiter(islice(hashes, _SHINGLES_AT_ONCE), np.uint64)).size:
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += chunk.size
    return 2 * bit_counts > n_shingles
