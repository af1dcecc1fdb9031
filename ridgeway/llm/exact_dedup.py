"""Exact deduplication with a two-pass Bloom filter, in pure Spark SQL.

The first pass counts hits on the buckets each text hashes to, and the second probes the buckets hit at least twice.
Only rows whose buckets all match are shuffled and compared by SHA-256; the rest skip the shuffle.

Texts are duplicates if they are identical after lowercasing A-Z, with null treated as empty. The row with the
largest `doc_id` is kept, and null ids rank lowest. Texts are compared in full. Empty input produces empty output.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeway.functions.sql import named_exprs
from ridgeway.llm.bloom import MAX_FILTER_BYTES, split_duplicate_candidates
from ridgeway.operators.combine import join_per_group_salted, union_by_name
from ridgeway.runtime.scratch import write_snapshot


def flag_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return `doc_id`, `keep_id` (the id retained for that text), `group_size`, `kept` and `text_sha256` per row.

    Every occurrence of a duplicate row is returned and counted, with the same result. Other columns are ignored.
    """
    digests = write_snapshot(
        docs.select("doc_id", F.unhex(_text_digest()).alias("digest"))
    ).rows
    candidates, unique_rows = split_duplicate_candidates(
        digests, F.col("digest"), max_filter_bytes
    )
    group_stats = candidates.groupBy("digest").agg(
        *named_exprs(keep_id="max(doc_id)", group_size="count(*)")
    )
    joined = join_per_group_salted(
        candidates, group_stats, ["digest"], spread_by="doc_id"
    )
    return union_by_name(
        [joined, unique_rows.selectExpr("*", "doc_id AS keep_id", "1L AS group_size")]
    ).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return exactly one row per distinct text, even among fully identical rows, with all columns unchanged.

    Map-side aggregation leaves one row per text in each task before the shuffle, regardless of group size.
    """
    candidates, unique_rows = split_duplicate_candidates(
        docs, _normalised_text(), max_filter_bytes
    )
    ranked = candidates.select(
        F.struct("*").alias("row"),
        _text_digest().alias("digest"),
        F.struct("doc_id", F.xxhash64("text")).alias("rank"),
    )
    return (
        ranked.groupBy("digest")
        .agg(*named_exprs(row="max_by(row, rank)"))
        .select("row.*")
        .union(unique_rows)
    )


def _normalised_text() -> Column:
    """Lowercase A-Z only. For ASCII text, `lower` is equivalent to `translate` and several times faster."""
    text = F.coalesce("text", F.lit(""))
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii & F.is_valid_utf8(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def _text_digest() -> Column:
    return F.sha2(_normalised_text(), 256)
