"""Pack documents into training sequences using best-fit bin packing with conflict constraints.

No sequence contains two pieces from the same source or duplicate cluster. Pieces are hash-partitioned into shards
of bounded size, which distributes a dominant source or cluster evenly. Within a shard, open sequences (bins) are
indexed by remaining capacity and track their sources and clusters in bitmaps. Each piece is assigned to the
tightest-fitting bin whose bitmaps do not conflict with it.
"""

import math
from collections import defaultdict
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeway.functions.arrow import to_numpy
from ridgeway.functions.sql import named_exprs
from ridgeway.llm.tokens import Tokenizer
from ridgeway.runtime.parallel import repartition_by_keys
from ridgeway.runtime.scratch import write_snapshot

SEQUENCE_LENGTH = 2048
# Only the last few sequences in a shard are left partially filled, so larger shards would barely improve utilisation.
PIECES_PER_SHARD = 4096

_PIECE_KEY_COLUMNS = ("doc_id", "copy", "piece", "source", "cluster")


def pack(
    items: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign all tokens of `items(doc_id, n_tokens, source, cluster)` to sequences, returning one row per piece.

    Each row has `doc_id`, `copy`, `piece`, `source`, `cluster`, the piece's token range (`first_token`, `n_tokens`)
    and its placement (`sequence_id`, `position`). Only documents longer than `capacity` are split into pieces.

    A null source or cluster never conflicts, and null ids are packed normally. Duplicate rows are all packed, with a
    zero-based `copy` index. A document with a zero or null token count gets one row with a null sequence. Ties are
    broken by id, so results are deterministic. Other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    doc_lengths = items.selectExpr(
        "doc_id", "source", "cluster", "greatest(bigint(n_tokens), 0) AS length"
    )
    n_pieces = f"greatest((length + {capacity - 1}) div {capacity}, 1)"
    doc_counts = write_snapshot(
        doc_lengths.groupBy(*doc_lengths.columns).count(),
        pieces=f"nvl(sum(count * {n_pieces}), 1)",
    )
    n_shards = math.ceil(doc_counts.measured["pieces"] / shard_pieces)
    pieces = (
        doc_counts.rows.selectExpr("*", "explode(sequence(0L, count - 1)) AS copy")
        .selectExpr("*", f"explode(sequence(0L, {n_pieces} - 1)) AS piece")
        .selectExpr(
            *_PIECE_KEY_COLUMNS,
            f"piece * {capacity} AS first_token",
            f"least(length - first_token, {capacity}) AS n_tokens",
            f"pmod(xxhash64({', '.join(_PIECE_KEY_COLUMNS)}, length), {n_shards}) AS shard",
        )
    )
    schema = pieces.selectExpr(
        "* EXCEPT (shard)", "shard AS sequence_id", "0L AS position"
    ).schema.toNullable()
    return (
        repartition_by_keys(pieces, "shard")
        .groupBy("shard")
        .applyInArrow(lambda shard: _pack_shard(shard, capacity), schema)
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = SEQUENCE_LENGTH,
    cluster: str = "",
) -> DataFrame:
    """Count tokens and `pack` the documents. If no `cluster` column is given, cluster by the lower-cased text."""
    cluster_key = F.col(cluster) if cluster else F.xxhash64(F.lower("text"))
    items = docs.select(
        "doc_id",
        "source",
        tokenizer.count().alias("n_tokens"),
        cluster_key.alias("cluster"),
    )
    return pack(items, capacity)


def assemble_sequences(
    placements: DataFrame, docs: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Return one row per `sequence_id` with its `tokens`, plus its pieces' `doc_ids` and `starts` for attention masks.

    Pieces are joined to texts on `doc_id`, so each id must map to a single text.
    """
    texts = docs.selectExpr("struct(doc_id) AS key", "text").dropDuplicates(["key"])
    pieces = placements.where("n_tokens > 0").selectExpr("*", "struct(doc_id) AS key")
    piece_tokens = pieces.join(
        texts.select("key", tokenizer.ids().alias("tokens")), "key"
    ).selectExpr(
        "sequence_id",
        "struct(position, doc_id, slice(tokens, first_token + 1, n_tokens) AS tokens) AS part",
    )
    sequences = piece_tokens.groupBy("sequence_id").agg(
        *named_exprs(parts="sort_array(collect_list(part))")
    )
    return sequences.selectExpr(
        "sequence_id",
        "flatten(parts.tokens) AS tokens",
        "parts.doc_id AS doc_ids",
        "parts.position AS starts",
    )


class OpenBins:
    """Open bins indexed by remaining capacity. A bin's `tags` combine its source and cluster bitmaps in one integer.

    Each remaining capacity is a leaf of a segment tree whose nodes store the bitwise AND of the tags below them. A
    search can therefore skip, in one step, any range that has no bins or has a frequent conflicting source in every bin.
    """

    # Sentinel for a node with no bins: all bits are set, and it is the only negative value.
    _NO_BINS = -1

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._shared = [self._NO_BINS] * (2 * self._first_leaf)
        self._tags_by_room: dict[int, dict[int, int]] = defaultdict(dict)

    def put(self, bin_id: int, remaining: int, tags: int) -> None:
        if remaining:
            self._tags_by_room[remaining][bin_id] = tags
            self._record(remaining, self._shared[self._first_leaf + remaining] & tags)

    def take_tightest(self, size: int, tags: int) -> tuple[int, int, int] | None:
        """Pop the best-fit bin for `size` that has none of `tags`. Return its id, remaining capacity and tags, or None."""
        node = self._first_leaf + size
        while node:
            shared_tags = self._shared[node]
            if shared_tags != self._NO_BINS and not shared_tags & tags:
                if node < self._first_leaf:
                    node *= 2
                    continue
                if best_fit := self._take_from(node - self._first_leaf, tags):
                    return best_fit
            while node % 2:
                node //= 2
            node += node > 0
        return None

    def _take_from(self, remaining: int, tags: int) -> tuple[int, int, int] | None:
        bins = self._tags_by_room[remaining]
        bin_id = next(
            (bin_id for bin_id, bin_tags in bins.items() if not bin_tags & tags), None
        )
        if bin_id is None:
            return None
        bin_tags = bins.pop(bin_id)
        self._record(remaining, reduce(and_, bins.values(), self._NO_BINS))
        return bin_id, remaining, bin_tags

    def _record(self, remaining: int, shared_tags: int) -> None:
        node = self._first_leaf + remaining
        while node and self._shared[node] != shared_tags:
            self._shared[node] = shared_tags
            node, shared_tags = node // 2, shared_tags & self._shared[node ^ 1]


def pack_best_fit(
    sizes: list[int], tags: list[int], capacity: int
) -> list[tuple[int, int]]:
    """Pack pieces in the given order and return the bin id and offset of each."""
    bins = OpenBins(capacity)
    n_bins = 0
    placements = []
    for size, piece_tags in zip(sizes, tags):
        bin_id, remaining, bin_tags = bins.take_tightest(size, piece_tags) or (
            n_bins,
            capacity,
            0,
        )
        bins.put(bin_id, remaining - size, bin_tags | piece_tags)
        n_bins = max(n_bins, bin_id + 1)
        placements.append((bin_id, capacity - remaining))
    return placements


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    """Pack a shard by best-fit decreasing, starting with sources or clusters that need most of the bins anyway."""
    shard = shard.sort_by(
        [
            ("n_tokens", "descending"),
            *((name, "ascending") for name in _PIECE_KEY_COLUMNS),
        ]
    )
    sizes = to_numpy(shard["n_tokens"])
    (source, source_counts), (cluster, cluster_counts) = _assign_conflict_bits(
        shard["source"]
    ), _assign_conflict_bits(shard["cluster"])
    is_dominant = np.maximum(source_counts, cluster_counts) > sizes.sum() / capacity / 2
    order = np.argsort(~is_dominant[sizes > 0], kind="stable")
    n_source_bits = int(source.max()) + 1
    tags = [
        _bit_mask(s) | _bit_mask(c) << n_source_bits
        for s, c in zip(source[order].tolist(), cluster[order].tolist())
    ]
    placements = np.zeros((len(sizes), 2), np.int64)
    placements[order] = np.reshape(
        pack_best_fit(sizes[order].tolist(), tags, capacity), (-1, 2)
    )
    sequence_id = pa.array(
        to_numpy(shard["shard"]) << 32 | placements[:, 0], mask=sizes == 0
    )
    packed = shard.drop_columns("shard").append_column("sequence_id", sequence_id)
    return packed.append_column("position", pa.array(placements[:, 1], mask=sizes == 0))


def _assign_conflict_bits(values: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit index (-1 if null or unique) and frequency (0 if null) of each piece's value."""
    codes = to_numpy(values.combine_chunks().dictionary_encode().indices, null=-1) + 1
    counts = np.bincount(codes)
    counts[0] = 0
    return np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[codes], counts[codes]


def _bit_mask(bit_index: int) -> int:
    return 1 << bit_index if bit_index >= 0 else 0
