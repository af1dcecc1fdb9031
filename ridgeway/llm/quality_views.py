"""Feature extraction for the two disjoint views used by the quality classifiers.

- Content: hashed word frequencies, first- and last-byte frequencies, and repetition rates.
- Metadata: the page's categorical fields, plus size and layout metrics that do not depend on its vocabulary.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeway.functions.arrow import ArrowColumn, distinct, to_list_array, to_matrix
from ridgeway.functions.sql import quoted
from ridgeway.llm.batches import (
    NOT_SPACE,
    TextBytes,
    TokenizedTexts,
    apply_text_kernel,
    byte_lookup_table,
)

_WORD_CELLS = 128
_EDGE_CELLS = 128
_FIELD_CELLS = 128
_CONTENT_WIDTH = _WORD_CELLS + 2 * _EDGE_CELLS + 2
# Each layout metric is scaled to [0, 1] and discretised into `_LAYOUT_STEPS` bins.
_LAYOUT_MEASURES, _LAYOUT_STEPS = 6, 16
_METADATA_WIDTH = _LAYOUT_MEASURES * _LAYOUT_STEPS + _FIELD_CELLS

_IS_MARKUP_BYTE = byte_lookup_table(b"!#$%&*+/<=>@[\\]^_`{|}~")


def extract_document_features(
    docs: DataFrame, fields: Sequence[str] = ("source", "lang")
) -> DataFrame:
    """Return `doc_id` and the compactly encoded `content` and `metadata` features for each row.

    `fields` lists categorical columns such as source, host or declared language. Null is its own category.
    """
    field_offset = _LAYOUT_MEASURES * _LAYOUT_STEPS
    field_indices = (
        field_offset
        + F.pmod(F.hash(F.lit(name), F.col(quoted(name))), F.lit(_FIELD_CELLS))
        for name in fields
    )
    with_fields = docs.select(
        "doc_id", "text", F.array(*field_indices).cast("array<int>").alias("declared")
    )
    features = apply_text_kernel(
        with_fields, _extract_text_features, "content binary, layout array<int>"
    )
    return features.select(
        "doc_id", "content", F.concat("layout", "declared").alias("metadata")
    )


def content_features(content: ArrowColumn) -> np.ndarray:
    packed = b"".join(content.to_numpy(zero_copy_only=False))
    return np.frombuffer(packed, np.uint8).reshape(-1, _CONTENT_WIDTH) / 255


def metadata_features(metadata: ArrowColumn) -> np.ndarray:
    """Build the dense metadata matrix. Layout bins are thermometer-encoded so that nearby values get similar scores."""
    features = np.zeros((len(metadata), _METADATA_WIDTH))
    if len(metadata):
        np.put_along_axis(features, to_matrix(metadata), 1, axis=1)
    layout = features[:, :-_FIELD_CELLS]
    bins = layout.reshape(len(features), _LAYOUT_MEASURES, _LAYOUT_STEPS)
    layout[:] = np.cumsum(bins[:, :, ::-1], axis=2).reshape(layout.shape)
    return features


def _extract_text_features(texts: pa.Array) -> dict[str, pa.Array]:
    batch = TextBytes(texts)
    words = batch.words(NOT_SPACE[batch.data])
    content = np.rint(255 * np.sqrt(_compute_content_frequencies(batch, words))).astype(
        np.uint8
    )
    bins = (
        (_compute_layout_metrics(batch, words) * _LAYOUT_STEPS)
        .astype(np.int32)
        .clip(0, _LAYOUT_STEPS - 1)
    )
    layout_indices = bins + _LAYOUT_STEPS * np.arange(_LAYOUT_MEASURES)
    return {
        "content": pa.array([row.tobytes() for row in content], pa.binary()),
        "layout": to_list_array(
            layout_indices.ravel(), np.full(len(texts), _LAYOUT_MEASURES)
        ),
    }


def _compute_content_frequencies(batch: TextBytes, words: TokenizedTexts) -> np.ndarray:
    """Return relative word frequencies by hash bucket, first byte and last byte, plus word and bigram repeat rates."""
    n_texts = len(words.counts)
    hashes = (words.hashes() >> 32).astype(np.int64)

    def histogram(values: np.ndarray, n_bins: int) -> np.ndarray:
        return np.bincount(
            words.owner * n_bins + values, minlength=n_texts * n_bins
        ).reshape(n_texts, n_bins)

    def count_repeats(values: np.ndarray) -> np.ndarray:
        return words.counts - np.bincount(
            distinct(words.owner << 40 | values) >> 40, minlength=n_texts
        )

    prev_hashes = np.where(np.diff(words.owner, prepend=-1) == 0, np.roll(hashes, 1), 0)
    edge_bytes = (
        np.minimum(batch.data[offsets], _EDGE_CELLS - 1)
        for offsets in (words.start, words.end - 1)
    )
    counts = [
        histogram(hashes & _WORD_CELLS - 1, _WORD_CELLS),
        *(histogram(edge, _EDGE_CELLS) for edge in edge_bytes),
    ]
    counts += [count_repeats(hashes), count_repeats(31 * prev_hashes + hashes)]
    return np.column_stack(counts) / np.maximum(words.counts, 1)[:, None]


def _compute_layout_metrics(batch: TextBytes, words: TokenizedTexts) -> np.ndarray:
    """Return the scaled size, line count, bytes per line, bytes per word, markup ratio and compression ratio."""
    size = batch.sizes + 1
    n_lines = batch.count(batch.data == ord("\n")) + 1
    codec = pa.Codec("lz4_raw")
    compressed_size = [
        codec.compress(text).size for text in np.split(batch.data, batch.bounds[1:-1])
    ]
    n_markup = batch.count(_IS_MARKUP_BYTE[batch.data])
    log_metrics = [
        np.log2(size) / 20,
        np.log2(n_lines) / 12,
        np.log2(size / n_lines) / 16,
        np.log2(size / (words.counts + 1)) / 5,
    ]
    return np.column_stack(
        [*log_metrics, np.sqrt(n_markup / size), compressed_size / size]
    )
