"""Apply NumPy kernels to a text column in batches of a few megabytes."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ridgeway.functions.arrow import sizes_to_offsets, to_numpy

# Approximate bytes of text per kernel call, independent of the Arrow batch size. Longer texts are not split.
SLICE_BYTES = 2 << 20

# Maps an array of non-null texts to named columns with one value per text.
Kernel = Callable[[pa.Array], Mapping[str, pa.Array | np.ndarray]]


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for the byte values in `members`."""
    return np.isin(np.arange(256), list(members))


NOT_SPACE = ~byte_lookup_table(b" \t\n\v\f\r")


def sanitized_text() -> Column:
    """Return `text` as kernel input: nulls become empty strings and invalid UTF-8 becomes replacement characters."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Iterate over slices of consecutive texts whose start offsets fall in the same `SLICE_BYTES` block."""
    block_ids = (
        sizes_to_offsets(to_numpy(pc.binary_length(texts), null=0))[:-1] // SLICE_BYTES
    )
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def apply_text_kernel(docs_df: DataFrame, kernel: Kernel, columns: str) -> DataFrame:
    """Add the `columns` that `kernel` computes from each text, replacing any with the same name. Does not shuffle."""
    schema = StructType.fromDDL(columns)
    fields = list(to_arrow_type(schema))

    @F.arrow_udf(schema)
    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in iter_text_slices(texts):
                values = kernel(texts[text_slice])
                yield pa.StructArray.from_arrays(
                    [pa.array(values[f.name]).cast(f.type) for f in fields],
                    fields=fields,
                )

    # Wrap the UDF in a generator so it runs only once, even if its columns are both filtered on and selected.
    return docs_df.select(
        F.struct("*").alias("given"),
        F.inline_outer(F.array(run_kernel(sanitized_text()))),
    ).select(
        *(
            F.col("given")[name].alias(name)
            for name in docs_df.drop(*schema.names).columns
        ),
        *schema.names
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens for a batch of texts.

    Each token is `vocabulary[code]` and spans bytes `start` to `end` of the text buffer.
    Text `i` contains the tokens from `bounds[i]` to `bounds[i + 1]`.
    """

    vocabulary: pa.Array
    code: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text containing each token."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token integer `values` for each text."""
        return np.diff(sizes_to_offsets(values)[self.bounds])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token. Unlike dictionary codes, hashes are stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.code]


class TextBytes:
    """Texts stored in a contiguous UTF-8 buffer, `data`, where text `i` spans `bounds[i]` to `bounds[i + 1]`."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_string())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.bounds = offsets - offsets[0]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def characters_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in `data` to code point offsets."""
        return byte_offsets - np.searchsorted(self._continuations, byte_offsets)

    def words(self, mask: np.ndarray) -> TokenizedTexts:
        """Tokenize each text into maximal runs of bytes selected by `mask`."""
        continues_token = np.concatenate([[False], mask[:-1] & mask[1:], [False]])[
            : len(mask) + 1
        ]
        continues_token[self.bounds] = False
        start = np.flatnonzero(mask & ~continues_token[:-1])
        end = np.flatnonzero(mask & ~continues_token[1:]) + 1
        buffers = pa.py_buffer(sizes_to_offsets(end - start)), pa.py_buffer(
            self.data[mask]
        )
        encoded = pa.LargeStringArray.from_buffers(
            len(start), *buffers
        ).dictionary_encode()
        token_ids = to_numpy(encoded.indices).astype(np.int64)
        return TokenizedTexts(
            encoded.dictionary,
            token_ids,
            start,
            end,
            np.searchsorted(start, self.bounds),
        )

    @cached_property
    def _continuations(self) -> np.ndarray:
        return np.flatnonzero(self.data & 0xC0 == 0x80)
