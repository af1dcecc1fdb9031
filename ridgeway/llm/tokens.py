"""Tokenisation with a published byte-level BPE vocabulary."""

import base64
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ridgeway.llm.batches import sanitized_text

# GPT-2-style pre-tokenisation pattern, which splits the text before BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The pattern backtracks and fails on a run of a million similar characters, so long texts are encoded in chunks.
_CHUNK_CHARACTERS = 50_000


class Tokenizer:
    """BPE tokenizer loaded from the rank file at `path`. The vocabulary is broadcast, so only the driver needs the file.

    Null and empty texts have no tokens. All other texts are encoded in full and terminated with `end_of_text`.
    """

    def __init__(self, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN):
        entries = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.end_of_text = max(ranks.values()) + 1
        encoding = tiktoken.Encoding(
            Path(path).stem, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._encoding = spark.sparkContext.broadcast(encoding)

    def count(self) -> Column:
        """Return a column with the token count of `text`."""
        encoding = self._encoding
        end_of_text = self.end_of_text

        @F.arrow_udf("bigint")
        def token_counts(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    len(_encode(encoding.value, text.as_py(), end_of_text))
                    for text in texts
                ],
                pa.int64(),
            )

        return token_counts(sanitized_text())

    def ids(self) -> Column:
        """Return a column with the token ids of `text`."""
        encoding = self._encoding
        end_of_text = self.end_of_text

        @F.arrow_udf("array<int>")
        def token_ids(texts: pa.Array) -> pa.Array:
            encoded = (
                _encode(encoding.value, text.as_py(), end_of_text) for text in texts
            )
            return pa.concat_arrays(
                [pa.array([tokens], pa.list_(pa.int32())) for tokens in encoded]
            )

        return token_ids(sanitized_text())


def _encode(encoding: tiktoken.Encoding, text: str, end_of_text: int) -> list[int]:
    """Encode `text` in chunks, splitting before a space where possible to match the pre-tokenisation boundaries."""
    tokens, start = [], 0
    while start < len(text):
        end = start + _CHUNK_CHARACTERS
        if end < len(text) and (last_space := text.rfind(" ", start + 1, end)) > 0:
            end = last_space
        tokens += encoding.encode_ordinary(text[start:end])
        start = end
    return [*tokens, end_of_text] if tokens else []
