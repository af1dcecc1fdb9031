"""Detect license names and notices using diagonal voting.

The word k-grams of each text are joined to the template k-grams on their rolling hash. Each hit votes for a diagonal:
its position in the text minus its position in the template. Insertions and deletions shift the diagonal, so nearby
diagonals are merged into bands. Each band with enough votes is verified by aligning its span with the template.

An edit affects at most k k-grams and shifts the diagonal by at most one, so the vote threshold has no false negatives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ridgeway.functions.arrow import positions, to_list_array
from ridgeway.functions.sql import named_exprs
from ridgeway.llm.batches import (
    TextBytes,
    TokenizedTexts,
    byte_lookup_table,
    sanitized_text,
    iter_text_slices,
)
from ridgeway.llm.bloom import BloomFilter
from ridgeway.llm.license_templates import TEMPLATES, LicenseTemplate
from ridgeway.runtime.scratch import write_snapshot

NGRAM_SIZE = 3
# The template index is broadcast, so the total word count is capped.
MAX_TEMPLATE_WORDS = 1_000_000

_IS_WORD_BYTE = byte_lookup_table(
    (ascii_lowercase + digits).encode() + bytes(range(128, 256))
)
_ROLLING_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_MATCHES_SCHEMA = """array<struct<template: int, label: string, first_word: bigint, n_words: bigint,
    start: bigint, end: bigint, similarity: double>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    k: int = NGRAM_SIZE,
) -> DataFrame:
    """Return `doc_id`, `n_words` and all license `matches`, ordered by position, for each row.

    Each match has a `template` index and `label`, a zero-based `first_word`, `n_words`, `start` and `end` offsets in
    code points, and a `similarity` of 1 - edits / template word count. Exact templates are reported at every
    occurrence. Among overlapping fuzzy matches, only the one with the fewest edits is reported.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased. Null or empty texts
    have no words or matches, and long texts are not truncated. Duplicate rows and null ids are preserved. Other
    columns are ignored, and empty input produces empty output. Only texts with a candidate band are shuffled.
    """
    library = _Library.of(templates, k)
    join_key = F.struct("doc_id", F.xxhash64("text").alias("hash"))
    texts = docs.select(join_key.alias("key"), sanitized_text().alias("text"))
    key_ddl = f"key {texts.schema['key'].dataType.simpleString()}"

    hashed = texts.mapInArrow(
        partial(_hash_ngrams, sizes=library.gram_sizes),
        f"{key_ddl}, n_words long, grams array<long>",
    )
    ngrams = hashed.selectExpr("key", "n_words", "posexplode(grams) AS (slot, gram)")
    # Slot 0 is a per-text sentinel, so the same pass also retains texts with no hits.
    joined = ngrams.join(F.broadcast(library.index(docs)), "gram", "left").where(
        "slot = 0 OR template IS NOT NULL"
    )
    hits = write_snapshot(joined.drop("gram")).rows

    diagonal_hits = hits.where("slot > 0").selectExpr(
        "*", f"(slot - 1) div {len(library.gram_sizes)} - place AS diagonal"
    )
    candidates = write_snapshot(_bands(diagonal_hits)).rows
    candidate_texts, _ = BloomFilter.of(candidates, F.col("key")).split(
        texts, F.col("key")
    )
    verify = partial(
        _verify_candidates,
        library=library,
        kind=to_arrow_type(DataType.fromDDL(_MATCHES_SCHEMA)),
    )
    verified = (
        candidate_texts.dropDuplicates(["key"])
        .join(candidates, "key")
        .mapInArrow(verify, f"{key_ddl}, matches {_MATCHES_SCHEMA}")
    )
    results = hits.where("slot = 0").join(verified, "key", "left")
    return results.selectExpr(
        "key.doc_id", "n_words", "coalesce(matches, array()) AS matches"
    )


def _bands(hits: DataFrame) -> DataFrame:
    """Merge nearby diagonals into bands and return each text's word `spans` around the bands with enough votes."""
    group_cols = ["key", "template", "length", "max_edits", "min_votes"]
    diagonals = hits.groupBy(*group_cols, "diagonal").agg(
        *named_exprs(votes="count(*)")
    )
    window_spec = "OVER (PARTITION BY key, template ORDER BY diagonal)"
    banded = diagonals.selectExpr(
        "*", f"diagonal - lag(diagonal) {window_spec} > max_edits AS opens"
    ).selectExpr("*", f"count_if(opens) {window_spec} AS band")
    bands = banded.groupBy(*group_cols, "band").agg(
        *named_exprs(votes="sum(votes)", low="min(diagonal)", high="max(diagonal)")
    )
    span_expr = "struct(template, greatest(low - max_edits, 0) AS start, high + length + max_edits AS end)"
    return (
        bands.where("votes >= min_votes")
        .groupBy("key")
        .agg(*named_exprs(spans=f"collect_list({span_expr})"))
    )


@dataclass(frozen=True)
class _Library:
    """Tokenized templates. Those too short to guarantee an intact k-gram after edits use shorter n-grams."""

    labels: list[str]
    words: TokenizedTexts
    max_edits: np.ndarray
    gram_words: np.ndarray

    @classmethod
    def of(cls, templates: Sequence[LicenseTemplate], k: int) -> "_Library":
        _, words = _tokenize(
            pa.array([template.text for template in templates], pa.string())
        )
        tolerance = np.array([template.tolerance for template in templates])
        if not 0 < len(words.code) <= MAX_TEMPLATE_WORDS or not words.counts.all():
            raise ValueError(
                f"each template needs a word, and all together may have {MAX_TEMPLATE_WORDS}"
            )
        if k < 1 or tolerance.min() < 0 or tolerance.max() >= 1:
            raise ValueError(
                "k must be positive, and a tolerance at least 0 and below 1"
            )
        max_edits = (words.counts * tolerance).astype(np.int64)
        return cls(
            [t.label for t in templates],
            words,
            max_edits,
            np.minimum(words.counts // (max_edits + 1), k),
        )

    @property
    def gram_sizes(self) -> list[int]:
        return sorted(set(self.gram_words.tolist()))

    def words_of(self, template_id: int) -> slice:
        return slice(*self.words.bounds[template_id : template_id + 2])

    def index(self, docs: DataFrame) -> DataFrame:
        """Build a lookup table of template n-grams with their positions and each template's match thresholds."""
        rows, hashes = [], self.words.hashes()
        for template_id, (k, edits) in enumerate(
            zip(self.gram_words.tolist(), self.max_edits.tolist())
        ):
            word_hashes = hashes[self.words_of(template_id)]
            ngrams = _rolling_hashes(word_hashes, k)[
                : len(word_hashes) - k + 1
            ].tolist()
            rows += [
                (
                    ngram,
                    template_id,
                    pos,
                    len(word_hashes),
                    edits,
                    len(ngrams) - k * edits,
                )
                for pos, ngram in enumerate(ngrams)
            ]
        columns = ("gram", "template", "place", "length", "max_edits", "min_votes")
        return docs.sparkSession.createDataFrame(
            pa.table(dict(zip(columns, np.array(rows).T)))
        )


def _tokenize(texts: pa.Array) -> tuple[TextBytes, TokenizedTexts]:
    text_bytes = TextBytes(pc.ascii_lower(texts))
    return text_bytes, text_bytes.words(_IS_WORD_BYTE[text_bytes.data])


def _rolling_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Return the polynomial hash of the k-gram starting at each word. The last `k - 1` values are invalid."""
    ngram_hashes = hashes
    for offset in range(1, k):
        ngram_hashes = ngram_hashes * _ROLLING_HASH_BASE + np.roll(hashes, -offset)
    return ngram_hashes.view(np.int64)


def _hash_ngrams(
    batches: Iterator[pa.RecordBatch], sizes: list[int]
) -> Iterator[pa.RecordBatch]:
    """For each text, emit a zero sentinel, then one hash per word and n-gram size (zero if it overruns the text)."""
    for batch in batches:
        for chunk in iter_text_slices(batch["text"]):
            _, words = _tokenize(batch["text"][chunk])
            hashes, words_left = words.hashes(), words.bounds[1:][
                words.owner
            ] - np.arange(len(words.code))
            ngrams = np.column_stack(
                [_rolling_hashes(hashes, k) * (words_left >= k) for k in sizes]
            ).ravel()
            slots = to_list_array(
                np.insert(ngrams, words.bounds[:-1] * len(sizes), 0),
                words.counts * len(sizes) + 1,
            )
            yield pa.record_batch(
                {"key": batch["key"][chunk], "n_words": words.counts, "grams": slots}
            )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], library: _Library, kind: pa.DataType
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_slices(batch["text"]):
            matches = _find_matches(
                batch["text"][chunk], batch["spans"][chunk].to_pylist(), library
            )
            yield pa.record_batch(
                {"key": batch["key"][chunk], "matches": pa.array(list(matches), kind)}
            )


def _find_matches(
    texts: pa.Array, spans: list[list[dict]], library: _Library
) -> Iterator[list[tuple]]:
    text_bytes, words = _tokenize(texts)
    token_ids = positions(words.vocabulary, library.words.vocabulary)[words.code]
    for text_idx, text_spans in enumerate(spans):
        word_slice = slice(*words.bounds[text_idx : text_idx + 2])
        matches = []
        for first_word, template_id, end, edits in sorted(
            _find_best_alignments(token_ids[word_slice], text_spans, library)
        ):
            byte_offsets = np.array(
                [
                    text_bytes.bounds[text_idx],
                    words.start[word_slice][first_word],
                    words.end[word_slice][end - 1],
                ]
            )
            text_start, *char_offsets = text_bytes.characters_before(
                byte_offsets
            ).tolist()
            similarity = 1 - edits / int(library.words.counts[template_id])
            location = (
                first_word,
                end - first_word,
                *(offset - text_start for offset in char_offsets),
            )
            matches.append(
                (template_id, library.labels[template_id], *location, similarity)
            )
        yield matches


def _find_best_alignments(
    token_ids: np.ndarray, spans: list[dict], library: _Library
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (first word, template id, end, edits) for each match in one text's candidate spans."""
    alignments = []
    for template_id, start, end in map(dict.values, spans):
        edits, match_starts = _align(
            token_ids[start:end], library.words.code[library.words_of(template_id)]
        )
        for stop in np.flatnonzero(edits <= library.max_edits[template_id]).tolist():
            alignments.append(
                (
                    int(edits[stop]),
                    template_id,
                    start + stop,
                    start + int(match_starts[stop]),
                )
            )
    is_matched = np.zeros(len(token_ids), bool)
    for edits, template_id, end, first_word in sorted(alignments):
        if library.max_edits[template_id]:
            if is_matched[first_word:end].any():
                continue
            is_matched[first_word:end] = True
        yield first_word, template_id, end, edits


def _align(span: np.ndarray, template: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the edit distance and start of the best alignment with `template` ending at each position in `span`.

    Each DP cell is encoded as `edits * edit_cost + start`, so taking the minimum also propagates the start position.
    """
    edit_cost = len(span) + 1
    row = np.arange(edit_cost)
    insertion_costs = row * edit_cost
    for word in template:
        substitution_costs = row[:-1] + edit_cost * (span != word)
        row = row + edit_cost
        row[1:] = np.minimum(row[1:], substitution_costs)
        row = np.minimum.accumulate(row - insertion_costs) + insertion_costs
    return np.divmod(row, edit_cost)
