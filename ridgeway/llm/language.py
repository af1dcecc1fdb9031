"""Language identification with a byte-level bidirectional GRU.

Each text is split into consecutive windows, the network classifies every byte (Kocmi and Bojar, 2017), and the
per-byte probabilities are averaged. The network is trained on a bounded sample and shipped in the task closure,
so texts are never shuffled.

Texts that are null or have no letters get `und` with score 0, as do all texts if the training set was empty.
Long texts are not truncated, and ties go to the first language in code point order. Rows are scored independently,
so duplicate rows, null ids and empty tables need no special handling. Output columns replace input columns of the
same name.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeway.functions.arrow import enumerate_runs, sizes_to_offsets, to_list_array
from ridgeway.llm import gru
from ridgeway.llm.batches import TextBytes, apply_text_kernel, sanitized_text
from ridgeway.llm.training import balanced_sample

UNDETERMINED = "und"
WINDOW_BYTES = 48

_LETTER_PATTERN = r"\p{L}"
_EXCERPT_CHARACTERS = 512
_TRAINING_WINDOWS = 96
_LEARNING_RATE = 0.03
# Inference batch size: large enough to amortize Python overhead, small enough to fit in the CPU cache.
_WINDOWS_PER_BATCH = 1000


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: gru.GRUWeights


def fit_language_model(
    docs: DataFrame,
    sample_size: int = 8000,
    units: int = 8,
    steps: int = 300,
    seed: int = 42,
) -> LanguageModel:
    """Train a classifier on one random excerpt from each of up to `sample_size` documents with a non-null `lang`.

    The defaults for `units` (per direction) and training `steps` suit a few languages; increase both for more.
    """
    n_offsets = f"greatest(length(text) - {_EXCERPT_CHARACTERS}, 0) + 1"
    excerpt_expr = f"substr(text, 1 + int(pmod(xxhash64(doc_id), {n_offsets})), {_EXCERPT_CHARACTERS}) AS text"
    excerpts = docs.where("text != ''").selectExpr("doc_id", "lang", excerpt_expr)
    sample = (
        balanced_sample(excerpts, "lang", sample_size, seed)
        .select("lang", sanitized_text())
        .collect()
    )
    languages, labels = np.unique(
        np.array([lang for lang, _ in sample], object), return_inverse=True
    )
    rng = np.random.default_rng(seed)
    network = gru.init_weights(len(languages), units, rng)
    if sample:
        batches = _sample_training_batches(
            TextBytes(pa.array([text for _, text in sample])), labels, rng
        )
        gru.train(network, batches, steps, _LEARNING_RATE)
    return LanguageModel(tuple(languages), network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its mean-pooled probability `score`, and a `probabilities` map covering all languages."""
    output_schema = "lang_pred string, score double, probabilities map<string, double>"
    return apply_text_kernel(
        docs, partial(_pool_predictions, model=model), output_schema
    )


def detect_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `spans`: contiguous byte ranges [`start`, `end`) with the same predicted `lang`."""
    output_schema = "spans array<struct<lang: string, start: bigint, end: bigint>>"
    return apply_text_kernel(docs, partial(_predict_spans, model=model), output_schema)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return the rows predicted as one of `languages` with a score of at least `min_score`, unchanged.

    `languages` defaults to all of the model's languages. An untrained model keeps every text that contains a letter.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(_LETTER_PATTERN))
    predictions = identify_language(
        docs.select(F.struct("*").alias("row"), "text"), model
    )
    is_target_language = F.col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return predictions.where(is_target_language & (F.col("score") >= min_score)).select(
        "row.*"
    )


def _extract_windows(
    texts: TextBytes, text_idx: np.ndarray, start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window at each `start`, padded by wrapping around its text, and a mask of the non-padding bytes."""
    position = start + np.arange(WINDOW_BYTES)[:, None]
    size = texts.sizes[text_idx]
    mask = position < size
    needs_padding = start + WINDOW_BYTES > size
    position[:, needs_padding] %= size[needs_padding]
    return texts.data[texts.bounds[text_idx] + position], mask


def _sample_training_batches(
    texts: TextBytes, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches that oversample rare languages, but not to full balance, which would overweight spurious labels."""
    sample_weights = np.bincount(labels)[labels] ** -0.75
    while True:
        text_idx = rng.choice(
            len(labels), _TRAINING_WINDOWS, p=sample_weights / sample_weights.sum()
        )
        start = rng.integers(np.maximum(texts.sizes[text_idx] - WINDOW_BYTES, 0) + 1)
        yield _extract_windows(texts, text_idx, start)[0], labels[text_idx]


def _predict_byte_probabilities(
    texts: TextBytes, sizes: np.ndarray, model: LanguageModel
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (text indices, probabilities, non-padding mask) for each batch of windows, in text order."""
    text_idx, window_idx = enumerate_runs(-(-sizes // WINDOW_BYTES))
    for offset in range(0, len(text_idx), _WINDOWS_PER_BATCH):
        chunk = slice(offset, offset + _WINDOWS_PER_BATCH)
        windows, mask = _extract_windows(
            texts, text_idx[chunk], window_idx[chunk] * WINDOW_BYTES
        )
        yield text_idx[chunk], gru.predict_probabilities(model.network, windows), mask


def _prepare_inference_bytes(
    texts: pa.Array, model: LanguageModel
) -> tuple[TextBytes, np.ndarray]:
    text_bytes = TextBytes(texts)
    has_letter = np.array(pc.match_substring_regex(texts, _LETTER_PATTERN))
    return text_bytes, text_bytes.sizes * (has_letter & bool(model.languages))


def _pool_predictions(
    texts: pa.Array, model: LanguageModel
) -> dict[str, pa.Array | np.ndarray]:
    (text_bytes, sizes), n_languages = _prepare_inference_bytes(texts, model), len(
        model.languages
    )
    pooled = np.zeros((len(texts), n_languages))
    for text_idx, probs, mask in _predict_byte_probabilities(text_bytes, sizes, model):
        np.add.at(pooled, text_idx, (probs * mask[:, None]).sum(axis=0).T)
    pooled = np.minimum(pooled / np.maximum(sizes, 1)[:, None], 1)
    # Column 0 represents `UNDETERMINED` and is the argmax only when no bytes were classified.
    scores = np.column_stack([np.zeros(len(texts)), pooled])
    names = pa.array([UNDETERMINED, *model.languages])
    n_entries = n_languages * (sizes > 0)
    keys = names.take(enumerate_runs(n_entries)[1] + 1)
    return {
        "lang_pred": names.take(scores.argmax(axis=1)),
        "score": scores.max(axis=1),
        "probabilities": pa.MapArray.from_arrays(
            sizes_to_offsets(n_entries).astype(np.int32),
            keys,
            pooled[sizes > 0].ravel(),
        ),
    }


def _predict_spans(texts: pa.Array, model: LanguageModel) -> dict[str, pa.Array]:
    text_bytes, sizes = _prepare_inference_bytes(texts, model)
    batch_labels = [
        probs.argmax(axis=1).T[mask.T]
        for _, probs, mask in _predict_byte_probabilities(text_bytes, sizes, model)
    ]
    labels, (text_idx, position) = np.concatenate(
        [np.zeros(0, np.int64), *batch_labels]
    ), enumerate_runs(sizes)
    starts = np.flatnonzero((position == 0) | (np.diff(labels, prepend=0) != 0))
    names = pa.array(model.languages, pa.string()).take(labels[starts])
    lengths = np.diff(starts, append=len(labels))
    spans = pa.StructArray.from_arrays(
        [names, position[starts], position[starts] + lengths], ["lang", "start", "end"]
    )
    return {
        "spans": to_list_array(
            spans, np.bincount(text_idx[starts], minlength=len(texts))
        )
    }
