"""Score text toxicity after normalizing leetspeak, inserted spaces and repeated characters.

`deobfuscation` normalizes each text using a character model fitted on the whole corpus. The result is scored by
logistic regression over a learned lexicon of words and word prefixes. Texts are never shuffled.

Null and empty texts are scored like any other text with no terms. If there are no toxic training examples, every
score is 0. Long texts are not truncated. Rows are scored independently, so duplicate rows, null ids and empty tables
need no special handling. Output columns overwrite input columns of the same name.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeway.functions.arrow import (
    distinct,
    list_sizes,
    positions,
    to_list_array,
    to_numpy,
)
from ridgeway.functions.sql import named_exprs
from ridgeway.llm.batches import (
    TextBytes,
    TokenizedTexts,
    apply_text_kernel,
    byte_lookup_table,
    iter_text_slices,
)
from ridgeway.llm.character_model import CharacterModel, fit_character_model
from ridgeway.llm.deobfuscation import deobfuscate, deobfuscate_texts
from ridgeway.llm.training import (
    balanced_sample,
    fit_ridge_logistic,
    get_valid_labels,
    sigmoid,
)
from ridgeway.runtime.scratch import Snapshot, write_snapshot

_IS_WORD_BYTE = byte_lookup_table(ascii_lowercase.encode() + bytes(range(128, 256)))
# A term is either a whole word with a trailing space, or a prefix of one of these lengths to match inflected forms.
_STEM_LENGTHS = (4, 5, 7)
# Thresholds for lexicon terms: the minimum lift in toxic over clean texts, and the minimum G-test statistic
# (15 corresponds to a p-value of about 1e-4).
_MIN_LIFT, _MIN_EVIDENCE = 3, 15
_COMMON_RIDGE, _TERM_RIDGE = 0.1, 3.0


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model. `coefficients` holds log-count weights per `lexicon` term and for all words, then the intercept."""

    spelling: CharacterModel
    lexicon: tuple[str, ...]
    coefficients: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    sample_size: int = 8000,
    lexicon_size: int = 600,
    seed: int = 42,
) -> ToxicityModel:
    """Fit a character model on all `docs`, and learn up to `lexicon_size` terms from up to `sample_size` labelled docs.

    `labels` has `doc_id` and the column `label_col` (1 for toxic, 0 for clean). Training texts are deduplicated;
    otherwise every word of a frequently duplicated insult would be learned as toxic.
    """
    char_model = fit_character_model(docs)
    sampled_labels = balanced_sample(
        get_valid_labels(labels, label_col), "label", sample_size, seed
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = labelled.groupBy("text", "label", "weight").agg(
        *named_exprs(doc_id="min(doc_id)")
    )
    training_set = write_snapshot(
        deobfuscate(examples, char_model).selectExpr(
            "doc_id", "label", "weight", "restored AS text"
        ),
        toxic="count_if(label = 1)",
        clean="count_if(label = 0)",
    )
    terms, coefficients = (), np.array([0, -np.inf])
    if training_set.measured["toxic"]:
        lexicon = _learn_lexicon(training_set, lexicon_size)
        terms = tuple(lexicon["term"].to_pylist())
        coefficients = _learn_weights(training_set.rows, lexicon, sample_size)
    training_set.discard()
    return ToxicityModel(char_model, terms, coefficients)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (the probability that the text is toxic) and `terms` (the matched lexicon terms)."""
    return apply_text_kernel(
        docs, partial(_score, model=model), "score double, terms array<string>"
    )


def _learn_lexicon(training_set: Snapshot, max_terms: int) -> pa.Table:
    """Return the most significant toxic terms as `term`, `lift` and `evidence` (the G-test statistic)."""
    n_toxic = training_set.measured["toxic"]
    n_clean = training_set.measured["clean"]
    partial_counts = training_set.rows.mapInArrow(
        _count_document_frequencies, "term string, toxic bigint, clean bigint"
    )
    counts = partial_counts.groupBy("term").agg(
        *named_exprs(toxic="sum(toxic)", clean="sum(clean)")
    )

    def log_likelihood(toxic: str, clean: str) -> str:
        return " + ".join(
            f"IF({n} = 0, 0, ({n}) * ln(({n}) / ({toxic} + {clean})))"
            for n in (toxic, clean)
        )

    split_ll = f"{log_likelihood('toxic', 'clean')} + {log_likelihood(f'{n_toxic} - toxic', f'{n_clean} - clean')}"
    term_stats = counts.selectExpr(
        "term",
        f"toxic / {n_toxic} * {n_clean + 1} / (clean + 1) AS lift",
        f"2 * ({split_ll} - ({log_likelihood(str(n_toxic), str(n_clean))})) AS evidence",
    )
    significant_terms = term_stats.where(
        f"lift >= {_MIN_LIFT} AND evidence >= {_MIN_EVIDENCE}"
    )
    return (
        significant_terms.orderBy(F.desc("evidence"), "term").limit(max_terms).toArrow()
    )


def _learn_weights(
    training_df: DataFrame, lexicon: pa.Table, sample_size: int
) -> np.ndarray:
    """Fit each term's weight as a shared multiple of its log lift, plus an offset penalized inversely to `evidence`.

    The shared component ensures that an insult gets a weight even if it only ever co-occurs with other insults.
    """
    terms = tuple(lexicon["term"].to_pylist())
    log_lift = np.log(to_numpy(lexicon["lift"]))

    def vectorize(texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        n_terms, term_ids, values, log_lengths = _extract_features(texts, terms)
        return {
            "term": to_list_array(term_ids, n_terms),
            "value": to_list_array(values, n_terms),
            "length": log_lengths,
        }

    vectors = apply_text_kernel(
        training_df, vectorize, "term array<bigint>, value array<double>, length double"
    ).drop("text")
    sample = vectors.orderBy("doc_id").limit(sample_size).toArrow()
    row_ids = np.repeat(np.arange(len(sample)), list_sizes(sample["term"]))
    term_ids, values = (
        to_numpy(pc.list_flatten(sample[name])) for name in ("term", "value")
    )
    features = np.zeros((len(sample), len(terms) + 2), np.float32)
    features[:, 0] = np.bincount(row_ids, values * log_lift[term_ids], len(sample))
    features[row_ids, term_ids + 1], features[:, -1] = values, to_numpy(
        sample["length"]
    )
    ridge = np.r_[_COMMON_RIDGE, _TERM_RIDGE / to_numpy(lexicon["evidence"]), 1]
    weights = to_numpy(sample["weight"])
    shared_coef, *coefs = fit_ridge_logistic(
        features, to_numpy(sample["label"]), weights / weights.mean(), ridge
    )
    return coefs + shared_coef * np.append(log_lift, [0, 0])


def _terms(texts: pa.Array) -> tuple[TokenizedTexts, pa.Array, np.ndarray]:
    """Return the tokens, their distinct terms, and term ids indexed by term type and vocabulary word (-1 if none)."""
    text_bytes = TextBytes(texts)
    words = text_bytes.words(_IS_WORD_BYTE[text_bytes.data])
    vocab = words.vocabulary.cast(pa.string())
    lengths = pc.utf8_length(vocab)
    stems = [
        pc.if_else(
            pc.greater_equal(lengths, n), pc.utf8_slice_codeunits(vocab, 0, n), None
        )
        for n in _STEM_LENGTHS
    ]
    encoded = pa.concat_arrays(
        [pc.binary_join_element_wise(vocab, "", " "), *stems]
    ).dictionary_encode()
    return (
        words,
        encoded.dictionary,
        to_numpy(encoded.indices, null=-1).reshape(len(stems) + 1, len(vocab)),
    )


def _encode_occurrences(
    words: TokenizedTexts, word_to_term: np.ndarray, n_terms: int
) -> np.ndarray:
    """Encode each term occurrence as `text_id * n_terms + term_id`."""
    matched_indices = np.flatnonzero((word_to_term >= 0).any(axis=0)[words.code])
    term_ids = word_to_term[:, words.code[matched_indices]]
    return (words.owner[matched_indices] * n_terms + term_ids)[term_ids >= 0]


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_slices(batch["text"]):
            words, terms, word_to_term = _terms(batch["text"][chunk])
            text_ids, term_ids = np.divmod(
                distinct(_encode_occurrences(words, word_to_term, len(terms))),
                len(terms),
            )
            is_toxic = to_numpy(batch["label"][chunk])[text_ids] == 1
            toxic, clean = (
                np.bincount(term_ids[mask], minlength=len(terms))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch({"term": terms, "toxic": toxic, "clean": clean})


def _extract_features(
    texts: pa.Array, lexicon: tuple[str, ...]
) -> tuple[np.ndarray, ...]:
    """Return the number of lexicon terms per text, their ids and log counts, and each text's log word count."""
    words, terms, word_to_term = _terms(texts)
    lexicon_ids = np.append(positions(terms, pa.array(lexicon, pa.string())), -1)
    codes, counts = np.unique(
        _encode_occurrences(words, lexicon_ids[word_to_term], len(lexicon)),
        return_counts=True,
    )
    text_ids, term_ids = np.divmod(codes, len(lexicon))
    return (
        np.bincount(text_ids, minlength=len(texts)),
        term_ids,
        np.log1p(counts),
        np.log1p(words.counts),
    )


def _score(texts: pa.Array, model: ToxicityModel) -> dict[str, pa.Array | np.ndarray]:
    n_terms, term_ids, values, log_lengths = _extract_features(
        deobfuscate_texts(texts, model.spelling), model.lexicon
    )
    *_, length_coef, intercept = model.coefficients
    term_logits = np.bincount(
        np.repeat(np.arange(len(texts)), n_terms),
        values * model.coefficients[term_ids],
        len(texts),
    )
    return {
        "score": sigmoid(term_logits + length_coef * log_lengths + intercept),
        "terms": to_list_array(
            pa.array(model.lexicon, pa.string()).take(term_ids), n_terms
        ),
    }
