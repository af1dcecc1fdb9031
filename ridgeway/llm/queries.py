"""Queries that run each corpus operator over its full input table, read from a directory of tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeway.llm import (
    exact_dedup,
    language,
    licenses,
    mixing,
    packing,
    quality,
    repetition,
    simhash,
    toxicity,
    warc,
)
from ridgeway.llm.license_templates import FAMILY_NAMES
from ridgeway.llm.quality_views import extract_document_features
from ridgeway.llm.tables import DOCUMENTS, LABELS, PAGES
from ridgeway.llm.tokens import Tokenizer
from ridgeway.runtime.scratch import scratch_path

MIXTURE = mixing.MixtureConfig(weights=(5, 2, 1))
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
GOOD_SCORE, TOXIC_SCORE = 0.5, 0.7


def load_default_tokenizer(
    spark: SparkSession, vocab_dir: str | None = None
) -> Tokenizer:
    """Load the byte-level BPE tokenizer from `vocab_dir`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return Tokenizer(
        spark, os.path.join(vocab_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def in_fold(fold: int, of: int) -> Column:
    """Return whether a row belongs to `fold`, based on the CRC-32 of its id. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document piece's placement in 2,048-token sequences, with no source or text repeated in a sequence."""
    return packing.pack_documents(
        DOCUMENTS.read(spark, tables), load_default_tokenizer(spark)
    )


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to WARC archives, then read the archives back and list their pages."""
    archive_dir = scratch_path(spark, "archives")
    warc.write_archives(PAGES.read(spark, tables), archive_dir)
    return warc.list_pages(warc.read_archives(spark, archive_dir))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's quality, holding out the labels of one fifth of the documents for evaluation."""
    held_out = in_fold(0, of=5)
    features = extract_document_features(DOCUMENTS.read(spark, tables))
    corpus = quality.with_labels(features, LABELS.read(spark, tables).where(~held_out))
    scored = quality.score_quality(corpus, quality.co_train(corpus))
    meets_threshold = (F.col("score") >= GOOD_SCORE).alias("kept")
    return scored.select(
        "doc_id",
        meets_threshold,
        "score",
        "content_score",
        "metadata_score",
        held_out.alias("held_out"),
    )


def license_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Detect the licenses each document mentions. The `base` columns cover only the names of the four main families."""
    scanned = licenses.scan_licenses(DOCUMENTS.read(spark, tables))
    return scanned.selectExpr(
        "*", f"filter(matches, m -> m.template < {len(FAMILY_NAMES)}) AS base"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.similarity), 0D) AS score",
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language, holding one quarter of the documents out of training for evaluation."""
    docs = DOCUMENTS.read(spark, tables)
    held_out = in_fold(2, of=4)
    predictions = language.identify_language(
        docs, language.fit_language_model(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repetition_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return repetition.apply_repetition_rules(DOCUMENTS.read(spark, tables)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("repeated_fraction", "longest_repeat"),
    )


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Map each document to the canonical document retained from its group of exact duplicates."""
    return exact_dedup.flag_duplicates(DOCUMENTS.read(spark, tables))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one third of the documents for evaluation."""
    docs = DOCUMENTS.read(spark, tables)
    held_out = in_fold(1, of=3)
    model = toxicity.fit_toxicity_model(
        docs, LABELS.read(spark, tables).where(~held_out)
    )
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return the number of words sampled from each document when source weights cycle through 5, 2 and 1."""
    return mixing.plan_mix(DOCUMENTS.read(spark, tables), MIXTURE).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "rate",
        "copies",
    )


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group, linking fingerprints within Hamming distance 2."""
    return simhash.find_near_duplicate_groups(DOCUMENTS.read(spark, tables)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "group_size",
    )
