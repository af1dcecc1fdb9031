"""Tests for the built-in queries and the corpus pipeline on sample and empty tables."""

from collections import Counter
from functools import partial

import numpy as np
import pytest

import corpus_pipeline
from ridgeway.llm import queries, queries_sql
from ridgeway.llm.__main__ import QUERIES, save_query_result
from ridgeway.llm.license_templates import FAMILY_NAMES
from ridgeway.llm.tables import DOCUMENTS, LABELS, PAGES
from ridgeway.runtime.parallel import run_concurrently
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_sql,
    with_clashing_columns,
)
from tests.llm.test_licenses import find_exact_matches, words_of
from tests.llm.test_packing import assert_valid_packing
from tests.llm.test_repetition import MEASURES, measures
from tests.llm.test_simhash import fingerprint, near_duplicate_clusters
from tests.support import assert_rows_equal, group_rows, read_rows, write_table


@pytest.fixture(scope="module")
def texts(sample_folder):
    return {row["doc_id"]: row["text"] for row in read_rows(sample_folder, "documents")}


def held_out_accuracy(result, prediction_col, label_rows, label_col):
    labels = {row["doc_id"]: row[label_col] for row in label_rows}
    return np.mean(
        [
            row[prediction_col] == labels[row.doc_id]
            for row in result
            if row.held_out and row.doc_id in labels
        ]
    )


def test_exact_duplicates(spark, sample_folder):
    expected = run_sql(
        queries_sql.EXACT_DUPLICATES, documents=DOCUMENTS.read(spark, sample_folder)
    )
    assert_rows_equal(queries.exact_duplicates(spark, sample_folder), expected)


def test_archived_pages(spark, sample_folder):
    rows = queries.archived_pages(spark, sample_folder).collect()
    assert_rows_equal(
        [row[:5] for row in rows],
        run_sql(queries_sql.ARCHIVED_PAGES, pages=PAGES.read(spark, sample_folder)),
    )
    assert max(row.n_segments for row in rows) > 1


def test_near_duplicates(spark, sample_folder, texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    clusters = near_duplicate_clusters(set(fingerprints.values()))
    min_doc_ids = {}
    for doc_id in sorted(fingerprints):
        min_doc_ids.setdefault(clusters[fingerprints[doc_id]], doc_id)
    expected = [
        (doc_id, f"{bits % 2**64:016x}", min_doc_ids[clusters[bits]])
        for doc_id, bits in fingerprints.items()
    ]
    assert_rows_equal(
        queries.near_duplicates(spark, sample_folder).drop("group_size"), expected
    )


def test_license_labels(spark, sample_folder, texts):
    rows = queries.license_labels(spark, sample_folder).collect()
    assert len(rows) == len(texts) and {"cc-by,cc-by-nc", "all-rights-reserved"} < {
        row.labels for row in rows
    }
    for row in rows:
        matches = find_exact_matches(texts[row.doc_id], FAMILY_NAMES)
        starts = [start for start, _ in matches]
        labels = sorted({FAMILY_NAMES[n].label for _, n in matches})
        counts = len(words_of(texts[row.doc_id])), len(matches)
        assert row[1:6] == (
            *counts,
            min(starts, default=None),
            max(starts, default=None),
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and row.score == bool(
            row.labels
        )


def test_repetition_verdicts(spark, sample_folder, texts):
    metrics_df = queries.repetition_verdicts(spark, sample_folder).select(
        "doc_id", *MEASURES
    )
    assert_rows_equal(
        metrics_df, [(doc_id, *measures(text)) for doc_id, text in texts.items()]
    )


def test_source_mix(spark, sample_folder, texts):
    rows = queries.source_mix(spark, sample_folder).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: measures(text)[0] for doc_id, text in texts.items()
    }
    total = sum(row.size for row in rows)
    assert sum(
        source_rows[0].target for source_rows in group_rows(rows, "source").values()
    ) == pytest.approx(total)
    assert sum(row.taken for row in rows) == pytest.approx(total, rel=0.1)


def test_classifiers_on_held_out_documents(spark, sample_folder):
    docs = read_rows(sample_folder, "documents")
    labels = read_rows(sample_folder, "labels")
    for query, prediction_col, label_rows, label_col, min_accuracy in [
        (queries.document_languages, "lang_pred", docs, "lang", 0.98),
        (queries.quality_scores, "kept", labels, "quality", 0.97),
        (queries.toxicity_scores, "predicted", labels, "toxic", 0.93),
    ]:
        rows = query(spark, sample_folder).collect()
        assert len(rows) == len(docs)
        assert (
            held_out_accuracy(rows, prediction_col, label_rows, label_col)
            >= min_accuracy
        )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    def compute_scores(folder, corrupt_labels):
        rows = [
            (
                n,
                f"{generate_text(60, n, 'ab'[n % 2] * 2)} {'idiot ' * (n % 2)}",
                "ab"[n % 2],
                "web",
                0,
            )
            for n in range(200)
        ]
        folds = (
            documents(spark, rows)
            .select("doc_id", queries.in_fold(2, of=4), queries.in_fold(1, of=3))
            .collect()
        )
        is_corrupt = {
            doc_id: (corrupt_labels and in_lang_fold, corrupt_labels and in_toxic_fold)
            for doc_id, in_lang_fold, in_toxic_fold in folds
        }
        write_table(
            DOCUMENTS,
            DOCUMENTS.path(folder),
            [
                (n, t, "x" if is_corrupt[n][0] else lang, *rest)
                for n, t, lang, *rest in rows
            ],
        )
        write_table(
            LABELS,
            LABELS.path(folder),
            [(n, 1, (n + is_corrupt[n][1]) % 2) for n in range(200)],
        )
        return [
            query(spark, str(folder)).collect()
            for query in (queries.document_languages, queries.toxicity_scores)
        ]

    for baseline, corrupted in zip(
        compute_scores(tmp_path / "honest", False),
        compute_scores(tmp_path / "spoiled", True),
    ):
        assert_rows_equal(corrupted, baseline)


def test_empty_tables_give_empty_results(spark, tmp_path):
    for table in (DOCUMENTS, LABELS, PAGES):
        write_table(table, table.path(tmp_path), [])

    def run_query(name):
        return save_query_result(
            spark, name, str(tmp_path), str(tmp_path / name)
        ).collect()

    assert (
        run_concurrently(spark, *(partial(run_query, name) for name in QUERIES))
        == [[]] * 10
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_each_stage_consumes_previous_stage_output(spark, sample_folder, tmp_path):
    rows = [tuple(row.values()) for row in read_rows(sample_folder, "documents")]
    rows += [
        (-1 - doc_id, f"{text} Edited.", *rest) for doc_id, text, *rest in rows[:50]
    ] + [(10**6, "404", "en", "", 3)]
    write_table(DOCUMENTS, DOCUMENTS.path(tmp_path), rows, files=3)
    texts = {doc_id: text for doc_id, text, *_ in rows}
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}

    placements = corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()
    stage_outputs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == list(DOCUMENTS.columns) for df in stage_outputs)
    filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        [row.doc_id for row in df.collect()] for df in stage_outputs
    )

    assert len(filtered_ids) >= 0.99 * len(texts)
    assert sorted(exact_dedup_ids) == sorted(
        {
            texts[doc_id].encode().lower(): doc_id for doc_id in sorted(filtered_ids)
        }.values()
    )
    clusters = near_duplicate_clusters(
        {fingerprints[doc_id] for doc_id in exact_dedup_ids}
    )
    assert sorted(near_dedup_ids) == sorted(
        {
            clusters[fingerprints[n]]: n for n in sorted(exact_dedup_ids, reverse=True)
        }.values()
    )
    assert len(near_dedup_ids) < len(exact_dedup_ids) < len(filtered_ids) < len(texts)
    assert set(mixed_ids) < set(near_dedup_ids) and set(
        Counter(mixed_ids).values()
    ) == {1, 2, 3}
    assert Counter(row.doc_id for row in placements if row.piece == 0) == Counter(
        mixed_ids
    )
    assert_valid_packing(placements, 2048)


def test_stages_handle_edge_case_rows(spark):
    docs = with_clashing_columns(
        documents(spark, [(doc_id, text, "aa") for doc_id, text in EDGE_CASE_TEXTS])
    )
    input_rows = set(docs.collect())
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        assert set(docs.collect()) <= input_rows
    placements_df = corpus_pipeline.STAGES[-1][1](spark, docs, "").where("piece = 0")
    assert_rows_equal(
        placements_df.select("doc_id"),
        [(doc_id,) for doc_id in (9005, 9006, 9007, 9009, 9010, None, -(2**63))],
    )
