import random
import re

import pytest

from ridgeway.llm.license_templates import NOTICES, TEMPLATES, LicenseTemplate
from ridgeway.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal

NOTICE_TEXT_BY_LABEL = {
    template.label: " ".join(template.text.split()) for template in NOTICES
}


def words_of(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def find_exact_matches(text, templates):
    words = words_of(text)
    patterns = [words_of(template.text) for template in templates]
    candidates = [
        (n, pattern)
        for n, pattern in enumerate(patterns)
        if not templates[n].tolerance and pattern[0] in words
    ]
    return [
        (start, n)
        for start in range(len(words))
        for n, pattern in candidates
        if words[start : start + len(pattern)] == pattern
    ]


def min_edit_distance(words, template_words):
    row = [0] * (len(words) + 1)
    for template_word in template_words:
        prev_row, row = row, [row[0] + 1]
        for n, word in enumerate(words):
            row.append(
                min(
                    prev_row[n] + (word != template_word),
                    prev_row[n + 1] + 1,
                    row[n] + 1,
                )
            )
    return min(row)


def test_matches_license_names_at_any_position(spark):
    texts = [
        "CC BY cc-by-NC cc, by",
        "MIT\nLicense; (Apache)_License, Version 2.0",
        "submit license, MIT licenses, mité license, apache",
        "license cc",
        "by the GNU General Public",
        f"{generate_text(50_000, 1)} the GNU General Public License",
        "MIT License " * 500,
    ]
    rows = [
        *enumerate(texts),
        (3, texts[0]),
        (None, texts[1]),
        (0, texts[0]),
        *EDGE_CASE_TEXTS,
    ]
    scanned = scan_licenses(with_clashing_columns(documents(spark, rows))).collect()
    actual = [
        (row.doc_id, row.n_words, [(m.first_word, m.template) for m in row.matches])
        for row in scanned
    ]
    assert_rows_equal(
        actual,
        [
            (doc_id, len(words_of(text)), find_exact_matches(text, TEMPLATES))
            for doc_id, text in rows
        ],
    )


def test_voting_finds_same_matches_as_full_alignment(spark):
    rng = random.Random(5)
    template_words = words_of(NOTICE_TEXT_BY_LABEL["isc"])
    rows = []
    for doc_id in range(300):
        # Synthetic test data: notices deliberately corrupted with random word edits.
        edited = list(template_words)
        for _ in range(doc_id % 12):
            index = rng.randrange(len(edited))
            edited[index : index + rng.randint(0, 1)] = rng.choice(
                [[], ["other"], [rng.choice(template_words)]]
            )
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_text(doc_id % 7, doc_id),
                        *edited,
                        generate_text(doc_id % 5, -doc_id),
                    ]
                ),
            )
        )
    scanned = scan_licenses(
        documents(spark, rows),
        [LicenseTemplate("isc", NOTICE_TEXT_BY_LABEL["isc"], tolerance=0.2)],
    ).collect()
    edit_ratios = {
        doc_id: min_edit_distance(words_of(text), template_words) / len(template_words)
        for doc_id, text in rows
    }
    expected = [
        (doc_id, 1 - ratio) for doc_id, ratio in edit_ratios.items() if ratio <= 0.2
    ]
    assert 150 < len(expected) < 290
    assert_rows_equal(
        [(row.doc_id, match.similarity) for row in scanned for match in row.matches],
        expected,
    )


def test_verifies_spans_and_selects_best_matching_notice(spark):
    words = NOTICE_TEXT_BY_LABEL["mit"].split()
    # Synthetic notice with swapped word groups: it gets many votes on nearby diagonals but fails alignment.
    swapped = [
        word
        for n in range(0, len(words), 10)
        for word in words[n + 5 : n + 10] + words[n : n + 5]
    ]
    texts = [
        f"Éé 😀 {NOTICE_TEXT_BY_LABEL['bsd']}: {NOTICE_TEXT_BY_LABEL['bsd']}.",
        NOTICE_TEXT_BY_LABEL["lgpl"],
        " ".join(swapped),
    ]
    matches = dict(
        scan_licenses(documents(spark, enumerate(texts)))
        .select("doc_id", "matches")
        .collect()
    )
    assert [texts[0][match.start : match.end] for match in matches[0]] == [
        NOTICE_TEXT_BY_LABEL["bsd"]
    ] * 2
    assert {match.label for match in matches[1]} == {"lgpl"}
    assert matches[2] == []


@pytest.mark.parametrize(
    "templates",
    [
        [],
        [LicenseTemplate("none", "...")],
        [LicenseTemplate("any", "some words", tolerance=1)],
    ],
)
def test_rejects_invalid_templates(spark, templates):
    with pytest.raises(ValueError):
        scan_licenses(
            spark.createDataFrame([], "doc_id bigint, text string"), templates
        )
