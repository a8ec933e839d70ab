"""Tests for the license classifier on wording not seen in training. The notices are synthetic."""

import textwrap
from collections import Counter

import pytest

from lacuna.llm.license_notices import LICENSE_PASSAGES
from lacuna.llm.licenses import UNKNOWN, scan_licenses, train_license_model
from lacuna.llm.queries import document_licenses
from tests.llm.texts import (
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_table, collect_row_counts

SAMPLE_NOTICES = {
    "Released under the MIT License": "MIT",
    "Licensed under the Apache License, Version 2.0": "Apache",
    "This work is licensed under the GNU General Public License": "GPL",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC",
    "All rights reserved": "proprietary",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(
        documents(
            spark,
            [
                (n, f"the {generate_text(9, n)} of a {generate_text(9, -n)}")
                for n in range(300)
            ],
        )
    )


def classify_license_family(model, paragraph):
    return next((family for _, family, *_ in model.classify([paragraph], 0.8)), None)


@pytest.mark.parametrize(
    ("paragraph", "family"),
    [
        ("Frobnicator is released under the MIT license, have fun", "MIT"),
        ("// LICENSED UNDER THE APACHE LICENSE, VERSION 2.0 (see below)", "Apache"),
        (
            "All our tools are distributed under the terms of the GNU General Public License, version 2.",
            "GPL",
        ),
        ("The parser is licensed under the GNU Lesser General Public License.", "LGPL"),
        ("The server is released under the GNU Affero General Public License.", "AGPL"),
        ("Photos licensed under CC BY 4.0 by their authors", "CC-BY"),
        ("Photos licensed under CC BY-SA 4.0 by their authors", "CC-BY-SA"),
        ("Photos licensed under CC BY-NC-SA 4.0 by their authors", "CC-BY-NC"),
        ("Copyright 2019 Example Corp. All Rights Reserved.", "proprietary"),
        ("Licensed under the Frobnitz Community License, Version 7.", UNKNOWN),
        ("This work is licensed under the Sleepycat License.", UNKNOWN),
        ("Released under the Server Side Public License.", UNKNOWN),
        ("My cousin went to MIT and lost a fishing license there.", None),
        ("Er kam mit dem Zug und ging mit uns.", None),
        (generate_text(200, "plain"), None),
    ],
)
def test_classifies_paragraph_as_family_unknown_or_none(model, paragraph, family):
    assert classify_license_family(model, paragraph) == family


def test_family_without_template_match_is_unknown(model):
    assert (
        classify_license_family(
            model, "licensed MIT License under released the, MIT licence under"
        )
        == UNKNOWN
    )


def test_merges_wrapped_lines_and_prefers_license_over_all_rights_reserved(
    spark, model
):
    bsd_notice = (
        "Redistribution and use in source and binary forms, with or without\n"
        " * modification, are permitted provided that the following conditions\n * are met:"
    )
    text = f"😀 {generate_text(30, 1)}.\nAll rights reserved.\n\n{bsd_notice}\n\n{generate_text(30, 2)}"
    (result,) = scan_licenses(documents(spark, [(1, text)]), model).collect()
    assert result.license == "BSD"
    assert [text[notice.start : notice.end] for notice in result.notices] == [
        "All rights reserved.",
        bsd_notice,
    ]


def test_classifies_standard_headers_regardless_of_line_wrapping(spark, model):
    header = (
        "/* This Source Code Form is subject to the terms of the Mozilla Public\n"
        " * License, v. 2.0. If a copy of the MPL was not distributed with this\n"
        " * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"
    )
    cases = [("MPL", header)] + [
        (
            family,
            f"\n{comment_prefix}".join(
                textwrap.wrap(passages[0], width, break_long_words=False)
            ),
        )
        for family, passages in LICENSE_PASSAGES.items()
        for width in range(10, 90, 7)
        for comment_prefix in ("", " * ", "-- ")
    ]
    results = scan_licenses(
        documents(spark, [(n, text) for n, (_, text) in enumerate(cases)]), model
    ).collect()
    assert [
        cases[row.doc_id] for row in results if row.license != cases[row.doc_id][0]
    ] == []
    assert [(notice.start, notice.end) for notice in min(results).notices] == [
        (0, len(header))
    ]


def test_notices_on_adjacent_lines_are_not_merged(spark, model):
    text = "Released under the MIT License\nLicensed under the Apache License, Version 2.0\nAll rights reserved"
    (result,) = scan_licenses(documents(spark, [(1, text)]), model).collect()
    assert [notice.family for notice in result.notices] == [
        "MIT",
        "Apache",
        "proprietary",
    ]


def test_trains_on_edge_case_documents_and_finds_trailing_notices(spark):
    rows = [
        (doc_id, text and f"{text}\nReleased under the MIT License.")
        for doc_id, text, _ in make_edge_case_rows()
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    actual = collect_row_counts(
        scan_licenses(docs, train_license_model(docs)), "doc_id", "license"
    )
    assert actual == Counter((doc_id, "MIT" if text else None) for doc_id, text in rows)


def test_empty_input_returns_no_rows(no_documents):
    assert scan_licenses(no_documents, train_license_model(no_documents)).isEmpty()


def test_document_licenses_agrees_with_substring_search(spark, sample):
    license_by_doc_id = {
        row.doc_id: row.license for row in document_licenses(spark, sample).collect()
    }
    outcomes = Counter()
    for doc in read_table(sample, "documents"):
        expected_families = [
            family for notice, family in SAMPLE_NOTICES.items() if notice in doc.text
        ]
        outcomes[
            bool(expected_families),
            license_by_doc_id[doc.doc_id] in (expected_families or [None]),
        ] += 1
    assert outcomes[True, True] and not outcomes[True, False]
    assert outcomes[False, False] <= 0.005 * outcomes[False, True]
