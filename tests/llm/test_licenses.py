import random
import textwrap

import pytest

from emenda.llm import queries
from emenda.llm.licenses import (
    UNKNOWN,
    sample_paragraphs,
    scan_licenses,
    train_license_model,
)
from tests.llm.support import (
    sort_rows,
    make_dataframe,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

# Synthetic license notices and negative examples, none of which are in the classifier's training data.
HELD_OUT = {
    "This library is made available under the MIT license.": "MIT",
    "// SPDX-License-Identifier: Apache-2.0": "Apache",
    'Licensed under the Apache License, Version 2.0 (the "License");': "Apache",
    "You should have received a copy of the GNU General Public License along with it.": "GPL",
    "It is covered by the GNU Lesser General Public Licence, v2.1 or later.": "LGPL",
    "The server is offered under the GNU Affero General Public License.": "AGPL",
    "Photo by a friend, CC BY-SA 4.0, via an archive": "CC-BY-SA",
    "Shared under a Creative Commons Attribution-NonCommercial 4.0 International License": "CC-BY-NC",
    "Figures are CC BY 4.0.": "CC-BY",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL",
    "© 2020 Example Ltd. ALL RIGHTS RESERVED": "Proprietary",
    "Released under the Frobnicator License.": UNKNOWN,
    "He lost his fishing license in public.": UNKNOWN,
    "Researchers at MIT released version 4.0 of their robot.": UNKNOWN,
    "The rights to all seats were reserved.": UNKNOWN,
}


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    return train_license_model(
        [generate_text(rng, 30) for _ in range(200)]
        + 50 * ["Released under the MIT License."]
    )


def test_classifies_held_out_notices_standalone_and_embedded_in_prose(spark, model):
    rng = random.Random(2)
    family_by_text = {
        text: family
        for notice, family in HELD_OUT.items()
        for text in (notice, f"{generate_text(rng, 300)} {notice}")
    }
    result = (
        scan_licenses(make_dataframe(spark, list(enumerate(family_by_text))), model)
        .orderBy("doc_id")
        .collect()
    )
    assert dict(zip(family_by_text, (row.license for row in result))) == family_by_text


@pytest.mark.parametrize("margin, line_end", [("", "\n"), (" * ", "\r\n")])
def test_line_wrapping_does_not_change_license_family(spark, model, margin, line_end):
    licenses_by_text = {
        line_end.join(margin + line for line in textwrap.wrap(notice, width)): [family]
        * (family != UNKNOWN)
        for notice, family in HELD_OUT.items()
        for width in range(30, 81)
    }
    result = (
        scan_licenses(make_dataframe(spark, list(enumerate(licenses_by_text))), model)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        dict(zip(licenses_by_text, (row.licenses for row in result)))
        == licenses_by_text
    )


def test_separates_listed_notices_and_respects_blank_line_and_document_boundaries(
    spark, model
):
    notice_list = "Credits\nPhoto by a friend, CC BY-SA 4.0\nCode under the MIT License\nFonts under the Apache License"
    prefix = "It is covered by the Mozilla"
    suffix = "Public License"
    rows = [
        (1, notice_list),
        (2, f"{prefix}\n\n{suffix}"),
        (3, prefix),
        (4, suffix),
        (5, f"Read this.\n{prefix}\n{suffix}"),
    ]
    docs = make_dataframe(spark, rows, partitions=1).sortWithinPartitions("doc_id")
    result_by_id = {row.doc_id: row for row in scan_licenses(docs, model).collect()}
    assert [result_by_id[doc_id].licenses for doc_id, _ in rows] == [
        ["Apache", "CC-BY-SA", "MIT"],
        [],
        [],
        [],
        ["MPL"],
    ]
    assert [finding.paragraph for finding in result_by_id[5].findings] == [1]


def test_scans_every_paragraph_of_edge_case_rows(spark, model):
    longest_text = max((text or "" for _, text in make_edge_case_rows()), key=len)
    rows = [
        *make_edge_case_rows(),
        (
            60,
            f"Released under the MIT License.\n\n{longest_text}\nAll rights reserved.",
        ),
    ]
    result = scan_licenses(make_dataframe(spark, rows), model).selectExpr(
        "doc_id", "licenses", "findings.paragraph"
    )
    assert sort_rows(result) == sort_rows(
        [
            *((doc_id, [], []) for doc_id, _ in make_edge_case_rows()),
            (60, ["MIT", "Proprietary"], [0, 4002]),
        ]
    )


def test_prediction_without_matching_template_is_not_confirmed(spark, model):
    (row,) = scan_licenses(
        make_dataframe(spark, [(1, "GNU Affero")]), model, min_probability=0.01
    ).collect()
    assert row.license == UNKNOWN
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("AGPL", False)
    ]


def test_sample_paragraphs_limits_count_and_length(spark):
    paragraphs = sample_paragraphs(
        make_dataframe(spark, make_edge_case_rows()), limit=20
    )
    assert len(paragraphs) == 20 and max(map(len, paragraphs)) <= 2000


def test_document_licenses_query_matches_sample_notices(spark, corpus):
    notices = {
        "Apache License, Version 2.0": "Apache",
        "CC BY-NC 4.0": "CC-BY-NC",
        "GNU General Public License": "GPL",
        "MIT License": "MIT",
        "All rights reserved": "Proprietary",
    }
    rows = read_table_rows(corpus, "documents", "doc_id", "text")
    expected = [
        (doc_id, [family for notice, family in notices.items() if notice in text])
        for doc_id, text in rows
    ]
    assert sort_rows(
        queries.document_licenses(spark, corpus).select("doc_id", "licenses")
    ) == sort_rows(expected)
