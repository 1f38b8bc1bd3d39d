"""Tests for license detection. The documents and company names here are fictional."""

import pytest

from tallybrook.llm import queries
from tallybrook.llm.corpus import read_corpus
from tallybrook.llm.license_texts import TEMPLATES
from tallybrook.llm.licenses import document_licenses, find_notices, train_license_model
from tests.comparing import assert_rows, collect_rows
from tests.llm.texts import documents, generate_text, with_conflicting_columns

UNSEEN_NOTICES = {
    "This project is licensed under the MIT licence - see the file for details.": "MIT",
    "Copyright (c) 2021 Example Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "This work is licensed under the GNU General Public License, version 2.": "GPL",
    "This work is licensed under the GNU Lesser General Public License, version 2.": "LGPL",
    " * it under the terms of the GNU Affero General Public License as published by": "AGPL",
    '# Licensed under the Apache License, Version 2.0 (the "License");': "Apache",
    "The photographs are licensed under CC BY-SA 4.0 unless noted.": "CC-BY-SA",
    "Our data is licensed under CC BY 4.0": "CC-BY",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    f"{generate_text(1, 80)} Licensed under CC BY-NC 4.0. {generate_text(2, 80)}": "CC-BY-NC",
}
UNSEEN_PROSE = [
    "The pilot lost the license after the accident.",
    "MIT and the Apache helicopter were both in the news.",
    "All of the tables in the hall are reserved.",
    "The public may use the software in the library for free.",
    "It is in the terms of this work that the author can be found.",
    generate_text(3, 200),
]


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return train_license_model(read_corpus(spark, data_dir))


def confirmed(spark, model, texts):
    notices = find_notices(documents(spark, list(texts)), model).filter("confirmed")
    return dict(collect_rows(notices.select("paragraph", "family")))


def test_classifies_each_template_into_its_license_family(spark, model):
    families = {text: family for family, texts in TEMPLATES.items() for text in texts}
    assert confirmed(spark, model, families) == families


def test_detects_held_out_notices_and_ignores_prose(spark, model):
    assert confirmed(spark, model, [*UNSEEN_NOTICES, *UNSEEN_PROSE]) == UNSEEN_NOTICES
    assert find_notices(documents(spark, UNSEEN_PROSE), model).count() <= 1


def test_unknown_license_is_not_confirmed(spark, model):
    assert (
        confirmed(spark, model, ["Distributed under the Boost Software License."]) == {}
    )


def test_edge_case_rows(spark, model):
    mit = "Released under the MIT License."
    proprietary = "All rights reserved."
    rows = [
        (1, None),
        (2, ""),
        (3, f"x\r\n{proprietary}\n\n{mit}"),
        (4, mit),
        (4, mit),
        (None, mit),
    ]
    rows += [(5, f"{generate_text(4, 200_000)}\n{proprietary}")]
    docs = with_conflicting_columns(
        documents(spark, rows), "family", "words", "paragraph", "license"
    )
    assert_rows(
        document_licenses(docs, model).select(
            "doc_id", "license", "licenses", "n_confirmed"
        ),
        [
            (1, "unknown", "", 0),
            (2, "unknown", "", 0),
            (3, "proprietary", "MIT,proprietary", 2),
            (4, "MIT", "MIT", 2),
            (None, "MIT", "MIT", 1),
            (5, "proprietary", "proprietary", 1),
        ],
    )


def test_empty_table(spark):
    docs = documents(spark, [])
    assert document_licenses(docs, train_license_model(docs)).isEmpty()


def test_scan_plan_has_no_shuffle_or_python_udf(spark, data_dir, model, capsys):
    find_notices(read_corpus(spark, data_dir), model).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan


def test_query_agrees_with_license_name_search(spark, data_dir):
    license_names = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General Public",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    texts = collect_rows(read_corpus(spark, data_dir).select("doc_id", "text").dropna())
    expected = {
        (i, family)
        for i, text in texts
        for family, name in license_names.items()
        if name in text
    }
    scan_rows = collect_rows(
        queries.license_scan(spark, data_dir).select("doc_id", "licenses")
    )
    actual = {
        (i, family)
        for i, families in scan_rows
        for family in families.split(",")
        if family
    }
    assert len(actual ^ expected) <= 0.03 * len(expected)
