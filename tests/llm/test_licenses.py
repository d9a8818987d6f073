import pytest

from tastegrid.llm.licenses import find_licenses, fit_licenses
from tests.llm.corpus import (
    by_id,
    create_documents,
    preserves_conflicting_columns,
    create_edge_case_documents,
    generate_text,
)

# None of these sentences appears in the license templates.
HELD_OUT_LICENSE_TEXTS = {
    "All code in this repository is made available under the MIT license.": "MIT",
    "Permission is hereby granted, free of charge, to any person obtaining": "MIT",
    "# Distributed under the Apache License (version 2.0), see NOTICE": "Apache",
    "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.": "BSD",
    "You may modify it under the terms of the GNU General Public License version 2.": "GPL",
    "This library is covered by the GNU Lesser General Public License.": "LGPL",
    "The server is licensed under the GNU Affero General Public License.": "AGPL",
    "Photo by Jane, licensed under CC BY 2.0": "CC-BY",
    "Text is available under the Creative Commons Attribution-ShareAlike License; additional terms may apply.": (
        "CC-BY-SA"
    ),
    "Images: CC BY-NC-SA 4.0": "CC-BY-NC",
    "© 2021 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "Licensed under the Frobnitz Community License.": "unknown",
    "This work is licensed under the Mulan Permissive Software License.": "unknown",
    "The general public was invited to the opening of the new library.": None,
    "He studied physics at MIT before moving to Boston.": None,
    "Version 3.0 of the program was released on Monday, and it is free.": None,
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_licenses(
        create_documents(
            spark,
            [
                *(generate_text(seed) for seed in range(50)),
                None,
                "Released under the MIT License.",
            ],
        )
    )


def test_classifies_unseen_text_as_license_family_unknown_or_none(spark, model):
    docs = create_documents(
        spark,
        [
            f"{generate_text(1)}\n{text}\n{generate_text(2)}"
            for text in HELD_OUT_LICENSE_TEXTS
        ],
    )
    detected_licenses = by_id(find_licenses(docs, model), "licenses")
    assert {
        text: entries[0].family if entries else None
        for text, entries in zip(HELD_OUT_LICENSE_TEXTS, detected_licenses)
    } == HELD_OUT_LICENSE_TEXTS
    assert all(
        [entry.paragraph for entry in entries] in ([], [1])
        for entries in detected_licenses
    )


def test_prediction_without_template_match_is_unknown(spark, model):
    ((entry,),) = by_id(
        find_licenses(
            create_documents(spark, ["license affero agpl gnu licensed"]), model
        ),
        "licenses",
    )
    assert (entry.guess, entry.family, entry.similarity) == ("AGPL", "unknown", 0)


def test_handles_edge_cases(spark, model):
    rows = find_licenses(
        create_edge_case_documents(spark, "License: MIT\r\nAll rights reserved."), model
    ).collect()
    assert len(rows) == 9 and preserves_conflicting_columns(rows)
    for row in rows:
        assert [entry.family for entry in row.licenses] == (
            ["MIT", "proprietary"] if "MIT" in (row.text or "") else []
        )
    empty_docs = create_documents(spark, [])
    assert find_licenses(empty_docs, fit_licenses(empty_docs)).collect() == []
