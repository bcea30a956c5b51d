"""Tests for license detection on wording not seen in training. All copyright holders are fictional."""

from random import Random

import pytest
from pyspark.sql import functions as F

from shoptide.llm import queries
from shoptide.llm.licenses import fit_license_model
from shoptide.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)

LICENSE_STATEMENTS = {
    "Our library is released under the terms of the MIT license, see below.": ["MIT"],
    "# Licensed under the Apache License,\n# Version 2.0; you may not use it\n# except in compliance.": [
        "Apache"
    ],
    "// SPDX-License-Identifier: BSD-3-Clause": ["BSD"],
    "This tool is distributed under the GNU Lesser General Public License.": ["LGPL"],
    "The server is licensed under the GNU Affero General Public License v3.": ["AGPL"],
    "ALL CODE IS RELEASED UNDER THE GNU GENERAL PUBLIC LICENSE.": ["GPL"],
    "Photos are licensed under CC BY-SA 4.0 unless noted.": ["CC-BY-SA"],
    "Photos are licensed under CC BY-NC-SA 4.0 unless noted.": ["CC-BY-NC"],
    "Photos are licensed under CC BY 4.0 unless noted.": ["CC-BY"],
    "© 2024 Acme Widgets. All rights reserved.": ["proprietary"],
    "Copyright 2024 Acme. All rights reserved. Licensed under the MIT License.": [
        "MIT"
    ],
    "Released under the MIT License.\n\nText is available under the CC BY 4.0.": [
        "CC-BY",
        "MIT",
    ],
    "SPDX-License-Identifier: MIT\nSPDX-License-Identifier: GPL-2.0-only": [
        "GPL",
        "MIT",
    ],
    "// SPDX-License-Identifier: Apache-2.0 OR MIT OR BSD-3-Clause": [
        "Apache",
        "BSD",
        "MIT",
    ],
    "Licensed under the MIT License or the Apache License, Version 2.0, at your option.": [
        "Apache",
        "MIT",
    ],
    "Released under the GNU General Public License or the GNU Lesser General Public License.": [
        "GPL",
        "LGPL",
    ],
    "Code is released under the ISC License. Photos are licensed under CC BY-SA 4.0.": [
        "CC-BY-SA",
        "ISC",
    ],
    "This work is dedicated to the public domain. Its tools are released under the MIT License.": [
        "MIT",
        "public-domain",
    ],
    "Copyright 2024 MIT\nLicensed under the Apache License, Version 2.0. Written at MIT.": [
        "Apache"
    ],
    "Released under the MIT License. Apache version 2.0 is installed on the server.": [
        "MIT"
    ],
    "This project is licensed under the Frobnitz Public License.": [],
    "He renewed his fishing license and drove to MIT.": [],
    "The rights of all were reserved for later debate.": [],
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_license_model(
        documents(
            spark,
            [generate_text(Random(seed), 40) for seed in range(50)] + EDGE_CASE_TEXTS,
        )
    )


@pytest.fixture(scope="module")
def scanned(spark, model):
    return {
        row.text: row
        for row in model.scan(documents(spark, list(LICENSE_STATEMENTS))).collect()
    }


@pytest.mark.parametrize("text", LICENSE_STATEMENTS)
def test_detects_license_families(scanned, text):
    assert scanned[text].licenses == LICENSE_STATEMENTS[text]


def test_classifies_unseen_license_as_unknown(scanned):
    (finding,) = scanned[
        "This project is licensed under the Frobnitz Public License."
    ].license_findings
    assert (finding.family, finding.confirmed) == (
        "unknown",
        False,
    ) and finding.probability > 0.5


def test_handles_edge_case_texts_and_column_name_collisions(spark, model):
    notice = "Released under the MIT License."
    text = f"😀 {generate_text(Random(1), 200_000)}\n \n * \nwrapped é\nline.\n{notice}"
    docs = documents(spark, [text, text, *EDGE_CASE_TEXTS]).withColumns(
        {"licenses": F.lit(1), "label": F.lit(2)}
    )
    rows = collect_by_doc_id(model.scan(docs))
    (finding,) = rows[0].license_findings
    assert (
        text[finding.start : finding.end] == notice
        and rows[1][1:] == rows[0][1:]
        and rows[0].label == 2
    )
    assert all(
        rows[doc_id].licenses == rows[doc_id].license_findings == []
        for doc_id in range(2, len(rows))
    )


def test_fits_model_on_empty_corpus(spark):
    model = fit_license_model(documents(spark, []))
    assert model.scan(documents(spark, [])).collect() == []
    assert model.scan(documents(spark, ["All rights reserved."])).first().licenses == [
        "proprietary"
    ]
    assert model.scan(documents(spark, [None])).first().licenses == []


def test_report_on_sample_data(spark, sample_dir):
    phrases = {
        "Apache": "under the Apache License",
        "CC-BY-NC": "under CC BY-NC",
        "GPL": "GNU General Public",
        "MIT": "under the MIT License",
        "proprietary": "All rights reserved",
    }
    rows = collect_by_doc_id(queries.license_scan(spark, sample_dir))
    for doc in read_table(spark, sample_dir, "documents").collect():
        assert rows[doc.doc_id].licenses == ",".join(
            name for name, phrase in phrases.items() if phrase in doc.text
        )
