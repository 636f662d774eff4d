"""Test license detection on wording not seen during training. Copyright holders are fictional."""

import random
import re

import pytest

from labstrata.llm.licenses import LicenseScanner
from labstrata.llm.queries import document_licenses
from tests.builders import get_physical_plan
from tests.llm.corpora import collect_by_doc_id, create_documents_df, generate_sentence

LICENSE_STATEMENTS = {
    "Copyright 2020 Example Ltd. This project is made available under the MIT licence.": [
        "MIT"
    ],
    '# Licensed under the Apache License,\n# Version 2.0 (the "License"); you may not use this file': [
        "Apache"
    ],
    "You can redistribute it and/or modify it under the terms of the GNU General Public\nLicense.": [
        "GPL"
    ],
    "This library is offered under the terms of the GNU Lesser General Public License.": [
        "LGPL"
    ],
    "Our server is published under the GNU Affero General Public License v3.": ["AGPL"],
    "Photos are shared under CC BY 4.0.": ["CC-BY"],
    "Photos are shared under CC BY-NC 4.0.": ["CC-BY-NC"],
    "TEXT IS AVAILABLE UNDER CC BY-SA 3.0": ["CC-BY-SA"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["BSD"],
    "© Example Ltd. All Rights Reserved.\r\nThe code is under the Mozilla Public License.": [
        "MPL",
        "proprietary",
    ],
    "He lost his driving license under the new rules.": [],
    "Licensed under the Frobnicator Source License.": [],
    "All of the reserved tables have the rights of way.": [],
    "": [],
    None: [],
}


@pytest.fixture(scope="module")
def scanner(spark):
    rng = random.Random(2)
    return LicenseScanner.fit(
        create_documents_df(
            spark,
            [generate_sentence(rng) for _ in range(30)] + ["All rights reserved."],
        )
    )


def test_classifies_license_statements_and_ignores_other_text(spark, scanner):
    licenses = collect_by_doc_id(
        scanner.scan(create_documents_df(spark, list(LICENSE_STATEMENTS))), "licenses"
    )
    assert dict(zip(LICENSE_STATEMENTS, licenses)) == LICENSE_STATEMENTS


def test_detects_all_declared_families_without_matching_related_ones(spark, scanner):
    notices = {
        "All rights reserved. Licensed under the Apache License, Version 2.0.": [
            "Apache",
            "proprietary",
        ],
        "All rights reserved. Licensed under the Apache Software License, Version 2.0.": [
            "Apache",
            "proprietary",
        ],
        "Dual licensed under the MIT License and the GNU General Public License.": [
            "GPL",
            "MIT",
        ],
        "Licensed under the Apache License 2.0 or MIT License.": ["Apache", "MIT"],
        "Released under the MIT License or GPLv2.": ["GPL", "MIT"],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache", "MIT"],
        "Under the GNU General Public License or the GNU Lesser General Public License.": [
            "GPL",
            "LGPL",
        ],
        "Code under the MIT License, text under CC BY-SA 4.0, data under CC0 1.0": [
            "CC-BY-SA",
            "MIT",
            "public-domain",
        ],
        "Under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": [
            "CC-BY-NC"
        ],
        "Under the terms of the Mozilla Public License, version 2.0.": ["MPL"],
        "Released under the MIT License. The Apache server was updated.": ["MIT"],
        "All rights reserved under the terms of the contract.": ["proprietary"],
    }
    licenses = collect_by_doc_id(
        scanner.scan(create_documents_df(spark, list(notices))), "licenses"
    )
    assert dict(zip(notices, licenses)) == notices


def test_detects_statement_inside_last_paragraph_of_long_text(spark, scanner, chance):
    text = (
        "\n".join(generate_sentence(chance) for _ in range(2000))
        + f" Released under the MIT License. {generate_sentence(chance)}"
    )
    [[finding]] = collect_by_doc_id(
        scanner.scan(create_documents_df(spark, [text])), "findings"
    )
    assert (finding["paragraph"], finding["family"], finding["confirmed"]) == (
        1999,
        "MIT",
        True,
    )
    assert finding["similarity"] == 1 and 0.9 < finding["probability"] <= 1


def test_prediction_without_template_match_is_unconfirmed(spark, scanner):
    [row] = scanner.scan(
        create_documents_df(spark, ["Mozilla Public License"])
    ).collect()
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("MPL", False)
    ]
    assert row.licenses == []


def test_fits_custom_templates_with_empty_corpus(spark, tmp_path):
    templates = [
        ("acme", "under the Acme Fair Use Terms"),
        ("zeta", "Zeta Corp keeps every right"),
    ]
    LicenseScanner.fit(create_documents_df(spark, []), templates=templates).save(
        spark, str(tmp_path)
    )
    docs_df = create_documents_df(
        spark,
        ["Shared under the Acme fair-use terms.", "Released under the MIT License."],
    )
    assert collect_by_doc_id(
        LicenseScanner.load(spark, str(tmp_path)).scan(docs_df), "licenses"
    ) == [["acme"], []]


def test_scan_uses_no_python_udfs_or_shuffles(spark, scanner, small_dir):
    scanned_df = scanner.scan(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    ).where("size(licenses) > 0")
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Exchange", get_physical_plan(scanned_df)
    )


def test_detects_licenses_in_sample_corpus(spark, medium_dir):
    family_by_phrase = {
        "Apache License": "Apache",
        "CC BY-NC": "CC-BY-NC",
        "GNU General Public License": "GPL",
        "MIT License": "MIT",
        "All rights reserved": "proprietary",
    }
    texts = collect_by_doc_id(
        spark.read.parquet(f"{medium_dir}/documents.parquet"), "text"
    )
    expected = [
        ",".join(
            family for phrase, family in family_by_phrase.items() if phrase in text
        )
        for text in texts
    ]
    assert (
        collect_by_doc_id(document_licenses(spark, medium_dir), "licenses") == expected
    )
