from random import Random

import numpy as np
import pytest

from starloom.llm import jobs, licenses
from starloom.llm.optimize import minimize
from tests.llm.corpus import as_if_huge, documents, make_prose
from tests.support import read_output_table, collect_sorted_rows

# Synthetic notices, none of which appears verbatim in the training data.
LICENSE_NOTICES = {
    "Widgetlib is released under the MIT License.": ["MIT"],
    '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not': [
        "Apache"
    ],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["GPL"],
    "You can redistribute it\nunder the terms of the GNU Lesser General Public\nLicense.": [
        "LGPL"
    ],
    "The server is available under the GNU Affero General Public License v3.": ["AGPL"],
    "Use of this source code is governed by a BSD-style license.": ["BSD"],
    "This file is subject to the Mozilla Public License, v. 2.0.": ["MPL"],
    "Photo by a reader, licensed under CC BY 2.0.": ["CC-BY"],
    "Text is available under the Creative Commons Attribution-ShareAlike License.": [
        "CC-BY-SA"
    ],
    "LICENSE: CC BY-NC-SA 4.0": ["CC-BY-NC"],
    "© 2021 Example Ltd. TOUS DROITS RÉSERVÉS": ["proprietary"],
    "The author has released into the public domain all of these maps.": [
        "public-domain"
    ],
    "All rights reserved. Distributed under the ISC license.": ["ISC", "proprietary"],
    "She studied at MIT and flew an Apache helicopter.": [],
    "The pub is licensed under the Alcohol Act.": [],
    "The GPL is a well-known license.": [],
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, make_prose(n, 5)) for n in range(30)]
    rows += [(None, None), (40, ""), (41, "All rights reserved.")]
    return licenses.train_license_model(documents(spark, rows))


def confirmed(spark, model, rows):
    return [
        (
            doc_id,
            sorted(
                (finding.paragraph, finding.family)
                for finding in findings
                if finding.confirmed
            ),
        )
        for doc_id, findings in collect_sorted_rows(
            licenses.scan_licenses(documents(spark, rows), model)
        )
    ]


def test_classifies_unseen_notices_and_ignores_mentions(spark, model):
    rows = [
        (n, f"{make_prose(n, 3)}\n{notice}\n\n{make_prose(n, 2)}")
        for n, notice in enumerate(LICENSE_NOTICES)
    ]
    with as_if_huge(spark):
        actual = dict(
            zip(
                LICENSE_NOTICES,
                (findings for _, findings in confirmed(spark, model, rows)),
            )
        )
    assert actual == {
        text: [(1, family) for family in families]
        for text, families in LICENSE_NOTICES.items()
    }


def test_scans_edge_case_documents_without_truncation(spark, model):
    notice = "Released under the MIT License."
    rows = [
        (1, None),
        (2, ""),
        (3, notice),
        (3, notice),
        (4, "Line.\n" * 20_000 + notice),
    ]
    rows += [(None, f"{make_prose(1, 3_000)} {notice} {make_prose(2, 9)}")]
    mit_findings = [(0, "MIT")]
    expected = [
        (1, []),
        (2, []),
        (3, mit_findings),
        (3, mit_findings),
        (4, [(20_000, "MIT")]),
        (None, mit_findings),
    ]
    assert confirmed(spark, model, rows) == expected


def test_training_and_scanning_handle_empty_input(spark):
    settings = licenses.LicenseSettings(examples=200)
    model = licenses.train_license_model(documents(spark, []), settings)
    assert confirmed(spark, model, []) == []


def test_prediction_without_template_match_is_not_confirmed(model):
    (words,) = licenses.split_paragraphs(
        b"Redistribution and use in source and binary forms"
    )
    (finding,) = model.findings(words)
    assert (finding["family"], finding["confirmed"]) == ("BSD", False)
    assert 0 < finding["similarity"] < 0.5


def test_probabilities_are_calibrated_on_held_out_examples(model):
    background_paragraphs = licenses.split_paragraphs(
        "\n".join(make_prose(n, 4) for n in range(99, 120)).encode()
    )
    _, paragraphs, families = zip(
        *licenses._generate_examples(Random(99), background_paragraphs, 2_000)
    )
    probabilities = model.probabilities(paragraphs)
    is_correct = np.array(licenses.FAMILIES)[probabilities.argmax(axis=1)] == np.array(
        families
    )
    assert is_correct.mean() > 0.97
    assert probabilities.max(axis=1).mean() == pytest.approx(
        is_correct.mean(), abs=0.02
    )


def test_prose_with_license_vocabulary_has_no_findings(model):
    paragraphs = [
        b"Any person who has received a copy of the minutes may bring it to the next meeting, and "
        b"the list of those present shall be included with the other files.",
        b"This version of the program is free of the faults that were found in the source code, "
        b"and you can use it with or without the following options.",
        b"In June 1991 the foundation published a notice of its work, and no fee was charged.",
    ]
    assert [
        model.findings(*licenses.split_paragraphs(text)) for text in paragraphs
    ] == [[]] * 3


def test_declared_license_overrides_rights_reserved_and_cited_licenses(spark, tmp_path):
    copyright_notice = "Copyright 2020 Example Ltd.\nAll rights reserved.\n\n"
    title = "GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n\n"
    license_by_text = {
        copyright_notice: "proprietary",
        f"{copyright_notice}Widgetlib is distributed under the zlib license.": "Zlib",
        f"{title}You may convey a copy under the terms of the GNU GPL.": "LGPL",
        "Apache License\nVersion 2.0, January 2004\n\nOne file is licensed under MIT.": "Apache",
    }
    documents(spark, [*enumerate(license_by_text), (9, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = collect_sorted_rows(
        jobs.identify_licenses(spark, str(tmp_path)), "doc_id", "license"
    )
    assert actual == [*enumerate(license_by_text.values()), (9, "unknown")]


def test_optimizer_converges_on_ill_conditioned_quadratic():
    scales = np.array([1, 30, 900])

    def objective(point):
        return (scales * (point - 2) ** 2).sum(), 2 * scales * (point - 2)

    np.testing.assert_allclose(minimize(objective, np.zeros(3), 100), 2, atol=1e-4)


def test_job_detects_licenses_in_sample_data(spark, sample_dir):
    phrases = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General Public License",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    expected = []
    for doc in read_output_table(sample_dir, "documents").itertuples():
        families = ",".join(
            family for family, phrase in phrases.items() if phrase in doc.text
        )
        expected.append((doc.doc_id, families or "unknown", families))
    actual = collect_sorted_rows(
        jobs.identify_licenses(spark, sample_dir), "doc_id", "license", "families"
    )
    assert actual == sorted(expected)
    assert any(families for _, _, families in actual)
