"""Test license detection. The surrounding texts and license modifications are synthetic."""

import pytest

from nearsay.llm import queries
from nearsay.llm.license_templates import CUE_PATTERN, TEMPLATES
from nearsay.llm.licenses import LicenseScanner, find_licenses
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    create_documents_df,
    generate_random_text,
)
from tests.support import assert_rows_equal, collect_sorted_rows

MIT = TEMPLATES[0][1]
LICENSE_DECLARATIONS = {
    "All-Rights-Reserved": "All rights reserved",
    "Apache-2.0": "Apache License, Version 2.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "GPL-3.0": "GNU General Public License, version 3",
    "MIT": "the MIT License",
}


@pytest.fixture(scope="module")
def scan():
    return LicenseScanner(TEMPLATES, CUE_PATTERN, 0.85).scan


def test_identifies_each_template_with_correct_offsets(scan):
    prefix = generate_random_text(1, 300) + " 🙂\n"
    suffix = "\n" + generate_random_text(2, 300)
    for license_id, template in TEMPLATES:
        (match,) = scan(prefix + template.upper() + suffix)
        assert (match.license, match.similarity, match.changes) == (license_id, 1, [])
        assert (match.start, match.end) == (
            len(prefix),
            len(prefix + template.rstrip(".")),
        )


def test_reports_changes_to_license_text(scan):
    (match,) = scan(
        MIT.replace("free of charge", "for a fee").replace("sublicense, ", "")
    )
    assert match.license == "MIT" and 0.9 < match.similarity < 1
    assert match.changes == [("free of charge", "for a fee"), ("sublicense", "")]


@pytest.mark.parametrize(
    "text",
    [
        "Apache License, Version 1.1",
        "CC BY-NC 3.0",
        "my driving license",
        "rights reserved by all",
    ],
)
def test_ignores_other_versions_and_keyword_only_matches(scan, text):
    assert scan(text) == []


def test_detects_each_consecutive_notice_once(scan):
    notices = f"All rights reserved. {MIT} Or the GNU General Public Licence v3.0, or CC-BY-SA-4.0. "
    expected = ["All-Rights-Reserved", "MIT", "GPL-3.0", "CC-BY-SA-4.0"]
    assert [match.license for match in scan(notices * 12)] == expected * 12


def test_detects_declarations_regardless_of_surrounding_text(scan, data_root):
    for doc_id, text in read_column_by_id(
        f"{data_root}/sf0.1", "documents", "text"
    ).items():
        declared = {
            license_id
            for license_id, line in LICENSE_DECLARATIONS.items()
            if line in text
        }
        assert declared <= {match.license for match in scan(text)}, doc_id


def test_reduction_is_independent_of_surrounding_text(scan):
    for seed in range(50):
        (match,) = scan(
            f"{generate_random_text(seed, 100)} Released under the MIT License. {generate_random_text(seed + 50, 100)}"
        )
        assert (match.license, match.reduction) == ("MIT", 1)


def test_find_licenses_handles_edge_case_rows(spark):
    licensed_rows = [(None, "All rights reserved.")] * 2 + [
        (20, generate_random_text(0, 40_000) + " the MIT License")
    ]
    result_df = find_licenses(
        create_documents_df(spark, [*enumerate(EDGE_CASE_TEXTS), *licensed_rows])
    )
    expected = [(doc_id, []) for doc_id in range(len(EDGE_CASE_TEXTS))]
    expected += [(None, ["All-Rights-Reserved"])] * 2 + [(20, ["MIT"])]
    assert_rows_equal(result_df.select("doc_id", "licenses.license"), expected)
    assert_rows_equal(find_licenses(create_documents_df(spark, [])), [])


def test_license_scan_on_sample_corpus(spark, sample_dir):
    texts = read_column_by_id(sample_dir, "documents", "text")
    declared = {
        (doc_id, license_id)
        for doc_id, text in texts.items()
        for license_id, line in LICENSE_DECLARATIONS.items()
        if line in text
    }
    rows = collect_sorted_rows(
        queries.license_scan(spark, sample_dir).select("doc_id", "licenses")
    )
    detected = {
        (doc_id, license_id)
        for doc_id, licenses in rows
        if licenses
        for license_id in licenses.split(",")
    }
    assert len(rows) == len(texts)
    assert declared <= detected and len(detected) <= 1.1 * len(declared)
