"""Tests for license notice detection, SPDX identifier tags and SPDX expressions."""

from __future__ import annotations

import re

import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.licenses.catalog import BASE_NOTICES, LicensePolicy
from ledgerloom.llm.licenses.expressions import evaluate_postfix, to_postfix
from ledgerloom.llm.licenses.scan import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    with_conflicting_columns,
    documents,
    stored,
)


def reference_findings(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    phrases = [(phrase.split(), label) for phrase, label in BASE_NOTICES.items()]
    matches = [
        (i, label)
        for i in range(len(words))
        for tokens, label in phrases
        if words[i : i + len(tokens)] == tokens
    ]
    return {
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": matches[0][0] if matches else None,
        "last_word": matches[-1][0] if matches else None,
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


@pytest.mark.parametrize(
    ("text", "postfix"),
    [
        ("MIT", "MIT"),
        ("a OR b and c", "a b c AND OR"),
        ("(a or b) AND c WITH d OR e+", "a b OR c d WITH AND e+ OR"),
        ("GPL-2.0-only. See the file COPYING", "GPL-2.0-only"),
        ("MIT-->", "MIT"),
        ("MIT) and so on", "MIT"),
        ("MIT\nOR Apache-2.0", "MIT"),
        pytest.param("(" * 5000 + "a" + ")" * 5000, "a", id="deep"),
    ],
)
def test_expressions_are_parsed_by_precedence(text, postfix):
    assert to_postfix(text) == postfix.split()


@pytest.mark.parametrize(
    "text",
    [
        "",
        "a OR",
        "AND a",
        "(a",
        "()",
        "(a OR b) WITH c",
        "a WITH b WITH c",
        "a WITH (b OR c)",
    ],
)
def test_malformed_expressions_are_rejected(text):
    assert to_postfix(text) is None


@pytest.mark.parametrize(
    ("text", "freedom"),
    [
        ("MIT OR GPL-3.0+", 1.0),
        ("MIT AND GPL-3.0+", 0.4),
        ("GPL-2.0 WITH Classpath-exception-2.0", 0.7),
        ("GPL-2.0 WITH strange", 0.4),
        ("MIT OR Apache-2.0 AND CC-BY-NC-4.0", 1.0),
        ("(MIT OR Apache-2.0) AND CC-BY-NC-4.0", 0.1),
        ("MITRE", 0.2),
    ],
)
def test_or_takes_max_score_while_and_takes_min(text, freedom):
    policy = LicensePolicy()

    assert (
        evaluate_postfix(
            to_postfix(text),
            lambda license_id, exception: policy.rate(
                policy.label_of(license_id), exception
            ),
        )
        == freedom
    )


def test_query_finds_all_base_notice_occurrences(spark, sample_dir, tmp_path):
    notice_edge_cases = [
        "CC-BY cc_by,cc\nby",
        "submit license",
        "mit licenseé",
        "é MIT—license",
        "ü Apache  License" * 9000,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *notice_edge_cases,
        *(doc["text"] for doc in stored(sample_dir, "documents")),
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")

    rows = collect_by_id(queries.license_findings(spark, str(tmp_path)))

    for doc_id, text in enumerate(texts):
        assert reference_findings(text).items() <= rows[doc_id].items()
        assert set(rows[doc_id]["base_labels"].split(",")) <= {
            "",
            *rows[doc_id]["labels"].split(","),
        }


def test_most_restrictive_finding_determines_score(spark):
    rows = [
        (
            1,
            "é /* SPDX-License-Identifier: (MIT OR GPL-2.0+) */\n# spdx-license-identifier: MPL-2.0",
        ),
        (1, "Licensed under CC BY-NC 4.0."),
        (None, "SPDX-License-Identifier: AND"),
        (2, None),
    ]

    findings_df = scan_licenses(
        with_conflicting_columns(documents(spark, rows), "score", "labels")
    )

    assert findings_df.select("doc_id", "tags", "labels", "score").collect() == [
        (
            1,
            [(1, "MIT GPL-2.0+ OR", 1.0), (9, "MPL-2.0", 0.7)],
            ["gpl", "mit", "mpl"],
            0.7,
        ),
        (1, [], ["cc-by", "cc-by-nc"], 0.1),
        (None, [(0, None, 0.2)], ["other"], 0.2),
        (2, [], [], 0.5),
    ]
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_all_rights_reserved_applies_only_without_license_grant(spark):
    suffixes = [
        "",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms",
    ]

    findings_df = scan_licenses(
        documents(
            spark, enumerate(f"All rights reserved.\n{suffix}" for suffix in suffixes)
        )
    )

    assert findings_df.select("labels", "score").collect() == [
        (["proprietary"], 0),
        (["bsd"], 1),
        (["bsd"], 1),
    ]
