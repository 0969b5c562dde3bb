"""Compare three queries with pure-Python references on synthetic tables with nulls, duplicates and edge-case text."""

from __future__ import annotations

import base64
import hashlib
import itertools
import re

import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.tables import DOCUMENTS, PAGES
from tests.llm.support import EDGE_CASE_TEXTS, table

HOSTS = (
    "example.org",
    "www.Example.ORG",
    "notexample.org",
    "org",
    "a.com",
    "a.com:80",
    "É.com",
    "",
)
URL_SUFFIXES = (
    "",
    "/",
    "/es",
    "/es/x",
    "/en/12",
    "/EN/1",
    "/fr/?q=/de/",
    "/de/#x",
    "?/de/",
    "/x://a.com/de/",
)
URLS = [
    None,
    "",
    "example.org/es/",
    *(f"http://{host}{suffix}" for host in HOSTS for suffix in URL_SUFFIXES),
]
TEXTS = list(
    itertools.islice(itertools.cycle([*EDGE_CASE_TEXTS, "ONE", "é", "É"]), len(URLS))
)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("odd"))
    table(spark, PAGES.schema, zip(itertools.count(), URLS, TEXTS)).write.parquet(
        PAGES.path(data_dir)
    )
    table(spark, DOCUMENTS.schema, enumerate(TEXTS)).write.parquet(
        DOCUMENTS.path(data_dir)
    )
    return data_dir


def matching_indices(values):
    return [[i for i, other in enumerate(values) if other == value] for value in values]


def test_duplicate_payloads_become_revisits_of_highest_page_id(spark, odd_dir):
    payloads = [(html or "").encode() for html in TEXTS]

    def build_expected_row(page_id, payload, group_ids):
        record_fields = (
            ("response", None)
            if page_id == group_ids[-1]
            else ("revisit", group_ids[-1])
        )
        return (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *record_fields,
        )

    expected = list(
        map(build_expected_row, itertools.count(), payloads, matching_indices(payloads))
    )
    assert sorted(queries.archived_pages(spark, odd_dir).collect()) == expected


def test_each_url_uses_longest_matching_rule(spark, odd_dir):
    rules = [
        (rule, verdict, *rule.split("/", 1))
        for verdict, rule in map(str.split, queries.URL_RULES)
    ]

    def build_expected_row(page_id, url):
        host, slash, path = re.split("[?#]", (url or "").partition("://")[2])[
            0
        ].partition("/")
        host, path = host.encode().lower().decode(), slash + path
        matches = [
            rule[:2]
            for rule in rules
            if f".{host}".endswith(f".{rule[2]}") and path.startswith(f"/{rule[3]}")
        ]
        return (
            page_id,
            host,
            path,
            *max(matches, key=lambda rule: len(rule[0]), default=(None, "allow")),
        )

    assert sorted(queries.url_verdicts(spark, odd_dir).collect()) == list(
        map(build_expected_row, itertools.count(), URLS)
    )


def test_duplicate_texts_share_canonical_id_and_digest(spark, odd_dir):
    normalized_texts = [(text or "").encode().lower() for text in TEXTS]

    assert sorted(queries.exact_duplicates(spark, odd_dir).collect()) == [
        (
            doc_id,
            group_ids[-1],
            len(group_ids),
            doc_id == group_ids[-1],
            hashlib.sha256(text).hexdigest(),
        )
        for doc_id, (text, group_ids) in enumerate(
            zip(normalized_texts, matching_indices(normalized_texts))
        )
    ]
