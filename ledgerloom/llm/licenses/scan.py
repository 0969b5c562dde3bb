"""Find all notice phrases and SPDX tags in one Aho-Corasick pass per text, regardless of the number of patterns."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.llm.licenses.catalog import OTHER_LABEL, LicensePolicy
from ledgerloom.llm.licenses.expressions import (
    evaluate_postfix,
    extract_license_ids,
    to_postfix,
)
from ledgerloom.llm.tasks import Columns, map_texts

SPDX_TAG = "spdx license identifier"

_RESULT_SCHEMA = (
    "doc_id BIGINT, n_words BIGINT, notices ARRAY<STRUCT<word: BIGINT, phrase: STRING, label: STRING>>, "
    "tags ARRAY<STRUCT<word: BIGINT, postfix: STRING, score: DOUBLE>>, labels ARRAY<STRING>, score DOUBLE"
)

# Words consist of ASCII letters, digits and any non-ASCII characters.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def scan_licenses(docs: DataFrame, policy: LicensePolicy | None = None) -> DataFrame:
    """Return each row's `n_words`, `notices` and `tags` (with their starting word indices), `labels` and `score`.

    A phrase matches wherever its words are consecutive, including overlapping matches. Tag expressions are
    returned in postfix order; malformed ones are null and count as an unknown licence. The score is that of
    the most restrictive match. Rows are scanned independently, so duplicate rows and null ids are preserved.
    A null or empty text has no matches.
    """
    scanner = _LicenseScanner(policy or LicensePolicy())

    def scan_batch(doc_ids: pa.Array, texts: pa.Array) -> Columns:
        results = [
            scanner.scan(text) for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return {
            "doc_id": doc_ids,
            **{name: [result[name] for result in results] for name in results[0]},
        }

    return map_texts(docs, scan_batch, _RESULT_SCHEMA)


class _LicenseScanner:
    def __init__(self, policy: LicensePolicy) -> None:
        self._policy = policy
        self._automaton = ahocorasick.Automaton()
        for phrase in (*policy.notices, SPDX_TAG):
            pattern = _join_with_boundaries(
                phrase.encode().translate(_NORMALIZATION_TABLE).split()
            )
            self._automaton.add_word(pattern, (phrase, pattern.count(" ") - 1))
        self._automaton.make_automaton()

    def scan(self, text: bytes) -> dict[str, object]:
        policy = self._policy
        normalized = text.translate(_NORMALIZATION_TABLE)
        words = normalized.split()
        matches = sorted(self._places(_join_with_boundaries(words)))
        notices = [
            (word_index, phrase, policy.notices[phrase])
            for word_index, phrase in matches
            if phrase != SPDX_TAG
        ]
        labels, tag_indices = {label for _, _, label in notices}, [
            word_index for word_index, phrase in matches if phrase == SPDX_TAG
        ]
        if tag_indices or labels - policy.unless_licensed:
            labels -= policy.unless_licensed
        scores = [policy.rate(label) for label in labels]

        tags = []
        for word_index, postfix in _parse_tag_expressions(
            text, normalized, tag_indices
        ):
            scores.append(
                evaluate_postfix(postfix, self._rate) if postfix else policy.unknown
            )
            labels.update(
                map(policy.label_of, extract_license_ids(postfix))
                if postfix
                else [OTHER_LABEL]
            )
            tags.append((word_index, postfix and " ".join(postfix), scores[-1]))
        score = min(scores, default=policy.unlicensed)
        return {
            "n_words": len(words),
            "notices": notices,
            "tags": tags,
            "labels": sorted(labels),
            "score": score,
        }

    def _places(self, padded_text: str) -> Iterator[tuple[int, str]]:
        """Yield each match's starting word index and phrase. Matches arrive by end offset, so words are counted once."""
        prev_end = word_count = 0
        for end, (phrase, length) in self._automaton.iter(padded_text):
            word_count += padded_text.count(" ", prev_end, end)
            prev_end = end
            yield word_count - length, phrase

    def _rate(self, identifier: str, exception: str) -> float:
        return self._policy.rate(self._policy.label_of(identifier), exception)


def _join_with_boundaries(words: list[bytes]) -> str:
    """Join and pad words with single spaces so that only whole words match. Each byte decodes to one character."""
    return (b" %b " % b" ".join(words)).decode("latin-1")


def _parse_tag_expressions(
    text: bytes, normalized: bytes, tag_indices: list[int]
) -> Iterator[tuple[int, list[str] | None]]:
    """Parse the expression after each tag from the original text, stopping at the next tag."""
    if not tag_indices:
        return
    spans = [match.span() for match in re.finditer(rb"[^ ]+", normalized)]
    ends = [*(spans[word_index][0] for word_index in tag_indices[1:]), len(text)]
    for word_index, end in zip(tag_indices, ends):
        _, start = spans[word_index + SPDX_TAG.count(" ")]
        yield word_index, to_postfix(
            text[start:end].lstrip(b" \t:=\"'").decode("latin-1")
        )
