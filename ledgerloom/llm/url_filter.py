"""URL allowlists and blocklists, stored as a trie of reversed host labels followed by path segments.

A lookup takes one step per label and segment, regardless of the number of rules. The trie is broadcast, so pages
are classified without a shuffle and host skew adds no cost. A rule list that is too large for one broadcast is
split into several tries, which are applied sequentially.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, regexp_extract, struct

from ledgerloom.functions.columns import alias_columns, or_empty_text
from ledgerloom.llm.staging import staging
from ledgerloom.llm.tasks import Columns, map_batches, prepare_executors
from ledgerloom.llm.text import ascii_lower
from ledgerloom.operators.grouping import max_row_by, union_all
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.broadcast import measure

ALLOW, BLOCK = "allow", "block"

# Limits the broadcast size. In worker memory, a trie takes about 20 times the size of its rule text.
MAX_RULE_CHARS = 16 * 1024 * 1024

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, matching paths that start with `path`."""

    verdict: str
    host: str
    path: str = ""

    @classmethod
    def parse(cls, line: str) -> UrlRule:
        """Parse a line such as `block example.org/ads/`."""
        verdict, target = line.split()
        host, slash, path = target.partition("/")
        return cls(verdict, host, slash + path)

    @property
    def chars(self) -> int:
        """The combined length of the host and path."""
        return len(self.host) + len(self.path)

    @property
    def precedence(self) -> tuple[int, int, bool]:
        """Sort key that prefers the longest rule. Ties are broken by host length, then block over allow."""
        return self.chars, len(self.host), self.verdict == BLOCK


@dataclass(slots=True)
class _TrieNode:
    """A trie node. Edges are host labels or full path segments, whose trailing slash prevents key collisions."""

    children: dict[str, _TrieNode] = field(default_factory=dict)
    # Rules keyed by the length, then the text, of their remaining path, a prefix match on the URL's next segment.
    endings: dict[int, dict[str, UrlRule]] = field(default_factory=dict)


class RuleTrie:
    """A trie of URL rules for longest-match lookups."""

    def __init__(
        self, rules: Iterable[UrlRule], max_chars: int = MAX_RULE_CHARS
    ) -> None:
        self._root = _TrieNode()
        total_chars = 0
        for rule in rules:
            total_chars += rule.chars
            if total_chars > max_chars:
                raise ValueError(
                    f"rules of more than {max_chars} characters are too large to broadcast"
                )
            if rule.verdict not in (ALLOW, BLOCK) or not rule.host or "/" in rule.host:
                raise ValueError(f"not a rule: {rule}")
            self._add(rule._replace(host=rule.host.encode().lower().decode()))

    def _add(self, rule: UrlRule) -> None:
        *segments, prefix = rule.path.split("/")
        node = self._root
        for edge in [
            *reversed(rule.host.split(".")),
            *(f"{segment}/" for segment in segments),
        ]:
            node = node.children.setdefault(edge, _TrieNode())
        rules_by_prefix = node.endings.setdefault(len(prefix), {})
        rules_by_prefix[prefix] = max(
            rule, rules_by_prefix.get(prefix, rule), key=lambda r: r.precedence
        )

    def longest_match(self, host: str, path: str) -> UrlRule | None:
        """Return the highest-precedence rule matching a URL, or None if there is no match."""
        return max(
            self._matches(host, path.split("/")),
            key=lambda rule: rule.precedence,
            default=None,
        )

    def _matches(self, host: str, segments: list[str]) -> Iterator[UrlRule]:
        host_node = self._root
        for label in reversed(host.split(".")):
            if (host_node := host_node.children.get(label)) is None:
                return
            node = host_node
            for segment in segments:
                yield from filter(
                    None,
                    (
                        rules.get(segment[:length])
                        for length, rules in node.endings.items()
                    ),
                )
                if (node := node.children.get(f"{segment}/")) is None:
                    break


def classify_urls(pages: DataFrame, trie: RuleTrie, default: str = ALLOW) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, its best matching `rule`, and the `verdict`.

    If no rule matches, `rule` is null and the verdict is `default`. This includes URLs that are null or have
    no `://`, whose host and path are empty. The host retains any user name and port. Rows are classified
    independently. Existing columns with these four names are replaced, and all others are preserved.
    """
    prepare_executors(pages.sparkSession)
    broadcast_trie = pages.sparkSession.sparkContext.broadcast(trie)

    @arrow_udf("rule STRING, verdict STRING")
    def classify(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        rules = list(
            map(
                broadcast_trie.value.longest_match, hosts.to_pylist(), paths.to_pylist()
            )
        )
        rule_names = pa.array(
            [rule and rule.host + rule.path for rule in rules], pa.string()
        )
        verdicts = pa.array(
            [rule.verdict if rule else default for rule in rules], pa.string()
        )
        return pa.StructArray.from_arrays([rule_names, verdicts], ["rule", "verdict"])

    classified = pages.withColumns(_host_and_path_columns()).withColumn(
        "rule", classify("host", "path")
    )
    return classified.withColumns(
        {"rule": col("rule.rule"), "verdict": col("rule.verdict")}
    )


def classify_urls_by_rule_list(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    default: str = ALLOW,
    max_chars: int = MAX_RULE_CHARS,
) -> DataFrame:
    """Classify URLs like `classify_urls`, streaming a rule list of any length in a single pass.

    If the rules exceed `max_chars`, distinct (host, path) pairs are matched against successive tries of that size,
    and the best match is joined to the pages. Workers hold one trie at a time, and pages are not rewritten per trie.
    """
    chunks = _chunk_rules(rules, max_chars)
    first, second = next(chunks), next(chunks, None)
    if second is None:
        return classify_urls(pages, RuleTrie(first, max_chars), default)

    spark = pages.sparkSession
    join_keys = ["host", "path"]
    with staging(spark) as stage:
        host_paths = stage(
            pages.select(*alias_columns(**_host_and_path_columns())).distinct()
        )
        matches = []
        for chunk in chain([first, second], chunks):
            broadcast_trie = spark.sparkContext.broadcast(RuleTrie(chunk, max_chars))
            matches.append(stage(_match_rules(host_paths, broadcast_trie)))
            broadcast_trie.destroy()
        best_matches = measure(
            max_row_by(union_all(matches), join_keys, ["precedence"]).drop("precedence")
        )

    keyed_pages = pages.withColumns(_host_and_path_columns()).select(
        *join_keys, struct("*").alias("page")
    )
    page = (
        col("page")
        .withField("rule", col("rule"))
        .withField("verdict", coalesce("verdict", lit(default)))
    )
    return (
        lookup_join(keyed_pages, best_matches, join_keys, "left")
        .select(page.alias("page"))
        .select("page.*")
    )


def _host_and_path_columns() -> dict[str, Column]:
    host, path = (
        regexp_extract("url", _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return {"host": ascii_lower(host), "path": or_empty_text(path)}


def _chunk_rules(rules: Iterable[UrlRule], max_chars: int) -> Iterator[list[UrlRule]]:
    """Split the rules into chunks that each fit in one trie. Always yields at least one chunk."""
    chunk, chunk_chars = [], 0
    for rule in rules:
        if chunk and chunk_chars + rule.chars > max_chars:
            yield chunk
            chunk, chunk_chars = [], 0
        chunk.append(rule)
        chunk_chars += rule.chars
    yield chunk


def _match_rules(host_paths: DataFrame, trie: Broadcast[RuleTrie]) -> DataFrame:
    """Return the (host, path) pairs that match the trie, with the best `rule`, its `verdict` and its `precedence`."""

    def match_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        rules = list(
            map(
                trie.value.longest_match,
                batch["host"].to_pylist(),
                batch["path"].to_pylist(),
            )
        )
        matched_rows = batch.filter(
            pa.array([rule is not None for rule in rules], pa.bool_())
        )
        matched_rules = list(filter(None, rules))
        yield {
            "host": matched_rows["host"],
            "path": matched_rows["path"],
            "rule": [rule.host + rule.path for rule in matched_rules],
            "verdict": [rule.verdict for rule in matched_rules],
            "precedence": [list(map(int, rule.precedence)) for rule in matched_rules],
        }

    return map_batches(
        host_paths,
        match_batch,
        "host STRING, path STRING, rule STRING, verdict STRING, precedence ARRAY<INT>",
    )
